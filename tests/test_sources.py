"""Typed reads."""

import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import types as T

from sitelens.sources.csv_lookups import MalformedCsv, load_csv
from sitelens.sources.schemas import SCHEMAS
from sitelens.sources.tables import SchemaMismatch, read_typed, table_path


def test_typed_read_keeps_values(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    df = read_typed(spark, table_path(root, "buildings"), SCHEMAS["buildings"])
    assert df.schema == SCHEMAS["buildings"]
    assert df.count() == spark.read.parquet(table_path(root, "buildings")).count()


def test_typed_read_refuses_other_types(spark):
    path = tempfile.mkdtemp(prefix="typed-") + "/b.parquet"
    # ids stored as text: made up for the test
    spark.createDataFrame([("1", "2")], "id string, source_id string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_typed(spark, path, SCHEMAS["buildings"])


def test_folder_with_mixed_types_is_refused(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/t/a.parquet")
    spark.range(3).selectExpr("CAST(id AS INT) AS id").write.parquet(f"{tmp_path}/t/b.parquet")
    with pytest.raises(SchemaMismatch):
        read_typed(spark, f"{tmp_path}/t/*", T.StructType([T.StructField("id", T.LongType())]))


LOOKUP = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                       T.StructField("x", T.DoubleType())])


def test_csv_cells_keep_their_values(spark, tmp_path):
    # made-up cells with every special character of the format
    rows = [(1, 'a "b" c', 1.5), (2, "", None), (3, None, 0.1), (4, " a\\", -300.0), (5, "l1\nl2\r\nl3\\", 1e-300),
            (6, "é, \\ ¿", 5.0), (7, "007", None), (8, '"', 9007199254740993.0), (9223372036854775807, "NULL", 1.0)]
    lines = ['id,name,x', '1,"a ""b"" c",1.5', '2,"",', '3,,0.1', '4," a\\",-3e2', '5,"l1\nl2\r\nl3\\",1e-300', '6,"é, \\ ¿",5.',
             '7,007,', '8,"""",9007199254740993', '9223372036854775807,NULL,1']
    for name, end in (("a.csv", "\n"), ("b.csv", "\r\n")):
        (tmp_path / name).write_text(end.join(lines) + end, newline="")
        got = load_csv(spark, f"{tmp_path}/{name}", LOOKUP)
        assert got.schema == LOOKUP
        want = [(a, b and b.replace("\r\n", "\n" if end == "\r\n" else "\r\n"), c) for a, b, c in rows]
        assert sorted(map(tuple, got.collect())) == want
    assert load_csv(spark, str(tmp_path), LOOKUP).count() == 2 * len(rows)  # a folder of files


@pytest.mark.parametrize("text", [
    "id,name,x\n1,a,12d\n", "id,name,x\n1,a,1\nbad,b,1\n", "id,name,x\n 1,a,1\n", "id,name,x\n9223372036854775808,a,1\n",  # cells
    "id,name,x\n1,a,\"\"\n", "id,name,x\n1.0,a,1\n",
    "id,name,x\n1,a\n", "id,name,x\n1,a,1,\n", 'id,name,x\n1,"a" b,1\n', 'id,name,x\n1,"a,1\n2,b,1\n',  # rows
    "id,other,x\n1,a,1\n", "id,x,name\n1,1,1\n", "id,name\n1,a\n", "id,name,x,y\n1,a,1,1\n",  # headers
])
def test_malformed_csv_stops_the_load(spark, tmp_path, text):
    (tmp_path / "lookup.csv").write_text(text)
    with pytest.raises(MalformedCsv):
        load_csv(spark, f"{tmp_path}/lookup.csv", LOOKUP)


def test_missing_csv_is_not_called_malformed(spark, tmp_path):
    with pytest.raises(AnalysisException):
        load_csv(spark, f"{tmp_path}/none.csv", LOOKUP)
