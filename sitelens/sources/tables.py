"""Reading the input tables with declared schemas.

``load_table`` is the everyday read: declared schema, so Catalyst can prune
columns and push filters into the Parquet scan.  ``read_typed`` additionally
checks the file footer against the declared types first and refuses a file
whose types differ (Spark would otherwise widen some types silently).
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sitelens.sources.schemas import schema_of


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: a Parquet file or folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))


class SchemaMismatch(ValueError):
    """A stored column's type differs from the declared one."""


def read_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``; fail when a stored type differs.

    Only the footers are read for the check, those of all files of a folder.
    Columns absent from the files are allowed (they read as NULL); columns
    present with another type are not.
    """
    try:
        merged = spark.read.option("mergeSchema", "true").parquet(path)
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):  # types that differ between the files
            raise
        raise SchemaMismatch(f"{path}: {error}") from error
    stored = {f.name.lower(): f.dataType for f in merged.schema.fields}
    bad = [
        f"{f.name}: declared {f.dataType.simpleString()}, stored {stored[f.name.lower()].simpleString()}"
        for f in schema.fields
        if f.name.lower() in stored and stored[f.name.lower()] != f.dataType
    ]
    if bad:
        raise SchemaMismatch(f"{path}: " + "; ".join(bad))
    return spark.read.schema(schema).parquet(path)


def stream_source(root: str, name: str) -> str:
    """Path for a streaming read of table ``name``.

    The file stream source needs a folder or a glob; a one-name glob serves
    both a folder of Parquet files and a single Parquet file.
    """
    return f"{root.rstrip('/')}/{{{name}.parquet}}"
