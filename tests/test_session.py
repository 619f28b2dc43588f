"""Intermediate tables and their release."""

import os

import pytest
from pyspark.sql import functions as F

from sitelens import __main__ as command_line
from sitelens.plans import proximity
from sitelens.session import checkpoint_dir, materialize, release_intermediates, run_concurrently


def folders(spark) -> set[str]:
    return set(os.listdir(checkpoint_dir(spark).removeprefix("file:")))


def test_a_run_deletes_its_own_tables(spark, data_dir, tmp_path):
    kept = materialize(spark.range(3), "kept")
    before = folders(spark)
    with release_intermediates(spark):
        found = proximity.hospital_features(spark, f"{data_dir}/sf0.001")
        found.write.parquet(f"{tmp_path}/result")
        assert folders(spark) > before
    assert folders(spark) == before
    assert kept.count() == 3
    rows = spark.read.parquet(f"{tmp_path}/result").count()
    assert rows == spark.read.parquet(f"{data_dir}/sf0.001/buildings.parquet").count()


def test_tables_of_concurrent_builders_and_failed_runs_are_deleted(spark):
    before = folders(spark)
    with pytest.raises(ZeroDivisionError), release_intermediates(spark):
        parts = run_concurrently([lambda n=n: materialize(spark.range(n), "part") for n in (1, 2, 3)])
        assert [p.count() for p in parts] == [1, 2, 3]
        assert len(folders(spark) - before) == 3
        1 / 0
    assert folders(spark) == before


def test_an_inner_block_leaves_the_tables_of_the_outer_one(spark):
    with release_intermediates(spark):
        outer = materialize(spark.range(4), "outer")
        with release_intermediates(spark):
            total = materialize(outer.agg(F.sum("id").alias("n")), "inner").first()["n"]
        assert (total, outer.count()) == (6, 4)
        left = folders(spark)
    assert len(left - folders(spark)) == 1


def test_command_line_writes_the_result_and_leaves_no_tables(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "local_session", lambda cores: spark)
    before = folders(spark)
    assert command_line.main(["latest_vendor_match", f"{data_dir}/sf0.001", "--out", f"{tmp_path}/out"]) == 0
    assert folders(spark) == before
    assert spark.read.parquet(f"{tmp_path}/out").count() > 0
