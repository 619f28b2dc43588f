"""The two streams: any batch boundaries, late rows and restarts give the batch result."""

import datetime as dt
import os
import shutil
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitelens.plans.vendor import latest_vendor_records
from sitelens.sources.schemas import SCHEMAS
from sitelens.streaming.deal_stream import (
    building_deal_stream_counts,
    read_deal_counts,
    running_counts,
    start_deal_counts,
)
from sitelens.streaming.upsert_log import read_latest, write_batch
from sitelens.streaming.vendor_stream import read_vendor_table, start_vendor_upsert


def write_parts(spark, rows, schema, folder, parts, first=0):
    os.makedirs(folder, exist_ok=True)
    for i, part in enumerate(parts, start=first):
        spark.createDataFrame([rows[j] for j in part], schema).coalesce(1).write.parquet(f"{folder}/part{i}")


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_deal_counts_survive_restart_and_late_rows(spark):
    base = tempfile.mkdtemp(prefix="deal-stream-")
    t = dt.datetime(2020, 1, 1)
    rows = []
    for i in range(60):
        building = 1 if i % 2 else 2 + i % 5  # building 1 holds half of all deals
        created = None if i == 7 else t - dt.timedelta(days=400 * (i % 4))
        status = ["deal-closed", "Deal-Closed", "deal-closed ", "deal-open"][i % 4]
        rows.append((1000 + i, building, status, None, created, None, None, None, None, None, None))
    schema = SCHEMAS["deals"]
    src = f"{base}/src"
    # later files hold older deals; the first run sees two files, the restart the rest
    write_parts(spark, rows, schema, src, [range(40, 60), range(20, 40)])
    q = start_deal_counts(spark, f"{src}/*", f"{base}/out", f"{base}/ckpt", max_files_per_trigger=1)
    q.awaitTermination()
    write_parts(spark, rows, schema, src, [range(0, 20)], first=9)
    q = start_deal_counts(spark, f"{src}/*", f"{base}/out", f"{base}/ckpt", max_files_per_trigger=1)
    q.awaitTermination()
    want = as_set(running_counts(spark.createDataFrame(rows, schema)))
    assert as_set(read_deal_counts(spark, f"{base}/out")) == want


def test_deal_count_job_resumes_in_its_folder(spark, tmp_path):
    def deal(i, building):
        return (i, building, "deal-closed", None, None, None, None, None, None, None, None)

    root, folder = str(tmp_path / "tables"), str(tmp_path / "counts")
    rows = [deal(1, 5), deal(2, 5), deal(3, 6)]
    spark.createDataFrame(rows[:2], SCHEMAS["deals"]).write.mode("append").parquet(f"{root}/deals.parquet")
    first = building_deal_stream_counts(spark, root, folder)
    assert [(r.building_id, r.cnt_deals) for r in first.collect()] == [(5, 2)]
    spark.createDataFrame(rows[2:] + [deal(4, 5)], SCHEMAS["deals"]).write.mode("append").parquet(f"{root}/deals.parquet")
    later = building_deal_stream_counts(spark, root, folder)
    assert {(r.building_id, r.cnt_deals) for r in later.collect()} == {(5, 3), (6, 1)}
    # the second call read the new files only
    updates = spark.read.parquet(f"{folder}/table/updates")
    assert {(r.building_id, r.cnt_deals, r.batch) for r in updates.collect()} == {(5, 2, 0), (5, 3, 1), (6, 1, 1)}


def test_compacted_log_reads_few_batches_and_survives_replays(spark, tmp_path):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])
    path, want = str(tmp_path / "log"), {}
    assert read_latest(spark, path, ["k"], schema).collect() == []
    for n in range(8):
        rows = {n % 3: f"v{n}", None: None if n % 2 else f"n{n}", 100 + n: "once"}
        want |= rows
        batch = spark.createDataFrame(list(rows.items()), schema)
        for _ in range(2 if n in (2, 4, 5) else 1):  # batches 2 and 5 end with a whole table
            write_batch(batch, n, path, ["k"], schema, compact_every=3)
        assert dict(map(tuple, read_latest(spark, path, ["k"], schema).collect())) == want
    # a whole table that was never completed is not used
    spark.createDataFrame([(0, "unfinished")], schema).write.parquet(f"{path}/tables/batch=8")
    assert dict(map(tuple, read_latest(spark, path, ["k"], schema).collect())) == want
    # updates before the latest whole table are not needed any more
    kept = spark.read.schema("k long, v string, batch long").parquet(f"{path}/updates").where("batch > 5")
    moved = str(tmp_path / "expired")
    for name in ("tables", "complete"):
        shutil.copytree(f"{path}/{name}", f"{moved}/{name}")
    kept.write.partitionBy("batch").parquet(f"{moved}/updates")
    assert dict(map(tuple, read_latest(spark, moved, ["k"], schema).collect())) == want


def test_vendor_upsert_keeps_latest_regardless_of_arrival(spark):
    base = tempfile.mkdtemp(prefix="vendor-stream-")
    t = dt.datetime(2021, 5, 1)
    rows = [
        (1, 20, t, "A", "B"), (1, 10, t, "B", "C"),            # tie: lowest vendor wins
        (1, 30, t - dt.timedelta(days=9), "C", "D"),          # older
        (2, 40, t, "D", "A"), (2, 41, None, "a", "U"),        # NULL time ranks first
        (3, 50, t, " B", None), (3, 50, t, " B", None),       # delivered twice
        (4, 60, t - dt.timedelta(days=1), "C", "C"), (4, 61, t + dt.timedelta(days=900), "E", "A"),
    ]
    schema = SCHEMAS["vendor_matches"]
    src = f"{base}/src"
    write_parts(spark, rows, schema, src, [[8, 3, 0], [5, 2], [1, 4, 6, 7]])
    q = start_vendor_upsert(spark, f"{src}/*", f"{base}/out", f"{base}/ckpt", max_files_per_trigger=1, compact_every=2)
    q.awaitTermination()
    want = as_set(latest_vendor_records(spark.createDataFrame(rows, schema)))
    got = read_vendor_table(spark, f"{base}/out")
    assert as_set(got) == want
    assert {r.building_source_id: r.vendor_id for r in got.collect()} == {1: 10, 2: 41, 3: 50, 4: 61}
    assert got.where(F.col("building_source_id") == 3).first().pricing_tier == " B"
