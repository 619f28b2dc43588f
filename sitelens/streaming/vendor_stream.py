"""A latest-vendor-record table per building, maintained from a stream.

The state per building is the ``max`` of the same ranking struct the batch
job uses (NULL time first, then latest time, then lowest vendor id), so an
older row arriving late never replaces a newer one and a repeated row
changes nothing.  The final table equals the batch result on the same rows
whatever the batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sitelens.operators.latest import ranking_struct
from sitelens.plans.vendor import VENDOR_COLUMNS
from sitelens.session import scratch_path
from sitelens.sources.schemas import SCHEMAS
from sitelens.sources.tables import stream_source
from sitelens.streaming.upsert_log import COMPACT_EVERY, read_latest, write_batch

KEY = ["building_source_id"]
RESULT_SCHEMA = T.StructType(
    [T.StructField("building_source_id", T.LongType())]
    + [f for f in SCHEMAS["vendor_matches"].fields if f.name in VENDOR_COLUMNS]
)


def latest_records(matches: DataFrame) -> DataFrame:
    best = F.max(ranking_struct("last_date_updated", "vendor_id", VENDOR_COLUMNS)).alias("_best")
    return matches.groupBy("building_source_id").agg(best).select(
        "building_source_id", *[F.col(f"_best.{c}").alias(c) for c in VENDOR_COLUMNS]
    )


def start_vendor_upsert(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    reader = spark.readStream.schema(SCHEMAS["vendor_matches"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    latest = latest_records(reader.parquet(source))
    writer = (
        latest.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_batch(df, batch_id, output, KEY, RESULT_SCHEMA, compact_every))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_vendor_table(spark: SparkSession, output: str) -> DataFrame:
    return read_latest(spark, output, KEY, RESULT_SCHEMA)


def vendor_match_upsert(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Stream the vendor match table into the latest-record table and return it.

    ``folder`` holds the table and the stream's checkpoint; naming it again resumes
    the stream, and without it the stream starts anew.
    """
    base = folder or scratch_path(spark, "vendor-latest")
    query = start_vendor_upsert(spark, stream_source(root, "vendor_matches"), f"{base}/table", f"{base}/checkpoint")
    query.awaitTermination()
    return read_vendor_table(spark, f"{base}/table")
