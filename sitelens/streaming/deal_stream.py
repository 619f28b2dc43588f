"""Running deal counts per building while deals arrive as a stream.

State per building: deal count, closed-deal count and earliest creation
date.  Deal ids are unique, and the file source together with the
checkpoint hands every deal to the aggregation exactly once, so a count of
rows is the count of distinct deals.  Aggregation is partial before the
state shuffle, so a building holding a tenth of all deals is one state row
fed by small partial counts.  Late rows (years earlier) simply lower the
minimum; no watermark drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sitelens.plans.deals import CLOSED_STATUS
from sitelens.session import scratch_path
from sitelens.sources.schemas import SCHEMAS
from sitelens.sources.tables import stream_source
from sitelens.streaming.upsert_log import COMPACT_EVERY, read_latest, write_batch

KEY = ["building_id"]
RESULT_SCHEMA = T.StructType([
    T.StructField("building_id", T.LongType()),
    T.StructField("cnt_deals", T.LongType()),
    T.StructField("cnt_closed_deals", T.LongType()),
    T.StructField("min_deal_created", T.TimestampNTZType()),
])


def running_counts(deals: DataFrame) -> DataFrame:
    return deals.groupBy("building_id").agg(
        F.count(F.lit(1)).alias("cnt_deals"),
        F.count(F.when(F.col("deal_status") == CLOSED_STATUS, 1)).alias("cnt_closed_deals"),
        F.min("deal_creation_date").alias("min_deal_created"),
    )


def start_deal_counts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Start the stream from Parquet files at ``source`` into the upsert log ``output``."""
    reader = spark.readStream.schema(SCHEMAS["deals"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = running_counts(reader.parquet(source))
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_batch(df, batch_id, output, KEY, RESULT_SCHEMA, compact_every))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_deal_counts(spark: SparkSession, output: str) -> DataFrame:
    return read_latest(spark, output, KEY, RESULT_SCHEMA)


def building_deal_stream_counts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Stream the deals table through the running counts and return the final table.

    ``folder`` holds the counts and the stream's checkpoint.  A later call with the
    same folder goes on where the last one stopped and reads only files added since.
    Without it the stream starts anew.
    """
    base = folder or scratch_path(spark, "deal-counts")
    query = start_deal_counts(spark, stream_source(root, "deals"), f"{base}/table", f"{base}/checkpoint")
    query.awaitTermination()
    return read_deal_counts(spark, f"{base}/table")
