"""A keyed result table maintained as a log of upserts, compacted as it grows.

``write_batch`` is a ``foreachBatch`` sink.  Under the table's folder are

* ``updates/batch=<n>``: the keys that batch ``n`` changed,
* ``tables/batch=<n>``: the whole table after batch ``n``, written every ``compact_every`` batches,
* ``complete``: the numbers of the whole tables that are fully written.

``read_latest`` starts from the latest whole table and adds the updates since, so
its work doesn't grow with the number of batches.  A batch replayed after a
failure adds the same rows again, and each key is still taken once.  Nothing is
deleted: updates and tables before the latest complete one may be expired.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch"
NUMBER = T.StructField(BATCH, T.LongType())
COMPACT_EVERY = 50


def write_batch(
    batch: DataFrame, batch_id: int, path: str, keys: Sequence[str], schema: T.StructType, compact_every: int = COMPACT_EVERY
) -> None:
    """Add the rows of one batch; ``schema`` is that of the result table."""
    spark = batch.sparkSession
    batch.write.mode("append").parquet(f"{path}/updates/{BATCH}={batch_id}")
    if (batch_id + 1) % compact_every == 0:
        read_latest(spark, path, keys, schema).write.mode("append").parquet(f"{path}/tables/{BATCH}={batch_id}")
        done = spark.createDataFrame([(batch_id,)], T.StructType([NUMBER]))
        done.write.mode("append").parquet(f"{path}/complete")


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """Current table: for each key, its row from the latest batch that updated it."""
    numbered = T.StructType([*schema.fields, NUMBER])
    log = _read(spark, f"{path}/updates", numbered)
    whole = _read(spark, f"{path}/complete", T.StructType([NUMBER])).agg(F.max(BATCH)).first()[0]
    if whole is not None:
        table = _read(spark, f"{path}/tables", numbered).where(F.col(BATCH) == whole)
        log = log.where(F.col(BATCH) > whole).union(table)
    payload = [c for c in schema.names if c not in keys]
    best = F.max(F.struct(F.col(BATCH), *[F.col(c) for c in payload])).alias("_best")
    return log.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)  # nothing written yet
