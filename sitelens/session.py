"""Session and checkpoint helpers.

Jobs never create their own cluster session; they take the caller's
``SparkSession``.  ``local_session`` exists for tests, benchmarks and the
command line on one machine.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

OWNED: ContextVar[list[str] | None] = ContextVar("folders that the innermost release_intermediates block deletes", default=None)


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "sitelens") -> SparkSession:
    """A single-machine session with adaptive execution and the UI switched off."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the folder must be configured (a shared file system); a
    local-mode session without one gets a fresh temporary folder so that
    tests and one-machine runs work.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...) "
            "so that iterative jobs can cut their lineage"
        )
    folder = tempfile.mkdtemp(prefix="sitelens-checkpoint-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint folder for job output."""
    root = checkpoint_dir(spark).rstrip("/")
    folder = f"{root}/{name}-{uuid.uuid4().hex}"
    if (owned := OWNED.get()) is not None:
        owned.append(folder)
    return folder


@contextmanager
def release_intermediates(spark: SparkSession) -> Iterator[None]:
    """Delete what the jobs called in this block have written under the checkpoint folder, once the block ends or fails.

    Jobs return lazy DataFrames that read these tables, so write or collect a
    result within the block.  Tables made before the block, by an outer block or by other
    runs stay, as does everything written to a path that the caller chose.
    """
    folders: list[str] = []
    token = OWNED.set(folders)
    try:
        yield
    finally:
        OWNED.reset(token)
        for folder in folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    Cuts the lineage like ``checkpoint()`` but computes ``df`` once (a
    reliable checkpoint of an unpersisted plan computes it twice), and the
    read-back carries real file sizes, so later joins can be planned from
    measured statistics.  Survives the loss of executors: the data sits in
    the shared folder, not in executor memory.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def run_concurrently(builders, max_workers: int = 4) -> list:
    """Call independent plan builders from several threads; results in order.

    Builders that run small Spark jobs while building (size checks,
    materialised intermediate tables) then share the cluster instead of
    waiting for each other; Spark schedules jobs from several threads side
    by side.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [pool.submit(copy_context().run, b) for b in builders]  # their tables belong to the caller's block
        return [f.result() for f in futures]


def compute_partitions(spark: SparkSession) -> int:
    """Partitions for stages whose cost is compute, not bytes (pair generation).

    Adaptive execution sizes shuffle partitions by bytes, which for a grid
    join (few input bytes, many distance evaluations per row) can collapse
    the work onto one core.  These stages use at least the session's shuffle
    partitions and the cluster's default parallelism.
    """
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(configured, spark.sparkContext.defaultParallelism)
