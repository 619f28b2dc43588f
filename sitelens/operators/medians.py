"""Group medians that stay exact without gathering a group into one task.

Spark's ``median`` keeps every distinct value of a group in one task's
memory for the final merge; one group (a state) may hold a third of all
rows.  ``group_medians`` instead narrows down the middle ranks with a sketch,
using only partial aggregations:

1. per group and column: count, min and max;
2. while a target rank sits in a value interval holding more than
   ``exact_rows`` values: a quantile sketch of the interval names two values
   around the rank, and one pass counts exactly what lies below, at, between
   and above them.  The part that contains the rank is kept, narrowed to its own
   min and max.  The passes depend on the number of values, not on their spread;
3. rank the at most ``exact_rows`` values left in each interval with a
   window and pick the target rank.  An interval whose min equals its max
   needs no ranking.

Each pass scans the (long-format) input; the small per-target tables
are written to the checkpoint folder between passes.  The median is the mean of the two middle
values for an even count.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitelens.functions.numeric import round_half_up, safe_divide
from sitelens.operators.skew import join_dimension
from sitelens.session import checkpoint_dir, materialize

_G, _F, _V, _K = "_g", "_f", "_v", "_k"
SKETCH_ACCURACY = 10  # ranks of the sketch are off by at most a tenth of a bucket


def long_values(df: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """(_g struct of the group columns, _f column index, _v double) for non-NULL values."""
    pairs = F.array(*[F.struct(F.lit(i).alias(_F), F.col(c).cast("double").alias(_V)) for i, c in enumerate(value_cols)])
    return (
        df.select(F.struct(*[F.col(c) for c in group_cols]).alias(_G), F.explode(pairs).alias("_p"))
        .select(_G, f"_p.{_F}", f"_p.{_V}")
        .where(F.col(_V).isNotNull() & ~F.isnan(F.col(_V)))
    )


def _targets(values: DataFrame) -> DataFrame:
    stats = values.groupBy(_G, _F).agg(
        F.count(F.lit(1)).alias("_n"), F.min(_V).alias("_lo"), F.max(_V).alias("_hi")
    )
    ranks = F.array_distinct(
        F.array(((F.col("_n") + 1) / 2).cast("long"), (F.col("_n") / 2).cast("long") + 1)
    )
    return stats.select(
        _G, _F, F.explode(ranks).alias(_K), "_lo", "_hi", F.lit(0).cast("long").alias("_below"),
        F.col("_n").alias("_cnt"),
    )


def _in_interval(values: DataFrame, targets: DataFrame, *columns: str) -> DataFrame:
    t = targets.select(_G, _F, _K, "_lo", "_hi", "_below", *columns)
    return values.join(t, [_G, _F]).where((F.col(_V) >= F.col("_lo")) & (F.col(_V) <= F.col("_hi")))


def _refine(values: DataFrame, targets: DataFrame, buckets: int) -> DataFrame:
    # A sketch of the interval gives two of its values that most likely enclose the wanted rank.
    quantiles = F.percentile_approx(_V, [i / buckets for i in range(buckets + 1)], SKETCH_ACCURACY * buckets)
    place = (F.col(_K) - F.col("_below")) / F.col("_cnt") * buckets
    first = F.greatest(F.floor(place - 0.5), F.lit(0)).cast("int")
    last = F.least(F.ceil(place + 0.5), F.lit(buckets)).cast("int")
    enclosed = _in_interval(values, targets, "_cnt").groupBy(_G, _F, _K, "_lo", "_hi", "_below", "_cnt").agg(
        quantiles.alias("_q")).withColumns({"_from": F.get("_q", first), "_to": F.get("_q", last)})
    sel = _in_interval(values, materialize(enclosed.drop("_q"), "median-bounds"), "_from", "_to")

    # Counting the values below, at, between and above the two decides exactly, however good the sketch was.
    v = F.col(_V)
    b = (F.when(v < F.col("_from"), 0).when(v == F.col("_from"), 1).when(v < F.col("_to"), 2)
         .when(v == F.col("_to"), 3).otherwise(4))
    hist = sel.withColumn("_b", b).groupBy(_G, _F, _K, "_below", "_b").agg(
        F.count(F.lit(1)).alias("_c"), F.min(_V).alias("_bmin"), F.max(_V).alias("_bmax")
    )
    w = Window.partitionBy(_G, _F, _K).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("_before", F.coalesce(F.sum("_c").over(w), F.lit(0)))
    start = F.col("_below") + F.col("_before")
    return hist.where((start < F.col(_K)) & (F.col(_K) <= start + F.col("_c"))).select(
        _G, _F, _K, F.col("_bmin").alias("_lo"), F.col("_bmax").alias("_hi"),
        start.cast("long").alias("_below"), F.col("_c").alias("_cnt"),
    )


def group_medians(
    df: DataFrame,
    group_cols: Sequence[str],
    value_cols: Sequence[str],
    *,
    buckets: int = 1024,
    exact_rows: int = 200_000,
    prefix: str = "median_",
) -> DataFrame:
    """Exact median of each of ``value_cols`` per group (NULLs skipped).

    One row per distinct group of ``df`` (NULL group values form groups);
    ``<prefix><column>`` is NULL when the group has no value.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    values = long_values(df, group_cols, value_cols)
    targets = materialize(_targets(values), "median-targets")

    settled: list[DataFrame] = []
    while True:  # each round keeps about 2 in ``buckets`` of an interval's values, or a single one, so it ends
        single = F.col("_lo") == F.col("_hi")
        settled.append(targets.where(single).select(_G, _F, _K, F.col("_lo").alias("_value")))
        open_ = targets.where(~single)
        big = open_.where(F.col("_cnt") > F.lit(exact_rows))
        small = open_.where(F.col("_cnt") <= F.lit(exact_rows))
        ranked = _in_interval(values, small).withColumn(
            "_rn", F.row_number().over(Window.partitionBy(_G, _F, _K).orderBy(_V))
        )
        settled.append(
            ranked.where(F.col("_rn") == F.col(_K) - F.col("_below")).select(_G, _F, _K, F.col(_V).alias("_value"))
        )
        if big.isEmpty():
            break
        targets = materialize(_refine(values, big, buckets), "median-targets")

    picked = functools.reduce(DataFrame.unionByName, settled)
    medians = picked.groupBy(_G, _F).agg(F.avg("_value").alias("_m"))
    wide = medians.groupBy(_G).pivot(_F, list(range(len(value_cols)))).agg(F.first("_m"))
    groups = df.select(F.struct(*[F.col(c) for c in group_cols]).alias(_G)).distinct()
    out = groups.join(wide, _G, "left")
    return out.select(
        *[F.col(f"{_G}.{c}").alias(c) for c in group_cols],
        *[F.col(f"`{i}`").cast("double").alias(f"{prefix}{c}") for i, c in enumerate(value_cols)],
    )


def approx_group_medians(
    df: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str], accuracy: int = 10_000,
    prefix: str = "approx_median_",
) -> DataFrame:
    """Approximate medians with a bounded-memory sketch per group.

    The returned value is one of the group's values whose rank is within
    ``count / accuracy`` of the middle rank.
    """
    return df.groupBy(*group_cols).agg(
        *[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(f"{prefix}{c}") for c in value_cols]
    )


def ratio_to_group_median(
    df: DataFrame,
    group_cols: Sequence[str],
    value_cols: Sequence[str],
    medians: DataFrame,
    *,
    median_prefix: str = "median_",
    ratio_prefix: str = "ratio_",
    scale: int = 2,
    keep_medians: bool = False,
) -> DataFrame:
    """Append ``<ratio_prefix><column>`` = value / group median, rounded to ``scale``.

    NULL when the value or the median is NULL or the median is 0; a NULL
    group never matches a median.  ``medians`` has one row per group, so the
    join adds no rows; it is broadcast after a size check.  The medians are
    written once first, so the size check and the join read the small
    result instead of each recomputing the median passes.
    """
    med = materialize(
        medians.select(*group_cols, *[F.col(f"{median_prefix}{c}") for c in value_cols]), "group-medians"
    )
    joined = join_dimension(df, med, list(group_cols), "left")
    ratios = [
        round_half_up(safe_divide(F.col(c), F.col(f"{median_prefix}{c}")), scale).alias(f"{ratio_prefix}{c}")
        for c in value_cols
    ]
    keep = [F.col(f"{median_prefix}{c}") for c in value_cols] if keep_medians else []
    return joined.select(*df.columns, *keep, *ratios)
