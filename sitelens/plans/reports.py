"""Reports on the development sample that help to choose features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitelens.plans.sample import development_sample

#: Numeric columns that identify or label a building.
NO_FEATURES = ("vendor_id", "buildingid", "property_pricingtier_num", "inferred_building_class_num")
CLASS = "inferred_building_class"


def numeric_features(samples: DataFrame) -> list[str]:
    return [f.name for f in samples.schema if isinstance(f.dataType, T.NumericType) and f.name not in NO_FEATURES]


def feature_report(samples: DataFrame) -> DataFrame:
    """Rows, values, mean, spread and range of every numeric feature per class; NULL is a class too.

    Each row becomes one short row per feature, which the tasks aggregate
    before anything is shuffled: features times classes rows per task.
    """
    values = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in numeric_features(samples)])
    long = samples.select(CLASS, F.inline(values))
    return long.groupBy("feature", CLASS).agg(
        F.count("*").alias("row_count"), F.count("value").alias("value_count"), F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("stddev_value"), F.min("value").alias("min_value"), F.max("value").alias("max_value"))


def sample_feature_report(spark: SparkSession, root: str) -> DataFrame:
    """Coverage, mean and spread of the development sample's numeric features per vendor class."""
    return feature_report(development_sample(spark, root))
