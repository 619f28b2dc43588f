"""Vendor records and the building sample.

The sample is every building that has a vendor record.  Its vendor labels
(pricing tier and A-D class) come from the building's most recently updated
record; a record without an update time is treated as the most recent, and
equal times go to the lowest vendor id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.functions.codes import ordinal_encode, presence_flag
from sitelens.operators.latest import latest_per_key
from sitelens.session import materialize
from sitelens.sources.tables import load_table

AS_OF_YEAR = 2022
VENDOR_COLUMNS = ["vendor_id", "last_date_updated", "pricing_tier", "building_class"]


def latest_vendor_records(vendor_matches: DataFrame) -> DataFrame:
    """One row per building_source_id with its latest vendor record."""
    return latest_per_key(vendor_matches, ["building_source_id"], "last_date_updated", "vendor_id", VENDOR_COLUMNS)


def encode_labels(df: DataFrame) -> DataFrame:
    """Distinct (vendor, tier, class) with tier and class letters A-D as 1-4."""
    return df.select("vendor_id", "pricing_tier", "building_class").distinct().select(
        "vendor_id",
        "pricing_tier",
        ordinal_encode(F.col("pricing_tier")).alias("pricing_tier_num"),
        "building_class",
        ordinal_encode(F.col("building_class")).alias("building_class_num"),
    )


PROFILE_COLUMNS = [
    "vendor_id", "buildingid", "property_pricingtier", "property_pricingtier_num", "inferred_building_class",
    "inferred_building_class_num", "latitude", "longitude", "zip", "state", "building_age", "units",
    "webpage_available", "enrollment_status", "territory", "building_activation_date", "landlord_source_id", "id",
]


def profile_from(latest: DataFrame, buildings: DataFrame, as_of_year: int = AS_OF_YEAR,
                 extra: tuple[str, ...] = ()) -> DataFrame:
    """Join latest vendor records to buildings and derive the profile columns.

    ``extra`` names further building columns to carry along (e.g. scores).
    """
    b = buildings.alias("b")
    v = latest.alias("v")
    joined = v.join(b, F.col("v.building_source_id") == F.col("b.source_id"))
    return joined.select(
        F.col("v.vendor_id").alias("vendor_id"),
        F.col("b.source_id").alias("buildingid"),
        F.col("v.pricing_tier").alias("property_pricingtier"),
        ordinal_encode(F.col("v.pricing_tier")).alias("property_pricingtier_num"),
        F.col("v.building_class").alias("inferred_building_class"),
        ordinal_encode(F.col("v.building_class")).alias("inferred_building_class_num"),
        F.col("b.latitude"), F.col("b.longitude"), F.col("b.zip"), F.col("b.state"),
        (F.lit(as_of_year) - F.col("b.year_built")).cast("int").alias("building_age"),
        F.col("b.units"),
        presence_flag(F.col("b.website")).alias("webpage_available"),
        F.col("b.enrollment_status"), F.col("b.territory"), F.col("b.building_activation_date"),
        F.col("b.landlord_source_id"), F.col("b.id"),
        *[F.col(f"b.{c}") for c in extra],
    )


def sampled_landlords(landlords: DataFrame, buildings: DataFrame, vendor_matches: DataFrame) -> DataFrame:
    """Landlords owning at least one building that has a vendor record."""
    matched_sources = vendor_matches.select(F.col("building_source_id").alias("source_id")).distinct()
    owners = (
        buildings.join(matched_sources, "source_id", "left_semi")
        .select(F.col("landlord_source_id").alias("source_id"))
        .where(F.col("source_id").isNotNull())
        .distinct()
    )
    return landlords.join(owners, "source_id", "left_semi").select(
        "source_id", "state", presence_flag(F.col("phone_number")).alias("phone_available")
    )


# Jobs -----------------------------------------------------------------------

def latest_vendor_match(spark: SparkSession, root: str) -> DataFrame:
    """Each building's most recently updated vendor record, tier and class unchanged."""
    return latest_vendor_records(load_table(spark, root, "vendor_matches"))


def building_profile(spark: SparkSession, root: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """The sample: buildings with a latest vendor record, encoded labels, location, age, size, status."""
    latest = latest_vendor_records(load_table(spark, root, "vendor_matches"))
    return profile_from(latest, load_table(spark, root, "buildings"), as_of_year).select(*PROFILE_COLUMNS)


def landlord_profile(spark: SparkSession, root: str) -> DataFrame:
    """State and phone-availability flag of landlords owning a sampled building."""
    return sampled_landlords(
        load_table(spark, root, "landlords"), load_table(spark, root, "buildings"),
        load_table(spark, root, "vendor_matches"),
    )


def pricing_tier_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Vendor tier and class letters A-D as ordinals 1-4, anything else NULL."""
    return encode_labels(load_table(spark, root, "vendor_matches"))


def vendor_choice_audit(vendor_matches: DataFrame) -> DataFrame:
    """Per building with vendor rows: how contested its latest-record choice is.

    Copies of a (building, vendor) row collapse to one record first.
    ``records_at_top`` counts the records sharing the winning rank (every
    NULL-time record when there is one, else the records at the latest
    time); above 1 the lowest vendor id decided (``tie_broken``).
    ``distinct_classes`` above 1 means the building's records disagree on
    the class label.  All three steps are aggregations combined map-side
    (no window, no collected lists).  The per-record table feeds two of
    them, so it is written once and the vendor rows are read once.
    """
    records = materialize(
        vendor_matches.groupBy("building_source_id", "vendor_id").agg(
            F.count(F.lit(1)).alias("_rows"),
            F.max("last_date_updated").alias("_t"),
            F.max("building_class").alias("_class"),
        ),
        "vendor-records",
    )
    top = (
        records.groupBy("building_source_id", "_t")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("building_source_id")
        .agg(F.max(F.struct(F.col("_t").isNull().alias("_null"), F.col("_t"), F.col("_n"))).alias("_top"))
    )
    per_building = records.groupBy("building_source_id").agg(
        F.sum("_rows").alias("vendor_rows"),
        F.count(F.lit(1)).alias("vendor_records"),
        F.count(F.when(F.col("_t").isNull(), 1)).alias("null_time_records"),
        F.count_distinct("_class").alias("distinct_classes"),
    )
    return per_building.join(top, "building_source_id").select(
        "building_source_id", "vendor_rows", "vendor_records", "null_time_records",
        F.col("_top._n").alias("records_at_top"),
        (F.col("_top._n") > 1).alias("tie_broken"),
        "distinct_classes",
    )


def vendor_match_tie_audit(spark: SparkSession, root: str) -> DataFrame:
    """Vendor rows, records, NULL-time records, tied top records and class disagreement per building."""
    return vendor_choice_audit(load_table(spark, root, "vendor_matches"))
