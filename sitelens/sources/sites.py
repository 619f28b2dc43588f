"""One typed table of points of interest from the four site sources.

Columns: poi_type, site_id, latitude, longitude, zip (text as loaded),
zip_num (the ZIP parsed as a number) and active (the site counts for
proximity features: operating colleges with both coordinates, hospitals and
police stations with status exactly 'OPEN', every school).
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.functions.numeric import parse_whole_number
from sitelens.session import scratch_path
from sitelens.sources.schemas import SCHEMAS
from sitelens.sources.tables import load_table, read_typed, table_path

OPEN_STATUS = "OPEN"
OPERATING = 1
SITE_COLUMNS = ["poi_type", "site_id", "latitude", "longitude", "zip", "zip_num", "active"]


def operating_college(c: DataFrame) -> F.Column:
    return (c.curroper == OPERATING) & c.latitude.isNotNull() & c.longitude.isNotNull()


def site_table(colleges: DataFrame, hospitals: DataFrame, police: DataFrame, schools: DataFrame) -> DataFrame:
    """All sites of the four sources, one row per input row."""
    school_type = (
        F.when(schools.sector == "PUBLIC", F.lit("public_school"))
        .when(schools.sector == "PRIVATE", F.lit("private_school"))
    )
    parts = [
        colleges.select(F.lit("college").alias("poi_type"), F.col("unitid").alias("site_id"), "latitude",
                        "longitude", "zip", F.coalesce(operating_college(colleges), F.lit(False)).alias("active")),
        hospitals.select(F.lit("hospital").alias("poi_type"), F.col("hospital_id").alias("site_id"), "latitude",
                         "longitude", "zip", F.coalesce(F.col("status") == OPEN_STATUS, F.lit(False)).alias("active")),
        police.select(F.lit("law_enforcement").alias("poi_type"), F.col("station_id").alias("site_id"), "latitude",
                      "longitude", "zip", F.coalesce(F.col("status") == OPEN_STATUS, F.lit(False)).alias("active")),
        schools.select(school_type.alias("poi_type"), F.col("school_id").alias("site_id"), "latitude",
                       "longitude", "zip", F.lit(True).alias("active")),
    ]
    sites = functools.reduce(DataFrame.unionByName, parts)
    return sites.withColumn("zip_num", parse_whole_number(F.col("zip"))).select(*SITE_COLUMNS)


def load_sites(spark: SparkSession, root: str) -> DataFrame:
    return site_table(*(load_table(spark, root, t) for t in ("colleges", "hospitals", "police_stations", "schools")))


def poi_source_load(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Read the four sources with declared types, write one site table, return it.

    The table is written as Parquet partitioned by ``poi_type`` to ``output``
    (default: a new folder under the session's checkpoint folder).
    """
    sources = [
        read_typed(spark, table_path(root, t), SCHEMAS[t])
        for t in ("colleges", "hospitals", "police_stations", "schools")
    ]
    sites = site_table(*sources)
    target = output or scratch_path(spark, "sites")
    sites.write.mode("errorifexists").partitionBy("poi_type").parquet(target)
    return spark.read.parquet(target).select(*SITE_COLUMNS)
