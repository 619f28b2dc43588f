"""ZIP and metro statistics, and their attachment to buildings.

``metro_stats`` holds several measures in long form: monthly unemployment
per metro, yearly median gross rent per rent area of a metro, yearly
per-capita income per core area.  ``zip_facts`` maps ZIPs to metros and
core areas and carries ZIP demographics.  ZIPs are matched as numbers
parsed from the text, so '02134' and '2134' meet while ZIP+4 and junk match
nothing.  These lookup tables are small and fixed in size; joins to them
broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.functions.numeric import parse_whole_number, round_half_up, safe_divide
from sitelens.operators.lookups import pivot_sum, unique_keys_only
from sitelens.operators.skew import join_dimension
from sitelens.sources.sites import load_sites
from sitelens.sources.tables import load_table

UNEMPLOYMENT = "unemployment_rate"
INCOME = "per_capita_income"
RENT_MEASURES = ("median_gross_rent_all_bedrooms", "median_gross_rent_no_bedrooms", "median_gross_rent_one_bedroom")
ONE_BEDROOM = "median_gross_rent_one_bedroom"
# The twelve-month feature period, June 2019 to May 2020, as (year, month) bounds.
PERIOD_START = (2019, 6)
PERIOD_END = (2020, 5)
FEATURE_YEAR = 2019

# Site kinds counted per ZIP: label in the long table -> (poi_type, wide column).
ZIP_KINDS = {
    "law_enforcement": ("law_enforcement", "law_enforcement_cnt"),
    "private_schools": ("private_school", "private_school_cnt"),
    "public_schools": ("public_school", "public_school_cnt"),
    "hospitals": ("hospital", "hospital_cnt"),
    "colleges": ("college", "college_cnt"),
}


def in_period(year: F.Column, month: F.Column, start=PERIOD_START, end=PERIOD_END) -> F.Column:
    """(year, month) within [start, end], written on the bare columns so filters push down."""
    (y0, m0), (y1, m1) = start, end
    if y0 == y1:
        return (year == y0) & month.between(m0, m1)
    middle = year.between(y0 + 1, y1 - 1) & month.between(1, 12)
    return ((year == y0) & month.between(m0, 12)) | middle | ((year == y1) & month.between(1, m1))


def period_rows(metro_stats: DataFrame) -> DataFrame:
    return metro_stats.where((F.col("measure") == UNEMPLOYMENT) & in_period(F.col("year"), F.col("month"))).select(
        "area_code", "year", "month", "value"
    )


def unemployment_by_metro(metro_stats: DataFrame) -> DataFrame:
    return period_rows(metro_stats).groupBy(F.col("area_code").alias("msa_code")).agg(
        round_half_up(F.avg("value"), 2).alias("avg_unemployment_rate_1y")
    )


def income_by_area(metro_stats: DataFrame, year: int = FEATURE_YEAR) -> DataFrame:
    rows = metro_stats.where((F.col("measure") == INCOME) & (F.col("year") == year)).select(
        F.col("area_code").alias("cbsa_code"), "value"
    )
    return unique_keys_only(rows, ["cbsa_code"], "value", out="per_capita_income")


def rent_by_metro_year(metro_stats: DataFrame) -> DataFrame:
    rows = metro_stats.where(F.col("measure").isin(list(RENT_MEASURES)))
    wide = rows.groupBy(F.col("area_code").alias("msa_code"), "year").pivot("measure", list(RENT_MEASURES)).agg(
        F.avg("value")
    )
    return wide.select("msa_code", "year", *[F.col(m).cast("double") for m in RENT_MEASURES])


def one_bedroom_rent(metro_stats: DataFrame, year: int = FEATURE_YEAR) -> DataFrame:
    return (
        metro_stats.where((F.col("measure") == ONE_BEDROOM) & (F.col("year") == year))
        .groupBy(F.col("area_code").alias("msa_code"))
        .agg(F.avg("value").alias(ONE_BEDROOM))
    )


def with_zip_num(df: DataFrame, zip_col: str = "zip") -> DataFrame:
    return df.withColumn("zip_num", parse_whole_number(F.col(zip_col)))


def parsed_incomes(zip_facts: DataFrame) -> DataFrame:
    return zip_facts.select(
        "zip", "cbsa_code",
        parse_whole_number(F.col("median_household_income")).alias("median_household_income"),
        parse_whole_number(F.col("median_family_income")).alias("median_family_income"),
    )


def zip_demographics(zip_facts: DataFrame) -> DataFrame:
    """One row per parsed ZIP: the largest of each income, age and population value."""
    z = with_zip_num(zip_facts).where(F.col("zip_num").isNotNull())
    return z.groupBy("zip_num").agg(
        F.max(parse_whole_number(F.col("median_household_income"))).alias("median_household_income"),
        F.max(parse_whole_number(F.col("median_family_income"))).alias("median_family_income"),
        F.max("median_age").alias("median_age"),
        F.max("population").alias("population"),
        F.max("population_density").alias("population_density"),
    )


def zip_metros(zip_facts: DataFrame) -> DataFrame:
    """Distinct (parsed ZIP, metro) pairs."""
    return with_zip_num(zip_facts).where(F.col("zip_num").isNotNull()).select("zip_num", "msa_code").distinct()


def zip_core_area(zip_facts: DataFrame) -> DataFrame:
    """Largest core-area code per parsed ZIP."""
    z = with_zip_num(zip_facts).where(F.col("zip_num").isNotNull())
    return z.groupBy("zip_num").agg(F.max("cbsa_code").alias("cbsa_code"))


def zip_main_metro(zip_facts: DataFrame) -> DataFrame:
    """One metro per parsed ZIP: that of its largest core area (largest metro on ties)."""
    z = with_zip_num(zip_facts).where(F.col("zip_num").isNotNull())
    best = z.groupBy("zip_num").agg(F.max(F.struct("cbsa_code", "msa_code")).alias("_m"))
    return best.select("zip_num", F.col("_m.msa_code").alias("msa_code"))


def zip_counts_long(sites: DataFrame) -> DataFrame:
    """(poi, zip, cnt): sites per kind and parsed ZIP, open or not; NULL ZIP is a group."""
    label = None
    for name, (poi_type, _) in ZIP_KINDS.items():
        cond = F.col("poi_type") == poi_type
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return (
        sites.withColumn("poi", label)
        .where(F.col("poi").isNotNull())
        .groupBy("poi", F.col("zip_num").alias("zip"))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def zip_counts_wide(sites: DataFrame) -> DataFrame:
    """One row per parsed ZIP (NULL included) with a count column per kind; absent kind -> NULL."""
    names = {name: col for name, (_, col) in ZIP_KINDS.items()}
    wide = pivot_sum(zip_counts_long(sites), "zip", "poi", list(ZIP_KINDS), "cnt", names)
    return wide.select("zip", *[F.col(c).cast("bigint") for c in names.values()])


def population_ratios(buildings_zip: DataFrame, demographics: DataFrame, counts: DataFrame) -> DataFrame:
    """Population per site of each kind for rows carrying ``zip_num``."""
    joined = join_dimension(buildings_zip, demographics.select("zip_num", "population"), ["zip_num"])
    joined = join_dimension(joined, counts.withColumnRenamed("zip", "zip_num").where(F.col("zip_num").isNotNull()),
                            ["zip_num"])
    per = {
        "population_per_public_school": "public_school_cnt",
        "population_per_private_school": "private_school_cnt",
        "population_per_hospital": "hospital_cnt",
        "population_per_college": "college_cnt",
        "population_per_law_enforcement": "law_enforcement_cnt",
    }
    return joined.withColumns(
        {out: round_half_up(safe_divide(F.col("population"), F.col(cnt)), 1) for out, cnt in per.items()}
    )


# Jobs -----------------------------------------------------------------------

def unemployment_period_rows(spark: SparkSession, root: str) -> DataFrame:
    """Monthly unemployment rows inside June 2019 to May 2020."""
    return period_rows(load_table(spark, root, "metro_stats"))


def unemployment_features(spark: SparkSession, root: str) -> DataFrame:
    """Mean unemployment rate per metro over the feature year, 2 places."""
    return unemployment_by_metro(load_table(spark, root, "metro_stats"))


def zip_cbsa_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """Largest core-area code per ZIP text."""
    return load_table(spark, root, "zip_facts").groupBy("zip").agg(F.max("cbsa_code").alias("cbsa_code"))


def income_features(spark: SparkSession, root: str) -> DataFrame:
    """2019 per-capita income of core areas with exactly one 2019 figure."""
    return income_by_area(load_table(spark, root, "metro_stats"))


def rent_features(spark: SparkSession, root: str) -> DataFrame:
    """Gross-rent medians averaged over a metro's rent areas, per metro and year."""
    return rent_by_metro_year(load_table(spark, root, "metro_stats"))


def zip_poi_counts(spark: SparkSession, root: str) -> DataFrame:
    """Site counts per kind and parsed ZIP, as a long table."""
    return zip_counts_long(load_sites(spark, root)).select("poi", "zip", "cnt")


def poi_per_zip(spark: SparkSession, root: str) -> DataFrame:
    """Site counts per parsed ZIP, one column per kind."""
    return zip_counts_wide(load_sites(spark, root))


def zip_income_parsing(spark: SparkSession, root: str) -> DataFrame:
    """ZIP income text parsed to whole numbers; unparsable -> NULL."""
    return parsed_incomes(load_table(spark, root, "zip_facts"))


def building_metro_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Metro unemployment, 2019 one-bedroom rent and core-area income per building and metro."""
    zf = load_table(spark, root, "zip_facts")
    ms = load_table(spark, root, "metro_stats")
    b = with_zip_num(load_table(spark, root, "buildings").select(F.col("id").alias("building_id"), "zip"))
    metros = zip_metros(zf)
    metro_facts = (
        metros.select("msa_code").distinct()
        .join(unemployment_by_metro(ms), "msa_code", "left")
        .join(one_bedroom_rent(ms), "msa_code", "left")
    )
    area = zip_core_area(zf).join(income_by_area(ms), "cbsa_code", "left").select("zip_num", "per_capita_income")
    out = join_dimension(b, metros, ["zip_num"])
    out = join_dimension(out, metro_facts, ["msa_code"])
    out = join_dimension(out, area, ["zip_num"])
    return out.select("building_id", "msa_code", "avg_unemployment_rate_1y", ONE_BEDROOM, "per_capita_income")


def building_zip_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """ZIP incomes, median age, population and density per building."""
    b = with_zip_num(load_table(spark, root, "buildings").select(F.col("id").alias("building_id"), "zip"))
    out = join_dimension(b, zip_demographics(load_table(spark, root, "zip_facts")), ["zip_num"])
    return out.select("building_id", "median_household_income", "median_family_income", "median_age",
                      "population", "population_density")


def population_per_poi(spark: SparkSession, root: str) -> DataFrame:
    """ZIP population per site of each kind, for every building."""
    b = with_zip_num(load_table(spark, root, "buildings").select(F.col("id").alias("building_id"), "zip"))
    out = population_ratios(b, zip_demographics(load_table(spark, root, "zip_facts")),
                            zip_counts_wide(load_sites(spark, root)))
    return out.select("building_id", "population_per_public_school", "population_per_private_school",
                      "population_per_hospital", "population_per_college", "population_per_law_enforcement")


def zip_crosswalk_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct ZIPs and ZIPs with several core areas in the ZIP facts."""
    zf = load_table(spark, root, "zip_facts")
    per_zip = zf.groupBy("zip").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("cbsa_code").alias("areas"))
    return per_zip.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_zips"),
        F.count(F.when(F.col("areas") >= 2, 1)).alias("multi_area_zips"),
    ).select("total_rows", "distinct_zips", "multi_area_zips",
             (F.col("total_rows") - F.col("distinct_zips")).alias("duplicate_rows"))


def income_duplicate_audit(spark: SparkSession, root: str) -> DataFrame:
    """Core areas with more than one 2019 per-capita income row."""
    ms = load_table(spark, root, "metro_stats")
    rows = ms.where((F.col("measure") == INCOME) & (F.col("year") == FEATURE_YEAR))
    return (
        rows.groupBy(F.col("area_code").alias("cbsa_code"))
        .agg(F.count(F.lit(1)).alias("row_count"), F.min("value").alias("min_value"), F.max("value").alias("max_value"))
        .where(F.col("row_count") >= 2)
    )


def rent_area_audit(spark: SparkSession, root: str) -> DataFrame:
    """Metro-years whose one-bedroom rent comes from several rows (rent areas)."""
    ms = load_table(spark, root, "metro_stats")
    return (
        ms.where(F.col("measure") == ONE_BEDROOM)
        .groupBy(F.col("area_code").alias("msa_code"), "year")
        .agg(F.count(F.lit(1)).alias("area_rows"), F.count_distinct("rent_area").alias("distinct_areas"))
        .where(F.col("area_rows") >= 2)
    )


def metro_market_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Per metro: ZIP count, mean feature-year unemployment and mean 2019 one-bedroom rent."""
    zf = load_table(spark, root, "zip_facts")
    ms = load_table(spark, root, "metro_stats")
    metros = zf.groupBy("msa_code").agg(F.count_distinct("zip").alias("zip_count"))
    return (
        metros.join(unemployment_by_metro(ms), "msa_code", "left")
        .join(one_bedroom_rent(ms), "msa_code", "left")
        .select("msa_code", "zip_count", "avg_unemployment_rate_1y", ONE_BEDROOM)
    )
