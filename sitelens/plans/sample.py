"""The end-to-end model-development sample.

``feature_table`` assembles one row per sampled building (a building with a
vendor record) with 104 columns: identity and labels, college, hospital,
police and school proximity, metro and ZIP economics, population per site,
deal volume and means, walkability.  ``development_sample`` appends 28
ratios of a feature to its state's exact median.

Choices the feature definitions leave open:

* a ZIP in several metros uses the metro of its largest core area, so each
  building stays one row;
* tenure runs from ``as_of`` (default 2022-07-01) with the default sign
  (negative months for past deals);
* a state median of 0 counts as missing, and a NULL state has no median.

The profile and the feature table are written to the checkpoint folder and
read back: each feeds many consumers, and the cut keeps plans small and
recovery cheap.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.functions.numeric import null_if_zero, round_half_up, sentinel_to_null
from sitelens.operators.medians import approx_group_medians, group_medians, ratio_to_group_median
from sitelens.operators.skew import join_dimension
from sitelens.plans import area, deals, proximity, vendor
from sitelens.session import checkpoint_dir, materialize, run_concurrently
from sitelens.sources.sites import site_table
from sitelens.sources.tables import load_table, read_typed, table_path
from sitelens.sources.schemas import SCHEMAS

SCORES = ("walk_score", "transit_score", "bike_score")

IDENTITY = [
    "vendor_id", "buildingid", "property_pricingtier", "property_pricingtier_num", "inferred_building_class",
    "inferred_building_class_num", "state", "building_age", "units", "webpage_available", "enrollment_status",
    "territory", "building_activation_date",
]
COLLEGE = [
    "closest_college_km", "college_cnt_2km", "college_cnt_10km", "college_cnt_25km", "college_cnt_50km",
    "graduate_deg_uni_cnt_2km", "graduate_deg_uni_cnt_10km", "graduate_deg_uni_cnt_25km", "graduate_deg_uni_cnt_50km",
    "bachelors_deg_uni_cnt_2km", "bachelors_deg_uni_cnt_10km", "bachelors_deg_uni_cnt_25km",
    "bachelors_deg_uni_cnt_50km", "small_college_cnt_10km", "medium_college_cnt_10km", "large_college_cnt_10km",
    "avg_college_cost_2km", "avg_college_cost_5km", "avg_college_cost_10km", "avg_college_cost_50km",
    "avg_college_completion_rate_5km", "avg_college_completion_rate_10km", "avg_college_completion_rate_50km",
]
ECONOMY = ["avg_unemployment_rate_1y", "median_gross_rent_one_bedroom", "per_capita_income",
           "median_household_income", "median_family_income"]
HOSPITAL = [
    "closest_hospital_km", "hospital_cnt_2km", "hospital_cnt_5km", "hospital_cnt_10km", "hospital_cnt_50km",
    "general_acute_care_hospital_cnt_2km", "general_acute_care_hospital_cnt_5km",
    "general_acute_care_hospital_cnt_10km", "government_hospital_cnt_2km", "government_hospital_cnt_5km",
    "government_hospital_cnt_10km", "hospital_avg_beds_2km", "hospital_avg_beds_5km", "hospital_avg_beds_10km",
]
POLICE = ["closest_law_enforcement_km", "law_enforcement_cnt_2km", "law_enforcement_cnt_5km",
          "law_enforcement_cnt_10km"]
SCHOOL = proximity.SCHOOL_COLUMNS
POPULATION = ["median_age", "population_density", "population_per_public_school", "population_per_private_school",
              "population_per_hospital", "population_per_college", "population_per_law_enforcement"]
DEAL_VOLUME = ["cnt_deals", "cnt_default_deals", "cnt_closed_deals", "us_citizen_deals_cnt", "min_deal_created",
               "months_active", "closed_deal_ratio", "cnt_deals_norm", "cnt_defaulted_deals_norm",
               "cnt_closed_deals_norm", "us_citizen_deals_cnt_norm"]
DEAL_MEANS = ["avg_gross_monthly_rent", "avg_months_covered", "avg_landlord_security_deposit",
              "avg_cotenants_for_allocation", "avg_claims_paid_ratio", "avg_applicant_annual_income_stated",
              "avg_applicant_annual_income_actual", "avg_applicant_age", "avg_credit_score",
              "avg_rent_over_income_actual", "avg_rent_over_income_stated", "student_ratio", "employed_ratio",
              "self_employed_ratio"]
FEATURE_COLUMNS = (IDENTITY + COLLEGE + ECONOMY + HOSPITAL + POLICE + SCHOOL + POPULATION + DEAL_VOLUME
                   + DEAL_MEANS + list(SCORES))

# Features expressed as a ratio to their state's median, in output order.
RATIO_COLUMNS = [
    "closest_college_km", "college_cnt_50km", "avg_college_cost_50km", "avg_college_completion_rate_50km",
    "avg_unemployment_rate_1y", "median_gross_rent_one_bedroom", "per_capita_income", "median_household_income",
    "closest_hospital_km", "hospital_cnt_50km", "hospital_avg_beds_10km", "law_enforcement_cnt_10km",
    "closest_private_school_km", "closest_public_school_km", "closest_private_elem_school_km",
    "closest_public_elem_school_km", "private_school_cnt_10km", "public_school_cnt_10km", "median_age",
    "population_density", "avg_gross_monthly_rent", "avg_cotenants_for_allocation",
    "avg_applicant_annual_income_stated", "avg_applicant_annual_income_actual", "avg_credit_score",
    "walk_score", "transit_score", "bike_score",
]
# Further state medians computed alongside, without a published ratio.
EXTRA_MEDIAN_COLUMNS = ["closed_deal_ratio", "cnt_closed_deals_norm", "avg_rent_over_income_actual",
                        "avg_rent_over_income_stated", "student_ratio", "employed_ratio", "self_employed_ratio"]
SAMPLE_COLUMNS = FEATURE_COLUMNS + [f"ratio_state_median_{c}" for c in RATIO_COLUMNS]
TABLES = ("vendor_matches", "buildings", "deals", "applications", "claims", "colleges", "hospitals",
          "police_stations", "schools", "zip_facts", "metro_stats")


@dataclass(frozen=True)
class SampleConfig:
    as_of: dt.date = deals.AS_OF
    as_of_year: int = vendor.AS_OF_YEAR
    positive_tenure: bool = False


def load_inputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: load_table(spark, root, t) for t in TABLES}


def sampled_profile(t: dict[str, DataFrame], cfg: SampleConfig) -> DataFrame:
    latest = vendor.latest_vendor_records(t["vendor_matches"])
    prof = vendor.profile_from(latest, t["buildings"], cfg.as_of_year, extra=SCORES)
    return prof.withColumns({s: sentinel_to_null(F.col(s)) for s in SCORES})


def unmatched_profile(t: dict[str, DataFrame], cfg: SampleConfig) -> DataFrame:
    """The profile of the buildings without a vendor record; their vendor columns are NULL."""
    rest = t["buildings"].join(t["vendor_matches"], F.col("source_id") == F.col("building_source_id"), "left_anti")
    return sampled_profile(t | {"vendor_matches": rest.select(
        F.col("source_id").alias("building_source_id"),
        *[F.lit(None).cast(t["vendor_matches"].schema[c].dataType).alias(c) for c in vendor.VENDOR_COLUMNS])}, cfg)


def deal_block(t: dict[str, DataFrame], profile: DataFrame, cfg: SampleConfig) -> DataFrame:
    """Deal volume, tenure rates and rounded deal means keyed by buildings.id.

    One pass over the deal summary: the sampled profile (one row per
    building) stands for the buildings table, so one join keeps the sampled
    buildings and adds their units, and every derived column is an
    expression on the same rows; the deal aggregation (the largest input)
    runs once.
    """
    summary = deals.deal_summary(profile.select("id", "units"), t["deals"], t["applications"], t["claims"],
                                 building_columns=("units",))
    s = deals.with_tenure_rates(summary, cfg.as_of, positive=cfg.positive_tenure)
    two = [c for c in DEAL_MEANS if c not in ("avg_rent_over_income_actual", "avg_rent_over_income_stated")]
    return s.select(
        "building_id", "cnt_deals", "cnt_default_deals", "cnt_closed_deals", "us_citizen_deals_cnt",
        "min_deal_created", *[round_half_up(F.col(c), 2).alias(c) for c in two],
        *deals.TENURE_COLUMNS, *deals.rent_over_income_columns(),
    )


def area_block(t: dict[str, DataFrame], profile: DataFrame) -> DataFrame:
    """Metro and ZIP economics and population per site, keyed by buildingid."""
    zf, ms = t["zip_facts"], t["metro_stats"]
    b = area.with_zip_num(profile.select("buildingid", "zip"))
    metro = (
        area.zip_main_metro(zf)
        .join(area.unemployment_by_metro(ms), "msa_code", "left")
        .join(area.one_bedroom_rent(ms), "msa_code", "left")
        .join(area.zip_core_area(zf).join(area.income_by_area(ms), "cbsa_code", "left")
              .select("zip_num", "per_capita_income"), "zip_num", "full")
        .select("zip_num", "avg_unemployment_rate_1y", area.ONE_BEDROOM, "per_capita_income")
    )
    sites = site_table(t["colleges"], t["hospitals"], t["police_stations"], t["schools"])
    demo = area.zip_demographics(zf)
    out = join_dimension(b, metro, ["zip_num"])
    out = join_dimension(out, demo, ["zip_num"])
    counts = area.zip_counts_wide(sites).withColumnRenamed("zip", "zip_num").where(F.col("zip_num").isNotNull())
    out = join_dimension(out, counts, ["zip_num"])
    per = {
        "population_per_public_school": "public_school_cnt",
        "population_per_private_school": "private_school_cnt",
        "population_per_hospital": "hospital_cnt",
        "population_per_college": "college_cnt",
        "population_per_law_enforcement": "law_enforcement_cnt",
    }
    out = out.withColumns(
        {o: round_half_up(F.try_divide(F.col("population").cast("double"), F.col(c).cast("double")), 1)
         for o, c in per.items()}
    )
    return out.select("buildingid", *ECONOMY, *POPULATION)


def build_feature_table(t: dict[str, DataFrame], cfg: SampleConfig = SampleConfig(),
                        profile: DataFrame | None = None) -> DataFrame:
    """The 104-column per-building feature table, written to the checkpoint folder.

    ``profile`` has the buildings to describe, as ``sampled_profile`` returns
    them; without it they are the sampled ones.
    """
    spark = t["buildings"].sparkSession
    checkpoint_dir(spark)
    profile = materialize(sampled_profile(t, cfg) if profile is None else profile, "profile")
    ents = profile.select("buildingid", "latitude", "longitude")
    key = "buildingid"
    # The proximity builds and the area block (whose lookup size checks run
    # eagerly) are independent; building them side by side overlaps their jobs.
    college, hospital, police, school, area_features = run_concurrently([
        lambda: proximity.college_features_for(ents, key, t["colleges"], COLLEGE),
        lambda: proximity.hospital_features_for(ents, key, t["hospitals"]),
        lambda: proximity.police_features_for(ents, key, t["police_stations"]),
        lambda: proximity.school_features_for(ents, key, t["schools"]),
        lambda: area_block(t, profile),
    ], max_workers=5)
    deal = deal_block(t, profile, cfg)
    out = (
        profile.join(college, key, "left")
        .join(hospital, key, "left")
        .join(police, key, "left")
        .join(school, key, "left")
        .join(area_features, key, "left")
        .join(deal, profile.id == deal.building_id, "left")
    )
    return materialize(out.select(*FEATURE_COLUMNS), "feature-table")


MEDIAN_COLUMNS = RATIO_COLUMNS + EXTRA_MEDIAN_COLUMNS


def state_feature_medians(features: DataFrame) -> DataFrame:
    """Exact median of each of the 35 median columns per state; a zero median is NULL.

    A NULL state has no median (its buildings never get a ratio), so it has no row.
    """
    medians = group_medians(features.where(F.col("state").isNotNull()), ["state"], MEDIAN_COLUMNS,
                            prefix="state_median_")
    return medians.select(
        "state", *[null_if_zero(F.col(f"state_median_{c}")).alias(f"state_median_{c}") for c in MEDIAN_COLUMNS]
    )


def with_state_ratios(features: DataFrame, medians: DataFrame | None = None) -> DataFrame:
    """Append the 28 ratios to the state median (exact medians, 0 counts as missing).

    ``medians``, as from ``state_feature_medians``, may stem from other buildings.
    """
    medians = state_feature_medians(features) if medians is None else medians
    return ratio_to_group_median(
        features, ["state"], RATIO_COLUMNS, medians, median_prefix="state_median_",
        ratio_prefix="ratio_state_median_",
    )


# Jobs ------------------------------------------------------------------------

def building_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The 104-column feature table of the sampled buildings."""
    return build_feature_table(load_inputs(spark, root))


def development_sample(spark: SparkSession, root: str, cfg: SampleConfig = SampleConfig()) -> DataFrame:
    """One 132-column model-development row per sampled building."""
    return with_state_ratios(build_feature_table(load_inputs(spark, root), cfg)).select(*SAMPLE_COLUMNS)


def state_median_ratios(spark: SparkSession, root: str) -> DataFrame:
    """The 28 state-median ratios per sampled building."""
    out = with_state_ratios(build_feature_table(load_inputs(spark, root)))
    return out.select("buildingid", "state", *[f"ratio_state_median_{c}" for c in RATIO_COLUMNS])


def sample_state_medians(spark: SparkSession, root: str) -> DataFrame:
    """The 35 exact per-state medians of the sample features behind the state ratios."""
    return state_feature_medians(build_feature_table(load_inputs(spark, root)))


def deal_features(spark: SparkSession, root: str) -> DataFrame:
    """The eighteen unrounded deal aggregates per sampled building."""
    t = load_inputs(spark, root)
    profile = sampled_profile(t, SampleConfig()).select("id", "buildingid")
    summary = deals.deal_summary(profile, t["deals"], t["applications"], t["claims"], building_columns=("buildingid",))
    cols = ["cnt_deals", "cnt_default_deals", "cnt_closed_deals", "us_citizen_deals_cnt", "min_deal_created",
            "avg_monthly_rent", "avg_gross_monthly_rent", "avg_months_covered", "avg_landlord_security_deposit",
            "avg_cotenants_for_allocation", "avg_claims_paid_ratio", "avg_applicant_annual_income_stated",
            "avg_applicant_annual_income_actual", "avg_applicant_age", "avg_credit_score", "student_ratio",
            "employed_ratio", "self_employed_ratio"]
    return summary.select("buildingid", *cols)


def _buildings_with_scores(spark: SparkSession, root: str, as_of_year: int = vendor.AS_OF_YEAR) -> DataFrame:
    b = load_table(spark, root, "buildings")
    return b.select(
        "source_id", "state", "units", (F.lit(as_of_year) - F.col("year_built")).cast("int").alias("building_age"),
        *[sentinel_to_null(F.col(s)).alias(s) for s in SCORES],
    )


def walk_scores_clean(spark: SparkSession, root: str) -> DataFrame:
    """Walk, transit and bike scores with the missing-value sentinel -1 as NULL."""
    return _buildings_with_scores(spark, root).select("source_id", *SCORES)


MEDIAN_INPUTS = ["units", "building_age", *SCORES]


def state_medians(spark: SparkSession, root: str) -> DataFrame:
    """Exact per-state medians of units, age and scores; a zero median is NULL."""
    med = group_medians(_buildings_with_scores(spark, root), ["state"], MEDIAN_INPUTS, prefix="m_")
    return med.select("state", *[null_if_zero(F.col(f"m_{c}")).alias(f"state_median_{c}") for c in MEDIAN_INPUTS])


def walkability_state_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Each building's scores as a ratio to its state's median, 2 places."""
    b = _buildings_with_scores(spark, root)
    med = group_medians(b, ["state"], list(SCORES), prefix="m_")
    med = med.select("state", *[null_if_zero(F.col(f"m_{c}")).alias(f"m_{c}") for c in SCORES])
    out = ratio_to_group_median(b, ["state"], list(SCORES), med, median_prefix="m_",
                                ratio_prefix="ratio_state_median_")
    return out.select("source_id", "state", *[f"ratio_state_median_{c}" for c in SCORES])


def approx_state_medians(spark: SparkSession, root: str) -> DataFrame:
    """Approximate per-state medians of units and scores (bounded-memory sketch)."""
    b = _buildings_with_scores(spark, root)
    return approx_group_medians(b, ["state"], ["units", *SCORES]).select(
        "state", *[F.col(f"approx_median_{c}").cast("double") for c in ["units", *SCORES]]
    )


def typed_source_read(spark: SparkSession, root: str) -> DataFrame:
    """The building table read with its declared schema; a type mismatch fails the read."""
    b = read_typed(spark, table_path(root, "buildings"), SCHEMAS["buildings"])
    return b.select("id", "source_id", "latitude", "longitude", "zip", "state", "year_built", "units", "website",
                    "enrollment_status", "territory", "building_activation_date", "landlord_source_id")
