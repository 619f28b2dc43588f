"""Point-of-interest proximity features per building.

Distances are great-circle km rounded to 2 places; "within R" means the
rounded distance is at most R.  Feature lists below are data: name, radius,
site condition.  Each list is evaluated in one pass over the sites within its
largest radius and the nearest ones, however far.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.functions.codes import bucket_codes, predicate_flag
from sitelens.functions.numeric import safe_divide
from sitelens.operators.grid import distance_pairs
from sitelens.operators.medians import group_medians
from sitelens.operators.nearest import nearest_by_category
from sitelens.operators.proximity import Count, Mean, Nearest, proximity_features
from sitelens.plans.area import with_zip_num
from sitelens.session import materialize, run_concurrently
from sitelens.sources.sites import OPEN_STATUS, operating_college
from sitelens.sources.tables import load_table

# College size and setting buckets of the size-and-setting code (ccsizset).
COLLEGE_SIZE = {
    "small": (1, 2, 6, 7, 8, 9, 10, 11),
    "medium": (3, 12, 13, 14),
    "large": (4, 5, 15, 16, 17),
}
COLLEGE_SETTING = {
    "nonresidential": (6, 9, 12, 15),
    "residential": (7, 10, 13, 16),
    "highly residential": (8, 11, 14, 17),
}
# Highest degree awarded (highdeg): 4 graduate, 3 bachelor, 2 or less other.
GENERAL_ACUTE_CARE = "GENERAL ACUTE CARE"
GOVERNMENT_OWNER = "%GOVERNMENT%"
PUBLIC_ELEMENTARY_LEVELS = ("ELEMENTARY", "PREKINDERGARTEN")
PRIVATE_ELEMENTARY_LEVEL = "1"
ELEMENTARY = "ELEMENTARY"

COLLEGE_COUNT_RADII = (1, 2, 5, 10, 25, 50, 75)
DEGREE_RADII = (1, 2, 5, 10, 25, 50)
SIZE_RADII = (1, 2, 5, 10)
COLLEGE_MEAN_RADII = (1, 2, 5, 10, 50)
HOSPITAL_COUNT_RADII = (2, 5, 10, 50)
HOSPITAL_RADII = (2, 5, 10)
POLICE_RADII = (2, 5, 10)
SCHOOL_RADII = (2, 5, 10)


# Site preparation ---------------------------------------------------------

def college_attributes(colleges: DataFrame) -> DataFrame:
    """Size and setting labels and the yearly cost with the program-year fallback."""
    return colleges.withColumns({
        "college_size": bucket_codes(F.col("ccsizset"), COLLEGE_SIZE),
        "college_setting": bucket_codes(F.col("ccsizset"), COLLEGE_SETTING),
        "avg_cost_1year": F.coalesce(F.col("costt4_a"), F.col("costt4_p")),
        "completion_rate": F.col("c150_4"),
    })


def operating_colleges(colleges: DataFrame) -> DataFrame:
    return college_attributes(colleges.where(operating_college(colleges)))


def hospital_attributes(hospitals: DataFrame) -> DataFrame:
    return hospitals.withColumns({
        "general_acute_care_hospital": predicate_flag(F.col("type") == GENERAL_ACUTE_CARE),
        "government_hospital": predicate_flag(F.col("owner").like(GOVERNMENT_OWNER)),
    })


def open_sites(df: DataFrame) -> DataFrame:
    return df.where(F.col("status") == OPEN_STATUS)


def school_directory_from(schools: DataFrame) -> DataFrame:
    """Public and private schools with an elementary flag and students per teacher."""
    elementary = (
        ((F.col("sector") == "PUBLIC") & F.col("level").isin(list(PUBLIC_ELEMENTARY_LEVELS)))
        | ((F.col("sector") == "PRIVATE") & (F.col("level") == PRIVATE_ELEMENTARY_LEVEL))
    )
    return schools.select(
        "school_id", "latitude", "longitude", "enrollment",
        safe_divide(F.col("enrollment"), F.col("ft_teacher")).alias("student_per_teacher"),
        F.col("sector").alias("type"),
        F.when(elementary, F.lit(ELEMENTARY)).alias("level"),
    )


# Feature lists -------------------------------------------------------------

def college_feature_list() -> list:
    hd = F.col("highdeg")
    feats: list = [Nearest("closest_college_km")]
    feats += [Count(f"college_cnt_{r}km", r) for r in COLLEGE_COUNT_RADII]
    for name, cond in (("graduate_deg_uni", hd == 4), ("bachelors_deg_uni", hd == 3), ("other_deg_uni", hd <= 2)):
        feats += [Count(f"{name}_cnt_{r}km", r, cond) for r in DEGREE_RADII]
    for size in COLLEGE_SIZE:
        feats += [Count(f"{size}_college_cnt_{r}km", r, F.col("college_size") == size) for r in SIZE_RADII]
    feats += [Count(f"residental_college_cnt_{r}km", r, F.col("college_setting") == "residential")
              for r in SIZE_RADII]
    feats += [Mean(f"avg_college_cost_{r}km", r, F.col("avg_cost_1year")) for r in COLLEGE_MEAN_RADII]
    feats += [Mean(f"avg_college_completion_rate_{r}km", r, F.col("completion_rate")) for r in COLLEGE_MEAN_RADII]
    return feats


def hospital_feature_list() -> list:
    feats: list = [Nearest("closest_hospital_km")]
    feats += [Count(f"hospital_cnt_{r}km", r) for r in HOSPITAL_COUNT_RADII]
    feats += [Count(f"general_acute_care_hospital_cnt_{r}km", r, F.col("general_acute_care_hospital") == 1)
              for r in HOSPITAL_RADII]
    feats += [Count(f"government_hospital_cnt_{r}km", r, F.col("government_hospital") == 1) for r in HOSPITAL_RADII]
    feats += [Mean(f"hospital_avg_beds_{r}km", r, F.col("beds"), F.col("beds") > 0, scale=0) for r in HOSPITAL_RADII]
    return feats


def police_feature_list() -> list:
    return [Nearest("closest_law_enforcement_km")] + [Count(f"law_enforcement_cnt_{r}km", r) for r in POLICE_RADII]


_ELEM = "closest_elem_school_km"


def school_feature_list() -> list:
    private = F.col("type") == "PRIVATE"
    public = F.col("type") == "PUBLIC"
    feats: list = [
        Nearest("closest_private_school_km", private),
        Nearest("closest_public_school_km", public),
        Nearest(_ELEM, F.col("level") == ELEMENTARY),
    ]
    feats += [Count(f"private_school_cnt_{r}km", r, private) for r in SCHOOL_RADII]
    feats += [Count(f"public_school_cnt_{r}km", r, public) for r in SCHOOL_RADII]
    return feats


SCHOOL_COLUMNS = [
    "closest_private_school_km", "closest_public_school_km", "closest_private_elem_school_km",
    "closest_public_elem_school_km",
    *[f"private_school_cnt_{r}km" for r in SCHOOL_RADII],
    *[f"public_school_cnt_{r}km" for r in SCHOOL_RADII],
]


# Builders over an entity table (key, latitude, longitude) ------------------

def college_features_for(entities: DataFrame, key: str, colleges: DataFrame, names=None) -> DataFrame:
    feats = college_feature_list()
    if names is not None:
        feats = [f for f in feats if f.name in set(names)]
    return proximity_features(entities, key, operating_colleges(colleges), feats)


def hospital_features_for(entities: DataFrame, key: str, hospitals: DataFrame) -> DataFrame:
    return proximity_features(entities, key, hospital_attributes(open_sites(hospitals)), hospital_feature_list())


def police_features_for(entities: DataFrame, key: str, police: DataFrame) -> DataFrame:
    return proximity_features(entities, key, open_sites(police), police_feature_list())


def school_features_for(entities: DataFrame, key: str, schools: DataFrame) -> DataFrame:
    """The ten school features; both elementary columns hold the nearest elementary school of either sector."""
    out = proximity_features(entities, key, school_directory_from(schools), school_feature_list(),
                             count_without_sites=0)
    return out.select(
        key, "closest_private_school_km", "closest_public_school_km",
        F.col(_ELEM).alias("closest_private_elem_school_km"), F.col(_ELEM).alias("closest_public_elem_school_km"),
        *[f"private_school_cnt_{r}km" for r in SCHOOL_RADII], *[f"public_school_cnt_{r}km" for r in SCHOOL_RADII],
    )


def elementary_split_for(entities: DataFrame, key: str, schools: DataFrame) -> DataFrame:
    """Nearest public and nearest private elementary school, kept apart by sector."""
    elem = F.col("level") == ELEMENTARY
    feats = [
        Nearest("closest_public_elem_school_km", elem & (F.col("type") == "PUBLIC")),
        Nearest("closest_private_elem_school_km", elem & (F.col("type") == "PRIVATE")),
    ]
    return proximity_features(entities, key, school_directory_from(schools), feats)


# Jobs ------------------------------------------------------------------------

def _buildings(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "buildings").select(F.col("id").alias("building_id"), "latitude", "longitude")


def college_features(spark: SparkSession, root: str) -> DataFrame:
    """All 52 college features per building."""
    return college_features_for(_buildings(spark, root), "building_id", load_table(spark, root, "colleges"))


def nearest_college_km(spark: SparkSession, root: str) -> DataFrame:
    """Distance to the nearest operating college, however far."""
    return college_features_for(_buildings(spark, root), "building_id", load_table(spark, root, "colleges"),
                                ["closest_college_km"])


def college_radius_counts(spark: SparkSession, root: str) -> DataFrame:
    """Operating colleges within each radius, overall and by highest degree."""
    names = [f"college_cnt_{r}km" for r in COLLEGE_COUNT_RADII] + [
        f"{n}_cnt_{r}km" for n in ("graduate_deg_uni", "bachelors_deg_uni", "other_deg_uni") for r in DEGREE_RADII
    ]
    return college_features_for(_buildings(spark, root), "building_id", load_table(spark, root, "colleges"), names)


def college_size_counts(spark: SparkSession, root: str) -> DataFrame:
    """Operating colleges within 1-10 km by size bucket and residential setting."""
    names = [f"{s}_college_cnt_{r}km" for s in (*COLLEGE_SIZE, "residental") for r in SIZE_RADII]
    return college_features_for(_buildings(spark, root), "building_id", load_table(spark, root, "colleges"), names)


def college_cost_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean yearly cost and completion rate of operating colleges within each radius."""
    names = [f"avg_college_cost_{r}km" for r in COLLEGE_MEAN_RADII] + [
        f"avg_college_completion_rate_{r}km" for r in COLLEGE_MEAN_RADII
    ]
    return college_features_for(_buildings(spark, root), "building_id", load_table(spark, root, "colleges"), names)


def hospital_features(spark: SparkSession, root: str) -> DataFrame:
    """Fourteen features over open hospitals per building."""
    return hospital_features_for(_buildings(spark, root), "building_id", load_table(spark, root, "hospitals"))


def law_enforcement_features(spark: SparkSession, root: str) -> DataFrame:
    """Nearest open police station and open stations within 2, 5 and 10 km."""
    return police_features_for(_buildings(spark, root), "building_id", load_table(spark, root, "police_stations"))


def school_features(spark: SparkSession, root: str) -> DataFrame:
    """Ten school features per building."""
    return school_features_for(_buildings(spark, root), "building_id", load_table(spark, root, "schools"))


def elementary_school_nearest_split(spark: SparkSession, root: str) -> DataFrame:
    """Nearest public and nearest private elementary school per building."""
    return elementary_split_for(_buildings(spark, root), "building_id", load_table(spark, root, "schools"))


def school_directory(spark: SparkSession, root: str) -> DataFrame:
    """All schools with sector, elementary flag and students per teacher."""
    return school_directory_from(load_table(spark, root, "schools"))


def college_size_setting(spark: SparkSession, root: str) -> DataFrame:
    """Every college's size and setting label, yearly cost with fallback, completion rate."""
    c = college_attributes(load_table(spark, root, "colleges"))
    return c.select("unitid", "college_size", "college_setting", "avg_cost_1year", "completion_rate")


def hospital_flags(spark: SparkSession, root: str) -> DataFrame:
    """General-acute-care and government-owner flags for every hospital."""
    h = hospital_attributes(load_table(spark, root, "hospitals"))
    return h.select("hospital_id", "status", "beds", "general_acute_care_hospital", "government_hospital")


def college_pairs_within_75km(spark: SparkSession, root: str) -> DataFrame:
    """Every building and operating college within 75 km."""
    c = operating_colleges(load_table(spark, root, "colleges")).select("unitid", "latitude", "longitude")
    return distance_pairs(_buildings(spark, root), c, 75.0).select(
        "building_id", "unitid", "distance_km"
    )


def school_pairs_within_10km(spark: SparkSession, root: str) -> DataFrame:
    """Every building and school within 10 km."""
    s = load_table(spark, root, "schools").select("school_id", "sector", "latitude", "longitude")
    return distance_pairs(_buildings(spark, root), s, 10.0).select(
        "building_id", "school_id", "sector", "distance_km"
    )


def proximity_features_all(spark: SparkSession, root: str) -> DataFrame:
    """All 80 proximity features per building: colleges, hospitals, police, schools."""
    b = _buildings(spark, root)
    key = "building_id"
    college, hospital, police, school = run_concurrently([
        lambda: college_features_for(b, key, load_table(spark, root, "colleges")),
        lambda: hospital_features_for(b, key, load_table(spark, root, "hospitals")),
        lambda: police_features_for(b, key, load_table(spark, root, "police_stations")),
        lambda: school_features_for(b, key, load_table(spark, root, "schools")),
    ])
    return college.join(hospital, key).join(police, key).join(school, key)


def nearest_site_km(spark: SparkSession, root: str) -> DataFrame:
    """Nearest site of each kind per building, as one long table (building_id, kind, nearest_km).

    Kinds: operating colleges, open hospitals, open police stations, public
    and private schools.  No radius limit; buildings without coordinates are
    absent, as are kinds without a located site.
    """
    kinds = {
        "college": operating_colleges(load_table(spark, root, "colleges")),
        "hospital": open_sites(load_table(spark, root, "hospitals")),
        "law_enforcement": open_sites(load_table(spark, root, "police_stations")),
        "public_school": load_table(spark, root, "schools").where(F.col("sector") == "PUBLIC"),
        "private_school": load_table(spark, root, "schools").where(F.col("sector") == "PRIVATE"),
    }
    sites = functools.reduce(
        DataFrame.unionByName,
        [df.select("latitude", "longitude", F.lit(kind).alias("kind")) for kind, df in kinds.items()],
    )
    out = nearest_by_category(
        _buildings(spark, root), ["building_id"], sites, {k: F.col("kind") == k for k in kinds},
    )
    return out.select("building_id", F.col("category").alias("kind"), "nearest_km")


ZIP_SITE_KINDS = ("law_enforcement", "private_school", "public_school", "hospital", "college")


def nearest_site_by_zip(spark: SparkSession, root: str) -> DataFrame:
    """Median distance of each parsed ZIP's buildings to the nearest site of each kind, however far.

    Buildings without coordinates count for no median; a ZIP without any
    distance keeps its row with NULLs, and so do buildings without a ZIP.
    """
    wide = nearest_site_km(spark, root).groupBy("building_id").pivot("kind", list(ZIP_SITE_KINDS)).agg(F.first("nearest_km"))
    buildings = with_zip_num(load_table(spark, root, "buildings").select(F.col("id").alias("building_id"), "zip"))
    located = materialize(buildings.join(wide, "building_id", "left").select("zip_num", *ZIP_SITE_KINDS), "nearest-by-zip")
    medians = group_medians(located, ["zip_num"], ZIP_SITE_KINDS)
    return medians.select(F.col("zip_num").alias("zip"), *[F.col(f"median_{k}").alias(f"median_{k}_km") for k in ZIP_SITE_KINDS])
