"""Deal, claim and applicant aggregates per building.

The aggregates are defined over the rows of deal x applicant x claim: every
application row of a deal (deals without one drop out; a row delivered twice
counts twice) combined with every claim of the deal, or with one empty claim.
A deal therefore weighs ``applicant rows x max(1, claims)`` in every mean.

Materialising that product is never needed for the aggregates.  Each
application and claim table is first reduced to one row per deal (sums,
non-NULL counts, pattern counts), the deal row carries its weight, and the
per-building aggregation is a plain partial-then-final aggregation.  A
building holding a tenth of all deals then costs one partial row per task,
not one task holding its rows.  ``deal_rows`` still builds the explicit
product for users who need it, with skew-safe joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelens.functions.dates import months_between_dates
from sitelens.functions.numeric import round_half_up, safe_divide
from sitelens.operators.pair_work import pairwise_join
from sitelens.operators.skew import DEFAULT_MAX_ROWS_PER_KEY, hot_keys, skew_safe_join
from sitelens.session import materialize
from sitelens.sources.tables import load_table

CLOSED_STATUS = "deal-closed"
# Employment text patterns, matched on the lower-cased text: exact 'student';
# 'employed' and 'self' anywhere (so 'unemployed' and 'self-employed' count).
STUDENT_TEXT = "student"
EMPLOYED_TEXT = "employed"
SELF_TEXT = "self"
AS_OF = dt.date(2022, 7, 1)

_APP_VALUES = [
    "applicant_annual_income_stated",
    "applicant_annual_income_actual",
    "applicant_age",
    "credit_score",
]


def _deal_values() -> dict[str, Column]:
    """Deal-level values averaged per building; months covered only when positive."""
    return {
        "monthly_rent": F.col("monthly_rent"),
        "gross_monthly_rent": F.col("gross_monthly_rent"),
        "months_covered": F.when(F.col("months_covered") > 0, F.col("months_covered")),
        "landlord_security_deposit": F.col("landlord_security_deposit"),
        "cotenants_for_allocation": F.col("cotenants_for_allocation"),
        "claims_paid_ratio": safe_divide(F.col("claims_paid"), F.col("gross_monthly_rent")),
    }


def applications_per_deal(applications: DataFrame) -> DataFrame:
    """One row per deal: row count, distinct ids, sums and non-NULL counts, pattern counts."""
    e = F.lower(F.col("applicant_employment"))
    aggs = [
        F.count(F.lit(1)).alias("app_rows"),
        F.count_distinct("id").alias("app_ids"),
        F.count(F.when(e == STUDENT_TEXT, 1)).alias("n_student"),
        F.count(F.when(e.contains(EMPLOYED_TEXT), 1)).alias("n_employed"),
        F.count(F.when(e.contains(SELF_TEXT), 1)).alias("n_self"),
    ]
    for c in _APP_VALUES:
        aggs += [F.sum(F.col(c).cast("double")).alias(f"s_{c}"), F.count(c).alias(f"c_{c}")]
    return applications.groupBy("deal_source_id").agg(*aggs)


def claims_per_deal(claims: DataFrame) -> DataFrame:
    return claims.groupBy("deal_source_id").agg(F.count(F.lit(1)).alias("n_claims"))


def weighted_deals(deals: DataFrame, applications: DataFrame, claims: DataFrame) -> DataFrame:
    """Deals with at least one application, each with its row weight in the product."""
    apps = applications_per_deal(applications)
    cl = claims_per_deal(claims)
    d = deals.select(
        "source_id", "building_id", "deal_status", "us_citizen_deal", "deal_creation_date", "claims_paid",
        *[expr.cast("double").alias(f"v_{name}") for name, expr in _deal_values().items()],
    )
    return (
        d.join(apps, d.source_id == apps.deal_source_id)
        .join(cl, "deal_source_id", "left")
        .withColumn("claim_mult", F.coalesce(F.col("n_claims"), F.lit(0)))
        .withColumn("claim_mult", F.greatest(F.col("claim_mult"), F.lit(1)))
        .withColumn("weight", F.col("app_rows") * F.col("claim_mult"))
    )


def _weighted_mean(value: Column, weight: Column) -> Column:
    return F.try_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))


def deal_summary(
    buildings: DataFrame,
    deals: DataFrame,
    applications: DataFrame,
    claims: DataFrame,
    by: dict[str, Column] | None = None,
    building_columns: tuple[str, ...] = (),
) -> DataFrame:
    """All unrounded deal aggregates per building (``building_id`` = buildings.id).

    ``by`` adds grouping columns computed from the deal row (for example the
    month of creation), so the aggregates run per building and that column.
    ``building_columns`` are carried from the buildings table by the same
    join that keeps only known buildings (for example ``units``).  Any
    table with unique ``id`` values can stand for ``buildings``, such as a
    sample of them, which restricts the result to that sample.
    """
    by = dict(by or {})
    w = weighted_deals(deals, applications, claims).withColumns(by)
    m = F.col("claim_mult").cast("double")
    wt = F.col("weight").cast("double")
    aggs = [
        F.count(F.lit(1)).alias("cnt_deals"),
        F.count(F.when(F.col("n_claims") > 0, 1)).alias("cnt_default_deals"),
        F.count(F.when(F.col("deal_status") == CLOSED_STATUS, 1)).alias("cnt_closed_deals"),
        F.sum(F.when(F.col("us_citizen_deal").isNotNull(), F.col("weight")).otherwise(0)).cast("bigint")
        .alias("us_citizen_deals_cnt"),
        F.min("deal_creation_date").alias("min_deal_created"),
        F.sum("claims_paid").alias("total_claims_paid"),  # once per deal, not per fan-out row
    ]
    aggs += [_weighted_mean(F.col(f"v_{name}"), wt).alias(f"avg_{name}") for name in _deal_values()]
    short = {"applicant_age": "avg_applicant_age", "credit_score": "avg_credit_score"}
    for c in _APP_VALUES:
        mean = F.try_divide(F.sum(F.col(f"s_{c}") * m), F.sum(F.col(f"c_{c}") * m))
        aggs.append(mean.alias(short.get(c, f"avg_{c}")))
    ids = F.sum("app_ids").cast("double")
    aggs += [
        F.try_divide(F.sum(F.col("n_student") * m), ids).alias("student_ratio"),
        F.try_divide(F.sum(F.col("n_employed") * m), ids).alias("employed_ratio"),
        F.try_divide(F.sum(F.col("n_self") * m), ids).alias("self_employed_ratio"),
    ]
    per_building = w.groupBy("building_id", *by).agg(*aggs)
    # Building ids are unique, so an inner join keeps exactly the known
    # buildings.  Unlike a semi join, Catalyst does not push it below the
    # aggregate, where it would meet every deal row of a hot building.
    known = buildings.select(F.col("id").alias("building_id"), *building_columns)
    return per_building.join(known, "building_id")


def with_tenure_rates(summary_with_units: DataFrame, as_of: dt.date = AS_OF, positive: bool = False) -> DataFrame:
    """Add months active, the closed-deal ratio and counts per unit-month as columns.

    Expects the summary columns and ``units`` on the same rows.  By default
    months run from ``as_of`` to the first deal, so they are negative for
    past deals (the default convention); ``positive=True`` gives months
    since the first deal.  Column expressions only: callers combine them
    with other per-building columns without joining the summary to itself.
    """
    first = F.col("min_deal_created")
    asof = F.lit(as_of)
    months = months_between_dates(asof, first) if positive else months_between_dates(first, asof)
    s = summary_with_units.withColumn("months_active", round_half_up(months, 2))
    exposure = F.col("units").cast("double") * F.col("months_active")

    def rate(c: str) -> Column:
        return round_half_up(safe_divide(F.col(c), exposure), 2)

    return s.withColumns({
        "closed_deal_ratio": round_half_up(safe_divide(F.col("cnt_closed_deals"), F.col("cnt_deals")), 2),
        "cnt_deals_norm": rate("cnt_deals"),
        "cnt_defaulted_deals_norm": rate("cnt_default_deals"),
        "cnt_closed_deals_norm": rate("cnt_closed_deals"),
        "us_citizen_deals_cnt_norm": rate("us_citizen_deals_cnt"),
    })


TENURE_COLUMNS = ["months_active", "closed_deal_ratio", "cnt_deals_norm", "cnt_defaulted_deals_norm",
                  "cnt_closed_deals_norm", "us_citizen_deals_cnt_norm"]


def tenure_rates(summary: DataFrame, units: DataFrame, as_of: dt.date = AS_OF, positive: bool = False) -> DataFrame:
    """Months active and counts per unit-month per building.

    ``units`` holds (building_id, units); see ``with_tenure_rates``.
    """
    s = with_tenure_rates(summary.join(units, "building_id", "left"), as_of, positive)
    return s.select("building_id", *TENURE_COLUMNS)


def deal_rows(
    buildings: DataFrame,
    deals: DataFrame,
    applications: DataFrame,
    claims: DataFrame,
    max_rows_per_key: int = DEFAULT_MAX_ROWS_PER_KEY,
) -> DataFrame:
    """The explicit deal x applicant x claim rows, with hot deals and buildings cut up.

    Buildings with many deals and deals with many applicants are salted: their
    keys are counted on the base tables and written once (at most rows / N
    entries).  Applicants and claims of one deal multiply, so that join is cut
    into blocks by pairs.  It counts the applications instead of its left side,
    which is itself a join.
    """
    known = buildings.select(F.col("id").alias("building_id"))
    hot_buildings = materialize(hot_keys(deals, ["building_id"], max_rows_per_key), "hot-buildings")
    hot_deals = materialize(hot_keys(applications, ["deal_source_id"], max_rows_per_key), "hot-deals")
    d = skew_safe_join(deals.select("source_id", "building_id"), known, ["building_id"], "left_semi",
                       salt_by=["source_id"], hot=hot_buildings)
    d = d.withColumnRenamed("source_id", "deal_source_id")
    apps = applications.select(F.col("id").alias("application_id"), "deal_source_id")
    rows = skew_safe_join(apps, d, ["deal_source_id"], "inner", salt_by=["application_id"], hot=hot_deals)
    cl = claims.select("deal_source_id", "claim_id")
    rows = pairwise_join(rows, cl, ["deal_source_id"], how="left", counted=apps)
    return rows.select("building_id", "deal_source_id", "application_id", "claim_id")


# Jobs -----------------------------------------------------------------------

def _inputs(spark: SparkSession, root: str):
    return tuple(load_table(spark, root, t) for t in ("buildings", "deals", "applications", "claims"))


def deal_application_claim_rows(spark: SparkSession, root: str) -> DataFrame:
    """Expand each building's deals into deal x applicant x claim rows."""
    return deal_rows(*_inputs(spark, root))


def deal_counts(spark: SparkSession, root: str) -> DataFrame:
    """Deals, defaulted deals, closed deals, citizen-flagged rows and first deal date per building."""
    return deal_summary(*_inputs(spark, root)).select(
        "building_id", "cnt_deals", "cnt_default_deals", "cnt_closed_deals", "us_citizen_deals_cnt",
        "min_deal_created",
    )


def deal_means(spark: SparkSession, root: str) -> DataFrame:
    """Means of rent, coverage, deposit, cotenants and claims-paid ratio per building."""
    return deal_summary(*_inputs(spark, root)).select(
        "building_id", "avg_monthly_rent", "avg_gross_monthly_rent", "avg_months_covered",
        "avg_landlord_security_deposit", "avg_cotenants_for_allocation", "avg_claims_paid_ratio",
    )


def applicant_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean stated and actual income, age and credit score of applicants per building."""
    return deal_summary(*_inputs(spark, root)).select(
        "building_id", "avg_applicant_annual_income_stated", "avg_applicant_annual_income_actual",
        "avg_applicant_age", "avg_credit_score",
    )


def employment_shares(spark: SparkSession, root: str) -> DataFrame:
    """Student, employed and self-employed shares of applicants per building, by text pattern."""
    return deal_summary(*_inputs(spark, root)).select(
        "building_id", "student_ratio", "employed_ratio", "self_employed_ratio"
    )


def rent_over_income_columns() -> list[Column]:
    """Mean gross monthly rent over mean annual income, actual and stated, rounded to whole numbers."""
    g = F.col("avg_gross_monthly_rent")
    return [
        round_half_up(safe_divide(g, F.col(f"avg_applicant_annual_income_{kind}")), 0)
        .alias(f"avg_rent_over_income_{kind}")
        for kind in ("actual", "stated")
    ]


def rent_over_income_from(summary: DataFrame) -> DataFrame:
    return summary.select("building_id", *rent_over_income_columns())


def rent_over_income(spark: SparkSession, root: str) -> DataFrame:
    """Mean monthly rent over mean annual applicant income, rounded to whole numbers."""
    return rent_over_income_from(deal_summary(*_inputs(spark, root)))


def _tenure(spark: SparkSession, root: str, as_of: dt.date, positive: bool) -> DataFrame:
    summary = deal_summary(*_inputs(spark, root), building_columns=("units",))
    return with_tenure_rates(summary, as_of, positive).select("building_id", *TENURE_COLUMNS)


def deal_tenure_rates(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Months from ``as_of`` to the first deal (negative) and deal counts per unit-month."""
    return _tenure(spark, root, as_of, positive=False)


def positive_tenure_rates(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Months since the first deal (positive) and deal counts per unit-month."""
    return _tenure(spark, root, as_of, positive=True).drop("closed_deal_ratio")


def deal_fanout(buildings: DataFrame, deals: DataFrame, applications: DataFrame, claims: DataFrame) -> DataFrame:
    """Per building id named by the deals table: how many rows the deal aggregates meet.

    ``fanout_rows`` counts the building's deal x applicant x claim rows (a
    deal weighs its application rows times ``max(1, claims)``; a deal without
    an applicant weighs 0).  Each deal is reduced to its weight first and the
    per-building counts are partial sums, so a hot building never puts its
    rows in one task.  The per-building table (one row per building) is
    written once and read twice: for the rows and for the totals behind the
    shares, which are scalar subqueries rather than a join.
    """
    apps = applications.groupBy("deal_source_id").agg(F.count(F.lit(1)).alias("app_rows"))
    weight = F.coalesce(F.col("app_rows"), F.lit(0)) * F.greatest(F.coalesce(F.col("n_claims"), F.lit(0)), F.lit(1))
    per_building = materialize(
        deals.select(F.col("source_id").alias("deal_source_id"), "building_id")
        .join(apps, "deal_source_id", "left")
        .join(claims_per_deal(claims), "deal_source_id", "left")
        .groupBy("building_id")
        .agg(
            F.count(F.lit(1)).alias("deals"),
            F.count("app_rows").alias("deals_with_applicants"),
            F.sum(weight).cast("bigint").alias("fanout_rows"),
        ),
        "deal-fanout",
    )
    all_deals = per_building.select(F.sum("deals")).scalar()
    all_rows = per_building.select(F.sum("fanout_rows")).scalar()
    known = buildings.select(F.col("id").alias("building_id"), F.lit(True).alias("_known"))
    return per_building.join(known, "building_id", "left").select(
        "building_id",
        F.coalesce(F.col("_known"), F.lit(False)).alias("known_building"),
        "deals",
        "deals_with_applicants",
        "fanout_rows",
        safe_divide(F.col("deals"), all_deals).alias("share_of_deals"),
        safe_divide(F.col("fanout_rows"), all_rows).alias("share_of_fanout_rows"),
    )


def hot_building_deal_audit(spark: SparkSession, root: str) -> DataFrame:
    """Deals, fan-out rows and their shares of all rows per building: the skew the deal joins absorb."""
    return deal_fanout(*_inputs(spark, root))


def deal_features_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Deal counts, closed share and two means per building and month of deal creation.

    Rows as in the building-level aggregates (deal x applicant x claim rows
    of known buildings); deals without a creation date form the NULL month.
    Meant for time-split validation of models on the deal features.
    """
    month = {"deal_month": F.trunc(F.to_date(F.col("deal_creation_date")), "month")}
    summary = deal_summary(*_inputs(spark, root), by=month)
    return summary.select(
        "building_id", "deal_month", "cnt_deals", "cnt_default_deals", "cnt_closed_deals",
        round_half_up(safe_divide(F.col("cnt_closed_deals"), F.col("cnt_deals")), 2).alias("closed_deal_ratio"),
        "avg_gross_monthly_rent", "avg_applicant_annual_income_actual",
    )


def landlord_exposure(
    buildings: DataFrame,
    landlords: DataFrame,
    vendor_matches: DataFrame,
    deals: DataFrame,
    applications: DataFrame,
    claims: DataFrame,
) -> DataFrame:
    """Per landlord: owned and sampled buildings, deals, defaulted deals and claims paid.

    Deals are those of the building-level aggregates (deals with an
    applicant, on known buildings); claims paid are summed once per deal.
    The building-level summary has one row per building, so a landlord that
    owns the hottest building still gets one partial sum per task.
    """
    summary = deal_summary(buildings, deals, applications, claims).select(
        F.col("building_id").alias("id"), "cnt_deals", "cnt_default_deals", "total_claims_paid"
    )
    sampled = vendor_matches.select(F.col("building_source_id").alias("source_id")).distinct()
    per_building = (
        buildings.select("id", "source_id", "landlord_source_id")
        .join(sampled.withColumn("_sampled", F.lit(1)), "source_id", "left")
        .join(summary, "id", "left")
    )
    per_landlord = per_building.groupBy("landlord_source_id").agg(
        F.count(F.lit(1)).alias("owned_buildings"),
        F.count("_sampled").alias("sampled_buildings"),
        F.coalesce(F.sum("cnt_deals"), F.lit(0)).cast("bigint").alias("deals"),
        F.coalesce(F.sum("cnt_default_deals"), F.lit(0)).cast("bigint").alias("defaulted_deals"),
        F.sum("total_claims_paid").alias("claims_paid"),
    )
    zero = F.lit(0).cast("bigint")
    out = landlords.select(F.col("source_id").alias("landlord_source_id")).join(
        per_landlord, "landlord_source_id", "left"
    )
    return out.select(
        "landlord_source_id",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("owned_buildings", "sampled_buildings", "deals",
                                                        "defaulted_deals")],
        "claims_paid",
        safe_divide(F.col("defaulted_deals"), F.col("deals")).alias("default_rate"),
    )


def landlord_deal_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Guarantee risk per landlord: buildings, sampled buildings, deals, defaults and claims paid."""
    t = {n: load_table(spark, root, n) for n in ("buildings", "landlords", "vendor_matches", "deals",
                                                 "applications", "claims")}
    return landlord_exposure(t["buildings"], t["landlords"], t["vendor_matches"], t["deals"], t["applications"],
                             t["claims"])


def vintages(deals: DataFrame, claims: DataFrame) -> DataFrame:
    """Claimed share and claim amount per month of deal creation, cumulated by months since then.

    A deal counts from its first claim on, so each claim is read once: claims
    are reduced per deal and age, then per month and age, and only those few
    rows are cumulated.
    """
    month = F.trunc("deal_creation_date", "month").alias("vintage")
    created = deals.where(F.col("deal_creation_date").isNotNull()).select(F.col("source_id").alias("deal_source_id"), month)
    months = 12 * (F.year("claim_date") - F.year("vintage")) + F.month("claim_date") - F.month("vintage")
    amounts = skew_safe_join(claims.select("deal_source_id", "claim_id", "claim_date", "claim_amount"), created, ["deal_source_id"],
                             salt_by=["claim_id"]).groupBy("vintage", "deal_source_id", months.cast("int").alias("age_months"))
    by_deal = materialize(amounts.agg(F.sum("claim_amount").alias("amount")), "claims-by-age")
    firsts = by_deal.groupBy("vintage", "deal_source_id").agg(F.min("age_months").alias("age_months"))
    none, no_amount = F.lit(0).cast("long"), F.lit(0.0)
    events = (
        by_deal.select("vintage", "age_months", none.alias("deals"), none.alias("claimed"), F.coalesce("amount", no_amount).alias("amount"))
        .unionAll(firsts.select("vintage", "age_months", none, F.lit(1).cast("long"), no_amount))
        .unionAll(created.select("vintage", F.lit(0), F.lit(1).cast("long"), none, no_amount))
    )
    steps = events.groupBy("vintage", "age_months").agg(*[F.sum(c).alias(c) for c in ("deals", "claimed", "amount")])
    whole = Window.partitionBy("vintage")
    until = whole.orderBy("age_months").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total, claimed = F.sum("deals").over(whole), F.sum("claimed").over(until)
    return steps.select("vintage", "age_months", total.alias("deals"), claimed.alias("claimed_deals"),
                        (claimed / total).alias("claimed_share"), F.sum("amount").over(until).alias("claim_amount"))


def claim_vintages(spark: SparkSession, root: str) -> DataFrame:
    """Claims development of the guarantees by month of deal creation; deals without a creation date are left out."""
    return vintages(load_table(spark, root, "deals"), load_table(spark, root, "claims"))
