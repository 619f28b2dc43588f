"""Jobs on hand-built rows, with the expected values worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sitelens.plans import area, deals, vendor
from sitelens.session import compute_partitions
from sitelens.sources.schemas import SCHEMAS
from sitelens.sources.sites import site_table


def frame(spark, name, rows):
    """Rows given as dicts; missing columns are NULL."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def deal_inputs(spark, deal_rows, app_rows, claim_rows, units=2):
    b = frame(spark, "buildings", [{"id": 1, "source_id": 11, "units": units, "enrollment_status": "e",
                                    "territory": "t"}])
    return (b, frame(spark, "deals", deal_rows), frame(spark, "applications", app_rows),
            frame(spark, "claims", claim_rows))


def test_deal_fan_out_weights(spark):
    t0 = dt.datetime(2001, 1, 1)
    d = [
        {"source_id": 1, "building_id": 1, "deal_status": "deal-closed", "us_citizen_deal": False,
         "deal_creation_date": t0, "gross_monthly_rent": 1000.0},
        {"source_id": 2, "building_id": 1, "deal_status": "Deal-Closed", "us_citizen_deal": None,
         "deal_creation_date": t0, "gross_monthly_rent": 2000.0},
        {"source_id": 3, "building_id": 1, "deal_status": "deal-open", "us_citizen_deal": True,
         "deal_creation_date": t0, "gross_monthly_rent": 9000.0},
    ]
    a = [{"id": 10, "deal_source_id": 1, "applicant_employment": "student"},
         {"id": 11, "deal_source_id": 1, "applicant_employment": "Student"},
         {"id": 12, "deal_source_id": 2, "applicant_employment": "employed"}]
    c = [{"claim_id": 100, "deal_source_id": 1}, {"claim_id": 101, "deal_source_id": 1}]
    s = deals.deal_summary(*deal_inputs(spark, d, a, c)).first()
    assert (s.cnt_deals, s.cnt_default_deals, s.cnt_closed_deals, s.us_citizen_deals_cnt) == (2, 1, 1, 4)
    assert s.avg_gross_monthly_rent == pytest.approx(1200.0)
    assert s.student_ratio == pytest.approx(4 / 3)
    assert s.employed_ratio == pytest.approx(1 / 3)
    rows = deals.deal_rows(*deal_inputs(spark, d, a, c)).collect()
    assert len(rows) == 5


def test_deal_fanout_shares_with_hot_and_unknown_buildings(spark):
    # building 1 holds most deals; building 7 is not in the buildings table
    d = [{"source_id": i, "building_id": 1, "deal_status": "deal-open"} for i in range(8)]
    d += [{"source_id": 8, "building_id": 7, "deal_status": "deal-open"},
          {"source_id": 9, "building_id": 7, "deal_status": "deal-open"}]
    a = [{"id": 100 + i, "deal_source_id": i} for i in range(6)]
    a += [{"id": 100, "deal_source_id": 0}, {"id": 200, "deal_source_id": 8}]  # a repeated row counts twice
    c = [{"claim_id": 1, "deal_source_id": 0}, {"claim_id": 2, "deal_source_id": 0},
         {"claim_id": 3, "deal_source_id": 9}]
    rows = {r.building_id: r for r in deals.deal_fanout(*deal_inputs(spark, d, a, c)).collect()}
    # deal 0: 2 application rows x 2 claims; deals 1-5: one row each; 6, 7 and 9 have no applicant
    hot, unknown = rows[1], rows[7]
    assert (hot.known_building, hot.deals, hot.deals_with_applicants, hot.fanout_rows) == (True, 8, 6, 9)
    assert (unknown.known_building, unknown.deals, unknown.deals_with_applicants, unknown.fanout_rows) == (
        False, 2, 1, 1)
    assert hot.share_of_deals == pytest.approx(0.8)
    assert hot.share_of_fanout_rows == pytest.approx(0.9)


def test_monthly_deal_features_keep_null_month(spark):
    d = [{"source_id": 1, "building_id": 1, "deal_status": "deal-closed",
          "deal_creation_date": dt.datetime(2020, 3, 31, 23, 59), "gross_monthly_rent": 100.0},
         {"source_id": 2, "building_id": 1, "deal_status": "deal-open",
          "deal_creation_date": dt.datetime(2020, 3, 1), "gross_monthly_rent": 300.0},
         {"source_id": 3, "building_id": 1, "deal_status": "deal-closed", "deal_creation_date": None},
         {"source_id": 4, "building_id": 1, "deal_status": "deal-closed",
          "deal_creation_date": dt.datetime(2020, 4, 1)}]
    a = [{"id": i, "deal_source_id": i} for i in (1, 2, 3)]  # deal 4 has no applicant and drops out
    b, dd, aa, cc = deal_inputs(spark, d, a, [])
    month = {"deal_month": F.trunc(F.to_date(F.col("deal_creation_date")), "month")}
    got = {r.deal_month: r for r in deals.deal_summary(b, dd, aa, cc, by=month).collect()}
    assert set(got) == {dt.date(2020, 3, 1), None}
    march = got[dt.date(2020, 3, 1)]
    assert (march.cnt_deals, march.cnt_closed_deals) == (2, 1)
    assert march.avg_gross_monthly_rent == pytest.approx(200.0)
    assert got[None].cnt_deals == 1


def test_deal_rows_salted_equal_plain(spark):
    # building 1 and deal 0 are hot at a threshold of 2 rows per key
    d = [{"source_id": i, "building_id": 1, "deal_status": "x"} for i in range(6)]
    d += [{"source_id": 9, "building_id": 5, "deal_status": "x"}]  # building 5 is unknown
    a = [{"id": 100 + i, "deal_source_id": 0} for i in range(5)]
    a += [{"id": 200 + i, "deal_source_id": i} for i in range(1, 6)] + [{"id": 300, "deal_source_id": 9}]
    c = [{"claim_id": 1, "deal_source_id": 0}, {"claim_id": 2, "deal_source_id": 0},
         {"claim_id": 3, "deal_source_id": 3}]
    inputs = deal_inputs(spark, d, a, c)
    salted = sorted(map(tuple, deals.deal_rows(*inputs, max_rows_per_key=2).collect()), key=str)
    plain = sorted(map(tuple, deals.deal_rows(*inputs, max_rows_per_key=10**9).collect()), key=str)
    assert salted == plain
    assert len(plain) == 5 * 2 + 5  # deal 0: 5 applicants x 2 claims; deals 1-5: one row each


def test_deal_with_many_applicants_and_claims_is_spread(spark):
    d = [{"source_id": i, "building_id": 1, "deal_status": "x"} for i in range(3)]
    a = [{"id": i, "deal_source_id": 0} for i in range(300)] + [{"id": 900 + i, "deal_source_id": i} for i in (1, 2)]
    c = [{"claim_id": i, "deal_source_id": 0} for i in range(200)] + [{"claim_id": 900, "deal_source_id": 2}]
    rows = deals.deal_rows(*deal_inputs(spark, d, a, c)).withColumn("task", F.spark_partition_id())
    assert rows.distinct().count() == 300 * 200 + 2
    tasks = [r["count"] for r in rows.groupBy("task").count().collect()]
    assert max(tasks) <= 2 * sum(tasks) / compute_partitions(spark)


def test_employment_patterns(spark):
    texts = ["Student", "grad student", "Employed", "Unemployed", "Self-Employed"]
    d = [{"source_id": 1, "building_id": 1, "deal_status": "x"}]
    a = [{"id": i, "deal_source_id": 1, "applicant_employment": t} for i, t in enumerate(texts)]
    s = deals.deal_summary(*deal_inputs(spark, d, a, [])).first()
    assert (s.student_ratio, s.employed_ratio, s.self_employed_ratio) == pytest.approx((0.2, 0.6, 0.2))


def test_tenure_sign_and_rates(spark):
    d = [{"source_id": i, "building_id": 1, "deal_status": "deal-closed",
          "deal_creation_date": dt.datetime(2001, 1, 1, 9, 30)} for i in range(6)]
    a = [{"id": 100 + i, "deal_source_id": i} for i in range(6)]
    b, dd, aa, cc = deal_inputs(spark, d, a, [], units=2)
    units = b.select(F.col("id").alias("building_id"), "units")
    summary = deals.deal_summary(b, dd, aa, cc)
    neg = deals.tenure_rates(summary, units, dt.date(2002, 1, 1)).first()
    assert (neg.months_active, neg.cnt_deals_norm, neg.closed_deal_ratio) == (-12.0, -0.25, 1.0)
    pos = deals.tenure_rates(summary, units, dt.date(2002, 1, 1), positive=True).first()
    assert (pos.months_active, pos.cnt_deals_norm) == (12.0, 0.25)
    zero_units = deals.tenure_rates(summary, units.withColumn("units", F.lit(0)), dt.date(2002, 1, 1)).first()
    assert zero_units.cnt_deals_norm is None


def test_rent_over_income_rounds_to_whole_numbers(spark):
    d = [{"source_id": 1, "building_id": 1, "deal_status": "x", "gross_monthly_rent": 2000.0}]
    a = [{"id": 1, "deal_source_id": 1, "applicant_annual_income_actual": 60000.0,
          "applicant_annual_income_stated": 0.0}]
    s = deals.deal_summary(*deal_inputs(spark, d, a, []))
    r = deals.rent_over_income_from(s).first()
    assert (r.avg_rent_over_income_actual, r.avg_rent_over_income_stated) == (0.0, None)


def test_income_drops_repeated_areas_and_period_filter(spark):
    ms = frame(spark, "metro_stats", [
        {"area_code": 1, "measure": "per_capita_income", "year": 2019, "value": 10.0},
        {"area_code": 1, "measure": "per_capita_income", "year": 2019, "value": 12.0},
        {"area_code": 2, "measure": "per_capita_income", "year": 2018, "value": 5.0},
        {"area_code": 2, "measure": "per_capita_income", "year": 2019, "value": 6.0},
        {"area_code": 7, "measure": "unemployment_rate", "year": 2019, "month": 5, "value": 9.0},
        {"area_code": 7, "measure": "unemployment_rate", "year": 2019, "month": 6, "value": 4.0},
        {"area_code": 7, "measure": "unemployment_rate", "year": 2020, "month": 5, "value": 6.0},
        {"area_code": 7, "measure": "unemployment_rate", "year": 2020, "month": 6, "value": 9.0},
        {"area_code": 7, "measure": "unemployment_rate", "year": 2019, "month": None, "value": 1.0},
    ])
    assert [tuple(r) for r in area.income_by_area(ms).collect()] == [(2, 6.0)]
    assert [tuple(r) for r in area.unemployment_by_metro(ms).collect()] == [(7, 5.0)]


def test_zip_counts_keep_closed_sites_and_null_absent_kinds(spark):
    def empty(name):
        return frame(spark, name, [])

    hospitals = frame(spark, "hospitals", [
        {"hospital_id": 1, "zip": "02134", "status": "OPEN", "type": "x"},
        {"hospital_id": 2, "zip": "2134", "status": "CLOSED", "type": "x"},
        {"hospital_id": 3, "zip": "02134-1234", "status": "OPEN", "type": "x"},
    ])
    sites = site_table(empty("colleges"), hospitals, empty("police_stations"), empty("schools"))
    wide = {r.zip: r for r in area.zip_counts_wide(sites).collect()}
    assert wide[2134].hospital_cnt == 2 and wide[2134].college_cnt is None
    assert wide[None].hospital_cnt == 1


def test_approx_state_medians_rank_tolerance(spark, data_dir):
    from sitelens.plans.sample import approx_state_medians
    from tests.frames import duck

    root = f"{data_dir}/sf0.01"
    got = {r.state: r for r in approx_state_medians(spark, root).collect()}
    con = duck(root)
    cols = ["units", "walk_score", "transit_score", "bike_score"]
    sel = ", ".join(f"CASE WHEN {c} = -1 THEN NULL ELSE {c} END AS {c}" if c != "units" else c for c in cols)
    rows = con.sql(f"SELECT state, {sel} FROM buildings").fetchall()
    assert set(got) == {r[0] for r in rows}
    for state, have in got.items():
        for i, c in enumerate(cols, start=1):
            vals = sorted(float(r[i]) for r in rows if r[0] == state and r[i] is not None)
            m = getattr(have, f"approx_median_{c}")
            if not vals:
                assert m is None
                continue
            n = len(vals)
            middle = (n + 1) / 2
            slack = max(1.0, 0.01 * n)
            ranks = [k + 1 for k, v in enumerate(vals) if v == m]
            assert ranks and min(abs(k - middle) for k in ranks) <= slack


def test_vendor_choice_audit_counts_ties_copies_and_null_times(spark):
    t = dt.datetime(2021, 5, 1)
    rows = [
        # building 1: two records tied at the latest time, one delivered twice, classes disagree
        {"building_source_id": 1, "vendor_id": 10, "last_date_updated": t, "building_class": "A"},
        {"building_source_id": 1, "vendor_id": 10, "last_date_updated": t, "building_class": "A"},
        {"building_source_id": 1, "vendor_id": 11, "last_date_updated": t, "building_class": "B"},
        {"building_source_id": 1, "vendor_id": 12, "last_date_updated": dt.datetime(2020, 1, 1),
         "building_class": "B"},
        # building 2: a NULL time ranks first and is alone there
        {"building_source_id": 2, "vendor_id": 20, "last_date_updated": None, "building_class": None},
        {"building_source_id": 2, "vendor_id": 21, "last_date_updated": t, "building_class": "C"},
    ]
    got = {r.building_source_id: r for r in vendor.vendor_choice_audit(frame(spark, "vendor_matches", rows)).collect()}
    one, two = got[1], got[2]
    assert (one.vendor_rows, one.vendor_records, one.null_time_records) == (4, 3, 0)
    assert (one.records_at_top, one.tie_broken, one.distinct_classes) == (2, True, 2)
    assert (two.vendor_rows, two.vendor_records, two.null_time_records) == (2, 2, 1)
    assert (two.records_at_top, two.tie_broken, two.distinct_classes) == (1, False, 1)


def test_landlord_exposure_counts_each_deal_once(spark):
    b = frame(spark, "buildings", [
        {"id": 1, "source_id": 11, "landlord_source_id": 100, "enrollment_status": "e", "territory": "t"},
        {"id": 2, "source_id": 12, "landlord_source_id": 100, "enrollment_status": "e", "territory": "t"},
        {"id": 3, "source_id": 13, "landlord_source_id": None, "enrollment_status": "e", "territory": "t"},
    ])
    landlords = frame(spark, "landlords", [{"source_id": 100}, {"source_id": 200}])  # 200 owns nothing
    vm = frame(spark, "vendor_matches", [{"building_source_id": 11, "vendor_id": 1}])
    d = frame(spark, "deals", [
        {"source_id": 1, "building_id": 1, "deal_status": "x", "claims_paid": 50.0},
        {"source_id": 2, "building_id": 1, "deal_status": "x", "claims_paid": 5.0},
        {"source_id": 3, "building_id": 1, "deal_status": "x", "claims_paid": 999.0},  # no applicant
    ])
    a = frame(spark, "applications", [{"id": 1, "deal_source_id": 1}, {"id": 2, "deal_source_id": 1},
                                      {"id": 3, "deal_source_id": 2}])
    c = frame(spark, "claims", [{"claim_id": 1, "deal_source_id": 1}, {"claim_id": 2, "deal_source_id": 1}])
    got = {r.landlord_source_id: r for r in deals.landlord_exposure(b, landlords, vm, d, a, c).collect()}
    owner, idle = got[100], got[200]
    assert (owner.owned_buildings, owner.sampled_buildings, owner.deals, owner.defaulted_deals) == (2, 1, 2, 1)
    assert owner.claims_paid == 55.0 and owner.default_rate == 0.5
    assert (idle.owned_buildings, idle.deals, idle.claims_paid, idle.default_rate) == (0, 0, None, None)
    assert set(got) == {100, 200}
