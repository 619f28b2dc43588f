"""Operators against brute-force versions on small rows built here, odd rows included."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitelens.operators import around, medians, surroundings
from sitelens.operators.latest import latest_per_key
from sitelens.operators.lookups import unique_keys_only
from sitelens.operators.medians import approx_group_medians, group_medians, ratio_to_group_median
from sitelens.operators.nearest import nearest_by_category
from sitelens.operators.proximity import Count, Mean, Nearest, proximity_features
from sitelens.operators.skew import join_dimension, skew_safe_join
from sitelens.operators.surroundings import apply_nearby


def haversine_round(a, b):
    la1, lo1, la2, lo2 = map(math.radians, (*a, *b))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    d = 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))
    return round(d + 1e-12, 2)


def random_points(n, seed, spread):
    rnd = random.Random(seed)
    pts = []
    # clusters at the poles, across the 180th meridian and in mid latitudes
    centres = [(89.9, 0.0), (-89.95, 120.0), (10.0, 179.99), (10.0, -179.99), (45.0, -100.0)]
    for i in range(n):
        c = centres[i % len(centres)]
        lat = max(-90.0, min(90.0, c[0] + rnd.uniform(-spread, spread)))
        lon = ((c[1] + rnd.uniform(-spread, spread) + 180.0) % 360.0) - 180.0
        pts.append((i, lat, lon))
    return pts


def test_nearest_by_category_unbounded(spark):
    ents = [(1, 0.0, 0.0), (2, 60.0, 100.0), (3, -45.0, 179.9), (4, None, 1.0)]
    sites = [(0.0, 0.5, "a"), (0.0, -179.0, "a"), (10.0, 10.0, "b"), (-80.0, 0.0, "b")]
    e = spark.createDataFrame(ents, "id long, latitude double, longitude double")
    s = spark.createDataFrame(sites, "latitude double, longitude double, kind string")
    cats = {"a": F.col("kind") == "a", "b": F.col("kind") == "b"}
    got = {(r.id, r.category): r.nearest_km for r in nearest_by_category(e, ["id"], s, cats, start_km=5).collect()}
    for i, la, lo in ents:
        for c in ("a", "b"):
            if la is None:
                assert (i, c) not in got
                continue
            want = min(haversine_round((la, lo), (sa, so)) for sa, so, k in sites if k == c)
            assert got[(i, c)] == pytest.approx(want, abs=0.011)


@pytest.mark.parametrize("blocks", [None, 3000])
def test_nearest_by_category_equals_brute_force(spark, blocks):
    ents = random_points(70, 3, 2.0) + [(500, None, 3.0)]
    sites = [(la, lo, "a" if i % 3 else "b") for i, la, lo in random_points(25, 4, 40.0)]
    e = spark.createDataFrame(ents, "id long, latitude double, longitude double")
    s = spark.createDataFrame(sites, "latitude double, longitude double, kind string")
    cats = {"a": F.col("kind") == "a", "b": F.col("kind") == "b"}
    got = {
        (r.id, r.category): r.nearest_km
        for r in nearest_by_category(e, ["id"], s, cats, start_km=3, blocks=blocks).collect()
    }
    want = {}
    for i, la, lo in ents:
        if la is None:
            continue
        for c in ("a", "b"):
            want[(i, c)] = min(haversine_round((la, lo), (sa, so)) for sa, so, k in sites if k == c)
    assert set(got) == set(want)
    assert all(got[k] == pytest.approx(want[k], abs=0.011) for k in want)


def test_nearest_of_a_crowd_with_far_sites(spark):
    # very many entities in one place and one far away, no site within hundreds of km
    ents = [(i, 40.0 + i % 50 / 1e4, -100.0 + i // 50 / 1e4) for i in range(2000)] + [(9999, -41.0, 70.0)]
    sites = [(45.0, -93.0, "a"), (33.0, -104.0, "a"), (-60.0, 10.0, "a")]
    e = spark.createDataFrame(ents, "id long, latitude double, longitude double")
    s = spark.createDataFrame(sites, "latitude double, longitude double, kind string")
    got = {r.id: r.nearest_km for r in nearest_by_category(e, ["id"], s, {"a": None}, start_km=2).collect()}
    assert len(got) == len(ents)
    for i, la, lo in ents:
        assert got[i] == pytest.approx(min(haversine_round((la, lo), p[:2]) for p in sites), abs=0.011)


def test_each_entity_meets_its_sites_once_and_sites_are_copied_to_few_blocks(spark):
    # a dense city of entities and sites, and a few of both far from it
    rnd = np.random.default_rng(5)
    ents = np.concatenate([rnd.normal([41.0, -87.0], 0.2, (3000, 2)), rnd.uniform(-60, 60, (20, 2))])
    spots = np.concatenate([rnd.normal([41.0, -87.0], 0.2, (4000, 2)), rnd.uniform(-60, 60, (20, 2))])
    edf = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(ents)], "id long, latitude double, longitude double")
    sdf = spark.createDataFrame([(*map(float, p), i % 50 == 0) for i, p in enumerate(spots)], "latitude double, longitude double, rare boolean")

    def seen(some, sites):
        places = around.place_leaves(around.sphere_points(some["latitude"].to_numpy(), some["longitude"].to_numpy()))
        rare = sites[sites["rare"]]
        whole = around.Leaves(around.sphere_points(sites["latitude"].to_numpy(), sites["longitude"].to_numpy()), 32)
        few = around.Leaves(around.sphere_points(rare["latitude"].to_numpy(), rare["longitude"].to_numpy()), 32)
        return some[["id"]].iloc[places.order].assign(
            n=around.sums_within(places, whole, 2.0, np.ones((len(sites), 1)))[:, 0], near=around.nearest_within_block(places, few),
            copies=len(sites) / len(some))

    schema = T.StructType.fromDDL("id long, n double, near double, copies double")
    got = apply_nearby(edf, sdf, seen, schema, radius=2.0, nearest=["rare"]).collect()
    a, b = np.radians(ents)[:, None], np.radians(spots)[None]
    h = np.sin((b - a)[..., 0] / 2) ** 2 + np.cos(a[..., 0]) * np.cos(b[..., 0]) * np.sin((b - a)[..., 1] / 2) ** 2
    km = np.round(2 * 6371.0 * np.arcsin(np.sqrt(np.minimum(h, 1))) + 1e-10, 2)
    assert sorted(r.id for r in got) == list(range(len(ents)))
    assert {r.id: r.n for r in got} == dict(enumerate((km <= 2).sum(axis=1)))
    assert [r.near for r in sorted(got)] == pytest.approx(km[:, ::50].min(axis=1).tolist(), abs=1e-9)
    assert sum(r.copies for r in got) < 10 * len(spots)


def test_proximity_feature_rules(spark):
    # Building 1 at the origin; building 2 without coordinates; sites at 2.00, 2.01 and 111 km.
    ents = spark.createDataFrame([(1, 0.0, 0.0), (2, None, None)], "id long, latitude double, longitude double")
    sites = spark.createDataFrame(
        [(0.01802, 0.0, 100), (0.01804, 0.0, 201), (0.0, 1.0, -999)], "latitude double, longitude double, beds int"
    )
    feats = [Nearest("near"), Count("cnt_2", 2), Count("cnt_200", 200),
             Mean("beds_200", 200, F.col("beds"), F.col("beds") > 0, scale=0)]
    got = {r.id: r for r in proximity_features(ents, "id", sites, feats).collect()}
    assert got[1].near == 2.0 and got[1].cnt_2 == 1 and got[1].cnt_200 == 3 and got[1].beds_200 == 151.0
    assert got[2].near is None and got[2].cnt_2 == 0 and got[2].beds_200 is None
    none = proximity_features(ents, "id", sites.where("beds > 1000"), feats).collect()
    assert all(r.cnt_2 is None and r.near is None for r in none)


def test_places_of_a_block_are_settled_in_few_leaves():
    points = np.random.default_rng(3).normal(size=(10_000, 3))
    assert len(around.place_leaves(points).sizes) <= 200


def test_city_features_equal_all_pairs_with_few_distances(spark, monkeypatch):
    rnd = np.random.default_rng(8)
    # a crowded centre, a tower whose entities share one place, scattered ones, and both sides of the 180th meridian
    ents = np.concatenate([
        rnd.normal([41.0, -87.0], [0.004, 0.005], (1500, 2)), np.full((200, 2), [41.02, -87.01]),
        rnd.normal([41.0, -87.0], 0.4, (60, 2)), [[10.0, 180.0], [10.0, -180.0], [10.001, 179.9995], [90.0, 5.0]]])
    spots = np.concatenate([
        rnd.normal([41.0, -87.0], 0.15, (300, 2)), ents[:5], ents[1500:1501], [[10.0, -179.995], [89.99, 100.0]]])
    value = [None if i % 7 == 0 else float(i % 50) for i in range(len(spots))]
    kind = [None if i % 11 == 0 else i % 3 for i in range(len(spots))]
    edf = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(ents)], "id long, latitude double, longitude double")
    sdf = spark.createDataFrame([(*map(float, p), k, v) for p, k, v in zip(spots, kind, value)],
                                "latitude double, longitude double, kind int, v double")
    feats = [Nearest("near"), Nearest("near_0", F.col("kind") == 0), Count("n_1", 1), Count("n_30", 30),
             Count("n0_5", 5, F.col("kind") == 0), Mean("v_5", 5, F.col("v"), F.col("kind") > 0), Mean("v_30", 30, F.col("v"))]
    got = {r["id"]: r for r in proximity_features(edf, "id", sdf, feats).collect()}
    a, b = np.radians(ents)[:, None], np.radians(spots)[None]
    h = np.sin((b - a)[..., 0] / 2) ** 2 + np.cos(a[..., 0]) * np.cos(b[..., 0]) * np.sin((b - a)[..., 1] / 2) ** 2
    km = np.round(2 * 6371.0 * np.arcsin(np.sqrt(np.minimum(h, 1))) + 1e-10, 2)
    k = np.array([-1 if x is None else x for x in kind])
    v = np.array([np.nan if x is None else x for x in value])
    assert len(got) == len(ents)
    for i, d in enumerate(km):
        r = got[i]
        assert (r.n_1, r.n_30, r.n0_5) == ((d <= 1).sum(), (d <= 30).sum(), ((d <= 5) & (k == 0)).sum())
        assert (r.near, r.near_0) == pytest.approx((d.min(), d[k == 0].min()), abs=1e-9)
        for have, some in ((r.v_5, (d <= 5) & (k > 0)), (r.v_30, d <= 30)):
            some = some & ~np.isnan(v)
            assert have == (pytest.approx(v[some].mean(), abs=0.00501) if some.any() else None)
    distances, compare = [], around.squared_distances

    def counted(places, sites):
        distances.append(len(places) * len(sites))
        return compare(places, sites)

    monkeypatch.setattr(around, "squared_distances", counted)
    places = around.place_leaves(around.sphere_points(*ents.T))
    sites = around.site_leaves(around.sphere_points(*spots.T), places)
    for radius in (1, 5, 30):
        found = around.sums_within(places, sites, radius, np.ones((len(spots), 1)))
        assert (found[:, 0] == (km <= radius).sum(axis=1)[places.order]).all()
    assert (around.nearest_within_block(places, sites) == km.min(axis=1)[places.order]).all()
    assert sum(distances) < (km <= 30).sum() / 3


@pytest.mark.parametrize("exact_rows", [200_000, 7])
def test_group_medians_exact(spark, exact_rows):
    rnd = np.random.default_rng(3)
    rows = []
    for g, n in (("hot", 400), ("b", 7), ("c", 8), (None, 5), ("dups", 50)):
        for _ in range(n):
            v = float(rnd.integers(0, 5)) if g == "dups" else float(np.round(rnd.normal(10, 30), 2))
            rows.append((g, v, None if rnd.random() < 0.1 else float(rnd.integers(-3, 3))))
    rows.append(("empty", None, None))
    df = spark.createDataFrame(rows, "g string, x double, y double")
    got = {r.g: r for r in group_medians(df, ["g"], ["x", "y"], exact_rows=exact_rows, buckets=4).collect()}
    for g in {r[0] for r in rows}:
        for col, idx in (("x", 1), ("y", 2)):
            vals = [r[idx] for r in rows if r[0] == g and r[idx] is not None]
            want = float(np.median(vals)) if vals else None
            have = getattr(got[g], f"median_{col}")
            assert (have is None and want is None) or have == pytest.approx(want)


def test_passes_of_medians_do_not_depend_on_the_spread(spark, monkeypatch):
    even = [float(i) for i in range(2001)]
    spread = [2.0 ** (i - 1000) for i in range(2001)]  # nearly all values in the lowest part of the range
    passes = []

    def counted(*args):
        passes[-1] += 1
        return refine(*args)

    refine = medians._refine
    monkeypatch.setattr(medians, "_refine", counted)
    for values in (even, spread):
        passes.append(0)
        df = spark.createDataFrame([("s", v) for v in values], "g string, x double")
        assert group_medians(df, ["g"], ["x"], buckets=64, exact_rows=100).first()["median_x"] == values[1000]
    assert passes == [1, 1]


def test_ratio_to_state_median(spark):
    df = spark.createDataFrame(
        [("X", 1.0), ("X", 3.0), ("X", None), ("Y", 0.0), ("Y", 0.0), ("Y", 5.0), (None, 4.0)], "state string, v double"
    )
    med = group_medians(df, ["state"], ["v"]).withColumn("median_v", F.when(F.col("median_v") != 0, F.col("median_v")))
    out = ratio_to_group_median(df, ["state"], ["v"], med)
    got = sorted((r.state or "", r.v if r.v is not None else -1, r.ratio_v) for r in out.collect())
    assert got == [("", 4.0, None), ("X", -1, None), ("X", 1.0, 0.5), ("X", 3.0, 1.5),
                   ("Y", 0.0, None), ("Y", 0.0, None), ("Y", 5.0, None)]


def test_approx_medians_within_rank_tolerance(spark):
    vals = [float(i) for i in range(1001)]
    df = spark.createDataFrame([("s", v) for v in vals], "state string, v double")
    m = approx_group_medians(df, ["state"], ["v"]).first()["approx_median_v"]
    assert abs(vals.index(m) - 500) <= 10


def test_latest_per_key_ties_and_null_times(spark):
    import datetime as dt
    t = dt.datetime(2020, 1, 1)
    rows = [(1, 2, t), (1, 1, t), (1, 1, t), (2, 5, t), (2, 9, None), (2, 3, None)]
    df = spark.createDataFrame(rows, "k long, vid long, ts timestamp_ntz")
    got = {r.k: r.vid for r in latest_per_key(df, ["k"], "ts", "vid", ["vid", "ts"]).collect()}
    assert got == {1: 1, 2: 3}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_safe_join_equals_plain_join(spark, how):
    big = spark.createDataFrame([(i % 3 if i < 90 else i, i) for i in range(120)] + [(None, 500)], "k long, v long")
    small = spark.createDataFrame([(0, "a"), (1, "b"), (1, "b2"), (100, "c")], "k long, w string")
    got = sorted(map(tuple, skew_safe_join(big, small, ["k"], how, salt_by=["v"], max_rows_per_key=4).collect()),
                 key=str)
    want = sorted(map(tuple, big.join(small, ["k"], how).collect()), key=str)
    assert got == want
    dim = sorted(map(tuple, join_dimension(big, small, ["k"], how, max_broadcast_rows=1).collect()), key=str)
    assert dim == want


def test_unique_keys_only_drops_repeated_keys(spark):
    df = spark.createDataFrame([(1, 5.0), (1, 5.0), (2, 7.0)], "a long, v double")
    assert [tuple(r) for r in unique_keys_only(df, ["a"], "v").collect()] == [(2, 7.0)]


def test_group_medians_of_widely_spread_values(spark):
    # every bucket but the first is empty in each round, so far more than a dozen rounds are needed
    values = [2.0**-i for i in range(1, 60)] + [1e308, -1e308]
    df = spark.createDataFrame([("g", v) for v in values], "g string, x double")
    assert group_medians(df, ["g"], ["x"], buckets=4, exact_rows=2).first()["median_x"] == sorted(values)[30]


def test_school_counts_without_any_school(spark):
    entities = spark.createDataFrame([(1, 40.0, -75.0)], "id long, latitude double, longitude double")
    sites = entities.limit(0)
    for given in (None, 0):
        got = proximity_features(entities, "id", sites, [Count("n", 5)], count_without_sites=given).first()
        assert got["n"] == given


def test_features_are_finished_without_a_join_and_equal_merged_ones(spark, monkeypatch):
    entities = spark.createDataFrame([(i, 40 + i / 500, -75.0) for i in range(50)] + [(50, None, 1.0)], "id long, latitude double, longitude double")
    sites = spark.createDataFrame([(40 + i / 300, -75.001, i) for i in range(40)], "latitude double, longitude double, v int")
    features = [Nearest("near", F.col("v") > 3), Count("n", 2), Mean("mean", 5, F.col("v"), F.col("v") % 3 > 0)]
    once = proximity_features(entities, "id", sites, features)
    assert "LeftOuter" not in once._jdf.queryExecution().optimizedPlan().toString()
    monkeypatch.setattr(surroundings, "SITES_PER_CALL", 9)
    merged = proximity_features(entities, "id", sites, features)
    assert sorted(once.collect()) == sorted(merged.collect()) and once.schema == merged.schema
    assert once.where("n > 0 and mean > 0").count() > 30 and once.where("id = 50").first()[1:] == (None, 0, None)


def test_entities_far_from_all_sites_keep_their_row(spark):
    entities = spark.createDataFrame([(i, 40.0 - 4 * i, -75.0) for i in range(20)], "id long, latitude double, longitude double")
    sites = spark.createDataFrame([(40.0, -75.0, 3)], "latitude double, longitude double, v int")
    got = proximity_features(entities, "id", sites, [Count("n", 5), Mean("mean", 5, F.col("v")), Nearest("near", F.col("v") > 3)]).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 3.0, None), *[(i, 0, None, None) for i in range(1, 20)]]
