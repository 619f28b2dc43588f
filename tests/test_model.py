"""The class model learns a class that depends on the features (held-out accuracy)."""

import random

from pyspark.sql import functions as F

from sitelens.plans.model import class_metrics, estimate_classes, train_and_score
from sitelens.plans.reports import feature_report
from sitelens.plans.sample import SampleConfig, load_inputs, unmatched_profile


def test_held_out_accuracy(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(800):
        a, b = rnd.uniform(-1, 1), rnd.uniform(-1, 1)
        label = (1 if a > 0 else 3) + (1 if b > 0 else 0)
        noise = None if i % 17 == 0 else rnd.uniform(0, 1)
        rows.append((i, label if i % 23 else None, a, b, noise))
    df = spark.createDataFrame(rows, "buildingid long, inferred_building_class_num int, a double, b double, n double")
    scored = train_and_score(df, holdout_share=0.25, seed=3)
    assert scored.count() == 800
    held = scored.where(F.col("is_holdout") & F.col("actual_class").isNotNull())
    acc = held.where(F.col("actual_class") == F.col("predicted_class")).count() / held.count()
    assert acc > 0.85


def test_class_metrics_match_brute_force_counts(spark):
    # made-up scored rows: known and unknown classes, held-out and training rows
    rows = [
        (1, "A", "A", True), (2, "A", "B", True), (3, "B", "B", True), (4, "B", "B", True),
        (5, "C", "A", True), (6, None, "C", True), (7, "A", "A", False), (8, "D", "D", False),
    ]
    scored = spark.createDataFrame(rows, "buildingid long, actual_class string, predicted_class string, "
                                         "is_holdout boolean")
    got = {r["class"]: r for r in class_metrics(scored).collect()}
    held = [r for r in rows if r[3] and r[1] is not None]
    for c in "ABCD":
        actual = sum(1 for r in held if r[1] == c)
        predicted = sum(1 for r in held if r[2] == c)
        correct = sum(1 for r in held if r[1] == c and r[2] == c)
        g = got[c]
        assert (g.actual_rows, g.predicted_rows, g.correct) == (actual, predicted, correct)
        assert g.precision == (correct / predicted if predicted else None)
        assert g.recall == (correct / actual if actual else None)
        assert g.holdout_accuracy == 3 / 5


def test_class_metrics_without_held_out_rows(spark):
    # made-up scored rows: nothing held out with a known class
    rows = [(1, "A", "A", False), (2, None, "B", True)]
    scored = spark.createDataFrame(rows, "buildingid long, actual_class string, predicted_class string, "
                                         "is_holdout boolean")
    got = class_metrics(scored).collect()
    assert sorted(r["class"] for r in got) == ["A", "B", "C", "D"]
    assert all((r.actual_rows, r.predicted_rows, r.correct) == (0, 0, 0) for r in got)
    assert all(r.precision is None and r.recall is None and r.holdout_accuracy is None for r in got)


def test_missing_class_and_empty_feature(spark):
    # made-up rows: no class D, and one feature without any value
    rows = [(i, i % 3 + 1, float(i % 3), None) for i in range(90)]
    df = spark.createDataFrame(rows, "buildingid long, inferred_building_class_num int, a double, n double")
    scored = train_and_score(df)
    assert {r["p_D"] for r in scored.collect()} == {0.0}
    held = {r["buildingid"] for r in scored.where("is_holdout").collect()}
    assert held == {r["buildingid"] for r in train_and_score(df.repartition(7)).where("is_holdout").collect()}


COLUMNS = "buildingid long, inferred_building_class_num int, a double, b int, empty double"


def test_estimates_depend_on_no_other_row(spark):
    rnd = random.Random(6)
    labelled = [(i, 2 if a > 0 else 4, a, i % 7, None) for i, a in enumerate(rnd.uniform(-1, 1) for _ in range(300))]
    samples = spark.createDataFrame([*labelled, (900, None, 1.0, 1, None)], COLUMNS)
    others = [(1000 + i, None, rnd.uniform(-1, 1), None, 5.0) for i in range(60)] + [(2000, None, None, None, None)]
    frame = spark.createDataFrame(others, COLUMNS)
    every = {r[0]: r for r in estimate_classes(samples, frame).collect()}
    assert len(every) == len(others)
    for r in every.values():
        assert r["probability_a"] == r["probability_c"] == 0 and abs(r["probability_b"] + r["probability_d"] - 1) < 1e-9
    assert sum(every[i]["predicted_class"] == ("B" if a > 0 else "D") for i, _, a, _, _ in others[:-1]) > 55
    some = estimate_classes(samples, frame.where("buildingid < 1005")).collect()
    assert [tuple(r) for r in some] == [tuple(every[r[0]]) for r in some] and len(some) == 5


def test_estimates_with_one_class_or_none(spark):
    rows = spark.createDataFrame([(1, 3, 1.0, 1, None), (2, None, 2.0, 1, None)], COLUMNS)
    assert [tuple(r)[1:] for r in estimate_classes(rows, rows.limit(1)).collect()] == [("C", 0.0, 0.0, 1.0, 0.0)]
    assert estimate_classes(rows.limit(0), rows).first()[1:] == ("A", 0.25, 0.25, 0.25, 0.25)


def test_profile_of_unmatched_buildings(spark, data_dir):
    tables = load_inputs(spark, f"{data_dir}/sf0.001")
    matched = {r[0] for r in tables["vendor_matches"].select("building_source_id").collect()}
    want = sorted(r[0] for r in tables["buildings"].select("source_id").collect() if r[0] not in matched)
    found = unmatched_profile(tables, SampleConfig())
    assert sorted(r["buildingid"] for r in found.collect()) == want and want
    assert found.where("vendor_id IS NOT NULL OR inferred_building_class IS NOT NULL").count() == 0


def test_feature_report_by_hand(spark):
    rows = [(1, "A", 1.0, 5), (2, "A", 3.0, None), (3, None, 7.0, None), (4, "U", None, None)]
    report = feature_report(spark.createDataFrame(rows, "buildingid long, inferred_building_class string, x double, n int"))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in report.collect()} == {
        ("x", "A"): (2, 2, 2.0, 2.0**0.5, 1.0, 3.0), ("n", "A"): (2, 1, 5.0, None, 5.0, 5.0),
        ("x", None): (1, 1, 7.0, None, 7.0, 7.0), ("n", None): (1, 0, None, None, None, None),
        ("x", "U"): (1, 0, None, None, None, None), ("n", "U"): (1, 0, None, None, None, None)}
