"""Seeded ranks, running totals, ROC and the two models against brute force and planted signals."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from carepulse.operators import models


def test_stratified_split_keeps_class_shares(spark):
    rows = [(f"P{i}", 1 if i % 7 == 0 else 0) for i in range(1001)]
    df = spark.createDataFrame(rows, "patient_id string, disengaged int")
    out = models.stratified_split(df).collect()
    n1 = sum(1 for r in rows if r[1] == 1)
    n0 = len(rows) - n1
    test1 = sum(1 for r in out if r.split == "test" and r.disengaged == 1)
    test0 = sum(1 for r in out if r.split == "test" and r.disengaged == 0)
    assert test1 == int(n1 / 4 + 0.5) and test0 == int(n0 / 4 + 0.5)
    again = {r.patient_id: r.split for r in models.stratified_split(df.repartition(5)).collect()}
    assert again == {r.patient_id: r.split for r in out}


def _brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_roc_auc_and_curve_against_brute_force(spark):
    rng = random.Random(11)
    pairs = [(round(rng.random(), 2), 1 if rng.random() < 0.3 else 0) for _ in range(600)]
    df = spark.createDataFrame([(f"P{i}", y, s) for i, (s, y) in enumerate(pairs)] + [("N", 1, None)],
                               "patient_id string, label int, score double")
    auc = models.roc_auc(df).first()
    assert abs(auc.auc - _brute_auc(pairs)) < 1e-12
    assert auc.positives == sum(y for _, y in pairs)
    curve = sorted(models.roc_curve(df).collect(), key=lambda r: r.point)
    assert (curve[0].threshold, curve[0].fpr, curve[0].tpr) == (None, 0.0, 0.0)
    P = sum(y for _, y in pairs)
    N = len(pairs) - P
    for r in curve[1:]:
        assert abs(r.tpr - sum(1 for s, y in pairs if y == 1 and s >= r.threshold) / P) < 1e-12
        assert abs(r.fpr - sum(1 for s, y in pairs if y == 0 and s >= r.threshold) / N) < 1e-12
    assert [r.threshold for r in curve[1:]] == sorted({s for s, _ in pairs}, reverse=True)


def test_roc_auc_is_null_with_one_class(spark):
    df = spark.createDataFrame([("A", 1, 0.2), ("B", 1, 0.4)], "patient_id string, label int, score double")
    r = models.roc_auc(df).first()
    assert r.auc is None and (r.positives, r.negatives) == (2, 0)


def _planted(spark, n=1200, seed=5):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        idle = rng.random() < 0.2
        events = rng.randint(0, 3) if idle else rng.randint(5, 40)
        rows.append((f"P{i:05d}", 1 if idle else 0, float(rng.randint(20, 80)), float(events),
                     float(rng.randint(0, 5)), None if i == 3 else float(rng.random())))
    df = spark.createDataFrame(rows, "patient_id string, disengaged int, f0 double, f1 double, f2 double, f3 double")
    return df, ["age", "events_180d", "lab_views", "noise"]


def test_models_recover_a_planted_signal(spark):
    wide, names = _planted(spark)
    eligible = wide.select("patient_id", "disengaged")
    split = models.stratified_split(eligible)
    weights = models.class_weights(split)
    w = {r.disengaged: r.weight for r in weights.collect()}
    train = split.where("split = 'train'").groupBy("disengaged").count().collect()
    total = sum(r["count"] for r in train)
    for r in train:
        assert abs(w[r.disengaged] - total / (2 * r["count"])) < 1e-12
    for fit in (models.fit_logistic, models.fit_forest):
        model, scored = fit(wide, names, split, weights)
        auc = models.roc_auc(scored.withColumnRenamed("disengaged", "label")
                             .withColumnRenamed("p_disengaged", "score")).first().auc
        assert auc > 0.9
        n_test = split.where("split = 'test'").count()
        assert scored.count() in (n_test, n_test - 1)
        assert scored.where((F.col("p_disengaged") < 0) | (F.col("p_disengaged") > 1)).count() == 0
    imp = models.feature_importance(model, names, k=10)
    assert imp[0][1] == "events_180d" and abs(sum(v for _, _, v in imp) - 1.0) < 1e-9


def test_standardize_uses_train_population_deviation(spark):
    long_values = spark.createDataFrame(
        [("A", "x", 1.0), ("B", "x", 3.0), ("C", "x", 100.0), ("A", "c", 5.0), ("B", "c", 5.0), ("C", "c", None)],
        "patient_id string, feature string, value double",
    )
    split = spark.createDataFrame([("A", "train"), ("B", "train"), ("C", "test")], "patient_id string, split string")
    out = {(r.patient_id, r.feature): r.z for r in models.standardize(long_values, split).collect()}
    assert out[("A", "x")] == -1.0 and out[("B", "x")] == 1.0 and out[("C", "x")] == 98.0
    assert out[("A", "c")] == 0.0 and out[("C", "c")] is None


def test_design_matrix_keeps_text_variants_as_levels(spark):
    eligible = spark.createDataFrame(
        [("A", 0, "Medicare", "South"), ("B", 1, "Commercial", "south "), ("C", 0, None, "West")],
        "patient_id string, disengaged int, insurance_type string, region string",
    )
    for c in models.NUMERIC_FEATURES:
        eligible = eligible.withColumn(c, F.lit(1).cast("boolean" if c == "chronic_condition_flag" else "int"))
    long_form = models.design_matrix(eligible)
    feats = {r.feature for r in long_form.collect()}
    assert {"insurance_type_Medicare", "region_West", "region_south "} <= feats
    assert "insurance_type_Commercial" not in feats and "region_South" not in feats
    c = {(r.patient_id, r.feature): r.value for r in long_form.collect()}
    assert c[("C", "insurance_type_Medicare")] == 0.0 and c[("B", "region_south ")] == 1.0


def test_split_weights_and_scaling_on_the_odd_sample(spark, odd):
    from carepulse.plans import reports

    split = reports.stratified_split(spark, odd).collect()
    labels = reports.churn_label(spark, odd).collect()
    assert {r.patient_id for r in split} == {r.patient_id for r in labels}
    for cls in (0, 1):
        n = sum(1 for r in split if r.disengaged == cls)
        assert sum(1 for r in split if r.disengaged == cls and r.split == "test") == int(n / 4 + 0.5)
    weights = {r.disengaged: (r.rows, r.weight) for r in reports.class_weights(spark, odd).collect()}
    train = [r for r in split if r.split == "train"]
    for cls, (rows, weight) in weights.items():
        assert rows == sum(1 for r in train if r.disengaged == cls)
        assert abs(weight - len(train) / (2 * rows)) < 1e-12
    z = reports.standardize(spark, odd)
    train_ids = {r.patient_id for r in train}
    by_feature = {}
    for r in z.collect():
        if r.patient_id in train_ids and r.z is not None:
            by_feature.setdefault(r.feature, []).append(r.z)
    assert set(by_feature) == set(models.NUMERIC_FEATURES)
    for values in by_feature.values():
        mean = sum(values) / len(values)
        var = sum((v - mean) ** 2 for v in values) / len(values)
        assert abs(mean) < 1e-9 and (abs(var - 1.0) < 1e-9 or var == 0.0)
