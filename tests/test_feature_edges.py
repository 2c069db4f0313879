"""Hand-built edge cases of features, scores, tiers and the disengagement label (ids made up for the test)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from carepulse.operators import features, models
from tests.conftest import frame

AS_OF = dt.date(2026, 8, 8)


def ev(i, patient, day, type_="login", dur=60):
    return {"event_id": f"EV{i}", "patient_id": patient, "event_date": day, "event_type": type_,
            "session_duration_sec": dur, "recorded_at": f"{day}T12:00:00" if day else "2026-01-01T00:00:00"}


def test_trailing_window_starts_180_days_before(spark):
    days = [str(AS_OF - dt.timedelta(days=181)), str(AS_OF - dt.timedelta(days=180))]
    events = frame(spark, "portal_events", [ev(i, "A", d) for i, d in enumerate(days)])
    out = features.trailing_activity(events, AS_OF).collect()
    assert [(r.patient_id, r.events_180d, r.events_90d, r.distinct_active_days_180d) for r in out] == [("A", 1, 0, 1)]


def test_recency_falls_back_to_tenure_and_messages_are_all_time(spark):
    patients = frame(spark, "patients", [
        {"patient_id": "A", "portal_enrolled": True, "portal_signup_date": "2025-08-08"},
        {"patient_id": "B", "portal_enrolled": True, "portal_signup_date": "2024-01-01"},
        {"patient_id": "C", "portal_enrolled": False},
    ])
    old = str(AS_OF - dt.timedelta(days=400))
    events = frame(spark, "portal_events", [ev(1, "B", old, "message_sent"), ev(2, "B", None, "lab_result_viewed")])
    rec = {r.patient_id: r for r in features.recency_tenure(patients, events, AS_OF).collect()}
    assert rec["A"].tenure_days == 365 and rec["A"].days_since_last_active == 365 and rec["A"].last_active_date is None
    assert rec["B"].days_since_last_active == 400 and "C" not in rec
    counts = {r.patient_id: r for r in features.behaviour_counts(
        patients, events, frame(spark, "encounters", [])).collect()}
    assert (counts["B"].messages_180d, counts["B"].lab_views) == (1, 1)
    assert (counts["A"].messages_180d, counts["A"].telehealth_visits) == (0, 0)


def test_csat_median_imputation(spark):
    patients = frame(spark, "patients", [
        {"patient_id": p, "portal_enrolled": True} for p in ("A", "B", "C", "D")
    ])
    surveys = frame(spark, "surveys", [
        {"survey_id": "1", "patient_id": "A", "survey_date": "2025-01-01", "csat_score": 4.0},
        {"survey_id": "2", "patient_id": "A", "survey_date": "2025-01-02", "csat_score": 5.0},
        {"survey_id": "3", "patient_id": "B", "survey_date": "2025-01-01", "csat_score": 3.0},
        {"survey_id": "4", "patient_id": "C", "survey_date": "2025-01-01", "csat_score": None},
    ])
    out = {r.patient_id: r.avg_csat for r in features.csat_median_impute(patients, surveys).collect()}
    assert out == {"A": 4.5, "B": 3.0, "C": 3.75, "D": 3.75}


def test_winsor_cap_interpolates_linearly(spark):
    feats = spark.createDataFrame(
        [(f"P{i}", v, 10) for i, v in enumerate([1, 2, 4, 10])],
        "patient_id string, events_90d long, days_since_last_active int",
    )
    caps = {r.events_90d_cap for r in features.winsorize(feats).collect()}
    assert len(caps) == 1 and abs(caps.pop() - 9.64) < 1e-9


def _feature_rows(spark, rows):
    return spark.createDataFrame(
        rows,
        "patient_id string, days_since_last_active int, events_90d long, distinct_active_days_180d long, "
        "messages_180d long, lab_views long",
    )


def test_identical_patients_score_forty_and_tier_low(spark):
    feats = _feature_rows(spark, [(f"P{i}", 30, 5, 4, 1, 1) for i in range(3)])
    out = features.engagement_tier(features.engagement_score(feats)).collect()
    assert {(r.engagement_score, r.engagement_tier, r.tier_order) for r in out} == {(40.0, "Low", 2)}


def test_score_is_null_when_an_input_is_null(spark):
    feats = _feature_rows(spark, [("A", None, 5, 4, 1, 1), ("B", 10, 5, 4, 1, 1), ("C", 200, 0, 0, 0, 0)])
    out = {r.patient_id: r.engagement_score for r in features.engagement_score(feats).collect()}
    assert out["A"] is None and out["B"] == 100.0 and out["C"] == 0.0


def test_tier_bins_are_closed_on_the_right(spark):
    df = spark.createDataFrame([(s,) for s in [0.0, 25.0, 25.1, 50.0, 75.0, 100.0, -0.1, 100.1, None]],
                               "engagement_score double")
    got = [r.engagement_tier for r in features.engagement_tier(df).collect()]
    assert got == ["Inactive", "Inactive", "Low", "Low", "Medium", "High", None, None, None]


def test_tier_distribution_lists_all_four_tiers(spark):
    df = spark.createDataFrame([("A", "Low"), ("B", "Low"), ("C", "High"), ("D", None)],
                               "patient_id string, engagement_tier string")
    out = [tuple(r) for r in features.tier_distribution(df).collect()]
    assert out == [("Inactive", 1, 0, 3, 0.0), ("Low", 2, 2, 3, 66.7), ("Medium", 3, 0, 3, 0.0),
                   ("High", 4, 1, 3, 33.3)]


def test_churn_label_thresholds(spark):
    feats = spark.createDataFrame(
        [("A", 59, 100), ("B", 60, 60), ("C", 60, 59), ("D", None, 80), ("E", 90, None)],
        "patient_id string, tenure_days int, days_since_last_active int",
    )
    out = {r.patient_id: (r.disengaged, r.positive_share) for r in models.churn_label(feats).collect()}
    assert out == {"B": (1, 1 / 3), "C": (0, 1 / 3), "E": (0, 1 / 3)}


def test_student_t_p_value_matches_tables(spark):
    df = spark.createDataFrame([(2.228139, 10.0), (0.0, 5.0)], "t double, dof double")
    p = [r[0] for r in df.select(models.student_t_two_sided_p(F.col("t"), F.col("dof"))).collect()]
    assert abs(p[0] - 0.05) < 1e-6 and abs(p[1] - 1.0) < 1e-12


def test_welch_ttest_against_direct_formula(spark):
    a = [50.0, 52.5, 61.0, 47.0]
    b = [40.0, 45.5, 39.0]
    df = spark.createDataFrame([(v, True) for v in a] + [(v, False) for v in b], "score double, adopter boolean")
    r = models.welch_ttest(df, "score", F.col("adopter")).first()

    def mv(x):
        m = sum(x) / len(x)
        return m, sum((v - m) ** 2 for v in x) / (len(x) - 1)

    (ma, va), (mb, vb) = mv(a), mv(b)
    se = va / len(a) + vb / len(b)
    t = (ma - mb) / se ** 0.5
    dof = se ** 2 / ((va / len(a)) ** 2 / (len(a) - 1) + (vb / len(b)) ** 2 / (len(b) - 1))
    assert abs(r.t_stat - t) < 1e-9 and abs(r.df - dof) < 1e-9
    assert r.higher_group == "adopters" and 0 < r.p_value < 0.05 and r.significant


def test_welch_ttest_needs_two_rows_per_group(spark):
    df = spark.createDataFrame([(1.0, True), (2.0, False), (3.0, False)], "score double, adopter boolean")
    r = models.welch_ttest(df, "score", F.col("adopter")).first()
    assert r.t_stat is None and r.p_value is None and r.n_adopters == 1


def test_classification_report_without_predicted_positives(spark):
    df = spark.createDataFrame([("A", 1, 0.1), ("B", 0, 0.2), ("C", 0, 0.3)], "patient_id string, label int, score double")
    out = {r.row_label: r for r in models.classification_report(df).collect()}
    assert out["1"].precision == 0.0 and out["1"].recall == 0.0 and out["1"].support == 1
    assert out["0"].precision == 2 / 3 and out["accuracy"].f1 == 2 / 3 and out["accuracy"].precision is None


def test_boxplot_whiskers_and_outliers(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 100.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    r = models.boxplot_stats(df, "v", F.lit("all")).first()
    assert (r.q1, r.median, r.q3) == (2.0, 3.0, 4.0)
    assert (r.whisker_low, r.whisker_high, r.outliers) == (1.0, 4.0, 1)
