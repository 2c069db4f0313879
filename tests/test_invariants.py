"""Cross-report totals and invariance under repartitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from carepulse.operators import kpis
from carepulse.plans import reports
from carepulse.sources.tables import Warehouse
from tests.conftest import normalise


def test_reports_agree_on_shared_totals(spark, sf001):
    summary = {r.year_month: r for r in reports.executive_summary(spark, sf001).collect()}
    mau = {r.year_month: r.active_users for r in reports.monthly_active_users(spark, sf001).collect()}
    assert all(summary[m].active_users == n for m, n in mau.items())
    ops = reports.noshow_telehealth(spark, sf001).groupBy("year_month").agg(F.sum("telehealth_visits").alias("t"))
    w = Warehouse(spark, sf001)
    known = w.departments.select("department_id")
    enc = w.encounters.join(known, "department_id", "left_semi")
    known_summary = {r.year_month: r.telehealth_visits for r in kpis.executive_summary(
        w.portal_events, enc, w.surveys, w.campaign_responses).collect()}
    assert {r.year_month: r.t for r in ops.collect()} == {m: v for m, v in known_summary.items() if m in
                                                         {r.year_month for r in ops.collect()}}
    trends = {r.year_month: (r.nps_score, r.avg_csat) for r in reports.nps_csat_trends(spark, sf001).collect()}
    assert all((summary[m].nps_score, summary[m].avg_csat) == v for m, v in trends.items())
    touches = reports.campaign_measures(spark, sf001).agg(F.sum("campaign_touches")).first()[0]
    assert touches == w.campaign_responses.count()


def test_results_do_not_depend_on_partitioning(spark, sf001):
    w = Warehouse(spark, sf001)
    args = (w.portal_events, w.encounters, w.surveys, w.campaign_responses)
    shuffled = [df.repartition(13) for df in args]
    assert normalise(kpis.executive_summary(*args).collect()) == normalise(kpis.executive_summary(*shuffled).collect())
    a = kpis.campaign_effectiveness(w.campaign_responses, w.campaigns, w.portal_events).collect()
    b = kpis.campaign_effectiveness(w.campaign_responses.repartition(5), w.campaigns,
                                    w.portal_events.repartition(11)).collect()
    assert normalise(a) == normalise(b)


def test_scores_lie_between_0_and_100_and_cover_all_tiers(spark, sf001):
    tiers = reports.engagement_tier(spark, sf001)
    assert tiers.where((F.col("engagement_score") < 0) | (F.col("engagement_score") > 100)).count() == 0
    dist = {r.engagement_tier: r.patients for r in reports.tier_distribution(spark, sf001).collect()}
    assert set(dist) == {"Inactive", "Low", "Medium", "High"}
