"""Ready-to-run reports: each reads the warehouse under ``root`` and returns a DataFrame.

``root`` is a folder of ``<table>.parquet`` tables or a prepared
:class:`~carepulse.sources.tables.Warehouse` (for example one whose facts a
job has already de-duplicated).

These are the entry points a scheduler or notebook calls; the computations
themselves live in :mod:`carepulse.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from carepulse.operators import approximate, cleaning, dashboard, features, history, kpis, measures, models, outreach, semantic, slicing
from carepulse.functions import calendar
from carepulse.functions.calendar import REPORTING_CALENDAR
from carepulse.session import cut_lineage
from carepulse.sources.tables import Warehouse, warehouse


def monthly_active_users(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    w = warehouse(spark, root)
    return kpis.monthly_active_users(w.portal_events, w.patients)


def participation_rate(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    w = warehouse(spark, root)
    return kpis.participation_rate(w.portal_events, w.patients)


def department_engagement(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    w = warehouse(spark, root)
    return kpis.department_engagement(w.portal_events, w.patients, w.departments)


def cohort_retention(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    w = warehouse(spark, root)
    return kpis.cohort_retention(w.portal_events, w.patients)


def noshow_telehealth(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    w = warehouse(spark, root)
    return kpis.noshow_telehealth(w.encounters, w.departments)


def campaign_effectiveness(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    w = warehouse(spark, root)
    return kpis.campaign_effectiveness(w.campaign_responses, w.campaigns, w.portal_events)


def nps_csat_trends(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    w = warehouse(spark, root)
    return kpis.nps_csat_trends(w.surveys)


def executive_summary(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    w = warehouse(spark, root)
    return kpis.executive_summary(w.portal_events, w.encounters, w.surveys, w.campaign_responses)


def _features(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    """The feature table, materialised once in the shared checkpoint folder.

    Scores, labels and model inputs read it several times (population
    statistics, quantile cuts, fitting), so it is written once rather than
    recomputed from the facts by each reader.
    """
    w = warehouse(spark, root)
    return cut_lineage(features.patient_features(w.patients, w.portal_events, w.encounters, w.surveys))


def _tiers(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    """Scores and tiers of every enrolled patient, materialised once for their several readers."""
    return cut_lineage(features.engagement_tier(features.engagement_score(_features(spark, root))))


def trailing_activity(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    return features.trailing_activity(warehouse(spark, root).portal_events)


def recency_tenure(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    w = warehouse(spark, root)
    return features.recency_tenure(w.patients, w.portal_events)


def behaviour_counts(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    w = warehouse(spark, root)
    return features.behaviour_counts(w.patients, w.portal_events, w.encounters)


def csat_median_impute(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    w = warehouse(spark, root)
    return features.csat_median_impute(w.patients, w.surveys)


def patient_features(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    return _features(spark, root)


def minmax_scale(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    return features.minmax_scale(_features(spark, root))


def winsorize(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    return features.winsorize(_features(spark, root))


def engagement_score(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    return features.engagement_score(_features(spark, root)).select("patient_id", "engagement_score")


def engagement_tier(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    return _tiers(spark, root).select("patient_id", "engagement_score", "engagement_tier", "tier_order")


def tier_distribution(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    return features.tier_distribution(_tiers(spark, root))


def _eligible(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    return models.churn_label(_features(spark, root))


def stand_in_scores(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    """Eligible patients with ``label`` = disengaged and ``score`` = (100 - engagement score) / 100.

    A risk score that needs no model: used to evaluate and rank without fitting.
    """
    eligible = models.churn_label(_tiers(spark, root))
    return cut_lineage(eligible.where(F.col("engagement_score").isNotNull()).select(
        "patient_id",
        F.col("disengaged").alias("label"),
        F.col("disengaged"),
        ((F.lit(100.0) - F.col("engagement_score")) / F.lit(100.0)).alias("score"),
    ))


def churn_label(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    return _eligible(spark, root).select(
        "patient_id", "tenure_days", "days_since_last_active", "disengaged", "positive_share"
    )


def design_matrix(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    return models.design_matrix(_eligible(spark, root))


def stratified_split(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    return models.stratified_split(_eligible(spark, root))


def standardize(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    eligible = _eligible(spark, root)
    wide, names = models.design_wide(eligible)
    numeric = models.to_long(wide, names).where(F.col("feature").isin(models.NUMERIC_FEATURES))
    long_values = numeric
    return models.standardize(long_values, models.stratified_split(eligible))


def class_weights(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    return models.class_weights(models.stratified_split(_eligible(spark, root)))


def _model_inputs(spark: SparkSession, root: str):
    eligible = _eligible(spark, root)
    wide, names = models.design_wide(eligible)
    split = models.stratified_split(eligible)
    return wide, names, split, models.class_weights(split)


def churn_logistic(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    wide, names, split, weights = _model_inputs(spark, root)
    return models.fit_logistic(wide, names, split, weights)[1]


def churn_forest(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    wide, names, split, weights = _model_inputs(spark, root)
    return models.fit_forest(wide, names, split, weights)[1]


def feature_importance(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    wide, names, split, weights = _model_inputs(spark, root)
    model, _ = models.fit_forest(wide, names, split, weights)
    return spark.createDataFrame(
        models.feature_importance(model, names), "rank int, feature string, importance double"
    )


def roc_auc(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    return models.roc_auc(stand_in_scores(spark, root))


def roc_curve(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    return models.roc_curve(stand_in_scores(spark, root))


def classification_report(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    return models.classification_report(stand_in_scores(spark, root))


def reengagement_list(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    return models.reengagement_list(stand_in_scores(spark, root))


def _scored_population(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    return _tiers(spark, root).where(F.col("engagement_score").isNotNull())


def welch_ttest(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    return models.welch_ttest(_scored_population(spark, root), "engagement_score", F.col("telehealth_visits") >= 1)


def boxplot_stats(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    group = F.when(F.col("telehealth_visits") >= 1, F.lit("adopters")).otherwise(F.lit("others"))
    return models.boxplot_stats(_scored_population(spark, root), "engagement_score", group)


def _summary_and_participation(spark: SparkSession, root: str | Warehouse) -> tuple[DataFrame, DataFrame]:
    return executive_summary(spark, root), participation_rate(spark, root)


def kpi_tiles(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    return dashboard.kpi_tiles(*_summary_and_participation(spark, root))


def kpi_direction(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    return dashboard.kpi_direction(kpi_tiles(spark, root))


def kpi_sparklines(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    return dashboard.kpi_sparklines(*_summary_and_participation(spark, root))


def trend_series(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    return dashboard.trend_series(executive_summary(spark, root), nps_csat_trends(spark, root))


def latest_department_ranking(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    return dashboard.latest_department_ranking(department_engagement(spark, root))


def retention_matrix(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    return dashboard.retention_matrix(cohort_retention(spark, root))


def campaign_leaderboard(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    return dashboard.campaign_leaderboard(campaign_effectiveness(spark, root))


def dashboard_payload(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    summary, participation = _summary_and_participation(spark, root)
    return dashboard.dashboard_payload(
        dashboard.kpi_tiles(summary, participation),
        dashboard.kpi_sparklines(summary, participation),
        dashboard.trend_series(summary, nps_csat_trends(spark, root)),
        dashboard.latest_department_ranking(department_engagement(spark, root)),
        dashboard.retention_matrix(cohort_retention(spark, root), last=10, offsets=10),
        dashboard.campaign_leaderboard(campaign_effectiveness(spark, root)),
        tier_distribution(spark, root),
    )


def engagement_measures(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    return measures.engagement_measures(warehouse(spark, root).portal_events)


def enrollment_measures(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    w = warehouse(spark, root)
    return measures.enrollment_measures(w.patients, w.portal_events)


def mau_growth_calendar(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    return measures.mau_growth_calendar(warehouse(spark, root).portal_events)


def rolling_mau(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    return measures.rolling_mau(warehouse(spark, root).portal_events)


def score_measures(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    return measures.score_measures(_tiers(spark, root))


def operations_measures(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    return measures.operations_measures(warehouse(spark, root).encounters)


def satisfaction_measures(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    return measures.satisfaction_measures(warehouse(spark, root).surveys)


def campaign_measures(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    return measures.campaign_measures(warehouse(spark, root).campaign_responses)


def mau_growth_rows(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    return measures.mau_growth_rows(monthly_active_users(spark, root))


def nps_category(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    return measures.nps_category(nps_csat_trends(spark, root))


def fixed_panel_participation(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    w = warehouse(spark, root)
    return measures.fixed_panel_participation(w.portal_events, w.patients)


def noshow_reaggregated(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    return measures.noshow_reaggregated(noshow_telehealth(spark, root))


def telehealth_band(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    return measures.telehealth_band(noshow_telehealth(spark, root))


def lift_direction(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    return measures.lift_direction(campaign_effectiveness(spark, root))


def sliced_measures(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    w = warehouse(spark, root)
    return slicing.sliced_measures(w.portal_events, w.encounters, w.patients)


def provider_drilldown(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    w = warehouse(spark, root)
    return slicing.provider_drilldown(w.encounters, w.providers)


def provider_noshow_trend(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    w = warehouse(spark, root)
    return slicing.provider_noshow_trend(w.encounters, w.providers)


def date_hierarchy(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    return slicing.date_hierarchy(warehouse(spark, root).portal_events)


def time_intelligence(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    return slicing.time_intelligence(warehouse(spark, root).portal_events)


def department_scope(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    w = warehouse(spark, root)
    return slicing.department_scope(w.encounters, w.department_grants)


def department_heatmap(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    return slicing.department_heatmap(department_engagement(spark, root), warehouse(spark, root).departments)


def lift_waterfall(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    return slicing.lift_waterfall(campaign_effectiveness(spark, root))


def campaign_audience(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    w = warehouse(spark, root)
    return slicing.campaign_audience(w.campaigns, w.patients)


def audience_sample(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    return slicing.audience_sample(campaign_audience(spark, root))


def approx_monthly_active_users(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    return approximate.approx_monthly_active_users(warehouse(spark, root).portal_events)


def approx_session_quantiles(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    w = warehouse(spark, root)
    return approximate.session_quantiles(w.portal_events, w.patients, w.departments)


def date_spine(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    """The reporting calendar's date dimension (the facts' dates join to it)."""
    return calendar.date_spine(spark, REPORTING_CALENDAR.start, REPORTING_CALENDAR.end)


def quarantine_reason_counts(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    """Portal event rows per quarantine reason, with 'accepted' for the clean rows."""
    w = warehouse(spark, root)
    flagged = cleaning.flag_events(w.portal_events, w.patients, REPORTING_CALENDAR)
    return flagged.groupBy(F.coalesce(F.col("reason"), F.lit("accepted")).alias("reason")).agg(
        F.count("*").alias("rows")
    )


def department_quarter_measures(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    """Portal events, active patients and mean session length by primary department name and quarter."""
    w = warehouse(spark, root)
    return semantic.evaluate_measures(
        "portal_events", w.portal_events, ["portal_events", "active_patients", "avg_session_sec"],
        by=["department_name", "quarter"], patients=w.patients, departments=w.departments,
    )


def patient_scores_history(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    """Engagement score and tier of every enrolled patient at each month's end, beside the tier a month before."""
    w = warehouse(spark, root)
    return history.score_history(cut_lineage(history.features_by_date(w.patients, w.portal_events, history.month_ends())))


def tier_migration(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    """Patients who moved from each engagement tier to each other one from month's end to month's end."""
    return history.tier_migration(patient_scores_history(spark, root), history.month_ends()[0])


def campaign_control_lift(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    """Activity change of the patients a campaign touched, against eligible ones it did not touch."""
    w = warehouse(spark, root)
    return outreach.campaign_control_lift(w.campaigns, w.campaign_responses, w.patients, w.portal_events)


def channel_effectiveness(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    """Reach, engagement and activity lift of each single outreach channel."""
    w = warehouse(spark, root)
    return outreach.channel_effectiveness(w.campaign_responses, w.campaigns, w.portal_events)


def campaign_lift_by_segment(spark: SparkSession, root: str | Warehouse) -> DataFrame:
    """Before/after activity lift of each campaign by the patient attributes that campaigns select by."""
    w = warehouse(spark, root)
    return outreach.campaign_lift_by_segment(w.campaign_responses, w.campaigns, w.patients, w.portal_events)
