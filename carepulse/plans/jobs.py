"""Scheduled jobs: each reads the warehouse, writes its published tables and returns a result.

Every job writes below ``out`` (default: a new run folder under the
cluster's shared ``spark.checkpoint.dir``) and cuts lineage at the tables it
publishes, so later steps read the written data rather than recomputing it.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.operators import catalog, cleaning, conform, dashboard, features, filter_cube, forecast, history, journeys, models, publication
from carepulse.functions.calendar import REPORTING_CALENDAR, Calendar
from carepulse.functions.ranking import unique_rank
from carepulse.plans import reports
from carepulse.session import cut_lineage, run_folder
from carepulse.sources import tables, warehouse
from carepulse.sources.tables import PreparedWarehouse, Warehouse

SCORE_COLUMNS = [
    "patient_id", "age", "region", "insurance_type", "chronic_condition_flag", "tenure_days", "events_180d",
    "events_90d", "avg_session_sec", "distinct_active_days_180d", "messages_180d", "lab_views",
    "telehealth_visits", "no_shows", "avg_csat", "days_since_last_active", "engagement_score", "engagement_tier",
]


def _out(spark: SparkSession, out: str | None, job: str) -> str:
    return out.rstrip("/") if out else run_folder(spark, job)


def engagement_scoring(
    spark: SparkSession, root: str | Warehouse, out: str | None = None, as_of: str | dt.date = features.DEFAULT_AS_OF
) -> dict[str, str]:
    """Score and tier every enrolled patient; write the score table and the tier distribution.

    Returns the paths written.
    """
    out = _out(spark, out, "engagement_scoring")
    w = tables.warehouse(spark, root)
    feats = cut_lineage(features.patient_features(w.patients, w.portal_events, w.encounters, w.surveys, as_of))
    tiers = features.engagement_tier(features.engagement_score(feats))
    scores_path = f"{out}/patient_engagement_scores"
    tiers.select(*SCORE_COLUMNS).write.mode("overwrite").parquet(scores_path)
    scores = spark.read.parquet(scores_path)
    dist_path = f"{out}/tier_distribution"
    features.tier_distribution(scores).write.mode("overwrite").parquet(dist_path)
    return {"scores": scores_path, "tier_distribution": dist_path}


def engagement_scoring_job(spark: SparkSession, root: str) -> DataFrame:
    """The published score table of an engagement-scoring run."""
    paths = engagement_scoring(spark, root)
    return spark.read.parquet(paths["scores"])


def disengagement_model(spark: SparkSession, root: str, out: str | None = None) -> dict[str, str]:
    """Label, split, fit the logistic and forest models, evaluate and publish.

    Writes: metrics (AUC, class counts, rows scored and rows left out for
    NULL inputs per model), ROC curves, forest importances, the forest's
    classification report at 0.5, the test-set scores, and ``risk_list``: every
    eligible patient without NULL inputs, ranked by the forest's risk for
    outreach. Returns the paths.
    """
    out = _out(spark, out, "disengagement_model")
    w = Warehouse(spark, root)
    feats = cut_lineage(features.patient_features(w.patients, w.portal_events, w.encounters, w.surveys))
    eligible = models.churn_label(feats)
    wide, names = models.design_wide(eligible)
    wide = cut_lineage(wide)
    split = cut_lineage(models.stratified_split(eligible))
    weights = models.class_weights(split)
    dropped = (
        models.null_input_rows(wide, names).join(split, "patient_id").groupBy("split").count().collect()
    )
    left_out = {part: sum(r["count"] for r in dropped if r["split"] == part) for part in ("train", "test")}
    _, logistic = models.fit_logistic(wide, names, split, weights)
    forest_model, forest = models.fit_forest(wide, names, split, weights)
    paths = {"risk_list": f"{out}/risk_list"}
    models.risk_ranking(models.score_rows(forest_model, wide, names)).write.mode("overwrite").parquet(paths["risk_list"])
    metric_rows = []
    for name, scored in (("logistic_regression", logistic), ("random_forest", forest)):
        scored = scored.withColumn("model", F.lit(name))
        path = f"{out}/scores_{name}"
        scored.write.mode("overwrite").parquet(path)
        scored = spark.read.parquet(path).withColumnRenamed("disengaged", "label").withColumnRenamed(
            "p_disengaged", "score"
        )
        auc = models.roc_auc(scored).first()
        metric_rows.append((name, auc["auc"], auc["positives"], auc["negatives"], left_out["train"], left_out["test"]))
        curve = f"{out}/roc_curve_{name}"
        models.roc_curve(scored).write.mode("overwrite").parquet(curve)
        paths[f"roc_curve_{name}"] = curve
        if name == "random_forest":
            report = f"{out}/classification_report"
            models.classification_report(scored).write.mode("overwrite").parquet(report)
            paths["classification_report"] = report
    metrics = spark.createDataFrame(
        metric_rows, "model string, auc double, positives bigint, negatives bigint, train_rows_left_out bigint, test_rows_left_out bigint"
    )
    paths["metrics"] = f"{out}/metrics"
    metrics.write.mode("overwrite").parquet(paths["metrics"])
    paths["feature_importance"] = f"{out}/feature_importance"
    spark.createDataFrame(
        models.feature_importance(forest_model, names), "rank int, feature string, importance double"
    ).write.mode("overwrite").parquet(paths["feature_importance"])
    return paths


def disengagement_model_job(spark: SparkSession, root: str) -> DataFrame:
    """The metrics table of a disengagement-model run."""
    return spark.read.parquet(disengagement_model(spark, root)["metrics"])


def kpi_reports(spark: SparkSession, root: str | Warehouse) -> dict[str, object]:
    """The eight KPI reports as zero-argument callables, for publishing."""
    return {name: (lambda n=name: getattr(reports, n)(spark, root)) for name in warehouse.EXTRACT_NAMES}


def kpi_extract_publish(spark: SparkSession, root: str | Warehouse, out: str | None = None) -> DataFrame:
    """Publish the eight KPI extracts as headed CSV under ``out``; rows per extract.

    The latest row of each event is found once for all eight reports.
    """
    out = _out(spark, out, "kpi_extracts")
    prepared = root if isinstance(root, Warehouse) else PreparedWarehouse(spark, root, f"{out}/prepared")
    return warehouse.publish_extracts(spark, kpi_reports(spark, prepared), f"{out}/extracts", f"{out}/staging")


def extract_read_back(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the executive summary extract, then read it back with its schema."""
    out = _out(spark, out, "kpi_extracts")
    summary = {"executive_summary": lambda: reports.executive_summary(spark, root)}
    warehouse.publish_extracts(spark, summary, f"{out}/extracts", f"{out}/staging")
    return warehouse.read_extract(spark, f"{out}/extracts", "08_executive_summary_view")


def integrity_audit(spark: SparkSession, root: str, cal: Calendar = REPORTING_CALENDAR) -> DataFrame:
    """Key, required-column and foreign-key violations of the warehouse under ``root``."""
    return warehouse.integrity_audit(Warehouse(spark, root).table, cal)


def event_quarantine(spark: SparkSession, root: str, out: str | None = None,
                     cal: Calendar = REPORTING_CALENDAR) -> dict[str, str]:
    """Split raw portal events into a clean table and a quarantine table with reasons.

    Writes ``clean_events``, ``quarantine`` and ``reason_counts``; returns the paths.
    """
    out = _out(spark, out, "event_quarantine")
    w = Warehouse(spark, root)
    flagged = cut_lineage(cleaning.flag_events(w.portal_events, w.patients, cal))
    paths = {k: f"{out}/{k}" for k in ("clean_events", "quarantine", "reason_counts")}
    cleaning.accepted(flagged).write.mode("overwrite").parquet(paths["clean_events"])
    cleaning.quarantined(flagged).write.mode("overwrite").parquet(paths["quarantine"])
    flagged.groupBy(F.coalesce(F.col("reason"), F.lit("accepted")).alias("reason")).agg(
        F.count("*").alias("rows")
    ).write.mode("overwrite").parquet(paths["reason_counts"])
    return paths


def event_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    """The quarantined rows of a quarantine run, with their reasons."""
    return spark.read.parquet(event_quarantine(spark, root)["quarantine"])


def dashboard_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the KPI extracts and the score table, then build the dashboard document from them.

    The document is built from the published files (read back with their
    known schemas), as the dashboard page consumes them, and written as JSON
    to ``out/dashboard.json``. Returns the one-row payload.
    """
    out = _out(spark, out, "dashboard")
    prepared = PreparedWarehouse(spark, root, f"{out}/prepared")
    kpi_extract_publish(spark, prepared, out)
    ex = f"{out}/extracts"
    summary = warehouse.read_extract(spark, ex, "08_executive_summary_view")
    participation = warehouse.read_extract(spark, ex, "02_patient_participation_rate")
    trends = warehouse.read_extract(spark, ex, "07_nps_csat_trends")
    dept = warehouse.read_extract(spark, ex, "03_engagement_by_department")
    cohorts = warehouse.read_extract(spark, ex, "04_cohort_retention")
    campaigns = warehouse.read_extract(spark, ex, "06_campaign_effectiveness")
    scores = spark.read.parquet(engagement_scoring(spark, prepared, f"{out}/scoring")["scores"])
    tier_table = scores.withColumn("tier_order", features.tier_of(F.col("engagement_score"))[1])
    payload = dashboard.dashboard_payload(
        dashboard.kpi_tiles(summary, participation),
        dashboard.kpi_sparklines(summary, participation),
        dashboard.trend_series(summary, trends),
        dashboard.latest_department_ranking(dept),
        dashboard.retention_matrix(cohorts, last=10, offsets=10),
        dashboard.campaign_leaderboard(campaigns),
        features.tier_distribution(tier_table),
    )
    payload.write.mode("overwrite").text(f"{out}/dashboard.json")
    return spark.read.text(f"{out}/dashboard.json").withColumnRenamed("value", "payload")


def payload_document(payload: DataFrame) -> dict:
    """The dashboard document as a Python dict (it is one small row)."""
    return json.loads(payload.first()["payload"])


def dashboard_filter_cube(spark: SparkSession, root: str | Warehouse, out: str | None = None) -> DataFrame:
    """Write the monthly dashboard figures for every setting of the dashboard's filters, and return them."""
    path = f"{_out(spark, out, 'filter_cube')}/filter_cube"
    w = tables.warehouse(spark, root)
    scored = features.engagement_score(cut_lineage(features.patient_features(w.patients, w.portal_events, w.encounters, w.surveys)))
    tiers = cut_lineage(features.engagement_tier(scored).select("patient_id", "engagement_score", "engagement_tier"))
    cube = filter_cube.dashboard_filter_cube(w.patients, tiers, w.portal_events, w.encounters, w.surveys, w.campaign_responses)
    cube.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def category_conform(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the tables with category columns, each category in one spelling, and return the report of all spellings."""
    out = _out(spark, out, "category_conform")
    w, found = Warehouse(spark, root), {}
    for name, columns in conform.CATEGORY_COLUMNS.items():
        found[name] = cut_lineage(conform.category_spellings(w.table(name), columns))
        conform.conform_table(w.table(name), columns, found[name]).write.mode("overwrite").parquet(f"{out}/{name}.parquet")
    conform.all_spellings(found).write.mode("overwrite").parquet(f"{out}/category_spellings")
    return spark.read.parquet(f"{out}/category_spellings")


def inactivity_forecast(
    spark: SparkSession, root: str | Warehouse, out: str | None = None, as_of: dt.date = dt.date(2026, 6, 9)
) -> DataFrame:
    """Write the ranked forecast of active patients who will go dark and, where the outcome is known, its AUC; return the forecast."""
    out = _out(spark, out, "inactivity_forecast")
    w = tables.warehouse(spark, root)
    forecast.inactivity_forecast(w.patients, w.portal_events, as_of).write.mode("overwrite").parquet(f"{out}/forecast")
    ranked = spark.read.parquet(f"{out}/forecast")
    models.roc_auc(ranked.where("went_dark is not null"), "went_dark", "p_goes_dark").write.mode("overwrite").parquet(f"{out}/auc")
    return ranked


def disengagement_risk_list(spark: SparkSession, root: str | Warehouse, out: str | None = None) -> DataFrame:
    """Write every eligible patient ranked by the better model's risk, and return the list.

    The model with the higher AUC on the held-out patients is used. ``models``
    reports both, ``missing_inputs`` the patients that lack an input: they
    stay in the list, ranked last, with a NULL risk.
    """
    out = _out(spark, out, "disengagement_risk")
    w = tables.warehouse(spark, root)
    eligible = cut_lineage(models.churn_label(features.patient_features(w.patients, w.portal_events, w.encounters, w.surveys)))
    wide, names = models.design_wide(eligible)
    split = cut_lineage(models.stratified_split(eligible))
    weights = models.class_weights(split)
    fitted = {
        "logistic_regression": (*models.fit_logistic(wide, names, split, weights), models.standardized_wide(wide, names, split)),
        "random_forest": (*models.fit_forest(wide, names, split, weights), wide),
    }
    auc = {name: models.roc_auc(test, "disengaged", "p_disengaged").first()["auc"] for name, (_, test, _) in fitted.items()}
    used = max(auc, key=lambda name: -1.0 if auc[name] is None else auc[name])
    spark.createDataFrame([(name, value, name == used) for name, value in auc.items()], "model string, auc double, used boolean").write.mode(
        "overwrite"
    ).parquet(f"{out}/models")
    models.null_input_rows(wide, names).select("patient_id").write.mode("overwrite").parquet(f"{out}/missing_inputs")
    model, _, inputs = fitted[used]
    risk = models.score_rows(model, inputs, names).select("patient_id", "p_disengaged")
    listed = eligible.select("patient_id", "disengaged", "days_since_last_active").join(risk, "patient_id", "left")
    ranked = unique_rank(listed, [F.col("p_disengaged").desc_nulls_last(), F.col("patient_id").asc()], "risk_rank")
    ranked.select(
        "patient_id", F.col("risk_rank").cast("int").alias("risk_rank"), "p_disengaged", "disengaged", "days_since_last_active"
    ).write.mode("overwrite").parquet(f"{out}/risk_list")
    return spark.read.parquet(f"{out}/risk_list")


def dormancy_returns(spark: SparkSession, root: str | Warehouse, out: str | None = None, as_of: dt.date = REPORTING_CALENDAR.end) -> DataFrame:
    """Write every silent spell of enrolled patients and, per campaign, who was touched in one and came back; return the spells."""
    out = _out(spark, out, "dormancy_returns")
    w = tables.warehouse(spark, root)
    spells = cut_lineage(journeys.silent_spells(w.patients, w.portal_events, as_of))
    touches = cut_lineage(journeys.touches_in_silence(spells, w.campaign_responses, w.campaigns, as_of))
    journeys.returns_by_campaign(touches).write.mode("overwrite").parquet(f"{out}/campaign_returns")
    journeys.dormancy_returns(spells, touches).write.mode("overwrite").parquet(f"{out}/silent_spells")
    return spark.read.parquet(f"{out}/silent_spells")


def visit_satisfaction(spark: SparkSession, root: str | Warehouse, out: str | None = None, days: int = 30) -> DataFrame:
    """Write each survey with the visit it followed and the number without one; return satisfaction by department, provider and type."""
    out = _out(spark, out, "visit_satisfaction")
    w = tables.warehouse(spark, root)
    journeys.surveys_with_visits(w.surveys, w.encounters, days).write.mode("overwrite").parquet(f"{out}/survey_visits")
    traced = spark.read.parquet(f"{out}/survey_visits")
    traced.agg(F.count("*").alias("surveys"), F.count_if(F.col("encounter_id").isNull()).alias("without_visit")).write.mode("overwrite").parquet(
        f"{out}/coverage"
    )
    return journeys.visit_satisfaction(traced)


def telehealth_effect(spark: SparkSession, root: str | Warehouse, out: str | None = None) -> DataFrame:
    """Write the monthly effect of a first telehealth visit on portal use, and its mean weighted by adopters; return the months."""
    out = _out(spark, out, "telehealth_effect")
    w = tables.warehouse(spark, root)
    journeys.telehealth_effect(w.patients, w.encounters, w.portal_events).write.mode("overwrite").parquet(f"{out}/months")
    months = spark.read.parquet(f"{out}/months")
    weighted = months.where("net_effect is not null").agg(
        F.sum("adopters").alias("adopters"), F.try_divide(F.sum(F.col("net_effect") * F.col("adopters")), F.sum("adopters")).alias("net_effect")
    )
    weighted.write.mode("overwrite").parquet(f"{out}/overall")
    return months


def published_figures_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write each month's portal figures as they stood at every month's end, and return them."""
    path = f"{_out(spark, out, 'published_figures')}/history"
    # Raw events: earlier publications knew rows that were replaced later.
    events = Warehouse(spark, root).portal_events
    publication.published_figures_history(events, history.month_ends()).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def measure_catalog(spark: SparkSession, root: str | Warehouse, out: str | None = None) -> DataFrame:
    """Write every monthly measure by every attribute that filters it as one long table, and return it."""
    path = f"{_out(spark, out, 'measure_catalog')}/measures"
    w = tables.warehouse(spark, root)
    catalog.measure_catalog(
        w.patients, w.providers, w.departments, w.campaigns, w.portal_events, w.encounters, w.surveys, w.campaign_responses
    ).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
