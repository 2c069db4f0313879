"""Disengagement label, model inputs, seeded split, models and their evaluation.

Everything stays distributed: the label and design matrix are column
expressions over the feature table, the split is a seeded hash rank per
class, scaling statistics are one small aggregate per feature, the models are
Spark MLlib estimators, and ROC points come from running totals over
distinct scores computed bucket by bucket. Only category levels and model
parameters ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.ranking import descending_running_totals, hashed_rank
from carepulse.operators.features import attach_stats
from carepulse.session import cut_lineage

# Numeric model inputs, in design-matrix order.
NUMERIC_FEATURES = [
    "age", "tenure_days", "events_180d", "avg_session_sec", "distinct_active_days_180d",
    "messages_180d", "lab_views", "telehealth_visits", "no_shows", "avg_csat", "chronic_condition_flag",
]
# Categorical inputs expanded to indicators, dropping each one's first level.
CATEGORICAL_FEATURES = ["insurance_type", "region"]


def churn_label(features: DataFrame, min_tenure: int = 60, idle_days: int = 60) -> DataFrame:
    """Eligible patients (tenure >= min_tenure) with ``disengaged`` and the positive share."""
    eligible = features.where(F.col("tenure_days") >= min_tenure).withColumn(
        "disengaged", F.coalesce((F.col("days_since_last_active") >= idle_days).cast("int"), F.lit(0))
    )
    share = eligible.agg(F.avg("disengaged").cast("double").alias("positive_share"))
    return attach_stats(eligible, share)


def indicator_levels(df: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES) -> dict[str, list[str]]:
    """Distinct non-NULL stored values of each categorical column, sorted by code point."""
    levels = {}
    for c in columns:
        values = [r[0] for r in df.where(F.col(c).isNotNull()).select(c).distinct().collect()]
        levels[c] = sorted(values)
    return levels


def design_columns(
    levels: dict[str, list[str]], numeric: Sequence[str] = NUMERIC_FEATURES
) -> list[tuple[str, Column]]:
    """(feature name, double expression) pairs of the design matrix."""
    out = [(c, F.col(c).cast("int").cast("double") if c == "chronic_condition_flag" else F.col(c).cast("double"))
           for c in numeric]
    for c, values in levels.items():
        for v in values[1:]:
            out.append((f"{c}_{v}", F.when(F.col(c) == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0))))
    return out


def design_wide(eligible: DataFrame, levels: dict[str, list[str]] | None = None) -> tuple[DataFrame, list[str]]:
    """One row per eligible patient with one double column per feature, plus the label.

    Feature names can differ only in case or spacing ("region_South" and
    "region_south "), so the wide columns are positional (``f0``, ``f1``, ...)
    and the returned list gives each one's feature name.
    """
    levels = levels if levels is not None else indicator_levels(eligible)
    cols = design_columns(levels)
    wide = eligible.select(
        "patient_id", "disengaged", *[expr.alias(f"f{i}") for i, (_, expr) in enumerate(cols)]
    )
    return wide, [name for name, _ in cols]


def to_long(wide: DataFrame, names: list[str], value: str = "value") -> DataFrame:
    """(patient_id, feature, value) rows from positional wide columns."""
    pairs = [F.struct(F.lit(n).alias("feature"), F.col(f"f{i}").alias(value)) for i, n in enumerate(names)]
    return wide.select("patient_id", F.inline(F.array(*pairs)))


def design_matrix(eligible: DataFrame, levels: dict[str, list[str]] | None = None) -> DataFrame:
    """Long form (patient_id, feature, value) of the design matrix."""
    wide, names = design_wide(eligible, levels)
    return to_long(wide, names)


def stratified_split(eligible: DataFrame, label: str = "disengaged", test_share: float = 0.25,
                     seed: int = 42) -> DataFrame:
    """Seeded split keeping each class's share: per class of n rows, round(n * test_share) go to test.

    Halves round up. Which rows go to test is decided by a seeded hash rank of
    ``patient_id`` within the class.
    """
    ranked = hashed_rank(eligible.select("patient_id", label), [label], "patient_id", seed)
    n_test = F.floor(F.col("group_rows") * F.lit(float(test_share)) + F.lit(0.5))
    return ranked.select(
        "patient_id",
        F.col(label).cast("int").alias(label),
        F.when(F.col("draw_rank") <= n_test, F.lit("test")).otherwise(F.lit("train")).alias("split"),
    )


def _train_stats(long_values: DataFrame, split: DataFrame) -> DataFrame:
    """(feature, mean, population deviation) over train rows with a value."""
    train = split.where(F.col("split") == "train").select("patient_id")
    return (
        long_values.where(F.col("value").isNotNull())
        .join(train, "patient_id", "left_semi")
        .groupBy("feature")
        .agg(F.avg("value").alias("_mean"), F.stddev_pop("value").alias("_sd"))
    )


def standardize(long_values: DataFrame, split: DataFrame) -> DataFrame:
    """Z-scores per feature from train-row means and population deviations.

    ``long_values`` is (patient_id, feature, value); ``split`` is
    (patient_id, split). A zero deviation gives 0; NULL stays NULL.
    """
    tagged = long_values.join(split.select("patient_id", "split"), "patient_id")
    stats = _train_stats(long_values, split)
    # One row per feature: a bounded table.
    z = F.when(F.col("value").isNull(), F.lit(None).cast("double")).when(
        (F.col("_sd") == 0) | F.col("_sd").isNull(), F.lit(0.0)
    ).otherwise((F.col("value") - F.col("_mean")) / F.col("_sd"))
    return tagged.join(F.broadcast(stats), "feature", "left").select("patient_id", "feature", z.alias("z"))


def class_weights(split: DataFrame, label: str = "disengaged") -> DataFrame:
    """Balanced weights ``train rows / (2 * class rows)`` from the training split."""
    train = split.where(F.col("split") == "train")
    counts = train.groupBy(label).agg(F.count("*").alias("rows"))
    total = train.agg(F.count("*").alias("_train"))
    return attach_stats(counts, total).select(
        F.col(label).cast("int").alias(label),
        F.col("rows").cast("long"),
        (F.col("_train") / (F.lit(2.0) * F.col("rows"))).alias("weight"),
    )


def _weighted(wide: DataFrame, split: DataFrame, weights: DataFrame) -> DataFrame:
    # One weight row per class: a bounded table.
    return wide.join(split.select("patient_id", "split"), "patient_id").join(
        F.broadcast(weights.select("disengaged", "weight")), "disengaged", "left"
    )


def _assemble(df: DataFrame, names: list[str]) -> DataFrame:
    assembler = VectorAssembler(
        inputCols=[f"f{i}" for i in range(len(names))], outputCol="features", handleInvalid="skip"
    )
    return assembler.transform(df)


def _probability(pred: DataFrame) -> DataFrame:
    return pred.select(
        "patient_id",
        F.col("disengaged").cast("int").alias("disengaged"),
        vector_to_array(F.col("probability")).getItem(1).cast("double").alias("p_disengaged"),
    )


def standardized_wide(wide: DataFrame, names: list[str], split: DataFrame) -> DataFrame:
    """The wide design matrix with every feature z-scored on train statistics."""
    stats = _train_stats(to_long(wide, names), split)
    # One row per feature: collected to build one z-score expression per column.
    moments = {r["feature"]: (r["_mean"], r["_sd"]) for r in stats.collect()}
    cols = []
    for i, n in enumerate(names):
        mean, sd = moments.get(n, (None, None))
        x = F.col(f"f{i}")
        if mean is None or not sd:
            z = F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.lit(0.0))
        else:
            z = (x - F.lit(mean)) / F.lit(sd)
        cols.append(z.alias(f"f{i}"))
    return wide.select("patient_id", "disengaged", *cols)


def fit_logistic(wide: DataFrame, names: list[str], split: DataFrame, weights: DataFrame, c: float = 1.0):
    """L2 logistic regression with inverse strength ``c`` on standardized inputs.

    The penalised objective ``C * sum(w * loss) + |beta|^2 / 2`` has the same
    optimum as MLlib's ``sum(w * loss) / sum(w) + regParam * |beta|^2 / 2`` with
    ``regParam = 1 / (C * sum(w))``; balanced weights sum to the train count.
    Returns (model, scored test rows).
    """
    data = _assemble(cut_lineage(_weighted(standardized_wide(wide, names, split), split, weights)), names)
    train = data.where(F.col("split") == "train").withColumn("disengaged", F.col("disengaged").cast("double"))
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    weight_sum = train.agg(F.sum("weight")).first()[0] or 1.0
    lr = LogisticRegression(
        featuresCol="features", labelCol="disengaged", weightCol="weight", maxIter=1000,
        regParam=1.0 / (c * weight_sum), elasticNetParam=0.0, standardization=False, tol=1e-8,
    )
    model = lr.fit(train)
    train.unpersist()
    test = data.where(F.col("split") == "test")
    return model, _probability(model.transform(test))


def fit_forest(wide: DataFrame, names: list[str], split: DataFrame, weights: DataFrame, trees: int = 300,
               depth: int = 6, min_leaf: int = 10, seed: int = 42):
    """Class-weighted random forest on unscaled inputs. Returns (model, scored test rows)."""
    data = _assemble(cut_lineage(_weighted(wide, split, weights)), names)
    train = data.where(F.col("split") == "train").withColumn("disengaged", F.col("disengaged").cast("double"))
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    rf = RandomForestClassifier(
        featuresCol="features", labelCol="disengaged", weightCol="weight", numTrees=trees, maxDepth=depth,
        minInstancesPerNode=min_leaf, featureSubsetStrategy="sqrt", seed=seed,
    )
    model = rf.fit(train)
    train.unpersist()
    test = data.where(F.col("split") == "test")
    return model, _probability(model.transform(test))


def score_rows(model, wide: DataFrame, names: list[str]) -> DataFrame:
    """A fitted forest's risk for every row of the wide matrix; rows with a NULL input are left out."""
    return _probability(model.transform(_assemble(wide, names)))


def risk_ranking(scored: DataFrame) -> DataFrame:
    """All scored patients with ``risk_rank``, 1 for the highest risk; equal risks share a rank."""
    per_score = scored.groupBy("p_disengaged").agg(F.count("*").alias("patients"))
    ranks = descending_running_totals(per_score, "p_disengaged", ["patients"]).select(
        "p_disengaged", (F.col("cum_patients") - F.col("patients") + 1).cast("long").alias("risk_rank")
    )
    return scored.join(ranks, "p_disengaged").select("risk_rank", "patient_id", "p_disengaged", "disengaged")


def null_input_rows(wide: DataFrame, names: list[str]) -> DataFrame:
    """Rows per split that carry a NULL input and so are left out of fitting and scoring."""
    any_null = F.lit(False)
    for i in range(len(names)):
        any_null = any_null | F.col(f"f{i}").isNull()
    return wide.where(any_null)


def feature_importance(model, names: list[str], k: int = 10):
    """Top-k impurity importances of a fitted forest as (rank, feature, importance) tuples."""
    values = model.featureImportances.toArray().tolist()
    ordered = sorted(zip(names, values), key=lambda fv: (-fv[1], fv[0]))[:k]
    return [(i + 1, name, float(v)) for i, (name, v) in enumerate(ordered)]


def score_counts(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """(score, positives, negatives) per distinct non-NULL score."""
    return (
        scored.where(F.col(score).isNotNull())
        .groupBy(F.col(score).cast("double").alias("score"))
        .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    )


def roc_curve(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """ROC points: point 0 at (0, 0), then one per distinct score in descending order."""
    per_score = score_counts(scored, label, score)
    totals = per_score.agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    running = descending_running_totals(per_score, "score", ["pos", "neg"], position_col="point")
    points = attach_stats(running, totals).select(
        F.col("point").cast("int"),
        F.col("score").alias("threshold"),
        F.try_divide(F.col("cum_neg").cast("double"), F.col("_N").cast("double")).alias("fpr"),
        F.try_divide(F.col("cum_pos").cast("double"), F.col("_P").cast("double")).alias("tpr"),
    )
    spark = scored.sparkSession
    origin = spark.createDataFrame([(0, None, 0.0, 0.0)], "point int, threshold double, fpr double, tpr double")
    return origin.unionByName(points)


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Area under the ROC curve (ties count half), with the class counts."""
    per_score = score_counts(scored, label, score)
    running = descending_running_totals(per_score, "score", ["pos", "neg"])
    # Trapezoid per distinct score: width neg/N, mean height (2*cum_pos - pos)/(2P).
    area = running.agg(
        F.sum(F.col("neg") * (F.lit(2.0) * F.col("cum_pos") - F.col("pos"))).alias("_area2"),
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
    )
    p = F.coalesce(F.col("positives"), F.lit(0)).cast("long")
    n = F.coalesce(F.col("negatives"), F.lit(0)).cast("long")
    auc = F.when((p > 0) & (n > 0), F.col("_area2") / (F.lit(2.0) * p * n))
    return area.select(auc.cast("double").alias("auc"), p.alias("positives"), n.alias("negatives"))


def classification_report(scored: DataFrame, label: str = "label", score: str = "score",
                          threshold: float = 0.5) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted means."""
    pred = F.col(score) >= F.lit(float(threshold))
    truth = F.col(label) == 1
    cm = scored.where(F.col(score).isNotNull()).agg(
        F.count_if(pred & truth).alias("tp"),
        F.count_if(pred & ~truth).alias("fp"),
        F.count_if(~pred & truth).alias("fn"),
        F.count_if(~pred & ~truth).alias("tn"),
    )

    def div(a: Column, b: Column) -> Column:
        return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b.cast("double"))

    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    p1, r1 = div(tp, tp + fp), div(tp, tp + fn)
    p0, r0 = div(tn, tn + fn), div(tn, tn + fp)
    staged = cm.select(
        "*",
        p1.alias("p1"), r1.alias("r1"), p0.alias("p0"), r0.alias("r0"),
        (tp + fn).alias("s1"), (tn + fp).alias("s0"), (tp + fp + fn + tn).alias("n"),
    )
    def harmonic(p: str, r: str) -> Column:
        return div(F.lit(2.0) * F.col(p) * F.col(r), F.col(p) + F.col(r))

    def w(class0: str, class1: str) -> Column:
        return div(F.col(class0) * F.col("s0") + F.col(class1) * F.col("s1"), F.col("n"))

    staged = staged.select("*", harmonic("p1", "r1").alias("f1"), harmonic("p0", "r0").alias("f0"))
    def row(label: str, precision: Column, recall: Column, f1: Column, support: Column) -> Column:
        return F.struct(
            F.lit(label).alias("row_label"), precision.cast("double").alias("precision"),
            recall.cast("double").alias("recall"), f1.cast("double").alias("f1"),
            support.cast("long").alias("support"),
        )

    none = F.lit(None).cast("double")
    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("accuracy", none, none, div(tp + tn, F.col("n")), F.col("n")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, F.col("n")),
        row("weighted avg", w("p0", "p1"), w("r0", "r1"), w("f0", "f1"), F.col("n")),
    )
    return staged.select(F.inline(rows)).select(
        "row_label", F.col("precision").cast("double"), F.col("recall").cast("double"),
        F.col("f1").cast("double"), F.col("support").cast("long"),
    )


def student_t_two_sided_p(t: Column, dof: Column) -> Column:
    """Two-sided p-value of Student's t: ``I_x(dof/2, 1/2)`` with ``x = dof / (dof + t^2)``."""
    x = dof / (dof + t * t)
    return F.reflect(
        F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"),
        x.cast("double"), (dof / 2.0).cast("double"), F.lit(0.5),
    ).cast("double")


def welch_ttest(df: DataFrame, value: str, in_group: Column, alpha: float = 0.05) -> DataFrame:
    """Welch two-sample t-test of ``value`` between rows where ``in_group`` holds ('adopters') and the rest.

    The two-sided p-value is the regularised incomplete beta
    ``I_{df/(df+t^2)}(df/2, 1/2)``, evaluated inside the plan.
    """
    v = F.col(value).cast("double")
    g = in_group
    stats = df.where(v.isNotNull()).agg(
        F.count_if(g).alias("n_adopters"),
        F.count_if(~g).alias("n_others"),
        F.avg(F.when(g, v)).alias("mean_adopters"),
        F.avg(F.when(~g, v)).alias("mean_others"),
        F.var_samp(F.when(g, v)).alias("_va"),
        F.var_samp(F.when(~g, v)).alias("_vo"),
    )
    na, no = F.col("n_adopters").cast("double"), F.col("n_others").cast("double")
    sa, so = F.col("_va") / na, F.col("_vo") / no
    ok = (F.col("n_adopters") >= 2) & (F.col("n_others") >= 2) & ~((F.col("_va") == 0) & (F.col("_vo") == 0))
    t = F.when(ok, (F.col("mean_adopters") - F.col("mean_others")) / F.sqrt(sa + so))
    dof = F.when(ok, (sa + so) * (sa + so) / (sa * sa / (na - 1) + so * so / (no - 1)))
    staged = stats.select("*", t.alias("t_stat"), dof.alias("df"))
    p = student_t_two_sided_p(F.col("t_stat"), F.col("df"))
    higher = (
        F.when(F.col("mean_adopters") > F.col("mean_others"), F.lit("adopters"))
        .when(F.col("mean_adopters") < F.col("mean_others"), F.lit("others"))
        .otherwise(F.lit("equal"))
    )
    return staged.select(
        F.col("n_adopters").cast("long"), F.col("n_others").cast("long"),
        F.col("mean_adopters").cast("double"), F.col("mean_others").cast("double"),
        F.col("t_stat").cast("double"), F.col("df").cast("double"),
        F.when(F.col("t_stat").isNotNull(), p).alias("p_value"),
        higher.alias("higher_group"),
    ).withColumn("significant", F.col("p_value") < F.lit(alpha))


def boxplot_stats(df: DataFrame, value: str, group: Column) -> DataFrame:
    """Quartiles, 1.5-IQR whiskers and outlier counts per group."""
    staged = df.where(F.col(value).isNotNull()).select(group.alias("group_name"), F.col(value).cast("double").alias("_v"))
    q = staged.groupBy("group_name").agg(
        F.count("*").alias("n"),
        F.percentile("_v", 0.25).alias("q1"),
        F.percentile("_v", 0.5).alias("median"),
        F.percentile("_v", 0.75).alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    # One row for each of the two groups.
    joined = staged.join(F.broadcast(q), "group_name")
    whiskers = joined.groupBy("group_name", "n", "q1", "median", "q3").agg(
        F.min(F.when(F.col("_v") >= lo, F.col("_v"))).alias("whisker_low"),
        F.max(F.when(F.col("_v") <= hi, F.col("_v"))).alias("whisker_high"),
        F.count_if((F.col("_v") < lo) | (F.col("_v") > hi)).alias("outliers"),
    )
    return whiskers.select(
        "group_name", F.col("n").cast("long"), "q1", "median", "q3", "whisker_low", "whisker_high",
        F.col("outliers").cast("long"),
    )


def reengagement_list(scored: DataFrame, k: int = 100, score: str = "score") -> DataFrame:
    """The k highest-risk patients, by score descending then patient_id; rank 1..k."""
    top = scored.where(F.col(score).isNotNull()).orderBy(F.col(score).desc(), F.col("patient_id").asc()).limit(k)
    # At most k rows remain, so a single ordered window is cheap.
    w = Window.orderBy(F.col(score).desc(), F.col("patient_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "patient_id",
        F.col(score).cast("double").alias("score"),
        F.col("disengaged").cast("int").alias("disengaged"),
    )
