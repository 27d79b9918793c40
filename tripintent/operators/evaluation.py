"""Evaluation of scores against labels: calibration, AUC, log loss, thresholds and reports.

Every metric is reduced first to small tables of counts (per distinct score, per threshold bin,
per class), so rows never travel to the driver; only those bounded tables are ordered.
Inputs are DataFrames with a ``label`` column (0 or 1) and one or more score columns in [0, 1].
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripintent import spec

# Score buckets used to order distinct scores in pieces when computing ranks.
RANK_BUCKETS = 1 << 16


def isotonic_calibration(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Fits the non-decreasing map from score to probability that minimises squared error.

    Samples are first reduced to (distinct score, count, mean label), which the isotonic fit
    takes as weighted points; samples with equal scores therefore share one value. Returns one
    row per distinct score: score, samples, calibrated.
    """
    points = scored.groupBy(F.col(score).alias("score")).agg(
        F.count(F.lit(1)).alias("samples"), F.avg(F.col(label).cast("double")).alias("rate"))
    model = fit_isotonic(points)
    return apply_isotonic(model, points, "score", "calibrated").select(
        "score", F.col("samples").cast("long"), "calibrated")


def fit_isotonic(points: DataFrame, score: str = "score", rate: str = "rate", weight: str = "samples"):
    """Isotonic regression over weighted points (Spark ML); returns the fitted model."""
    vec = VectorAssembler(inputCols=[score], outputCol="_score_vec").transform(points)
    ir = IsotonicRegression(featuresCol="_score_vec", labelCol=rate, weightCol=weight,
                            predictionCol="_calibrated", isotonic=True)
    return ir.fit(vec.select("_score_vec", rate, F.col(weight).cast("double").alias(weight)))


def apply_isotonic(model, df: DataFrame, score: str, out: str) -> DataFrame:
    """Adds the calibrated value of ``score``, clipped to the fitted range outside it."""
    vec = VectorAssembler(inputCols=[score], outputCol="_score_vec", handleInvalid="keep").transform(df)
    return model.setPredictionCol(out).transform(vec).drop("_score_vec")


def roc_auc(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Area under the ROC curve: the share of (positive, negative) pairs ranked right, ties half.

    Per distinct score the positives and negatives are counted; the negatives below each score
    come from running sums inside score buckets plus a running sum over the bucket totals.
    """
    per = scored.groupBy(F.col(score).alias("s")).agg(
        F.count(F.when(F.col(label) == 1, F.lit(1))).alias("pos"),
        F.count(F.when(F.col(label) == 0, F.lit(1))).alias("neg"))
    bucket = F.least(F.greatest(F.floor(F.col("s") * RANK_BUCKETS), F.lit(0)), F.lit(RANK_BUCKETS - 1))
    per = per.withColumn("b", bucket.cast("int"))
    totals = per.groupBy("b").agg(F.sum("neg").alias("bneg"))
    # At most RANK_BUCKETS rows: a single ordered pass over bucket totals.
    totals = totals.withColumn(
        "neg_before_bucket",
        F.coalesce(F.sum("bneg").over(Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    within = Window.partitionBy("b").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per.join(F.broadcast(totals.select("b", "neg_before_bucket")), "b").withColumn(
        "neg_below", F.col("neg_before_bucket") + F.coalesce(F.sum("neg").over(within), F.lit(0)))
    agg = ranked.agg(
        F.sum("pos").cast("long").alias("positives"), F.sum("neg").cast("long").alias("negatives"),
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") * 0.5)).alias("right"))
    pairs = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return agg.select(
        F.coalesce(F.col("positives"), F.lit(0)).alias("positives"),
        F.coalesce(F.col("negatives"), F.lit(0)).alias("negatives"),
        F.when(pairs > 0, F.col("right") / pairs).alias("auc"))


def log_loss(scored: DataFrame, score: str = "score", label: str = "label", eps: float = 1e-15) -> DataFrame:
    """Mean negative log-likelihood of the label under the score taken as P(leisure)."""
    p = F.least(F.greatest(F.col(score).cast("double"), F.lit(eps)), F.lit(1 - eps))
    y = F.col(label).cast("double")
    term = -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))
    return scored.agg(F.count(F.lit(1)).alias("rows"), F.avg(term).alias("log_loss"))


def grid_bin(score: Column, lo: int, hi: int) -> Column:
    """Largest grid index i in [lo, hi] with i/100 <= score, lo-1 when none (exact double comparison)."""
    c = F.floor(score * 100).cast("int")
    c = F.when((c.cast("double") / 100.0) > score, c - 1).otherwise(c)
    c = F.when(((c + 1).cast("double") / 100.0) <= score, c + 1).otherwise(c)
    return F.least(F.greatest(c, F.lit(lo - 1)), F.lit(hi))


def threshold_accuracy(scored: DataFrame, score: str | Column = "score", label: str = "label",
                       grid: Sequence[int] = spec.THRESHOLD_GRID, by: Sequence[str] = ()) -> DataFrame:
    """Accuracy of 'leisure when score >= i/100' for every grid value i, optionally per group ``by``.

    Samples are counted per (group, grid bin, label); accuracies then follow from running sums
    over at most len(grid) + 1 bins per group.
    """
    lo, hi = min(grid), max(grid)
    s = F.col(score) if isinstance(score, str) else score
    binned = scored.select(*by, grid_bin(s, lo, hi).alias("k"), F.col(label).alias("y"))
    counts = binned.groupBy(*by, "k").agg(
        F.count(F.when(F.col("y") == 1, F.lit(1))).alias("pos"),
        F.count(F.when(F.col("y") == 0, F.lit(1))).alias("neg"))
    spark = scored.sparkSession
    ks = spark.range(lo - 1, hi + 1).select(F.col("id").cast("int").alias("k"))
    grid_bins = F.explode(F.sequence(F.lit(lo - 1), F.lit(hi))).alias("k")
    keys = counts.select(*by).distinct().select(*by, grid_bins) if by else ks
    full = keys.join(counts, [*by, "k"], "left").fillna(0, subset=["pos", "neg"])
    w = Window.partitionBy(*by).orderBy("k")
    full = full.withColumn("pos_ge", F.sum("pos").over(w.rowsBetween(0, Window.unboundedFollowing))) \
               .withColumn("neg_lt", F.coalesce(F.sum("neg").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))) \
               .withColumn("n", F.sum(F.col("pos") + F.col("neg")).over(Window.partitionBy(*by)))
    out = full.where(F.col("k").isin(*grid)).select(
        *by, (F.col("k").cast("double") / 100.0).alias("threshold"),
        F.try_divide((F.col("pos_ge") + F.col("neg_lt")).cast("double"), F.col("n")).alias("accuracy"))
    best = Window.partitionBy(*by).orderBy(F.col("accuracy").desc(), F.col("threshold").asc())
    return out.withColumn("is_best", (F.row_number().over(best) == 1).cast("int"))


def best_threshold(scored: DataFrame, score: str = "score", label: str = "label",
                   grid: Sequence[int] = spec.THRESHOLD_GRID) -> DataFrame:
    return threshold_accuracy(scored, score, label, grid)


def confusion_matrix(scored: DataFrame, predicted: Column, label: str = "label") -> DataFrame:
    """Counts of actual against predicted class: always four rows."""
    counts = scored.groupBy(F.col(label).cast("int").alias("actual"), predicted.cast("int").alias("predicted")).agg(
        F.count(F.lit(1)).alias("samples"))
    spark = scored.sparkSession
    cells = spark.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)], "actual int, predicted int")
    return cells.join(counts, ["actual", "predicted"], "left").fillna(0, subset=["samples"]).select(
        "actual", "predicted", F.col("samples").cast("long"))


def class_report(scored: DataFrame, predicted: Column, label: str = "label", by: Sequence[str] = ()) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy and macro and weighted averages."""
    y, p = F.col(label), predicted
    agg = scored.groupBy(*by).agg(
        *[F.count(F.when((y == c) & (p == c), F.lit(1))).alias(f"tp{c}") for c in (0, 1)],
        *[F.count(F.when(p == c, F.lit(1))).alias(f"pred{c}") for c in (0, 1)],
        *[F.count(F.when(y == c, F.lit(1))).alias(f"sup{c}") for c in (0, 1)],
        F.count(F.lit(1)).alias("n"))

    def ratio(a, b):
        return F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(F.lit(0.0))

    cols = []
    for c in (0, 1):
        cols += [ratio(f"tp{c}", f"pred{c}").alias(f"precision{c}"), ratio(f"tp{c}", f"sup{c}").alias(f"recall{c}")]
    m = agg.select(*by, "n", "sup0", "sup1", "tp0", "tp1", *cols)
    for c in (0, 1):
        pr, rc = F.col(f"precision{c}"), F.col(f"recall{c}")
        m = m.withColumn(f"f1{c}", F.when(pr + rc > 0, 2 * pr * rc / (pr + rc)).otherwise(F.lit(0.0)))
    rows = []
    for c in (0, 1):
        rows.append(m.select(*by, F.lit(str(c)).alias("class"), F.col(f"precision{c}").alias("precision"),
                             F.col(f"recall{c}").alias("recall"), F.col(f"f1{c}").alias("f1"),
                             F.col(f"sup{c}").cast("long").alias("support")))
    rows.append(m.select(*by, F.lit("accuracy").alias("class"), F.lit(None).cast("double").alias("precision"),
                         F.lit(None).cast("double").alias("recall"),
                         F.try_divide((F.col("tp0") + F.col("tp1")).cast("double"), F.col("n")).alias("f1"), F.col("n").cast("long").alias("support")))
    for name, w0, w1 in (("macro avg", F.lit(0.5), F.lit(0.5)),
                         ("weighted avg", F.try_divide(F.col("sup0").cast("double"), F.col("n")),
                          F.try_divide(F.col("sup1").cast("double"), F.col("n")))):
        rows.append(m.select(*by, F.lit(name).alias("class"),
                             *[(w0 * F.col(f"{k}0") + w1 * F.col(f"{k}1")).alias(k) for k in ("precision", "recall", "f1")],
                             F.col("n").cast("long").alias("support")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def best_blend(scored: DataFrame, a: str = "a", b: str = "b", label: str = "label",
               steps: int = spec.BLEND_WEIGHT_STEPS, grid: Sequence[int] = spec.BLEND_THRESHOLD_GRID) -> DataFrame:
    """For each blend weight w = j/steps: its best threshold on w*a + (1-w)*b and that accuracy.

    ``is_best`` marks the most accurate weight, the lowest weight winning ties.
    """
    weights = F.array(*[F.lit(j / steps) for j in range(steps + 1)])
    blended = scored.select(F.explode(weights).alias("weight"), F.col(a), F.col(b), F.col(label))
    blended = blended.withColumn("blend", F.col("weight") * F.col(a) + (F.lit(1.0) - F.col("weight")) * F.col(b))
    acc = threshold_accuracy(blended, "blend", label, grid, by=["weight"])
    per_weight = acc.where(F.col("is_best") == 1).select("weight", "threshold", "accuracy")
    best = Window.orderBy(F.col("accuracy").desc(), F.col("weight").asc())
    return per_weight.withColumn("is_best", (F.row_number().over(best) == 1).cast("int"))


def blend_scores(scored: DataFrame, weight: float, threshold: float, a: str = "a", b: str = "b") -> DataFrame:
    """Applies a stored blend: blended = w*a + (1-w)*b, predicted = blended >= threshold."""
    blended = F.lit(weight) * F.col(a) + F.lit(1.0 - weight) * F.col(b)
    return scored.withColumn("blended", blended).withColumn(
        "predicted", (F.col("blended") >= F.lit(threshold)).cast("int"))


def score_overlap(scored: DataFrame, score: str = "score", label: str = "label", bins: int = 10) -> DataFrame:
    """Distribution of scores per class in equal bins; every (class, bin) cell is present."""
    b = F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).cast("int")
    counts = scored.groupBy(F.col(label).cast("int").alias("label"), b.alias("bin")).agg(F.count(F.lit(1)).alias("samples"))
    spark = scored.sparkSession
    cells = spark.createDataFrame([(y, i) for y in (0, 1) for i in range(bins)], "label int, bin int")
    full = cells.join(counts, ["label", "bin"], "left").fillna(0, subset=["samples"])
    total = F.sum("samples").over(Window.partitionBy("label"))
    return full.select("label", "bin", F.col("samples").cast("long"),
                       F.when(total > 0, F.col("samples") / total).alias("share"))


def pearson_by_feature(long: DataFrame, feature: str = "feature", x: str = "value", y: str = "y") -> DataFrame:
    """Sample Pearson correlation per feature over its non-NULL pairs; NULL for constants or < 2 pairs.

    ``rank`` orders features by |correlation| (NULLs last), ties by name.
    """
    pairs = long.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    agg = pairs.groupBy(feature).agg(
        F.count(F.lit(1)).alias("pairs"), F.covar_samp(x, y).alias("cov"),
        F.stddev_samp(x).alias("sx"), F.stddev_samp(y).alias("sy"),
        ((F.min(x) < F.max(x)) & (F.min(y) < F.max(y))).alias("varies"))
    corr = F.when(F.col("varies"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("cov") / (F.col("sx") * F.col("sy")))))
    out = agg.select(feature, F.col("pairs").cast("long"), corr.alias("correlation"))
    order = Window.orderBy(F.abs("correlation").desc_nulls_last(), F.col(feature).asc())
    return out.withColumn("rank", F.row_number().over(order))
