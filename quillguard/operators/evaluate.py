"""Classification metrics of scored rows: counts, ratios, curves and areas.

Inputs are rows with an integer ``label`` (0/1), a ``prediction`` (0/1) and
a ``probability``. Probabilities equal after rounding to nine decimals are
one score. Curves are built from one row per distinct score with
distributed running totals, so a large scored set never meets in one task.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillguard.operators.prefix import running_totals

LABEL = "label"
PREDICTION = "prediction"
PROBABILITY = "probability"
SCORE_DECIMALS = 9


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_matrix(scored: DataFrame, label: str = LABEL, prediction: str = PREDICTION) -> DataFrame:
    """Four rows (actual, predicted, row_count), zero-filled."""
    c = scored.agg(*[
        F.count_if((F.col(label) == a) & (F.col(prediction) == p)).alias(f"c{a}{p}")
        for a in (0, 1) for p in (0, 1)
    ])
    cells = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"),
                               F.col(f"c{a}{p}").cast("bigint").alias("row_count"))
                      for a in (0, 1) for p in (0, 1)])
    return c.select(F.explode(cells).alias("x")).select("x.*")


def confusion_counts(scored: DataFrame, label: str = LABEL, prediction: str = PREDICTION) -> DataFrame:
    """One row: tn, fp, fn, tp."""
    y, p = F.col(label), F.col(prediction)
    return scored.agg(
        F.count_if((y == 0) & (p == 0)).cast("bigint").alias("tn"),
        F.count_if((y == 0) & (p == 1)).cast("bigint").alias("fp"),
        F.count_if((y == 1) & (p == 0)).cast("bigint").alias("fn"),
        F.count_if((y == 1) & (p == 1)).cast("bigint").alias("tp"),
    )


def precision_recall_f1(scored: DataFrame, label: str = LABEL, prediction: str = PREDICTION) -> DataFrame:
    """Precision, recall and F1 of class 1; 0 where a denominator is 0."""
    c = confusion_counts(scored, label, prediction)
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return c.select(_ratio(tp, tp + fp).alias("precision"), _ratio(tp, tp + fn).alias("recall"),
                    _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))


def score_points(scored: DataFrame, label: str = LABEL, probability: str = PROBABILITY) -> DataFrame:
    """One row per distinct rounded score, highest first, with cumulative counts.

    Columns: score, pos, neg (rows at exactly that score), tp, fp (rows
    scoring at least that score), point (1 for the highest score, then 2, ...).
    """
    s = F.round(F.col(probability), SCORE_DECIMALS)
    per_score = scored.groupBy(s.alias("score")).agg(
        F.count_if(F.col(label) == 1).cast("bigint").alias("pos"),
        F.count_if(F.col(label) != 1).cast("bigint").alias("neg"),
    )
    return running_totals(
        per_score, range_value=-F.col("score"), order=[F.col("score").desc()],
        sums={"tp": F.col("pos"), "fp": F.col("neg"), "point": F.lit(1)},
    ).select("score", "pos", "neg", F.col("cum_tp").alias("tp"), F.col("cum_fp").alias("fp"),
             F.col("cum_point").alias("point"))


def class_totals(points: DataFrame) -> tuple[int, int]:
    """(P, N): positives and negatives over all points."""
    row = points.agg(F.coalesce(F.sum("pos"), F.lit(0)).alias("p"), F.coalesce(F.sum("neg"), F.lit(0)).alias("n")).first()
    return int(row.p), int(row.n)


def roc_curve(points: DataFrame, positives: int, negatives: int) -> DataFrame:
    """ROC points: a leading (inf, 0, 0), then each score whose point is not
    collinear with its neighbours (first and last always kept).

    The next point's counts come from an equi-join on the point number, a
    distributed ``lead`` over the global order.
    """
    last = points.agg(F.max("point").alias("m")).first().m or 0
    nxt = points.select((F.col("point") - 1).alias("point"), F.col("pos").alias("next_pos"),
                        F.col("neg").alias("next_neg"))
    joined = points.join(nxt, "point", "left")
    keep = ((F.col("point") == 1) | (F.col("point") == last)
            | (F.col("next_pos") != F.col("pos")) | (F.col("next_neg") != F.col("neg")))
    fpr = F.col("fp") / F.lit(negatives) if negatives else F.lit(None).cast("double")
    tpr = F.col("tp") / F.lit(positives) if positives else F.lit(None).cast("double")
    spark = points.sparkSession
    lead = spark.createDataFrame([(math.inf, 0.0 if negatives else None, 0.0 if positives else None)],
                                 "threshold double, fpr double, tpr double")
    body = joined.filter(keep).select(F.col("score").alias("threshold"), fpr.alias("fpr"), tpr.alias("tpr"))
    return lead.unionByName(body)


def roc_auc(points: DataFrame, positives: int, negatives: int) -> DataFrame:
    """Share of (positive, negative) pairs ordered correctly, ties counting half."""
    if not positives or not negatives:
        return points.sparkSession.createDataFrame([(None,)], "roc_auc double")
    below = F.lit(negatives) - F.col("fp")
    wins = F.col("pos").cast("double") * (below.cast("double") + 0.5 * F.col("neg").cast("double"))
    return points.agg((F.coalesce(F.sum(wins), F.lit(0.0)) / F.lit(float(positives) * negatives)).alias("roc_auc"))


def pr_curve(points: DataFrame, positives: int) -> DataFrame:
    """Precision and recall per score, plus a final (null, 1, 0) row."""
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    recall = F.col("tp") / F.lit(positives) if positives else F.lit(1.0)
    body = points.select(F.col("score").alias("threshold"), precision.cast("double").alias("precision"),
                         recall.cast("double").alias("recall"))
    tail = points.sparkSession.createDataFrame([(None, 1.0, 0.0)], "threshold double, precision double, recall double")
    return body.unionByName(tail)


def average_precision(points: DataFrame, positives: int) -> DataFrame:
    """Sum over points of (recall step) * precision; null without positives."""
    if not positives:
        return points.sparkSession.createDataFrame([(None,)], "average_precision double")
    step = F.col("pos") / F.lit(float(positives))
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    return points.agg(F.coalesce(F.sum(step * precision), F.lit(0.0)).alias("average_precision"))


def curve_summary(scored: DataFrame, label: str = LABEL, probability: str = PROBABILITY):
    """Score points and class totals, shared by the curve and area metrics."""
    points = score_points(scored, label, probability)
    p, n = class_totals(points)
    return points, p, n


def metrics_by_group(scored: DataFrame, group: str, label: str = LABEL, prediction: str = PREDICTION,
                     probability: str = PROBABILITY) -> DataFrame:
    """recall, f1, precision, roc_auc and avg_precision of every group of scored rows.

    The same definitions as the functions above, with all groups' curves built
    together. A large group's running totals still spread over many tasks.
    """
    y, p = F.col(label), F.col(prediction)
    tp, fp, fn = (F.sum(c) for c in ("hit", "false_alarm", "miss"))
    per_score = scored.groupBy(group, F.round(F.col(probability), SCORE_DECIMALS).alias("score")).agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y != 1).alias("neg"), F.count_if((y == 1) & (p == 1)).alias("hit"),
        F.count_if((y == 0) & (p == 1)).alias("false_alarm"), F.count_if((y == 1) & (p == 0)).alias("miss"))
    points = running_totals(per_score, range_value=-F.col("score"), order=[F.col("score").desc()],
                            sums={"tp": F.col("pos"), "fp": F.col("neg")}, partition=[group])
    pos, neg, above = (F.col(c).cast("double") for c in ("pos", "neg", "cum_fp"))
    pairs = F.sum("pos").cast("double") * F.sum("neg").cast("double")
    return points.groupBy(group).agg(
        _ratio(tp, tp + fn).alias("recall"), _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"), _ratio(tp, tp + fp).alias("precision"),
        F.try_divide(pairs - F.sum(pos * (above - neg / 2)), pairs).alias("roc_auc"),
        F.try_divide(F.sum(pos * F.col("cum_tp") / (F.col("cum_tp") + F.col("cum_fp"))), F.sum("pos").cast("double")).alias("avg_precision"))


def approx_roc_auc(scored: DataFrame, label: str = LABEL, probability: str = PROBABILITY,
                   ranges: int = 2000) -> DataFrame:
    """ROC area from score ranges of about equal size, for very large sets.

    Cut points are approximate quantiles of the scores. Pairs falling in the
    same range count one half; every cut value forms its own group, so exact
    ties at a frequent score are still counted exactly. With ranges of at
    most 1 / R of the rows the error is at most about 1 / R. One pass over
    the data, then a table of at most 2R + 1 rows.
    """
    spark = scored.sparkSession
    s = F.round(F.col(probability), SCORE_DECIMALS).cast("double")
    base = scored.select(s.alias("s"), F.col(label).alias("y"))
    probs = [i / ranges for i in range(1, ranges)]
    q = base.agg(F.percentile_approx("s", probs, 20 * ranges).alias("q")).first().q or []
    cuts = sorted({float(v) for v in q if v is not None})
    splits = [-math.inf, *cuts, math.inf]
    bucketed = Bucketizer(splits=splits, inputCol="s", outputCol="b").transform(base)
    cut_values = F.array(*[F.lit(c) for c in cuts]) if cuts else F.array().cast("array<double>")
    # Group 2b is the open interior of range b; 2b + 1 is its lower cut value.
    is_cut = F.when(F.col("b") >= 1, F.element_at(cut_values, F.col("b").cast("int")) == F.col("s")).otherwise(F.lit(False))
    group = F.col("b") * 2 + F.when(is_cut, F.lit(-1)).otherwise(F.lit(0))
    groups = bucketed.groupBy(group.alias("g")).agg(
        F.count_if(F.col("y") == 1).cast("double").alias("pos"),
        F.count_if(F.col("y") != 1).cast("double").alias("neg"))
    ordered = groups.orderBy("g").collect()
    p = sum(r.pos for r in ordered)
    n = sum(r.neg for r in ordered)
    if not p or not n:
        return spark.createDataFrame([(None,)], "roc_auc double")
    wins, neg_below = 0.0, 0.0
    for r in ordered:
        wins += r.pos * (neg_below + 0.5 * r.neg)
        neg_below += r.neg
    return spark.createDataFrame([(wins / (p * n),)], "roc_auc double")
