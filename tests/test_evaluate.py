import random

import pytest

from quillguard.operators import evaluate


def _scored(spark, labels, scores, preds=None):
    preds = preds or [0] * len(labels)
    return spark.createDataFrame(list(zip(labels, scores, preds)), "label int, probability double, prediction int")


def _areas(spark, labels, scores):
    points, p, n = evaluate.curve_summary(_scored(spark, labels, scores))
    auc = evaluate.roc_auc(points, p, n).first().roc_auc
    ap = evaluate.average_precision(points, p).first().average_precision
    return auc, ap, points, p, n


def test_hand_worked_areas(spark):
    auc, ap, *_ = _areas(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])
    assert auc == pytest.approx(0.75) and ap == pytest.approx(0.833333, abs=1e-6)
    auc, ap, *_ = _areas(spark, [0, 0, 1, 1], [0.5] * 4)
    assert auc == pytest.approx(0.5) and ap == pytest.approx(0.5)


def test_one_class_gives_null_area(spark):
    auc, ap, *_ = _areas(spark, [0, 0, 0], [0.1, 0.2, 0.3])
    assert auc is None and ap is None


def test_no_positive_prediction_gives_zero_ratios(spark):
    r = evaluate.precision_recall_f1(_scored(spark, [0, 1, 1], [0.1, 0.2, 0.3], [0, 0, 0])).first()
    assert (r.precision, r.recall, r.f1) == (0.0, 0.0, 0.0)
    cells = {(c.actual, c.predicted): c.row_count for c in evaluate.confusion_matrix(
        _scored(spark, [0, 1, 1], [0.1, 0.2, 0.3], [0, 0, 0])).collect()}
    assert cells == {(0, 0): 1, (0, 1): 0, (1, 0): 2, (1, 1): 0}


def _brute_roc(labels, scores):
    pos = sum(labels)
    neg = len(labels) - pos
    distinct = sorted(set(scores), reverse=True)
    tps = [sum(1 for y, s in zip(labels, scores) if s >= d and y == 1) for d in distinct]
    fps = [sum(1 for y, s in zip(labels, scores) if s >= d and y == 0) for d in distinct]
    keep = [i for i in range(len(distinct))
            if i in (0, len(distinct) - 1)
            or (fps[i + 1] - 2 * fps[i] + fps[i - 1]) != 0 or (tps[i + 1] - 2 * tps[i] + tps[i - 1]) != 0]
    pts = [(float("inf"), 0.0, 0.0)] + [(distinct[i], fps[i] / neg, tps[i] / pos) for i in keep]
    wins = sum(1.0 if sp > sn else 0.5 if sp == sn else 0.0
               for yp, sp in zip(labels, scores) if yp == 1 for yn, sn in zip(labels, scores) if yn == 0)
    return pts, wins / (pos * neg)


def test_curves_match_brute_force_with_ties(spark):
    rng = random.Random(3)
    labels = [rng.randint(0, 1) for _ in range(300)]
    scores = [round(rng.choice([0.1, 0.2, 0.25, 0.5, 0.9]) if rng.random() < 0.5 else rng.random(), 3)
              for _ in range(300)]
    auc, ap, points, p, n = _areas(spark, labels, scores)
    pts, brute_auc = _brute_roc(labels, scores)
    assert auc == pytest.approx(brute_auc)
    got = sorted(((r.threshold, round(r.fpr, 12), round(r.tpr, 12))
                  for r in evaluate.roc_curve(points, p, n).collect()), reverse=True)
    assert got == sorted(((t, round(f, 12), round(v, 12)) for t, f, v in pts), reverse=True)
    pr = evaluate.pr_curve(points, p).collect()
    assert len(pr) == len(set(scores)) + 1
    final = [r for r in pr if r.threshold is None][0]
    assert (final.precision, final.recall) == (1.0, 0.0)
    approx = evaluate.approx_roc_auc(_scored(spark, labels, scores), ranges=50).first().roc_auc
    assert abs(approx - brute_auc) <= 0.01


def test_prefix_totals_match_a_global_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from quillguard.operators.prefix import running_totals
    rng = random.Random(5)
    rows = [(i, rng.randint(0, 9), rng.random()) for i in range(5000)]
    df = spark.createDataFrame(rows, "k long, v long, t double")
    got = running_totals(df, F.col("k").cast("double"), [F.col("k")], sums={"v": F.col("v")},
                         maxes={"t": F.col("t")}, rows_per_range=300)
    w = Window.orderBy("k")
    want = df.select("k", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cv"),
                     F.max("t").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("pm"))
    a = {r.k: (r.cum_v, r.prior_max_t) for r in got.collect()}
    b = {r.k: (r.cv, r.pm) for r in want.collect()}
    assert a == b
