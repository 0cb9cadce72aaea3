import hashlib
import math

import pytest

from quillguard.operators import training


def _frame(spark, n0, n1):
    rows = [(f"text {i}", 0.1, 0) for i in range(n0)] + [(f"bad {i}", 0.9, 1) for i in range(n1)]
    rows.append(("text 0", 0.2, 0))
    return spark.createDataFrame(rows, "comment_text string, toxicity double, label int")


def _brute(rows, seed=42):
    out = {}
    for lab in (0, 1):
        mine = sorted((r for r in rows if r[2] == lab),
                      key=lambda r: (hashlib.md5(f"{seed}:{r[0]}".encode()).hexdigest(), r[1], r[0]))
        n = len(mine)
        t = math.ceil(n / 5)
        v = math.ceil((n - t) / 5)
        for i, r in enumerate(mine):
            out[(r[0], r[1])] = "test" if i < t else "validation" if i < t + v else "train"
    return out


def test_split_is_exact_stable_and_complete(spark):
    df = _frame(spark, 137, 23)
    rows = [tuple(r) for r in df.collect()]
    want = _brute(rows)
    a = {(r.comment_text, r.toxicity): r.split for r in training.stratified_split(df).collect()}
    b = {(r.comment_text, r.toxicity): r.split for r in training.stratified_split(df.repartition(9)).collect()}
    assert a == want == b


def test_split_needs_two_rows_per_label(spark):
    with pytest.raises(training.SplitError):
        training.stratified_split(_frame(spark, 10, 1)).collect()


def test_label_statistics(spark):
    df = spark.createDataFrame([(0.5,), (0.49,), (-1.0,), (1.5,), (0.0,)], "toxicity double")
    labelled = training.label_binarize(df.withColumn("comment_text", df.toxicity.cast("string")))
    assert sorted(r.label for r in labelled.collect()) == [0, 0, 0, 1, 1]
    d = training.label_describe(labelled).first()
    assert (d.row_count, d.min, d.q25, d.q50, d.q75, d.max) == (5, 0.0, 0.0, 0.0, 1.0, 1.0)
    assert d.mean == pytest.approx(0.4) and d.std == pytest.approx(0.5477225575)
    counts = [(r.label, r.row_count) for r in training.label_counts(labelled).collect()]
    assert counts == [(0, 3), (1, 2)]


def test_fingerprint_is_order_free(spark):
    df = spark.createDataFrame([("a", 0.1), ("b", 0.2), ("a", 0.3)], "comment_text string, toxicity double")
    s = sum(int(hashlib.md5(t.encode()).hexdigest()[:15], 16) for t in ["a", "b", "a"])
    want = hashlib.md5(f"3:{s}".encode()).hexdigest()[:8]
    assert training.dataset_fingerprint(df).first().fingerprint == want
    assert training.dataset_fingerprint(df.repartition(3)).first().fingerprint == want
