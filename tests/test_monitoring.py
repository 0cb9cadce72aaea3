"""Monitoring reports on small made-up tables, against plain Python."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from quillguard.operators import drift, threads
from quillguard.operators.naive_bayes import fit_naive_bayes
from quillguard.operators.timeline import with_latest_before
from quillguard.plans import monitoring

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def plain_threads(parents):
    """id to (root, steps), walking up one comment at a time."""
    found = {}
    for start in parents:
        way, at = [], start
        while at not in way and parents.get(at) in parents:
            way.append(at)
            at = parents[at]
        root = min(way[way.index(at):]) if at in way else at
        found[start] = (root, way.index(root) if root in way else len(way))
    return found


def test_threads_match_a_walk(spark):
    rng = random.Random(7)
    parents = {i: rng.choice([None, 999, rng.randrange(60), i - 1]) for i in range(60)}
    parents |= {100: 100, 101: 100, 102: 103, 103: 104, 104: 102, 105: 104, 106: 105} | {200 + i: 199 + i for i in range(1, 70)} | {200: None}
    links = spark.createDataFrame(list(parents.items()), "id long, parent_id long")
    assert {r.id: (r.root, r.steps) for r in threads.thread_roots(links).collect()} == plain_threads(parents)


def test_a_chain_needs_few_rounds(spark, monkeypatch):
    stored, cut = [], threads.cut_lineage
    monkeypatch.setattr(threads, "cut_lineage", lambda df: stored.append(1) or cut(df))
    chain = spark.range(3000).select("id", F.when(F.col("id") > 0, F.col("id") - 1).alias("parent_id"), F.lit(0.5).alias("toxicity"))
    assert [tuple(r) for r in threads.thread_report(chain.unionByName(chain)).collect()] == [(0, 3000, 2999, 3000)]
    assert len(stored) <= 17


def test_distance_matches_all_pairs_of_values(spark):
    rng = random.Random(3)
    base = [rng.choice([0, 1, 1, 2, 5, 9]) for _ in range(40)]
    live = {"a": [rng.choice([0, 1, 3]) for _ in range(30)], "b": [100.0], "c": [-1.0, 2.0], "d": base}
    got = drift.distribution_distance(
        spark.createDataFrame([("f", float(v)) for v in base], "feature string, value double"),
        spark.createDataFrame([("f", g, float(v)) for g, vs in live.items() for v in vs], "feature string, day string, value double"), "day")

    def share(values, v):
        return sum(x <= v for x in values) / len(values)

    want = {g: (len(vs), pytest.approx(max(abs(share(vs, v) - share(base, v)) for v in [*base, *vs]))) for g, vs in live.items()}
    assert {r.day: (r.row_count, r.distance) for r in got.collect()} == want


@pytest.mark.parametrize("span_s", [1, 7, 3600])
def test_latest_before_crosses_spans(spark, span_s):
    rng = random.Random(span_s)
    rows = [(rng.choice(["hot", "hot", "hot", "cold", None]), T0 + dt.timedelta(seconds=rng.randrange(40)), rng.randrange(2), i) for i in range(150)]
    frame = spark.createDataFrame(rows, "k string, at timestamp, is_write int, i int")
    got = with_latest_before(frame, ["k"], "at", F.when(F.col("is_write") == 0, F.col("at")), "found", F.col("is_write"), span_s)
    for r in got.filter("is_write = 1").collect():
        assert r.found == max((at for k, at, w, _ in rows if k == r.k and not w and at <= r["at"]), default=None)


def test_writes_match_their_latest_event(spark):
    def payload(i):
        return '{"id": "%s", "message": "m", "ts": "bad"}' % i

    topic = spark.createDataFrame([(s, T0 + dt.timedelta(seconds=at), p) for s, at, p in [
        (1, 0, payload("a")), (2, 4, payload("a")), (3, 0, payload("b")), (4, 0, '{"id": "c"}')]], "seq long, arrival_ts timestamp, payload string")
    writes = spark.createDataFrame([(k, T0 + dt.timedelta(seconds=at)) for k, at in [
        ("comment:a", 1), ("comment:a", 4), ("comment:a", 9.000001), ("comment:b", -1), ("comment:c", 5), ("comment:b", 4000)]],
        "feature_key string, written_at timestamp")
    got = {r.hour: tuple(r[1:]) for r in monitoring.freshness_report(topic, writes).collect()}
    assert got == {T0 - dt.timedelta(hours=1): (1, 1, None, None, None), T0: (4, 1, pytest.approx(2 / 3), pytest.approx(2 / 3), 1.0),
                   T0 + dt.timedelta(hours=1): (1, 0, 0.0, 0.0, 0.0)}


def test_retries_follow_an_earlier_instant(spark):
    rows = [("u", "m", 0), ("u", "m", 0), ("u", "m", 50), ("u", "m", 50), ("u", "m", 110), ("u", "m", 171), ("U", "m", 1), ("u", "", 0), ("u", "", 60), ("v", " ", 5)]
    requests = spark.createDataFrame([(f"r{i}", u, m, None, T0 + dt.timedelta(seconds=s)) for i, (u, m, s) in enumerate(rows)],
                                     "request_id string, user_id string, message string, max_wait int, received_at timestamp")
    writes = spark.createDataFrame([("comment:r2", T0), ("comment:r4", T0 + dt.timedelta(seconds=121))], "feature_key string, written_at timestamp")
    assert sorted(map(tuple, monitoring.retry_report(requests, writes).collect())) == [("u", "", 1, 0), ("u", "m", 3, 1)]


def test_audit_counts_changed_answers(spark):
    model = fit_naive_bayes(spark.createDataFrame([("vile words", 1), ("kind words", 0), ("kind people", 0)], "comment_text string, label int"))
    nan = float("nan")
    replies = [(1, "vile", 3, 1, 0.25), (2, "kind", 3, 2, nan), (3, "unknown", 3, None, None), (4, "vile", None, 2, 0.5), (5, "kind", None, 1, None)]
    got = monitoring.audit_replies(spark.createDataFrame(
        replies, "reply_id long, message string, model_version int, toxicity_label int, toxicity_probability double"), model)
    vile = model.score(spark.createDataFrame([("vile",)], "t string"), "t").first().probability
    assert {r.model_version: tuple(r[1:]) for r in got.collect()} == {
        3: (3, 1, 1, 1, pytest.approx(vile - 0.25)), None: (2, 0, 0, 0, pytest.approx(vile - 0.5))}
