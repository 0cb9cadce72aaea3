"""The feature store with snapshots and repairs, on small made-up events."""

import datetime as dt

from quillguard.operators import serving
from quillguard.plans import events

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)
SCHEMA = "seq long, arrival_ts timestamp, id string, message string"


def _changes(spark, *rows):
    made = [(seq, T0 + dt.timedelta(seconds=at), i, text) for seq, at, i, text in rows]
    return serving.online_features(spark.createDataFrame(made, SCHEMA), ["arrival_ts"])


def _texts(spark, store):
    return {r.feature_key[8:]: (r.comment_text, r.from_snapshot) for r in store.read(spark).collect()}


def _read_files(df):
    """Files that a scan opens, after partitions are pruned."""
    return {r[0] for r in df.selectExpr("input_file_name()").distinct().collect()}


def test_a_topic_is_consumed_once_over_restarts(spark, sf001, scratch):
    first = events.broker_roundtrip(spark, sf001, folder=scratch).count()
    assert first == spark.read.parquet(f"{sf001}/api_requests.parquet").count()
    assert events.broker_roundtrip(spark, sf001, folder=scratch, publish=False).count() == first
    assert events.broker_roundtrip(spark, sf001, folder=scratch).count() == 2 * first
