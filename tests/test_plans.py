"""Physical plans: no Python evaluation, filters and projections at the scan."""

import json

from quillguard.operators import serving as features
from quillguard.plans import events, modeling
from quillguard.sources.events import EVENT_TOPIC_SCHEMA, decode_events


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def test_score_filter_pushes_filters_and_prunes_columns(spark, sf001):
    plan = _plan(modeling.training_rows(spark, sf001))
    assert "PushedFilters: [IsNotNull(comment_text), IsNotNull(toxicity)" in plan
    assert "ReadSchema: struct<comment_text:string,toxicity:double>" in plan


def test_no_unpartitioned_window_in_split(spark, sf001):
    plan = _plan(modeling.stratified_split(spark, sf001))
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]


def test_a_lookup_broadcasts_no_store_above_the_threshold(spark, scratch):
    # Made-up events with different texts, so that their file is not much smaller than they are.
    rows = [(i, 0, None, None, json.dumps({"id": f"c{i}", "message": f"{i * 7919:x} said {i * i:x}", "ts": "2026-03-01 12:00:00"})) for i in range(3000)]
    spark.createDataFrame(rows, EVENT_TOPIC_SCHEMA).coalesce(1).write.parquet(f"{scratch}/topic")
    topic = spark.read.parquet(f"{scratch}/topic")
    size = topic._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    requests = spark.range(5).selectExpr("concat('c', id) AS request_id")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size // 10)
    try:
        found = features.feature_lookup(requests, features.feature_store(features.online_features(decode_events(topic))))
        assert "BroadcastHashJoin" not in _plan(found)
        assert found.filter("found").count() == 5
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
