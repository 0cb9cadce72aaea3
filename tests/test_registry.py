import datetime as dt

from quillguard.operators import registry

T = dt.datetime(2026, 1, 1)


def test_best_run_uses_latest_entries_and_first_logged_on_ties(spark):
    rows = [
        (1, "e1", "r1", "threshold_0.4", "param", "threshold", None, "0.4", T, None),
        (2, "e1", "r1", "threshold_0.4", "metric", "val_recall", 0.4, None, T, 0),
        (3, "e1", "r2", "threshold_0.5", "param", "threshold", None, "0.5", T, None),
        (4, "e1", "r2", "threshold_0.5", "metric", "val_recall", 0.6, None, T, 0),
        (5, "e1", "r3", "threshold_0.6", "param", "threshold", None, "0.6", T, None),
        (6, "e1", "r3", "threshold_0.6", "metric", "val_recall", 0.6, None, T, 0),
        (7, "e1", "r1", "threshold_0.4", "metric", "val_recall", 0.1, None, T, 1),
        (8, "e2", "s1", "threshold_0.5", "metric", "val_recall", 0.0, None, T, 0),
        (9, "e2", "s2", "threshold_0.6", "metric", "val_recall", float("nan"), None, T, 0),
    ]
    log = spark.createDataFrame(rows, "entry_id long, experiment string, run_id string, run_name string, kind string, "
                                      "entry_key string, metric_value double, param_value string, logged_at timestamp, step int")
    out = [tuple(r) for r in registry.best_runs(log).collect()]
    assert out == [("e1", "r2", "threshold_0.5", 0.5, 0.6)]


def test_production_version_by_change_order(spark):
    rows = [(1, "m", 1, "Production", T), (2, "m", 2, "Staging", T), (3, "m", 2, "production", T),
            (4, "m", 1, "Archived", T), (5, "n", 1, "Production", T), (6, "n", 1, "Archived", T),
            (7, "k", 3, "Production", T), (8, "k", 4, "Production", T + dt.timedelta(days=1))]
    stages = spark.createDataFrame(rows, "change_id long, model_name string, version int, stage string, changed_at timestamp")
    out = sorted(tuple(r) for r in registry.production_versions(stages).collect())
    assert out == [("k", 4, T + dt.timedelta(days=1)), ("m", 2, T)]
    assert registry.next_version(stages, "m") == 3 and registry.next_version(stages, "new") == 1


def test_saved_version_loads_through_its_stage(spark, scratch):
    from pyspark.sql import functions as F

    from quillguard.operators.naive_bayes import fit_naive_bayes
    train = spark.createDataFrame([("good good day", 0), ("good night", 0), ("bad day", 1)],
                                  "comment_text string, label int")
    model = fit_naive_bayes(train)
    registry.save_model_version(model, f"{scratch}/models", "m", 1, f"{scratch}/stages")
    stages = spark.read.parquet(f"{scratch}/stages")
    assert [r.stage for r in stages.collect()] == ["None"]
    promoted = stages.unionByName(stages.withColumn("stage", F.lit("Production"))
                                  .withColumn("change_id", F.col("change_id") + 1))
    loaded = registry.load_production_model(spark, promoted, f"{scratch}/models", "m")
    q = spark.createDataFrame([("bad",)], "comment_text string")
    assert loaded.score(q, "comment_text").first().probability == model.score(q, "comment_text").first().probability
