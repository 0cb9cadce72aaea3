"""Threshold sweeps: one pass equals separate fits, and the jobs that choose, test and store the best run."""

import pytest
from pyspark.sql import functions as F

from quillguard.operators import evaluate, training
from quillguard.operators.naive_bayes import KEY, document_terms, fit_naive_bayes
from quillguard.operators.sweep import fit_together, sweep_thresholds, validation_metrics
from quillguard.plans import modeling

# Made-up comments: the words tell the score.
ROWS = [(f"{'vile fool' if i % 3 else 'kind friend'} word{i % 7} {'awful' if i % 4 == 1 else 'fine'} t{chr(97 + i % 26)}x {i * 'o'}",
         round((i % 3) * 0.3 + (i % 4 == 1) * 0.3, 2)) for i in range(150)]
THRESHOLDS = [0.3, 0.6, 0.9]


@pytest.fixture(scope="module")
def frame(spark):
    return spark.createDataFrame(ROWS, "comment_text string, toxicity double")


def test_one_pass_equals_separate_fits(frame):
    runs = sweep_thresholds(frame, [0.3, 0.9])
    for run, found in zip(runs, validation_metrics(runs)):
        split = training.stratified_split(training.label_binarize(frame, run.threshold)).cache()
        assert run.sizes == {r.split: r["count"] for r in split.groupBy("split").count().collect()}
        model = fit_naive_bayes(split.filter("split = 'train'").select("comment_text", "toxicity", "label"))
        alone = model.score(split.filter("split = 'validation'").drop("split"), "comment_text")
        want = {r.comment_text: (r.label, r.prediction, pytest.approx(r.probability)) for r in alone.collect()}
        assert {r.comment_text: (r.label, r.prediction, r.probability) for r in run.scored("validation").collect()} == want
        points, p, n = evaluate.curve_summary(alone)
        assert found == pytest.approx(evaluate.precision_recall_f1(alone).first().asDict() | {
            "roc_auc": evaluate.roc_auc(points, p, n).first().roc_auc,
            "avg_precision": evaluate.average_precision(points, p).first().average_precision})


def test_a_threshold_without_two_rows_of_a_label_fails(frame):
    with pytest.raises(training.SplitError):
        sweep_thresholds(frame, [0.3, 1.5])


@pytest.fixture(scope="module")
def folders(spark, frame, tmp_path_factory, sf001):
    """Folders whose comments do and do not give a run with a recall above 0."""
    made = {}
    for name, rows in (("good", frame), ("poor", frame.withColumn("comment_text", F.concat(F.lit("same words "), F.sha2("comment_text", 256))))):
        folder = str(tmp_path_factory.mktemp(name))
        scores = [F.col("toxicity").alias(c) for c in modeling.curate.SCORE_COLUMNS]
        rows.select("comment_text", *scores).write.parquet(f"{folder}/raw_comments.parquet")
        spark.read.parquet(f"{sf001}/model_stages.parquet").write.parquet(f"{folder}/model_stages.parquet")
        made[name] = folder
    return made


def test_the_best_run_is_tested_saved_and_logged(spark, folders, scratch):
    tested = modeling.best_model_test_eval(spark, folders["good"], THRESHOLDS).first()
    _, rows = modeling.sweep(modeling.training_rows(spark, folders["good"]), THRESHOLDS)
    assert tested.label_threshold == max(rows, key=lambda r: (r[4], -r[0]))[0]
    assert tested.test_recall == pytest.approx(tested.tp / (tested.tp + tested.fn)) and tested.tp > 0
    saved = modeling.model_save(spark, folders["good"], folder=f"{scratch}/registry").collect()
    assert {r.label for r in saved} == {0, 1} and "vile" in {r.term for r in saved}
    logged = modeling.train_toxicity_model(spark, folders["good"], f"{scratch}/training").collect()
    keys = {(r.run_name, r.entry_key) for r in logged}
    assert {("threshold_0.5", "threshold"), ("threshold_0.5", "val_recall"), ("best_model_registration", "test_recall"),
            ("best_model_registration", "dataset_hash")} <= keys
    stored = modeling.registry.load_model_version(spark, f"{scratch}/training/models", "MultinomialNB", saved[0].version)
    assert stored.n1 > 0 and stored.terms.count() == stored.vocab_size


def test_no_model_is_registered_without_a_recall_above_0(spark, folders, scratch):
    for job in (lambda: modeling.best_model_test_eval(spark, folders["poor"], [0.9]),
                lambda: modeling.model_save(spark, folders["poor"], thresholds=[0.9], folder=f"{scratch}/registry"),
                lambda: modeling.train_from_gold(spark, modeling.training_rows(spark, folders["poor"]),
                                                 modeling.table(spark, folders["poor"], "model_stages"), scratch, [0.9])):
        with pytest.raises(modeling.NoQualifyingRun):
            job()
    assert {r.run_name for r in spark.read.parquet(f"{scratch}/runs").collect()} == {"threshold_0.9"}


def test_many_models_score_in_one_pass(spark):
    """Every row gets the score of its own model, and further models add no join."""
    # Made-up comments.
    texts = ["vile dog", "vile awful words", "kind dog", "kind words", "nice people", "late word"]
    docs = spark.createDataFrame([(bytes([i]), t, i % 3 / 2) for i, t in enumerate(texts)], f"{KEY} binary, comment_text string, toxicity double")
    terms = document_terms(docs, KEY, F.col("comment_text"), carry=["toxicity"])
    plans = []
    for count in (2, 4):
        # Model i learns from the first 3 + i documents, so that it lacks terms of the others.
        parts = [F.when(F.col(KEY) < F.lit(bytes([3 + i])), 0).otherwise(2).alias(f"part_{i}") for i in range(count)]
        sizes = [{"train": {0: sum(d % 3 == 0 for d in range(3 + i)), 1: sum(d % 3 > 0 for d in range(3 + i))}} for i in range(count)]
        models = fit_together(terms.select(KEY, "toxicity", "term", "tf", *parts), [0.5] * count, sizes)
        asked = docs.unionByName(spark.createDataFrame([(b"none", "", 0.0)], docs.schema)).select(KEY, "comment_text", F.explode(F.array(*map(F.lit, range(count)))).alias("model"))
        scored = models.score(asked, terms.select(KEY, "term", "tf", F.explode(F.array(*map(F.lit, range(count)))).alias("model")), KEY, "model")
        got = {(r.model, r.comment_text): (r.probability, r.prediction) for r in scored.collect()}
        assert len(got) == count * (len(texts) + 1)
        for i in range(count):
            for r in models.model(i).score(asked.filter(F.col("model") == i).select("comment_text"), "comment_text").collect():
                assert got[i, r.comment_text] == (pytest.approx(r.probability), r.prediction)
        plans.append(scored._jdf.queryExecution().optimizedPlan().toString().count("Join "))
    assert plans[0] == plans[1]
