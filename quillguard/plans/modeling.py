"""Training, evaluation and model-table jobs over the raw comment table.

Training rows are the distinct (comment_text, toxicity) pairs with both
present. A label threshold turns the score into a 0/1 label; the rows are
split 64/16/20 per label; a TF-IDF Naive Bayes model is fitted on the train
rows and scored on validation (model choice) and test (final report).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillguard.functions.keys import row_key
from quillguard.operators import curate, evaluate, registry, training
from quillguard.operators.naive_bayes import (KEY, NaiveBayesModel, document_terms, fit_from_terms, fit_naive_bayes,
                                              fit_vocabulary, weigh_terms)
from quillguard.operators.sweep import SweepRun, sweep_thresholds, validation_metrics
from quillguard.plans.common import table, work_folder
from quillguard.session import cut_lineage

RAW = "raw_comments"
REQUESTS = "api_requests"
STAGES = "model_stages"
DEFAULT_THRESHOLDS = (0.5,)
DEFAULT_MODEL_NAME = "MultinomialNB"

# Training rows: distinct (text, score) pairs with both present.
TRAINING_CLEAN_SQL = """
SELECT DISTINCT comment_text, toxicity FROM raw_comments
WHERE comment_text IS NOT NULL AND toxicity IS NOT NULL AND NOT isnan(toxicity)
"""

# Text and score of rows with both present; repeats kept.
DROP_MISSING_SQL = """
SELECT comment_text, toxicity FROM raw_comments
WHERE comment_text IS NOT NULL AND toxicity IS NOT NULL AND NOT isnan(toxicity)
"""

# 0/1 label at 0.5.
LABEL_BINARIZE_SQL = f"""
SELECT comment_text, toxicity, CAST(CASE WHEN toxicity >= 0.5 THEN 1 ELSE 0 END AS INTEGER) AS label
FROM ({TRAINING_CLEAN_SQL}) AS t
"""

# Rows per label, most frequent first.
LABEL_COUNTS_SQL = f"""
SELECT label, count(*) AS row_count FROM ({LABEL_BINARIZE_SQL}) AS l
GROUP BY label ORDER BY row_count DESC, label
"""

# Label statistics with interpolated quartiles.
LABEL_DESCRIBE_SQL = f"""
SELECT count(label) AS row_count, avg(label) AS mean, stddev_samp(label) AS std,
       CAST(min(label) AS DOUBLE) AS min,
       quantile_cont(label, 0.25) AS q25, quantile_cont(label, 0.5) AS q50, quantile_cont(label, 0.75) AS q75,
       CAST(max(label) AS DOUBLE) AS max
FROM ({LABEL_BINARIZE_SQL}) AS l
"""

# Order-free fingerprint of the training texts.
DATASET_FINGERPRINT_SQL = f"""
WITH t AS ({TRAINING_CLEAN_SQL}),
s AS (SELECT count(*) AS n,
             coalesce(sum(CAST(('0x' || substr(md5(comment_text), 1, 15))::UBIGINT AS HUGEINT)), 0) AS s FROM t)
SELECT n AS row_count, substr(md5(CAST(n AS VARCHAR) || ':' || CAST(s AS VARCHAR)), 1, 8) AS fingerprint FROM s
"""

# 64/16/20 split per label by MD5 rank.
STRATIFIED_SPLIT_SQL = f"""
WITH l AS ({LABEL_BINARIZE_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY md5('42:' || comment_text), toxicity, comment_text) AS rk,
             count(*) OVER (PARTITION BY label) AS n FROM l),
c AS (SELECT *, CAST(ceil(n / 5.0) AS BIGINT) AS tc FROM r)
SELECT comment_text, toxicity, label,
       CASE WHEN rk <= tc THEN 'test'
            WHEN rk <= tc + CAST(ceil((n - tc) / 5.0) AS BIGINT) THEN 'validation'
            ELSE 'train' END AS split
FROM c
"""

# Per model, the version currently in Production.
MODEL_LOAD_STAGE_SQL = """
WITH latest AS (
  SELECT model_name, version, arg_max(stage, change_id) AS stage, max(change_id) AS change_id,
         arg_max(changed_at, change_id) AS changed_at
  FROM model_stages GROUP BY model_name, version)
SELECT model_name, CAST(arg_max(version, change_id) AS INTEGER) AS version, arg_max(changed_at, change_id) AS promoted_at
FROM latest WHERE lower(stage) = 'production' GROUP BY model_name
"""

# Per experiment, the run with the best latest validation recall above 0.
BEST_RUN_SQL = """
WITH runs AS (
  SELECT experiment, run_id,
         arg_max(run_name, entry_id) AS run_name,
         arg_max(metric_value, entry_id) FILTER (WHERE entry_key = 'val_recall' AND kind = 'metric') AS val_recall,
         TRY_CAST(arg_max(param_value, entry_id) FILTER (WHERE entry_key = 'threshold' AND kind = 'param') AS DOUBLE)
           AS label_threshold,
         min(entry_id) AS first_entry
  FROM run_metrics_log GROUP BY experiment, run_id),
c AS (SELECT * FROM runs WHERE val_recall IS NOT NULL AND NOT isnan(val_recall) AND val_recall > 0)
SELECT experiment, arg_min(run_id, (-val_recall, first_entry)) AS run_id,
       arg_min(run_name, (-val_recall, first_entry)) AS run_name,
       arg_min(label_threshold, (-val_recall, first_entry)) AS label_threshold,
       max(val_recall) AS val_recall
FROM c GROUP BY experiment
"""


# ---------------------------------------------------------------- training frame

def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training frame: distinct (comment_text, toxicity) with both present."""
    return training.training_clean(table(spark, data_dir, RAW))


def labelled_rows(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Training rows with a 0/1 label at ``threshold``."""
    return training.label_binarize(training_rows(spark, data_dir), threshold)


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text and score of raw comments that have both, repeats kept."""
    return training.drop_missing(table(spark, data_dir, RAW))


def training_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training frame: distinct (text, score) pairs with both present."""
    return training_rows(spark, data_dir)


def label_binarize(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Training rows labelled 1 when the score reaches ``threshold``."""
    return labelled_rows(spark, data_dir, threshold)


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows per label, most frequent first."""
    return training.label_counts(labelled_rows(spark, data_dir))


def label_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and interpolated quartiles of the labels."""
    return training.label_describe(labelled_rows(spark, data_dir))


def approx_toxicity_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of the training scores from a sketch, within a small rank error."""
    return training.approx_quartiles(training_rows(spark, data_dir))


def dataset_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-free fingerprint and row count of the training texts."""
    return training.dataset_fingerprint(training_rows(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Train, validation and test assignment of every training row, 64/16/20 per label."""
    return training.stratified_split(labelled_rows(spark, data_dir), seed)


# ---------------------------------------------------------------- model

def fit_on_training_rows(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> NaiveBayesModel:
    """The model fitted on all training rows, labelled at ``threshold``."""
    return fit_naive_bayes(labelled_rows(spark, data_dir, threshold).select("comment_text", "toxicity", "label"))


def scoring_model(spark: SparkSession, data_dir: str, folder: str | None = None,
                  name: str = DEFAULT_MODEL_NAME) -> NaiveBayesModel:
    """The Production version of ``name`` stored in ``folder``; without a folder, a model fitted on all training rows."""
    if folder is None:
        return fit_on_training_rows(spark, data_dir)
    stages = registry.stage_history(table(spark, data_dir, STAGES), f"{folder}/stages")
    return registry.load_production_model(spark, stages, f"{folder}/models", name)


def tfidf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary, document frequency and smoothed IDF of the training texts."""
    rows = training_rows(spark, data_dir)
    docs = rows.select(row_key("comment_text", "toxicity").alias("_doc"), "comment_text")
    n_docs = docs.count()
    return fit_vocabulary(document_terms(docs, "_doc", F.col("comment_text")), n_docs)


def tfidf_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weights of each request message against the training vocabulary."""
    vocab = tfidf_fit(spark, data_dir).persist()
    n_docs = training_rows(spark, data_dir).count()
    requests = table(spark, data_dir, REQUESTS)
    keyed = requests.withColumn("_doc", row_key(*requests.columns))
    dt = document_terms(keyed, "_doc", F.col("message"), carry=["request_id", "received_at"])
    return weigh_terms(dt, vocab, "_doc", n_docs).select("request_id", "received_at", "term", "weight")


def nb_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-conditional term weights and log probabilities; class table saved."""
    model = fit_on_training_rows(spark, data_dir)
    model.classes().write.parquet(f"{work_folder(spark, 'nb_fit')}/classes")
    return model.class_terms()


def _score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    model = fit_on_training_rows(spark, data_dir)
    return model.score(table(spark, data_dir, REQUESTS), "message")


def nb_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted toxic label of every request message."""
    return _score_requests(spark, data_dir).select("request_id", "received_at", "prediction")


def nb_predict_proba(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxic probability of every request message."""
    return _score_requests(spark, data_dir).select("request_id", "received_at", "probability")


def in_sample_terms(spark: SparkSession, data_dir: str, threshold: float = 0.5):
    """Labelled training rows keyed by (text, score) and their document terms.

    Fitting and scoring the same rows then tokenises each text once.
    """
    rows = cut_lineage(labelled_rows(spark, data_dir, threshold).withColumn(KEY, row_key("comment_text", "toxicity")))
    counts = rows.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("n1")).first()
    dt = document_terms(rows, KEY, F.col("comment_text"), carry=["label"]).persist()
    return rows, dt, int(counts.n), int(counts.n1)


def fit_in_sample(spark: SparkSession, data_dir: str, threshold: float = 0.5):
    """The model fitted on all training rows, with those rows and their terms."""
    rows, dt, n, n1 = in_sample_terms(spark, data_dir, threshold)
    model = fit_from_terms(dt.select(KEY, F.col("label").alias("_label"), "term", "tf"), n, n1, KEY, "_label")
    return model, rows, dt


def text_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on raw training text, save, reload, and score the training rows in-sample."""
    model, rows, dt = fit_in_sample(spark, data_dir)
    path = f"{work_folder(spark, 'text_model')}/model"
    model.save(path)
    reloaded = NaiveBayesModel.load(spark, path)
    scored = reloaded.attach_scores(rows, reloaded.document_scores(dt, KEY), KEY)
    return scored.select("comment_text", "toxicity", "prediction", "probability")


def score_gold_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every gold row with the model fitted on the training rows."""
    gold = curate.gold_features(curate.silver_build(table(spark, data_dir, RAW)))
    model = fit_on_training_rows(spark, data_dir)
    keyed = gold.select("comment_id", "comment_text").withColumn("_row", row_key("comment_text"))
    scored = model.score(cut_lineage(keyed), "comment_text", key="_row")
    return scored.select("comment_id", "comment_text", "prediction",
                         (F.col("prediction") + 1).alias("toxicity_label"), "probability")


# ---------------------------------------------------------------- sweep and evaluation

def validation_scores(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """The validation rows at one label threshold, scored by the model of its train rows."""
    run = sweep_thresholds(training_rows(spark, data_dir), [threshold])[0]
    scored = cut_lineage(run.scored("validation"))
    run.doc_terms.unpersist()
    return scored


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation rows by actual and predicted label, all four cells."""
    return evaluate.confusion_matrix(validation_scores(spark, data_dir))


def precision_recall_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of the toxic class on validation rows."""
    return evaluate.precision_recall_f1(validation_scores(spark, data_dir))


def _validation_points(spark: SparkSession, data_dir: str):
    points, p, n = evaluate.curve_summary(validation_scores(spark, data_dir))
    return cut_lineage(points), p, n


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the validation probabilities."""
    points, p, n = _validation_points(spark, data_dir)
    return evaluate.roc_curve(points, p, n)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the validation ROC curve."""
    points, p, n = _validation_points(spark, data_dir)
    return evaluate.roc_auc(points, p, n)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall points of the validation probabilities."""
    points, p, _ = _validation_points(spark, data_dir)
    return evaluate.pr_curve(points, p)


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-wise average precision of the validation probabilities."""
    points, p, _ = _validation_points(spark, data_dir)
    return evaluate.average_precision(points, p)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of in-sample probabilities over all training rows, from score ranges."""
    model, rows, dt = fit_in_sample(spark, data_dir)
    return evaluate.approx_roc_auc(model.attach_scores(rows, model.document_scores(dt, KEY), KEY))


SWEEP_SCHEMA = ("label_threshold double, train_rows bigint, validation_rows bigint, test_rows bigint, "
                "val_recall double, val_f1 double, val_precision double, val_roc_auc double, "
                "val_avg_precision double")


def sweep(frame: DataFrame, thresholds=DEFAULT_THRESHOLDS, seed: int = 42) -> tuple[list[tuple[SweepRun, dict]], list[tuple]]:
    """Every threshold's run with its validation metrics, and the same as rows of ``SWEEP_SCHEMA``.

    The texts are split into terms once for all thresholds.
    """
    runs = sweep_thresholds(frame, [float(t) for t in thresholds], seed)
    found = list(zip(runs, validation_metrics(runs)))
    for run in runs[:1]:
        run.doc_terms.unpersist()
    return found, [(run.threshold, run.sizes["train"], run.sizes["validation"], run.sizes["test"], m["recall"], m["f1"],
                    m["precision"], m["roc_auc"], m["avg_precision"]) for run, m in found]


def threshold_sweep(spark: SparkSession, data_dir: str, thresholds=DEFAULT_THRESHOLDS) -> DataFrame:
    """Split sizes and validation metrics for each label threshold."""
    _, rows = sweep(training_rows(spark, data_dir), thresholds)
    return spark.createDataFrame(rows, SWEEP_SCHEMA)


class NoQualifyingRun(RuntimeError):
    """No sweep run has a validation recall above 0."""


def pick_best(runs) -> tuple[SweepRun, dict]:
    """Highest validation recall above 0; the earliest threshold wins ties."""
    best = None
    for run, m in runs:
        r = m["recall"] or 0.0
        if r > 0 and (best is None or r > (best[1]["recall"] or 0.0)):
            best = (run, m)
    if best is None:
        raise NoQualifyingRun("no threshold run has a validation recall above 0; no model to register")
    return best


TEST_EVAL_SCHEMA = ("label_threshold double, test_recall double, test_f1 double, test_precision double, "
                    "test_roc_auc double, test_avg_precision double, tn bigint, fp bigint, fn bigint, tp bigint")


def test_evaluation(run: SweepRun, folder: str) -> dict:
    """Score the run's own test rows with its model; save the test curves."""
    scored = cut_lineage(run.scored("test"))
    prf = evaluate.precision_recall_f1(scored).first()
    cm = evaluate.confusion_counts(scored).first()
    points, p, n = evaluate.curve_summary(scored)
    points = cut_lineage(points)
    m = prf.asDict() | {"roc_auc": evaluate.roc_auc(points, p, n).first().roc_auc,
                        "avg_precision": evaluate.average_precision(points, p).first().average_precision}
    evaluate.roc_curve(points, p, n).write.mode("overwrite").parquet(f"{folder}/test_roc_curve")
    evaluate.pr_curve(points, p).write.mode("overwrite").parquet(f"{folder}/test_pr_curve")
    return {"label_threshold": run.threshold, **{f"test_{k}": v for k, v in m.items()},
            "tn": cm.tn, "fp": cm.fp, "fn": cm.fn, "tp": cm.tp}


def best_model_test_eval(spark: SparkSession, data_dir: str, thresholds=DEFAULT_THRESHOLDS) -> DataFrame:
    """Test metrics of the best sweep run's own model on its own test rows."""
    runs, _ = sweep(training_rows(spark, data_dir), thresholds)
    best, _ = pick_best(runs)
    r = test_evaluation(best, work_folder(spark, "best_model_test_eval"))
    row = (r["label_threshold"], r["test_recall"], r["test_f1"], r["test_precision"], r["test_roc_auc"],
           r["test_avg_precision"], r["tn"], r["fp"], r["fn"], r["tp"])
    return spark.createDataFrame([row], TEST_EVAL_SCHEMA)


def model_save(spark: SparkSession, data_dir: str, name: str = DEFAULT_MODEL_NAME,
               thresholds=DEFAULT_THRESHOLDS, folder: str | None = None) -> DataFrame:
    """Register the best run's model as the next version of ``name`` and read it back.

    ``folder`` holds the registry; pass the same one again to add to it.
    """
    runs, _ = sweep(training_rows(spark, data_dir), thresholds)
    best, _ = pick_best(runs)
    folder = folder or work_folder(spark, "registry")
    version = registry.next_version(registry.stage_history(table(spark, data_dir, STAGES), f"{folder}/stages"), name)
    registry.save_model_version(best.model, f"{folder}/models", name, version, f"{folder}/stages")
    saved = registry.load_model_version(spark, f"{folder}/models", name, version)
    return saved.class_terms().select(F.lit(name).alias("model_name"), F.lit(version).cast("int").alias("version"),
                                      "label", "term", "log_prob")


def model_load_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered model, the version now in Production."""
    return registry.production_versions(table(spark, data_dir, STAGES))


def best_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per logged experiment, the threshold run with the best validation recall above 0."""
    return registry.best_runs(table(spark, data_dir, "run_metrics_log"))


def train_from_gold(spark: SparkSession, gold: DataFrame, stages: DataFrame, folder: str,
                    thresholds=DEFAULT_THRESHOLDS, name: str = DEFAULT_MODEL_NAME) -> DataFrame:
    """The whole training job on a gold table; returns the logged run rows.

    Threshold runs are logged first; when none has a recall above 0 the job
    fails after logging them. Otherwise the best run is tested, logged as
    ``best_model_registration`` and its model stored as the next version.
    Runs, versions and stage changes are added to those already in ``folder``.
    """
    frame = cut_lineage(training.training_clean(gold))
    runs, _ = sweep(frame, thresholds)
    runs_path = f"{folder}/runs"
    for run, m in runs:
        registry.append_runs(registry.run_entries(
            spark, f"threshold_{run.threshold}", {"threshold": run.threshold},
            {f"val_{k}": v for k, v in m.items()}), runs_path)
    best, _ = pick_best(runs)
    test = test_evaluation(best, folder)
    fp = training.dataset_fingerprint(frame).first()
    registry.append_runs(registry.run_entries(
        spark, "best_model_registration",
        {"best_threshold": best.threshold, "dataset_row_count": fp.row_count, "dataset_hash": fp.fingerprint},
        {k: test[k] for k in ("test_recall", "test_f1", "test_precision", "test_roc_auc", "test_avg_precision")}),
        runs_path)
    version = registry.next_version(registry.stage_history(stages, f"{folder}/stages"), name)
    registry.save_model_version(best.model, f"{folder}/models", name, version, f"{folder}/stages")
    return spark.read.parquet(runs_path).select("run_name", "entry_key", "metric_value", "param_value")


def train_toxicity_model(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The whole training job from raw comments through gold to a registered model."""
    gold = curate.gold_features(curate.silver_build(table(spark, data_dir, RAW)))
    return train_from_gold(spark, gold, table(spark, data_dir, STAGES),
                           folder or work_folder(spark, "training"))
