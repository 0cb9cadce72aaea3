"""Run logs and the model registry as append-only tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quillguard.operators.naive_bayes import NaiveBayesModel

RUN_LOG_SCHEMA = "run_name string, entry_key string, kind string, metric_value double, param_value string"
STAGE_SCHEMA = (StructType().add("model_name", "string").add("version", "integer").add("stage", "string")
                .add("changed_at", "timestamp").add("change_id", "long"))


def run_entries(spark: SparkSession, run_name: str, params: dict[str, str], metrics: dict[str, float | None]) -> DataFrame:
    """Rows of one run: params as text, metrics as numbers."""
    rows = [(run_name, k, "param", None, str(v)) for k, v in params.items()]
    rows += [(run_name, k, "metric", None if v is None else float(v), None) for k, v in metrics.items()]
    return spark.createDataFrame(rows, RUN_LOG_SCHEMA)


def append_runs(entries: DataFrame, runs_path: str) -> None:
    """Append run rows to the runs table, stamped with the logging time."""
    entries.withColumn("logged_at", F.current_timestamp()).write.mode("append").parquet(runs_path)


def best_runs(log: DataFrame) -> DataFrame:
    """Per experiment, the run with the highest latest ``val_recall`` above 0.

    A run's value for a key is its entry with the highest entry_id; ties on
    recall go to the run logged first. Aggregations only, so an experiment
    with a very large number of runs is reduced map-side.
    """
    is_recall = (F.col("entry_key") == "val_recall") & (F.col("kind") == "metric")
    is_threshold = (F.col("entry_key") == "threshold") & (F.col("kind") == "param")
    runs = log.groupBy("experiment", "run_id").agg(
        F.max(F.when(is_recall, F.struct("entry_id", "metric_value"))).alias("_r"),
        F.max(F.when(is_threshold, F.struct("entry_id", "param_value"))).alias("_t"),
        F.max(F.struct("entry_id", "run_name")).alias("_n"),
        F.min("entry_id").alias("first_entry"),
    ).select(
        "experiment", "run_id", F.col("_n.run_name").alias("run_name"),
        F.col("_t.param_value").try_cast("double").alias("label_threshold"),
        F.col("_r.metric_value").alias("val_recall"), "first_entry",
    )
    candidates = runs.filter(F.col("val_recall").isNotNull() & ~F.isnan("val_recall") & (F.col("val_recall") > 0))
    best = candidates.groupBy("experiment").agg(
        F.min(F.struct((-F.col("val_recall")).alias("k"), "first_entry", "run_id", "run_name",
                       "label_threshold", "val_recall")).alias("b"))
    return best.select("experiment", "b.run_id", "b.run_name", "b.label_threshold", "b.val_recall")


def production_versions(stages: DataFrame) -> DataFrame:
    """Per model, the version currently in Production (stage compared case-insensitively).

    A version's stage is that of its change with the highest change_id; if
    several versions are in Production, the one changed last by change_id.
    """
    latest = stages.groupBy("model_name", "version").agg(
        F.max(F.struct("change_id", "stage", "changed_at")).alias("l"))
    prod = latest.filter(F.lower(F.col("l.stage")) == "production")
    best = prod.groupBy("model_name").agg(F.max(F.struct(F.col("l.change_id").alias("c"), "version",
                                                          F.col("l.changed_at").alias("promoted_at"))).alias("b"))
    return best.select("model_name", F.col("b.version").cast("int").alias("version"), "b.promoted_at")


def next_version(stages: DataFrame, name: str) -> int:
    """One more than the highest registered version of ``name``, or 1."""
    row = stages.filter(F.col("model_name") == name).agg(F.max("version").alias("v")).first()
    return int(row.v or 0) + 1


def record_stage(spark: SparkSession, name: str, version: int, stage: str, stages_path: str) -> None:
    """Append a stage change; earlier entries stay as they were.

    The entry's change_id is its time in microseconds, so later changes sort
    after it.
    """
    entry = spark.createDataFrame([(name, version, stage)], "model_name string, version int, stage string")
    (entry.withColumn("changed_at", F.current_timestamp())
     .withColumn("change_id", F.unix_micros(F.col("changed_at")))
     .write.mode("append").parquet(stages_path))


def stage_history(imported: DataFrame, stages_path: str) -> DataFrame:
    """An imported stage history followed by the changes recorded at ``stages_path``, if there are any."""
    past = imported.select([F.col(c.name).cast(c.dataType) for c in STAGE_SCHEMA])
    try:
        recorded = imported.sparkSession.read.schema(STAGE_SCHEMA).parquet(stages_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return past
    return past.unionByName(recorded)


def save_model_version(model: NaiveBayesModel, registry: str, name: str, version: int,
                       stages_path: str) -> str:
    """Store a model under ``{registry}/{name}/version={version}`` (never
    overwriting) and add a ``None`` stage entry for it."""
    path = f"{registry}/{name}/version={version}"
    model.save(path)
    record_stage(model.terms.sparkSession, name, version, "None", stages_path)
    return path


def load_model_version(spark: SparkSession, registry: str, name: str, version: int) -> NaiveBayesModel:
    return NaiveBayesModel.load(spark, f"{registry}/{name}/version={version}")


def load_production_model(spark: SparkSession, stages: DataFrame, registry: str, name: str) -> NaiveBayesModel:
    """Load the version of ``name`` currently in Production."""
    row = production_versions(stages.filter(F.col("model_name") == name)).first()
    if row is None:
        raise LookupError(f"model {name} has no version in Production")
    return load_model_version(spark, registry, name, int(row.version))
