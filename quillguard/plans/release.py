"""Model release: from a trained model to scores by the version in Production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillguard.functions.keys import row_key
from quillguard.operators import registry
from quillguard.operators.naive_bayes import NaiveBayesModel
from quillguard.plans.common import table, work_folder
from quillguard.plans.modeling import DEFAULT_MODEL_NAME, REQUESTS, STAGES, fit_on_training_rows


def release(model: NaiveBayesModel, stages: DataFrame, folder: str, name: str = DEFAULT_MODEL_NAME) -> int:
    """Store ``model`` as the next version of ``name`` and promote it to Production."""
    version = registry.next_version(registry.stage_history(stages, f"{folder}/stages"), name)
    registry.save_model_version(model, f"{folder}/models", name, version, f"{folder}/stages")
    registry.record_stage(stages.sparkSession, name, version, "Production", f"{folder}/stages")
    return version


def score_with_production(requests: DataFrame, stages: DataFrame, folder: str,
                          name: str = DEFAULT_MODEL_NAME) -> DataFrame:
    """Label and probability of every request by the stored Production version; nothing is fitted.

    Requests must be distinct rows.
    """
    spark = requests.sparkSession
    history = registry.stage_history(stages, f"{folder}/stages")
    found = registry.production_versions(history.filter(F.col("model_name") == name)).first()
    if found is None:
        raise LookupError(f"model {name} has no version in Production")
    model = registry.load_model_version(spark, f"{folder}/models", name, found.version)
    keyed = requests.select(row_key(*requests.columns).alias("_row"), "request_id", "received_at", "message")
    return model.score(keyed, "message", key="_row").select(
        "request_id", "received_at", F.lit(found.version).cast("int").alias("model_version"),
        (F.col("prediction") + 1).cast("int").alias("toxicity_label"), F.col("probability").alias("toxicity_probability"))


def model_release(spark: SparkSession, data_dir: str, name: str = DEFAULT_MODEL_NAME,
                  folder: str | None = None) -> DataFrame:
    """Train, register and promote a model, then score all requests with the version in Production.

    ``folder`` holds the registry; pass the same one again to add the next version to it.
    """
    folder, stages = folder or work_folder(spark, "release"), table(spark, data_dir, STAGES)
    release(fit_on_training_rows(spark, data_dir), stages, folder, name)
    return score_with_production(table(spark, data_dir, REQUESTS), stages, folder, name)
