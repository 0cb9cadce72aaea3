"""Jobs that examine the toxicity model: calibration, bias by term, backtests, explanations and what to annotate next."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillguard.functions import text as T
from quillguard.operators import backtest, calibration
from quillguard.operators import term_bias as bias
from quillguard.operators.evaluate import SCORE_DECIMALS
from quillguard.operators.naive_bayes import NaiveBayesModel
from quillguard.plans.common import table, work_folder
from quillguard.plans.events import decoded_events
from quillguard.plans.modeling import RAW, fit_on_training_rows, training_rows, validation_scores
from quillguard.session import cut_lineage

ANNOTATION_BATCH = 1000


def calibrate_model(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """How often validation comments with a given score are really toxic; saved for scoring jobs in ``folder``."""
    path = f"{folder or work_folder(spark, 'calibrate_model')}/calibration"
    calibration.fit_calibration(validation_scores(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def term_bias_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per term, how well the model separates toxic from harmless validation comments around it."""
    return bias.term_bias(validation_scores(spark, data_dir))


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality that monthly retraining would have given."""
    return backtest.monthly_backtest(table(spark, data_dir, RAW))


def explain_replies(spark: SparkSession, data_dir: str, most: int = 5) -> DataFrame:
    """The terms that push each logged reply's score most towards toxic."""
    return fit_on_training_rows(spark, data_dir).toxic_terms(table(spark, data_dir, "api_replies"), "message", "reply_id", most)


def least_certain(events: DataFrame, training: DataFrame, model: NaiveBayesModel, most: int = ANNOTATION_BATCH) -> DataFrame:
    """The ``most`` live texts whose probability lies nearest to one half and that no training text equals.

    Texts are compared in normalised form, by digest; empty ones are left out. The
    message shown is that of the earliest event. ``most`` bounds what one task ranks.
    """
    def digest(text: str):
        return F.sha2(F.col(text), 256).alias("_digest")

    live = events.select("seq", "message", T.text_normalize("message").alias("normalized")).filter("normalized <> ''")
    groups = live.groupBy(digest("normalized")).agg(F.min(F.struct("seq", "message", "normalized")).alias("first"), F.count(F.lit(1)).alias("event_count"))
    known = training.select(T.text_normalize("comment_text").alias("normalized")).select(digest("normalized")).distinct()
    new = cut_lineage(groups.join(known, "_digest", "left_anti").select("_digest", "first.normalized", "first.message", "event_count"))
    scored = replace(model, normalize_text=False).score(new, "normalized", key="_digest")
    rounded = scored.withColumn("probability", F.round("probability", SCORE_DECIMALS))
    order = [F.round(F.abs(F.col("probability") - 0.5), SCORE_DECIMALS), F.col("normalized")]
    return (rounded.orderBy(*order).limit(most).withColumn("position", F.row_number().over(Window.orderBy(*order)))
            .select("position", "normalized", "message", "event_count", "probability"))


def annotation_queue(spark: SparkSession, data_dir: str, most: int = ANNOTATION_BATCH) -> DataFrame:
    """The next live comments to have annotated: those that the model is least sure about."""
    return least_certain(decoded_events(spark, data_dir), training_rows(spark, data_dir), fit_on_training_rows(spark, data_dir), most)
