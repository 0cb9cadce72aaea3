"""What retraining every month would have given: each month scored by a model of the months before it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillguard.functions.keys import row_key
from quillguard.operators.evaluate import metrics_by_group
from quillguard.operators.naive_bayes import KEY, document_terms
from quillguard.operators.sweep import PARTS, TEST, TRAIN, fit_together
from quillguard.operators.training import SCORE, TEXT
from quillguard.session import cut_lineage

BACKTEST_SCHEMA = ("month date, train_rows bigint, test_rows bigint, toxic_rows bigint, recall double, roc_auc double, "
                   "average_precision double")


def monthly_backtest(comments: DataFrame, threshold: float = 0.5, posted: str = "created_date") -> DataFrame:
    """Quality per month of a model trained on all earlier comments.

    Rows lacking a time, a text or a score are left out, and repeats within a
    month or within the training rows count once. Texts are split into terms
    once, and all months' models are fitted in one pass and score in another, as
    columns of one term table. Months whose training rows lack a label have no metrics.
    """
    spark = comments.sparkSession
    usable = comments.filter(F.col(posted).isNotNull() & F.col(TEXT).isNotNull() & F.col(SCORE).isNotNull() & ~F.isnan(SCORE))
    dated = usable.select(TEXT, SCORE, F.trunc(posted, "month").alias("month"), row_key(TEXT, SCORE).alias(KEY))
    # A set of months per text: its size is that of the calendar.
    documents = cut_lineage(dated.groupBy(KEY).agg(F.any_value(TEXT).alias(TEXT), F.any_value(SCORE).alias(SCORE),
                                                   F.array_sort(F.collect_set("month")).alias("months")))
    toxic = F.col(SCORE) >= threshold
    tested = {r.month: r for r in documents.select(F.explode("months").alias("month"), toxic.alias("toxic")).groupBy("month")
              .agg(F.count(F.lit(1)).alias("rows"), F.count_if("toxic").alias("toxic")).collect()}
    started = {r.month: r for r in documents.groupBy(F.col("months")[0].alias("month"))
               .agg(F.count(F.lit(1)).alias("rows"), F.count_if(toxic).alias("toxic")).collect()}
    months = sorted(tested)
    trained = {m: [sum(r[c] for first, r in started.items() if first < m) for c in ("rows", "toxic")] for m in months}
    fitted = [m for m in months if 0 < trained[m][1] < trained[m][0]]
    metrics = _metrics(documents, fitted, {m: trained[m] for m in fitted}, threshold) if fitted else {}
    return spark.createDataFrame([(m, trained[m][0], tested[m].rows, tested[m].toxic, *metrics.get(m, (None, None, None)))
                                  for m in months], BACKTEST_SCHEMA)


def _metrics(documents: DataFrame, months: list, trained: dict, threshold: float) -> dict:
    parts = [F.when(F.col("months")[0] < F.lit(m), PARTS.index(TRAIN)).otherwise(PARTS.index(TEST)).cast("tinyint").alias(f"part_{i}")
             for i, m in enumerate(months)]
    doc_terms = document_terms(documents, KEY, F.col(TEXT), carry=[SCORE, "months"]).persist()
    sizes = [{TRAIN: {0: trained[m][0] - trained[m][1], 1: trained[m][1]}} for m in months]
    models = fit_together(doc_terms.select(KEY, SCORE, "term", "tf", *parts), [threshold] * len(months), sizes)

    def by_model(rows: DataFrame, *columns) -> DataFrame:
        """The rows once for every fitted month that their document belongs to, with the number of its model."""
        number = F.array_position(F.array(*[F.lit(m) for m in months]), F.col("month")).cast("int") - 1
        return rows.select(KEY, *columns, F.explode("months").alias("month")).withColumn("model", number).filter("model >= 0").drop("month")

    tested = by_model(documents, (F.col(SCORE) >= threshold).cast("int").alias("label"))
    scored = cut_lineage(models.score(tested, by_model(doc_terms, "term", "tf"), KEY, "model").drop(KEY))
    doc_terms.unpersist()
    return {months[r.model]: (r.recall, r.roc_auc, r.avg_precision) for r in metrics_by_group(scored, "model").collect()}
