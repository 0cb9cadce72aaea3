"""Batch curation jobs over the raw comment table.

bronze (raw comments) -> silver (valid scores, one row per exact text)
-> validation report -> gold (text features per silver row).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillguard.operators import curate, quality
from quillguard.plans.common import table, work_folder
from quillguard.sources.csv import bronze_ingest as land_bronze
from quillguard.sources.incremental import CuratedTables, load_by_month
from quillguard.sources.tables import replace_table

RAW = "raw_comments"

# Rows with all seven scores present, not NaN and >= 0.
SCORE_FILTER_SQL = """
SELECT * FROM raw_comments
WHERE toxicity >= 0 AND NOT isnan(toxicity)
  AND severe_toxicity >= 0 AND NOT isnan(severe_toxicity)
  AND obscene >= 0 AND NOT isnan(obscene)
  AND sexual_explicit >= 0 AND NOT isnan(sexual_explicit)
  AND identity_attack >= 0 AND NOT isnan(identity_attack)
  AND insult >= 0 AND NOT isnan(insult)
  AND threat >= 0 AND NOT isnan(threat)
"""

# One row per exact text: the copy with the smallest id.
DEDUP_BY_TEXT_SQL = """
SELECT DISTINCT ON (comment_text) * FROM raw_comments ORDER BY comment_text, id
"""

# Silver: valid scores, then one row per text keeping the smallest score tuple.
SILVER_BUILD_SQL = f"""
SELECT DISTINCT ON (comment_text)
  comment_text, toxicity, severe_toxicity, obscene, sexual_explicit, identity_attack, insult, threat
FROM ({SCORE_FILTER_SQL}) AS valid
ORDER BY comment_text, toxicity, severe_toxicity, obscene, sexual_explicit, identity_attack, insult, threat
"""

# Gold features of every silver row.
GOLD_FEATURES_SQL = f"""
SELECT sha256(comment_text) AS comment_id,
       comment_text,
       CAST(length(comment_text) AS INTEGER) AS comment_length,
       CAST(length(comment_text) - length(replace(comment_text, ' ', '')) + 1 AS INTEGER) AS word_count,
       (length(comment_text) - length(regexp_replace(comment_text, '[A-Z]', '', 'g')))
         / greatest(length(comment_text), 1) AS uppercase_ratio,
       CAST(length(comment_text) - length(replace(comment_text, '!', '')) AS INTEGER) AS exclamation_count,
       toxicity,
       CAST(current_timestamp AS TIMESTAMP) AS feature_timestamp
FROM ({SILVER_BUILD_SQL}) AS silver
"""

# The silver expectation report.
SILVER_VALIDATION_SQL = f"""
WITH silver AS ({SILVER_BUILD_SQL}),
n AS (SELECT count(*) AS c FROM silver),
nulls AS (SELECT count(*) AS c FROM silver WHERE comment_text IS NULL),
dups AS (SELECT coalesce(sum(k), 0) AS c FROM (
  SELECT count(*) AS k FROM silver WHERE comment_text IS NOT NULL GROUP BY comment_text HAVING count(*) > 1))
SELECT 'column_exists' AS expectation, col AS column_name, n.c AS element_count,
       CAST(NULL AS BIGINT) AS unexpected_count, true AS success
FROM n, (VALUES ('comment_text'), ('severe_toxicity'), ('obscene'), ('sexual_explicit'),
                ('identity_attack'), ('insult'), ('threat')) AS t(col)
UNION ALL SELECT 'not_null', 'comment_text', n.c, nulls.c, nulls.c = 0 FROM n, nulls
UNION ALL SELECT 'unique', 'comment_text', n.c, dups.c, dups.c = 0 FROM n, dups
"""

# The 20 rows with the smallest id.
PREVIEW_ROWS_SQL = "SELECT * FROM raw_comments ORDER BY id LIMIT 20"

# Row and column count.
DATASET_SHAPE_SQL = "SELECT count(*) AS row_count, 15 AS column_count FROM raw_comments"

# Whole-row distinct.
DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM raw_comments"


# What each month's load adds to silver: texts whose first valid row lies in it. Undated rows come last.
INCREMENTAL_CURATION_SQL = f"""
WITH r AS (SELECT coalesce(CAST(date_trunc('month', created_date AT TIME ZONE 'UTC') AS DATE), DATE '9999-01-01') AS m, comment_text,
                  {" AND ".join(f"coalesce({c} >= 0 AND NOT isnan({c}), false)" for c in curate.SCORE_COLUMNS)} AS valid
           FROM raw_comments),
t AS (SELECT comment_text, min(m) AS m FROM r WHERE valid GROUP BY comment_text),
a AS (SELECT m, count(*) AS added FROM t GROUP BY m),
l AS (SELECT m, count(*) AS n, count(*) FILTER (NOT valid) AS invalid FROM r GROUP BY m)
SELECT nullif(m, DATE '9999-01-01') AS load_month, n AS row_count, invalid AS invalid_count, coalesce(added, 0) AS added_count,
       n - invalid - coalesce(added, 0) AS duplicate_count, CAST(sum(coalesce(added, 0)) OVER (ORDER BY m) AS BIGINT) AS silver_count
FROM l LEFT JOIN a USING (m)
"""


def score_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw comments whose seven scores are all present and non-negative."""
    return curate.score_filter(table(spark, data_dir, RAW))


def dedup_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw comment row per exact text (the copy with the smallest id)."""
    return curate.dedup_by_text(table(spark, data_dir, RAW))


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the silver table, replacing its previous contents."""
    silver = curate.silver_build(table(spark, data_dir, RAW))
    return replace_table(silver, "silver.comments", f"{work_folder(spark, 'silver')}/comments")


def silver_validation(spark: SparkSession, data_dir: str, raise_on_failure: bool = False) -> DataFrame:
    """Run the silver suite and return the saved report.

    With ``raise_on_failure`` the job fails if any expectation does, after the
    report is stored.
    """
    silver = silver_build(spark, data_dir)
    report = quality.validation_report(silver)
    path = f"{work_folder(spark, 'validation')}/report"
    report = replace_table(report, "silver.validation_report", path)
    failed = quality.failed_expectations(report) if raise_on_failure else []
    if failed:
        raise quality.ValidationFailed(failed, path)
    return report


def gold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the gold feature table from a freshly built silver table."""
    silver = silver_build(spark, data_dir)
    gold = curate.gold_features(silver)
    return replace_table(gold, "gold.comment_features", f"{work_folder(spark, 'gold')}/comment_features")


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The n raw rows with the smallest id."""
    return curate.preview_rows(table(spark, data_dir, RAW), n)


def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column count of the raw comment table."""
    return curate.dataset_shape(table(spark, data_dir, RAW))


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw comments without exact repeated lines."""
    return curate.distinct_rows(table(spark, data_dir, RAW))


def incremental_curation(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Fold the raw comments month by month into the silver and gold tables under ``folder``; reports every load.

    Running it again on the same folder adds nothing to the tables.
    """
    return load_by_month(table(spark, data_dir, RAW), CuratedTables(folder or work_folder(spark, "incremental_curation")))


class CurationResult:
    """Outcome of one curation run: the gold table and the validation verdict."""

    def __init__(self, gold: DataFrame, report: DataFrame, failed: list[tuple[str, str]], folder: str):
        self.gold = gold
        self.report = report
        self.failed = failed
        self.folder = folder

    @property
    def succeeded(self) -> bool:
        return not self.failed


def curate_from_csv(spark: SparkSession, csv_path: str, folder: str,
                    raise_on_failure: bool = False) -> CurationResult:
    """The whole batch job: CSV -> bronze -> silver -> validation -> gold.

    Stages run in order in one session. A failed expectation is recorded in
    the saved report and in the run status table; as in the original flow,
    gold is still built, and ``raise_on_failure`` raises after it is.
    """
    bronze = land_bronze(spark, csv_path, f"{folder}/bronze")
    silver = replace_table(curate.silver_build(bronze), "silver.comments", f"{folder}/silver")
    report = replace_table(quality.validation_report(silver), "silver.validation_report", f"{folder}/report")
    failed = quality.failed_expectations(report)
    status = "failed" if failed else "succeeded"
    (spark.createDataFrame([(status, ", ".join(f"{k}({c})" for k, c in failed))], "status string, detail string")
     .withColumn("finished_at", F.current_timestamp())
     .write.mode("append").parquet(f"{folder}/run_status"))
    gold = replace_table(curate.gold_features(silver), "gold.comment_features", f"{folder}/gold")
    if failed and raise_on_failure:
        raise quality.ValidationFailed(failed, f"{folder}/report")
    return CurationResult(gold, report, failed, folder)
