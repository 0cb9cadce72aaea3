"""Raw comment CSV: reading with pandas-compatible missing values, and bronze landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field values read as missing, quoted or not: the default missing-value
# tokens of pandas' CSV reader (the empty string among them).
MISSING_VALUE_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# Schema of the raw comment dump.
RAW_COMMENT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("comment_text", T.StringType()),
    T.StructField("toxicity", T.DoubleType()),
    T.StructField("severe_toxicity", T.DoubleType()),
    T.StructField("obscene", T.DoubleType()),
    T.StructField("sexual_explicit", T.DoubleType()),
    T.StructField("identity_attack", T.DoubleType()),
    T.StructField("insult", T.DoubleType()),
    T.StructField("threat", T.DoubleType()),
    T.StructField("created_date", T.TimestampType()),
    T.StructField("article_id", T.LongType()),
    T.StructField("parent_id", T.LongType()),
    T.StructField("rating", T.StringType()),
    T.StructField("annotator_count", T.IntegerType()),
    T.StructField("likes", T.IntegerType()),
])

# Options that keep quoted newlines, doubled quotes and surrounding white
# space intact in both directions.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def null_missing_tokens(c: str) -> F.Column:
    """Null when the whole field is a missing-value token; exact match."""
    col = F.col(c)
    return F.when(~col.isin(MISSING_VALUE_TOKENS), col)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType = RAW_COMMENT_SCHEMA) -> DataFrame:
    """Read a headed CSV file or folder, typed by ``schema``.

    Fields are read as text first so that missing-value tokens become null in
    every column, text included, and are then cast. A multi-line CSV file
    cannot be split, so parallelism comes from the number of files.
    """
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = spark.read.options(**CSV_OPTIONS).schema(as_text).csv(path)
    return raw.select(*[null_missing_tokens(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def bronze_ingest(spark: SparkSession, csv_path: str, bronze_path: str,
                  schema: T.StructType = RAW_COMMENT_SCHEMA) -> DataFrame:
    """Land the CSV unchanged as Parquet, replacing the previous load.

    The destination folder is created when missing. Returns the bronze rows
    read back from the landed files.
    """
    csv_scan(spark, csv_path, schema).write.mode("overwrite").parquet(bronze_path)
    return spark.read.parquet(bronze_path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV that ``csv_scan`` reads back unchanged.

    Inner quotes are doubled, fields are quoted where needed, nulls are empty
    fields and instants are ISO-8601 text with their offset.
    """
    (df.write.mode("overwrite")
     .options(**{k: v for k, v in CSV_OPTIONS.items() if k not in ("multiLine", "mode")})
     .option("nullValue", "")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .csv(path))
