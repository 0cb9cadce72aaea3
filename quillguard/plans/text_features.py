"""Per-comment text functions applied to the raw comment table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillguard.functions import text as T
from quillguard.plans.common import session_time_zone, table
from quillguard.session import spread

RAW = "raw_comments"
REQUESTS = "api_requests"

# SHA-256 content id of each comment.
CONTENT_ID_SQL = "SELECT id, sha256(comment_text) AS comment_id FROM raw_comments"

# Spaces plus one.
WORD_COUNT_SQL = """
SELECT id, CAST(length(comment_text) - length(replace(comment_text, ' ', '')) + 1 AS INTEGER) AS word_count
FROM raw_comments
"""

# ASCII capitals over the length.
UPPERCASE_RATIO_ASCII_SQL = """
SELECT id, (length(comment_text) - length(regexp_replace(comment_text, '[A-Z]', '', 'g')))
           / greatest(length(comment_text), 1) AS uppercase_ratio
FROM raw_comments
"""

# Unicode Uppercase property: letters Lu plus Other_Uppercase (Roman numerals
# U+2160-216F, circled capitals U+24B6-24CF, squared and negative capitals
# U+1F130-1F149, U+1F150-1F169, U+1F170-1F189).
UNICODE_UPPERCASE_CLASS = (r"[\p{Lu}\x{2160}-\x{216F}\x{24B6}-\x{24CF}\x{1F130}-\x{1F149}"
                           r"\x{1F150}-\x{1F169}\x{1F170}-\x{1F189}]")


def unicode_uppercase_ratio_sql(col: str) -> str:
    """DuckDB expression of the Unicode uppercase ratio of ``col``."""
    return (f"(length({col}) - length(regexp_replace({col}, '{UNICODE_UPPERCASE_CLASS}', '', 'g')))"
            f" / greatest(length({col}), 1)")


UPPERCASE_RATIO_UNICODE_SQL = f"""
SELECT id, {unicode_uppercase_ratio_sql("comment_text")} AS uppercase_ratio FROM raw_comments
"""

# Watched-word flag.
TOXIC_WORD_FLAG_SQL = """
SELECT id, CAST(contains(lower(comment_text), 'stupid') AS INTEGER) AS toxic_word_count FROM raw_comments
"""

# Arrival time as event time text.
EVENT_TIME_FORMAT_SQL = """
SELECT request_id, received_at, strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS ts_text
FROM api_requests
"""


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids and texts, spread over the cores for the regular-expression steps."""
    return spread(table(spark, data_dir, RAW).select("id", "comment_text"))


def content_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """SHA-256 content id of every raw comment's exact text."""
    return table(spark, data_dir, RAW).select("id", T.content_id("comment_text").alias("comment_id"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch word count of every raw comment: spaces plus one."""
    return table(spark, data_dir, RAW).select("id", T.word_count("comment_text").alias("word_count"))


def uppercase_ratio_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of ASCII capitals in every raw comment, as gold defines it."""
    return table(spark, data_dir, RAW).select("id", T.uppercase_ratio_ascii("comment_text").alias("uppercase_ratio"))


def uppercase_ratio_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of Unicode upper-case characters in every raw comment, as the online job defines it."""
    return _texts(spark, data_dir).select("id", T.uppercase_ratio_unicode("comment_text").alias("uppercase_ratio"))


def toxic_word_flag(spark: SparkSession, data_dir: str, word: str = T.DEFAULT_WATCHED_WORD) -> DataFrame:
    """1 where a raw comment contains the watched word in any case, else 0."""
    return table(spark, data_dir, RAW).select("id", T.toxic_word_flag("comment_text", word).alias("toxic_word_count"))


def text_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's normalised form of every raw comment."""
    return _texts(spark, data_dir).select("id", T.text_normalize("comment_text").alias("normalized"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's terms of every raw comment."""
    return _texts(spark, data_dir).select("id", T.tokenize("comment_text").alias("tokens"))


def short_id(spark: SparkSession, data_dir: str, seed: int | None = None) -> DataFrame:
    """A random 8-hex-digit id per request row."""
    return table(spark, data_dir, REQUESTS).select("request_id", "received_at", T.short_id(seed).alias("short_id"))


def event_time_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's arrival time as the UTC event-time text its event carries."""
    tz = session_time_zone(spark)
    return table(spark, data_dir, REQUESTS).select(
        "request_id", "received_at", T.event_time_text("received_at", tz).alias("ts_text"))
