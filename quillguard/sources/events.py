"""Comment events: JSON encoding, decoding with quarantine, and backfill.

A comment event is a JSON object ``{"id", "user_id", "message", "ts"}``.
Decoding parses the payload once into a VARIANT and checks each member's
type, so a number id reads as its digits and a bad record gets a reason
instead of failing the job. The same column expressions serve batch reads
and streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillguard.functions import text as T

# Reasons a record is quarantined, in the order they are tested.
REJECT_REASONS = ["malformed_json", "missing_id", "missing_message", "bad_ts"]

DECODED_COLUMNS = ["seq", "arrival_ts", "id", "user_id", "message", "ts"]
REJECT_COLUMNS = ["seq", "payload", "reason"]

EVENT_TOPIC_SCHEMA = "seq bigint, topic_partition int, msg_key string, arrival_ts timestamp, payload string"

_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE", "DECIMAL")


def _member_type(v: Column, member: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, f"$.{member}", "variant"))


def _is_number(t: Column) -> Column:
    cond = F.lit(False)
    for name in _NUMBER_TYPES:
        cond = cond | t.startswith(name)
    return cond


def parse_events(df: DataFrame, payload: str = "payload", time_zone: str = "UTC") -> DataFrame:
    """Add decoded columns and ``reason`` (null for an accepted record).

    Accepted: a JSON object whose id is a string or number, whose message is
    a string and whose ts is ``yyyy-MM-dd HH:mm:ss[.SSS]``. Extra members are
    ignored.
    """
    # A one-element explode_outer keeps filters on the result from being
    # pushed below the parse, which would parse every payload twice.
    # The parser stops at the end of the first value. So a payload is parsed as the
    # first of two elements, and the second, a digest, shows that it was one value.
    digest = F.md5(F.col(payload))
    whole = F.try_parse_json(F.concat(F.lit("["), payload, F.lit(',"'), digest, F.lit('"]')))
    # The parsed value is a column before it is exploded. Otherwise the optimizer takes
    # decoded events for some fifty times smaller than they are, and broadcasts them in joins.
    parsed = (df.withColumn("_whole", whole).select("*", F.explode_outer(F.array("_whole")).alias("_a")).drop("_whole")
              .withColumn("_v", F.when(F.try_variant_get("_a", "$[1]", "string") == digest,
                                       F.variant_get("_a", "$[0]", "variant"))))
    vv = F.col("_v")
    root_type = F.schema_of_variant(vv)
    id_type = _member_type(vv, "id")
    msg_type = _member_type(vv, "message")
    ts_type = _member_type(vv, "ts")
    ts_text = F.when(ts_type == "STRING", F.variant_get(vv, "$.ts", "string"))
    ts = T.parse_event_time(ts_text, time_zone)
    reason = (F.when(vv.isNull() | ~root_type.startswith("OBJECT"), F.lit("malformed_json"))
              .when(id_type.isNull() | ~((id_type == "STRING") | _is_number(id_type)), F.lit("missing_id"))
              .when(msg_type.isNull() | (msg_type != "STRING"), F.lit("missing_message"))
              .when(ts.isNull(), F.lit("bad_ts")))
    return parsed.select(
        "*",
        # Numbers beyond 38 digits are parsed as doubles; the text still has their digits.
        F.when(id_type == "DOUBLE", F.get_json_object(payload, "$.id"))
        .otherwise(F.variant_get(vv, "$.id", "string")).alias("id"),
        F.variant_get(vv, "$.user_id", "string").alias("user_id"),
        F.variant_get(vv, "$.message", "string").alias("message"),
        ts.alias("ts"),
        reason.alias("reason"),
    ).drop("_a", "_v")


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull()).select(*DECODED_COLUMNS)


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def decode_events(topic: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Accepted events: seq, arrival_ts, id, user_id, message, ts."""
    return accepted(parse_events(topic, time_zone=time_zone))


def event_rejects(topic: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Quarantined records: seq, payload, reason."""
    return rejected(parse_events(topic, time_zone=time_zone))


def backfill_events(topic: DataFrame, events_path: str, rejects_path: str, time_zone: str = "UTC") -> DataFrame:
    """Decode the whole topic in one batch into an events table and a rejects
    table, replacing any earlier backfill. Returns the events table."""
    parsed = parse_events(topic, time_zone=time_zone).select(*DECODED_COLUMNS, "payload", "reason")
    spark = topic.sparkSession
    accepted(parsed).write.mode("overwrite").parquet(events_path)
    rejected(parsed).write.mode("overwrite").parquet(rejects_path)
    return spark.read.parquet(events_path)


def encode_requests(requests: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """One event per request: ``value`` is the JSON of id, user_id, message, ts.

    ``to_json`` escapes quotes, backslashes and control characters, so any
    message survives a parse.
    """
    body = F.struct(
        F.col("request_id").cast("string").alias("id"),
        F.col("user_id"),
        F.col("message"),
        T.event_time_text("received_at", time_zone).alias("ts"),
    )
    return requests.select("request_id", "received_at", F.to_json(body).alias("value"))


def publish_events(events: DataFrame, path: str | None = None, format: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Append encoded events to a topic, keyed by id.

    The topic is an event folder at ``path``, or whatever ``format`` and its
    ``options`` name: a message broker's connector takes the same columns.
    """
    records = events.select(F.col("request_id").alias("key"), "value")
    records.write.format(format).options(**(options or {})).mode("append").save(path)


def read_messages_stream(spark: SparkSession, path: str | None = None, format: str = "parquet",
                         options: dict[str, str] | None = None) -> DataFrame:
    """Stream a topic of published events as ``payload``, with format and options handed on unchanged.

    Folders need a schema; a broker's connector brings its own.
    """
    reader = spark.readStream.format(format).options(**(options or {}))
    if path:
        reader = reader.schema("key string, value string")
    return reader.load(path).select(F.col("value").cast("string").alias("payload"))


def read_topic_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the records of an event folder from its first file.

    ``file_glob`` picks the event files when the folder holds other tables.
    """
    reader = spark.readStream.schema(EVENT_TOPIC_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
