"""Jobs over the comment event topic: publish, decode, quarantine, features, scoring."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quillguard.operators import serving
from quillguard.plans.common import session_time_zone, table, work_folder
from quillguard.plans.text_features import unicode_uppercase_ratio_sql
from quillguard.plans.modeling import scoring_model
from quillguard.sources import events as ev
from quillguard.streaming import events as st
from quillguard.streaming.store import FeatureStore

TOPIC = "comment_events"
TOPIC_FILE = "comment_events.parquet"
REQUESTS = "api_requests"
COMPACTED_BEFORE = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)

# Each request encoded as its event JSON.
EVENT_PUBLISH_SQL = """
SELECT request_id, received_at,
       to_json({'id': request_id, 'user_id': user_id, 'message': message,
                'ts': strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')}) AS value
FROM api_requests
"""


# Every topic record with its decoded members and the reason it is rejected
# (null when accepted).
PARSED_EVENTS_CTE = r"""
j AS (SELECT seq, arrival_ts, payload, CASE WHEN json_valid(payload) THEN payload END AS doc FROM comment_events),
p AS (SELECT *, coalesce(json_type(doc) = 'OBJECT', false) AS is_obj FROM j),
q AS (SELECT *, CASE WHEN is_obj THEN json_type(doc, '$.id') END AS id_t,
                CASE WHEN is_obj THEN json_type(doc, '$.message') END AS msg_t,
                CASE WHEN is_obj AND json_type(doc, '$.ts') = 'VARCHAR'
                     THEN json_extract_string(doc, '$.ts') END AS ts_s
      FROM p),
s AS (SELECT *, CASE WHEN regexp_full_match(ts_s, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                     THEN try_strptime(ts_s, '%Y-%m-%d %H:%M:%S')
                     WHEN regexp_full_match(ts_s, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}')
                     THEN try_strptime(ts_s, '%Y-%m-%d %H:%M:%S.%g') END AS ts
      FROM q),
parsed AS (
  SELECT seq, arrival_ts, payload,
         CASE WHEN is_obj THEN json_extract_string(doc, '$.id') END AS id,
         CASE WHEN is_obj THEN json_extract_string(doc, '$.user_id') END AS user_id,
         CASE WHEN is_obj THEN json_extract_string(doc, '$.message') END AS message,
         ts,
         CASE WHEN NOT is_obj THEN 'malformed_json'
              WHEN id_t IS NULL OR id_t NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN 'missing_id'
              WHEN msg_t IS NULL OR msg_t <> 'VARCHAR' THEN 'missing_message'
              WHEN ts IS NULL THEN 'bad_ts' END AS reason
  FROM s),
events AS (SELECT seq, arrival_ts, id, user_id, message, ts FROM parsed WHERE reason IS NULL)
"""

# Accepted events.
EVENT_DECODE_SQL = f"WITH {PARSED_EVENTS_CTE} SELECT * FROM events"

# Quarantined records with their reason.
EVENT_REJECTS_SQL = f"WITH {PARSED_EVENTS_CTE} SELECT seq, payload, reason FROM parsed WHERE reason IS NOT NULL"

# Events trailing the newest earlier event time by more than 5 seconds.
LATE_EVENT_REPORT_SQL = f"""
WITH {PARSED_EVENTS_CTE},
m AS (SELECT seq, id, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_ts
      FROM events)
SELECT seq, id, ts, max_prior_ts, (epoch_us(max_prior_ts) - epoch_us(ts)) / 1e6 AS lateness_s
FROM m WHERE max_prior_ts IS NOT NULL AND (epoch_us(max_prior_ts) - epoch_us(ts)) / 1e6 > 5
"""

# Ids seen with two or more distinct (user_id, message) contents.
EVENT_ID_COLLISIONS_SQL = f"""
WITH {PARSED_EVENTS_CTE}
SELECT id, count(*) AS record_count, count(DISTINCT (user_id, message)) AS distinct_contents,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM events GROUP BY id HAVING count(DISTINCT (user_id, message)) >= 2
"""

# Online features of every accepted event.
STREAM_FEATURES_SQL = f"""
WITH {PARSED_EVENTS_CTE}
SELECT seq, 'comment:' || id AS feature_key, message AS comment_text,
       CAST(length(message) AS INTEGER) AS comment_length,
       {unicode_uppercase_ratio_sql("message")} AS uppercase_ratio,
       CAST(length(message) - length(replace(message, '!', '')) AS INTEGER) AS exclamation_count,
       CAST(contains(lower(message), 'stupid') AS INTEGER) AS toxic_word_count
FROM events
"""

# The store after the whole topic: per key, the features of the highest seq.
ONLINE_FEATURE_STREAM_SQL = f"""
SELECT DISTINCT ON (feature_key) feature_key, comment_text, comment_length, uppercase_ratio,
       exclamation_count, toxic_word_count
FROM ({STREAM_FEATURES_SQL}) AS f ORDER BY feature_key, seq DESC
"""

# Features of each id's newest event that no later write of its key holds.
FEATURE_STORE_REPAIR_SQL = f"""
WITH f AS (SELECT DISTINCT ON (feature_key) * FROM ({STREAM_FEATURES_SQL}) ORDER BY feature_key, seq DESC),
w AS (SELECT feature_key, max(written_at) AS written FROM feature_writes GROUP BY feature_key)
SELECT f.feature_key, f.seq, e.arrival_ts, w.written IS NOT NULL AS stale, comment_text, comment_length, uppercase_ratio,
       exclamation_count, toxic_word_count
FROM f JOIN comment_events AS e USING (seq) LEFT JOIN w ON w.feature_key = f.feature_key
WHERE w.written IS NULL OR w.written < e.arrival_ts
"""

# The store after the whole topic, with changes before April in the snapshot.
FEATURE_STORE_COMPACTION_SQL = f"""
SELECT DISTINCT ON (feature_key) feature_key, comment_text, comment_length, uppercase_ratio, exclamation_count, toxic_word_count,
       e.arrival_ts < TIMESTAMPTZ '2026-04-01 00:00:00+00' AS from_snapshot
FROM ({STREAM_FEATURES_SQL}) AS f JOIN comment_events AS e USING (seq) ORDER BY feature_key, seq DESC
"""

# Every request as it comes back from the topic.
BROKER_ROUNDTRIP_SQL = """
SELECT request_id AS id, user_id, message, date_trunc('second', received_at) AS ts FROM api_requests
"""

# Each request with its stored text, or a miss.
FEATURE_LOOKUP_SQL = f"""
WITH store AS ({ONLINE_FEATURE_STREAM_SQL})
SELECT request_id, received_at, store.feature_key IS NOT NULL AS found, store.comment_text
FROM api_requests LEFT JOIN store ON store.feature_key = 'comment:' || request_id
"""


def _topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.read_topic_stream(spark, data_dir, TOPIC_FILE)


def run_to_end(query) -> None:
    """Wait for a streaming query to finish and raise its failure, if any."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def event_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every request as a comment event and append it to the event folder."""
    events = ev.encode_requests(table(spark, data_dir, REQUESTS), session_time_zone(spark))
    folder = f"{work_folder(spark, 'event_publish')}/topic"
    ev.publish_events(events, folder)
    return events


def broker_roundtrip(spark: SparkSession, data_dir: str, topic: str = "raw_data", folder: str | None = None,
                     format: str = "parquet", write_options: dict[str, str] | None = None,
                     read_options: dict[str, str] | None = None, publish: bool = True) -> DataFrame:
    """Publish every request to a topic and consume the topic as a stream from its first record.

    Without options the topic is a folder. With them, ``format`` is a message
    broker's, and the options name its servers, topic and first offset. Pass
    the same ``folder`` and ``publish=False`` to go on consuming after a stop.
    """
    folder = folder or work_folder(spark, "broker_roundtrip")
    path = None if write_options or read_options else f"{folder}/topics/{topic}"
    zone = session_time_zone(spark)
    if publish:
        ev.publish_events(ev.encode_requests(table(spark, data_dir, REQUESTS), zone), path, format, write_options)
    messages = ev.read_messages_stream(spark, path, format, read_options)
    run_to_end(st.start_consume(messages, f"{folder}/events", f"{folder}/_checkpoint", time_zone=zone))
    return st.read_batches(spark, f"{folder}/events", f"{st.MESSAGE_SCHEMA}, batch_id int").drop("batch_id")


def feature_store_repair(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the features of comments whose newest event never reached the store.

    ``folder`` holds the store and the log of repairs; a second run on it finds nothing.
    """
    folder = folder or work_folder(spark, "feature_store_repair")
    return FeatureStore(folder).repair(decoded_events(spark, data_dir), table(spark, data_dir, "feature_writes"), f"{folder}/write_log")


def feature_store_compaction(spark: SparkSession, data_dir: str, before: dt.datetime = COMPACTED_BEFORE,
                             folder: str | None = None) -> DataFrame:
    """Fill the store from the topic, fold changes that arrived before an instant into a snapshot, and read both."""
    store = FeatureStore(folder or work_folder(spark, "feature_store_compaction"))
    store.append(serving.online_features(decoded_events(spark, data_dir), ["arrival_ts"]), "backfill")
    store.compact(spark, before)
    return store.read(spark).select(*serving.FEATURE_COLUMNS, "from_snapshot")


def event_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic from its first record, decode it, quarantine bad records."""
    sinks = st.EventSinks(work_folder(spark, "event_decode"))
    run_to_end(st.start_decode(_topic_stream(spark, data_dir), sinks, time_zone=session_time_zone(spark)))
    return st.read_batches(spark, sinks.events, st.DECODED_SCHEMA).drop("batch_id")


def event_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records that cannot be decoded, with the first reason that applies."""
    return ev.event_rejects(table(spark, data_dir, TOPIC), session_time_zone(spark))


def event_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the whole topic in one batch into events and rejects tables."""
    folder = work_folder(spark, "event_backfill")
    return ev.backfill_events(table(spark, data_dir, TOPIC), f"{folder}/events", f"{folder}/rejects",
                              session_time_zone(spark))


def stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Online features of every accepted event, computed by a stream over the topic."""
    sinks = st.EventSinks(work_folder(spark, "stream_features"))
    run_to_end(st.start_stream_features(_topic_stream(spark, data_dir), sinks, time_zone=session_time_zone(spark)))
    return st.read_batches(spark, sinks.features, st.FEATURE_ROW_SCHEMA).drop("batch_id")


def online_feature_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the online feature job over the whole topic and return the store."""
    sinks = st.EventSinks(work_folder(spark, "online_features"))
    run_to_end(st.start_online_features(_topic_stream(spark, data_dir), sinks, time_zone=session_time_zone(spark)))
    return st.current_store(spark, sinks)


def stream_predict(spark: SparkSession, data_dir: str, registry_folder: str | None = None) -> DataFrame:
    """Score every accepted event with a model loaded once before the stream starts.

    It is the one in Production in ``registry_folder``, if that is given.
    """
    model = scoring_model(spark, data_dir, registry_folder)
    sinks = st.EventSinks(work_folder(spark, "stream_predict"))
    run_to_end(st.start_predict(_topic_stream(spark, data_dir), model, sinks, time_zone=session_time_zone(spark)))
    return st.read_batches(spark, sinks.predictions, st.PREDICTION_SCHEMA).drop("batch_id")


def decoded_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted events of the whole topic, decoded in one batch."""
    return ev.decode_events(table(spark, data_dir, TOPIC), session_time_zone(spark))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted events trailing the newest earlier event time by more than 5 s."""
    return serving.late_events(decoded_events(spark, data_dir))


def event_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids seen with two or more different contents."""
    return serving.id_collisions(decoded_events(spark, data_dir))


def feature_store_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store's state after the whole topic, computed as one batch."""
    return serving.feature_store(serving.online_features(decoded_events(spark, data_dir)))
