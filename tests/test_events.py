import datetime as dt

from pyspark.sql import functions as F

from quillguard.operators import serving
from quillguard.sources import events as ev

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)

# Made-up event payloads, some deliberately broken.
PAYLOADS = [
    (1, '{"id": 200, "user_id": "user_0", "message": "You are STUPID!!", "ts": "2026-03-01 12:00:00"}'),
    (2, '{"id": "ab12cd34", "user_id": "user_1", "message": "caf\\u00e9", "ts": "2026-03-01 12:00:01.250"}'),
    (3, '{"id": "ab12cd34", "user_id": "user_1", "mess'),
    (4, '{"user_id": "user_2", "message": "no id", "ts": "2026-03-01 12:00:02"}'),
    (5, '{"id": "x1", "user_id": "user_3", "ts": "2026-03-01 12:00:03"}'),
    (6, '{"id": "x2", "user_id": "user_3", "message": null, "ts": "2026-03-01 12:00:03"}'),
    (7, '{"id": "x3", "user_id": null, "message": "bad time", "ts": "03/01/2026"}'),
    (8, '{"id": "200", "user_id": "user_0", "message": "later but older", "ts": "2026-03-01 11:58:00", "extra": 1}'),
    (9, '[1, 2]'),
]
REASONS = {3: "malformed_json", 4: "missing_id", 5: "missing_message", 6: "missing_message", 7: "bad_ts",
           9: "malformed_json"}


def _topic(spark, rows):
    data = [(seq, 0, None, T0 + dt.timedelta(seconds=seq), p) for seq, p in rows]
    return spark.createDataFrame(data, ev.EVENT_TOPIC_SCHEMA)


def test_decode_and_quarantine(spark):
    topic = _topic(spark, PAYLOADS)
    acc = {r.seq: r for r in ev.decode_events(topic).collect()}
    rej = {r.seq: r.reason for r in ev.event_rejects(topic).collect()}
    assert set(acc) | set(rej) == {s for s, _ in PAYLOADS} and not set(acc) & set(rej)
    assert rej == REASONS
    assert acc[1].id == "200" and acc[2].message == "café"
    assert str(acc[2].ts) == "2026-03-01 12:00:01.250000"
    assert acc[8].user_id == "user_0"


def test_store_keeps_last_arrival_even_if_older(spark):
    store = {r.feature_key: r for r in serving.feature_store(
        serving.online_features(ev.decode_events(_topic(spark, PAYLOADS)))).collect()}
    assert store["comment:200"].comment_text == "later but older"
    assert store["comment:ab12cd34"].comment_length == 4


def test_late_events_are_listed_but_kept(spark):
    topic = _topic(spark, PAYLOADS)
    late = serving.late_events(ev.decode_events(topic)).collect()
    assert [(r.seq, r.lateness_s) for r in late] == [(8, 121.25)]


def _write_topic(spark, rows, folder):
    _topic(spark, rows).write.mode("append").parquet(folder)


def test_payload_must_be_one_object(spark):
    # Made-up payloads: text or a second object after the first, and an id of 44 digits.
    good = '{"id": %s, "message": "m", "ts": "2026-03-01 00:00:00"}'
    bad = [good % 1 + " x", good % 1 + good % 2, good % 1 + ", " + good % 2, good % 1 + "],[{}", good % 1 + "]", good % 1 + ',"x"',
           good % 1 + "\x0b", good % 1 + ",", "", " ", None, '"text"', "7", "null", "{", "[{}]"]
    fine = [good % ("9" * 44), " " + good % 7 + " ", good % 8 + "\n", "\r\n\t" + good % 9 + "\t\r\n"]
    rows = spark.createDataFrame(list(enumerate(bad + fine)), "seq long, payload string")
    got = ev.parse_events(rows).orderBy("seq").collect()
    assert [r.reason for r in got] == ["malformed_json"] * len(bad) + [None] * len(fine)
    assert [r.id for r in got[len(bad):]] == ["9" * 44, "7", "8", "9"]


def test_published_events_decode_back(spark):
    # Made-up requests; the message carries quotes, a backslash and control characters.
    req = spark.createDataFrame(
        [("deadbeef", "user_9", 'he said "hi" \\ \n\t\u0001 ok', 10, dt.datetime(2026, 3, 1, 2, 38, 46, 999000))],
        "request_id string, user_id string, message string, max_wait int, received_at timestamp")
    encoded = ev.encode_requests(req)
    topic = encoded.select(F.lit(1).cast("bigint").alias("seq"), F.lit(0).alias("topic_partition"),
                           F.lit(None).cast("string").alias("msg_key"), F.col("received_at").alias("arrival_ts"),
                           F.col("value").alias("payload"))
    back = ev.decode_events(topic).first()
    assert (back.id, back.user_id, back.message) == ("deadbeef", "user_9", 'he said "hi" \\ \n\t\u0001 ok')
    assert str(back.ts) == "2026-03-01 02:38:46"
