"""Erasure and moderation records on a small made-up topic."""

import datetime as dt
import json

import pytest

from quillguard.operators.erasure import erase_users
from quillguard.operators.serving import FEATURE_COLUMNS
from quillguard.sources import events as ev

T0 = dt.datetime(2026, 3, 1, 12)


def event(comment, user, message, **more):
    return json.dumps({"id": comment, "user_id": user, "message": message, "ts": "2026-03-01 12:00:00"} | more)


def topic(spark, payloads, first=0):
    return spark.createDataFrame([(i, 0, None, T0 + dt.timedelta(seconds=i), p) for i, p in enumerate(payloads, first)], ev.EVENT_TOPIC_SCHEMA)


# Made-up events, some deliberately broken.
EVENTS = [
    event("k1", "user_1", "first"), event("k1", " USER_0\t", "second"), event("k2", "user_0", "alone"), event("k3", None, "nobody"),
    event("k4", "user_0", "before"), event("k4", "user_01", "after"), '{"user_id": "user_0", "mess', event("k5", "user_0", None), event("k5", "user_2", None),
]


def test_nobody_to_erase(spark, scratch):
    report = erase_users(topic(spark, EVENTS[:3]), {}, [], scratch)
    assert {tuple(r) for r in report.collect()} == {("comment_events", 3, 3, 0), ("feature_store", 2, 2, 0)}
