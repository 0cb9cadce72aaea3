"""Online features, request timeouts and request metrics as table operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillguard.functions import text as T
from quillguard.operators.prefix import running_totals

FEATURE_COLUMNS = ["feature_key", "comment_text", "comment_length", "uppercase_ratio",
                   "exclamation_count", "toxic_word_count"]

DEFAULT_WAIT_S = 10

# Upper bounds, in seconds, of the request latency histogram buckets.
LATENCY_BOUNDS = [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0, float("inf")]


def online_features(events: DataFrame, keep: list[str] | None = None, word: str = T.DEFAULT_WATCHED_WORD) -> DataFrame:
    """Per decoded event: seq and the five online features, keyed by feature key; ``keep`` names further columns.

    Stateless, so it runs unchanged on a stream and keeps late events.
    """
    m = F.col("message")
    return events.select(
        "seq", *(keep or []),
        T.feature_key("id").alias("feature_key"),
        m.alias("comment_text"),
        T.comment_length(m).alias("comment_length"),
        T.uppercase_ratio_unicode(m).alias("uppercase_ratio"),
        T.exclamation_count(m).alias("exclamation_count"),
        T.toxic_word_flag(m, word).alias("toxic_word_count"),
    )


def latest_per_key(log: DataFrame, key: str = "feature_key", order: str = "seq",
                   columns: list[str] | None = None) -> DataFrame:
    """The row with the highest ``order`` per key: the store's current view.

    ``max`` of a struct led by the order column, aggregated map-side, so a
    key re-sent many times is reduced before the shuffle.
    """
    cols = columns or [c for c in log.columns if c not in (key, order)]
    best = log.groupBy(key).agg(F.max(F.struct(F.col(order).alias("_o"), *[F.col(c) for c in cols])).alias("_b"))
    return best.select(key, *[F.col(f"_b.{c}").alias(c) for c in cols])


def feature_store(features: DataFrame) -> DataFrame:
    """Current store: one row per feature key, from its last-arrived event."""
    return latest_per_key(features, "feature_key", "seq", FEATURE_COLUMNS[1:])


def feature_lookup(requests: DataFrame, store: DataFrame, id_col: str = "request_id") -> DataFrame:
    """Each request with ``found`` and the stored text (null on a miss)."""
    keyed = requests.withColumn("feature_key", T.feature_key(id_col))
    joined = keyed.join(store.select("feature_key", F.col("comment_text").alias("_stored"), F.lit(True).alias("_hit")),
                        "feature_key", "left")
    return joined.withColumn("found", F.coalesce(F.col("_hit"), F.lit(False))) \
        .withColumn("comment_text", F.col("_stored")).drop("_stored", "_hit", "feature_key")


def first_writes(writes: DataFrame) -> DataFrame:
    """Earliest write time per feature key (the store never expires)."""
    return writes.groupBy("feature_key").agg(F.min("written_at").alias("first_write"))


def wait_seconds(max_wait: str = "max_wait", default: int = DEFAULT_WAIT_S) -> F.Column:
    return F.coalesce(F.col(max_wait), F.lit(default)).cast("int")


def timeout_error(wait_s: F.Column) -> F.Column:
    return F.concat(F.lit("comment not processed after "), wait_s.cast("string"), F.lit("s"))


def resolve_request(received_at: F.Column, wait_s: F.Column, first_write: F.Column):
    """(ready_at, error) of a request given the first write of its key."""
    ready = F.greatest(received_at, first_write)
    deadline = F.unix_micros(received_at) + wait_s.cast("bigint") * F.lit(1_000_000)
    in_time = (wait_s > 0) & first_write.isNotNull() & (F.unix_micros(ready) <= deadline)
    ready_at = F.when(in_time, ready)
    return ready_at, F.when(ready_at.isNull(), timeout_error(wait_s))


def request_timeouts(requests: DataFrame, writes: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Per request: wait_s, ready_at (when its features became readable in
    time) or the timeout error. ``keep`` names further columns of the requests."""
    keyed = requests.withColumn("feature_key", T.feature_key("request_id")).withColumn("wait_s", wait_seconds())
    joined = keyed.join(first_writes(writes), "feature_key", "left")
    ready_at, error = resolve_request(F.col("received_at"), F.col("wait_s"), F.col("first_write"))
    return joined.select(*(keep or []), "request_id", "received_at", "wait_s", ready_at.alias("ready_at"), error.alias("error"))


def latency_histogram(resolved: DataFrame, bounds: list[float] = LATENCY_BOUNDS) -> DataFrame:
    """Cumulative ``<=`` counts of answered-request latency, with sum and count.

    One aggregation pass; the bound list is fixed, so the output has one row
    per bound.
    """
    answered = resolved.filter(F.col("ready_at").isNotNull())
    latency = (F.unix_micros(F.col("ready_at")) - F.unix_micros(F.col("received_at"))) / F.lit(1e6)
    aggs = [F.count_if(latency <= F.lit(b)).alias(f"b{i}") for i, b in enumerate(bounds)]
    totals = answered.agg(*aggs, F.coalesce(F.sum(latency), F.lit(0.0)).alias("latency_sum"),
                          F.count(F.lit(1)).alias("latency_count"))
    rows = F.array(*[F.struct(F.lit(b).cast("double").alias("le"), F.col(f"b{i}").cast("bigint").alias("bucket_count"))
                     for i, b in enumerate(bounds)])
    return totals.select(F.explode(rows).alias("r"), "latency_sum", "latency_count").select(
        "r.le", "r.bucket_count", "latency_sum", F.col("latency_count").cast("bigint"))


def request_count(requests: DataFrame) -> DataFrame:
    return requests.agg(F.count(F.lit(1)).alias("request_count"))


def windowed_counts(requests: DataFrame, width: str = "15 seconds", ts: str = "received_at") -> DataFrame:
    """Requests per tumbling window (epoch-aligned, start inclusive)."""
    return (requests.groupBy(F.window(ts, width).alias("w")).agg(F.count(F.lit(1)).alias("request_count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "request_count"))


def with_cumulative_count(windows: DataFrame) -> DataFrame:
    """Add the running total of requests up to each window's end."""
    out = running_totals(windows, range_value=F.unix_micros("window_start").cast("double"),
                         order=[F.col("window_start")], sums={"count": F.col("request_count")})
    return out.withColumnRenamed("cum_count", "cumulative_count").select(
        "window_start", "window_end", "request_count", F.col("cumulative_count").cast("bigint"))


def late_events(events: DataFrame, delay_s: float = 5.0) -> DataFrame:
    """Events whose ts trails the newest ts of earlier-arrived events by more than the delay."""
    out = running_totals(events.select("seq", "id", "ts"), range_value=F.col("seq").cast("double"),
                         order=[F.col("seq")], maxes={"ts": F.col("ts")})
    prior = F.col("prior_max_ts")
    lateness = (F.unix_micros(prior) - F.unix_micros(F.col("ts"))) / F.lit(1e6)
    return (out.withColumn("lateness_s", lateness)
            .filter(prior.isNotNull() & (F.col("lateness_s") > F.lit(delay_s)))
            .select("seq", "id", "ts", prior.alias("max_prior_ts"), "lateness_s"))


def id_collisions(events: DataFrame) -> DataFrame:
    """Ids that arrived with at least two distinct (user_id, message) contents.

    Counted per (id, content) first, then per id: both steps aggregate
    map-side, so a much re-sent id never lands whole on one task.
    """
    per_content = events.groupBy("id", "user_id", "message").agg(
        F.count(F.lit(1)).alias("n"), F.min("seq").alias("lo"), F.max("seq").alias("hi"))
    per_id = per_content.groupBy("id").agg(
        F.sum("n").cast("bigint").alias("record_count"), F.count(F.lit(1)).cast("bigint").alias("distinct_contents"),
        F.min("lo").alias("first_seq"), F.max("hi").alias("last_seq"))
    return per_id.filter(F.col("distinct_contents") >= 2)
