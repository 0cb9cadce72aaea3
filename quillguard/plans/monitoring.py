"""Reports for those who watch the service: drift, freshness, retries, threads, articles, replies and versions."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillguard.functions import text as T
from quillguard.operators import curate, drift, serving, threads
from quillguard.operators.timeline import with_latest_before
from quillguard.plans import curation, events
from quillguard.plans.common import session_time_zone, table
from quillguard.plans.modeling import fit_on_training_rows
from quillguard.plans.text_features import unicode_uppercase_ratio_sql
from quillguard.sources import events as ev
from quillguard.sources import tables

DRIFT_FEATURES = ["comment_length", "exclamation_count", "uppercase_ratio"]
WAIT_LIMITS_S = (1, 5, 10)
RETRY_WITHIN_S = 60



def long_features_sql(text: str, day: str, source: str) -> str:
    """A row per text and drift feature, for SQL."""
    cells = {"comment_length": f"length({text})", "exclamation_count": f"length({text}) - length(replace({text}, '!', ''))",
             "uppercase_ratio": unicode_uppercase_ratio_sql(text)}
    return " UNION ALL ".join(f"SELECT {day} AS day, '{name}' AS feature, CAST({cell} AS DOUBLE) AS value FROM {source}"
                              for name, cell in cells.items())


SCORECARD_METRICS = ["test_recall", "test_f1", "test_precision", "test_roc_auc", "test_avg_precision"]

# Comments, scored comments and toxic comments per article; rows with equal id count once.
ARTICLE_TOXICITY_REPORT_SQL = """
WITH c AS (SELECT DISTINCT ON (id) article_id, toxicity FROM raw_comments),
s AS (SELECT article_id, count(*) AS comment_count,
             count(*) FILTER (WHERE toxicity >= 0 AND NOT isnan(toxicity)) AS scored_count,
             count(*) FILTER (WHERE toxicity >= 0.5 AND NOT isnan(toxicity)) AS toxic_count
      FROM c GROUP BY article_id)
SELECT *, CASE WHEN scored_count > 0 THEN toxic_count / scored_count END AS toxic_share FROM s
"""

# Retries within a minute of an earlier request, and those answered in time.
REQUEST_RETRY_REPORT_SQL = """
WITH w AS (SELECT feature_key, min(written_at) AS f FROM feature_writes GROUP BY feature_key),
r AS (SELECT user_id, message, received_at, coalesce(max_wait, 10) AS s, greatest(received_at, f) AS ready, f
      FROM api_requests LEFT JOIN w ON feature_key = 'comment:' || request_id)
SELECT user_id, message, count(*) AS retry_count,
       count(*) FILTER (WHERE s > 0 AND f IS NOT NULL AND ready <= received_at + to_seconds(s)) AS answered_count
FROM r WHERE EXISTS (SELECT 1 FROM api_requests AS o WHERE o.user_id = r.user_id AND o.message = r.message
                     AND o.received_at < r.received_at AND o.received_at >= r.received_at - INTERVAL 60 SECOND)
GROUP BY user_id, message
"""

# Test metrics of every version beside its stages.
MODEL_SCORECARD_SQL = """
WITH e AS (SELECT model_name, version, entry_key, arg_max(struct_pack(m := metric_value, p := param_value), entry_id) AS v
           FROM registration_log GROUP BY ALL),
s AS (SELECT model_name, version, list(upper(stage[1]) || lower(stage[2:]) ORDER BY change_id) AS stage_history
      FROM model_stages GROUP BY ALL)
SELECT model_name, version,
       TRY_CAST(max(v.p) FILTER (WHERE entry_key = 'best_threshold') AS DOUBLE) AS label_threshold,
       max(v.m) FILTER (WHERE entry_key = 'test_recall') AS test_recall, max(v.m) FILTER (WHERE entry_key = 'test_f1') AS test_f1,
       max(v.m) FILTER (WHERE entry_key = 'test_precision') AS test_precision,
       max(v.m) FILTER (WHERE entry_key = 'test_roc_auc') AS test_roc_auc,
       max(v.m) FILTER (WHERE entry_key = 'test_avg_precision') AS test_avg_precision,
       stage_history[-1] AS current_stage, stage_history
FROM s LEFT JOIN e USING (model_name, version) GROUP BY ALL
"""


# Greatest distance between the shares of a day's events and of gold rows up to any value.
FEATURE_DRIFT_SQL = f"""
WITH gold AS ({long_features_sql("comment_text", "0", f"({curation.SILVER_BUILD_SQL}) AS g WHERE comment_text IS NOT NULL")}),
live AS ({long_features_sql("message", "CAST(arrival_ts AT TIME ZONE 'UTC' AS DATE)", f"({events.EVENT_DECODE_SQL}) AS e")}),
v AS (SELECT DISTINCT feature, value FROM (SELECT * FROM gold UNION ALL SELECT * FROM live)),
b AS (SELECT feature, value, count(*) AS n FROM gold GROUP BY ALL),
base AS (SELECT v.feature, v.value, sum(coalesce(n, 0)) OVER w / sum(coalesce(n, 0)) OVER (PARTITION BY v.feature) AS share
         FROM v LEFT JOIN b USING (feature, value) WINDOW w AS (PARTITION BY v.feature ORDER BY v.value)),
d AS (SELECT day, feature, value, count(*) AS n FROM live GROUP BY ALL),
days AS (SELECT day, feature, sum(n) AS size FROM d GROUP BY ALL),
own AS (SELECT days.day, days.feature, size, base.share, sum(coalesce(n, 0)) OVER (PARTITION BY days.day, days.feature ORDER BY base.value) / size AS mine
        FROM days JOIN base USING (feature) LEFT JOIN d ON d.day = days.day AND d.feature = days.feature AND d.value = base.value)
SELECT day, feature, CAST(max(size) AS BIGINT) AS event_count, max(abs(mine - share)) AS drift FROM own GROUP BY ALL
"""

# Share of writes that followed the latest event of their key within each limit.
FEATURE_FRESHNESS_SQL = f"""
WITH {events.PARSED_EVENTS_CTE},
a AS (SELECT 'comment:' || json_extract_string(p.payload, '$.id') AS feature_key, p.arrival_ts FROM parsed AS p
      WHERE reason IS NULL OR reason = 'bad_ts'),
m AS (SELECT w.written_at, epoch_us(w.written_at) - epoch_us(a.arrival_ts) AS delay
      FROM feature_writes AS w ASOF LEFT JOIN a ON w.feature_key = a.feature_key AND w.written_at >= a.arrival_ts)
SELECT date_trunc('hour', written_at) AS hour, count(*) AS write_count, count(*) FILTER (WHERE delay IS NULL) AS unmatched_count,
       avg(CAST(delay <= 1000000 AS INTEGER)) AS within_1s, avg(CAST(delay <= 5000000 AS INTEGER)) AS within_5s,
       avg(CAST(delay <= 10000000 AS INTEGER)) AS within_10s
FROM m GROUP BY ALL
"""

# Threads found by walking down from the roots; for comments whose replies form no loop.
THREAD_TOXICITY_SQL = """
WITH RECURSIVE c AS (SELECT DISTINCT ON (id) id, parent_id, coalesce(toxicity >= 0.5 AND NOT isnan(toxicity), false) AS toxic FROM raw_comments),
t AS (SELECT id AS thread_id, id, 0 AS depth, toxic FROM c WHERE parent_id IS NULL OR parent_id NOT IN (SELECT id FROM c)
      UNION ALL SELECT t.thread_id, c.id, t.depth + 1, c.toxic FROM t JOIN c ON c.parent_id = t.id)
SELECT thread_id, count(*) AS comment_count, max(depth) AS max_depth, count(*) FILTER (WHERE toxic) AS toxic_count FROM t GROUP BY thread_id
"""


def drift_report(comments: DataFrame, topic: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Per day of arrival and feature, how far live comments lie from the gold comments."""
    def measured(text: str) -> list:
        return [T.comment_length(F.col(text)).alias("comment_length"), T.exclamation_count(F.col(text)).alias("exclamation_count"),
                T.uppercase_ratio_unicode(F.col(text)).alias("uppercase_ratio")]

    gold = curate.silver_build(comments).filter(F.col("comment_text").isNotNull()).select(*measured("comment_text"))
    live = ev.decode_events(topic, time_zone).select(F.to_date("arrival_ts").alias("day"), *measured("message"))
    return drift.distribution_distance(drift.long_features(gold, DRIFT_FEATURES), drift.long_features(live, DRIFT_FEATURES, "day"), "day").select(
        "day", "feature", F.col("row_count").alias("event_count"), F.col("distance").alias("drift"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each day's live comments have moved from the comments that the model learned from."""
    return drift_report(table(spark, data_dir, "raw_comments"), table(spark, data_dir, "comment_events"), session_time_zone(spark))


def freshness_report(topic: DataFrame, writes: DataFrame) -> DataFrame:
    """Per hour, writes and the share that followed their event within each wait limit.

    A write's event is the latest one of its key that had arrived by then.
    """
    usable = ev.parse_events(topic).filter(F.col("reason").isNull() | (F.col("reason") == "bad_ts"))
    arrived = usable.select(T.feature_key("id").alias("feature_key"), F.col("arrival_ts").alias("at"), F.lit(0).alias("is_write"))
    both = arrived.unionByName(writes.select("feature_key", F.col("written_at").alias("at"), F.lit(1).alias("is_write")))
    found = with_latest_before(both, ["feature_key"], "at", F.when(F.col("is_write") == 0, F.col("at")), "arrived", F.col("is_write"))
    delay = F.unix_micros("at") - F.unix_micros("arrived")
    return (found.filter("is_write = 1").groupBy(F.date_trunc("hour", "at").alias("hour")).agg(
        F.count(F.lit(1)).alias("write_count"), F.count_if(F.col("arrived").isNull()).alias("unmatched_count"),
        *[F.avg((delay <= s * 1_000_000).cast("double")).alias(f"within_{s}s") for s in WAIT_LIMITS_S]))


def feature_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How soon features became readable, per hour."""
    return freshness_report(table(spark, data_dir, "comment_events"), table(spark, data_dir, "feature_writes"))


def retry_report(requests: DataFrame, writes: DataFrame, within_s: int = RETRY_WITHIN_S) -> DataFrame:
    """Per user and message with retries: how many there were and how many were answered.

    Requests of the same instant are not retries of each other, so they are
    counted together before the earlier ones are looked up.
    """
    keys = ["user_id", "message"]
    instants = (serving.request_timeouts(requests, writes, keys).groupBy(*keys, "received_at")
                .agg(F.count(F.lit(1)).alias("n"), F.count("ready_at").alias("answered")))
    found = with_latest_before(instants, keys, "received_at", F.col("received_at"), "before")
    return (found.filter(F.unix_micros("received_at") - F.unix_micros("before") <= within_s * 1_000_000)
            .groupBy(*keys).agg(F.sum("n").alias("retry_count"), F.sum("answered").alias("answered_count")))


def request_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that users sent again within a minute."""
    return retry_report(table(spark, data_dir, "api_requests"), table(spark, data_dir, "feature_writes"))


def thread_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, depth and toxic comments of every reply thread."""
    return threads.thread_report(table(spark, data_dir, "raw_comments"))


def article_report(spark: SparkSession, table_name: str) -> DataFrame:
    """Comments and toxic share per article of the catalog table ``table_name``; rows with equal id count once."""
    once = tables.read_table(spark, table_name).groupBy("id").agg(F.max("article_id").alias("article_id"), F.max("toxicity").alias("toxicity"))
    scored = curate.valid_score("toxicity")
    return (once.groupBy("article_id").agg(
        F.count(F.lit(1)).alias("comment_count"), F.count_if(scored).alias("scored_count"),
        F.count_if(scored & (F.col("toxicity") >= 0.5)).alias("toxic_count"))
        .withColumn("toxic_share", F.try_divide("toxic_count", "scored_count")))


def article_toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity per article, from the bronze table registered in the catalog."""
    path = f"{data_dir.rstrip('/')}/raw_comments.parquet"
    name = f"bronze.raw_comments_{hashlib.md5(path.encode()).hexdigest()[:12]}"
    tables.register_table(spark, name, path)
    return article_report(spark, name)


def audit_replies(replies: DataFrame, model) -> DataFrame:
    """Per model version that replied: errors, and how ``model`` would change the answers."""
    scored = model.score(replies.select("reply_id", "message", "model_version", "toxicity_label", "toxicity_probability"), "message", key="reply_id")
    logged = F.col("toxicity_probability")
    return scored.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("reply_count"), F.count_if(F.col("toxicity_label").isNull()).alias("error_count"),
        F.count_if((F.col("toxicity_label") == 1) & (F.col("prediction") == 1)).alias("now_toxic"),
        F.count_if((F.col("toxicity_label") == 2) & (F.col("prediction") == 0)).alias("no_longer_toxic"),
        F.avg(F.when(~F.isnan(logged), F.col("probability") - logged)).alias("mean_probability_shift"))


def reply_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the current model would answer the logged requests."""
    return audit_replies(table(spark, data_dir, "api_replies"), fit_on_training_rows(spark, data_dir))


def scorecard(stages: DataFrame, registrations: DataFrame) -> DataFrame:
    """Per registered version: its latest test metrics, null where none was logged, and its stages in order."""
    def latest(key: str, column: str):
        return F.max(F.when(F.col("entry_key") == key, F.struct("entry_id", column)))[column]

    logged = registrations.groupBy("model_name", "version").agg(
        latest("best_threshold", "param_value").try_cast("double").alias("label_threshold"),
        *[latest(m, "metric_value").alias(m) for m in SCORECARD_METRICS])
    stage = F.concat(F.upper(F.substring("stage", 1, 1)), F.lower(F.substring("stage", 2, 1_000_000)))
    history = stages.groupBy("model_name", "version").agg(
        F.array_sort(F.collect_list(F.struct("change_id", stage.alias("stage"))))["stage"].alias("stage_history"))
    return history.join(logged, ["model_name", "version"], "left").select(
        "model_name", "version", "label_threshold", *SCORECARD_METRICS,
        F.element_at("stage_history", -1).alias("current_stage"), "stage_history")


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model version's test metrics beside its stage history."""
    return scorecard(table(spark, data_dir, "model_stages"), table(spark, data_dir, "registration_log"))
