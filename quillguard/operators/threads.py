"""Reply threads of any depth, by pointer doubling over parent links.

Every comment holds a pointer to an ancestor. In a round it takes over the
pointer of the comment that it points to, so pointers reach twice as far each
time and a chain of 100,000 replies needs 17 rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillguard.session import cut_lineage


def climb(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The root of every comment and the steps to it; and the comments that never reach one.

    ``links`` has ``id`` and ``parent``, which is null for a root and otherwise an
    id of the table.
    """
    now = cut_lineage(links.select("id", F.coalesce("parent", "id").alias("up"), F.col("parent").isNotNull().cast("int").alias("steps"),
                                   F.col("parent").isNull().alias("arrived")))
    climbing, before = now.filter(~F.col("arrived")).count(), None
    # Depths have no gaps: a round in which none arrives is one after which none will.
    while climbing and climbing != before:
        above = now.select(F.col("id").alias("up"), F.col("up").alias("_up"), F.col("steps").alias("_steps"), F.col("arrived").alias("_arrived"))
        moved = (now.filter(~F.col("arrived")).select("id", "up", "steps").join(above, "up")
                 .select("id", F.col("_up").alias("up"), (F.col("steps") + F.col("_steps")).alias("steps"), F.col("_arrived").alias("arrived")))
        now = cut_lineage(now.filter("arrived").unionByName(moved))
        before, climbing = climbing, now.filter(~F.col("arrived")).count()
    return now.filter("arrived").select("id", F.col("up").alias("root"), "steps"), now.filter(~F.col("arrived")).select("id")


def loop_roots(links: DataFrame, size: int) -> DataFrame:
    """The smallest id of each loop, among ``size`` comments whose ways up all end in loops.

    After as many steps as there are comments every pointer lies on a loop, and
    the smallest id met from there on is that loop's.
    """
    now, reach = cut_lineage(links.select("id", F.col("parent").alias("up"), F.col("id").alias("least"))), 1
    while reach < size:
        above = now.select(F.col("id").alias("up"), F.col("up").alias("_up"), F.col("least").alias("_least"))
        now = cut_lineage(now.join(above, "up").select("id", F.col("_up").alias("up"), F.least("least", "_least").alias("least")))
        reach *= 2
    on_loop = now.select(F.col("up").alias("id")).distinct()
    return now.join(on_loop, "id").select(F.col("least").alias("id")).distinct()


def thread_roots(comments: DataFrame) -> DataFrame:
    """``id``, ``root`` and ``steps`` of every comment; ids must be distinct.

    A comment without a parent in the table is a root. Of comments that reply to
    each other in a loop, the one with the smallest id is.
    """
    parents = comments.select(F.col("id").alias("parent_id"), F.lit(True).alias("_known"))
    links = cut_lineage(comments.select("id", "parent_id").join(parents, "parent_id", "left")
                        .select("id", F.when(F.col("_known"), F.col("parent_id")).alias("parent")))
    found, looping = climb(links)
    size = looping.count()
    if not size:
        return found
    rest = cut_lineage(links.join(looping, "id"))
    roots = loop_roots(rest, size).withColumn("_root", F.lit(True))
    opened, _ = climb(rest.join(roots, "id", "left").select("id", F.when(F.col("_root").isNull(), F.col("parent")).alias("parent")))
    return found.unionByName(opened)


def thread_report(comments: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per thread: comments, greatest depth and toxic comments.

    Rows with equal id are copies and count once. A null or NaN score is not toxic.
    """
    toxic = F.coalesce((F.col("toxicity") >= threshold) & ~F.isnan("toxicity"), F.lit(False))
    once = cut_lineage(comments.groupBy("id").agg(F.max("parent_id").alias("parent_id"), F.max(toxic.cast("int")).alias("toxic")))
    return (thread_roots(once).join(once.select("id", "toxic"), "id").groupBy(F.col("root").alias("thread_id"))
            .agg(F.count(F.lit(1)).alias("comment_count"), F.max("steps").cast("int").alias("max_depth"),
                 F.sum("toxic").cast("bigint").alias("toxic_count")))
