"""A consumer group that reads topics continuously and commits its positions."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.operators.offsets import TP, group_positions, merge_positions, next_offsets, read_past_positions
from tidelog.plans.progress import PositionStore
from tidelog.sources.envelope import COMMIT_SCHEMA, JOINED_SCHEMA, TEXT_COLUMNS
from tidelog.sources.sinks import read_topic_folder, write_topic_once
from tidelog.sources.topics import decode_records, read_commits, read_records
from tidelog.streaming.topics import open_source, run_folder, start_once


def _commit(spark: SparkSession, positions: DataFrame, before: DataFrame, group_id: str, path: str) -> None:
    """Write a commit for each partition whose position is not the one ``before``."""
    old = before.select(*TP, F.col("next_offset").alias("_old"))
    moved = positions.join(old, TP, "left").where(~F.col("next_offset").eqNullSafe(F.col("_old")))
    commits = moved.select(
        F.lit(group_id).alias("group_id"), *TP, "next_offset",
        F.lit(None).cast("string").alias("metadata"), F.current_timestamp().alias("commit_timestamp"),
    )
    commits.select(*COMMIT_SCHEMA.fieldNames()).repartition(1).write.mode("overwrite").parquet(path)


def start_subscription(
    spark: SparkSession,
    sources: list[str],
    history: DataFrame,
    group_id: str,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Write the records of ``sources`` past the group's positions to ``out``, and commit new positions.

    At the first start the group begins at its last commits in ``history``; a
    partition without one begins at its end, which is committed too. Each
    micro-batch writes its records, then its commits (see :func:`read_new_commits`),
    so no commit passes a record still to be written. A restart goes on from
    the checkpoint and needs no history.
    """
    store = PositionStore(spark, os.path.join(checkpoint, "positions"))
    commits = os.path.join(checkpoint, "group_commits")
    if store.latest() is None:
        landed = reduce(DataFrame.unionByName, [read_records(spark, s).select(*TP, "offset") for s in sources])
        ends = next_offsets(landed).withColumnRenamed("next_offset", "_end")
        committed = group_positions(history, group_id)
        # Topics of the group that are not read here are left alone.
        start = ends.join(committed, TP, "left").select(*TP, F.coalesce("next_offset", "_end").alias("next_offset"))
        start = start.cache()
        _commit(spark, start, committed, group_id, os.path.join(commits, "seq=0"))
        store.save(0, start)
        start.unpersist()
    start = store.read(0)

    def write(new: DataFrame, batch_id: int) -> None:
        folder = run_folder(out, batch_id)
        write_topic_once(decode_records(new), folder, mode="overwrite")
        before = store.read_before(batch_id + 1)
        now = merge_positions(before, read_topic_folder(spark, folder, JOINED_SCHEMA)).cache()
        _commit(spark, now, before, group_id, os.path.join(commits, f"seq={batch_id + 1}"))
        store.save(batch_id + 1, now)
        now.unpersist()

    # Each use of a micro-batch reads its files anew, so columns and records not needed are left out before it.
    streams = [open_source(spark, s, max_files_per_trigger).select(*TEXT_COLUMNS) for s in sources]
    records = read_past_positions(reduce(DataFrame.unionByName, streams), start)
    return start_once(records, write, checkpoint, trigger)


def read_new_commits(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The commits that the subscription with this checkpoint has made."""
    return read_commits(spark, os.path.join(checkpoint, "group_commits")).select(*COMMIT_SCHEMA.fieldNames())
