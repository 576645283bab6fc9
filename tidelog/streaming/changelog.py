"""Continuously maintained latest-value table of a changelog topic.

The per-key state is a streaming aggregation, ``max_by`` of the record by
offset, kept in the checkpoint. Each micro-batch emits the keys whose winner
changed (update mode); ``foreachBatch`` writes those changes, deletes
included, as one folder per batch id. A replayed batch overwrites its own
folder, so a restart never applies a change twice.

The stored table is a snapshot plus the change folders written after it;
reading it takes each key's highest-offset row and drops deletes. Because the
fold is by offset, any split of the input into batches gives the table of
one pass. :func:`compact_changelog_table` writes a new snapshot (deletes
kept, so a later change can never bring a deleted key back), which bounds
what a reader scans by the table size plus the changes since.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidelog.operators.changelog import latest_table
from tidelog.plans.state import committed_versions
from tidelog.sources.envelope import TABLE_SCHEMA
from tidelog.sources.topics import decode_records
from tidelog.streaming.topics import AVAILABLE_NOW, keep_state_on_disk, open_source

TABLE_COLUMNS = ["key", "value", "partition", "offset", "timestamp"]


def changelog_winners(records: DataFrame) -> DataFrame:
    """Streaming per-key winner (deletes kept): the aggregation whose state is the table."""
    text = decode_records(records)
    return (
        text.where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(
            F.max_by(
                F.struct("value", "partition", "offset", "timestamp"),
                F.struct("offset", "partition"),
            ).alias("w")
        )
        .select("key", "w.value", "w.partition", "w.offset", "w.timestamp")
    )


def _changes_dir(table_path: str) -> str:
    return os.path.join(table_path, "changes")


def _snapshots_dir(table_path: str) -> str:
    return os.path.join(table_path, "snapshots")


def start_changelog_table(
    spark: SparkSession,
    source: str | DataFrame,
    table_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    compact_every: int = 100,
) -> StreamingQuery:
    """Keep the latest-value table of ``source`` at ``table_path`` up to date.

    Every ``compact_every`` batches (0: never) the table is compacted into a
    new snapshot, so readers never scan more than that many change folders.
    """
    changes_dir = _changes_dir(table_path)

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(changes_dir, f"batch_id={batch_id}"))
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_changelog_table(batch.sparkSession, table_path)

    keep_state_on_disk(spark)
    winners = changelog_winners(open_source(spark, source, max_files_per_trigger))
    return (
        winners.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_changes)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def _stored_rows(spark: SparkSession, table_path: str, upto: int | None = None) -> DataFrame:
    """Latest snapshot plus later changes (up to batch ``upto``), not yet folded."""
    with_batch = T.StructType(TABLE_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
    changes = spark.read.schema(with_batch).parquet(_changes_dir(table_path))
    if upto is not None:
        changes = changes.where(F.col("batch_id") <= upto)
    snapshots = committed_versions(spark, _snapshots_dir(table_path), prefix="upto=")
    if upto is not None:
        snapshots = [v for v in snapshots if v <= upto]
    if not snapshots:
        return changes.select(*TABLE_COLUMNS)
    last = snapshots[-1]
    base = spark.read.schema(TABLE_SCHEMA).parquet(os.path.join(_snapshots_dir(table_path), f"upto={last}"))
    return base.select(*TABLE_COLUMNS).unionByName(changes.where(F.col("batch_id") > last).select(*TABLE_COLUMNS))


def read_changelog_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current table: per key the highest-offset row, deletes left out."""
    return latest_table(_stored_rows(spark, table_path))


def compact_changelog_table(spark: SparkSession, table_path: str) -> int | None:
    """Write a snapshot covering every completed change batch; return its batch id.

    Nothing is removed: older snapshots and change folders stay for a
    retention policy to clear.
    """
    batches = committed_versions(spark, _changes_dir(table_path), prefix="batch_id=")
    if not batches:
        return None
    upto = batches[-1]
    done = committed_versions(spark, _snapshots_dir(table_path), prefix="upto=")
    if done and done[-1] >= upto:
        return done[-1]
    folded = latest_table(_stored_rows(spark, table_path, upto), keep_deletes=True)
    folded.write.mode("overwrite").parquet(os.path.join(_snapshots_dir(table_path), f"upto={upto}"))
    return upto
