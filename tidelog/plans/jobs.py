"""Jobs: operators wired to sources, sinks and saved progress.

Jobs that must not repeat work run as a streaming query with an ``availableNow``
trigger, which reads only files that have landed since the last run. Consumer
groups keep saved positions (:mod:`tidelog.plans.progress`) and write their
output before saving the positions they reached.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.functions.text import send_to
from tidelog.operators.changelog import last_records
from tidelog.operators.join import Joiner, unmatched_orders
from tidelog.operators.offsets import group_positions, merge_positions, read_past_positions
from tidelog.operators.ranges import covered, merge_ranges, new_records, not_covered, offset_ranges, with_gaps
from tidelog.operators.records import audit_records, split_quarantine
from tidelog.operators.timeline import effective_time
from tidelog.plans.joinstate import (
    ADDRESS,
    ADDRESS_COLUMNS,
    ORDER,
    SOURCE,
    JoinState,
    advance,
    any_below,
    both_sides,
    decoded,
    join_new_orders,
    timed_after,
)
from tidelog.plans.progress import PositionStore, RangeStore, read_versioned_output
from tidelog.plans.state import exists
from tidelog.sources.envelope import (
    AUDIT_SCHEMA,
    JOINED_SCHEMA,
    QUARANTINE_SCHEMA,
    RANGES_SCHEMA,
    RAW_SCHEMA,
    TEXT_SCHEMA,
    UNMATCHED_SCHEMA,
)
from tidelog.sources.sinks import arrange_for_write, write_topic
from tidelog.sources.topics import dedup_records, read_records, read_records_stream
from tidelog.streaming import changelog as changelog_stream
from tidelog.streaming import topics as topic_stream


def _paths(run_dir: str) -> tuple[str, str]:
    return os.path.join(run_dir, "out"), os.path.join(run_dir, "checkpoint")


def _written(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    """What a job wrote to ``out`` so far; nothing if its source has been empty."""
    if not exists(spark, out):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(out).select(*schema.fieldNames())


def run_copy(spark: SparkSession, source: str, run_dir: str, topic: str = "stream_log_copy") -> DataFrame:
    """Copy ``source`` into ``<run_dir>/out`` up to what is there now; return the topic.

    Rerunning on the same ``run_dir`` reads only the files that have landed
    since, and adds the records that were not there before, wherever in their
    partition they belong.
    """
    out, ck = _paths(run_dir)
    topic_stream.start_copy(spark, source, out, ck, topic=topic).awaitTermination()
    return _written(spark, out, TEXT_SCHEMA)


def run_filter(
    spark: SparkSession, source: str, run_dir: str, topic: str = "stream_log_filter", min_exclusive: int = 5
) -> DataFrame:
    """As :func:`run_copy`, for records whose value is longer than ``min_exclusive`` UTF-16 units."""
    out, ck = _paths(run_dir)
    topic_stream.start_filter(spark, source, out, ck, topic=topic, min_exclusive=min_exclusive).awaitTermination()
    return _written(spark, out, TEXT_SCHEMA)


def run_landed_ranges(spark: SparkSession, sources: list[str], run_dir: str) -> tuple[DataFrame, DataFrame]:
    """Bring the stored ranges of landed offsets up to date.

    Returns the records that the ranges did not cover yet, and the ranges with
    the gap before each.
    """
    store = RangeStore(spark, os.path.join(run_dir, "ranges"))
    run = store.next_version()
    known = store.read_before(run)
    records = reduce(DataFrame.unionByName, [read_records(spark, s) for s in sources])
    landed = offset_ranges(records)
    store.save(run, merge_ranges(known, landed))
    return dedup_records(not_covered(records, known)), with_gaps(store.read(run))


def run_compaction(spark: SparkSession, source: str, run_dir: str) -> DataFrame:
    """Write ``source`` with only the last record of each key to ``<run_dir>/out``; return it."""
    out = os.path.join(run_dir, "out")
    write_topic(last_records(read_records(spark, source)), out, mode="overwrite")
    return read_records(spark, out)


def run_audit_stream(spark: SparkSession, source: str, run_dir: str) -> DataFrame:
    out, ck = _paths(run_dir)
    topic_stream.start_audit(spark, source, out, ck).awaitTermination()
    return _written(spark, out, AUDIT_SCHEMA)


def run_changelog_table(spark: SparkSession, source: str, run_dir: str) -> DataFrame:
    """Bring the stored latest-value table of ``source`` up to date; return it.

    The streaming fold applies what arrived since the last run (progress and
    per-key state in the checkpoint); a snapshot is then written so readers
    scan the table plus later changes only.
    """
    table, ck = _paths(run_dir)
    changelog_stream.start_changelog_table(spark, source, table, ck).awaitTermination()
    changelog_stream.compact_changelog_table(spark, table)
    return changelog_stream.read_changelog_table(spark, table)


def run_order_join(
    spark: SparkSession,
    orders_source: str,
    addresses_source: str,
    run_dir: str,
    *,
    joiner: Joiner = send_to,
    topic: str = "order_join",
    start_positions: DataFrame | None = None,
) -> DataFrame:
    """Enrich the orders that have landed since the last run; append them to the output topic.

    The first run leaves out orders before ``start_positions`` (none when
    ``None``) and sees the whole address history. Later runs read only the files
    that have landed since, of both topics, and take earlier addresses from the
    saved state (:mod:`tidelog.plans.joinstate`). Records that land below their
    partition's progress may bear on what lies far back, so that run reads the
    history again; its orders meet the addresses in force at their place. Lines
    already written are not revised. Returns the whole output topic so far.
    """
    out, ck = _paths(run_dir)
    state = JoinState(spark, os.path.join(run_dir, "state"))
    ranges = RangeStore(spark, os.path.join(run_dir, "ranges"))
    skipped = spark.createDataFrame([], RANGES_SCHEMA)
    if start_positions is not None:
        skipped = start_positions.select(
            "topic", "partition", F.lit(0).cast("long").alias("first_offset"), (F.col("next_offset") - 1).alias("last_offset")
        ).where("last_offset >= 0")

    def join_batch(batch: DataFrame, run: int) -> None:
        known = ranges.read_before(run) if run else skipped
        landed = offset_ranges(batch).cache()
        progress = state.progress(run - 1)
        new = new_records(batch, landed, known)
        whole = run == 0 or any_below(offset_ranges(new), progress)
        everything = merge_ranges(known, landed)
        if whole:
            if run:
                # Files that landed while this run was going on belong to the next.
                batch = covered(both_sides(read_records(spark, orders_source), read_records(spark, addresses_source)), everything)
            timed = decoded(effective_time(batch, partition_cols=tuple(SOURCE), drop_copies=True))
            orders = not_covered(timed.where(F.col("side") == ORDER), known)
            changes = addresses = timed.where(F.col("side") == ADDRESS)
        else:
            timed = timed_after(new, progress)
            orders, changes = (timed.where(F.col("side") == side) for side in (ORDER, ADDRESS))
            addresses = state.addresses(run - 1).unionByName(changes.select(ADDRESS_COLUMNS))
        write_topic(join_new_orders(orders, addresses, joiner, topic), os.path.join(out, f"run={run}"), mode="overwrite")
        state.save(run, advance(progress, batch), changes, whole=whole)
        ranges.save(run, everything)
        landed.unpersist()

    records = both_sides(read_records_stream(spark, orders_source), read_records_stream(spark, addresses_source))
    query = records.writeStream.option("checkpointLocation", ck).foreachBatch(join_batch)
    query.trigger(**topic_stream.AVAILABLE_NOW).start().awaitTermination()
    return _written(spark, out, JOINED_SCHEMA)


def run_consumer(
    spark: SparkSession,
    source: str,
    commit_history: DataFrame,
    group_id: str,
    run_dir: str,
) -> tuple[DataFrame, DataFrame]:
    """One run of consumer group ``group_id`` over the topic table ``source``.

    Starts from the group's saved positions (at first: its latest commits in
    ``commit_history``; a partition without one is read from its first
    record), writes one audit line per record read, then saves the new
    positions. Returns (all audit lines written so far, saved positions).
    """
    out = os.path.join(run_dir, "out")
    store = PositionStore(spark, os.path.join(run_dir, "positions"))
    old = store.read()
    if old is None:
        old = group_positions(commit_history, group_id)
    # One row per topic partition of the group, used by several actions of this run.
    old = old.cache()
    seq = store.next_version()
    records = read_records(spark, source)
    read = read_past_positions(records, old)
    audit_records(read).write.mode("overwrite").parquet(os.path.join(out, f"run={seq}"))
    store.save(seq, merge_positions(old, read.select("topic", "partition", "offset")))
    old.unpersist()
    lines = read_versioned_output(spark, out, store, AUDIT_SCHEMA).select(*AUDIT_SCHEMA.fieldNames())
    return lines, store.read()


def run_quarantine(spark: SparkSession, sources: list[str], run_dir: str) -> tuple[DataFrame, DataFrame]:
    """Validate records; write them to ``<run_dir>/quarantine`` and ``<run_dir>/passed``.

    Returns both tables. The passed records are unchanged, one folder per
    topic and partition, for the next step.
    """
    records = None
    for s in sources:
        df = read_records(spark, s)
        records = df if records is None else records.unionByName(df)
    bad, good = split_quarantine(records)
    path = os.path.join(run_dir, "quarantine")
    arrange_for_write(bad, by=("topic",)).write.mode("overwrite").partitionBy("topic").parquet(path)
    table = spark.read.schema(QUARANTINE_SCHEMA).parquet(path).select(*QUARANTINE_SCHEMA.fieldNames())
    passed = os.path.join(run_dir, "passed")
    arrange_for_write(good, by=("topic",)).write.mode("overwrite").partitionBy("topic", "partition").parquet(passed)
    return table, spark.read.schema(RAW_SCHEMA).parquet(passed).select(*RAW_SCHEMA.fieldNames())


def run_unmatched_orders(spark: SparkSession, orders: DataFrame, addresses: DataFrame, run_dir: str) -> DataFrame:
    """Write the orders the join drops, with the reason, to ``<run_dir>/unmatched_orders``."""
    path = os.path.join(run_dir, "unmatched_orders")
    unmatched_orders(orders, addresses).write.mode("overwrite").parquet(path)
    return spark.read.schema(UNMATCHED_SCHEMA).parquet(path)
