"""Continuous copy, filter and audit of a topic.

Each query reads a topic as a stream from its earliest record and hands every
record on once. Which records it has read is kept as ranges of offsets per
partition: copies are recognised however late they land, records that land late
are new, and what is kept grows with gaps, not with records. Each micro-batch
writes a folder of its own, then its ranges under the same number. A batch that
is run again starts from the ranges before it and overwrites its folder.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidelog.operators.ranges import merge_ranges, new_records, offset_ranges
from tidelog.operators.records import Predicate, audit_records, value_longer_than
from tidelog.plans.progress import RangeStore
from tidelog.sources.kafka import write_kafka
from tidelog.sources.sinks import as_topic, write_topic_once
from tidelog.sources.topics import decode_records, dedup_records, read_records_stream

# Trigger used when none is given: process what is there, then stop.
AVAILABLE_NOW = {"availableNow": True}


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Takes the new records of a micro-batch and its number. Copies of a record may
# still be among them.
Write = Callable[[DataFrame, int], None]


def keep_state_on_disk(spark: SparkSession) -> None:
    """Queries started from now on keep their state in RocksDB, not on the executors' heap."""
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", "") != ROCKSDB:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def open_source(spark: SparkSession, source, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming source: a folder (or file) of landed records, or a streaming DataFrame.

    A DataFrame is used as it is, so a broker stream from
    :func:`tidelog.sources.kafka.read_kafka` plugs in directly.
    """
    if isinstance(source, DataFrame):
        return source
    return read_records_stream(spark, source, max_files_per_trigger)


def start_once(records: DataFrame, write: Write, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Hand the records of a stream to ``write``, those of earlier micro-batches left out."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        store = RangeStore(batch.sparkSession, os.path.join(checkpoint, "ranges"))
        known = store.read_before(batch_id)
        landed = offset_ranges(batch).cache()
        write(new_records(batch, landed, known) if batch_id else batch, batch_id)
        store.save(batch_id, merge_ranges(known, landed))
        landed.unpersist()

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(on_batch)
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


def run_folder(out: str, batch_id: int) -> str:
    return os.path.join(out, f"run={batch_id}")


def _to_topic(change: Callable[[DataFrame], DataFrame], out: str, broker: str | None) -> Write:
    def write(new: DataFrame, batch_id: int) -> None:
        if broker:
            write_kafka(change(dedup_records(new)), broker, out)
        else:
            write_topic_once(change(new), run_folder(out, batch_id), mode="overwrite")

    return write


def start_copy(
    spark: SparkSession,
    source: str | DataFrame,
    out: str,
    checkpoint: str,
    topic: str = "stream_log_copy",
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    broker: str | None = None,
) -> StreamingQuery:
    """Copy ``source`` (a folder of landed records or a streaming DataFrame) to the topic folder ``out``.

    With ``broker`` (its bootstrap servers) ``out`` names a topic there. After
    a failure its last records may arrive there twice.
    """
    copy = lambda new: as_topic(decode_records(new, headers=True), topic)
    return start_once(open_source(spark, source, max_files_per_trigger), _to_topic(copy, out, broker), checkpoint, trigger)


def start_filter(
    spark: SparkSession,
    source: str | DataFrame,
    out: str,
    checkpoint: str,
    topic: str = "stream_log_filter",
    min_exclusive: int = 5,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    predicate: Predicate | None = None,
    broker: str | None = None,
) -> StreamingQuery:
    """Write the records of ``source`` for which ``predicate(key, value)`` is true.

    Without a predicate these are the values longer than ``min_exclusive``
    UTF-16 units. ``broker`` is as for :func:`start_copy`.
    """
    passes = predicate or value_longer_than(min_exclusive)

    def keep(new: DataFrame) -> DataFrame:
        text = decode_records(new, headers=True)
        return as_topic(text.where(passes(text["key"], text["value"])), topic)

    return start_once(open_source(spark, source, max_files_per_trigger), _to_topic(keep, out, broker), checkpoint, trigger)


def start_audit(
    spark: SparkSession,
    source: str | DataFrame,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append one audit line per record of ``source`` to the table at ``out``."""
    write = lambda new, batch_id: audit_records(new).write.mode("overwrite").parquet(run_folder(out, batch_id))
    return start_once(open_source(spark, source, max_files_per_trigger), write, checkpoint, trigger)
