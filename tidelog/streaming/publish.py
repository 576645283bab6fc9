"""The results of the topic jobs as messages on a broker.

Copy, filter and enriched orders are three queries, each with progress of its
own, so that one can fail or lag without the others. Messages of a micro-batch
are sent before its progress is saved: after a failure some may be sent twice,
but none is lost.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidelog.operators.records import value_longer_than
from tidelog.sources.envelope import RAW_SCHEMA
from tidelog.sources.sinks import as_topic, encode_records
from tidelog.sources.topics import decode_records, dedup_records
from tidelog.streaming.join import join_stream
from tidelog.streaming.topics import AVAILABLE_NOW, open_source, start_once

MESSAGE_SCHEMA = T.StructType([RAW_SCHEMA[c] for c in ("topic", "key", "value", "headers")])

# Takes the messages of one topic's micro-batch, the topic and the batch's number.
Send = Callable[[DataFrame, str, int], None]


def to_broker(bootstrap_servers: str) -> Send:
    """Send messages to a broker, which gives them a partition, an offset and a time."""

    def send(messages: DataFrame, topic: str, batch_id: int) -> None:
        messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save()

    return send


def to_outbox(path: str) -> Send:
    """Keep messages in a folder, for a broker that only another process reaches. A batch sent again replaces itself."""

    def send(messages: DataFrame, topic: str, batch_id: int) -> None:
        messages.write.mode("overwrite").parquet(os.path.join(path, topic, f"run={batch_id}"))

    return send


def read_outbox(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MESSAGE_SCHEMA).option("recursiveFileLookup", "true").parquet(path)


def as_messages(records: DataFrame) -> DataFrame:
    """What a broker takes of decoded records: topic, key and value as bytes, and headers."""
    return encode_records(records).select(*MESSAGE_SCHEMA.fieldNames())


def start_publishing(
    spark: SparkSession,
    log: str | DataFrame,
    orders: str | DataFrame,
    addresses: str | DataFrame,
    checkpoint: str,
    send: Send,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> dict[str, StreamingQuery]:
    """Publish the copied, the filtered and the joined records; returns the query of each topic."""
    passes = value_longer_than(5)
    trigger = trigger or AVAILABLE_NOW

    def publish(topic: str, keep: Callable[[DataFrame], DataFrame]) -> StreamingQuery:
        def write(new: DataFrame, batch_id: int) -> None:
            text = keep(decode_records(dedup_records(new), headers=True))
            send(as_messages(as_topic(text, topic)), topic, batch_id)

        return start_once(open_source(spark, log, max_files_per_trigger), write, os.path.join(checkpoint, topic), trigger)

    joined = join_stream(spark, orders, addresses, "order_join", max_files_per_trigger, headers=True)
    joined = joined.writeStream.option("checkpointLocation", os.path.join(checkpoint, "order_join")).foreachBatch(
        lambda batch, batch_id: send(as_messages(batch), "order_join", batch_id)
    )
    return {
        "stream_log_copy": publish("stream_log_copy", lambda text: text),
        "stream_log_filter": publish("stream_log_filter", lambda text: text.where(passes(text["key"], text["value"]))),
        "order_join": joined.trigger(**trigger).start(),
    }
