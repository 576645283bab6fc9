"""Continuous joins of orders with their customers' addresses.

A stream-static join sees one snapshot per batch and a stream-stream join
matches every version, so neither gives the changelog semantics. Here each
customer's current address is kept in Spark's keyed state
(:mod:`tidelog.streaming.keyed`), and orders meet it one by one.

The result equals the batch join when records arrive in batches of ascending
effective time. An order that lands late is not lost: it takes the address that
is current by then. What is written is never revised; :func:`start_readdress`
sends corrections instead, and :func:`start_waiting` the orders that found no
address at first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.functions.text import send_to
from tidelog.operators.join import Joiner
from tidelog.operators.records import Predicate
from tidelog.sources.sinks import topic_stream_writer
from tidelog.streaming.keyed import ChangedAddress, CurrentAddress, NextAddress, PerCustomer, per_customer
from tidelog.streaming.topics import AVAILABLE_NOW, keep_state_on_disk, open_source

Source = str | DataFrame


def _joined(spark, orders: Source, addresses: Source, processor: PerCustomer, joiner: Joiner, max_files, **options) -> DataFrame:
    keep_state_on_disk(spark)
    streams = (open_source(spark, source, max_files) for source in (orders, addresses))
    found = per_customer(*streams, processor, **options)
    return found.withColumn("value", joiner(F.col("value"), F.col("address"))).drop("address")


def _start(rows: DataFrame, out: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return topic_stream_writer(rows, out, checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start()


def join_stream(
    spark: SparkSession,
    orders_source: Source,
    addresses_source: Source,
    topic: str = "order_join",
    max_files_per_trigger: int | None = None,
    joiner: Joiner = send_to,
    predicate: Predicate | None = None,
    headers: bool = False,
) -> DataFrame:
    """The joined orders as a stream, with their own headers if asked for."""
    rows = _joined(
        spark, orders_source, addresses_source, CurrentAddress(), joiner, max_files_per_trigger, predicate=predicate, headers=headers
    )
    columns = ["key", "value", F.lit(topic).alias("topic"), "partition", "offset", "timestamp"]
    return rows.select(*columns, *(["headers"] if headers else []))


def start_join(
    spark: SparkSession,
    orders_source: Source,
    addresses_source: Source,
    out: str,
    checkpoint: str,
    topic: str = "order_join",
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    joiner: Joiner = send_to,
    predicate: Predicate | None = None,
) -> StreamingQuery:
    """Run the join continuously from two topic sources into the topic folder ``out``.

    Each source is a folder of landed records or a streaming DataFrame (for
    instance a broker stream from :func:`tidelog.sources.kafka.read_kafka`).
    ``joiner`` builds the joined value from the order's and the address's, and
    only orders for which ``predicate(key, value)`` is true are joined.
    """
    rows = join_stream(spark, orders_source, addresses_source, topic, max_files_per_trigger, joiner, predicate)
    return _start(rows, out, checkpoint, trigger)


def start_waiting(
    spark: SparkSession,
    orders_source: Source,
    addresses_source: Source,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    joiner: Joiner = send_to,
) -> StreamingQuery:
    """Write each order that found no address once its customer has one.

    ``released_at`` is the effective time of that address. Orders wait as long
    as it takes. No order is also written by :func:`start_join`.
    """
    rows = _joined(
        spark, orders_source, addresses_source, NextAddress(), joiner, max_files_per_trigger, more=", released_at long"
    )
    released = F.timestamp_micros("released_at").alias("released_at")
    return _start(rows.select("key", "value", "partition", "offset", "timestamp", released), out, checkpoint, trigger)


def start_readdress(
    spark: SparkSession,
    orders_source: Source,
    addresses_source: Source,
    out: str,
    checkpoint: str,
    period: dt.timedelta = dt.timedelta(hours=24),
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    joiner: Joiner = send_to,
) -> StreamingQuery:
    """Write a corrected line for each joined order whose customer's address changes within ``period``.

    An address gives a line if it differs from the one last sent for the order;
    ``revised_at`` is its effective time.
    """
    rows = _joined(
        spark, orders_source, addresses_source, ChangedAddress(period // dt.timedelta(microseconds=1)), joiner,
        max_files_per_trigger, more=", address_offset long, revised_at long",
    )
    revised = F.timestamp_micros("revised_at").alias("revised_at")
    columns = ["key", "value", "partition", "offset", "timestamp", "address_offset", revised]
    return _start(rows.select(*columns), out, checkpoint, trigger)
