"""Stream-table join: enrich each order with the address in force for it.

Semantics (per key, exact byte-for-byte key match after UTF-8 decoding):

* a record's effective time is its partition's running maximum timestamp;
* records of both topics go in order of effective time, then address before
  order, then offset;
* an order with a key and a value matches when the last address record of its
  key before it has a value; a null address value is a delete;
* later address changes never revise an earlier result; unmatched orders are
  dropped; each record gives at most one row, whatever copies were landed.

The plan is: effective time for both inputs in one pass (blocked running
max over the union, which also drops copies), then the two-level as-of
lookup, then the joiner. The only full shuffles are the effective-time window
and the as-of window.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.functions.text import decode_utf8, send_to
from tidelog.operators.asof import DEFAULT_BUCKET_SECONDS, asof_lookup, rows_per_bucket
from tidelog.operators.changelog import latest_table
from tidelog.operators.timeline import DEFAULT_BLOCK_BITS, effective_time

Joiner = Callable[[Column, Column], Column]

ORDER_FIELDS = ["key", "value", "partition", "offset", "timestamp", "effective_ts"]


def timed_records(
    records: DataFrame,
    block_bits: int = DEFAULT_BLOCK_BITS,
    since: DataFrame | None = None,
) -> DataFrame:
    """Decoded records with effective time, one row per record.

    ``since`` keeps only records at or past those positions (the running
    maximum still covers everything before them). Output columns:
    key, value, partition, offset, timestamp, effective_ts.
    """
    timed = effective_time(
        records.select("key", "value", "topic", "partition", "offset", "timestamp"),
        block_bits=block_bits,
        since=since,
        drop_copies=True,
    )
    return timed.select(
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
        "partition",
        "offset",
        "timestamp",
        "effective_ts",
    )


def timed_sides(
    orders: DataFrame,
    addresses: DataFrame,
    block_bits: int = DEFAULT_BLOCK_BITS,
    since: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Effective time for both inputs in one pass: (timed orders, timed addresses).

    The two tables are unioned with a side tag and timed per (side,
    topic, partition), so one set of effective-time stages serves both.
    """
    cols = ["key", "value", "topic", "partition", "offset", "timestamp"]
    both = addresses.select(*cols, F.lit(0).alias("_side")).unionByName(
        orders.select(*cols, F.lit(1).alias("_side"))
    )
    if since is not None:
        since = since.select(F.lit(1).alias("_side"), "topic", "partition", "next_offset")
    timed = effective_time(
        both, partition_cols=("_side", "topic", "partition"), block_bits=block_bits, since=since, drop_copies=True
    ).select(
        "_side",
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
        "partition",
        "offset",
        "timestamp",
        "effective_ts",
    )
    pick = lambda side: timed.where(F.col("_side") == side).drop("_side")
    return pick(1), pick(0)


def match_orders(
    orders: DataFrame,
    addresses: DataFrame,
    *,
    block_bits: int = DEFAULT_BLOCK_BITS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    since: DataFrame | None = None,
    keep_unkeyed: bool = True,
) -> DataFrame:
    """Every distinct order with the address record it meets.

    Output: key, value, partition, offset, timestamp, effective_ts and
    ``address``, a struct (value, offset, time) of the last address record of
    the order's key before it, null if there is none (``address.value`` is null
    when that record was a delete). ``since`` limits the orders to those at or
    past the given order positions; addresses are never cut.
    """
    timed_orders, timed_addresses = timed_sides(orders, addresses, block_bits, since)
    return asof_lookup(
        timed_orders,
        timed_addresses,
        probe_time="effective_ts",
        change_time="effective_ts",
        out_col="address",
        bucket_seconds=bucket_seconds,
        bucket_rows=rows_per_bucket(orders.count() + addresses.count()),
        keep_unkeyed=keep_unkeyed,
    )


def stream_table_join(
    orders: DataFrame,
    addresses: DataFrame,
    *,
    joiner: Joiner = send_to,
    topic: str | None = "order_join",
    block_bits: int = DEFAULT_BLOCK_BITS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    since: DataFrame | None = None,
) -> DataFrame:
    """Join each order with its key's address in force; apply ``joiner``.

    ``joiner(order_value, address_value)`` builds a Column and is only ever
    evaluated on two non-null texts. Output: key, value, [topic,] partition,
    offset, timestamp.
    """
    m = match_orders(
        orders,
        addresses,
        block_bits=block_bits,
        bucket_seconds=bucket_seconds,
        since=since,
        keep_unkeyed=False,
    )
    hit = m.where(F.col("value").isNotNull() & F.col("address.value").isNotNull())
    cols = [F.col("key"), joiner(F.col("value"), F.col("address.value")).alias("value")]
    if topic is not None:
        cols.append(F.lit(topic).alias("topic"))
    cols += [F.col("partition"), F.col("offset"), F.col("timestamp")]
    return hit.select(*cols)


def unmatched_orders(
    orders: DataFrame,
    addresses: DataFrame,
    *,
    block_bits: int = DEFAULT_BLOCK_BITS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """The orders the join drops, each with the reason it found no address.

    Reasons, in order of precedence: ``null_key``, ``null_value``,
    ``no_address`` (no address record of the key before it) and ``deleted``
    (the last one was a delete). With the join's rows these cover every
    distinct order once.
    """
    m = match_orders(orders, addresses, block_bits=block_bits, bucket_seconds=bucket_seconds)
    reason = (
        F.when(F.col("key").isNull(), "null_key")
        .when(F.col("value").isNull(), "null_value")
        .when(F.col("address").isNull(), "no_address")
        .when(F.col("address.value").isNull(), "deleted")
    )
    return (
        m.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("partition", "offset", "key", "value", "timestamp", "reason")
    )


def late_order_mismatches(
    orders: DataFrame,
    addresses: DataFrame,
    *,
    block_bits: int = DEFAULT_BLOCK_BITS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Matched orders whose address differs from the one in force at their own timestamp.

    A late order (its timestamp below its partition's running maximum) is
    joined with the address current when it was processed. ``own_address`` is
    the key's address from the last address record with effective time at or
    before the order's own timestamp (null when none or deleted). One row per
    matched order where the two differ or ``own_address`` is null.
    """
    timed_orders, timed_addresses = timed_sides(orders, addresses, block_bits)
    # For an order in time both addresses are the same one.
    late = F.col("timestamp") < F.col("effective_ts")
    timed_orders = timed_orders.where(late & F.col("key").isNotNull() & F.col("value").isNotNull())
    # Each order probes twice in one pass: at its effective time (what the
    # join gave it) and at its own timestamp (what was in force then).
    probes = timed_orders.select(
        "key", "partition", "offset", "timestamp", F.col("effective_ts").alias("_at"), F.lit(0).alias("_kind")
    ).unionByName(
        timed_orders.select(
            "key", "partition", "offset", "timestamp", F.col("timestamp").alias("_at"), F.lit(1).alias("_kind")
        )
    )
    looked = asof_lookup(
        probes,
        timed_addresses,
        probe_time="_at",
        out_col="address",
        bucket_seconds=bucket_seconds,
        bucket_rows=rows_per_bucket(2 * orders.count() + addresses.count()),
        keep_unkeyed=False,
    )
    paired = looked.groupBy("partition", "offset").agg(
        F.first("key").alias("key"),
        F.first("timestamp").alias("timestamp"),
        F.max(F.when(F.col("_kind") == 0, F.col("address.value"))).alias("joined_address"),
        F.max(F.when(F.col("_kind") == 1, F.col("address.value"))).alias("own_address"),
    )
    return paired.select(
        "partition", "offset", "key", "timestamp", "joined_address", "own_address"
    ).where(
        F.col("joined_address").isNotNull()
        & (F.col("own_address").isNull() | (F.col("own_address") != F.col("joined_address")))
    )


def outdated_addresses(orders: DataFrame, addresses: DataFrame) -> DataFrame:
    """Matched orders whose customer's address has changed or gone since.

    ``current_address`` is the key's value in the latest-value table, null when
    it was deleted. An address changed and changed back gives no row.
    """
    matched = match_orders(orders, addresses, keep_unkeyed=False).where("value is not null and address.value is not null")
    current = latest_table(addresses).select("key", F.col("value").alias("current_address"))
    return (
        matched.withColumn("joined_address", F.col("address.value"))
        .join(current, "key", "left")
        .where(~F.col("joined_address").eqNullSafe(F.col("current_address")))
        .select("partition", "offset", "key", "timestamp", "joined_address", "current_address")
    )
