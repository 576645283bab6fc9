"""Changelog tables: a topic read as upserts and deletes by key.

All three views here are built from one rule: per key, the record with the
highest offset wins, and a null value is a delete. They are aggregates, not
ranking windows, so a hot key is folded map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelog.functions.text import decode_utf8, utc_timestamp
from tidelog.operators.asof import DEFAULT_BUCKET_SECONDS, time_bucket
from tidelog.operators.timeline import DEFAULT_BLOCK_BITS, effective_time
from tidelog.sources.topics import decode_records


def latest_table(records: DataFrame, keep_deletes: bool = False) -> DataFrame:
    """Latest value per key; the highest offset wins whatever its timestamp.

    ``records`` is the binary or the decoded envelope; keys compare as decoded
    UTF-8 text. Null keys are skipped. Copies of a record change nothing. With
    ``keep_deletes`` the winning deletes stay in (value null), which is what a
    stored table needs so that a later merge cannot bring a deleted key back.

    Output: key, value, partition, offset, timestamp.
    """
    text = _as_text(records)
    winner = (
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
    return winner if keep_deletes else winner.where(F.col("value").isNotNull())


def last_records(records: DataFrame) -> DataFrame:
    """Of each partition's records with the same key bytes, the one with the highest offset.

    Deletes that come last stay, for readers further behind; records without a
    key go. Every column is kept as stored.
    """
    rest = [c for c in records.columns if c not in ("topic", "partition", "key")]
    last = F.max_by(F.struct(*rest), "offset").alias("last")
    kept = records.where(F.col("key").isNotNull()).groupBy("topic", "partition", "key").agg(last)
    return kept.select("topic", "partition", "key", "last.*").select(records.columns)


def merge_changes(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` into a stored table (both with deletes kept).

    Both inputs have key, value, partition, offset, timestamp. The merge is
    the same fold as :func:`latest_table`, so applying records in any split
    gives the table of one pass over everything.
    """
    return latest_table(table.unionByName(changes), keep_deletes=True)


def _as_text(records: DataFrame) -> DataFrame:
    if dict(records.dtypes).get("key") == "binary":
        return decode_records(records)
    return records


def timed_changes(
    records: DataFrame,
    block_bits: int = DEFAULT_BLOCK_BITS,
) -> DataFrame:
    """Decoded changes with their effective time, one row per record.

    Output: key, value, partition, offset, timestamp, effective_ts.
    """
    timed = effective_time(
        records.select("key", "value", "topic", "partition", "offset", "timestamp"),
        block_bits=block_bits,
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


def table_as_of(
    records: DataFrame,
    as_of,
    block_bits: int = DEFAULT_BLOCK_BITS,
) -> DataFrame:
    """The table as it stood at effective time ``as_of`` (see :func:`utc_timestamp`).

    Only records whose effective time is at or before ``as_of`` count; per key
    the latest effective time wins, then the highest offset; a winning delete
    leaves the key out. Output: key, value, offset, timestamp.
    """
    t = utc_timestamp(as_of)
    counted = timed_changes(records, block_bits).where(
        F.col("key").isNotNull() & (F.col("effective_ts") <= t)
    )
    return (
        counted.groupBy("key")
        .agg(
            F.max_by(
                F.struct("value", "offset", "timestamp"),
                F.struct("effective_ts", "offset"),
            ).alias("w")
        )
        .select("key", "w.value", "w.offset", "w.timestamp")
        .where(F.col("value").isNotNull())
    )


def versions(
    records: DataFrame,
    block_bits: int = DEFAULT_BLOCK_BITS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """History of each key as versions with their effective-time interval.

    Per key, records go in order of effective time, then offset; of records
    with the same effective time only the highest offset counts. Each counted
    record with a value is a version valid from its effective time until the
    effective time of the key's next counted record (null if none).

    The "next record" lookup is two-level like :func:`asof_lookup`: inside a
    time bucket with ``lead``; for a bucket's last version, the first record of
    the key's next bucket, from a table with one row per key and bucket.
    Output: key, value, offset, valid_from, valid_to.
    """
    rows = (
        timed_changes(records, block_bits)
        .where(F.col("key").isNotNull())
        .withColumn("_b", time_bucket("effective_ts", bucket_seconds))
    )
    # Inside a (key, bucket), ordered by (effective time, offset): a record
    # counts when the next one has a later effective time (it is the highest
    # offset of its time), and that next time is where its version ends.
    w_in = Window.partitionBy("key", "_b").orderBy("effective_ts", "offset")
    with_next = rows.withColumn("_next_in", F.lead("effective_ts").over(w_in)).where(
        F.col("_next_in").isNull() | (F.col("_next_in") != F.col("effective_ts"))
    )
    # A bucket's last version ends at the first effective time of the key's next bucket.
    firsts = rows.groupBy("key", "_b").agg(F.min("effective_ts").alias("_first"))
    w_b = Window.partitionBy("key").orderBy("_b")
    next_bucket = firsts.select("key", "_b", F.lead("_first").over(w_b).alias("_next_b"))
    return (
        with_next.where(F.col("value").isNotNull())
        .join(next_bucket.hint("merge"), ["key", "_b"], "left")
        .select(
            "key",
            "value",
            "offset",
            F.col("effective_ts").alias("valid_from"),
            F.coalesce("_next_in", "_next_b").alias("valid_to"),
        )
    )


def change_rate(records: DataFrame, block_bits: int = DEFAULT_BLOCK_BITS) -> DataFrame:
    """Versions begun and deletes made per key and UTC day.

    Of several changes of a key with the same effective time only the highest
    offset counts. Output: key, day, versions, deletes; null keys are skipped.
    """
    last = (
        timed_changes(records, block_bits)
        .where(F.col("key").isNotNull())
        .groupBy("key", "effective_ts")
        .agg(F.max_by(F.col("value").isNull(), "offset").alias("is_delete"))
    )
    day = F.date_from_unix_date(F.floor(F.unix_micros("effective_ts") / 86_400_000_000).cast("int"))
    return last.groupBy("key", day.alias("day")).agg(
        F.count_if(~F.col("is_delete")).alias("versions"), F.count_if("is_delete").alias("deletes")
    )
