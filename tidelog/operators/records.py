"""Record-level operators: copy, filter, validate, audit."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.functions.text import audit_line, before_epoch, decode_utf8, is_well_formed_utf8, longer_than
from tidelog.operators.timeline import effective_time
from tidelog.sources.envelope import RECORD_ID
from tidelog.sources.sinks import as_topic
from tidelog.sources.topics import decode_records, dedup_records

Predicate = Callable[[Column, Column], Column]

def copy_records(records: DataFrame, topic: str) -> DataFrame:
    """Every record once, decoded, renamed to ``topic``; headers kept.

    No shuffle beyond the dedup. Null keys, null or empty values, late or
    pre-1970 timestamps all pass.
    """
    return as_topic(decode_records(dedup_records(records), headers=True), topic)


def filter_records(records: DataFrame, predicate: Predicate, headers: bool = False) -> DataFrame:
    """Decoded records for which ``predicate(key, value)`` is true.

    False and null both drop the record. The predicate builds a Column, so
    Catalyst sees and optimizes it; the dedup runs after the filter, on the
    kept records only.
    """
    text = decode_records(records, headers=headers)
    return dedup_records(text.where(predicate(F.col("key"), F.col("value"))))


def value_longer_than(n: int) -> Predicate:
    """Predicate: the value is not null and longer than ``n`` UTF-16 units."""
    return lambda key, value: longer_than(value, n)


def filter_by_length(records: DataFrame, topic: str, min_exclusive: int = 5) -> DataFrame:
    """Records whose value is longer than ``min_exclusive`` UTF-16 units, renamed."""
    kept = filter_records(records, value_longer_than(min_exclusive), headers=True)
    return as_topic(kept, topic)


def quarantine_flags(records: DataFrame) -> DataFrame:
    """Add the three validation flags to binary records."""
    return records.select(
        *records.columns,
        (~is_well_formed_utf8("key")).alias("bad_key"),
        (~is_well_formed_utf8("value")).alias("bad_value"),
        before_epoch("timestamp").alias("no_timestamp"),
    )


def split_quarantine(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into (quarantined, passed), each record once.

    Quarantined: the key or the value is not well-formed UTF-8, or the
    timestamp lies before 1970 (the producer set none). Quarantined rows carry
    topic, partition, offset, the three flags and the raw key and value; the
    passed records keep their envelope unchanged.
    """
    flagged = quarantine_flags(records)
    bad = F.col("bad_key") | F.col("bad_value") | F.col("no_timestamp")
    quarantined = dedup_records(flagged.where(bad)).select(
        *RECORD_ID, "bad_key", "bad_value", "no_timestamp", "key", "value"
    )
    passed = dedup_records(flagged.where(~bad)).select(*records.columns)
    return quarantined, passed


def audit_records(records: DataFrame) -> DataFrame:
    """One audit line per record: topic, partition, offset, line."""
    text = decode_records(dedup_records(records))
    return text.select("topic", "partition", "offset", audit_line().alias("line"))


def key_skew(records: DataFrame) -> DataFrame:
    """Every key's share of its topic's records and partitions, ranked by records.

    Records without a key form one group. Keys with equal counts share a rank.
    Ranks come from the number of keys of each size, so no task sees all keys.
    """
    text = dedup_records(records).select("topic", "partition", decode_utf8("key").alias("key"))
    # Counted per partition first, so that a hot key is folded before the shuffle.
    spread = text.groupBy("topic", "key", "partition").count()
    keys = spread.groupBy("topic", "key").agg(F.sum("count").alias("records"), F.count("*").alias("partitions"))
    totals = spread.groupBy("topic").agg(
        F.sum("count").alias("_records"), F.count_distinct("partition").alias("_partitions")
    )
    larger = Window.partitionBy("topic").orderBy(F.desc("records")).rowsBetween(Window.unboundedPreceding, -1)
    sizes = keys.groupBy("topic", "records").agg(F.count("*").alias("_keys"))
    ranks = sizes.select("topic", "records", (F.coalesce(F.sum("_keys").over(larger), F.lit(0)) + 1).alias("skew_rank"))
    return keys.join(ranks, ["topic", "records"]).join(totals, "topic").select(
        "topic",
        "key",
        "records",
        (F.col("records") / F.col("_records")).alias("record_share"),
        "partitions",
        (F.col("partitions") / F.col("_partitions")).alias("partition_share"),
        "skew_rank",
    )


def daily_health(records: DataFrame) -> DataFrame:
    """Per topic, partition and day: volume, missing offsets, null payloads and lateness.

    A record's day is the UTC date of its effective time. As that never falls
    along a partition, a day is one range of offsets, and what is missing
    follows from its ends and its count. Records from before 1970 have no
    producer time and are not late.
    """
    timed = effective_time(records.select(*RECORD_ID, "key", "value", "timestamp"), drop_copies=True)
    effective, own = F.unix_micros("effective_ts"), F.unix_micros("timestamp")
    late = F.when((own < effective) & (own >= 0), effective - own)
    day = F.date_from_unix_date(F.floor(effective / F.lit(86_400_000_000)).cast("int"))
    days = timed.groupBy("topic", "partition", day.alias("day")).agg(
        F.count("*").alias("records"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("value_bytes"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.min("offset").alias("_first"),
        F.max("offset").alias("_last"),
        F.count(late).alias("late_records"),
        F.coalesce(F.max(late), F.lit(0)).cast("long").alias("max_late_us"),
    )
    before = F.lag("_last").over(Window.partitionBy("topic", "partition").orderBy("day"))
    missing = F.col("_last") - F.coalesce(before, F.col("_first") - 1) - F.col("records")
    return days.select(
        "topic", "partition", "day", "records", "value_bytes", "null_keys", "null_values",
        missing.alias("missing_offsets"), "late_records", "max_late_us",
    )
