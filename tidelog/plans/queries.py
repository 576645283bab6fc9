"""Ready-made queries over a folder of landed topic tables.

Each function takes a session and the folder holding the topic tables
(``stream_log``, ``test_log``, ``order_log``, ``address_log`` and
``committed_offsets``) and returns a DataFrame. Functions named ``*_job`` or
``*_streaming`` run a job first: they write their outputs and saved progress
into a fresh folder under the session's checkpoint root and return what they
wrote, read back.

Parameterised queries use the defaults below; the operators they call take
any value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.text import send_to
from tidelog.operators.changelog import change_rate, latest_table, table_as_of, versions
from tidelog.operators.join import late_order_mismatches, outdated_addresses, stream_table_join as join_orders
from tidelog.operators.offsets import (
    committed_positions as fold_commits,
    consumer_lag as lag_of,
    group_positions,
    next_offsets,
    offsets_for_time,
    position_history,
    read_past_positions,
)
from tidelog.operators.records import audit_records, copy_records, daily_health, filter_by_length, filter_records, key_skew, value_longer_than
from tidelog.plans import jobs
from tidelog.plans.state import new_run_dir
from tidelog.sources.envelope import (
    AUDIT_SCHEMA,
    BINARY_SCHEMA,
    JOINED_SCHEMA,
    RAW_SCHEMA,
    TEXT_COLUMNS,
    TEXT_COLUMNS_WITH_HEADERS,
    TEXT_SCHEMA,
)
from tidelog.sources.sinks import as_topic, encode_records, write_topic_once
from tidelog.sources.topics import (
    decode_records,
    dedup_records,
    partition_scan as scan_partitions,
    read_commit_history,
    read_topic,
    stream_source as open_stream,
    topic_path,
)
from tidelog.streaming.join import start_join, start_readdress, start_waiting
from tidelog.streaming.publish import read_outbox, start_publishing, to_outbox
from tidelog.streaming.subscription import start_subscription
from tidelog.streaming.topics import start_audit, start_copy, start_filter

# Consumer group used by the group-based queries (ids are case-sensitive).
DEFAULT_GROUP = "log-auditor"
# Moment of effective time for the as-of table and the incremental join.
DEFAULT_AS_OF = "2026-05-08 00:00:00"
# Topic and partitions read by the partition scan (64 is not a partition).
DEFAULT_SCAN_TOPIC = "stream_log"
DEFAULT_SCAN_PARTITIONS = (0, 3, 7, 64)
# Output topic of the topic sink query.
DEFAULT_SINK_TOPIC = "stream_log_bytes"
# Topic table read by the single-table queries.
DEFAULT_TOPIC = "stream_log"
RECORD_TOPICS = ("stream_log", "test", "order", "address")


def error_lines(key, value):
    """Example caller predicate: log lines that mention ERROR."""
    return value.contains("ERROR")


def ship_to_joiner(order, address):
    """Example caller joiner: ``<order> | ship to <address>``."""
    return F.concat(order, F.lit(" | ship to "), address)


def _all_records(spark: SparkSession, sf_dir: str, topics=RECORD_TOPICS) -> DataFrame:
    out = None
    for t in topics:
        df = read_topic(spark, sf_dir, t)
        out = df if out is None else out.unionByName(df)
    return out


def _orders_addresses(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_topic(spark, sf_dir, "order"), read_topic(spark, sf_dir, "address")


# -- records ---------------------------------------------------------------

def record_dedup(spark: SparkSession, sf_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """One row per landed record of a topic table, bytes untouched."""
    return dedup_records(read_topic(spark, sf_dir, topic)).select(*RAW_SCHEMA.fieldNames())


def record_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records with undecodable key or value bytes or no producer time, set aside in a table."""
    sources = [topic_path(sf_dir, t) for t in RECORD_TOPICS]
    table, _ = jobs.run_quarantine(spark, sources, new_run_dir(spark, "record_quarantine"))
    return table


def key_skew_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The keys of every topic by their share of records, to size buckets for hot keys."""
    topics = [read_topic(spark, sf_dir, t).select("topic", "partition", "offset", "key") for t in RECORD_TOPICS]
    return key_skew(reduce(DataFrame.unionByName, topics))


def stream_source(spark: SparkSession, sf_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """A topic opened as an event stream from its earliest record, decoded."""
    return open_stream(read_topic(spark, sf_dir, topic)).select(*TEXT_COLUMNS)


def partition_scan(
    spark: SparkSession,
    sf_dir: str,
    topic: str = DEFAULT_SCAN_TOPIC,
    partitions=DEFAULT_SCAN_PARTITIONS,
) -> DataFrame:
    """Only the named partitions of a topic, without a consumer group."""
    return scan_partitions(read_topic(spark, sf_dir, topic), partitions).select(*TEXT_COLUMNS)


def string_decode(spark: SparkSession, sf_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Keys and values as UTF-8 text, ill-formed bytes replaced by U+FFFD."""
    return decode_records(dedup_records(read_topic(spark, sf_dir, topic))).select(
        "partition", "offset", "key", "value"
    )


def string_encode(spark: SparkSession, sf_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Decoded keys and values encoded back to UTF-8 bytes."""
    text = decode_records(dedup_records(read_topic(spark, sf_dir, topic)))
    return encode_records(text).select("partition", "offset", "key", "value")


def string_serde(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole stream_log table as text records (headers kept)."""
    return decode_records(dedup_records(read_topic(spark, sf_dir, "stream_log")), headers=True).select(
        *TEXT_COLUMNS_WITH_HEADERS
    )


def stream_copy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stream_log record once, decoded, as topic stream_log_copy (no sink)."""
    return copy_records(read_topic(spark, sf_dir, "stream_log"), "stream_log_copy").select(
        *TEXT_COLUMNS_WITH_HEADERS
    )


def stream_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """stream_log records longer than five UTF-16 units, as topic stream_log_filter (no sink)."""
    return filter_by_length(read_topic(spark, sf_dir, "stream_log"), "stream_log_filter").select(
        *TEXT_COLUMNS_WITH_HEADERS
    )


def record_audit_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One audit line per record of topic test."""
    return audit_records(read_topic(spark, sf_dir, "test"))


def predicate_filter(spark: SparkSession, sf_dir: str, predicate=error_lines) -> DataFrame:
    """stream_log records for which a caller's predicate over key and value holds."""
    return filter_records(read_topic(spark, sf_dir, "stream_log"), predicate).select(*TEXT_COLUMNS)


def topic_sink(spark: SparkSession, sf_dir: str, topic: str = DEFAULT_SINK_TOPIC) -> DataFrame:
    """Write decoded stream_log records to a topic as bytes and read the topic back."""
    text = decode_records(read_topic(spark, sf_dir, "stream_log"), headers=True)
    path = new_run_dir(spark, "topic_sink")
    write_topic_once(as_topic(encode_records(text), topic), path)
    return spark.read.schema(BINARY_SCHEMA).parquet(path).select(*BINARY_SCHEMA.fieldNames())


# -- positions --------------------------------------------------------------

def partition_next_offsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each topic partition's resume position."""
    return next_offsets(_all_records(spark, sf_dir).select("topic", "partition", "offset"))


def committed_positions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each group's current position per topic partition, from the commit history."""
    return fold_commits(read_commit_history(spark, sf_dir))


def consumer_position_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each group's committed positions as intervals, with resets flagged."""
    return position_history(read_commit_history(spark, sf_dir))


def consumer_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per group and partition, how far behind the end of test and stream_log it is."""
    records = _all_records(spark, sf_dir, ("test", "stream_log")).select("topic", "partition", "offset")
    return lag_of(read_commit_history(spark, sf_dir), records)


def topic_subscribe(spark: SparkSession, sf_dir: str, group_id: str = DEFAULT_GROUP) -> DataFrame:
    """Records of test and stream_log past the group's positions (none where it has none)."""
    history = read_commit_history(spark, sf_dir)
    positions = group_positions(history, group_id, ["test", "stream_log"])
    records = _all_records(spark, sf_dir, ("test", "stream_log"))
    return open_stream(read_past_positions(records, positions, missing="latest")).select(*TEXT_COLUMNS)


def resume_from_offsets(spark: SparkSession, sf_dir: str, group_id: str = DEFAULT_GROUP) -> DataFrame:
    """Records of topic test at or past the group's positions (from the start where it has none)."""
    positions = group_positions(read_commit_history(spark, sf_dir), group_id, ["test"])
    read = read_past_positions(read_topic(spark, sf_dir, "test"), positions, missing="earliest")
    return open_stream(read).select(*TEXT_COLUMNS)


def positions_at_time(spark: SparkSession, sf_dir: str, at: str = DEFAULT_AS_OF) -> DataFrame:
    """Per topic partition, the first offset whose record time is at or after ``at``."""
    return offsets_for_time(_all_records(spark, sf_dir).select("topic", "partition", "offset", "timestamp"), at)


def positions_merge(spark: SparkSession, sf_dir: str, group_id: str = DEFAULT_GROUP) -> DataFrame:
    """The group's positions saved after one consumer run over topic test."""
    _, positions = jobs.run_consumer(
        spark,
        topic_path(sf_dir, "test"),
        read_commit_history(spark, sf_dir),
        group_id,
        new_run_dir(spark, "positions_merge"),
    )
    return positions


def test_consumer_job(spark: SparkSession, sf_dir: str, group_id: str = DEFAULT_GROUP) -> DataFrame:
    """Consumer group run over topic test: audit lines, then new positions saved."""
    lines, _ = jobs.run_consumer(
        spark,
        topic_path(sf_dir, "test"),
        read_commit_history(spark, sf_dir),
        group_id,
        new_run_dir(spark, "test_consumer_job"),
    )
    return lines


def test_consumer_streaming(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Continuous audit of topic test from its earliest record."""
    return jobs.run_audit_stream(
        spark, topic_path(sf_dir, "test"), new_run_dir(spark, "test_consumer_streaming")
    ).select("topic", "partition", "offset", "line")


# -- copy and filter --------------------------------------------------------

def copy_stream_log_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copy stream_log to topic stream_log_copy as text, with saved progress."""
    out = jobs.run_copy(spark, topic_path(sf_dir, "stream_log"), new_run_dir(spark, "copy_stream_log"))
    return out.select(*TEXT_COLUMNS_WITH_HEADERS)


def copy_stream_log_streaming(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Continuous copy of stream_log to stream_log_copy (run until caught up)."""
    run = new_run_dir(spark, "copy_stream_log_streaming")
    start_copy(spark, topic_path(sf_dir, "stream_log"), f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return spark.read.schema(TEXT_SCHEMA).parquet(f"{run}/out").select(*TEXT_COLUMNS_WITH_HEADERS)


def filter_stream_log_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """stream_log records longer than five UTF-16 units, to stream_log_filter."""
    out = jobs.run_filter(spark, topic_path(sf_dir, "stream_log"), new_run_dir(spark, "filter_stream_log"))
    return out.select(*TEXT_COLUMNS_WITH_HEADERS)


def filter_stream_log_streaming(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Continuous length filter of stream_log (run until caught up)."""
    run = new_run_dir(spark, "filter_stream_log_streaming")
    start_filter(spark, topic_path(sf_dir, "stream_log"), f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return spark.read.schema(TEXT_SCHEMA).parquet(f"{run}/out").select(*TEXT_COLUMNS_WITH_HEADERS)


def stream_log_chain_streaming(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copy, filter and audit as a chain, each reading the topic that the one before it wrote."""
    run = new_run_dir(spark, "stream_log_chain")
    copied, filtered, lines = f"{run}/copy", f"{run}/filter", f"{run}/lines"
    start_copy(spark, topic_path(sf_dir, "stream_log"), copied, f"{run}/checkpoint/copy").awaitTermination()
    start_filter(spark, copied, filtered, f"{run}/checkpoint/filter").awaitTermination()
    start_audit(spark, filtered, lines, f"{run}/checkpoint/lines").awaitTermination()
    return spark.read.schema(AUDIT_SCHEMA).parquet(lines).select(*AUDIT_SCHEMA.fieldNames())


def topic_daily_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Volume, missing offsets, null payloads and lateness of every topic partition by day."""
    return daily_health(_all_records(spark, sf_dir))


# -- changelog table ----------------------------------------------------------

def address_table_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The latest-value address table, stored and brought up to date."""
    return jobs.run_changelog_table(
        spark, topic_path(sf_dir, "address"), new_run_dir(spark, "address_table")
    ).select("key", "value", "partition", "offset", "timestamp")


def changelog_table_streaming(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The address table kept up to date as address records arrive."""
    return address_table_job(spark, sf_dir)


def changelog_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The latest-value address table in one batch pass."""
    return latest_table(read_topic(spark, sf_dir, "address"))


def address_topic_compaction_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The address topic rewritten with only the last record of each key."""
    return jobs.run_compaction(spark, topic_path(sf_dir, "address"), new_run_dir(spark, "address_topic_compaction"))


def address_table_as_of(spark: SparkSession, sf_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The address table as it stood at a moment of effective time."""
    return table_as_of(read_topic(spark, sf_dir, "address"), as_of)


def address_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each customer's address history as versions with validity intervals."""
    return versions(read_topic(spark, sf_dir, "address"))


def address_change_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often each customer's address changed and was deleted, by day."""
    return change_rate(read_topic(spark, sf_dir, "address"))


# -- stream-table join ----------------------------------------------------------

def stream_table_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each order enriched with the address in force when it is processed (batch replay)."""
    orders, addresses = _orders_addresses(spark, sf_dir)
    return join_orders(orders, addresses)


def order_address_join_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The enrichment as a job: writes topic order_join and saves order positions."""
    return jobs.run_order_join(
        spark,
        topic_path(sf_dir, "order"),
        topic_path(sf_dir, "address"),
        new_run_dir(spark, "order_address_join"),
    )


def order_join_incremental(spark: SparkSession, sf_dir: str, since: str = DEFAULT_AS_OF) -> DataFrame:
    """The enrichment for orders from the positions each partition had reached at ``since``."""
    orders = read_topic(spark, sf_dir, "order")
    return jobs.run_order_join(
        spark,
        topic_path(sf_dir, "order"),
        topic_path(sf_dir, "address"),
        new_run_dir(spark, "order_join_incremental"),
        start_positions=offsets_for_time(orders, since),
    )


def custom_joiner_join(spark: SparkSession, sf_dir: str, joiner=ship_to_joiner) -> DataFrame:
    """The enrichment with a caller's joiner."""
    orders, addresses = _orders_addresses(spark, sf_dir)
    return join_orders(orders, addresses, joiner=joiner, topic=None)


def unmatched_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders the enrichment drops, with the reason, written to their own table."""
    orders, addresses = _orders_addresses(spark, sf_dir)
    return jobs.run_unmatched_orders(spark, orders, addresses, new_run_dir(spark, "unmatched_orders")).select(
        "partition", "offset", "key", "value", "timestamp", "reason"
    )


def late_order_address_mismatch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Matched late orders whose address differs from the one at their own time."""
    orders, addresses = _orders_addresses(spark, sf_dir)
    return late_order_mismatches(orders, addresses)


def outdated_order_addresses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enriched orders whose customer has moved since, to correct what was written."""
    return outdated_addresses(*_orders_addresses(spark, sf_dir))


def _joined_stream(spark: SparkSession, sf_dir: str, name: str, **options) -> DataFrame:
    run = new_run_dir(spark, name)
    orders, addresses = topic_path(sf_dir, "order"), topic_path(sf_dir, "address")
    start_join(spark, orders, addresses, f"{run}/out", f"{run}/checkpoint", **options).awaitTermination()
    return spark.read.schema(JOINED_SCHEMA).parquet(f"{run}/out").select(*JOINED_SCHEMA.fieldNames())


def stream_table_join_streaming(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The enrichment as a continuous query holding the address table between batches."""
    return _joined_stream(spark, sf_dir, "stream_table_join")


def order_filter_join_streaming(
    spark: SparkSession, sf_dir: str, predicate=value_longer_than(5), joiner=send_to
) -> DataFrame:
    """The continuous enrichment of the orders that pass a caller's predicate, with a caller's joiner."""
    return _joined_stream(spark, sf_dir, "order_filter_join", predicate=predicate, joiner=joiner)


def waiting_orders_streaming(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The orders that found no address, each released by its customer's next one."""
    return _orders_stream(spark, sf_dir, start_waiting, "waiting_orders")


def order_readdress_streaming(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A corrected line for each enriched order whose customer moves within a day."""
    return _orders_stream(spark, sf_dir, start_readdress, "order_readdress")


def _orders_stream(spark: SparkSession, sf_dir: str, start, name: str) -> DataFrame:
    run = new_run_dir(spark, name)
    orders, addresses = topic_path(sf_dir, "order"), topic_path(sf_dir, "address")
    start(spark, orders, addresses, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/out")


def landed_ranges_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ranges of offsets that have landed in each partition of the four topics."""
    _, ranges = jobs.run_landed_ranges(
        spark, [topic_path(sf_dir, t) for t in RECORD_TOPICS], new_run_dir(spark, "landed_ranges")
    )
    return ranges


def topic_subscribe_streaming(spark: SparkSession, sf_dir: str, group_id: str = DEFAULT_GROUP) -> DataFrame:
    """A group that continuously reads test and stream_log from its positions, and commits new ones."""
    run = new_run_dir(spark, "topic_subscribe_streaming")
    sources = [topic_path(sf_dir, t) for t in ("test", "stream_log")]
    history = read_commit_history(spark, sf_dir)
    start_subscription(spark, sources, history, group_id, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return spark.read.schema(JOINED_SCHEMA).parquet(f"{run}/out").select(*TEXT_COLUMNS)


def broker_publish_streaming(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The messages that copy, filter and enrichment hand over to a broker."""
    run = new_run_dir(spark, "broker_publish")
    sources = [topic_path(sf_dir, t) for t in ("stream_log", "order", "address")]
    for query in start_publishing(spark, *sources, f"{run}/checkpoint", to_outbox(f"{run}/outbox")).values():
        query.awaitTermination()
    return read_outbox(spark, f"{run}/outbox")
