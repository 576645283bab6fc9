"""Reference SQL (DuckDB) for the ready-made queries, used to test them.

Each constant computes, over the landed tables registered as views under
their own names, what the query of the same name in
:mod:`tidelog.plans.queries` returns with its default parameters. The SQL
works differently from the Spark plans on purpose: UTF-8 repair is a regular
expression over the hex digits of each value, and the stream-table join is
DuckDB's own ``ASOF JOIN``.
"""

from __future__ import annotations

from tidelog.plans.queries import (
    DEFAULT_AS_OF,
    DEFAULT_GROUP,
    DEFAULT_SCAN_PARTITIONS,
    DEFAULT_SINK_TOPIC,
)

# Hex digits of one UTF-8 continuation byte.
_CONT = "[89AB][0-9A-F]"
# Well-formed UTF-8 sequences, as hex digit pairs (Unicode table 3-7).
_WELL_FORMED = "|".join(
    [
        "[0-7][0-9A-F]",
        "(?:C[2-9A-F]|D[0-9A-F])" + _CONT,
        "E0[AB][0-9A-F]" + _CONT,
        "(?:E[1-9A-C]|E[EF])" + _CONT + _CONT,
        "ED[89][0-9A-F]" + _CONT,
        "F0(?:9[0-9A-F]|[AB][0-9A-F])" + _CONT + _CONT,
        "F[1-3]" + _CONT + _CONT + _CONT,
        "F48[0-9A-F]" + _CONT + _CONT,
    ]
)
# Maximal ill-formed subsequences: a cut-off prefix of a well-formed
# sequence (longest first), else a single byte.
_ILL_FORMED = "|".join(
    [
        "F0(?:9[0-9A-F]|[AB][0-9A-F])" + _CONT,
        "F[1-3]" + _CONT + _CONT,
        "F48[0-9A-F]" + _CONT,
        "E0[AB][0-9A-F]",
        "(?:E[1-9A-C]|E[EF])" + _CONT,
        "ED[89][0-9A-F]",
        "F0(?:9[0-9A-F]|[AB][0-9A-F])",
        "F[1-3]" + _CONT,
        "F48[0-9A-F]",
        "[0-9A-F]{2}",
    ]
)


def _repaired_bytes(col: str) -> str:
    """DuckDB expression: the bytes of ``col`` with each ill-formed subsequence as EF BF BD."""
    marked = f"regexp_replace(hex({col}), '({_WELL_FORMED})|({_ILL_FORMED})', '\\1<\\2>', 'g')"
    fixed = f"regexp_replace(replace({marked}, '<>', ''), '<[0-9A-F]+>', 'EFBFBD', 'g')"
    return f"CASE WHEN {col} IS NULL THEN NULL ELSE unhex({fixed}) END"


def _text(col: str) -> str:
    """DuckDB expression: ``col`` decoded as UTF-8, ill-formed bytes as U+FFFD."""
    return f"decode({_repaired_bytes(col)})"


def _utc(table: str, col: str = "timestamp") -> str:
    """``table`` with ``col`` as a plain timestamp in UTC (as Spark shows it in a UTC session)."""
    return f"(SELECT * REPLACE (timezone('UTC', \"{col}\") AS \"{col}\") FROM {table})"


def _records(table: str) -> str:
    """One row per record of ``table``."""
    return (
        f'SELECT * FROM {_utc(table)} QUALIFY row_number() OVER '
        f'(PARTITION BY topic, "partition", "offset" ORDER BY "offset") = 1'
    )


def _decoded(table: str) -> str:
    return (
        f'SELECT {_text("key")} AS "key", {_text("value")} AS "value", topic, "partition", '
        f'"offset", "timestamp", headers FROM ({_records(table)})'
    )


def _timed(table: str) -> str:
    """Decoded records with effective time (running max timestamp of the partition)."""
    return (
        f'SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset" '
        f'ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS eff FROM ({_decoded(table)})'
    )


def _utf16_length(col: str) -> str:
    return f"length(regexp_replace({col}, '[\\x{{10000}}-\\x{{10FFFF}}]', 'xx', 'g'))"


def _audit_line() -> str:
    return (
        "'topic=' || topic || ' partition=' || \"partition\" || ' offset=' || \"offset\" || "
        "' key=' || coalesce(\"key\", 'null') || ' value=' || coalesce(\"value\", 'null')"
    )


def _group_positions(group: str) -> str:
    return (
        f"SELECT topic, \"partition\", next_offset FROM {_utc('committed_offsets', 'commit_timestamp')} "
        f"WHERE group_id = '{group}' "
        'QUALIFY row_number() OVER (PARTITION BY topic, "partition" '
        "ORDER BY commit_timestamp DESC, next_offset DESC) = 1"
    )


_ADDRESSES = f"""
  SELECT * FROM ({_timed('address_log')}) WHERE "key" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY "key", eff ORDER BY "offset" DESC) = 1"""

_ORDERS = f"SELECT * FROM ({_timed('order_log')})"


def _join(joined_value: str, extra_where: str = "") -> str:
    return f"""
WITH a AS ({_ADDRESSES}),
o AS (SELECT * FROM ({_ORDERS}) WHERE "key" IS NOT NULL AND "value" IS NOT NULL {extra_where})
SELECT o."key" AS "key", {joined_value} AS "value", 'order_join' AS topic,
       o."partition" AS "partition", o."offset" AS "offset", o."timestamp" AS "timestamp"
FROM o ASOF JOIN a ON o."key" = a."key" AND o.eff >= a.eff
WHERE a."value" IS NOT NULL"""


RECORD_DEDUP_SQL = _records("stream_log")

STREAM_LOG_TEXT_SQL = _decoded("stream_log")

STREAM_SOURCE_SQL = f'SELECT "key", "value", topic, "partition", "offset", "timestamp" FROM ({_decoded("stream_log")})'

PARTITION_SCAN_SQL = (
    f'SELECT "key", "value", topic, "partition", "offset", "timestamp" FROM ({_decoded("stream_log")}) '
    f'WHERE "partition" IN ({", ".join(str(p) for p in DEFAULT_SCAN_PARTITIONS)})'
)

STRING_DECODE_SQL = f'SELECT "partition", "offset", "key", "value" FROM ({_decoded("stream_log")})'

STRING_ENCODE_SQL = (
    f'SELECT "partition", "offset", {_repaired_bytes("key")} AS "key", {_repaired_bytes("value")} AS "value" '
    f'FROM ({_records("stream_log")})'
)

PREDICATE_FILTER_SQL = (
    f'SELECT "key", "value", topic, "partition", "offset", "timestamp" FROM ({_decoded("stream_log")}) '
    "WHERE contains(\"value\", 'ERROR')"
)

TOPIC_SINK_SQL = (
    f'SELECT {_repaired_bytes("key")} AS "key", {_repaired_bytes("value")} AS "value", '
    f"'{DEFAULT_SINK_TOPIC}' AS topic, \"partition\", \"offset\", \"timestamp\", headers "
    f'FROM ({_records("stream_log")})'
)

COPY_STREAM_LOG_SQL = (
    f"SELECT \"key\", \"value\", 'stream_log_copy' AS topic, \"partition\", \"offset\", \"timestamp\", headers "
    f'FROM ({_decoded("stream_log")})'
)

FILTER_STREAM_LOG_SQL = (
    f"SELECT \"key\", \"value\", 'stream_log_filter' AS topic, \"partition\", \"offset\", \"timestamp\", headers "
    f'FROM ({_decoded("stream_log")}) WHERE "value" IS NOT NULL AND {_utf16_length(chr(34) + "value" + chr(34))} > 5'
)

_ALL_RECORDS = " UNION ALL ".join(
    f'SELECT topic, "partition", "offset", "key", "value", "timestamp" FROM {_utc(t)}'
    for t in ("stream_log", "test_log", "order_log", "address_log")
)

PARTITION_NEXT_OFFSETS_SQL = (
    f'SELECT topic, "partition", max("offset") + 1 AS next_offset FROM ({_ALL_RECORDS}) GROUP BY ALL'
)

RECORD_QUARANTINE_SQL = f"""
SELECT topic, "partition", "offset", bad_key, bad_value, no_timestamp, "key", "value" FROM (
  SELECT *,
    coalesce({_repaired_bytes('"key"')} <> "key", false) AS bad_key,
    coalesce({_repaired_bytes('"value"')} <> "value", false) AS bad_value,
    "timestamp" < TIMESTAMP '1970-01-01 00:00:00' AS no_timestamp
  FROM ({_ALL_RECORDS})
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
) WHERE bad_key OR bad_value OR no_timestamp"""

COMMITTED_POSITIONS_SQL = f"""
SELECT group_id, topic, "partition", next_offset, commit_timestamp FROM {_utc('committed_offsets', 'commit_timestamp')}
QUALIFY row_number() OVER (PARTITION BY group_id, topic, "partition"
                           ORDER BY commit_timestamp DESC, next_offset DESC) = 1"""

CONSUMER_LAG_SQL = f"""
WITH pos AS ({COMMITTED_POSITIONS_SQL}),
recs AS (
  SELECT DISTINCT topic, "partition", "offset" FROM (
    SELECT topic, "partition", "offset" FROM test_log
    UNION ALL SELECT topic, "partition", "offset" FROM stream_log)
),
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM recs GROUP BY ALL)
SELECT p.group_id, p.topic, p."partition", p.next_offset, e.end_offset,
       greatest(0, e.end_offset - p.next_offset) AS lag_offsets,
       (SELECT count(*) FROM recs r WHERE r.topic = p.topic AND r."partition" = p."partition"
                                    AND r."offset" >= p.next_offset) AS pending_records
FROM pos p JOIN ends e ON p.topic = e.topic AND p."partition" = e."partition" """

TOPIC_SUBSCRIBE_SQL = f"""
WITH pos AS ({_group_positions(DEFAULT_GROUP)}),
recs AS ({_decoded('test_log')} UNION ALL {_decoded('stream_log')})
SELECT r."key", r."value", r.topic, r."partition", r."offset", r."timestamp"
FROM recs r JOIN pos p ON r.topic = p.topic AND r."partition" = p."partition"
WHERE r."offset" >= p.next_offset"""

_CONSUMER_READ = f"""
pos AS ({_group_positions(DEFAULT_GROUP)}),
rd AS (
  SELECT r.* FROM ({_decoded('test_log')}) r
  LEFT JOIN pos p ON r.topic = p.topic AND r."partition" = p."partition"
  WHERE p.next_offset IS NULL OR r."offset" >= p.next_offset
)"""

TEST_CONSUMER_JOB_SQL = f"""
WITH {_CONSUMER_READ}
SELECT topic, "partition", "offset", {_audit_line()} AS line FROM rd"""

TEST_AUDIT_LINES_SQL = (
    f'SELECT topic, "partition", "offset", {_audit_line()} AS line FROM ({_decoded("test_log")})'
)

RESUME_FROM_OFFSETS_SQL = f"""
WITH {_CONSUMER_READ}
SELECT "key", "value", topic, "partition", "offset", "timestamp" FROM rd"""

OFFSETS_FOR_TIME_SQL = f"""
SELECT topic, "partition",
       coalesce(min(CASE WHEN "timestamp" >= TIMESTAMP '{DEFAULT_AS_OF}' THEN "offset" END),
                max("offset") + 1) AS next_offset
FROM ({_ALL_RECORDS}) GROUP BY ALL"""

POSITIONS_MERGE_SQL = f"""
WITH {_CONSUMER_READ},
got AS (SELECT topic, "partition", max("offset") + 1 AS n FROM rd GROUP BY ALL)
SELECT coalesce(p.topic, g.topic) AS topic, coalesce(p."partition", g."partition") AS "partition",
       CASE WHEN p.next_offset IS NULL THEN g.n WHEN g.n IS NULL THEN p.next_offset
            ELSE greatest(p.next_offset, g.n) END AS next_offset
FROM pos p FULL OUTER JOIN got g ON p.topic = g.topic AND p."partition" = g."partition" """

ADDRESS_TABLE_SQL = f"""
SELECT "key", "value", "partition", "offset", "timestamp" FROM (
  SELECT * FROM ({_decoded('address_log')}) WHERE "key" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY "key" ORDER BY "offset" DESC, "partition" DESC) = 1
) WHERE "value" IS NOT NULL"""

ADDRESS_TABLE_AS_OF_SQL = f"""
SELECT "key", "value", "offset", "timestamp" FROM (
  SELECT * FROM ({_timed('address_log')})
  WHERE "key" IS NOT NULL AND eff <= TIMESTAMP '{DEFAULT_AS_OF}'
  QUALIFY row_number() OVER (PARTITION BY "key" ORDER BY eff DESC, "offset" DESC) = 1
) WHERE "value" IS NOT NULL"""

ADDRESS_VERSIONS_SQL = f"""
WITH c AS ({_ADDRESSES})
SELECT "key", "value", "offset", valid_from, valid_to FROM (
  SELECT "key", "value", "offset", eff AS valid_from,
         lead(eff) OVER (PARTITION BY "key" ORDER BY eff) AS valid_to
  FROM c
) WHERE "value" IS NOT NULL"""

ORDER_ADDRESS_JOIN_SQL = _join("o.\"value\" || ' send to ' || a.\"value\"")

CUSTOM_JOINER_JOIN_SQL = f"""
SELECT "key", "value", "partition", "offset", "timestamp"
FROM ({_join("o.\"value\" || ' | ship to ' || a.\"value\"")})"""

ORDER_JOIN_INCREMENTAL_SQL = f"""
WITH since AS (
  SELECT "partition", coalesce(min(CASE WHEN "timestamp" >= TIMESTAMP '{DEFAULT_AS_OF}' THEN "offset" END),
                               max("offset") + 1) AS next_offset
  FROM {_utc('order_log')} GROUP BY ALL
)
SELECT j.* FROM ({ORDER_ADDRESS_JOIN_SQL}) j JOIN since s ON j."partition" = s."partition"
WHERE j."offset" >= s.next_offset"""

UNMATCHED_ORDERS_SQL = f"""
WITH a AS ({_ADDRESSES}),
o AS ({_ORDERS}),
keyed AS (SELECT * FROM o WHERE "key" IS NOT NULL AND "value" IS NOT NULL),
looked AS (
  SELECT k."partition", k."offset", k."key", k."value", k."timestamp",
         a."offset" AS a_offset, a."value" AS a_value
  FROM keyed k ASOF LEFT JOIN a ON k."key" = a."key" AND k.eff >= a.eff
)
SELECT "partition", "offset", "key", "value", "timestamp",
       CASE WHEN "key" IS NULL THEN 'null_key' ELSE 'null_value' END AS reason
FROM o WHERE "key" IS NULL OR "value" IS NULL
UNION ALL
SELECT "partition", "offset", "key", "value", "timestamp",
       CASE WHEN a_offset IS NULL THEN 'no_address' ELSE 'deleted' END AS reason
FROM looked WHERE a_value IS NULL"""

LATE_ORDER_ADDRESS_MISMATCH_SQL = f"""
WITH a AS ({_ADDRESSES}),
o AS (SELECT * FROM ({_ORDERS}) WHERE "key" IS NOT NULL AND "value" IS NOT NULL),
j AS (
  SELECT o."partition", o."offset", o."key", o."timestamp", a."value" AS joined_address
  FROM o ASOF JOIN a ON o."key" = a."key" AND o.eff >= a.eff
  WHERE a."value" IS NOT NULL
)
SELECT j."partition", j."offset", j."key", j."timestamp", j.joined_address, a."value" AS own_address
FROM j ASOF LEFT JOIN a ON j."key" = a."key" AND j."timestamp" >= a.eff
WHERE a."value" IS NULL OR a."value" <> j.joined_address"""

ADDRESS_CHANGE_RATE_SQL = f"""
SELECT "key", CAST(eff AS DATE) AS "day", count("value") AS versions, count(*) - count("value") AS deletes
FROM ({_ADDRESSES}) GROUP BY ALL"""

KEY_SKEW_REPORT_SQL = f"""
WITH r AS (
  SELECT topic, {_text('"key"')} AS "key", "partition" FROM (
    {" UNION ALL BY NAME ".join(f"({_records(t)})" for t in ("stream_log", "test_log", "order_log", "address_log"))})
), t AS (SELECT topic, count(*) AS n, count(DISTINCT "partition") AS p FROM r GROUP BY topic),
k AS (SELECT topic, "key", count(*) AS records, count(DISTINCT "partition") AS partitions FROM r GROUP BY ALL)
SELECT topic, "key", records, records / n AS record_share, partitions, partitions / p AS partition_share,
       rank() OVER (PARTITION BY topic ORDER BY records DESC) AS skew_rank
FROM k JOIN t USING (topic)"""

OUTDATED_ORDER_ADDRESSES_SQL = f"""
SELECT j."partition", j."offset", j."key", j."timestamp", j."value" AS joined_address, t."value" AS current_address
FROM ({_join('a."value"')}) j LEFT JOIN ({ADDRESS_TABLE_SQL}) t ON j."key" = t."key"
WHERE t."value" IS NULL OR t."value" <> j."value\""""

ORDER_FILTER_JOIN_SQL = _join(
    "o.\"value\" || ' send to ' || a.\"value\"", f"AND {_utf16_length('\"value\"')} > 5"
)

ADDRESS_TOPIC_COMPACTION_SQL = f"""
SELECT "key", "value", topic, "partition", "offset", "timestamp", "timestampType", headers
FROM ({_records('address_log')}) WHERE "key" IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY "partition", "key" ORDER BY "offset" DESC) = 1"""

STREAM_LOG_CHAIN_SQL = (
    f'SELECT topic, "partition", "offset", {_audit_line()} AS line FROM ({FILTER_STREAM_LOG_SQL})'
)

CONSUMER_POSITION_HISTORY_SQL = f"""
WITH c AS (
  SELECT group_id, topic, "partition", max(next_offset) AS next_offset, commit_timestamp AS valid_from
  FROM {_utc('committed_offsets', 'commit_timestamp')} GROUP BY ALL
)
SELECT group_id, topic, "partition", next_offset, valid_from, lead(valid_from) OVER w AS valid_to,
       coalesce(next_offset < lag(next_offset) OVER w, false) AS is_reset
FROM c WINDOW w AS (PARTITION BY group_id, topic, "partition" ORDER BY valid_from)"""

TOPIC_DAILY_HEALTH_SQL = f"""
WITH r AS ({" UNION ALL BY NAME ".join(f"({_records(t)})" for t in ("stream_log", "test_log", "order_log", "address_log"))}),
e AS (
  SELECT *, max("timestamp") OVER w AS eff, "offset" - lag("offset") OVER w - 1 AS gap
  FROM r WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset")
),
l AS (SELECT *, CASE WHEN "timestamp" >= TIMESTAMP '1970-01-01' AND "timestamp" < eff
                     THEN epoch_us(eff) - epoch_us("timestamp") END AS late FROM e)
SELECT topic, "partition", CAST(eff AS DATE) AS "day", count(*) AS records,
       CAST(coalesce(sum(octet_length("value")), 0) AS BIGINT) AS value_bytes,
       count(*) - count("key") AS null_keys, count(*) - count("value") AS null_values,
       CAST(coalesce(sum(gap), 0) AS BIGINT) AS missing_offsets,
       count(late) AS late_records, coalesce(max(late), 0) AS max_late_us
FROM l GROUP BY ALL"""

# Query name -> reference SQL.
REFERENCE_SQL = {
    "outdated_order_addresses": OUTDATED_ORDER_ADDRESSES_SQL,
    "order_filter_join_streaming": ORDER_FILTER_JOIN_SQL,
    "address_topic_compaction_job": ADDRESS_TOPIC_COMPACTION_SQL,
    "stream_log_chain_streaming": STREAM_LOG_CHAIN_SQL,
    "consumer_position_history": CONSUMER_POSITION_HISTORY_SQL,
    "topic_daily_health": TOPIC_DAILY_HEALTH_SQL,
    "address_change_rate": ADDRESS_CHANGE_RATE_SQL,
    "key_skew_report": KEY_SKEW_REPORT_SQL,
    "record_dedup": RECORD_DEDUP_SQL,
    "record_quarantine": RECORD_QUARANTINE_SQL,
    "committed_positions": COMMITTED_POSITIONS_SQL,
    "positions_merge": POSITIONS_MERGE_SQL,
    "consumer_lag": CONSUMER_LAG_SQL,
    "unmatched_orders": UNMATCHED_ORDERS_SQL,
    "address_versions": ADDRESS_VERSIONS_SQL,
    "address_table_as_of": ADDRESS_TABLE_AS_OF_SQL,
    "order_join_incremental": ORDER_JOIN_INCREMENTAL_SQL,
    "late_order_address_mismatch": LATE_ORDER_ADDRESS_MISMATCH_SQL,
    "topic_subscribe": TOPIC_SUBSCRIBE_SQL,
    "stream_source": STREAM_SOURCE_SQL,
    "partition_scan": PARTITION_SCAN_SQL,
    "topic_sink": TOPIC_SINK_SQL,
    "string_decode": STRING_DECODE_SQL,
    "string_encode": STRING_ENCODE_SQL,
    "partition_next_offsets": PARTITION_NEXT_OFFSETS_SQL,
    "predicate_filter": PREDICATE_FILTER_SQL,
    "custom_joiner_join": CUSTOM_JOINER_JOIN_SQL,
    "copy_stream_log_streaming": COPY_STREAM_LOG_SQL,
    "filter_stream_log_streaming": FILTER_STREAM_LOG_SQL,
    "changelog_table_streaming": ADDRESS_TABLE_SQL,
    "stream_table_join_streaming": ORDER_ADDRESS_JOIN_SQL,
    "test_consumer_streaming": TEST_AUDIT_LINES_SQL,
    "record_audit_log": TEST_AUDIT_LINES_SQL,
    "string_serde": STREAM_LOG_TEXT_SQL,
    "stream_copy": COPY_STREAM_LOG_SQL,
    "stream_filter": FILTER_STREAM_LOG_SQL,
    "changelog_table": ADDRESS_TABLE_SQL,
    "stream_table_join": ORDER_ADDRESS_JOIN_SQL,
    "resume_from_offsets": RESUME_FROM_OFFSETS_SQL,
    "positions_at_time": OFFSETS_FOR_TIME_SQL,
    "copy_stream_log_job": COPY_STREAM_LOG_SQL,
    "filter_stream_log_job": FILTER_STREAM_LOG_SQL,
    "order_address_join_job": ORDER_ADDRESS_JOIN_SQL,
    "test_consumer_job": TEST_CONSUMER_JOB_SQL,
    "address_table_job": ADDRESS_TABLE_SQL,
}
