"""The record envelope shared by every topic table.

Column names and types follow Spark's Kafka source, so the same operators run
on records landed as Parquet and on records read straight from a broker.
"""

from __future__ import annotations

from pyspark.sql import types as T

HEADER_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("key", T.StringType(), True),
            T.StructField("value", T.BinaryType(), True),
        ]
    ),
    True,
)

# Records as a broker reader delivers them: binary key and value.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
        T.StructField("headers", HEADER_TYPE, True),
    ]
)

# Decoded records with headers, as written to an output topic.
TEXT_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("headers", HEADER_TYPE, True),
    ]
)

# Rows of the stream-table join's output topic.
JOINED_SCHEMA = T.StructType([f for f in TEXT_SCHEMA.fields if f.name != "headers"])

# Binary records with headers, as written to an output topic.
BINARY_SCHEMA = T.StructType([f for f in RAW_SCHEMA.fields if f.name != "timestampType"])

# Saved positions.
POSITIONS_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("next_offset", T.LongType(), True),
    ]
)

# Ranges of offsets; both ends belong to them.
RANGES_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("first_offset", T.LongType(), True),
        T.StructField("last_offset", T.LongType(), True),
    ]
)

# Rows of a latest-value table (a null value is a delete when stored).
TABLE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
)

# Records set aside by validation.
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("bad_key", T.BooleanType(), True),
        T.StructField("bad_value", T.BooleanType(), True),
        T.StructField("no_timestamp", T.BooleanType(), True),
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)

# Orders the join drops, with the reason.
UNMATCHED_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("key", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("reason", T.StringType(), True),
    ]
)

# One audit line per consumed record.
AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# Identity of one record: rows equal here are copies of one record.
RECORD_ID = ["topic", "partition", "offset"]

# Decoded records, without and with headers.
TEXT_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]
TEXT_COLUMNS_WITH_HEADERS = TEXT_COLUMNS + ["headers"]

# Consumer position commits.
COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("next_offset", T.LongType(), True),
        T.StructField("metadata", T.StringType(), True),
        T.StructField("commit_timestamp", T.TimestampType(), True),
    ]
)

POSITION_COLUMNS = ["topic", "partition", "next_offset"]

# Topic name -> Parquet table name under which its records are landed.
TOPIC_TABLES = {
    "stream_log": "stream_log",
    "test": "test_log",
    "order": "order_log",
    "address": "address_log",
}
COMMITS_TABLE = "committed_offsets"
