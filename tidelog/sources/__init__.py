"""Sources and sinks: landed topic tables, streams over them, Kafka options."""

from tidelog.sources.envelope import (
    AUDIT_SCHEMA,
    BINARY_SCHEMA,
    COMMIT_SCHEMA,
    HEADER_TYPE,
    JOINED_SCHEMA,
    POSITIONS_SCHEMA,
    RAW_SCHEMA,
    RECORD_ID,
    TEXT_COLUMNS,
    TABLE_SCHEMA,
    TEXT_COLUMNS_WITH_HEADERS,
    TEXT_SCHEMA,
    TOPIC_TABLES,
)
from tidelog.sources.sinks import (
    arrange_for_write,
    as_topic,
    encode_records,
    read_topic_folder,
    topic_stream_writer,
    write_topic,
)
from tidelog.sources.topics import (
    decode_records,
    dedup_records,
    partition_scan,
    read_commit_history,
    read_commits,
    read_records,
    read_records_stream,
    read_topic,
    stream_source,
    topic_path,
)

__all__ = [
    "AUDIT_SCHEMA",
    "BINARY_SCHEMA",
    "COMMIT_SCHEMA",
    "HEADER_TYPE",
    "JOINED_SCHEMA",
    "POSITIONS_SCHEMA",
    "RAW_SCHEMA",
    "RECORD_ID",
    "TEXT_COLUMNS",
    "TABLE_SCHEMA",
    "TEXT_COLUMNS_WITH_HEADERS",
    "TEXT_SCHEMA",
    "TOPIC_TABLES",
    "arrange_for_write",
    "as_topic",
    "decode_records",
    "dedup_records",
    "encode_records",
    "partition_scan",
    "read_commit_history",
    "read_commits",
    "read_records",
    "read_records_stream",
    "read_topic",
    "read_topic_folder",
    "stream_source",
    "topic_path",
    "topic_stream_writer",
    "write_topic",
]
