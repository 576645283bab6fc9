"""Reading topic tables, in batch and as streams.

A landed topic is a Parquet table of :data:`RAW_SCHEMA` rows. The batch reader
is a plain ``spark.read.parquet``; the stream reader is Spark's file source with
the envelope schema given up front, so nothing is inferred per micro-batch.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.functions.text import decode_utf8
from tidelog.sources.envelope import (
    COMMIT_SCHEMA,
    COMMITS_TABLE,
    POSITIONS_SCHEMA,
    RAW_SCHEMA,
    RECORD_ID,
    TOPIC_TABLES,
)


def topic_path(base_dir: str, topic: str) -> str:
    """Path of the landed table of ``topic`` under ``base_dir``."""
    return os.path.join(base_dir, TOPIC_TABLES.get(topic, topic) + ".parquet")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of one topic table: a file, a topic folder, or a folder of files at any depth.

    A topic folder has a sub-folder ``partition=N`` for each partition, which
    gives the rows their partition and lets a filter on it skip folders. They
    may lie in folders ``run=N``, one for each run of the job that writes them.
    """
    return _in_layout(spark, spark.read, path).parquet(path).select(*RAW_SCHEMA.fieldNames())


def read_topic(spark: SparkSession, base_dir: str, topic: str) -> DataFrame:
    return read_records(spark, topic_path(base_dir, topic))


def read_commits(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(COMMIT_SCHEMA).parquet(path)


def read_commit_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_commits(spark, os.path.join(base_dir, COMMITS_TABLE + ".parquet"))


def read_records_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of a landed topic table.

    ``path`` is a topic folder, a folder of Parquet files, or one Parquet
    file; the file source only accepts folders, so a single file is read
    through its folder with a name filter. New files dropped into the folder are picked up by
    later micro-batches.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet") and not _is_folder(spark, path):
        folder, name = os.path.split(path)
        return reader.schema(RAW_SCHEMA).option("pathGlobFilter", name).parquet(folder)
    return _in_layout(spark, reader, path).parquet(path).select(*RAW_SCHEMA.fieldNames())


def _in_layout(spark: SparkSession, reader, path: str):
    """The reader with the schema and options for the way ``path`` is laid out."""
    names = _names(spark, path)
    if any(name.startswith("run=") for name in names):
        return reader.schema(T.StructType([*RAW_SCHEMA.fields, T.StructField("run", T.IntegerType())]))
    reader = reader.schema(RAW_SCHEMA)
    # The output of a stream that writes by partition may have no partition yet.
    if any(name.startswith("partition=") or name == "_spark_metadata" for name in names):
        return reader
    return reader.option("recursiveFileLookup", "true")


def _names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in the folder ``path``; none for a file."""
    if not _is_folder(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def end_positions(spark: SparkSession, path: str, topic: str) -> DataFrame:
    """Each partition's end, from the statistics of the topic folder ``path``.

    No record is read: Spark takes the largest offsets from the footers of the
    Parquet files. Output: topic, partition, next_offset.
    """
    # A session of its own, as the settings hold for all reads of a session.
    session = spark.newSession()
    session.conf.set("spark.sql.sources.useV1SourceList", "")
    session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    folders = [c for c in ("run", "partition") if any(n.startswith(f"{c}=") for n in _folder_levels(spark, path))]
    if "partition" not in folders:
        raise ValueError(f"{path} has no folder for each partition")
    ends = largest_offsets(session, path, folders).collect()
    last: dict[int, int] = {}
    for row in ends:
        last[row["partition"]] = max(row["last"], last.get(row["partition"], row["last"]))
    return spark.createDataFrame([(topic, p, o + 1) for p, o in sorted(last.items())], POSITIONS_SCHEMA)


def largest_offsets(session: SparkSession, path: str, folders: list[str]) -> DataFrame:
    """The largest offset in each folder. All folder levels are grouped by, or Spark would read the records."""
    # The schema comes from the files, as Spark looks statistics up by a column's place there.
    return session.read.parquet(path).groupBy(*folders).agg(F.max("offset").alias("last"))


def _folder_levels(spark: SparkSession, path: str) -> list[str]:
    """The names in ``path`` and in its folders of runs."""
    names = _names(spark, path)
    runs = [name for name in names if name.startswith("run=")]
    return names + [name for run in runs for name in _names(spark, os.path.join(path, run))]


def dedup_records(records: DataFrame) -> DataFrame:
    """One row per record: rows equal in (topic, partition, offset) are copies.

    Copies are equal in every column, so which copy survives does not matter.
    In batch this is a hash aggregate with a map-side combine; on a stream it
    keeps the seen record ids in the state store (no watermark, so a copy that
    lands much later is still recognised).
    """
    return records.dropDuplicates(RECORD_ID)


def decode_records(records: DataFrame, headers: bool = False) -> DataFrame:
    """Binary envelope -> text envelope (key, value decoded as UTF-8)."""
    cols = [
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
    ]
    if headers:
        cols.append("headers")
    return records.select(*cols)


def stream_source(records: DataFrame) -> DataFrame:
    """Open a topic as an event stream: every record once, decoded.

    Works on a batch DataFrame (a replay) and on a streaming one alike.
    Repeated keys, null keys and values, tombstones and late timestamps are
    all kept: this is an event stream, not a table.
    """
    return decode_records(dedup_records(records))


def partition_scan(records: DataFrame, partitions: Iterable[int]) -> DataFrame:
    """Read only the named partitions of a topic, from each one's first record.

    The partition predicate is applied before anything else, so it reaches the
    Parquet scan (and prunes folders when the table is laid out by partition).
    """
    wanted = sorted({int(p) for p in partitions})
    return stream_source(records.where(F.col("partition").isin(wanted)))
