"""Writing topics as Parquet folders, one sub-folder per partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidelog.functions.text import encode_utf8


def as_topic(records: DataFrame, topic: str) -> DataFrame:
    """Rename records to ``topic``; every other column is kept as it is.

    Partition, offset and timestamp carry over: each output topic here is fed
    by one input topic with at most one row per input record, so positions
    stay unique and ordered without a shuffle.
    """
    cols = [F.lit(topic).alias("topic") if c == "topic" else F.col(c) for c in records.columns]
    return records.select(*cols)


def encode_records(records: DataFrame) -> DataFrame:
    """Text envelope -> binary envelope (key and value as UTF-8 bytes)."""
    cols = []
    for c in records.columns:
        if c in ("key", "value"):
            cols.append(encode_utf8(c).alias(c))
        else:
            cols.append(F.col(c))
    return records.select(*cols)


# Offsets per output file group, as a power of two.
WRITE_BLOCK_BITS = 20


def arrange_for_write(records: DataFrame, block_bits: int = WRITE_BLOCK_BITS, by: tuple[str, ...] = ()) -> DataFrame:
    """Cluster rows by (partition, offset block) and sort them by offset.

    Written straight after a shuffle, every task would put a file into every
    partition folder (tasks x partitions small files). Clustered this way a
    task writes one file per block it holds, the files of a partition cover
    disjoint offset ranges, and Parquet min/max statistics on ``offset`` let
    later reads from a position skip whole row groups.
    """
    block = F.shiftright(F.col("offset"), block_bits)
    keys = [F.col(c) for c in by] + [F.col("partition"), block]
    clustered = records.repartition(*keys)
    if records.isStreaming:
        # Streams cannot sort; each micro-batch's files are still clustered.
        return clustered
    return clustered.sortWithinPartitions(*by, "partition", "offset")


def write_topic(records: DataFrame, path: str, mode: str = "append") -> None:
    """Batch write of records as a topic folder, one sub-folder per partition."""
    arrange_for_write(records).write.mode(mode).partitionBy("partition").parquet(path)


def write_topic_once(records: DataFrame, path: str, mode: str = "append") -> None:
    """As :func:`write_topic`, with copies of a record dropped in the same shuffle.

    Each task gets a stretch of offsets that Spark cuts by size, so what it has
    to sort stays small however long a partition is.
    """
    once_each(records).write.mode(mode).partitionBy("partition").parquet(path)


def once_each(records: DataFrame) -> DataFrame:
    """Records without copies, in stretches of ascending partition and offset."""
    # The topic is left out here: if it is a constant, Spark would not see that copies are together already.
    stretches = records.repartitionByRange("partition", "offset")
    return stretches.dropDuplicates(["partition", "offset", "topic"]).sortWithinPartitions("partition", "offset")


def read_topic_folder(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a topic folder written by :func:`write_topic` or a topic stream sink.

    The schema is given, so an output with no rows yet reads as empty.
    """
    return spark.read.schema(schema).parquet(path)


def topic_stream_writer(records: DataFrame, path: str, checkpoint: str):
    """Streaming append of records to a topic folder (exactly-once file sink)."""
    return (
        arrange_for_write(records)
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("partition")
        .outputMode("append")
    )
