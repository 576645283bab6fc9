"""Options for reading and writing topics on a broker with Spark's Kafka source.

The Kafka connector jar is not bundled; these helpers only build the reader
and writer so that, with the connector on the classpath, the same operators
run on live topics. Records come out in the envelope of
:mod:`tidelog.sources.envelope` (``includeHeaders`` is on).
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.text import encode_utf8


def subscribe_options(
    bootstrap_servers: str,
    topics: Iterable[str],
    starting: str | Mapping[str, Mapping[int, int]] = "earliest",
    max_offsets_per_trigger: int | None = None,
    fail_on_data_loss: bool = True,
) -> dict[str, str]:
    """Options for reading all partitions of ``topics``.

    ``starting`` is ``"earliest"`` (an event stream read from its start),
    ``"latest"`` (a new consumer group), or explicit positions
    ``{topic: {partition: next_offset}}``. ``max_offsets_per_trigger`` caps a
    micro-batch (give both inputs of a join the same cap, or one runs ahead of
    the other). ``fail_on_data_loss=False`` lets a stream go on when retained
    records expired before it read them.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "includeHeaders": "true",
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    opts["startingOffsets"] = _positions_option(starting)
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    return opts


def assign_options(
    bootstrap_servers: str,
    partitions: Mapping[str, Iterable[int]],
    starting: str | Mapping[str, Mapping[int, int]] = "earliest",
) -> dict[str, str]:
    """Options for reading only the named partitions (no consumer group)."""
    assign = {t: sorted(int(p) for p in ps) for t, ps in partitions.items()}
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "assign": json.dumps(assign, sort_keys=True),
        "includeHeaders": "true",
        "startingOffsets": _positions_option(starting),
    }


def _positions_option(starting: str | Mapping[str, Mapping[int, int]]) -> str:
    if isinstance(starting, str):
        if starting not in ("earliest", "latest"):
            raise ValueError(f"unknown starting position {starting!r}")
        return starting
    return json.dumps(
        {t: {str(p): int(o) for p, o in sorted(ps.items())} for t, ps in starting.items()},
        sort_keys=True,
    )


def positions_to_starting(positions: DataFrame) -> dict[str, dict[int, int]]:
    """Saved positions (topic, partition, next_offset) -> ``startingOffsets``.

    The positions table has one row per topic partition, so it is small by
    construction; it is the only thing brought to the driver here.
    """
    out: dict[str, dict[int, int]] = {}
    for r in positions.select("topic", "partition", "next_offset").collect():
        out.setdefault(r["topic"], {})[int(r["partition"])] = int(r["next_offset"])
    return out


def read_kafka(spark: SparkSession, options: Mapping[str, str], stream: bool = True) -> DataFrame:
    reader = spark.readStream if stream else spark.read
    return reader.format("kafka").options(**options).load()


def to_kafka_rows(records: DataFrame) -> DataFrame:
    """Project decoded records onto what the Kafka sink takes.

    Only key, value and headers are kept: a leftover ``partition`` column would
    pin the output partition, and the sink takes no timestamp. The producer
    picks the partition from the key.
    """
    key = records["key"]
    value = records["value"]
    if dict(records.dtypes).get("key") == "string":
        key = encode_utf8(key)
    if dict(records.dtypes).get("value") == "string":
        value = encode_utf8(value)
    cols = [key.alias("key"), value.alias("value")]
    if "headers" in records.columns:
        cols.append(F.col("headers"))
    return records.select(*cols)


def write_kafka(records: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Send a batch of records to a topic of a broker."""
    writer = to_kafka_rows(records).write.format("kafka")
    writer.option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save()
