"""What the order-address join job carries from one run to the next.

* **Progress**: for each partition of both topics the next offset to read and
  the largest timestamp so far, from which effective times go on.
* **Addresses**: the address records that an order still to come can meet.

Each run saves both under its number. Addresses are stored as changes, with a
snapshot now and then, so a run writes no more than it read. Progress is
written last: a run that failed before it is redone under the same number and
overwrites what it left.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.text import decode_utf8
from tidelog.operators.asof import asof_lookup
from tidelog.operators.join import Joiner
from tidelog.operators.smalljoin import broadcast_if_small
from tidelog.operators.timeline import effective_time
from tidelog.plans.state import committed_versions

ADDRESS, ORDER = 0, 1
SOURCE = ["side", "topic", "partition"]
PROGRESS_SCHEMA = "side int, topic string, partition int, next_offset long, max_ts timestamp"
ADDRESS_SCHEMA = "key string, value string, offset long, effective_ts timestamp"
ADDRESS_COLUMNS = ["key", "value", "offset", "effective_ts"]

# Runs between two snapshots of the addresses.
SNAPSHOT_EVERY = 20


def both_sides(orders: DataFrame, addresses: DataFrame) -> DataFrame:
    """Records of both topics with a ``side``."""
    columns = ["key", "value", "topic", "partition", "offset", "timestamp"]
    return addresses.select(F.lit(ADDRESS).alias("side"), *columns).unionByName(
        orders.select(F.lit(ORDER).alias("side"), *columns)
    )


def timed_after(records: DataFrame, progress: DataFrame) -> DataFrame:
    """Records that all lie past the progress, once each and decoded, with their effective time."""
    timed = effective_time(records, partition_cols=tuple(SOURCE), drop_copies=True)
    timed = timed.join(broadcast_if_small(progress.drop("next_offset")), SOURCE, "left")
    return decoded(timed.withColumn("effective_ts", F.greatest("effective_ts", "max_ts")))


def any_below(landed: DataFrame, progress: DataFrame) -> bool:
    """Whether a range of offsets begins before its partition's progress, or in a partition without any."""
    positions = progress.select("topic", "partition", "next_offset")
    late = landed.join(positions, ["topic", "partition"], "left").where("next_offset is null or first_offset < next_offset")
    return not late.isEmpty()


def decoded(timed: DataFrame) -> DataFrame:
    return timed.select(
        "side", decode_utf8("key").alias("key"), decode_utf8("value").alias("value"),
        "topic", "partition", "offset", "timestamp", "effective_ts",
    )


def advance(progress: DataFrame, records: DataFrame) -> DataFrame:
    """The progress after reading ``records``; partitions that gave nothing keep theirs."""
    read = records.groupBy(SOURCE).agg((F.max("offset") + 1).alias("next_offset"), F.max("timestamp").alias("max_ts"))
    return progress.unionByName(read).groupBy(SOURCE).agg(
        F.max("next_offset").alias("next_offset"), F.max("max_ts").alias("max_ts")
    )


def join_new_orders(orders: DataFrame, addresses: DataFrame, joiner: Joiner, topic: str) -> DataFrame:
    """Decoded, timed orders with the address in force for each."""
    orders = orders.where(F.col("key").isNotNull() & F.col("value").isNotNull()).drop("side", "topic")
    found = asof_lookup(orders, addresses, probe_time="effective_ts", out_col="address", keep_unkeyed=False)
    return found.where("address.value is not null").select(
        "key", joiner(F.col("value"), F.col("address.value")).alias("value"), F.lit(topic).alias("topic"),
        "partition", "offset", "timestamp",
    )


def still_needed(addresses: DataFrame, progress: DataFrame) -> DataFrame:
    """The address records that later orders can meet.

    No partition's next order is earlier than its largest timestamp. Of the
    addresses up to the smallest of these, only each key's last one counts.
    """
    low = progress.where(F.col("side") == ORDER).agg(F.min(F.unix_micros("max_ts"))).first()[0]
    if low is None:
        return addresses
    low = F.timestamp_micros(F.lit(low))
    later = F.when(F.col("effective_ts") > low, F.struct("effective_ts", "offset")).alias("later")
    last = F.max_by(F.struct("value", "offset", "effective_ts"), F.struct("effective_ts", "offset")).alias("last")
    kept = addresses.groupBy("key", later).agg(last)
    return kept.where("later is not null or last.value is not null").select("key", "last.*")


class JoinState:
    """Saved progress and addresses under ``path``, by run number."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _folder(self, kind: str) -> str:
        return os.path.join(self.path, kind)

    def latest(self) -> int | None:
        done = committed_versions(self.spark, self._folder("progress"))
        return done[-1] if done else None

    def progress(self, run: int | None) -> DataFrame:
        if run is None or run < 0:
            return self.spark.createDataFrame([], PROGRESS_SCHEMA)
        return self.spark.read.schema(PROGRESS_SCHEMA).parquet(os.path.join(self._folder("progress"), f"seq={run}"))

    def addresses(self, run: int | None) -> DataFrame:
        """The addresses after ``run``: the last snapshot and the changes since."""
        if run is None or run < 0:
            return self.spark.createDataFrame([], ADDRESS_SCHEMA)
        base = max(v for v in committed_versions(self.spark, self._folder("snapshots")) if v <= run)
        paths = [os.path.join(self._folder("snapshots"), f"seq={base}")]
        paths += [os.path.join(self._folder("changes"), f"seq={v}") for v in range(base + 1, run + 1)]
        return self.spark.read.schema(ADDRESS_SCHEMA).option("recursiveFileLookup", "true").parquet(*paths)

    def save(self, run: int, progress: DataFrame, changes: DataFrame, whole: bool = False) -> None:
        """Save the state after ``run``; with ``whole``, ``changes`` are all addresses there are."""
        # One row per topic partition. Read back, so that it is worked out once.
        pending = os.path.join(self._folder("pending"), f"seq={run}")
        progress.repartition(1).write.mode("overwrite").parquet(pending)
        progress = self.spark.read.schema(PROGRESS_SCHEMA).parquet(pending)
        changes = changes.where("key is not null").select(ADDRESS_COLUMNS)
        if whole or run % SNAPSHOT_EVERY == 0:
            known = changes if whole else self.addresses(run - 1).unionByName(changes)
            kind, rows = "snapshots", still_needed(known, progress)
        else:
            kind, rows = "changes", changes
        rows.write.mode("overwrite").parquet(os.path.join(self._folder(kind), f"seq={run}"))
        progress.coalesce(1).write.mode("overwrite").parquet(os.path.join(self._folder("progress"), f"seq={run}"))
