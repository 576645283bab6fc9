"""Consumer positions: resume points, commits, lag and incremental reads.

A position is the next offset to read in a topic partition. Positions tables
have one row per topic partition (and group), so their size is set by the
partition count and the number of groups, never by the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.functions.text import utc_timestamp
from tidelog.operators.smalljoin import broadcast_if_small

TP = ["topic", "partition"]


def next_offsets(records: DataFrame) -> DataFrame:
    """Each partition's resume position: its largest offset plus one.

    Offsets have gaps and may start far above zero, so this is not a row
    count. Copies change nothing. Output: topic, partition, next_offset.
    """
    return records.groupBy(*TP).agg((F.max("offset") + 1).alias("next_offset"))


def committed_positions(commits: DataFrame) -> DataFrame:
    """Fold a commit history into each group's current position.

    Per (group_id, topic, partition) the latest commit wins: greatest
    commit_timestamp, then largest next_offset. A later lower position (a
    reset) still wins. Output: group_id, topic, partition, next_offset,
    commit_timestamp.
    """
    return (
        commits.groupBy("group_id", *TP)
        .agg(
            F.max_by(
                F.struct("next_offset", "commit_timestamp"),
                F.struct("commit_timestamp", "next_offset"),
            ).alias("w")
        )
        .select("group_id", *TP, "w.next_offset", "w.commit_timestamp")
    )


def group_positions(commits: DataFrame, group_id: str, topics: list[str] | None = None) -> DataFrame:
    """Current positions of one group (exact, case-sensitive id)."""
    c = commits.where(F.col("group_id") == F.lit(group_id))
    if topics is not None:
        c = c.where(F.col("topic").isin(list(topics)))
    return committed_positions(c).select(*TP, "next_offset")


# Partitions whose positions are written out as a filter.
MAX_FILTERED_PARTITIONS = 2000


def _any(conditions: list[Column]) -> Column:
    """Whether one of the conditions holds, as a balanced tree: a long chain would be too deep to plan."""
    while len(conditions) > 1:
        pairs = [conditions[i : i + 2] for i in range(0, len(conditions), 2)]
        conditions = [pair[0] | pair[1] if len(pair) > 1 else pair[0] for pair in pairs]
    return conditions[0] if conditions else F.lit(False)


def past_positions(positions: dict[str, dict[int, int]], missing: str = "earliest") -> Column:
    """Whether a record lies at or past its partition's position, as a filter that reaches the scan.

    ``positions`` gives the next offset by topic and partition. Files and row
    groups that hold earlier offsets only are then not read.
    """
    topic, partition, offset = F.col("topic"), F.col("partition"), F.col("offset")
    past = [
        (topic == t) & (partition == p) & (offset >= n) for t, by_partition in positions.items() for p, n in by_partition.items()
    ]
    if missing == "earliest":
        past += [(topic == t) & ~partition.isin(list(by_partition)) for t, by_partition in positions.items()]
        past.append(~topic.isin(list(positions)) if positions else F.lit(True))
    return _any(past)


def read_past_positions(records: DataFrame, positions: DataFrame, missing: str = "earliest") -> DataFrame:
    """Records at or past their partition's position.

    ``missing`` says where a partition without a position starts:
    ``"earliest"`` reads it from its first record, ``"latest"`` reads nothing
    (a new consumer group starts at the end of the log). There is one position
    for each topic partition.
    """
    if missing not in ("earliest", "latest"):
        raise ValueError(f"unknown start {missing!r}")
    few = positions.select(*TP, "next_offset").limit(MAX_FILTERED_PARTITIONS + 1).collect()
    if len(few) <= MAX_FILTERED_PARTITIONS:
        known: dict[str, dict[int, int]] = {}
        for row in few:
            known.setdefault(row["topic"], {})[row["partition"]] = row["next_offset"]
        return records.where(past_positions(known, missing))
    pos = broadcast_if_small(positions.select(*TP, F.col("next_offset").alias("_pos")))
    if missing == "latest":
        return records.join(pos, TP, "inner").where(F.col("offset") >= F.col("_pos")).drop("_pos")
    return (
        records.join(pos, TP, "left")
        .where(F.col("_pos").isNull() | (F.col("offset") >= F.col("_pos")))
        .drop("_pos")
    )


def merge_positions(old: DataFrame, read: DataFrame) -> DataFrame:
    """Positions to save after reading ``read`` from ``old``.

    Per topic partition: the larger of the old position and the last offset
    read plus one. Partitions that gave nothing keep their old position, so
    idle partitions are never lost. Output: topic, partition, next_offset.
    """
    got = next_offsets(read.select(*TP, "offset")).withColumnRenamed("next_offset", "_read")
    return (
        old.select(*TP, F.col("next_offset").alias("_old"))
        .join(got, TP, "full")
        .select(*TP, F.greatest("_old", "_read").alias("next_offset"))
    )


def offsets_for_time(records: DataFrame, at) -> DataFrame:
    """Per partition, the first offset whose record time is at or after ``at``.

    As a partition's effective time is its running maximum timestamp, this is
    also the first offset whose effective time reaches ``at``. Partitions with
    no such record get their end position. Output: topic, partition,
    next_offset.
    """
    t = utc_timestamp(at)
    return (
        records.groupBy(*TP)
        .agg(
            F.min(F.when(F.col("timestamp") >= t, F.col("offset"))).alias("_first"),
            (F.max("offset") + 1).alias("_end"),
        )
        .select(*TP, F.coalesce("_first", "_end").alias("next_offset"))
    )


def consumer_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """How far each group's position lies behind the end of each partition.

    ``records`` holds the topics to measure (e.g. a union of topic tables);
    groups' commits for other topics or for partitions without records are
    left out. ``lag_offsets`` is ``max(0, end_offset - next_offset)``;
    ``pending_records`` counts distinct records at or past the position, which
    is smaller where offsets have gaps.
    """
    ids = records.select(*TP, "offset")
    ends = next_offsets(ids).withColumnRenamed("next_offset", "end_offset")
    positions = committed_positions(commits).select("group_id", *TP, "next_offset")
    # Each record counts once, for the last position at or before it. A group's
    # records are then those of its own position and of all later ones.
    cuts = positions.groupBy(*TP).agg(F.collect_set("next_offset").alias("_cuts"))
    at = F.array_max(F.filter("_cuts", lambda cut: cut <= F.col("offset")))
    counted = ids.distinct().join(broadcast_if_small(cuts), TP).select(*TP, at.alias("next_offset"), F.lit(1).alias("n"))
    steps = (
        counted.where(F.col("next_offset").isNotNull())
        .unionByName(positions.select(*TP, "next_offset", F.lit(0).alias("n")))
        .groupBy(*TP, "next_offset")
        .agg(F.sum("n").alias("n"))
    )
    later = Window.partitionBy(*TP).orderBy(F.desc("next_offset"))
    pending = steps.select(*TP, "next_offset", F.sum("n").over(later).alias("pending_records"))
    return (
        positions.join(ends, TP, "inner")
        .join(pending, [*TP, "next_offset"])
        .select(
            "group_id",
            *TP,
            "next_offset",
            "end_offset",
            F.greatest(F.lit(0).cast("long"), F.col("end_offset") - F.col("next_offset")).alias("lag_offsets"),
            "pending_records",
        )
    )


def position_history(commits: DataFrame) -> DataFrame:
    """Each group's positions as intervals, with resets to an earlier position flagged.

    Of commits with the same time the largest position counts. ``valid_to`` is
    null for the current position. Output: group_id, topic, partition,
    next_offset, valid_from, valid_to, is_reset.
    """
    counted = commits.groupBy("group_id", *TP, "commit_timestamp").agg(F.max("next_offset").alias("next_offset"))
    order = Window.partitionBy("group_id", *TP).orderBy("commit_timestamp")
    return counted.select(
        "group_id",
        *TP,
        "next_offset",
        F.col("commit_timestamp").alias("valid_from"),
        F.lead("commit_timestamp").over(order).alias("valid_to"),
        F.coalesce(F.col("next_offset") < F.lag("next_offset").over(order), F.lit(False)).alias("is_reset"),
    )
