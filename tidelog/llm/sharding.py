"""Shards of near-equal byte size that keep equal texts together.

Groups of equal texts are indivisible, so a hash of the text would balance
badly when groups differ in size. The groups are dealt by Karmarkar-Karp
differencing instead: a *partial partition* is a vector with one sum for each
shard; the two partial partitions with the largest spread are combined, one in
ascending and one in descending order, until a single one is left.

One task differences a bounded number of partial partitions. Its result is
again a partial partition, so the tasks' results are differenced in the same
way one level up, in as many levels as the number of groups needs.
"""

from __future__ import annotations

import heapq
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelog.llm.stored import stored

# Partial partitions that one task combines.
NODES_PER_TASK = 20_000
# Rows of a shard that one task numbers.
ROWS_PER_CHUNK = 20_000
# Bytes that a record takes besides its text.
RECORD_OVERHEAD = 16


def difference(parts: np.ndarray) -> np.ndarray:
    """Combine the rows of ``parts`` (one sum per shard each) into one partition.

    Returns the shard of each entry, in the shape of ``parts``; the entries of
    one row all go to different shards.
    """
    n, shards = parts.shape
    order = np.argsort(parts, axis=1, kind="stable")
    sums = list(np.take_along_axis(parts, order, axis=1))
    heap = [(int(s[0] - s[-1]), i) for i, s in enumerate(sums)]
    heapq.heapify(heap)
    merged = []
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        total = sums[a] + sums[b][::-1]
        ascending = np.argsort(total, kind="stable")
        total = total[ascending]
        sums[a] = sums[b] = None
        heapq.heappush(heap, (int(total[0] - total[-1]), len(sums)))
        sums.append(total)
        merged.append((a, b, ascending))
    # From the last partition back to the rows: where each sorted entry ended up.
    place = {len(sums) - 1: np.arange(shards)}
    for node in range(len(sums) - 1, n - 1, -1):
        a, b, ascending = merged[node - n]
        shard = np.empty(shards, dtype=np.int64)
        shard[ascending] = place.pop(node)
        place[a], place[b] = shard, shard[::-1]
    out = np.empty_like(order)
    np.put_along_axis(out, order, np.stack([place[i] for i in range(n)]), axis=1)
    return out


def _difference_nodes(shards: int):
    def combine(key, rows: pd.DataFrame) -> pd.DataFrame:
        nodes, row = np.unique(rows["node"].to_numpy(), return_inverse=True)
        parts = np.zeros((len(nodes), shards), dtype=np.int64)
        part = rows["part"].to_numpy()
        parts[row, part] = rows["bytes"].to_numpy()
        return rows.assign(parent=key[0], parent_part=difference(parts)[row, part])

    return combine


def assign_groups(groups: DataFrame, shards: int, nodes_per_task: int = NODES_PER_TASK) -> DataFrame:
    """The shard of every group: (node, bytes) rows with unique nodes -> (node, shard)."""
    nodes = groups.select("node", F.lit(0).alias("part"), "bytes")
    left = groups.count()
    levels = []
    while True:
        parents = max(1, -(-left // nodes_per_task))
        level = stored(
            nodes.withColumn("parent", F.pmod(F.xxhash64("node", F.lit(len(levels))), F.lit(parents)))
            .groupBy("parent")
            .applyInPandas(
                _difference_nodes(shards), "node long, part int, bytes long, parent long, parent_part int"
            ),
            "sharding",
        )
        levels.append(level)
        if parents == 1:
            break
        nodes = level.groupBy("parent", "parent_part").agg(F.sum("bytes").alias("bytes"))
        nodes = nodes.select(F.col("parent").alias("node"), F.col("parent_part").alias("part"), "bytes")
        left = parents

    def follow(lower: DataFrame, upper: DataFrame) -> DataFrame:
        up = upper.select(
            F.col("node").alias("parent"), F.col("part").alias("parent_part"),
            F.col("parent").alias("above"), F.col("parent_part").alias("above_part"),
        )
        return lower.join(up, ["parent", "parent_part"]).select(
            "node", F.col("above").alias("parent"), F.col("above_part").alias("parent_part")
        )

    first = levels[0].select("node", "parent", "parent_part")
    return reduce(follow, levels[1:], first).select("node", F.col("parent_part").alias("shard"))


def shard_by_bytes(docs: DataFrame, shards: int, text: str = "text") -> DataFrame:
    """Add ``size`` (UTF-8 bytes of the text plus 16) and ``shard`` (0 to ``shards`` - 1).

    Rows with equal texts share a shard; a null text counts as empty. A group
    larger than the mean shard fills one alone and the others stay balanced.
    Columns of these names in ``docs`` are replaced. An empty table stays empty.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    docs = docs.drop("size", "shard", "node").withColumns(
        {"size": (F.octet_length(whole) + RECORD_OVERHEAD).cast("long"), "node": F.xxhash64(whole)}
    )
    groups = stored(docs.groupBy("node").agg(F.sum("size").alias("bytes")), "sharding")
    return docs.join(assign_groups(groups, shards), "node").drop("node")


def number_slots(rows: DataFrame, order: list[str], rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Add ``slot``, gapless from 0 in each ``shard``.

    A shard is numbered in chunks (by a hash of ``order``), each by one task,
    and a chunk starts where the ones before it end. Repeated rows get slots
    of their own.
    """
    rows = stored(rows.drop("slot"), "slots")
    chunks = max(1, -(-rows.groupBy("shard").count().agg(F.max("count")).first()[0] // rows_per_chunk)) if rows.head(1) else 1
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64(*order), F.lit(chunks)))
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "chunk").count().select(
        "shard", "chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("chunk_start")
    )
    place = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy(*order))
    return (
        rows.withColumn("place", place)
        .join(starts, ["shard", "chunk"])
        .withColumn("slot", F.col("chunk_start") + F.col("place") - 1)
        .drop("chunk", "chunk_start", "place")
    )
