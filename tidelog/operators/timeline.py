"""Effective time of records: the running maximum timestamp of a partition.

A broker hands out a partition's records in offset order, and a consumer that
merges several inputs goes by the largest timestamp seen so far. A record's
*effective time* is therefore the largest timestamp among records of its own
table and partition with offset at or below its own.

A running maximum is an ordered scan, and the naive window
``max(ts) over (partition by topic, partition order by offset)`` puts a whole
topic partition into one task. Here the offsets are cut into fixed blocks:

1. each block's maximum (a partial aggregate; tiny output),
2. per partition, the maximum of all earlier blocks (a window over the block
   table, one row per block),
3. the running maximum inside each block (a window per block, bounded by the
   block size), combined with (2).

No task ever holds more than one block of one partition, however the rows are
spread over partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelog.operators.smalljoin import broadcast_if_small

# Offsets per block, as a power of two. A block holds at most this many
# distinct records, which bounds the work of one window task.
DEFAULT_BLOCK_BITS = 16


def _block(offset_col: str, block_bits: int):
    return F.shiftright(F.col(offset_col), block_bits)


def effective_time(
    records: DataFrame,
    *,
    partition_cols: tuple[str, ...] = ("topic", "partition"),
    offset_col: str = "offset",
    ts_col: str = "timestamp",
    out_col: str = "effective_ts",
    block_bits: int = DEFAULT_BLOCK_BITS,
    since: DataFrame | None = None,
    drop_copies: bool = False,
) -> DataFrame:
    """Add ``out_col``: the running max of ``ts_col`` per partition in offset order.

    ``since`` (optional; columns ``partition_cols`` + ``next_offset``) limits
    the output to records at or past those positions, while the maximum still
    covers every earlier record of the partition: earlier blocks contribute
    through the block table alone, so only blocks that hold wanted records are
    sorted.

    With ``drop_copies`` rows repeating the previous row's offset in the same
    partition are dropped. Copies of a record are equal in every column and
    meet in the same window, so this dedups without a shuffle of its own.
    """
    pcols = list(partition_cols)
    blk = "_block"
    block_max = (
        records.groupBy(*pcols, _block(offset_col, block_bits).alias(blk))
        .agg(F.max(ts_col).alias("_block_max"))
    )
    earlier = Window.partitionBy(*pcols).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    prior = block_max.select(*pcols, blk, F.max("_block_max").over(earlier).alias("_prior_max"))

    rows = records.withColumn(blk, _block(offset_col, block_bits))
    if since is not None:
        # Positions: one row per topic partition; broadcast behind a size check.
        pos = broadcast_if_small(since.select(*pcols, F.col("next_offset").alias("_since")))
        rows = (
            rows.join(pos, pcols, "left")
            .where(F.col("_since").isNull() | (F.col(blk) >= F.shiftright("_since", block_bits)))
        )
    in_block = (
        Window.partitionBy(*pcols, blk)
        .orderBy(offset_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rows = rows.withColumn("_run_max", F.max(ts_col).over(in_block))
    if drop_copies:
        by_offset = Window.partitionBy(*pcols, blk).orderBy(offset_col)
        rows = rows.withColumn("_prev", F.lag(offset_col).over(by_offset))
        rows = rows.where(F.col("_prev").isNull() | (F.col("_prev") != F.col(offset_col))).drop("_prev")
    if since is not None:
        rows = rows.where(F.col("_since").isNull() | (F.col(offset_col) >= F.col("_since"))).drop("_since")
    # The block table grows with the data (one row per block): merge join on
    # the keys the rows are already partitioned and sorted by, no broadcast.
    out = (
        rows.join(prior.hint("merge"), pcols + [blk], "left")
        .withColumn(out_col, F.greatest(F.col("_run_max"), F.col("_prior_max")))
        .drop(blk, "_run_max", "_prior_max")
    )
    return out
