"""Which records of a topic have landed: ranges of offsets per partition.

A position says how far a reader has come, but records also land late, below
it. Ranges tell exactly which offsets are there. They grow with the gaps of a
partition, not with its records.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.operators.smalljoin import broadcast_if_small
from tidelog.operators.timeline import DEFAULT_BLOCK_BITS

TP = ["topic", "partition"]
RANGE = [*TP, "first_offset", "last_offset"]


def _joined(ranges: DataFrame, by: list[str]) -> DataFrame:
    """Ranges that touch or overlap, as one."""
    in_order = Window.partitionBy(*by).orderBy("first_offset")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    apart = F.coalesce(F.col("first_offset") > F.max("last_offset").over(before) + 1, F.lit(True))
    return (
        ranges.withColumn("_apart", apart)
        .withColumn("_range", F.count_if("_apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*by, "_range")
        .agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"))
    )


# Offsets that fit the bits of a long, as a power of two.
WORD_BITS = 6


def _short_ranges(records: DataFrame) -> DataFrame:
    """The runs of consecutive offsets within each 64 offsets.

    The offsets of a word are gathered as its bits, where the records are read.
    """
    bit = F.expr(f"shiftleft(1L, int(offset & {2**WORD_BITS - 1}))")
    words = records.groupBy(*TP, F.shiftright("offset", WORD_BITS).alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    bits, start = F.col("_bits"), F.shiftleft("_word", WORD_BITS)
    firsts = bits.bitwiseAND(F.bitwise_not(F.shiftleft(bits, 1)))
    lasts = bits.bitwiseAND(F.bitwise_not(F.shiftrightunsigned(bits, 1)))

    def offsets(of: Column) -> Column:
        places = F.filter(F.sequence(F.lit(0), F.lit(2**WORD_BITS - 1)), lambda place: F.getbit(of, place) == 1)
        return F.transform(places, lambda place: start + place)

    runs = F.arrays_zip(offsets(firsts).alias("first_offset"), offsets(lasts).alias("last_offset"))
    return words.select(*TP, F.inline(runs).alias("first_offset", "last_offset"))


def offset_ranges(records: DataFrame, block_bits: int = DEFAULT_BLOCK_BITS) -> DataFrame:
    """The longest runs of consecutive offsets in each partition of ``records``.

    They are found within 64 offsets first, so that no single records are
    sorted. Output: topic, partition, first_offset, last_offset.
    """
    return merge_ranges(_short_ranges(records), block_bits=block_bits)


def merge_ranges(*ranges: DataFrame, block_bits: int = DEFAULT_BLOCK_BITS) -> DataFrame:
    """The union of tables of ranges, each as long as it can be.

    Ranges are joined within blocks of offsets. Only those that reach a block's
    edge can go on in the next one, so no task holds all ranges of a partition.
    """
    blocks = F.sequence(F.shiftright("first_offset", block_bits), F.shiftright("last_offset", block_bits))
    start = F.shiftleft("_block", block_bits)
    end = start + (2**block_bits - 1)
    pieces = reduce(DataFrame.unionByName, [r.select(*RANGE) for r in ranges]).withColumn("_block", F.explode(blocks))
    pieces = pieces.select(
        *TP, "_block",
        F.greatest("first_offset", start).alias("first_offset"),
        F.least("last_offset", end).alias("last_offset"),
    )
    joined = _joined(pieces, [*TP, "_block"])
    at_edge = (F.col("first_offset") == start) | (F.col("last_offset") == end)
    return joined.where(~at_edge).select(*RANGE).unionByName(_joined(joined.where(at_edge), TP).select(*RANGE))


def ranges_within(known: DataFrame, landed: DataFrame) -> DataFrame:
    """``known`` cut to what lies between the first and the last offset of ``landed`` in each partition."""
    span = landed.groupBy(*TP).agg(F.min("first_offset").alias("_from"), F.max("last_offset").alias("_to"))
    return (
        known.join(broadcast_if_small(span), TP)
        .select(
            *TP,
            F.greatest("first_offset", "_from").alias("first_offset"),
            F.least("last_offset", "_to").alias("last_offset"),
        )
        .where("first_offset <= last_offset")
    )


def _matched(records: DataFrame, ranges: DataFrame, how: str, block_bits: int) -> DataFrame:
    blocks = F.sequence(F.shiftright("first_offset", block_bits), F.shiftright("last_offset", block_bits))
    ranges = ranges.select(
        *[F.col(c).alias(f"_{c}") for c in RANGE], F.explode(blocks).alias("_block")
    )
    same = (
        (F.col("topic") == F.col("_topic"))
        & (F.col("partition") == F.col("_partition"))
        & (F.shiftright("offset", block_bits) == F.col("_block"))
        & F.col("offset").between(F.col("_first_offset"), F.col("_last_offset"))
    )
    return records.join(broadcast_if_small(ranges), same, how)


# Offsets per block in which a record is compared with ranges, as a power of two.
MATCH_BLOCK_BITS = 12


def covered(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Records whose offset lies in one of ``ranges``."""
    return _matched(records, ranges, "left_semi", MATCH_BLOCK_BITS)


def not_covered(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Records whose offset lies in none of ``ranges``."""
    return _matched(records, ranges, "left_anti", MATCH_BLOCK_BITS)


def new_records(records: DataFrame, landed: DataFrame, known: DataFrame) -> DataFrame:
    """Those of ``records`` that are not in ``known`` yet; ``landed`` are their own ranges.

    Records mostly land past all earlier ones. Then nothing is compared.
    """
    again = ranges_within(known, landed)
    return records if again.isEmpty() else not_covered(records, again)


def with_gaps(ranges: DataFrame) -> DataFrame:
    """Add ``missing_before``: the offsets between a range and the one before it, null for the first."""
    before = F.lag("last_offset").over(Window.partitionBy(*TP).orderBy("first_offset"))
    return ranges.withColumn("missing_before", F.col("first_offset") - before - 1)
