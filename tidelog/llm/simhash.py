"""SimHash near-duplicates within a few bits, missing none.

Fingerprints within the radius are found by covering locality-sensitive
hashing: each table compares the bits of one mask, and the masks are built so
that for any ``radius`` differing bits at least one mask has none of them.
A fingerprint alone under all masks has no neighbour. The others are linked by
meeting points instead of pairs: two fingerprints differ in at most two bits
exactly when some value is within one bit of both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.llm.batches import read_in_small_batches
from tidelog.llm.components import connected_components
from tidelog.llm.stored import stored

BITS = 64
SHINGLE_WORDS = 3
# The most bits that near-duplicates differ in; meeting points work for two.
RADIUS = 2
SEED = 42
# Shingles hashed in one step of a long text.
STEP = 100_000
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 if it has no word.

    Words are split at ASCII white space, with A-Z in lower case. Repeated
    shingles count each time. A text of fewer words is one shingle.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    starts, ends = starts[: len(words) - last].tolist(), ends[last:].tolist()
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(starts), STEP):
        spans = zip(starts[at : at + STEP], ends[at : at + STEP], strict=True)
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(starts)).tobytes(), "big")


def covering_masks(radius: int = RADIUS) -> list[int]:
    """Masks of 64 bits such that any ``radius`` bits are all outside one of them.

    Each bit gets a non-zero vector of ``radius`` + 1 binary digits, and each
    mask a non-zero vector too; a mask holds the bits whose vector has an odd
    number of ones in common with its own. Some vector is orthogonal to any
    ``radius`` others, so its mask leaves those bits out.
    """
    vectors = (1 << (radius + 1)) - 1
    return [
        sum(1 << bit for bit in range(BITS) if ((bit % vectors + 1) & mask).bit_count() % 2)
        for mask in range(1, vectors + 1)
    ]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def simhashes(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text: str = "text") -> Column:
    """The SimHash of the text column as a signed long."""
    read_in_small_batches(docs.sparkSession)

    @F.pandas_udf("long")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([_signed(simhash(t, shingle_words)) for t in texts], dtype="int64")

    return compute(docs[text])


def links(values: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all distinct ``fp`` values within ``RADIUS`` bits.

    Values that are linked directly or by others are connected; not every pair
    has an edge of its own.
    """
    masks = F.array(*[F.lit(_signed(m)) for m in covering_masks()])
    keys = values.select("fp", F.posexplode(masks).alias("table", "mask")).select(
        "fp", "table", F.col("fp").bitwiseAND(F.col("mask")).alias("key")
    )
    # Every value of a shared bucket, by its least and greatest: two rows of a
    # bucket are enough to know that it is shared.
    shared = keys.groupBy("table", "key").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low < high")
    close = keys.join(shared.select("table", "key"), ["table", "key"], "left_semi").select("fp").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << i)) for i in range(BITS)])
    points = close.select("fp", F.explode(flips).alias("flip")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("point")
    )
    points = stored(points, "simhash")
    least = points.groupBy("point").agg(F.min("fp").alias("b"), F.max("fp").alias("most")).where("b < most")
    return points.join(least.select("point", "b"), "point").select(F.col("fp").alias("a"), "b").where("a <> b").distinct()


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    id_col: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The near-duplicate group of every document: the id, ``fp`` and ``component_id``.

    Documents whose fingerprints differ in at most ``RADIUS`` bits are linked,
    and ``component_id`` is the smallest id that a document reaches over links.
    Texts without words (null, empty, white space) have fingerprint 0. Null ids
    are passed over as component ids unless there is no other. Repeated rows
    get one result each.
    """
    rows = stored(docs.select(docs[id_col].alias("id"), simhashes(docs, shingle_words, text).alias("fp")), "simhash")
    values = stored(rows.groupBy("fp").agg(F.min("id").alias("least")), "simhash")
    roots = connected_components(links(values.select("fp")))
    rooted = values.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "least", F.coalesce("root", "fp").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(groups, "root").select("fp", "component_id")
    return rows.join(named, "fp").select(F.col("id").alias(id_col), "fp", "component_id")
