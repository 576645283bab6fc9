"""Homomorphic fingerprints of documents as multisets of paragraphs.

Long paragraphs are cut after each sentence, and after ``PIECE_CHARS`` characters
without an end of sentence, so that an edit leaves most pieces of even a single
paragraph as they were. Below, "paragraph" means such a piece.

Each paragraph is hashed to a wide vector of bits and a document's fingerprint
is the sum of its paragraphs' vectors, modulo a power of two. The order of the
paragraphs does not matter, and a paragraph can be put in or taken out without
reading the rest. Read as sums of +1 and -1, two fingerprints also tell how
alike the documents are.

All of it is column expressions. Four counters of 14 bits, each with a spare
bit for its carry, share a long, so that one addition serves four of them.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.operators.smalljoin import broadcast_if_small

COUNTER_BITS = 14
LANE = COUNTER_BITS + 1
LANES = 4
ONES = sum(1 << (LANE * i) for i in range(LANES))
KEEP = sum(((1 << COUNTER_BITS) - 1) << (LANE * i) for i in range(LANES))
# Hashes per paragraph, each giving LANE * LANES = 60 counters.
SEEDS = (11, 23, 37, 53)
WORDS = LANE * len(SEEDS)

# Longest piece of a paragraph, the marks that end a sentence, and the pieces; an empty line is one.
PIECE_CHARS = 64
SENTENCE_ENDS = ".!?;。！？；"
# What is neither a mark nor the end of a line. Java matches a class with more than two characters
# beyond Latin-1 many times slower than several classes of two.
WITHIN = r"[[^\n.!?;]&&[^。！]&&[^？；]]"
PIECE = rf"{WITHIN}{{1,{PIECE_CHARS}}}+[{SENTENCE_ENDS}]*+|[{SENTENCE_ENDS}]++|(?<![^\n])(?![^\n])"

# Rows whose neighbours one task looks up, and the most blocks of them.
ROWS_PER_BLOCK = 5_000
MAX_BLOCKS = 10_000


def paragraph_hashes(text: Column) -> Column:
    """For each paragraph of the text, one hash for each seed; a null text counts as empty."""
    paragraphs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECE), F.lit(0))
    return F.transform(paragraphs, lambda p: F.array(*[F.xxhash64(F.lit(s), p) for s in SEEDS]))


def _bits(hashes: Column, word: int) -> Column:
    return F.shiftrightunsigned(hashes[word // LANE], word % LANE).bitwiseAND(F.lit(ONES))


def vector(hashes: Column) -> Column:
    """The number of paragraphs, then ``WORDS`` longs of counters, from :func:`paragraph_hashes`.

    Store the hashes in a column of their own first, or each counter word
    computes them anew.
    """

    def total(word: int) -> Column:
        return F.aggregate(hashes, F.lit(0).cast("long"), lambda acc, h: (acc + _bits(h, word)).bitwiseAND(F.lit(KEEP)))

    return F.array(F.size(hashes).cast("long"), *[total(w) for w in range(WORDS)])


def insert(fingerprint: Column, more: Column) -> Column:
    """The fingerprint with the paragraphs of ``more`` put in."""
    return F.zip_with(
        F.transform(fingerprint, lambda x, i: F.struct(x.alias("x"), i.alias("i"))),
        more,
        lambda a, b: F.when(a["i"] == 0, a["x"] + b).otherwise((a["x"] + b).bitwiseAND(F.lit(KEEP))),
    )


def delete(fingerprint: Column, less: Column) -> Column:
    """The fingerprint with the paragraphs of ``less`` taken out."""
    spare = ONES << COUNTER_BITS
    return F.zip_with(
        F.transform(fingerprint, lambda x, i: F.struct(x.alias("x"), i.alias("i"))),
        less,
        lambda a, b: F.when(a["i"] == 0, a["x"] - b).otherwise((a["x"] + F.lit(spare) - b).bitwiseAND(F.lit(KEEP))),
    )


def as_text(fingerprint: Column) -> Column:
    """The fingerprint as hexadecimal digits."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), LANE, "0")), "")


def signed(fingerprint: Column) -> Column:
    """The counters as sums of +1 and -1 over the paragraphs."""
    half = 1 << COUNTER_BITS

    def counters(word: Column) -> Column:
        def one(lane: int) -> Column:
            count = F.shiftright(word, LANE * lane).bitwiseAND(F.lit(half - 1))
            return ((count * 2 - fingerprint[0] + half).bitwiseAND(F.lit(2 * half - 1)) - half).cast("double")

        return F.array(*[one(lane) for lane in range(LANES)])

    return F.flatten(F.transform(F.slice(fingerprint, 2, WORDS), counters))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def likeness(a: Column, b: Column) -> Column:
    """How alike two documents are, from 0 to 1, by their :func:`signed` fingerprints.

    This estimates the cosine of their paragraph counts, to about 0.07.
    """
    size = F.sqrt(_dot(a, a) * _dot(b, b))
    cosine = F.when(size > 0, _dot(a, b) / size).otherwise(0.0)
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), cosine)))


def fingerprints(docs: DataFrame, text: str = "text", to: str = "fingerprint") -> DataFrame:
    """Add the fingerprint vector of each text as column ``to``."""
    return docs.withColumn("_hashes", paragraph_hashes(F.col(text))).withColumn(to, vector(F.col("_hashes"))).drop("_hashes")


def with_next(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each text and add the next document's text and fingerprint.

    Returns the id, ``text``, ``fingerprint``, ``next_text`` and
    ``next_fingerprint``. The next document has the next smaller id; after the
    smallest comes the largest. Null ids count as smallest, and rows that share
    an id follow each other by text. The documents are sorted in blocks of
    neighbouring ids, and only the first text of each block is copied to the
    block before it.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    stats = rows.agg(F.count("*").alias("n"), F.min("id").alias("least")).first()
    blocks = min(MAX_BLOCKS, max(1, stats["n"] // ROWS_PER_BLOCK))
    cuts = rows.agg(F.percentile_approx("id", [i / blocks for i in range(1, blocks)] or [0.5], 100 * blocks)).first()[0]
    cuts = sorted({float(x) for x in cuts or [] if blocks > 1 and float(x) > float(stats["least"])})
    rows = rows.withColumn("at", F.coalesce(F.col("id").cast("double"), F.lit(float("-inf"))))
    # Each cut is the id of a row, so no block is empty.
    rows = Bucketizer(splits=[float("-inf"), *(cuts or [0.0]), float("inf")], inputCol="at", outputCol="block").transform(rows)
    rows = rows.withColumn("block", F.col("block").cast("int") if cuts else F.lit(0)).drop("at")

    first_ids = rows.groupBy("block").agg(F.max("id").alias("id"))
    firsts = rows.join(
        broadcast_if_small(first_ids.withColumnsRenamed({"id": "first_id", "block": "first_block"})),
        (F.col("block") == F.col("first_block")) & F.col("id").eqNullSafe(F.col("first_id")),
        "left_semi",
    )
    after = firsts.groupBy("block").agg(F.max("text").alias("after_text"))
    after = fingerprints(after, "after_text", "after_fingerprint")
    after = after.withColumn("block", F.pmod(F.col("block") + 1, F.lit(len(cuts) + 1)))

    order = Window.partitionBy("block").orderBy(F.col("id").desc_nulls_last(), F.col("text").desc())
    # Fingerprints are made after the texts have been dealt out, so they do not travel.
    rows = fingerprints(rows.repartition("block"), "text")
    rows = rows.withColumns(
        {f"lead_{c}": F.lead(c).over(order) for c in ("text", "fingerprint")}
    ).join(broadcast_if_small(after), "block")
    return rows.select(
        F.col("id").alias(id_col),
        "text",
        "fingerprint",
        *[F.coalesce(f"lead_{c}", f"after_{c}").alias(f"next_{c}") for c in ("text", "fingerprint")],
    )


def half_replaced(text: Column, other: Column) -> Column:
    """The text with its last half (rounded down) replaced by as much of the start of ``other``."""
    half = F.floor(F.char_length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.char_length(text) - half), F.substring(other, F.lit(1), half))
