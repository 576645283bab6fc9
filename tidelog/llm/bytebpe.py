"""Byte-level BPE: texts to token ids and back.

A text is first split into pre-tokens by a pattern, then each one is merged by
rank. Long texts are cut into chunks that overlap, and the chunks are split in
parallel. A chunk may begin inside a pre-token, but soon its boundaries fall on
those of the chunk before it. Cut at such a boundary, the pieces can be encoded
on their own, and their ids joined are those of the whole text.
"""

from __future__ import annotations

import base64
from functools import cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.llm.batches import read_in_small_batches
from tidelog.llm.stored import stored

# How the supplied rank files split a text. No alternative looks further than
# one character past the white space or the pre-token that it matches.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 1 << 10
# Beyond this many characters the library's own splitting can run out of stack in white space.
SPLIT_HERE_CHARS = 1 << 17


@cache
def load_encoding(path: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoding of a file of ranks: a token in base 64 and its rank on each line."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(path, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def token_ids(text: str, path: str, pattern: str = SPLIT_PATTERN) -> list[int]:
    encoding = load_encoding(path, pattern)
    if len(text) <= SPLIT_HERE_CHARS:
        return encoding.encode_ordinary(text)
    pieces = (encoding._encode_single_piece(match.group()) for match in regex.finditer(pattern, text))
    return [token for piece in pieces for token in piece]


def encode(text: Column, path: str, pattern: str = SPLIT_PATTERN) -> Column:
    """The ids of a text as little-endian unsigned 32-bit integers; none for a null text."""

    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: np.array(token_ids(t or "", path, pattern), "<u4").tobytes())

    # Otherwise Spark encodes anew for each column made from the ids.
    return encoded.asNondeterministic()(text)


def decode(ids: Column, path: str) -> Column:
    """The bytes of ids made by :func:`encode`. They need not be whole characters if the ids are not a whole text's."""

    @F.pandas_udf("binary")
    def decoded(ids: pd.Series) -> pd.Series:
        encoding = load_encoding(path)
        return ids.map(lambda i: encoding.decode_bytes(np.frombuffer(i or b"", "<u4").tolist()))

    return decoded(ids)


def boundaries(text: str, start: int, pattern: str = SPLIT_PATTERN) -> list[int]:
    """Where a chunk that begins at ``start`` can be cut, as places in its document.

    The last two characters may belong to a longer match beyond the chunk. A
    piece that ended in white space would be split otherwise on its own.
    """
    ends = (match.end() for match in regex.finditer(pattern, text))
    return [start + end for end in ends if end <= len(text) - 2 and not text[end - 1].isspace()]


def cut_texts(texts: DataFrame, pattern: str, chunk_chars: int, overlap_chars: int) -> DataFrame:
    """The pieces (``place``, ``piece``) of each ``text``, which ``text_key`` identifies."""

    @F.pandas_udf("array<int>")
    def found(chunks: pd.Series, starts: pd.Series) -> pd.Series:
        return pd.Series([boundaries(text, start, pattern) for text, start in zip(chunks, starts)])

    last = F.char_length("text") - 1
    chunks = texts.select("text_key", "text", F.explode(F.sequence(F.lit(0), last, F.lit(chunk_chars))).alias("start"))
    width = F.lit(chunk_chars + overlap_chars)
    chunks = chunks.select("text_key", "start", F.col("text").substr(F.col("start") + 1, width).alias("chunk"))
    # Chunks of one text go to different tasks.
    split = chunks.repartition("text_key", "start").select("text_key", "start", found("chunk", "start").alias("ends"))
    # Only what lies in an overlap is compared.
    after, begin = F.col("start") + chunk_chars, F.col("start") + overlap_chars
    split = split.select(
        "text_key", "start",
        F.filter("ends", lambda end: end > after).alias("tail"),
        F.filter("ends", lambda end: end <= begin).alias("head"),
    )
    in_order = Window.partitionBy("text_key").orderBy("start")
    meet = F.array_min(F.array_intersect(F.lag("tail").over(in_order), "head"))
    cuts = split.select("text_key", "start", F.when(F.col("start") == 0, 0).otherwise(meet).alias("cut"))
    # Boundaries are known to be right as long as every chunk met the one before.
    # After one pre-token longer than an overlap, the rest stays in one piece.
    met = F.every(F.col("cut").isNotNull()).over(in_order)
    cuts = cuts.select("text_key", "cut", met.alias("met")).where("met")
    cuts = cuts.groupBy("text_key").agg(F.array_sort(F.collect_list("cut")).alias("cuts"))
    pieces = texts.join(cuts, "text_key").select("text_key", "text", "cuts", F.posexplode("cuts").alias("place", "cut"))
    following = F.coalesce(F.get("cuts", F.col("place") + 1), F.char_length("text"))
    return pieces.select("text_key", "place", F.col("text").substr(F.col("cut") + 1, following - F.col("cut")).alias("piece"))


def encode_documents(
    docs: DataFrame,
    path: str,
    *,
    text: str = "text",
    pattern: str = SPLIT_PATTERN,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Add ``ids``: the whole text's token ids as little-endian unsigned 32-bit integers.

    ``path`` is a file of ranks that every executor can open. A column ``ids``
    is replaced, all others stay. A null text counts as empty and has no ids.
    Rows are told apart by their texts only, so ids may be null or repeated;
    a long text that occurs many times is encoded once.
    """
    read_in_small_batches(docs.sparkSession)
    docs = docs.drop("ids")
    long = F.char_length(text) > chunk_chars
    short = docs.where(~F.coalesce(long, F.lit(False))).withColumn("ids", encode(F.col(text), path, pattern))
    key = F.sha2(text, 256)
    texts = docs.where(long).select(key.alias("text_key"), F.col(text).alias("text")).dropDuplicates(["text_key"])
    pieces = cut_texts(stored(texts, "long_texts"), pattern, chunk_chars, overlap_chars)
    encoded = pieces.repartition("text_key", "place").select("text_key", "place", encode(F.col("piece"), path, pattern).alias("part"))
    joined = F.aggregate(
        F.array_sort(F.collect_list(F.struct("place", "part"))), F.lit(b""), lambda ids, piece: F.concat(ids, piece["part"])
    )
    whole = encoded.groupBy("text_key").agg(joined.alias("long_ids"))
    rest = docs.where(long)
    rest = rest.join(whole, key == whole["text_key"]).select(*[rest[c] for c in docs.columns], F.col("long_ids").alias("ids"))
    return short.unionByName(rest)
