"""Removing passages that repeat anywhere in the corpus, byte for byte.

A suffix array of the whole corpus would settle which strings of a given
length repeat, but no task can hold one. So the strings are sorted out first:

* Every string (window) has an anchor, the smallest hash of the grams in it.
  Equal windows have equal anchors, and neighbouring windows mostly share one,
  so they travel as runs of about 70 windows. Anchors that occur once are done.
* A run with the same bytes as another run repeats as a whole.
* What is left lies at the edges of repeated passages. The bytes of these runs
  are dealt out by anchor, and suffix arrays find their repeated windows.
* An anchor with very many different runs does not fit one task; its windows
  are counted by 128-bit hashes instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelog.llm.batches import read_in_small_batches
from tidelog.llm.stored import stored
from tidelog.llm.suffixes import repeated_factors

MIN_BYTES = 200
# Bytes of the grams whose hashes make anchors, as a power of two.
GRAM_BITS = 6
GRAM = 1 << GRAM_BITS
# Windows looked at in one step of a long text.
PLACE_BITS = 20
STEP = 1 << (PLACE_BITS - 1)
# Runs of one anchor that suffix arrays take, and runs in one array.
CROWD = 2_000
RUNS_PER_ARRAY = 10_000
# Rows that a task gathers before it passes them on.
ROWS_PER_FRAME = 50_000

_random = np.random.default_rng(20)
BYTE_HASHES = _random.integers(0, 1 << 63, 256, dtype=np.uint64)
MIXERS = _random.integers(0, 1 << 62, GRAM_BITS + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def anchored_runs(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of windows and anchor of each run of windows of ``length`` bytes."""
    if len(data) < length:
        return (np.zeros(0, dtype=np.int64),) * 2 + (np.zeros(0, dtype=np.uint64),)
    grams = BYTE_HASHES[data]
    for i in range(GRAM_BITS):
        grams = grams[: -(1 << i)] * MIXERS[i] + grams[1 << i :]
    grams = (grams ^ (grams >> np.uint64(31))) * MIXERS[GRAM_BITS]
    grams ^= grams >> np.uint64(33)
    # The place in the low bits makes the first of equal grams the smallest, so
    # equal windows of a periodic text are in different runs.
    places = np.uint64((1 << PLACE_BITS) - 1)
    low, width = (grams & ~places) | np.arange(len(grams), dtype=np.uint64), 1
    while width < length - GRAM + 1:
        step = min(width, length - GRAM + 1 - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    starts = np.concatenate([[0], np.flatnonzero(low[1:] != low[:-1]) + 1])
    return starts, np.diff(np.append(starts, len(low))), grams[low[starts] & places]


def _frame(found: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
    columns = ("row", "start", "windows", "anchor", "content")
    return pd.DataFrame({c: np.concatenate(x) for c, x in zip(columns, zip(*found, strict=True), strict=True)})


def _runs_of(length: int):
    from xxhash import xxh3_64_intdigest

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, waiting = [], 0
            for row, text in zip(batch["row"], batch["content"], strict=True):
                for at in range(0, len(text) - length + 1, STEP):
                    part = text[at : at + STEP + length - 1]
                    starts, windows, anchors = anchored_runs(np.frombuffer(part, dtype=np.uint8), length)
                    ends = (starts + windows + length - 1).tolist()
                    content = [xxh3_64_intdigest(part[a:b]) for a, b in zip(starts.tolist(), ends, strict=True)]
                    found.append(
                        (
                            np.full(len(starts), row), starts + at, windows,
                            anchors.view(np.int64), np.array(content, dtype=np.uint64).view(np.int64),
                        )
                    )
                    waiting += len(starts)
                    if waiting > ROWS_PER_FRAME:
                        yield _frame(found)
                        found, waiting = [], 0
            if found:
                yield _frame(found)

    return runs


def _cut(length: int):
    """The bytes of the runs asked for, or a hash of each window for crowded anchors."""
    from xxhash import xxh3_128_digest

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["row", "start", "anchor", "bytes", "digest"]
        for batch in batches:
            out = []
            for row, text, runs in zip(batch["row"], batch["content"], batch["runs"], strict=True):
                for run in runs:
                    at, end = run["start"], run["start"] + run["windows"]
                    if run["crowd"] <= CROWD:
                        out.append((row, at, run["anchor"], text[at : end + length - 1], None))
                    else:
                        out += [(row, i, None, None, xxh3_128_digest(text[i : i + length])) for i in range(at, end)]
                if len(out) > ROWS_PER_FRAME:
                    yield pd.DataFrame(out, columns=columns)
                    out = []
            yield pd.DataFrame(out, columns=columns)

    return cut


def _repeated_in_array(length: int, keep_one: bool):
    def find(runs: pd.DataFrame) -> pd.DataFrame:
        runs = runs.sort_values(["row", "start"], ignore_index=True)
        sizes = runs["bytes"].str.len().to_numpy()
        offsets = np.cumsum(sizes) - sizes
        run = np.repeat(np.arange(len(runs)), sizes - length + 1)
        within = np.arange(len(run)) - np.repeat(np.cumsum(sizes - length + 1) - (sizes - length + 1), sizes - length + 1)
        data = np.frombuffer(b"".join(runs["bytes"]), dtype=np.uint8)
        earlier, matched = repeated_factors(data, offsets[run] + within, length)
        hit = np.flatnonzero(earlier if keep_one else matched)
        at = runs["start"].to_numpy()[run[hit]] + within[hit]
        # Neighbouring windows of a run become one span.
        new = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (np.diff(run[hit]) != 0)])[: len(at)])
        last = np.append(new[1:], len(at))[: len(new)] - 1
        return pd.DataFrame({"row": runs["row"].to_numpy()[run[hit]][new], "start": at[new], "end": at[last] + length})

    return find


def repeated_spans(rows: DataFrame, length: int = MIN_BYTES, keep_one: bool = False) -> DataFrame:
    """Spans (``row``, ``start``, ``end``) covered by strings of ``length`` bytes that occur elsewhere.

    ``rows`` has ``row`` (a long for each text) and ``content`` (binary). Spans
    may touch or overlap. With ``keep_one`` the first occurrence of each string
    (by row, then place) gives no span.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    runs = stored(
        rows.mapInPandas(_runs_of(length), "row long, start int, windows int, anchor long, content long"), "passages"
    )
    # Stored, so that the join can split an anchor with very many runs.
    anchors = stored(runs.groupBy("anchor").count().where("count > 1").select("anchor"), "passages")
    runs = stored(runs.join(anchors, "anchor", "left_semi"), "passages")
    place = F.struct("row", "start", "windows")
    contents = stored(
        runs.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(place).alias("first")), "passages"
    )
    copied = contents.where("copies > 1").select("anchor", "content", "first")
    whole = runs.join(copied, ["anchor", "content"])
    if keep_one:
        whole = whole.where(place != F.col("first"))
    whole = whole.select("row", "start", (F.col("start") + F.col("windows") + length - 1).alias("end"))

    crowds = stored(contents.groupBy("anchor").agg(F.count("*").alias("crowd")).where("crowd > 1"), "passages")
    asked = contents.join(crowds, "anchor").select("first.*", "anchor", "crowd")
    asked = asked.groupBy("row").agg(F.collect_list(F.struct("start", "windows", "anchor", "crowd")).alias("runs"))
    pieces = stored(
        rows.dropDuplicates(["row"]).join(asked, "row").mapInPandas(
            _cut(length), "row long, start int, anchor long, bytes binary, digest binary"
        ),
        "passages",
    )
    arrays = max(1, pieces.where("bytes is not null").count() // RUNS_PER_ARRAY)
    edges = (
        pieces.where("bytes is not null")
        .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(arrays)))
        .applyInPandas(_repeated_in_array(length, keep_one), "row long, start int, end int")
    )
    windows = pieces.where("digest is not null").select("row", "start", "digest")
    place = F.struct("row", "start")
    shared = windows.groupBy("digest").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1")
    crowded = windows.join(shared, "digest")
    if keep_one:
        crowded = crowded.where(place != F.col("first"))
    crowded = crowded.select("row", "start", (F.col("start") + length).alias("end"))
    return whole.unionByName(edges).unionByName(crowded)


# Bytes of a text whose spans one task joins, as a power of two.
JOIN_BITS = 16


def joined(spans: DataFrame) -> DataFrame:
    """Spans that touch or overlap as one, where they start in the same part of a text.

    A long text of one character has a span for every byte.
    """
    part = Window.partitionBy("row", F.shiftright("start", JOIN_BITS)).orderBy("start")
    before = F.max("end").over(part.rowsBetween(Window.unboundedPreceding, -1))
    apart = spans.withColumn("apart", F.coalesce(F.col("start") > before, F.lit(True)))
    numbered = apart.withColumn("span", F.count_if("apart").over(part.rowsBetween(Window.unboundedPreceding, 0)))
    by_span = numbered.groupBy("row", F.shiftright("start", JOIN_BITS), "span")
    return by_span.agg(F.min("start").alias("start"), F.max("end").alias("end")).select("row", "start", "end")


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans with those that touch or overlap joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc, text, spans in zip(batch["id"], batch["content"], batch["spans"], strict=True):
            gone = merged([(s["start"], s["end"]) for s in spans]) if spans is not None else []
            edges = [0, *(x for span in gone for x in span), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            rows.append((doc, len(text), kept, [{"start": a, "end": b} for a, b in gone]))
        yield pd.DataFrame(rows, columns=["id", "n_bytes", "kept", "removed"])


def remove_repeats(
    docs: DataFrame, length: int = MIN_BYTES, keep_one: bool = False, id_col: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Take out every byte covered by a string of ``length`` bytes that occurs elsewhere.

    Texts are UTF-8 bytes; matches lie within one document each, and may be in
    the same one. Returns the id, ``n_bytes``, ``kept`` (the bytes left) and
    ``removed`` (the spans taken out, in order). With ``keep_one`` one
    occurrence of each string stays. A null text counts as empty. Repeated rows
    are copies of each other, and as rows are told apart by a hash of id and
    text, ``keep_one`` treats rows with equal ids and texts alike.
    """
    read_in_small_batches(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()
    content = F.coalesce(docs[text], F.lit("")).cast("binary")
    rows = docs.select(docs[id_col].alias("id"), F.xxhash64(docs[id_col], docs[text]).alias("row"), content.alias("content"))
    spans = repeated_spans(rows.select("row", "content"), length, keep_one)
    spans = joined(spans).groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return (
        rows.join(spans, "row", "left")
        .select("id", "content", "spans")
        .mapInPandas(_remove, f"id {id_type}, n_bytes long, kept binary, removed array<struct<start int, end int>>")
        .withColumnRenamed("id", id_col)
    )
