"""Stretches of a text that repeat themselves, word by word.

A *run* is a stretch of words with a period: words that far apart are equal,
and no neighbouring word carries the pattern on. Such loops come from broken
templates and from models that got stuck.

Runs are found in the order of their longest common prefixes. The places where
the same words start form classes: from the longest shared prefix down, classes
are united, each an ordered list of positions. Two positions that become
neighbours, no further apart than the prefix they share, are one period apart.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_LENGTH = 24
MIN_PERIODS = 3
RESULT = "runs array<struct<start: long, length: long, period: long>>, longest int, collapsed string"


def split_words(text: str | None) -> list[str]:
    """What lies between ASCII white space; none for a null text."""
    return [w.decode() for w in text.encode().split()] if text else []


def shared_starts(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose next ``least`` words (a power of two) occur elsewhere too, in suffix order.

    The second array holds how many words each one shares with the one after it.
    """
    n = len(words)
    _, code, counts = np.unique(words, return_inverse=True, return_counts=True)
    # A rank is the place in suffix order of the first of those that are equal so far.
    ranks = [np.append((np.cumsum(counts) - counts)[code], -1)]
    active, step, common = np.flatnonzero(counts[code] > 1), 1, np.empty(0, int)
    while len(active):
        if step == least:
            common = active
        rank = ranks[-1]
        following = rank[np.minimum(active + step, n)]
        order = np.lexsort((following, rank[active]))
        active, following = active[order], following[order]
        old, at = rank[active], np.arange(len(active))
        new_class = np.append(True, old[1:] != old[:-1])
        new_rank = new_class | np.append(True, following[1:] != following[:-1])
        ahead = np.maximum.accumulate(np.where(new_rank, at, 0)) - np.maximum.accumulate(np.where(new_class, at, 0))
        rank = rank.copy()
        rank[active] = old + ahead
        ranks.append(rank)
        active = active[~(new_rank & np.append(new_rank[1:], True))]
        step *= 2
    common = common[np.argsort(ranks[-1][common])]
    one, other = common[:-1], common[1:]
    shared = np.zeros(len(one), int)
    for level in range(len(ranks) - 1, -1, -1):
        shared += (ranks[level][one + shared] == ranks[level][other + shared]).astype(int) << level
    return common, shared


def new_neighbours(few: list[int], many: list[int]) -> Iterator[tuple[int, int]]:
    """Pairs of positions, one from each ordered list, with none of either in between."""
    for k, x in enumerate(few):
        i = bisect(many, x)
        if i and (k == 0 or few[k - 1] < many[i - 1]):
            yield many[i - 1], x
        if i < len(many) and (k + 1 == len(few) or few[k + 1] > many[i]):
            yield x, many[i]


def find_runs(words: list, min_length: int = MIN_LENGTH, min_periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of ``min_length`` words and ``min_periods`` periods or more, in order.

    ``min_periods`` is 2 at least.
    """
    # Words one period apart share all of a run but that period.
    least = -(-min_length * (min_periods - 1) // min_periods)
    if len(words) < min_length:
        return []
    codes: dict = {}
    coded = np.array([codes.setdefault(w, len(codes)) for w in words])
    # Ranks double in length: begin at the last power of two that no run falls short of.
    positions, shared = shared_starts(coded, 1 << (least.bit_length() - 1))
    links = np.flatnonzero(shared >= least)
    links = links[np.argsort(-shared[links], kind="stable")]
    places, prefixes = positions.tolist(), shared[links].tolist()
    parent = list(range(len(places)))
    members: dict[int, list[int]] = {}
    found = []

    def root(k: int) -> int:
        while parent[k] != k:
            parent[k] = k = parent[parent[k]]
        return k

    for link, prefix in zip(links.tolist(), prefixes):
        a, b = root(link), root(link + 1)
        few, many = members.pop(a, None) or [places[a]], members.pop(b, None) or [places[b]]
        if len(few) > len(many):
            a, b, few, many = b, a, many, few
        for i, j in new_neighbours(few, many):
            period = j - i
            if prefix + period >= max(min_length, min_periods * period) and (i == 0 or words[i - 1] != words[j - 1]):
                found.append((i, prefix + period, period))
        if len(few) * 8 < len(many):
            for x in few:
                insort(many, x)
        else:
            many += few
            many.sort()
        parent[a] = b
        members[b] = many
    return sorted(found, key=lambda run: (run[0], run[2]))


def without_repeats(words: list[str], runs: list[tuple[int, int, int]]) -> list[str]:
    """The words left when each run keeps its first period only."""
    edges = np.zeros(len(words) + 1, int)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [w for w, depth in zip(words, np.cumsum(edges).tolist()) if not depth]


def longest_run(runs: list[tuple[int, int, int]]) -> int | None:
    """Index of the run with the most periods, then the smallest start and period."""
    return max(range(len(runs)), key=lambda k: (Fraction(runs[k][1], runs[k][2]), -k), default=None)


def repetition(text: Column, min_length: int = MIN_LENGTH, min_periods: int = MIN_PERIODS) -> Column:
    """A struct of a text's ``runs``, the index of the ``longest`` (null: none) and the text ``collapsed``.

    Words lie between ASCII white space; runs are counted in words and ordered
    by start and period. ``longest`` is the run with the most periods. The
    collapsed text keeps the first period of each run, its words joined by one
    space. A null or empty text has no run and an empty collapsed text. Rows
    are worked on alone, so repeated rows and ids do not matter.
    """

    @F.pandas_udf(RESULT)
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = split_words(text)
            runs = find_runs(words, min_length, min_periods)
            kept = without_repeats(words, runs) if runs else words
            named = [dict(zip(("start", "length", "period"), run)) for run in runs]
            rows.append((named, longest_run(runs), " ".join(kept)))
        table = pd.DataFrame(rows, columns=["runs", "longest", "collapsed"])
        return table.astype({"longest": "Int32"})

    return found(text)
