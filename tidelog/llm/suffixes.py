"""Repeated factors of a text from the order of its suffixes."""

from __future__ import annotations

import numpy as np


def suffix_ranks(data: np.ndarray, depth: int) -> np.ndarray:
    """Rank of each suffix by its first ``depth`` bytes (at least 8); equal ranks mean equal bytes.

    Ranks for 8 bytes are joined into ranks for 16, 32 and so on. The end of
    the data counts as zero bytes.
    """
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)]).astype(np.uint64)
    words = np.zeros(len(data), dtype=np.uint64)
    for i in range(8):
        words = (words << np.uint64(8)) | padded[i : i + len(data)]
    ranks = np.unique(words, return_inverse=True)[1].astype(np.int64) + 1
    known = 8
    while known < depth:
        step = min(known, depth - known)
        after = np.concatenate([ranks[step:], np.zeros(min(step, len(data)), dtype=np.int64)])
        ranks = np.unique(ranks * (len(data) + 1) + after, return_inverse=True)[1].astype(np.int64) + 1
        known += step
    return ranks


def repeated_factors(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of the factors of ``length`` bytes at ``starts`` occur there more than once.

    In suffix order the suffixes that share ``length`` bytes are neighbours,
    and the smallest position among them is the previous occurrence that a
    longest-previous-factor array would give to the others. Returns two masks
    over ``starts``: factors with an earlier match, and with any match.
    """
    ranks = suffix_ranks(data, length)[starts]
    order = np.argsort(ranks, kind="stable")
    new = np.concatenate([[True], np.diff(ranks[order]) != 0]) if len(order) else np.zeros(0, dtype=bool)
    group = np.cumsum(new) - 1
    first = np.minimum.reduceat(starts[order], np.flatnonzero(new)) if len(order) else starts
    earlier, matched = np.zeros(len(starts), dtype=bool), np.zeros(len(starts), dtype=bool)
    earlier[order] = starts[order] > first[group]
    matched[order] = np.bincount(group)[group] > 1 if len(order) else False
    return earlier, matched
