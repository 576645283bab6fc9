"""Offsets that a stream has read, as ranges in its state.

Offsets of a topic partition are cut into blocks of ``2**BLOCK_BITS``; the state
holds the ranges of each block. A batch reads and writes its own blocks only.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

BLOCK_BITS = 16

Ranges = list[tuple[int, int]]


def add_offsets(ranges: Ranges, offsets: np.ndarray) -> tuple[np.ndarray, Ranges]:
    """Which of the sorted ``offsets`` lie in none of the sorted ``ranges``, and the ranges with them.

    Of equal offsets only the first can be new.
    """
    new = np.append(True, offsets[1:] != offsets[:-1])
    if ranges:
        firsts, lasts = np.array(ranges).T
        at = np.searchsorted(firsts, offsets, side="right") - 1
        new &= (at < 0) | (offsets > lasts[at])
    added = offsets[new]
    if not len(added):
        return new, ranges
    starts = np.append(True, added[1:] != added[:-1] + 1)
    ends = np.append(starts[1:], True)
    merged: Ranges = []
    for first, last in sorted([*ranges, *zip(added[starts].tolist(), added[ends].tolist())]):
        if merged and first == merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], last)
        else:
            merged.append((first, last))
    return new, merged


def first_sightings(offsets: np.ndarray, read: Callable[[int], Ranges], write: Callable[[int, Ranges], None]) -> np.ndarray:
    """Which of the sorted ``offsets`` are seen for the first time; ``read`` and ``write`` give and take a block's ranges."""
    new = np.zeros(len(offsets), bool)
    blocks = offsets >> BLOCK_BITS
    starts = np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1])) if len(blocks) else []
    for start, end in zip(starts, [*starts[1:], len(blocks)]):
        block, before = int(blocks[start]), read(int(blocks[start]))
        new[start:end], after = add_offsets(before, offsets[start:end])
        if after != before:
            write(block, after)
    return new
