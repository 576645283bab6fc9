"""Ranges of offsets against sets of offsets."""

import random

from conftest import records
from tidelog.operators.ranges import covered, merge_ranges, not_covered, offset_ranges


def _offsets(ranges):
    return {(r.partition, o) for r in ranges for o in range(r.first_offset, r.last_offset + 1)}


def test_ranges_are_exact_and_as_long_as_they_can_be(spark):
    rng = random.Random(6)
    # Offsets on both sides of block ends, some of them repeated.
    near = [65536 * k + d for k in range(3) for d in range(-4, 5)]
    draw = lambda: [(max(0, rng.choice(near)), 0, "k", "v", rng.randint(0, 1)) for _ in range(25)]
    one, other = draw(), draw()
    known, landed = (offset_ranges(records(spark, rows)) for rows in (one, other))
    ids = lambda rows: {(r[4], r[0]) for r in rows}
    assert _offsets(known.collect()) == ids(one)
    merged = merge_ranges(known, landed).collect()
    both = ids(one) | ids(other)
    assert _offsets(merged) == both
    assert len(merged) == sum((p, o - 1) not in both for p, o in both)
    found = lambda df: {(r.partition, r.offset) for r in df.collect()}
    assert found(not_covered(records(spark, other), known)) == ids(other) - ids(one)
    assert found(covered(records(spark, other), known)) == ids(other) & ids(one)
