"""Mined negatives against a comparison of all vectors."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from tidelog.llm.negatives import mine_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, row string, id string"


def compared(rows, positives=5, negatives=10):
    usable = []
    for i, vector, label, *_ in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable.append((i, label, [math.floor(256 * float(np.float32(x))) for x in vector]))
    size = max(len(v) for _, _, v in usable)
    table = np.array([v + [0] * (size - len(v)) for _, _, v in usable])
    out = []
    for a, (anchor, label, _) in enumerate(usable):
        if anchor % 10:
            continue
        scores = (table @ table[a]).tolist()
        order = sorted((k for k in range(len(usable)) if k != a), key=lambda k: (-scores[k], usable[k][0]))
        for p in [k for k in order if usable[k][1] == label][:positives]:
            far = [k for k in order if usable[k][1] != label and 30 * scores[p] <= 100 * scores[k] <= 90 * scores[p]]
            out += [(anchor, usable[p][0], n + 1, usable[k][0], scores[p], scores[k]) for n, k in enumerate(far[:negatives])]
    return sorted(out)


def mined(spark, rows, **options):
    found = mine_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, **options)
    return sorted(tuple(r)[:6] for r in found.collect())


def test_negatives_are_those_of_a_full_comparison(spark):
    rng = random.Random(2)
    vector = lambda: [rng.gauss(0.05, 0.2) for _ in range(40)]
    rows = [(i, vector(), rng.randint(0, 3), "own", "own") for i in range(300)]
    # Ties, repeated rows and ids, and rows that take no part.
    rows += rows[:12] + [(i + 1000, rows[i][1], rows[i][2], None, None) for i in range(20)]
    rows += [(7, vector(), 1, None, None), (10, None, 1, None, None), (20, vector(), None, None, None)]
    rows += [(30, [None] + vector()[1:], 1, None, None), (40, [float("nan")] * 40, 1, None, None), (50, [math.inf] * 40, 1, None, None)]
    rows += [(60, vector()[:9], 2, None, None), (70, [0.0] * 40, 2, None, None), (80, [], 2, None, None)]
    assert mined(spark, rows, block_rows=64) == compared(rows)
    assert mined(spark, rows, block_rows=10_000) == compared(rows)


def test_few_vectors_or_none(spark):
    rows = [(0, [1.0], 1, None, None), (1, [0.9], 1, None, None), (2, [0.5], 2, None, None)]
    assert mined(spark, rows) == [(0, 1, 1, 2, 256 * 230, 256 * 128)]
    assert mined(spark, rows[:1]) == []
    assert mined(spark, []) == []
