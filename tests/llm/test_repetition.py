"""Runs of repeated words against a search of every period."""

import random

from pyspark.sql import functions as F

from tidelog.llm.repetition import find_runs, repetition, without_repeats


def runs_by_period(words, min_length, min_periods):
    found = []
    for period in range(1, len(words) // min_periods + 1):
        equal = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = None
        for i, same in enumerate(equal):
            if same and start is None:
                start = i
            if not same and start is not None:
                length, stretch = i - start + period, words[start : i + period]
                shorter = any(stretch[d:] == stretch[:-d] for d in range(1, period))
                if length >= max(min_length, min_periods * period) and not shorter:
                    found.append((start, length, period))
                start = None
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_are_those_of_a_search_of_every_period():
    rng = random.Random(1)
    for _ in range(3000):
        words, n = [], rng.randint(0, 60)
        while len(words) < n:
            unit = [rng.choice("ab") for _ in range(rng.randint(1, 7))]
            words += rng.choice([[rng.choice("abc")], (unit * rng.randint(1, 8))[: rng.randint(1, 40)]])
        limits = rng.choice([(24, 3), (6, 2), (4, 2), (9, 3), (2, 2)])
        assert find_runs(words, *limits) == runs_by_period(words, *limits), (words, limits)


def test_long_loops():
    assert find_runs(["x"] * 100_000) == [(0, 100_000, 1)]
    assert find_runs(["a"] + [str(i % 9000) for i in range(100_000)]) == [(1, 100_000, 9000)]
    assert without_repeats(list("abcabcabcx"), [(0, 9, 3)]) == list("abcx")


def test_runs_of_texts(spark):
    texts = [None, "", " \n", "a b " * 12, "a\x0bb\tc " * 8 + "é", "x" * 100_000, "no\xa0break " * 24, "a b " * 12]
    docs = spark.createDataFrame([(1, t, "own") for t in texts], "doc_id long, text string, runs string")
    got = docs.select("text", "runs", repetition(F.col("text")).alias("found")).collect()
    assert len(got) == len(texts) and {r["runs"] for r in got} == {"own"}
    found = {r.text: ([tuple(run) for run in r.found.runs], r.found.longest, r.found.collapsed) for r in got}
    assert found[None] == found[""] == found[" \n"] == ([], None, "")
    assert found["a b " * 12] == ([(0, 24, 2)], 0, "a b")
    assert found["a\x0bb\tc " * 8 + "é"] == ([(0, 24, 3)], 0, "a b c é")
    assert found["x" * 100_000] == ([], None, "x" * 100_000)
    assert found["no\xa0break " * 24] == ([(0, 24, 1)], 0, "no\xa0break")
    assert docs.where("false").select(repetition(F.col("text"))).collect() == []
