"""Copies among rows that share ids, or have none."""

import pytest

from tidelog.llm.exactdedup import drop_copies, mark_copies

# Texts that begin alike, so that only their full hashes tell them apart.
START = "p" * 200
SCHEMA = "doc_id long, text string, _id string, copy_id string"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "own", "own") for i, t in rows], SCHEMA)


@pytest.mark.parametrize(
    "rows, kept",
    [
        ([(1, "a"), (1, "b"), (0, "b"), (5, "a")], [(0, "b"), (1, "a")]),
        ([(None, "a"), (None, "b"), (3, "b"), (4, "a"), (7, "c")], [(None, "a"), (None, "b"), (7, "c")]),
        ([(1, "a"), (1, "a"), (1, "b")], [(1, "a"), (1, "b")]),
        ([(2, "a"), (2, "b")], [(2, "a"), (2, "b")]),
        ([], []),
    ],
)
def test_the_last_copy_of_a_text_stays(spark, rows, kept):
    docs = documents(spark, [(i, START + t) for i, t in rows])
    left = drop_copies(docs).collect()
    assert sorted(r.text[-1] for r in left) == sorted(t for _, t in kept)
    if None not in [i for i, _ in rows]:
        assert sorted((r.doc_id, r.text[-1]) for r in left) == kept
    assert {r._id for r in left} <= {"own"} and all(r.copy_id == "own" for r in left)
    marked = mark_copies(docs).collect()
    assert len(marked) == len(rows)
    sizes = {t: sum(t == other for _, other in rows) for _, t in rows}
    assert all(r.group_size == sizes[r.text[-1]] and r._id == "own" for r in marked)
