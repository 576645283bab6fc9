"""Hard negatives: for each anchor and positive, near rows of another label.

Vectors are kept by dimension, in blocks of rows. An anchor reads a block's
dimensions in the order of its own largest components. What the unread ones can
still add lies between bounds that follow from each dimension's smallest and
largest value, so rows drop out of the candidates as soon as they can no longer
matter. The rest are read to the end, and their scores are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.llm.stored import stored

BLOCK_ROWS = 8192
ANCHORS_PER_GROUP = 1024
# Dimensions read between two looks at the bounds.
DIMENSIONS_AT_ONCE = 16

Keep = Callable[[np.ndarray, np.ndarray], np.ndarray]


def whole_numbers(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null for a vector with a null or non-finite component."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    # A comparison with null is null, and with NaN false.
    finite = F.forall(wide, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(wide, lambda x: F.floor(x * scale)))


def kth_largest(values: np.ndarray, k: int) -> float:
    return np.partition(values, len(values) - k)[len(values) - k] if len(values) >= k else -np.inf


def scan(columns: np.ndarray, smallest: np.ndarray, largest: np.ndarray, anchor: np.ndarray, rows: np.ndarray, keep: Keep):
    """The ``rows`` that ``keep(lower, upper)`` lets through to the end, and their inner products with ``anchor``.

    ``columns`` holds one row of values for each dimension. ``keep`` is given
    bounds on the scores of the rows still in and says which can matter.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.sort([anchor * smallest, anchor * largest], axis=0)[:, order]
    # What the dimensions from each one on can add, at least and at most.
    rest = np.append(ends[:, ::-1].cumsum(axis=1)[:, ::-1], np.zeros((2, 1)), axis=1)
    score = np.zeros(len(rows))
    for start in range(0, len(order), DIMENSIONS_AT_ONCE):
        if not len(rows):
            break
        read = order[start : start + DIMENSIONS_AT_ONCE]
        score += anchor[read] @ (columns[read] if len(rows) == columns.shape[1] else columns[read[:, None], rows])
        low, high = rest[:, min(start + DIMENSIONS_AT_ONCE, len(order))]
        still = keep(score + low, score + high)
        rows, score = rows[still], score[still]
    return rows, score


def among_the_first(k: int) -> Keep:
    return lambda lower, upper: upper >= kth_largest(lower, k)


def among_the_first_in(windows: list[tuple[float, float]], k: int) -> Keep:
    """Rows that can be among the ``k`` best scores within one of the windows."""

    def keep(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
        wanted = np.zeros(len(lower), bool)
        for low, high in windows:
            inside = lower[(lower >= low) & (upper <= high)]
            wanted |= (upper >= max(low, kth_largest(inside, k))) & (lower <= high)
        return wanted

    return keep


def first_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by smaller id."""
    return np.lexsort((ids, -scores))[:k]


def _packed(rows: DataFrame, group: str) -> DataFrame:
    """One row for each ``group``: its ids, labels and vectors as arrays of bytes, dimension by dimension."""

    def pack(members: pd.DataFrame) -> pd.DataFrame:
        vectors = members["vector"].tolist()
        table = np.zeros((max(map(len, vectors)), len(vectors)))
        for i, vector in enumerate(vectors):
            table[: len(vector), i] = vector
        flat = {c: [members[c].to_numpy("int64").tobytes()] for c in ("row", "id", "label")}
        return pd.DataFrame({group: [members[group].iloc[0]], "n": [len(vectors)], **flat, "vectors": [table.tobytes()]})

    schema = f"{group} long, n int, row binary, id binary, label binary, vectors binary"
    return rows.groupBy(group).applyInPandas(pack, schema)


def _unpacked(row, prefix: str = "") -> tuple[np.ndarray, ...]:
    ids = [np.frombuffer(getattr(row, prefix + c), "int64") for c in ("row", "id", "label")]
    return *ids, np.frombuffer(getattr(row, prefix + "vectors")).reshape(-1, len(ids[0]))


def _compared(pairs: DataFrame, search: Callable, schema: str) -> DataFrame:
    """``search`` on each anchor of a group and each block, given as a scan of the block."""

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pair in (pair for frame in frames for pair in frame.itertuples()):
            rows, ids, labels, columns = _unpacked(pair)
            anchors, _, anchor_labels, vectors = _unpacked(pair, "a_")
            # Vectors may differ in length; the shorter ones have zeros there.
            size = max(len(columns), len(vectors))
            columns, vectors = (np.pad(m, ((0, size - len(m)), (0, 0))) for m in (columns, vectors))
            ends = columns.min(axis=1), columns.max(axis=1)
            extra = getattr(pair, "extra", None)
            found = []
            for n, anchor in enumerate(anchors.tolist()):
                look = lambda candidates, keep: scan(columns, *ends, vectors[:, n], np.flatnonzero(candidates), keep)
                same = labels == anchor_labels[n]
                found += search(anchor, rows, ids, same, look, extra)
            yield pd.DataFrame(found, columns=[c.split()[0] for c in schema.split(", ")])

    return pairs.mapInPandas(compare, schema)


def mine_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    *,
    id_col: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Negatives for every anchor and each of its positives.

    Scores are inner products of the vectors times ``scale``, rounded down.
    An anchor's positives are the best ``positives`` other rows of its label.
    Its negatives for one of them are the best ``negatives`` rows of other
    labels whose score lies between the two ``percent`` of the positive's.
    Ties go to the smaller id.

    Ids and labels are whole numbers. Rows with a null id, label, vector or
    component, or a component that is not finite, take no part. Rows that share
    an id are rows of their own. An empty table gives an empty one.

    Output: anchor_id, positive_id, rank (from 1), negative_id, positive_score,
    negative_score, and anchor_row, positive_row to tell rows with equal ids apart.
    """
    usable = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
        whole_numbers(F.col(vector), scale).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    ).dropna()
    # Written once, so that the numbers stay with their rows.
    rows = stored(usable.withColumn("row", F.monotonically_increasing_id()), "vectors")
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    n_blocks, n_groups = -(-n_rows // block_rows) or 1, -(-n_anchors // ANCHORS_PER_GROUP) or 1
    dealt = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("long")
    blocks = stored(_packed(rows.withColumn("block", dealt(n_blocks)), "block"), "vector_blocks")
    anchors = rows.where("is_anchor").withColumn("group", dealt(n_groups))
    groups = stored(_packed(anchors, "group"), "anchor_groups")

    def pairs(groups: DataFrame) -> DataFrame:
        """Every group of anchors with every block: the anchors are the queries, and all rows are searched."""
        groups = groups.select(*[F.col(c).alias(f"a_{c}" if c in blocks.columns else c) for c in groups.columns])
        asked = groups.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)).cast("array<long>")))
        searched = blocks.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1)).cast("array<long>")))
        tasks = min(n_blocks * n_groups, 10_000)
        return asked.repartition(tasks, "group", "block").join(searched.repartition(tasks, "group", "block"), ["group", "block"])

    def nearest_of_label(anchor, rows, ids, same, look, _):
        found, scores = look(same & (rows != anchor), among_the_first(positives))
        best = first_rows(scores, ids[found], positives)
        return [(anchor, int(rows[i]), int(ids[i]), int(s)) for i, s in zip(found[best], scores[best])]

    near = _compared(pairs(groups), nearest_of_label, "anchor long, positive long, positive_id long, positive_score long")
    place = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("positive_score"), "positive_id", "positive"))
    near = stored(near.withColumn("place", place).where(F.col("place") <= positives), "positives")

    # The scores to look below, for each anchor of a group.
    wanted = near.groupBy("anchor").agg(F.collect_set("positive_score").alias("scores"))
    wanted = wanted.join(anchors.select(F.col("row").alias("anchor"), "group"), "anchor")
    wanted = wanted.groupBy("group").agg(F.collect_list(F.struct("anchor", "scores")).alias("extra"))
    low, high = percent

    def in_windows(anchor, rows, ids, same, look, extra):
        scores_of = {asked["anchor"]: asked["scores"] for asked in extra}
        # Scores are whole numbers, so the ends of a window are too.
        windows = {int(s): (-(-low * int(s) // 100), high * int(s) // 100) for s in scores_of.get(anchor, ())}
        found, scores = look(~same, among_the_first_in(list(windows.values()), negatives))
        out = []
        for positive_score, (least, most) in windows.items():
            fits = np.flatnonzero((scores >= least) & (scores <= most))
            best = fits[first_rows(scores[fits], ids[found[fits]], negatives)]
            out += [(anchor, positive_score, int(ids[found[i]]), int(rows[found[i]]), int(scores[i])) for i in best]
        return out

    schema = "anchor long, positive_score long, negative_id long, negative long, negative_score long"
    far = _compared(pairs(groups.join(wanted, "group")), in_windows, schema)
    rank = F.row_number().over(
        Window.partitionBy("anchor", "positive_score").orderBy(F.desc("negative_score"), "negative_id", "negative")
    )
    far = far.withColumn("rank", rank).where(F.col("rank") <= negatives)
    anchor_ids = anchors.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id"))
    return near.join(far, ["anchor", "positive_score"]).join(anchor_ids, "anchor").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score",
        F.col("anchor").alias("anchor_row"), F.col("positive").alias("positive_row"),
    )
