"""As-of lookup: for each probe, the last change of its key at or before it.

This is the core of the stream-table join. Changes (table records) and probes
(stream records) are ordered per key by ``(time, side, offset)``, with changes
before probes at equal time, and each probe takes the last change before it.
A change whose value is null is a delete.

Spark has no as-of join, and an inequality join would pair every probe with
every version of its key. The carry-forward is instead done with windows in
two levels, so that no task holds all rows of a key:

* level 1: time is cut into buckets; inside each ``(key, bucket)`` a window
  carries the last change forward to the probes behind it;
* level 2: per key, a small table with one row per bucket (the bucket's last
  change, and a marker for buckets that hold probes) gives, for each probe
  bucket, the last change of any earlier bucket.

A probe takes its level-1 change if its bucket has one before it, else the
level-2 one. A hot key's rows spread over as many tasks as it has buckets,
and the level-2 table has at most two rows per key and bucket.

A key can be so busy that one bucket holds too many rows, even at one moment.
Such buckets are cut further by row count: about every ``bucket_rows``-th row,
picked by a hash, starts a new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width of a level-1 time bucket, in seconds. Short, so that a busy key spreads
# over many tasks; a quiet key has no more buckets than rows at any width.
DEFAULT_BUCKET_SECONDS = 60

# Rows after which a bucket is cut, and the most cuts over all keys, as they
# are broadcast. Beyond that many the buckets grow instead.
MIN_BUCKET_ROWS = 50_000
MAX_CUTS = 200_000


def rows_per_bucket(total_rows: int) -> int | None:
    """Rows after which to cut a bucket of an input of ``total_rows``; None if none can be that large."""
    return max(MIN_BUCKET_ROWS, total_rows // MAX_CUTS) if total_rows > MIN_BUCKET_ROWS else None


def time_bucket(ts_col: str, bucket_seconds: int):
    """Bucket number of a timestamp (floor division; fine before 1970 too)."""
    width = int(bucket_seconds) * 1_000_000
    return F.floor(F.unix_micros(F.col(ts_col)) / F.lit(width)).cast("long")


def cut_busy_buckets(rows: DataFrame, bucket_rows: int) -> DataFrame:
    """Number the parts of each ``(_k, _b)`` bucket, in the order of its rows, as part of ``_b``.

    Buckets with fewer than two cuts stay whole. There are about as many cuts as
    ``bucket_rows`` goes into the number of rows.
    """
    place = F.struct("_t", "_side", "_o")
    cuts = (
        rows.where(F.pmod(F.xxhash64("_t", "_side", "_o"), F.lit(bucket_rows)) == 0)
        .groupBy("_k", "_b")
        .agg(F.collect_set(place).alias("_cuts"))
        .where(F.size("_cuts") > 1)
    )
    part = F.when(F.col("_cuts").isNull(), 0).otherwise(F.size(F.filter("_cuts", lambda cut: cut <= place)))
    return rows.join(F.broadcast(cuts), ["_k", "_b"], "left").withColumn("_b", F.struct("_b", part.alias("part"))).drop("_cuts")


def asof_lookup(
    probes: DataFrame,
    changes: DataFrame,
    *,
    probe_time: str,
    probe_offset: str = "offset",
    change_time: str = "effective_ts",
    change_offset: str = "offset",
    change_value: str = "value",
    key: str = "key",
    out_col: str = "change",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    bucket_rows: int | None = None,
    keep_unkeyed: bool = True,
) -> DataFrame:
    """Return ``probes`` with ``out_col``: the struct ``(value, offset, time)`` of
    the last change of the same key ordered before the probe, or null if none.

    ``out_col.value`` is null when that change was a delete. Changes with a
    null key are skipped; probes with a null key get a null ``out_col`` (or
    are left out with ``keep_unkeyed=False``). Copies of a change (same
    offset) do not change the result. Buckets of far more than ``bucket_rows``
    rows are cut; :func:`rows_per_bucket` gives a fitting number.
    """
    pcols = probes.columns
    payload = F.struct(*[F.col(c) for c in pcols])
    cv = F.struct(
        F.col(change_value).alias("value"),
        F.col(change_offset).alias("offset"),
        F.col(change_time).alias("time"),
    )
    ch = changes.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_k"),
        time_bucket(change_time, bucket_seconds).alias("_b"),
        F.col(change_time).alias("_t"),
        F.lit(0).alias("_side"),
        F.col(change_offset).alias("_o"),
        cv.alias("_cv"),
        F.lit(None).cast(probes.select(payload.alias("p")).schema["p"].dataType).alias("_p"),
    )
    pr_all = probes.select(
        F.col(key).alias("_k"),
        time_bucket(probe_time, bucket_seconds).alias("_b"),
        F.col(probe_time).alias("_t"),
        F.lit(1).alias("_side"),
        F.col(probe_offset).alias("_o"),
        F.lit(None).cast(ch.schema["_cv"].dataType).alias("_cv"),
        payload.alias("_p"),
    )
    pr = pr_all.where(F.col("_k").isNotNull())

    rows = ch.unionByName(pr)
    if bucket_rows is not None:
        rows = cut_busy_buckets(rows, bucket_rows)

    # Level 1: carry the last change forward inside each (key, bucket).
    w1 = (
        Window.partitionBy("_k", "_b")
        .orderBy("_t", "_side", "_o")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    level1 = (
        rows.withColumn("_in_bucket", F.last("_cv", ignorenulls=True).over(w1))
        .where(F.col("_side") == 1)
        .select("_k", "_b", "_p", "_in_bucket")
    )

    # Level 2: one row per (key, bucket) with its last change and whether it
    # holds probes; per key, each probe bucket takes the last change of the
    # buckets before it. This branch reads only the narrow columns (the
    # effective-time stages below are shared with level 1) and folds each
    # bucket map-side before its shuffle.
    summary = rows.groupBy("_k", "_b").agg(
        F.max_by("_cv", F.when(F.col("_side") == 0, F.struct("_t", "_o"))).alias("_last"),
        F.max("_side").alias("_probes"),
    )
    w2 = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    start = (
        summary.withColumn("_before", F.last("_last", ignorenulls=True).over(w2))
        .where(F.col("_probes") > 0)
        .select("_k", "_b", "_before")
    )

    # The start table grows with keys x buckets, so it is never broadcast; the
    # level-1 rows are already partitioned and sorted by (key, bucket), so a
    # merge join streams them without another shuffle or sort.
    matched = (
        level1.join(start.hint("merge"), ["_k", "_b"], "left")
        .select("_p", F.coalesce("_in_bucket", "_before").alias(out_col))
    )
    if keep_unkeyed:
        unkeyed = pr_all.where(F.col("_k").isNull()).select(
            "_p", F.lit(None).cast(ch.schema["_cv"].dataType).alias(out_col)
        )
        matched = matched.unionByName(unkeyed)
    return matched.select(*[F.col("_p")[c].alias(c) for c in pcols], out_col)
