import datetime as dt

from conftest import records
from tidelog.operators.offsets import (
    committed_positions,
    consumer_lag,
    group_positions,
    merge_positions,
    next_offsets,
    offsets_for_time,
    read_past_positions,
)

POSITIONS = "topic string, partition int, next_offset long"
COMMITS = "group_id string, topic string, partition int, next_offset long, metadata string, commit_timestamp timestamp"


def _test_topic(spark):
    rows = [(0, 0, "k", "a", 0), (1, 1, "k", "b", 0), (5, 2, "k", "c", 0), (7, 3, "k", "d", 1), (8, 4, "k", "e", 1), (0, 5, "k", "f", 2)]
    return records(spark, rows + rows[:1], topic="test")


def _pairs(df):
    return sorted((r.partition, r.offset) for r in df.collect())


def test_next_offsets(spark):
    got = {(r.topic, r.partition): r.next_offset for r in next_offsets(_test_topic(spark)).collect()}
    assert got == {("test", 0): 6, ("test", 1): 9, ("test", 2): 1}


def test_resume_from_positions_then_again(spark):
    recs = _test_topic(spark)
    saved = spark.createDataFrame([("test", 0, 1), ("test", 1, 9)], POSITIONS)
    read = read_past_positions(recs, saved).dropDuplicates(["partition", "offset"])
    assert _pairs(read) == [(0, 1), (0, 5), (2, 0)]
    new = merge_positions(saved, read)
    assert sorted((r.partition, r.next_offset) for r in new.collect()) == [(0, 6), (1, 9), (2, 1)]
    assert read_past_positions(recs, new).count() == 0


def test_latest_start_reads_nothing_without_a_position(spark):
    recs = _test_topic(spark)
    saved = spark.createDataFrame([("test", 1, 8)], POSITIONS)
    assert _pairs(read_past_positions(recs, saved, missing="latest")) == [(1, 8)]


def _ts(s):
    return dt.datetime(2026, 5, 1) + dt.timedelta(seconds=s)


def test_committed_positions_latest_commit_wins(spark):
    commits = spark.createDataFrame(
        [
            ("g", "test", 0, 10, None, _ts(1)),
            ("g", "test", 0, 4, "reset", _ts(2)),
            ("g", "test", 1, 5, None, _ts(3)),
            ("g", "test", 1, 7, None, _ts(3)),
            ("g", "test", 1, 7, None, _ts(3)),
            ("G", "test", 0, 99, None, _ts(9)),
        ],
        COMMITS,
    )
    got = {(r.group_id, r.partition): r.next_offset for r in committed_positions(commits).collect()}
    assert got == {("g", 0): 4, ("g", 1): 7, ("G", 0): 99}
    assert {r.partition: r.next_offset for r in group_positions(commits, "g").collect()} == {0: 4, 1: 7}


def test_consumer_lag_counts_distinct_pending_records(spark):
    recs = _test_topic(spark)
    commits = spark.createDataFrame(
        [("g", "test", 0, 1, None, _ts(1)), ("g", "test", 1, 0, None, _ts(1)),
         ("g", "test", 5, 3, None, _ts(1)), ("g", "gone", 0, 3, None, _ts(1))],
        COMMITS,
    )
    got = {r.partition: (r.end_offset, r.lag_offsets, r.pending_records) for r in consumer_lag(commits, recs).collect()}
    assert got == {0: (6, 5, 2), 1: (9, 9, 2)}


def test_offsets_for_time(spark):
    recs = records(spark, [(10, 5, "k", "v"), (11, 3, "k", "v"), (12, 9, "k", "v"), (20, 1, "k", "v", 1)], topic="test")
    at = dt.datetime(1970, 1, 1, 0, 0, 4)
    got = {r.partition: r.next_offset for r in offsets_for_time(recs, at).collect()}
    assert got == {0: 10, 1: 21}


def test_broadcast_only_below_the_row_bound(spark):
    from tidelog.operators.smalljoin import broadcast_if_small

    big = spark.range(100).withColumnRenamed("id", "k")
    small = spark.range(5).withColumnRenamed("id", "k")
    hinted = big.join(broadcast_if_small(small, max_rows=10), "k")
    plain = big.join(broadcast_if_small(big.select("k"), max_rows=10), "k")
    assert "ResolvedHint (strategy=broadcast)" in hinted._jdf.queryExecution().analyzed().toString()
    assert "ResolvedHint (strategy=broadcast)" not in plain._jdf.queryExecution().analyzed().toString()
    assert hinted.count() == 5 and plain.count() == 100
