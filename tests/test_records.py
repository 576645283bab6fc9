from pyspark.sql import functions as F

from conftest import records
from tidelog.operators.records import (
    audit_records,
    copy_records,
    filter_by_length,
    filter_records,
    split_quarantine,
    value_longer_than,
)
from tidelog.sources.topics import dedup_records, partition_scan, stream_source

# Filter and copy cases: (offset, t, key, value, kept by the length filter).
FILTER_CASES = [
    (0, 0, "k", "hello", False),
    (1, 1, "k", "abcdef", True),
    (2, 2, None, "streams", True),
    (3, 3, "k", "", False),
    (4, 4, "k", None, False),
    (5, 5, "k", "가나다라마", False),
    (6, 6, "k", "😀😀😀", True),
    (7, 7, "k", "hello ", True),
    (8, 8, "k", "abcdef", True),
]


def _log(spark):
    rows = [(o, t, k, v) for o, t, k, v, _ in FILTER_CASES]
    # Two landed copies of offset 1 and one of offset 4.
    rows += [rows[1], rows[4]]
    return records(spark, rows, topic="stream_log")


def test_copy_keeps_every_record_once(spark):
    out = copy_records(_log(spark), "stream_log_copy").collect()
    assert sorted(r.offset for r in out) == list(range(9))
    assert {r.topic for r in out} == {"stream_log_copy"}
    assert "headers" in out[0].asDict()


def test_length_filter_golden_cases(spark):
    out = filter_by_length(_log(spark), "stream_log_filter").collect()
    assert sorted(r.offset for r in out) == [o for o, *_, kept in FILTER_CASES if kept]
    assert {r.topic for r in out} == {"stream_log_filter"}


def test_predicate_filter_laws(spark):
    log = _log(spark)
    by_length = filter_records(log, value_longer_than(5)).select("offset").collect()
    from_job = filter_by_length(log, "x").select("offset").collect()
    assert sorted(by_length) == sorted(from_job)
    everything = filter_records(log, lambda k, v: F.lit(True)).select("offset", "key", "value")
    assert sorted(everything.collect()) == sorted(stream_source(log).select("offset", "key", "value").collect())
    # A predicate that is null for null keys drops them.
    keyed = filter_records(log, lambda k, v: k == F.lit("k")).collect()
    assert all(r.key == "k" for r in keyed) and len(keyed) == 8


def test_dedup_is_idempotent(spark):
    log = _log(spark)
    once = dedup_records(log)
    assert once.count() == 9
    assert dedup_records(once).count() == 9


def test_partition_scan_reads_only_named_partitions(spark):
    rows = [(o, o, "k", f"v{o}", o % 3) for o in range(12)]
    log = records(spark, rows + rows[:2])
    got = partition_scan(log, [0, 2, 9]).collect()
    assert sorted(r.offset for r in got) == [o for o in range(12) if o % 3 in (0, 2)]
    union = partition_scan(log, [0]).unionByName(partition_scan(log, [1, 2]))
    assert sorted(union.collect()) == sorted(stream_source(log).collect())


def test_quarantine_splits_every_record_once(spark):
    rows = [
        (0, 0, "ok", "fine"),
        (1, 1, b"\xff", "bad key"),
        (2, 2, "k", b"a\xc3"),
        (3, -0.001, "k", "no time"),
        (4, 4, None, None),
        (5, 5, "", ""),
    ]
    log = records(spark, rows + rows[1:2])
    bad, good = split_quarantine(log)
    flags = {r.offset: (r.bad_key, r.bad_value, r.no_timestamp) for r in bad.collect()}
    assert flags == {1: (True, False, False), 2: (False, True, False), 3: (False, False, True)}
    assert sorted(r.offset for r in good.collect()) == [0, 4, 5]
    assert good.columns == log.columns


def test_audit_records(spark):
    log = records(spark, [(0, 0, None, "x"), (1, 1, "k", b"\xff")], topic="test")
    got = sorted(r.line for r in audit_records(log).collect())
    assert got == [
        "topic=test partition=0 offset=0 key=null value=x",
        "topic=test partition=0 offset=1 key=k value=�",
    ]
