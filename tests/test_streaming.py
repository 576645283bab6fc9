import datetime as dt
import os
import random

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import records, seconds
from model import timed
from test_join import ADDRESSES, EXPECTED, ORDERS
from tidelog.operators.changelog import latest_table
from tidelog.operators.records import copy_records, filter_by_length
from tidelog.sources.envelope import TEXT_SCHEMA
from tidelog.streaming.changelog import read_changelog_table, start_changelog_table
from tidelog.streaming.join import start_join, start_readdress, start_waiting
from tidelog.streaming.seen import BLOCK_BITS, first_sightings
from tidelog.streaming.topics import ROCKSDB, start_audit, start_copy, start_filter

LOG = [
    (0, 0, "k", "hello"),
    (1, 1, "k", "abcdef"),
    (2, 2, None, "streams"),
    (3, 3, "k", ""),
    (4, 4, "k", None),
    (5, 5, "k", "😀😀😀"),
    (6, 6, "k", "hello ", 1),
    (7, 7, "k", "가나다라마", 1),
]


def _land(spark, folder, name, rows, topic):
    records(spark, rows, topic=topic).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _texts(df):
    return sorted((r.partition, r.offset, r.key, r.value, r.topic) for r in df.collect())


def test_copy_and_filter_survive_restarts_and_late_copies(spark, tmp_path):
    src = str(tmp_path / "in")
    batch_rows = [LOG[:3], LOG[3:6], LOG[6:]]
    all_rows = LOG + [LOG[1], LOG[6]]
    for name, start, fn in (("copy", start_copy, copy_records), ("filter", start_filter, filter_by_length)):
        out, ck = str(tmp_path / name / "out"), str(tmp_path / name / "ck")
        topic = f"stream_log_{name}"
        for i, rows in enumerate(batch_rows):
            _land(spark, src, f"part{i}", rows, "stream_log")
            start(spark, src, out, ck, topic=topic, max_files_per_trigger=1).awaitTermination()
        # A copy of earlier records lands after everything else.
        _land(spark, src, "part9", [LOG[1], LOG[6]], "stream_log")
        start(spark, src, out, ck, topic=topic).awaitTermination()
        # A rerun with nothing new adds nothing.
        start(spark, src, out, ck, topic=topic).awaitTermination()
        want = _texts(fn(records(spark, all_rows, topic="stream_log"), topic))
        assert _texts(spark.read.parquet(out)) == want, name


def test_audit_stream(spark, tmp_path):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    _land(spark, src, "a", LOG[:4], "test")
    start_audit(spark, src, out, ck).awaitTermination()
    _land(spark, src, "b", LOG[2:], "test")
    start_audit(spark, src, out, ck).awaitTermination()
    lines = spark.read.parquet(out).collect()
    assert sorted(r.offset for r in lines) == [r[0] for r in LOG]
    assert any(r.line == "topic=test partition=0 offset=2 key=null value=streams" for r in lines)


def test_changelog_stream_any_split(spark, tmp_path):
    src, table, ck = str(tmp_path / "in"), str(tmp_path / "table"), str(tmp_path / "ck")
    # The highest offsets of a and c arrive before lower ones.
    batches = [ADDRESSES[6:], ADDRESSES[:3], ADDRESSES[3:6] + ADDRESSES[:1]]
    for i, rows in enumerate(batches):
        _land(spark, src, f"part{i}", rows, "address")
        start_changelog_table(spark, src, table, ck, max_files_per_trigger=1).awaitTermination()
    got = sorted(read_changelog_table(spark, table).collect())
    want = sorted(latest_table(records(spark, ADDRESSES, topic="address")).collect())
    assert got == want
    assert {r.key: r.value for r in got} == {"a": "Jeju", "c": "Incheon"}


def _slices(rows, cuts):
    """Cut (offset, t, key, value) rows into slices of ascending effective time."""
    out, running = [[] for _ in range(len(cuts) + 1)], None
    for r in sorted(rows, key=lambda r: r[0]):
        running = r[1] if running is None else max(running, r[1])
        out[sum(running >= c for c in cuts)].append(r)
    return out


def test_join_stream_equals_batch_across_batches_and_restarts(spark, tmp_path):
    orders_dir, addr_dir = str(tmp_path / "orders"), str(tmp_path / "addresses")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    cuts = [25, 72, 100]
    order_slices = _slices(ORDERS + [ORDERS[1]], cuts)
    addr_slices = _slices(ADDRESSES, cuts)
    deliveries = [[0], [1, 2], [3]]
    for delivery in deliveries:
        for s in delivery:
            _land(spark, orders_dir, f"slice{s}", order_slices[s], "order")
            _land(spark, addr_dir, f"slice{s}", addr_slices[s], "address")
        start_join(spark, orders_dir, addr_dir, out, ck, max_files_per_trigger=1).awaitTermination()
    got = spark.read.parquet(out).collect()
    assert {r.offset: r.value for r in got} == EXPECTED
    assert len(got) == len(EXPECTED)


def test_join_stream_keeps_records_that_arrive_out_of_offset_order(spark, tmp_path):
    orders, addresses = str(tmp_path / "o"), str(tmp_path / "a")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    address_parts = [
        [(0, 5, "a", "Seoul"), (2, 30, "a", "Busan"), (3, 40, "a", "Daegu")],
        [(1, 10, "b", "Jeju")],
        [],
        [],
    ]
    order_parts = [
        [(3, 50, "a", "pen"), (1, 20, "a", "cup")],
        # Lower offsets than before, and a copy.
        [(0, 12, "b", "hat"), (2, 18, "a", "mat"), (3, 50, "a", "pen")],
        # A partition without earlier records, with an order from long ago.
        [(0, 6, "a", "old", 1), (1, 20, "a", "cup")],
        [(4, 60, "b", "bag"), (2, 18, "a", "mat")],
    ]
    for i, (o, a) in enumerate(zip(order_parts, address_parts, strict=True)):
        _land(spark, orders, f"p{i}", o, "order")
        _land(spark, addresses, f"p{i}", a, "address")
        start_join(spark, orders, addresses, out, ck).awaitTermination()
    got = sorted((r.partition, r.offset, r.value) for r in spark.read.parquet(out).collect())
    # Late orders take the address that is current when they land.
    assert got == [
        (0, 0, "hat send to Jeju"), (0, 1, "cup send to Seoul"), (0, 2, "mat send to Daegu"),
        (0, 3, "pen send to Daegu"), (0, 4, "bag send to Jeju"), (1, 0, "old send to Daegu"),
    ]
    with open(tmp_path / "ck" / "offsets" / "0") as f:
        assert ROCKSDB in f.read()


def test_changelog_compaction_keeps_deletes(spark, tmp_path):
    from tidelog.streaming.changelog import compact_changelog_table

    src, table, ck = str(tmp_path / "in"), str(tmp_path / "table"), str(tmp_path / "ck")
    _land(spark, src, "part0", ADDRESSES[:4], "address")
    start_changelog_table(spark, src, table, ck).awaitTermination()
    assert compact_changelog_table(spark, table) is not None
    assert {r.key: r.value for r in read_changelog_table(spark, table).collect()} == {"a": "Jeju"}
    # After the snapshot: key a is deleted, then c arrives; an older record of a changes nothing.
    _land(spark, src, "part1", [(10, 130, "a", None), (11, 131, "c", "Suwon"), (1, 30, "a", "Busan")], "address")
    start_changelog_table(spark, src, table, ck).awaitTermination()
    assert {r.key: r.value for r in read_changelog_table(spark, table).collect()} == {"c": "Suwon"}
    compact_changelog_table(spark, table)
    assert {r.key: r.value for r in read_changelog_table(spark, table).collect()} == {"c": "Suwon"}


_texts_st = st.one_of(st.none(), st.sampled_from(["", "short", "longer text", "😀😀😀", "가나다라마바", b"\xff\xfeab"]))


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(st.tuples(st.integers(0, 2), st.sampled_from(["k", None, "K "]), _texts_st), min_size=1, max_size=30),
    st.lists(st.integers(1, 29), max_size=3),
    st.integers(0, 4),
)
def test_copy_and_filter_any_split(spark, tmp_path_factory, recs, cuts, copies):
    base = tmp_path_factory.mktemp("split")
    rows, nxt = [], {}
    for p, k, v in recs:
        nxt[p] = nxt.get(p, 0) + 1
        rows.append((nxt[p], nxt[p], k, v, p))
    landed = rows + rows[:copies]
    bounds = sorted({c for c in cuts if c < len(landed)})
    pieces = [landed[a:b] for a, b in zip([0] + bounds, bounds + [len(landed)])]
    for name, start, fn in (("copy", start_copy, copy_records), ("filter", start_filter, filter_by_length)):
        src, out, ck = str(base / name / "in"), str(base / name / "out"), str(base / name / "ck")
        for i, piece in enumerate(pieces):
            _land(spark, src, f"p{i}", piece, "stream_log")
            start(spark, src, out, ck, topic=name, max_files_per_trigger=1).awaitTermination()
        want = _texts(fn(records(spark, landed, topic="stream_log"), name))
        assert _texts(spark.read.schema(TEXT_SCHEMA).parquet(out)) == want


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.one_of(st.integers(0, 30), st.integers(0, 3 << BLOCK_BITS)), max_size=20), max_size=5))
def test_first_sightings(batches):
    ranges, seen = {}, set()
    for batch in batches:
        offsets = np.sort(np.array(batch, dtype=np.int64))
        new = first_sightings(offsets, lambda block: ranges.get(block, []), ranges.__setitem__)
        assert offsets[new].tolist() == sorted(set(batch) - seen)
        seen |= set(batch)
    held = [r for block in sorted(ranges) for r in ranges[block]]
    assert sorted(o for first, last in held for o in range(first, last + 1)) == sorted(seen)
    # As few ranges as there can be within the blocks.
    starts = {o for o in seen if o - 1 not in seen or not o % (1 << BLOCK_BITS)}
    assert {first for first, _ in held} == starts


def test_changelog_stream_compacts_on_its_own(spark, tmp_path):
    from tidelog.plans.state import committed_versions

    src, table, ck = str(tmp_path / "in"), str(tmp_path / "table"), str(tmp_path / "ck")
    for i, rows in enumerate([ADDRESSES[:3], ADDRESSES[3:6], ADDRESSES[6:]]):
        _land(spark, src, f"part{i}", rows, "address")
    start_changelog_table(spark, src, table, ck, max_files_per_trigger=1, compact_every=2).awaitTermination()
    assert committed_versions(spark, os.path.join(table, "snapshots"), prefix="upto=") == [1]
    assert {r.key: r.value for r in read_changelog_table(spark, table).collect()} == {"a": "Jeju", "c": "Incheon"}


def test_streams_take_a_streaming_dataframe(spark, tmp_path):
    from tidelog.sources.topics import read_records_stream

    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    _land(spark, src, "a", LOG, "stream_log")
    start_copy(spark, read_records_stream(spark, src), out, ck).awaitTermination()
    assert spark.read.parquet(out).count() == len(LOG)


def test_join_matches_when_clocks_go_back(spark, tmp_path):
    from conftest import EPOCH

    # 01:50 and 01:10 on the wall in New York, 20 minutes apart.
    start = int((dt.datetime(2026, 11, 1, 5, 50, tzinfo=dt.timezone.utc) - EPOCH).total_seconds())
    addresses, orders = str(tmp_path / "a"), str(tmp_path / "o")
    records(spark, [(0, start, "k", "Busan")], "address").write.parquet(addresses)
    records(spark, [(0, start + 1200, "k", "pen")], "order").write.parquet(orders)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        joiner = lambda order, address: F.concat(order, F.lit(" to "), address)
        start_join(spark, orders, addresses, str(tmp_path / "out"), str(tmp_path / "ck"), joiner=joiner).awaitTermination()
        assert [r.value for r in spark.read.parquet(str(tmp_path / "out")).collect()] == ["pen to Busan"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_streams_take_a_callers_predicate(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    _land(spark, src, "a", LOG, "stream_log")
    start_filter(spark, src, out, str(tmp_path / "ck"), predicate=lambda key, value: key.isNull()).awaitTermination()
    assert [r.value for r in spark.read.parquet(out).collect()] == ["streams"]

    orders, addresses, joined = str(tmp_path / "o"), str(tmp_path / "a"), str(tmp_path / "j")
    _land(spark, orders, "a", ORDERS, "order")
    _land(spark, addresses, "a", ADDRESSES, "address")
    start_join(
        spark, orders, addresses, joined, str(tmp_path / "jck"), predicate=lambda key, value: key == "a"
    ).awaitTermination()
    keys = {o[0]: o[2] for o in ORDERS}
    assert {r.offset for r in spark.read.parquet(joined).collect()} == {o for o in EXPECTED if keys[o] == "a"}


def test_continuous_copy_can_write_to_a_broker(spark, tmp_path, monkeypatch):
    from tidelog.streaming import topics

    asked = []

    # The connector is not installed here, so this stands in for it.
    monkeypatch.setattr(topics, "write_kafka", lambda records, *to: asked.append((sorted(r.offset for r in records.collect()), *to)))
    src = str(tmp_path / "in")
    for name, rows in (("a", LOG[1:6] + LOG[1:3]), ("b", LOG)):
        _land(spark, src, name, rows, "stream_log")
        start_copy(spark, src, "copied", str(tmp_path / "ck"), broker="b:9092").awaitTermination()
    assert asked == [([1, 2, 3, 4, 5], "b:9092", "copied"), ([0, 6, 7], "b:9092", "copied")]


def _customer_model(orders, addresses, within):
    """Released and corrected lines of orders and addresses, taken one by one."""
    events = [(eff, 0, o, k, v) for _, o, _, k, v, eff in timed([(0, *a) for a in addresses])]
    events += [(eff, 1, o, k, v) for _, o, _, k, v, eff in timed([(0, *o) for o in orders])]
    current, waiting, sent, released, corrected = {}, [], [], [], []
    for eff, side, offset, key, value in sorted(events, key=lambda e: e[:3]):
        if side == 0:
            for order in [w for w in waiting if w[0] == key and value is not None]:
                waiting.remove(order)
                released.append((order[1], f"{order[2]} send to {value}", eff))
            for order in sent:
                if order[0] == key and value not in (None, order[4]) and eff - order[3] <= within:
                    corrected.append((order[1], f"{order[2]} send to {value}", offset, eff))
                    order[4] = value
            current[key] = value
        elif key is not None and value is not None:
            if current.get(key) is None:
                waiting.append((key, offset, value))
            else:
                sent.append([key, offset, value, eff, current[key]])
    return sorted(released), sorted(corrected)


def test_waiting_and_readdressed_orders_across_restarts(spark, tmp_path):
    rng = random.Random(4)
    stream = lambda n, values: [(i, i * 2 + rng.randint(-9, 9), rng.choice(["a", "b", "c", None]), rng.choice(values)) for i in range(n)]
    order_rows, address_rows = stream(60, ["pen", "cup", "", None]), stream(60, ["Seoul", "Busan", "Jeju", None, None])
    cuts, orders, addresses = [30, 70, 100], str(tmp_path / "o"), str(tmp_path / "a")
    parts = list(zip(_slices(order_rows, cuts), _slices(address_rows, cuts)))
    for i, (o, a) in enumerate(parts):
        _land(spark, orders, f"p{i}", o + o[:2], "order")
        _land(spark, addresses, f"p{i}", a + a[:2], "address")
        for name, start, more in (("w", start_waiting, {}), ("r", start_readdress, {"period": dt.timedelta(seconds=25)})):
            start(spark, orders, addresses, str(tmp_path / name), str(tmp_path / f"{name}-ck"), **more).awaitTermination()
    released, corrected = _customer_model(order_rows, address_rows, 25)
    got = [(r.offset, r.value, seconds(r.released_at)) for r in spark.read.parquet(str(tmp_path / "w")).collect()]
    assert released and sorted(got) == released
    got = [(r.offset, r.value, r.address_offset, seconds(r.revised_at)) for r in spark.read.parquet(str(tmp_path / "r")).collect()]
    assert corrected and sorted(got) == corrected
