from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import model
from conftest import records
from tidelog.operators.join import late_order_mismatches, stream_table_join, unmatched_orders

# Address changes: (offset, seconds, key, value).
ADDRESSES = [
    (0, 10, "a", "Seoul"),
    (1, 30, "a", "Busan"),
    (2, 50, "a", None),
    (3, 70, "a", "Jeju"),
    (4, 80, "b", "Daegu"),
    (5, 80, "b", "Ulsan"),
    (6, 85, None, "Nowhere"),
    (7, 100, "c", "Suwon"),
    (8, 90, "c", "Incheon"),
    (9, 120, "b", None),
]
ORDERS = [
    (0, 5, "a", "pen"),
    (1, 20, "a", "phone"),
    (2, 30, "a", "lamp"),
    (3, 60, "a", "cup"),
    (4, 75, "a", "bag"),
    (5, 15, "a", "hat"),
    (6, 81, "b", "book"),
    (7, 82, "b", None),
    (8, 86, None, "box"),
    (9, 95, "c", "mat"),
    (10, 110, "c", "desk"),
    (11, 111, "z", "fan"),
]
EXPECTED = {
    1: "phone send to Seoul",
    2: "lamp send to Busan",
    4: "bag send to Jeju",
    5: "hat send to Jeju",
    6: "book send to Ulsan",
    10: "desk send to Incheon",
}


def _inputs(spark):
    addresses = records(spark, ADDRESSES, topic="address")
    orders = records(spark, ORDERS + [ORDERS[1], ORDERS[6]], topic="order")
    return orders, addresses


def test_golden_join(spark):
    orders, addresses = _inputs(spark)
    for width in (1, 10, 3600):
        out = stream_table_join(orders, addresses, bucket_seconds=width).collect()
        assert {r.offset: r.value for r in out} == EXPECTED, width
        assert {r.topic for r in out} == {"order_join"}
        assert all(r.key in ("a", "b", "c") for r in out)


def test_unmatched_orders_cover_the_rest(spark):
    orders, addresses = _inputs(spark)
    got = {r.offset: r.reason for r in unmatched_orders(orders, addresses).collect()}
    assert got == {0: "no_address", 3: "deleted", 7: "null_value", 8: "null_key", 9: "no_address", 11: "no_address"}
    assert set(got) | set(EXPECTED) == set(range(12))
    assert not set(got) & set(EXPECTED)


def test_late_order_mismatch(spark):
    orders, addresses = _inputs(spark)
    got = {r.offset: (r.joined_address, r.own_address) for r in late_order_mismatches(orders, addresses).collect()}
    # 'hat' (t=15) was processed at effective time 75: Jeju, but Seoul was in force at 15.
    assert got == {5: ("Jeju", "Seoul")}


def test_custom_joiner(spark):
    orders, addresses = _inputs(spark)
    out = stream_table_join(orders, addresses, joiner=lambda o, a: F.concat(a, F.lit("<"), o), topic=None)
    assert out.columns == ["key", "value", "partition", "offset", "timestamp"]
    assert {r.offset: r.value for r in out.collect()} == {
        o: f"{v.split(' send to ')[1]}<{v.split(' send to ')[0]}" for o, v in EXPECTED.items()
    }


def test_since_positions_keep_full_address_history(spark):
    orders, addresses = _inputs(spark)
    since = spark.createDataFrame([("order", 0, 5)], "topic string, partition int, next_offset long")
    out = stream_table_join(orders, addresses, since=since).collect()
    assert {r.offset: r.value for r in out} == {o: v for o, v in EXPECTED.items() if o >= 5}


keys = st.sampled_from(["a", "b", "A", "a ", None])
values = st.one_of(st.none(), st.sampled_from(["", "x", "y", "가", "😀"]))
event = st.tuples(st.integers(0, 1), st.integers(0, 40), keys, values)


def _numbered(evs):
    """Give events increasing offsets per partition (with gaps), keeping their order."""
    out, nxt = [], {}
    for part, secs, k, v in evs:
        off = nxt.get(part, 100 * part) + 1 + (secs % 3)
        nxt[part] = off
        out.append((part, off, secs, k, v))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(event, max_size=25), st.lists(event, max_size=25), st.integers(0, 3))
def test_join_matches_model(spark, addr_events, order_events, copies):
    addresses = _numbered(addr_events)
    orders = _numbered(order_events)
    landed_orders = orders + orders[:copies]
    landed_addresses = addresses + addresses[:copies]
    a = records(spark, [(o, t, k, v, p) for p, o, t, k, v in landed_addresses], topic="address")
    o = records(spark, [(off, t, k, v, p) for p, off, t, k, v in landed_orders], topic="order")
    want = model.join(orders, addresses)
    for width in (1, 7):
        got = {(r.partition, r.offset, r.key, r.value) for r in stream_table_join(o, a, bucket_seconds=width).collect()}
        assert got == want
    want_unmatched = model.unmatched(orders, addresses)
    got_unmatched = {(r.partition, r.offset, r.reason) for r in unmatched_orders(o, a, bucket_seconds=5).collect()}
    assert got_unmatched == want_unmatched


def test_result_ignores_shuffle_partitions(spark):
    orders, addresses = _inputs(spark)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "3", "16"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(stream_table_join(orders.repartition(int(n)), addresses).collect()))
        assert results[0] == results[1] == results[2]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_hot_key_is_split_over_tasks(spark):
    import random

    from pyspark.sql import functions as F

    from tidelog.operators.asof import asof_lookup
    from tidelog.operators.join import timed_records

    rng = random.Random(7)
    hours = 48
    # One key holds a third of the orders, spread over two days; other keys share the rest.
    orders, addresses, off = [], [], 0
    for i in range(900):
        key = "hot" if i % 3 == 0 else f"k{rng.randrange(60)}"
        orders.append((i, rng.randrange(hours * 3600), key, f"o{i}", i % 4))
    for j in range(200):
        key = "hot" if j % 4 == 0 else f"k{rng.randrange(60)}"
        value = None if rng.random() < 0.2 else f"a{j}"
        addresses.append((j, rng.randrange(hours * 3600), key, value, j % 4))
    o = records(spark, orders, topic="order")
    a = records(spark, addresses, topic="address")
    looked = asof_lookup(timed_records(o), timed_records(a), probe_time="effective_ts", out_col="address")
    # Small inputs would be merged into one task; look at the hash layout itself.
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = (
            looked.where(F.col("key") == "hot")
            .select(F.spark_partition_id().alias("task"))
            .distinct()
            .count()
        )
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert tasks > 1
    to_model = lambda rows: [(p, off, t, k, v) for off, t, k, v, p in rows]
    want = model.join(to_model(orders), to_model(addresses))
    got = {(r.partition, r.offset, r.key, r.value) for r in stream_table_join(o, a).collect()}
    assert got == want


def test_positions_of_other_topics_do_not_cut_orders(spark):
    orders = records(spark, [(0, 10, "a", "pen"), (1, 20, "a", "cup")], "order")
    addresses = records(spark, [(0, 5, "a", "Busan")], "address")
    since = spark.createDataFrame([("order", 0, 1), ("test", 0, 9)], "topic string, partition int, next_offset long")
    assert [r.value for r in stream_table_join(orders, addresses, since=since).collect()] == ["cup send to Busan"]


def test_one_second_of_one_key_is_split_by_row_count(spark):
    from tidelog.operators.asof import asof_lookup

    # 100,000 orders at one moment, and as many addresses within the second around it.
    n, half = 100_000, 50_000
    orders = spark.range(n).selectExpr("'hot' as key", "id as offset", "timestamp_millis(500) as at")
    addresses = spark.range(n).selectExpr(
        "'hot' as key", "id as offset", "timestamp_micros(id * 10) as at", "cast(id as string) as value"
    )
    looked = asof_lookup(
        orders, addresses, probe_time="at", change_time="at", bucket_rows=10_000, keep_unkeyed=False
    ).withColumn("task", F.spark_partition_id())
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = looked.agg(
            F.count("*"), F.countDistinct("offset"), F.min("change.offset"), F.max("change.offset"), F.countDistinct("task")
        ).first()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert tuple(got)[:4] == (n, n, half, half)
    assert got[4] > 2


def test_busy_buckets_give_the_same_join(spark, monkeypatch):
    import random

    from tidelog.operators import asof

    monkeypatch.setattr(asof, "MIN_BUCKET_ROWS", 3)
    rng = random.Random(3)
    event = lambda i: (i, rng.randrange(4), rng.choice(["a", "a", "b", None]), rng.choice(["x", "y", "", None]), i % 3)
    orders, addresses = [event(i) for i in range(150)], [event(i) for i in range(150)]
    to_model = lambda rows: [(p, off, t, k, v) for off, t, k, v, p in rows]
    o, a = records(spark, orders, topic="order"), records(spark, addresses, topic="address")
    got = {(r.partition, r.offset, r.key, r.value) for r in stream_table_join(o, a).collect()}
    assert got == model.join(to_model(orders), to_model(addresses))
