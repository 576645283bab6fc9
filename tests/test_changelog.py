import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import model
from conftest import records, seconds
from test_join import ADDRESSES
from tidelog.operators.changelog import latest_table, merge_changes, table_as_of, versions

FAR_FUTURE = "2100-01-01 00:00:00"


def _addresses(spark):
    return records(spark, ADDRESSES + [ADDRESSES[3]], topic="address")


def test_latest_table_golden(spark):
    got = {r.key: (r.value, r.offset) for r in latest_table(_addresses(spark)).collect()}
    assert got == {"a": ("Jeju", 3), "c": ("Incheon", 8)}


def test_empty_value_is_not_a_delete(spark):
    df = records(spark, [(0, 0, "k", "x"), (1, 1, "k", ""), (2, 2, "j", "y"), (3, 3, "j", None)])
    assert {r.key: r.value for r in latest_table(df).collect()} == {"k": ""}


def test_merge_in_any_split_equals_one_pass(spark):
    df = _addresses(spark)
    first = latest_table(df.where("offset < 4"), keep_deletes=True)
    rest = latest_table(df.where("offset >= 4"), keep_deletes=True)
    merged = merge_changes(first, rest).where("value is not null")
    assert sorted(merged.collect()) == sorted(latest_table(df).collect())
    # Applying an earlier split after a later one gives the same table.
    merged_back = merge_changes(rest, first).where("value is not null")
    assert sorted(merged_back.collect()) == sorted(latest_table(df).collect())


def test_table_as_of(spark):
    df = _addresses(spark)
    at = lambda s: {r.key: r.value for r in table_as_of(df, dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s)).collect()}
    assert at(5) == {}
    assert at(20) == {"a": "Seoul"}
    assert at(60) == {}
    assert at(80) == {"a": "Jeju", "b": "Ulsan"}
    # Offset 8 (t=90) has effective time 100, the same as offset 7: the higher offset wins.
    assert at(100) == {"a": "Jeju", "b": "Ulsan", "c": "Incheon"}
    final = {r.key: r.value for r in table_as_of(df, FAR_FUTURE).collect()}
    assert final == {r.key: r.value for r in latest_table(df).collect()}


def test_versions(spark):
    df = _addresses(spark)
    got = sorted(
        (r.key, r.value, r.offset, seconds(r.valid_from), None if r.valid_to is None else seconds(r.valid_to))
        for r in versions(df, bucket_seconds=25).collect()
    )
    # Offsets 4 and 5 of key b share effective time 80: only offset 5 counts.
    # Offset 8 has effective time 100 (offset 7's), so it replaces offset 7.
    assert got == sorted(
        [
            ("a", "Seoul", 0, 10, 30),
            ("a", "Busan", 1, 30, 50),
            ("a", "Jeju", 3, 70, None),
            ("b", "Ulsan", 5, 80, 120),
            ("c", "Incheon", 8, 100, None),
        ]
    )


keys = st.sampled_from(["k", "K", "k ", None])
vals = st.one_of(st.none(), st.sampled_from(["", "v", "w"]))


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 30), keys, vals), max_size=30))
def test_latest_table_matches_model(spark, evs):
    rows, nxt = [], {}
    for p, t, k, v in evs:
        nxt[p] = nxt.get(p, 0) + 2
        rows.append((p, nxt[p], t, k, v))
    df = records(spark, [(o, t, k, v, p) for p, o, t, k, v in rows + rows[:2]])
    got = {r.key: r.value for r in latest_table(df).collect()}
    assert got == model.latest(rows)


def _random_changelog(seed, n=120):
    import random

    rng = random.Random(seed)
    rows, nxt = [], {}
    for _ in range(n):
        p = rng.randrange(3)
        nxt[p] = nxt.get(p, 0) + rng.randrange(1, 4)
        key = rng.choice(["k1", "k2", "K1", "k1 ", None])
        value = rng.choice(["x", "y", "", None, "x"])
        rows.append((nxt[p], rng.randrange(0, 600), key, value, p))
    return rows


def test_versions_agree_with_table_as_of(spark):
    rows = _random_changelog(3)
    df = records(spark, rows + rows[:5], topic="address")
    vs = [
        (r.key, r.value, seconds(r.valid_from), None if r.valid_to is None else seconds(r.valid_to))
        for r in versions(df, bucket_seconds=50).collect()
    ]
    by_key = {}
    for k, v, start, end in vs:
        by_key.setdefault(k, []).append((start, end, v))
    for spans in by_key.values():
        spans.sort()
        for (s1, e1, _), (s2, _, _) in zip(spans, spans[1:]):
            assert e1 is not None and e1 <= s2
    for t in (0, 75, 150, 299, 450, 700):
        at = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=t)
        table = {r.key: r.value for r in table_as_of(df, at).collect()}
        in_force = {
            k: v for k, spans in by_key.items() for s, e, v in spans if s <= t and (e is None or t < e)
        }
        assert in_force == table, t


def test_join_uses_the_table_as_of_the_order_time(spark):
    from test_join import ORDERS
    from tidelog.operators.join import match_orders

    addresses = _addresses(spark)
    orders = records(spark, ORDERS, topic="order")
    for r in match_orders(orders, addresses).collect():
        if r.key is None or r.value is None or r.address is None or r.address.value is None:
            continue
        table = {t.key: t.value for t in table_as_of(addresses, r.effective_ts).collect()}
        assert table.get(r.key) == r.address.value
