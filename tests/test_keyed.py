"""How often the continuous joins turn to Spark's state."""

import pandas as pd
import pyarrow as pa

from conftest import records
from test_join import ADDRESSES, ORDERS
from tidelog.streaming.keyed import ADDRESS, ORDER, ChangedAddress, CurrentAddress, NextAddress, per_customer
from tidelog.streaming.packed import Unpacked, pack, unpack


class Handle:
    """Stands in for the state and counts the calls to it."""

    def __init__(self):
        self.maps, self.calls = {}, 0

    def getMapState(self, name, key, value):
        return Map(self, self.maps.setdefault(name, {}))


class Map:
    def __init__(self, handle, held):
        self.handle, self.held = handle, held

    def _called(self, result=None):
        self.handle.calls += 1
        return result

    def exists(self):
        return self._called(bool(self.held))

    def getValue(self, key):
        return self._called(self.held.get(key))

    def updateValue(self, key, value):
        self._called(self.held.update({key: value}))

    def removeKey(self, key):
        self._called(self.held.pop(key, None))


def _take(processor, handle, *records):
    """What a batch of (side, effective, value) records of one customer gives."""
    processor.init(handle)
    rows = [(side, "k", value, 0, at, at, None, at) for side, at, value in records]
    columns = ["side", "key", "value", "partition", "offset", "timestamp", "headers", "effective"]
    found = list(processor.handleInputRows((0,), iter([pd.DataFrame(rows, columns=columns)]), None))
    return [(r.value, r.address) for rows in found for r in rows.itertuples()]


def test_orders_closed_within_a_batch_stay_out_of_the_state():
    handle = Handle()
    orders = [(ORDER, at, f"o{at}") for at in range(1, 1001)]
    assert _take(ChangedAddress(5), handle, (ADDRESS, 0, "Seoul"), *orders) == []
    assert len(handle.maps["orders"]) == 6 and handle.calls < 20
    # The next batch finds the open orders, and the address last sent after a delete.
    assert _take(ChangedAddress(5), handle, (ADDRESS, 1001, None), (ADDRESS, 1002, "Seoul")) == []
    got = _take(ChangedAddress(5), handle, (ADDRESS, 1003, "Busan"))
    assert got == [(f"o{at}", "Busan") for at in range(998, 1001)]


def test_orders_released_within_a_batch_stay_out_of_the_state():
    handle = Handle()
    orders = [(ORDER, at, f"o{at}") for at in range(1000)]
    got = _take(NextAddress(), handle, *orders, (ADDRESS, 1000, "Seoul"), (ADDRESS, 1001, None), (ORDER, 1002, "later"))
    assert got == [(f"o{at}", "Seoul") for at in range(1000)]
    assert len(handle.maps["orders"]) == 1 and handle.calls < 10
    assert _take(NextAddress(), handle, (ADDRESS, 1003, "Busan")) == [("later", "Busan")]
    assert not handle.maps["orders"] and not handle.maps["order_ends"]


def test_records_reach_the_state_many_in_a_row():
    batch = pa.table({
        "partition": [n % 2 for n in range(2000)],
        "offset": range(2000),
        "value": [None if n % 7 == 0 else f"v{n}" for n in range(2000)],
    })
    rows = pack(batch, ["partition"]).to_pandas()
    assert len(rows) == 8
    assert all(set(t["partition"].to_pylist()) == {p} for p, t in zip(rows["partition"], unpack([rows]), strict=True))
    assert pa.concat_tables(unpack([rows])).sort_by("offset") == batch
    # What follows gets the records as they were.
    handle = Handle()
    records = [(ORDER, "k", "cup", 0, 1, 1, None, 1, 3), (ADDRESS, "k", "Seoul", 0, 2, 2, None, 2, 3)]
    columns = ["side", "key", "value", "partition", "offset", "timestamp", "headers", "effective", "bucket"]
    table = pa.Table.from_pandas(pd.DataFrame(records, columns=columns))
    processor = Unpacked(NextAddress())
    processor.init(handle)
    found = list(processor.handleInputRows((3,), iter([pack(table, ["bucket"]).to_pandas()]), None))
    assert [(r.value, r.address) for rows in found for r in rows.itertuples()] == [("cup", "Seoul")]


def test_headers_are_packed_only_if_asked_for(spark):
    for headers in (False, True):
        joined = per_customer(records(spark, ORDERS), records(spark, ADDRESSES), CurrentAddress(), headers=headers)
        plan = joined._jdf.queryExecution().analyzed().toString()
        packing = next(line for line in plan.splitlines() if "MapInArrow" in line)
        assert ("headers" in packing) == headers
    # Orders that come without headers have none.
    processor = CurrentAddress()
    processor.init(Handle())
    rows = [(ADDRESS, "k", "Seoul", 0, 1, 1, 1), (ORDER, "k", None, 0, 1, 2, 2), (ORDER, "k", "cup", 0, 2, 3, 3)]
    columns = ["side", "key", "value", "partition", "offset", "timestamp", "effective"]
    found = pd.concat(processor.handleInputRows((0,), iter([pd.DataFrame(rows, columns=columns)]), None))
    assert found.values.tolist() == [["k", "cup", 0, 2, 3, None, "Seoul"]]
