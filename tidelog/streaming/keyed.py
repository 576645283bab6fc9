"""Orders and addresses as one stream, with what each customer's next record needs in Spark's state.

Two steps, each with state of its own:

1. per topic partition, copies are dropped and each record gets its effective
   time, the largest timestamp of its partition so far. A record that lands late
   is taken when it lands.
2. per customer key, records are taken by effective time, addresses before
   orders, then by offset. Keys share the calls to Python in buckets, but have
   their own entries in the state: a micro-batch reads and writes only the keys
   that it holds, however long the history is.

Records reach both steps packed (:mod:`tidelog.streaming.packed`), as handing
them over one by one takes most of the time.

A task holds one partition's or one bucket's share of a micro-batch, so cap the
batch (``max_files_per_trigger``, or the broker's ``maxOffsetsPerTrigger``); a
large backlog is a case for the batch join. Times travel as microseconds, which
no time zone changes. Nothing expires by a watermark.
"""

from __future__ import annotations

import itertools
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tidelog.functions.text import decode_utf8
from tidelog.operators.records import Predicate
from tidelog.streaming.packed import Unpacked, pack, packed, portions, unpack
from tidelog.streaming.seen import first_sightings

ADDRESS, ORDER = 0, 1

HEADERS = "headers array<struct<key: string, value: binary>>"
ORDER_FIELDS = ["value", "partition", "offset", "timestamp", "headers"]
ORDER_STATE = f"value string, partition int, offset long, timestamp long, {HEADERS}, effective long"
RESULT = f"key string, value string, partition int, offset long, timestamp long, {HEADERS}, address string"

# Changing it would part keys from their state, so a query keeps its number.
KEY_BUCKETS = 1024


class EffectiveTime(StatefulProcessor):
    """Per topic partition: records not seen before, with their effective time, packed by bucket.

    Records without a bucket count for the time only.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.latest = handle.getValueState("latest", "timestamp long")
        self.seen = handle.getMapState("seen", "block long", "ranges array<struct<first: long, last: long>>")

    def _ranges(self, block: int) -> list[tuple[int, int]]:
        found = self.seen.getValue((block,))
        return [(r[0], r[1]) for r in found[0]] if found else []

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        tables = list(unpack(rows))
        offsets, times = (np.concatenate([t[c].to_numpy() for t in tables]) for c in ("offset", "timestamp"))
        order = np.argsort(offsets, kind="stable")
        new = first_sightings(
            offsets[order], self._ranges, lambda block, ranges: self.seen.updateValue((block,), (ranges,))
        )
        if not new.any():
            return
        order = order[new]
        latest = np.maximum.accumulate(times[order])
        if self.latest.exists():
            latest = np.maximum(latest, self.latest.get()[0])
        self.latest.update((int(latest[-1]),))
        effective, taken = np.zeros(len(offsets), np.int64), np.zeros(len(offsets), bool)
        effective[order], taken[order] = latest, True
        done = 0
        for records in portions(tables):
            these = slice(done, done + len(records))
            done += len(records)
            records = records.append_column("effective", pa.array(effective[these]))
            records = records.filter(pc.and_(pa.array(taken[these]), pc.is_valid(records["bucket"])))
            if len(records):
                yield pack(records, ["bucket"]).to_pandas()

    def close(self) -> None:
        pass


class Addresses:
    """Each key's address in the state; None for a key without one."""

    def __init__(self, handle: StatefulProcessorHandle, name: str = "address"):
        self.state = handle.getMapState(name, "key string", "value string")
        self.known: dict[str, str | None] = {}
        self.stored: dict[str, str | None] = {}
        self.empty: bool | None = None

    def _read(self, key: str) -> str | None:
        """What the state holds for the key; each key is looked up once a batch, and none in an empty state."""
        if self.empty is None:
            self.empty = not self.state.exists()
        if key not in self.stored:
            found = None if self.empty else self.state.getValue((key,))
            self.stored[key] = found[0] if found else None
        return self.stored[key]

    def __getitem__(self, key: str) -> str | None:
        return self.known[key] if key in self.known else self._read(key)

    def __setitem__(self, key: str, value: str | None) -> None:
        self.known[key] = value

    def save(self) -> None:
        """Write what changed, and forget the rest of the batch."""
        for key, value in self.known.items():
            if value is not None:
                if value != self.stored.get(key):
                    self.state.updateValue((key,), (value,))
            elif self._read(key) is not None:
                self.state.removeKey((key,))
        self.known, self.stored, self.empty = {}, {}, None


class Orders:
    """Orders kept for each key, oldest first.

    Those that a batch adds reach the state when it is saved, so an order that
    is dropped in the same batch costs nothing there.
    """

    def __init__(self, handle: StatefulProcessorHandle):
        self.ends = handle.getMapState("order_ends", "key string", "first long, next long")
        self.orders = handle.getMapState("orders", "key string, n long", ORDER_STATE)
        self.stored: dict[str, tuple[int, int]] = {}
        self.added: dict[str, deque[tuple]] = {}
        self.empty: bool | None = None

    def _ends(self, key: str) -> tuple[int, int]:
        """Numbers of the key's orders in the state: the first, and the one after the last."""
        if self.empty is None:
            self.empty = not self.ends.exists()
        if key not in self.stored:
            found = None if self.empty else self.ends.getValue((key,))
            self.stored[key] = (found[0], found[1]) if found else (0, 0)
        return self.stored[key]

    def add(self, key: str, order: tuple) -> None:
        self.added.setdefault(key, deque()).append(order)

    def all(self, key: str) -> Iterator[tuple]:
        for n in range(*self._ends(key)):
            yield tuple(self.orders.getValue((key, n)))
        yield from self.added.get(key, ())

    def drop(self, key: str, many: int) -> None:
        """Forget the ``many`` oldest orders of the key."""
        first, after = self._ends(key)
        kept = min(first + many, after)
        for n in range(first, kept):
            self.orders.removeKey((key, n))
        for _ in range(many - (kept - first)):
            self.added[key].popleft()
        if kept > first:
            self.stored[key] = (kept, after)
            if kept < after:
                self.ends.updateValue((key,), (kept, after))
            else:
                self.ends.removeKey((key,))

    def save(self) -> None:
        """Write the orders that the batch added and did not drop."""
        for key, orders in self.added.items():
            if orders:
                first, after = self._ends(key)
                for n, order in enumerate(orders, after):
                    self.orders.updateValue((key, n), order)
                self.ends.updateValue((key,), (first, after + len(orders)))
        self.stored, self.added, self.empty = {}, {}, None


class PerCustomer(StatefulProcessor):
    """Base of the second step: takes a bucket's records in order, one by one."""

    columns: list[str]

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.addresses = Addresses(handle)

    def on_address(self, key: str, value: str | None, offset: int, effective: int) -> Iterator[tuple]:
        """Rows that an address record gives; it has not been applied yet."""
        return iter(())

    def on_order(self, key: str, address: str | None, order: tuple) -> Iterator[tuple]:
        """Rows that an order with a value gives; ``order`` has the fields of :data:`ORDER_STATE`."""
        return iter(())

    def save(self) -> None:
        self.addresses.save()

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        records = pd.concat(rows, ignore_index=True).sort_values(["effective", "side", "offset"])
        if "headers" not in records:
            records["headers"] = None
        out: list[tuple] = []
        fields = [records[c].tolist() for c in ("side", "key", *ORDER_FIELDS, "effective")]
        for side, customer, *order in zip(*fields):
            value, offset, effective = order[0], order[2], order[-1]
            if side == ADDRESS:
                out += self.on_address(customer, value, offset, effective)
                self.addresses[customer] = value
            elif value is not None:
                out += self.on_order(customer, self.addresses[customer], tuple(order))
        self.save()
        if out:
            yield pd.DataFrame(out, columns=self.columns)

    def close(self) -> None:
        pass


class CurrentAddress(PerCustomer):
    """Each order with the address its customer has when the order is taken."""

    columns = ["key", *ORDER_FIELDS, "address"]

    def on_order(self, key, address, order):
        if address is not None:
            yield key, *order[:-1], address


class NextAddress(PerCustomer):
    """Each order whose customer has no address, once there is one."""

    columns = ["key", *ORDER_FIELDS, "address", "released_at"]

    def init(self, handle):
        super().init(handle)
        self.waiting = Orders(handle)

    def on_order(self, key, address, order):
        if address is None:
            self.waiting.add(key, order)
        return iter(())

    def on_address(self, key, value, offset, effective):
        # With an address in force nobody waits.
        if value is None or self.addresses[key] is not None:
            return
        released = 0
        for order in self.waiting.all(key):
            released += 1
            yield key, *order[:-1], value, effective
        if released:
            self.waiting.drop(key, released)

    def save(self):
        super().save()
        self.waiting.save()


class ChangedAddress(PerCustomer):
    """Each order again for every new address that its customer gets soon after it."""

    columns = ["key", *ORDER_FIELDS, "address", "address_offset", "revised_at"]

    def __init__(self, microseconds: int):
        self.microseconds = microseconds

    def init(self, handle):
        super().init(handle)
        self.open = Orders(handle)
        # For keys whose address was deleted, the one before: it was last sent for all open orders.
        self.sent = Addresses(handle, "sent")

    def _close(self, key: str, effective: int) -> None:
        """Forget the oldest orders that no address from now on can reach."""
        late = itertools.takewhile(lambda order: effective - order[-1] > self.microseconds, self.open.all(key))
        closed = sum(1 for _ in late)
        if closed:
            self.open.drop(key, closed)

    def on_order(self, key, address, order):
        if address is not None:
            self.open.add(key, order)
        return iter(())

    def on_address(self, key, value, offset, effective):
        current = self.addresses[key]
        if value is None:
            if current is not None:
                self.sent[key] = current
            return
        if value == (self.sent[key] if current is None else current):
            return
        self._close(key, effective)
        for order in self.open.all(key):
            if effective - order[-1] <= self.microseconds:
                yield key, *order[:-1], value, offset, effective

    def save(self):
        super().save()
        self.sent.save()
        for key, orders in self.open.added.items():
            if orders:
                self._close(key, orders[-1][-1])
        self.open.save()


def _side(records: DataFrame, side: int, headers: bool) -> DataFrame:
    return records.select(
        F.lit(side).alias("side"), "topic", "partition", "offset",
        decode_utf8("key").alias("key"), decode_utf8("value").alias("value"),
        F.unix_micros("timestamp").alias("timestamp"),
        (F.col("headers") if headers else F.lit(None).cast(HEADERS.split(" ", 1)[1])).alias("headers"),
    )


def per_customer(
    orders: DataFrame,
    addresses: DataFrame,
    processor: PerCustomer,
    *,
    more: str = "",
    predicate: Predicate | None = None,
    headers: bool = False,
    key_buckets: int = KEY_BUCKETS,
) -> DataFrame:
    """What ``processor`` makes of two streams of records.

    Only orders for which ``predicate(key, value)`` is true are taken; without
    ``headers`` these are null. ``more`` names the columns that the processor
    adds to those of :data:`RESULT`.
    """
    both = _side(addresses, ADDRESS, False).unionByName(_side(orders, ORDER, headers))
    if not headers:
        # Handing a column of null lists to Python takes longer than all the others together.
        both = both.drop("headers")
    taken = F.col("key").isNotNull()
    if predicate is not None:
        taken &= (F.col("side") == ADDRESS) | predicate(F.col("key"), F.col("value"))
    both = both.withColumn("bucket", F.when(taken, F.pmod(F.xxhash64("key"), F.lit(key_buckets))))
    sources = packed(both, "side int, topic string, partition int").groupBy("side", "topic", "partition")
    timed = sources.transformWithStateInPandas(EffectiveTime(), "bucket long, records binary", "append", "None")
    found = timed.groupBy("bucket").transformWithStateInPandas(Unpacked(processor), RESULT + more, "append", "None")
    return found.withColumn("timestamp", F.timestamp_micros("timestamp"))
