"""A group that goes on from its positions, what a scan reads for it, and messages for a broker."""

import datetime as dt
import os

from pyspark import TaskContext
from pyspark.sql import functions as F

from conftest import EPOCH, records
from test_join import ADDRESSES, EXPECTED, ORDERS
from tidelog.operators.offsets import committed_positions, next_offsets, read_past_positions
from tidelog.sources import read_records, write_topic
from tidelog.sources.envelope import COMMIT_SCHEMA, POSITIONS_SCHEMA
from tidelog.sources.topics import end_positions, largest_offsets
from tidelog.streaming.publish import read_outbox, start_publishing, to_outbox
from tidelog.streaming.subscription import _commit, read_new_commits, start_subscription


def _land(spark, path, rows, topic):
    records(spark, rows, topic=topic).coalesce(1).write.mode("overwrite").parquet(path)


def test_subscription_goes_on_where_it_stopped(spark, tmp_path):
    test, log, run = (str(tmp_path / name) for name in ("test", "log", "run"))
    commit = lambda p, n, group="g": (group, "test", p, n, None, EPOCH + dt.timedelta(seconds=n))
    history = spark.createDataFrame([commit(0, 2), commit(0, 4), commit(1, 9), commit(0, 1, "G")], COMMIT_SCHEMA)

    def read():
        start_subscription(spark, [test, log], history, "g", f"{run}/out", f"{run}/ck").awaitTermination()
        rows = [(r.topic, r.partition, r.offset) for r in spark.read.parquet(f"{run}/out").collect()]
        positions = {(r.topic, r.partition): r.next_offset for r in committed_positions(read_new_commits(spark, f"{run}/ck")).collect()}
        return sorted(rows), positions

    _land(spark, f"{test}/a", [(o, o, "k", "v") for o in range(3, 7)] + [(5, 1, "k", "v", 1)], "test")
    _land(spark, f"{log}/a", [(o, o, "k", "v") for o in range(3)], "stream_log")
    # The log has no commit, so its end is where the group begins; it is committed.
    assert read() == ([("test", 0, o) for o in (4, 5, 6)], {("test", 0): 7, ("stream_log", 0): 3})
    # Landed while the query was stopped: new records, copies, a late one and a new partition.
    _land(spark, f"{log}/b", [(2, 2, "k", "v"), (5, 5, "k", "v"), (0, 0, "k", "v", 1)], "stream_log")
    _land(spark, f"{test}/b", [(6, 6, "k", "v"), (9, 9, "k", "v"), (2, 2, "k", "v")], "test")
    second = [("stream_log", 0, 5), ("stream_log", 1, 0), ("test", 0, 4), ("test", 0, 5), ("test", 0, 6), ("test", 0, 9)]
    positions = {("test", 0): 10, ("stream_log", 0): 6, ("stream_log", 1): 1}
    assert read() == (second, positions)
    _land(spark, f"{test}/c", [(8, 8, "k", "v")], "test")
    assert read() == (sorted([*second, ("test", 0, 8)]), positions)


def test_subscription_leaves_out_old_records_and_headers_in_the_scan(spark, tmp_path):
    test, run = str(tmp_path / "test"), str(tmp_path / "run")
    history = spark.createDataFrame([("g", "test", 0, 4, None, EPOCH)], COMMIT_SCHEMA)
    _land(spark, f"{test}/a", [(2, 2, "k", "v"), (4, 4, None, None), (4, 4, None, None)], "test")
    query = start_subscription(spark, [test], history, "g", f"{run}/out", f"{run}/ck")
    query.awaitTermination()
    assert [(r.offset, r.key, r.value) for r in spark.read.parquet(f"{run}/out").collect()] == [(4, None, None)]
    scan = query._jsq.explainInternal(True)
    assert "GreaterThanOrEqual(offset,4)" in scan and "ReadSchema" in scan
    assert "headers" not in scan.split("ReadSchema")[1].splitlines()[0]


def test_positions_reach_the_scan(spark, tmp_path):
    rows = [(o, o, "k", "v", p) for o in range(100) for p in range(3)]
    write_topic(records(spark, rows, topic="t"), str(tmp_path / "t"))
    topic = read_records(spark, str(tmp_path / "t"))
    positions = spark.createDataFrame([("t", 0, 90), ("t", 1, 0), ("other", 2, 5)], POSITIONS_SCHEMA)
    for missing, kept in (("earliest", {0: 10, 1: 100, 2: 100}), ("latest", {0: 10, 1: 100})):
        read = read_past_positions(topic, positions, missing)
        assert {r.partition: r["count"] for r in read.groupBy("partition").count().collect()} == kept
        pushed = read._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
        filters = next(line for line in pushed.splitlines() if "PushedFilters" in line)
        assert "GreaterThanOrEqual(offset,90)" in filters
    nothing = positions.where("false")
    assert read_past_positions(topic, nothing).count() == 300 and read_past_positions(topic, nothing, "latest").count() == 0


def test_end_positions_come_from_statistics(spark, tmp_path):
    rows = [(o, o, "k", "v", p) for o in range(40) for p in range(3)]
    for path, parts in (("whole", {"": rows}), ("runs", {"run=0": rows[:50], "run=1": rows[50:] + rows[:3]})):
        path = str(tmp_path / path)
        for folder, part in parts.items():
            write_topic(records(spark, part, topic="t"), os.path.join(path, folder))
        want = sorted(next_offsets(read_records(spark, path)).collect())
        assert sorted(end_positions(spark, path, "t").collect()) == want
    session = spark.newSession()
    session.conf.set("spark.sql.sources.useV1SourceList", "")
    session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    plan = largest_offsets(session, path, ["run", "partition"])._jdf.queryExecution().toString()
    assert "PushedAggregation: [MAX(offset)]" in plan


def test_messages_are_handed_over_once_and_again_after_a_failure(spark, tmp_path):
    log, orders, addresses, ck, box = (str(tmp_path / name) for name in ("log", "o", "a", "ck", "box"))
    keep, fail = to_outbox(box), []

    def send(messages, topic, batch_id):
        keep(messages, topic, batch_id)
        if fail:
            raise RuntimeError("the broker is gone")

    def publish():
        ended = []
        for topic, query in start_publishing(spark, log, orders, addresses, ck, send).items():
            try:
                query.awaitTermination()
            except Exception:
                ended.append(topic)
        return ended

    _land(spark, os.path.join(log, "a"), [(0, 0, "k", "short"), (1, 1, None, "longer"), (1, 1, None, "longer")], "stream_log")
    header = F.array(F.struct(F.lit("trace").alias("key"), F.lit(b"\x00\xff").alias("value")))
    records(spark, ORDERS, "order").withColumn("headers", F.when(F.col("offset") % 2 == 0, header)).write.parquet(orders)
    _land(spark, addresses, ADDRESSES, "address")
    assert publish() == []
    _land(spark, os.path.join(log, "b"), [(1, 1, None, "longer"), (2, 2, "k", None), (3, 3, "k", "longer")], "stream_log")
    fail.append(True)
    assert publish() == ["stream_log_copy", "stream_log_filter"]
    fail.clear()
    assert publish() == []
    messages = [(r.topic, r.key and bytes(r.key), r.value and bytes(r.value)) for r in read_outbox(spark, box).collect()]
    got = lambda topic: sorted((m[1:] for m in messages if m[0] == topic), key=repr)
    longer = [(None, b"longer"), (b"k", b"longer")]
    assert got("stream_log_filter") == sorted(longer, key=repr)
    assert got("stream_log_copy") == sorted([*longer, (b"k", b"short"), (b"k", None)], key=repr)
    assert sorted(value.decode() for _, value in got("order_join")) == sorted(EXPECTED.values())
    traced = [r for r in read_outbox(spark, box).collect() if r.topic == "order_join" and r.headers]
    assert {r.value.decode() for r in traced} == {line for offset, line in EXPECTED.items() if offset % 2 == 0}
    assert all([tuple(h) for h in r.headers] == [("trace", b"\x00\xff")] for r in traced)


def test_commits_are_worked_out_by_many_tasks(spark, tmp_path):
    task = F.udf(lambda _: TaskContext.get().taskAttemptId() + 1, "long")
    partition = F.col("id").cast("int").alias("partition")
    positions = spark.range(0, 4, 1, 4).select(F.lit("test").alias("topic"), partition, task("id").alias("next_offset"))
    before = F.broadcast(spark.createDataFrame([], POSITIONS_SCHEMA))
    _commit(spark, positions, before, "g", str(tmp_path / "commits"))
    assert spark.read.parquet(str(tmp_path / "commits")).select("next_offset").distinct().count() == 4
