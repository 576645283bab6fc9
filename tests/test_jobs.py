import datetime as dt
import os

from pyspark import TaskContext
from pyspark.sql import functions as F

from conftest import EPOCH, records
from test_join import ADDRESSES, EXPECTED, ORDERS
from tidelog.operators.join import stream_table_join
from tidelog.plans import jobs
from tidelog.plans.joinstate import ADDRESS_SCHEMA, JoinState
from tidelog.plans.progress import RangeStore
from tidelog.plans.state import work_root
from tidelog.sources import kafka

COMMITS = "group_id string, topic string, partition int, next_offset long, metadata string, commit_timestamp timestamp"


def _land(spark, path, rows, topic):
    records(spark, rows, topic=topic).coalesce(1).write.mode("overwrite").parquet(path)


def test_incremental_join_runs_add_up_to_one_full_run(spark, tmp_path):
    orders_dir, addr = str(tmp_path / "orders"), str(tmp_path / "address")
    _land(spark, addr, ADDRESSES, "address")
    _land(spark, os.path.join(orders_dir, "a"), ORDERS[:6], "order")
    run = str(tmp_path / "run")
    first = jobs.run_order_join(spark, orders_dir, addr, run)
    assert {r.offset for r in first.collect()} == {o for o in EXPECTED if o < 6}
    # More orders land; the next run starts at the saved positions.
    _land(spark, os.path.join(orders_dir, "b"), ORDERS[6:] + [ORDERS[2]], "order")
    second = jobs.run_order_join(spark, orders_dir, addr, run)
    got = second.collect()
    assert {r.offset: r.value for r in got} == EXPECTED
    assert len(got) == len(EXPECTED)
    # From the end positions nothing is left to do.
    third = jobs.run_order_join(spark, orders_dir, addr, run)
    assert third.count() == len(EXPECTED)


def test_incremental_join_from_given_positions(spark, tmp_path):
    orders, addr = str(tmp_path / "orders"), str(tmp_path / "address")
    _land(spark, addr, ADDRESSES, "address")
    _land(spark, orders, ORDERS, "order")
    since = spark.createDataFrame([("order", 0, 4)], "topic string, partition int, next_offset long")
    out = jobs.run_order_join(spark, orders, addr, str(tmp_path / "run"), start_positions=since)
    assert {r.offset for r in out.collect()} == {o for o in EXPECTED if o >= 4}
    batch = stream_table_join(records(spark, ORDERS, "order"), records(spark, ADDRESSES, "address"), since=since)
    assert sorted(out.collect()) == sorted(batch.collect())


def test_consumer_runs_never_repeat_and_keep_idle_positions(spark, tmp_path):
    src = str(tmp_path / "test")
    rows = [(o, o, "k", f"v{o}", o % 2) for o in range(10)]
    _land(spark, os.path.join(src, "a"), rows, "test")
    history = spark.createDataFrame(
        [("g", "test", 0, 4, None, None), ("g", "stream_log", 3, 77, None, None), ("h", "test", 1, 9, None, None)],
        COMMITS,
    ).withColumn("commit_timestamp", F.current_timestamp())
    run = str(tmp_path / "run")
    lines, positions = jobs.run_consumer(spark, src, history, "g", run)
    assert sorted(r.offset for r in lines.collect()) == [1, 3, 4, 5, 6, 7, 8, 9]
    pos = {(r.topic, r.partition): r.next_offset for r in positions.collect()}
    assert pos == {("test", 0): 9, ("test", 1): 10, ("stream_log", 3): 77}
    lines, positions = jobs.run_consumer(spark, src, history, "g", run)
    assert lines.count() == 8
    assert {(r.topic, r.partition): r.next_offset for r in positions.collect()} == pos
    _land(spark, os.path.join(src, "b"), [(10, 10, "k", "new", 0)], "test")
    lines, positions = jobs.run_consumer(spark, src, history, "g", run)
    assert sorted(r.offset for r in lines.collect())[-1] == 10 and lines.count() == 9
    assert {(r.topic, r.partition): r.next_offset for r in positions.collect()}[("test", 0)] == 11


def test_copy_job_rerun_adds_nothing(spark, tmp_path):
    src = str(tmp_path / "log")
    _land(spark, os.path.join(src, "a"), [(o, o, "k", "abcdefg") for o in range(5)], "stream_log")
    run = str(tmp_path / "run")
    assert jobs.run_copy(spark, src, run).count() == 5
    assert jobs.run_copy(spark, src, run).count() == 5
    out = jobs.run_filter(spark, src, str(tmp_path / "run2"))
    assert {r.topic for r in out.collect()} == {"stream_log_filter"}


def test_records_that_land_late_are_copied_and_joined(spark, tmp_path):
    src, run = str(tmp_path / "log"), str(tmp_path / "run")
    for part, offsets in (("a", range(5, 10)), ("b", range(5)), ("c", range(3, 7))):
        _land(spark, os.path.join(src, part), [(o, o, "k", f"v{o}") for o in offsets], "stream_log")
        copied = jobs.run_copy(spark, src, run)
    assert sorted(r.offset for r in copied.collect()) == list(range(10))

    orders, addresses, joined = str(tmp_path / "o"), str(tmp_path / "a"), str(tmp_path / "joined")
    _land(spark, os.path.join(addresses, "a"), [(0, 5, "a", "Seoul"), (1, 30, "a", "Busan")], "address")
    for part, rows in (("a", [(5, 40, "a", "pen")]), ("b", [(2, 20, "a", "cup"), (5, 40, "a", "pen")])):
        _land(spark, os.path.join(orders, part), rows, "order")
        out = jobs.run_order_join(spark, orders, addresses, joined)
    assert sorted((r.offset, r.value) for r in out.collect()) == [(2, "cup send to Seoul"), (5, "pen send to Busan")]


def test_an_empty_topic_gives_an_empty_copy(spark, tmp_path):
    os.mkdir(tmp_path / "log")
    assert jobs.run_copy(spark, str(tmp_path / "log"), str(tmp_path / "run")).collect() == []


def test_landed_ranges_hand_on_what_is_new(spark, tmp_path):
    src, run = str(tmp_path / "log"), str(tmp_path / "run")
    fresh = []
    for part, offsets in (("a", [4, 5, 9]), ("b", [5, 6, 12]), ("c", [7, 8, 4]), ("d", [])):
        _land(spark, os.path.join(src, part), [(o, o, "k", "v") for o in offsets], "stream_log")
        new, ranges = jobs.run_landed_ranges(spark, [src], run)
        fresh.append(sorted(r.offset for r in new.collect()))
    assert fresh == [[4, 5, 9], [6, 12], [7, 8], []]
    rows = sorted((r.first_offset, r.last_offset, r.missing_before) for r in ranges.collect())
    assert rows == [(4, 9, None), (12, 12, 2)]


def test_work_root_reads_the_session_setting(spark):
    root = work_root(spark)
    assert root
    assert root == (spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir())


def test_kafka_options():
    opts = kafka.subscribe_options("b:9092", ["test", "stream_log"], starting="latest")
    assert opts == {
        "kafka.bootstrap.servers": "b:9092",
        "subscribe": "test,stream_log",
        "includeHeaders": "true",
        "failOnDataLoss": "true",
        "startingOffsets": "latest",
    }
    capped = kafka.subscribe_options("b:9092", ["order"], max_offsets_per_trigger=5000, fail_on_data_loss=False)
    assert capped["maxOffsetsPerTrigger"] == "5000" and capped["failOnDataLoss"] == "false"
    opts = kafka.assign_options("b:9092", {"test": [2, 0]}, starting={"test": {0: 5, 2: 7}})
    assert opts["assign"] == '{"test": [0, 2]}'
    assert opts["startingOffsets"] == '{"test": {"0": 5, "2": 7}}'


def test_kafka_writer_projection(spark):
    df = spark.createDataFrame([("k", "v", "t", 3, 9)], "key string, value string, topic string, partition int, offset long")
    out = kafka.to_kafka_rows(df)
    assert out.columns == ["key", "value"]
    assert dict(out.dtypes) == {"key": "binary", "value": "binary"}
    saved = spark.createDataFrame([("test", 0, 5), ("test", 2, 7)], "topic string, partition int, next_offset long")
    assert kafka.positions_to_starting(saved) == {"test": {0: 5, 2: 7}}


def test_command_line_runs_jobs(spark, tmp_path):
    from tidelog.cli import main

    orders, addr = str(tmp_path / "orders"), str(tmp_path / "address")
    _land(spark, addr, ADDRESSES, "address")
    _land(spark, orders, ORDERS, "order")
    run = str(tmp_path / "run")
    out = main(["order-join", "--orders", orders, "--addresses", addr, "--run-dir", run], spark=spark)
    assert {r.offset: r.value for r in out.collect()} == EXPECTED
    main(["stream-join", "--orders", orders, "--addresses", addr, "--out", str(tmp_path / "s"),
          "--checkpoint", str(tmp_path / "ck"), "--once"], spark=spark)
    assert {r.offset for r in spark.read.parquet(str(tmp_path / "s")).collect()} == set(EXPECTED)


def test_kafka_reader_is_built_from_options(spark):
    # The connector is not on the test classpath: the reader is built, loading fails.
    import pytest
    from pyspark.errors import AnalysisException

    opts = kafka.subscribe_options("localhost:1", ["test"])
    with pytest.raises(AnalysisException, match="kafka"):
        kafka.read_kafka(spark, opts, stream=False).schema


def test_command_line_other_jobs(spark, tmp_path):
    from tidelog.cli import main

    log, addr, test = str(tmp_path / "log"), str(tmp_path / "address"), str(tmp_path / "test")
    _land(spark, log, [(o, o, "k", "abcdefg" if o % 2 else "abc") for o in range(6)], "stream_log")
    _land(spark, addr, ADDRESSES, "address")
    _land(spark, test, [(o, o, "u1", f"v{o}") for o in range(4)], "test")
    commits = str(tmp_path / "commits")
    spark.createDataFrame([("g", "test", 0, 2, None, None)], COMMITS).withColumn(
        "commit_timestamp", F.current_timestamp()
    ).write.parquet(commits)
    assert main(["copy", "--source", log, "--run-dir", str(tmp_path / "c")], spark=spark).count() == 6
    assert main(["filter", "--source", log, "--run-dir", str(tmp_path / "f")], spark=spark).count() == 3
    table = main(["changelog-table", "--source", addr, "--run-dir", str(tmp_path / "t")], spark=spark)
    assert {r.key: r.value for r in table.collect()} == {"a": "Jeju", "c": "Incheon"}
    lines = main(["consumer", "--source", test, "--commits", commits, "--group", "g", "--run-dir", str(tmp_path / "g")], spark=spark)
    assert sorted(r.offset for r in lines.collect()) == [2, 3]
    main(["stream-audit", "--source", test, "--out", str(tmp_path / "a"), "--checkpoint", str(tmp_path / "ack"), "--once"], spark=spark)
    assert spark.read.parquet(str(tmp_path / "a")).count() == 4


def test_join_runs_go_on_from_both_inputs(spark, tmp_path):
    from tidelog.plans.joinstate import JoinState
    from tidelog.sources.topics import read_records, read_records_stream

    orders, addresses, run = str(tmp_path / "o"), str(tmp_path / "a"), str(tmp_path / "run")
    order_parts = [
        [(0, 10, "a", "pen"), (1, 40, "b", "cup")],
        [(2, 60, "a", "mat"), (3, 61, "c", "hat"), (1, 40, "b", "cup")],
        # A partition without earlier records, with an order from long ago.
        [(0, 12, "a", "old", 1), (4, 90, "b", "bag")],
        [],
    ]
    address_parts = [
        [(0, 5, "a", "Seoul"), (1, 30, "b", "Busan"), (2, 35, "a", "Daegu")],
        [(3, 50, "a", None), (4, 55, "c", "Jeju")],
        [(5, 80, "b", "Ulsan")],
        [],
    ]
    for i, (o, a) in enumerate(zip(order_parts, address_parts, strict=True)):
        _land(spark, os.path.join(orders, f"p{i}"), o, "order")
        _land(spark, os.path.join(addresses, f"p{i}"), a, "address")
        out = jobs.run_order_join(spark, orders, addresses, run)
    want = stream_table_join(read_records(spark, orders), read_records(spark, addresses))
    assert sorted(out.collect()) == sorted(want.collect())
    assert {r.value for r in out.collect()} == {
        "pen send to Seoul", "cup send to Busan", "hat send to Jeju", "old send to Seoul", "bag send to Ulsan"
    }
    assert JoinState(spark, os.path.join(run, "state")).latest() == 3
    # What the runs wrote can be read as a topic, in batch and as a stream.
    topic = os.path.join(run, "out")
    assert sorted((r.partition, r.offset) for r in read_records(spark, topic).collect()) == [(0, 0), (0, 1), (0, 3), (0, 4), (1, 0)]
    seen = str(tmp_path / "seen")
    read_records_stream(spark, topic).writeStream.format("parquet").option("path", seen).option(
        "checkpointLocation", str(tmp_path / "ck")
    ).trigger(availableNow=True).start().awaitTermination()
    assert sorted(r.partition for r in spark.read.parquet(seen).collect()) == [0, 0, 0, 0, 1]


def test_only_addresses_that_orders_can_meet_are_kept(spark):
    from tidelog.plans.joinstate import ADDRESS_SCHEMA, PROGRESS_SCHEMA, still_needed

    at = lambda s: EPOCH + dt.timedelta(seconds=s)
    rows = [("a", "Seoul", 0, at(5)), ("a", "Busan", 1, at(10)), ("b", "Jeju", 2, at(3)), ("b", None, 3, at(20)), ("a", "Ulsan", 4, at(30))]
    progress = [(1, "order", 0, 9, at(20)), (1, "order", 1, 9, at(25)), (0, "address", 0, 9, at(1))]
    kept = still_needed(spark.createDataFrame(rows, ADDRESS_SCHEMA), spark.createDataFrame(progress, PROGRESS_SCHEMA))
    assert sorted((r.key, r.value) for r in kept.collect()) == [("a", "Busan"), ("a", "Ulsan")]


def _ranges_by_task(spark):
    """Four ranges, each with the number of the task that made it as its first offset."""
    task = F.udf(lambda _: TaskContext.get().taskAttemptId(), "long")
    return spark.range(0, 4, 1, 4).select(
        F.lit("t").alias("topic"), F.col("id").cast("int").alias("partition"), task("id").alias("first_offset"), F.lit(1 << 40).alias("last_offset")
    )


def test_join_progress_is_worked_out_by_many_tasks(spark, tmp_path):
    state = JoinState(spark, str(tmp_path))
    progress = _ranges_by_task(spark).select(
        F.lit(1).alias("side"), "topic", "partition", F.col("first_offset").alias("next_offset"), F.lit(EPOCH).alias("max_ts")
    )
    state.save(0, progress, spark.createDataFrame([], ADDRESS_SCHEMA), whole=True)
    assert state.progress(0).select("next_offset").distinct().count() == 4


def test_saved_ranges_are_worked_out_by_many_tasks(spark, tmp_path):
    store = RangeStore(spark, str(tmp_path))
    store.save(0, _ranges_by_task(spark))
    assert store.read(0).select("first_offset").distinct().count() == 4
