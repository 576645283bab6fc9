import os

from tidelog.operators.changelog import latest_table
from tidelog.operators.join import stream_table_join
from tidelog.operators.records import copy_records, filter_by_length
from tidelog.plans import queries
from tidelog.sources.topics import read_topic

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
PAIRWISE_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sf(data_root):
    return os.path.join(data_root, "sf0.001")


def test_batch_operators_stay_in_the_jvm(spark, data_root):
    sf = _sf(data_root)
    orders, addresses = read_topic(spark, sf, "order"), read_topic(spark, sf, "address")
    log = read_topic(spark, sf, "stream_log")
    for df in (
        stream_table_join(orders, addresses),
        latest_table(addresses),
        copy_records(log, "c"),
        filter_by_length(log, "f"),
    ):
        plan = _plan(df)
        for node in PYTHON_NODES + PAIRWISE_JOINS:
            assert node not in plan


def test_partition_scan_pushes_filter_and_prunes_columns(spark, data_root):
    plan = _plan(queries.partition_scan(spark, _sf(data_root)))
    assert "PushedFilters: [IsNotNull(partition), In(partition" in plan or "In(partition" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "timestampType" not in scan and "headers" not in scan


def test_latest_table_folds_map_side(spark, data_root):
    plan = _plan(latest_table(read_topic(spark, _sf(data_root), "address")))
    assert "partial_max_by" in plan
    assert "Window" not in plan


def test_join_shuffles_by_key_and_time_bucket(spark, data_root):
    sf = _sf(data_root)
    plan = _plan(stream_table_join(read_topic(spark, sf, "order"), read_topic(spark, sf, "address")))
    assert "hashpartitioning(_k#" in plan
    assert "_block" in plan


def test_a_topic_is_deduplicated_and_written_in_one_shuffle(spark, tmp_path):
    from conftest import records
    from tidelog.sources.sinks import write_topic_once
    from tidelog.sources.topics import read_records

    rows = [(o % 50, o % 50, "k", "v", o % 2) for o in range(200)]
    log = records(spark, rows)
    clustered = log.withColumn("_block", log["offset"]).repartition("topic", "partition", "_block")
    assert _plan(clustered.dropDuplicates(["topic", "partition", "_block", "offset"])).count("Exchange") == 1
    write_topic_once(log, str(tmp_path / "t"))
    assert read_records(spark, str(tmp_path / "t")).count() == 50


def test_a_long_partition_is_written_by_many_tasks(spark, tmp_path):
    from conftest import records
    from tidelog.sources.sinks import as_topic, write_topic_once

    log = as_topic(records(spark, [(o % 900, o, "k", "v") for o in range(1000)]), "copy")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        write_topic_once(log, str(tmp_path / "t"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    files = sorted((tmp_path / "t" / "partition=0").glob("*.parquet"))
    assert len(files) > 1
    # Each file holds a stretch of offsets of its own.
    offsets = [[r.offset for r in spark.read.parquet(str(f)).collect()] for f in files]
    assert sorted(offsets) == offsets and sum(offsets, []) == list(range(900))


def test_ranges_of_a_partition_are_merged_by_block(spark):
    from tidelog.operators.ranges import merge_ranges
    from tidelog.sources.envelope import RANGES_SCHEMA

    ranges = spark.createDataFrame([("t", 0, 0, 70000), ("t", 0, 70002, 70003), ("t", 0, 70001, 70001)], RANGES_SCHEMA)
    merged = merge_ranges(ranges)
    assert "_block" in _plan(merged)
    assert [tuple(r) for r in merged.collect()] == [("t", 0, 0, 70003)]
