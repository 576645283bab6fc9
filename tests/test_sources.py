import os

from conftest import records
from tidelog.sources import TEXT_COLUMNS, partition_scan, read_records, read_records_stream, stream_source, topic_path, write_topic
from tidelog.sources.sinks import as_topic, encode_records
from tidelog.streaming.topics import start_copy, start_filter


def test_topic_paths():
    assert topic_path("/d", "test") == "/d/test_log.parquet"
    assert topic_path("/d", "order") == "/d/order_log.parquet"
    assert topic_path("/d", "stream_log") == "/d/stream_log.parquet"


def test_single_file_and_folder_reads(spark, tmp_path):
    folder = tmp_path / "landing"
    records(spark, [(0, 0, "k", "a"), (1, 1, "k", "b")], topic="t").coalesce(1).write.parquet(str(folder / "x"))
    records(spark, [(2, 2, "k", "c")], topic="t").coalesce(1).write.parquet(str(folder / "y"))
    assert read_records(spark, str(folder)).count() == 3
    one = [f for f in os.listdir(folder / "x") if f.endswith(".parquet")][0]
    single = str(folder / "x" / one)
    assert read_records(spark, single).count() == 2
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    q = read_records_stream(spark, single).writeStream.format("parquet").option("path", out)
    q.option("checkpointLocation", ck).trigger(availableNow=True).start().awaitTermination()
    assert spark.read.parquet(out).count() == 2


def test_topic_writes_one_file_per_partition_block(spark, tmp_path):
    rows = [(o, o, f"k{o % 7}", f"v{o}", o % 3) for o in range(600)]
    text = stream_source(records(spark, rows, topic="t").repartition(16))
    path = str(tmp_path / "topic")
    write_topic(as_topic(encode_records(text), "out"), path)
    for p in range(3):
        files = [f for f in os.listdir(os.path.join(path, f"partition={p}")) if f.endswith(".parquet")]
        assert len(files) == 1
    back = spark.read.parquet(path)
    assert back.count() == 600
    assert {r.topic for r in back.select("topic").distinct().collect()} == {"out"}
    assert set(TEXT_COLUMNS) == set(back.columns)


def test_written_topics_are_read_back(spark, tmp_path):
    rows = [(o, o, "k", "abcdefg" if o % 2 else "abc", p) for o in range(10) for p in range(3)]
    source, copy = str(tmp_path / "source"), str(tmp_path / "copy")
    write_topic(records(spark, rows, topic="t"), source)
    start_copy(spark, source, copy, str(tmp_path / "ck1")).awaitTermination()
    for path in (source, copy):
        back = read_records(spark, path)
        assert {(r.partition, r.offset) for r in back.collect()} == {(r[4], r[0]) for r in rows}
        scan = partition_scan(back, [0])
        assert scan.count() == 10
        assert "PartitionFilters: [isnotnull(partition" in scan._jdf.queryExecution().toString()
        out = str(tmp_path / f"filtered-{os.path.basename(path)}")
        start_filter(spark, path, out, out + "-ck").awaitTermination()
        assert read_records(spark, out).count() == 15
