from pyspark.sql import functions as F

from tidelog.functions import audit_line, decode_utf8, encode_utf8, is_well_formed_utf8, longer_than, utf16_length


def test_decode_replaces_each_maximal_ill_formed_subsequence(spark):
    cases = [
        (None, None),
        (b"", ""),
        (b"\xea\xb0\x80", "가"),
        (b"a\xffb", "a�b"),
        (b"\xff", "�"),
        (b"\xc3", "�"),
        (b"\xed\xa0\x80", "���"),
        (b"\xf0\x9f\x98", "�"),
        (b"\xf0\x9f\x98a", "�a"),
        (b"\xe0\x80\xaf", "���"),
        (b"\xf0\x9f\x98\x80", "\U0001F600"),
        (b"e\xcc\x81 ", "é "),
    ]
    df = spark.createDataFrame([(i, b) for i, (b, _) in enumerate(cases)], "i int, b binary")
    got = {r.i: r.s for r in df.select("i", decode_utf8("b").alias("s")).collect()}
    for i, (raw, want) in enumerate(cases):
        assert got[i] == want, raw
        if raw is not None:
            assert want == raw.decode("utf-8", "replace")


def test_encode_round_trip_and_well_formedness(spark):
    cases = [None, b"", b"plain", b"\xff\xfe", "가😀".encode()]
    df = spark.createDataFrame([(b,) for b in cases], "b binary")
    rows = df.select(
        "b",
        encode_utf8(decode_utf8("b")).alias("e"),
        encode_utf8(decode_utf8(encode_utf8(decode_utf8("b")))).alias("e2"),
        is_well_formed_utf8("b").alias("ok"),
    ).collect()
    for r in rows:
        raw = None if r.b is None else bytes(r.b)
        if raw is None:
            assert r.e is None and r.ok
            continue
        want = raw.decode("utf-8", "replace").encode("utf-8")
        assert bytes(r.e) == want
        assert bytes(r.e2) == want
        assert r.ok == (want == raw)


def test_utf16_length_counts_code_units(spark):
    cases = {
        "hello": 5,
        "abcdef": 6,
        "": 0,
        "가나다라마": 5,
        "😀😀😀": 6,
        "hello ": 6,
        "ééé": 6,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "v string")
    rows = df.select("v", utf16_length("v").alias("n"), longer_than("v", 5).alias("gt")).collect()
    for r in rows:
        if r.v is None:
            assert r.n is None and r.gt is None
        else:
            assert r.n == cases[r.v] == len(r.v.encode("utf-16-le")) // 2
            assert r.gt == (cases[r.v] > 5)


def test_audit_line_prints_nulls(spark):
    df = spark.createDataFrame([("test", 3, 17, None, "v "), ("test", 0, 1, "k", None)],
                               "topic string, partition int, offset long, key string, value string")
    got = sorted(r.line for r in df.select(audit_line().alias("line")).collect())
    assert got == [
        "topic=test partition=0 offset=1 key=k value=null",
        "topic=test partition=3 offset=17 key=null value=v ",
    ]


def test_times_do_not_depend_on_the_session_time_zone(spark):
    import datetime as dt

    from tidelog.functions import before_epoch, utc_timestamp

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
        row = spark.range(1).select(
            F.unix_micros(utc_timestamp("2026-05-08 00:00:00")).alias("a"),
            F.unix_micros(utc_timestamp(dt.datetime(2026, 5, 8))).alias("b"),
            F.unix_micros(utc_timestamp("2026-05-08T09:00:00+09:00")).alias("c"),
            before_epoch(F.timestamp_micros(F.lit(-1000))).alias("d"),
            before_epoch(F.timestamp_micros(F.lit(0))).alias("e"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    want = int(dt.datetime(2026, 5, 8, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert row.a == row.b == row.c == want
    assert row.d is True and row.e is False


def test_utc_timestamp_reads_dates_and_short_offsets(spark):
    from pyspark.sql import functions as F
    from tidelog.functions import utc_timestamp

    texts = ("2026-05-08", "2026-05-08 09:00:00+09", "2026-05-08T00:00:00Z", "2026-05-08 00:00")
    row = spark.range(1).select(*[F.unix_micros(utc_timestamp(t)) for t in texts]).first()
    assert set(row) == {1778198400000000}
