"""Converting legacy ARC web archives to WARC, and reading WARC files.

An ARC file is a run of records, each a header line that ends with the length
of what follows. The fields of the line depend on the version that the last
``filedesc:`` record states. The converter makes the WARC header from them: a
record id from the record's place, the date, the type and the payload digest.
Of equal payloads only one is stored; the others become revisit records.

Archives may be compressed with gzip, as a whole or record by record. They are
read whole by the tasks, one file at a time, so keep files well below an
executor's memory.
"""

from __future__ import annotations

import gzip
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.stored import stored
from tidelog.operators.smalljoin import broadcast_if_small

# Fields of an ARC header line, by version. Only the address can hold spaces.
ARC_FIELDS = {
    b"1": ("uri", "ip", "date", "content_type", "length"),
    b"2": ("uri", "ip", "date", "content_type", "status", "checksum", "location", "offset", "file", "length"),
}
RECORD = "archive string, position long, uri string, ip string, date string, content_type string, http_header string, payload binary"
WARC_RECORD = "record_type string, record_id string, refers_to string, uri string, date string, payload_digest string, http_header string, payload binary"
WARC_END = "\r\n\r\n"
GZIP = b"\x1f\x8b"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Shorter payloads are stored each time.
MIN_REVISIT_BYTES = 1000


def split_http(block: bytes) -> tuple[str | None, bytes]:
    """The header and the body of an HTTP response; no header if the block is none."""
    if not block.startswith(b"HTTP/"):
        return None, block
    ends = [(at, len(end)) for end in (b"\r\n\r\n", b"\n\n") if (at := block.find(end)) >= 0]
    at, width = min(ends, default=(len(block), 0))
    return block[:at].decode("utf-8", "replace"), block[at + width :]


def arc_records(content: bytes) -> Iterator[tuple]:
    """(position, uri, ip, date, content type, HTTP header, payload) of each record of an ARC file.

    A file that ends within a record gives what is there of it. Raises
    ValueError where a header line has no length.
    """
    at, fields = 0, ARC_FIELDS[b"1"]
    while at < len(content):
        if content[at : at + 1] == b"\n":
            at += 1
            continue
        end = content.find(b"\n", at)
        line = content[at : end if end >= 0 else len(content)].rstrip(b"\r")
        length = line.rpartition(b" ")[2]
        if not length.isdigit():
            raise ValueError(f"no record length in the ARC header line at byte {at}")
        start = at + len(line) + 1 if end < 0 else end + 1
        block = content[start : start + int(length)]
        if line.startswith(b"filedesc:"):
            fields = ARC_FIELDS.get(block.split(b" ", 1)[0], fields)
        else:
            values = line.decode("utf-8", "replace").rsplit(" ", len(fields) - 1)
            named = dict(zip(fields, values, strict=False))
            yield (at, *(named.get(x) for x in ("uri", "ip", "date", "content_type")), *split_http(block))
        at = start + int(length)


def warc_records(content: bytes) -> Iterator[tuple]:
    """The columns of ``WARC_RECORD`` for each record of a WARC file."""
    at = 0
    while (at := content.find(b"WARC/", at)) >= 0:
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        named = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        start = end + 4
        at = start + int(named["content-length"])
        digest = named.get("warc-payload-digest", "").rpartition(":")[2] or None
        wanted = ("warc-type", "warc-record-id", "warc-refers-to", "warc-target-uri", "warc-date")
        yield (*(named.get(x) for x in wanted), digest, *split_http(content[start:at]))


def _read(spark: SparkSession, path: str, parse: Callable, schema: str, with_archive: bool) -> DataFrame:
    columns = [x.split()[0] for x in schema.split(", ")]

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, content in zip(batch["path"], batch["content"], strict=True):
                content = gzip.decompress(content) if content.startswith(GZIP) else content
                rows = [(archive, *r) if with_archive else r for r in parse(content)]
                yield pd.DataFrame(rows, columns=columns)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInPandas(records, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """All records but the file descriptions of the ARC files under ``path``."""
    return _read(spark, path, arc_records, RECORD, True)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files under ``path``; a revisit has its HTTP header but no payload."""
    return _read(spark, path, warc_records, WARC_RECORD, False)


def http_field(name: str, header: str = "http_header") -> Column:
    """A field of an HTTP header, null if it is missing."""
    found = F.regexp_extract(F.col(header), rf"(?im)^{name}:[ \t]*(.*?)\s*$", 1)
    return F.when(found != "", found)


def _record_id(archive: Column, position: Column) -> Column:
    digits = F.md5(F.concat_ws(" ", archive, position.cast("string")))
    groups = [F.substring(digits, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *groups), F.lit(">"))


def as_warc(records: DataFrame, rank: Column, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """WARC records (column ``record``) from those of :func:`read_arc`.

    Of records with equal payloads of at least ``min_revisit_bytes``, the one
    with the highest ``rank`` (then the last record id) keeps the payload; null
    ranks lowest. Records without an HTTP header become resources.
    """
    records = records.withColumns(
        {
            "rank": rank,
            "record_id": _record_id(F.col("archive"), F.col("position")),
            "digest": F.sha1("payload"),
            "long_enough": F.octet_length("payload") >= min_revisit_bytes,
        }
    )
    originals = (
        records.where("long_enough")
        .groupBy("digest")
        .agg(F.count("*").alias("n"), F.max(F.struct("rank", "record_id"))["record_id"].alias("original"))
        .where("n > 1")
        .select("digest", "original")
    )
    # Few digests are shared, so that payloads rarely have to be shuffled.
    originals = broadcast_if_small(stored(originals, "webarchive"))
    records = records.join(originals, "digest", "left")
    revisit = F.col("long_enough") & F.coalesce(F.col("original") != F.col("record_id"), F.lit(False))
    is_http = F.col("http_header").isNotNull()
    head = F.when(is_http, F.concat("http_header", F.lit(WARC_END))).otherwise("").cast("binary")
    block = F.when(revisit, head).otherwise(F.concat(head, F.col("payload")))
    date = F.date_format(F.try_to_timestamp(F.col("date"), F.lit("yyyyMMddHHmmss")), "yyyy-MM-dd'T'HH:mm:ss'Z'")

    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value)

    fields = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        field("WARC-Type", F.when(revisit, "revisit").when(is_http, "response").otherwise("resource")),
        field("WARC-Record-ID", F.col("record_id")),
        field("WARC-Date", date),
        field("WARC-Target-URI", F.col("uri")),
        field("WARC-IP-Address", F.col("ip")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, field("WARC-Refers-To", F.col("original"))),
        F.when(revisit, field("WARC-Profile", F.lit(SAME_PAYLOAD))),
        field("Content-Type", F.when(is_http, "application/http;msgtype=response").otherwise(F.col("content_type"))),
        field("Content-Length", F.octet_length(block).cast("string")),
    )
    return records.select(F.concat(F.concat(fields, F.lit(WARC_END)).cast("binary"), block).alias("record"))


def write_warc(warc: DataFrame, path: str) -> None:
    """Write ``record`` columns as WARC files compressed with gzip, one for each task.

    The text writer puts out the bytes as they are and ends each record with
    two empty lines, as the format asks.
    """
    warc.select(F.col("record").cast("string")).write.option("lineSep", WARC_END).option("compression", "gzip").text(path)
