"""Text functions over record keys and values.

Records land with binary keys and values. Everything that reads them as text
goes through :func:`decode_utf8`, which repairs ill-formed bytes the way the
Unicode standard recommends: each maximal ill-formed subsequence becomes one
U+FFFD. All helpers return Spark ``Column`` expressions so they stay inside
whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text put between the order and the address by the default joiner.
SEND_TO = " send to "

# Text printed for a null field in an audit line.
NULL_TEXT = "null"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c: Column | str) -> Column:
    """Binary -> UTF-8 text; nulls stay null, ill-formed bytes become U+FFFD."""
    return F.make_valid_utf8(_col(c).cast("string"))


def encode_utf8(c: Column | str) -> Column:
    """UTF-8 text -> binary; nulls stay null."""
    return F.encode(_col(c), "UTF-8")


def is_well_formed_utf8(c: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8; null and empty count as well formed."""
    return F.coalesce(F.is_valid_utf8(_col(c).cast("string")), F.lit(True))


def utf16_length(c: Column | str) -> Column:
    """Length in UTF-16 code units: a character beyond U+FFFF counts two.

    Spark's ``length`` counts code points, which differs for emoji and other
    supplementary characters.
    """
    return (F.octet_length(F.encode(_col(c), "UTF-16BE")) / 2).cast("int")


def longer_than(c: Column | str, n: int) -> Column:
    """``utf16_length(c) > n``; null for a null value, so a filter drops it.

    A value of at most ``n`` bytes cannot exceed ``n`` UTF-16 units, and one of
    more than ``n`` code points always does, so the re-encoding is only done in
    between.
    """
    c = _col(c)
    return (
        F.when(F.octet_length(c) <= n, F.lit(False))
        .when(F.char_length(c) > n, F.lit(True))
        .otherwise(utf16_length(c) > n)
    )


def utc_timestamp(value) -> Column:
    """A moment as a timestamp literal, independent of the session time zone.

    ``value`` is a ``datetime`` (naive ones are read as UTC) or ISO text, with
    or without a time (text without a zone offset is read as UTC).
    """
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    text = str(value).strip()
    day, time = text[:10], text[10:].lstrip("T ") or "00:00:00"
    time = re.sub(r"^(\d\d:\d\d)(?!:?\d)", r"\1:00", time)
    if re.search(r"[+-]\d\d$", time):
        time += ":00"
    elif not (time.endswith("Z") or re.search(r"[+-]\d\d:?\d\d$", time)):
        time += "+00:00"
    text = f"{day} {time}"
    return F.lit(text).cast("timestamp")


def before_epoch(c: Column | str) -> Column:
    """True for a timestamp before 1970-01-01 00:00:00 UTC (a producer that set no time)."""
    return F.unix_micros(_col(c)) < 0


def send_to(order: Column | str, address: Column | str) -> Column:
    """Default joiner: ``<order> send to <address>``."""
    return F.concat(_col(order), F.lit(SEND_TO), _col(address))


def audit_line(
    topic: Column | str = "topic",
    partition: Column | str = "partition",
    offset: Column | str = "offset",
    key: Column | str = "key",
    value: Column | str = "value",
) -> Column:
    """One audit line per consumed record.

    ``topic=.. partition=.. offset=.. key=.. value=..`` with numbers in decimal
    and null fields printed as ``null``; nothing trimmed or escaped.
    """

    def show(c: Column | str) -> Column:
        return F.coalesce(_col(c).cast("string"), F.lit(NULL_TEXT))

    return F.concat(
        F.lit("topic="), show(topic),
        F.lit(" partition="), show(partition),
        F.lit(" offset="), show(offset),
        F.lit(" key="), show(key),
        F.lit(" value="), show(value),
    )
