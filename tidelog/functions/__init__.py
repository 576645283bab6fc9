"""Column functions: text decoding, lengths, joiners and audit lines."""

from tidelog.functions.text import (
    NULL_TEXT,
    SEND_TO,
    audit_line,
    before_epoch,
    decode_utf8,
    encode_utf8,
    is_well_formed_utf8,
    longer_than,
    send_to,
    utf16_length,
    utc_timestamp,
)

__all__ = [
    "NULL_TEXT",
    "SEND_TO",
    "audit_line",
    "before_epoch",
    "decode_utf8",
    "encode_utf8",
    "is_well_formed_utf8",
    "longer_than",
    "send_to",
    "utf16_length",
    "utc_timestamp",
]
