"""Table and stream operators over the record envelope.

All are functions from DataFrames to a DataFrame, built from Spark's own
operators (aggregates, windows, joins), so Catalyst plans them.
"""

from tidelog.operators.asof import asof_lookup, time_bucket
from tidelog.operators.changelog import latest_table, merge_changes, table_as_of, timed_changes, versions
from tidelog.operators.join import (
    late_order_mismatches,
    match_orders,
    stream_table_join,
    timed_records,
    unmatched_orders,
)
from tidelog.operators.offsets import (
    committed_positions,
    consumer_lag,
    group_positions,
    merge_positions,
    next_offsets,
    offsets_for_time,
    read_past_positions,
)
from tidelog.operators.records import (
    audit_records,
    copy_records,
    filter_by_length,
    filter_records,
    quarantine_flags,
    split_quarantine,
    value_longer_than,
)
from tidelog.operators.smalljoin import broadcast_if_small
from tidelog.operators.timeline import effective_time

__all__ = [
    "asof_lookup",
    "audit_records",
    "broadcast_if_small",
    "committed_positions",
    "consumer_lag",
    "copy_records",
    "effective_time",
    "filter_by_length",
    "filter_records",
    "group_positions",
    "late_order_mismatches",
    "latest_table",
    "match_orders",
    "merge_changes",
    "merge_positions",
    "next_offsets",
    "offsets_for_time",
    "quarantine_flags",
    "read_past_positions",
    "split_quarantine",
    "stream_table_join",
    "table_as_of",
    "time_bucket",
    "timed_changes",
    "timed_records",
    "unmatched_orders",
    "value_longer_than",
    "versions",
]
