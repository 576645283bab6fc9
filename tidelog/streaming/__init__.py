"""Continuous queries: copy, filter and audit streams, the changelog table, and
the stream-table join with keyed state. Each ``start_*`` function returns a
running ``StreamingQuery`` whose progress lives in its checkpoint."""
