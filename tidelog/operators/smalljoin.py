"""Joins against small lookup tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows broadcast to every task.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast when ``small`` has at most ``max_rows`` rows.

    The check runs a ``limit(max_rows + 1).count()``, which stops early on a
    large input. Beyond the bound the plain DataFrame comes back, and Spark
    plans a shuffle join (with adaptive skew splitting) instead.
    """
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small
