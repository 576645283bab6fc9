"""How many texts a Python task holds at once."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Spark's own default of 10,000 rows suits short values, not whole documents.
DOCS_PER_BATCH = "1000"


def read_in_small_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of ``DOCS_PER_BATCH`` for the rest of the session."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", DOCS_PER_BATCH)


def sampled(value: Column, share: float) -> Column:
    """Whether a row is in a sample of this share of all rows (0 to 1), chosen by a hash of ``value``."""
    return F.shiftrightunsigned(F.xxhash64(value), 1) <= F.lit(min(int(share * 2.0**63), 2**63 - 1))
