"""Saved progress of jobs (positions or ranges of offsets), one immutable version per completed run.

A run first writes its output, then its new progress as version ``N``; a
version counts only once its write has completed. Outputs are written to a
folder named after the same ``N``, so a run that failed before saving its
progress is simply redone under the same number, overwriting its partial
output, and readers skip outputs of versions that were never saved.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.plans.state import committed_versions
from tidelog.sources.envelope import POSITIONS_SCHEMA, RANGES_SCHEMA


class ProgressStore:
    """Versions of a small table under ``path``, by number."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def versions(self) -> list[int]:
        return committed_versions(self.spark, self.path)

    def latest(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def next_version(self) -> int:
        last = self.latest()
        return 0 if last is None else last + 1

    def read(self, version: int | None = None) -> DataFrame | None:
        version = self.latest() if version is None else version
        if version is None:
            return None
        path = os.path.join(self.path, f"seq={version}")
        return self.spark.read.schema(self.schema).parquet(path).select(*self.schema.fieldNames())

    def read_before(self, version: int) -> DataFrame:
        """The last version below ``version``; an empty table if there is none."""
        earlier = [v for v in self.versions() if v < version]
        return self.read(earlier[-1]) if earlier else self.spark.createDataFrame([], self.schema)

    def save(self, version: int, rows: DataFrame) -> None:
        # As many files as the rows need. They are dealt out anew for it: with coalesce()
        # a single task would also work out all of them.
        rows.select(*self.schema.fieldNames()).hint("rebalance").write.mode("overwrite").parquet(
            os.path.join(self.path, f"seq={version}")
        )


class PositionStore(ProgressStore):
    """The next offset to read of each partition."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, POSITIONS_SCHEMA)


class RangeStore(ProgressStore):
    """The ranges of offsets read from each partition."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, RANGES_SCHEMA)


def read_versioned_output(spark: SparkSession, out: str, store: ProgressStore, schema: T.StructType) -> DataFrame:
    """Rows of every run whose progress was saved (column ``run`` dropped).

    ``schema`` is the rows' schema; the ``run`` folder column is added to it.
    """
    last = store.latest()
    df = spark.read.schema(T.StructType(schema.fields + [T.StructField("run", T.IntegerType())])).parquet(out)
    if last is None:
        return df.where(F.lit(False)).drop("run")
    return df.where(F.col("run") <= last).drop("run")
