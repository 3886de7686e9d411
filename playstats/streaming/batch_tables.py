"""Tables that a stream keeps current, one batch at a time.

Each batch appends the rows it changed, in a folder of its own that a replayed
batch overwrites; the current row of a key is that of its latest batch.  Every
so many batches the current rows are written out in full, so what is read later
is one such table and the few changes after it, however long the stream has run.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstats.sources.sinks import read_or_empty

#: After so many batches the current rows are written in full.
MERGE_BATCHES = 20


def batch_folder(path: str, batch_id: int) -> str:
    return os.path.join(path, f"batch_id={batch_id}")


def batches_in(df: DataFrame) -> set[int]:
    """Numbers of the batches whose files ``df`` reads."""
    return {int(batch) for file in df.inputFiles() for batch in re.findall(r"/batch_id=([0-9]+)/", file)}


@dataclass(frozen=True)
class BatchTable:
    """Rows by ``keys``, partitioned by season; ``schema`` names all their columns."""

    changes: str
    merged: str
    keys: tuple[str, ...]
    schema: str

    def write(self, changed: DataFrame, batch_id: int) -> DataFrame:
        """Store the rows that a batch changed and read them back."""
        folder = batch_folder(self.changes, batch_id)
        changed.write.mode("overwrite").partitionBy("mlb_season").parquet(folder)
        return changed.sparkSession.read.schema(self.schema).parquet(folder)

    def rows(self, spark: SparkSession, through: int | None = None, seasons: Sequence[int] | None = None) -> DataFrame:
        """The newest full table before batch ``through`` and the changes after it, up to that batch."""
        merged, changes = (read_or_empty(spark, path, f"{self.schema}, batch_id bigint") for path in (self.merged, self.changes))
        newest = max((batch for batch in batches_in(merged) if through is None or batch < through), default=-1)
        later = F.col("batch_id") > newest
        if through is not None:
            later &= F.col("batch_id") <= through
        out = merged.filter(F.col("batch_id") == newest).unionByName(changes.filter(later))
        return out if seasons is None else out.filter(F.col("mlb_season").isin(list(seasons)))

    def current(self, spark: SparkSession, through: int | None = None, seasons: Sequence[int] | None = None) -> DataFrame:
        """The latest row of every key; no rows before the first batch."""
        rows = self.rows(spark, through, seasons)
        values = F.struct(*(c for c in rows.columns if c not in (*self.keys, "batch_id")))
        return rows.groupBy(*self.keys).agg(F.max_by(values, "batch_id").alias("latest")).select(*self.keys, "latest.*")

    def merge(self, spark: SparkSession, batch_id: int) -> None:
        """Write the current rows after batch ``batch_id`` in full."""
        (self.current(spark, batch_id).write.mode("overwrite").partitionBy("mlb_season")
         .parquet(batch_folder(self.merged, batch_id)))
