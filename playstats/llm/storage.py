"""Saving intermediate tables where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playstats.sources.storage import new_run_dir


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder in shared storage and read it back.

    This cuts the lineage: a lost executor later costs a reread, never a
    recomputation of everything before.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
