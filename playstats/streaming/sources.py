"""Streaming readers over the input tables' Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of table ``name``: its Parquet files in ``data_dir``.

    ``data_dir`` may hold either ``<name>.parquet`` files or a folder of that
    name with part files.  The schema is taken from a batch read, as a file
    stream needs it up front.
    """
    folder = os.path.join(data_dir, f"{name}.parquet")
    if os.path.isdir(folder):
        path, pattern = folder, "*.parquet"
    else:
        path, pattern = data_dir, f"{name}.parquet"
    schema = spark.read.option("pathGlobFilter", pattern).parquet(path).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def stream_folder(spark: SparkSession, path: str, like: DataFrame,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of the Parquet files arriving in ``path``, with ``like``'s schema."""
    reader = spark.readStream.schema(like.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
