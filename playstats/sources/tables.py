"""Readers for the input tables.

Every table is one Parquet dataset named ``<name>.parquet`` inside a data
folder.  Reads are lazy, so the scans take part in Catalyst's column pruning
and filter push-down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

PLAY_EVENTS = "play_events"
EVENT_LINES = "event_lines"
EVENT_GLOSSARY = "event_glossary"
COLUMN_LISTING = "column_listing"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read one input table."""
    return spark.read.parquet(table_path(data_dir, name))


def read_play_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PLAY_EVENTS)


def read_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EVENT_LINES)


def read_glossary(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EVENT_GLOSSARY)


def read_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, COLUMN_LISTING)


def read_csv_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A headered CSV file or folder (the listing, the glossary, exported plays).

    With a schema the columns are typed by it; without one the types are
    inferred, which costs an extra pass over the data.
    """
    reader = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)
