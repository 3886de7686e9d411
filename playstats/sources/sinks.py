"""Writers for the job outputs.

Tables are written as Parquet; the season-keyed ones are partitioned so that
one season can be read, replaced or rerun alone.  Rewrites use dynamic
partition overwrite, which replaces only the partitions present in the data
being written, so a rerun after a stop never duplicates rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


#: Rows in one CSV file.  Texts may hold line breaks, so a file is read by one task.
CSV_FILE_ROWS = 500_000
#: Partitions to which a task writes side by side.
OPEN_PARTITIONS = 32


def keep_partitions_open(spark: SparkSession) -> None:
    """Let partitioned writes of this session keep a file open for each partition.

    Otherwise every task first sorts all its rows by partition, in memory.  Rows of
    partitions past ``OPEN_PARTITIONS`` are still sorted.  The setting stays, as a
    stream's file sink looks it up again for every batch.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    spark.conf.set(setting, max(int(spark.conf.get(setting)), OPEN_PARTITIONS))


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str] = ("mlb_season",)) -> None:
    """Write ``df`` partitioned by ``by``, replacing only the partitions it holds.

    The rows are not shuffled first: each task writes its own files, so a
    large season is written by many tasks in parallel rather than funnelled
    into one.
    """
    keep_partitions_open(df.sparkSession)
    (df.write
     .option("partitionOverwriteMode", "dynamic")
     .mode("overwrite")
     .partitionBy(*by)
     .parquet(path))


def read_or_empty(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The Parquet table at ``path``, or no rows if nothing was ever written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_csv(df: DataFrame, path: str, file_rows: int = CSV_FILE_ROWS) -> None:
    """Headered CSV: fields with a comma, quote or line break are quoted, quotes doubled.

    Nulls are empty fields and dates ``yyyy-MM-dd``; spaces at either end of a
    text are kept.  The output is a folder of parts with at most ``file_rows`` rows each.
    """
    (df.write.mode("overwrite")
     .option("maxRecordsPerFile", file_rows)
     .option("header", True)
     .option("quote", '"')
     .option("escape", '"')
     .option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("dateFormat", "yyyy-MM-dd")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headered CSV written by ``write_csv`` back with a known schema."""
    return (spark.read.schema(schema)
            .option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", True)
            .option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("dateFormat", "yyyy-MM-dd")
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
            .csv(path))
