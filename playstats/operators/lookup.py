"""Small-dimension lookups: the event glossary and the column listing.

Both dimensions are fixed-size side files.  Their size is checked before one
is broadcast; a dimension above the limit is joined with a shuffle instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstats.functions.columns import column_name_from_description

# Largest dimension, in rows, that is broadcast to every executor.
BROADCAST_MAX_ROWS = 100_000


def resolve_glossary(glossary: DataFrame, code: str = "code", event: str = "event",
                     line_no: str = "line_no") -> DataFrame:
    """One row per code: the event of its row with the largest line number.

    The event is taken as written, so a null on the winning line gives null
    even when an earlier line names the code.
    """
    winner = F.max(F.struct(F.col(line_no), F.col(event).alias("event")))
    return (glossary.filter(F.col(code).isNotNull())
            .groupBy(F.col(code).alias("code"))
            .agg(winner.getField("event").alias("event")))


def maybe_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(dim)`` when it has at most ``max_rows`` rows, else ``dim``."""
    if dim.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(dim)
    return dim


def with_event_descr(plays: DataFrame, resolved: DataFrame, event_type: str = "event_type",
                     name: str = "event_descr") -> DataFrame:
    """Left-join the resolved glossary: ``name`` is the event of ``event_type``.

    The resolved glossary has one row per code, so rows never multiply; an
    unlisted or null code gives null.
    """
    dim = resolved.select(F.col("code").alias("__code"), F.col("event").alias(name))
    joined = plays.join(maybe_broadcast(dim), plays[event_type] == F.col("__code"), "left")
    return joined.drop("__code")


def listing_names(listing: DataFrame, position: str = "position",
                  description: str = "description") -> DataFrame:
    """(position, column_name) for each listing row; a name given twice is an error."""
    named = listing.select(F.col(position).alias("position"),
                           column_name_from_description(description).alias("column_name"))
    dup = F.count(F.lit(1)).over(Window.partitionBy("column_name"))
    return (named.withColumn("__n", dup)
            .filter(F.when(F.col("__n") > 1,
                           F.raise_error(F.concat(F.lit("listing gives column name twice: "),
                                                  F.col("column_name"))))
                    .otherwise(F.lit(True)))
            .drop("__n"))


def collect_listing(listing: DataFrame) -> list[str]:
    """Column names in position order, collected to the driver.

    The listing has one row per raw field (a dozen), so this is a bounded,
    schema-sized collection.
    """
    rows = listing_names(listing).orderBy("position").collect()
    if len(rows) > 10_000:
        raise ValueError("column listing is too long to be a schema")
    return [r["column_name"] for r in rows]
