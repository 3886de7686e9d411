"""Labelled training tables for the next-season forecast.

Labels come from a key join (the same batter's row of the next season), so
no window spans a batter's whole career.  Split boundaries and imputation
means are computed as tiny aggregates: a scalar season, or one row per split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstats.operators.guards import guarded_left_join

KEYS = ("mlb_season", "batter")
LABEL = "nextYearHits"

# The eight model features, in the order the model sees them.
FEATURES = (
    "hits", "strikeouts",
    "hits_slump_count", "hits_slump_days", "hits_slump_avg_len",
    "strikeouts_slump_count", "strikeouts_slump_days", "strikeouts_slump_avg_len",
)


def last_season(df: DataFrame, season: str = "mlb_season") -> int | None:
    """The largest season in ``df`` (one scalar brought to the driver)."""
    return df.agg(F.max(season).alias("s")).first()["s"]


def with_next_season_label(features: DataFrame, value: str = "hits", name: str = LABEL) -> DataFrame:
    """Attach the batter's ``value`` in season + 1; drop the last season.

    A batter absent in season + 1 gets null, even if they played later.
    """
    last = last_season(features)
    nxt = features.select((F.col("mlb_season") - 1).alias("mlb_season"), "batter",
                          F.col(value).cast("bigint").alias(name))
    current = features if last is None else features.filter(F.col("mlb_season") < F.lit(last))
    return guarded_left_join(current, nxt, KEYS, what="next-season label")


def split_by_season(labelled: DataFrame, test_season: int | None = None) -> DataFrame:
    """``split`` is ``test`` for the test season (default: the latest) and ``train`` before it.

    Seasons after an explicit test season are left out, so every training
    season precedes the test season.
    """
    if test_season is None:
        test_season = last_season(labelled)
    if test_season is None:
        return labelled.withColumn("split", F.lit(None).cast("string")).limit(0)
    return (labelled.filter(F.col("mlb_season") <= F.lit(test_season))
            .withColumn("split", F.when(F.col("mlb_season") == F.lit(test_season), F.lit("test"))
                        .otherwise(F.lit("train"))))


def is_incomplete(columns: Sequence[str] = FEATURES):
    """True when any of ``columns`` is null."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def incomplete_rows(df: DataFrame, columns: Sequence[str] = FEATURES) -> DataFrame:
    return df.filter(is_incomplete(columns))


def impute_from_incomplete(df: DataFrame, columns: Sequence[str], mask_columns: Sequence[str] = FEATURES,
                           by: str = "split") -> DataFrame:
    """Fill each column's nulls with its mean over the incomplete rows of the same ``by`` group.

    A row is incomplete when any of ``mask_columns`` is null.  The means are
    one aggregate with one row per group, joined back by broadcast.  When a
    group has no incomplete rows, or a column is null on all of them, its
    nulls stay.  Every filled column is returned as double.
    """
    incomplete = is_incomplete(mask_columns)
    means = df.groupBy(by).agg(*[F.avg(F.when(incomplete, F.col(c).cast("double"))).alias(f"__mean_{c}")
                                 for c in columns])
    # One row per split value: bounded by the number of splits.
    joined = df.join(F.broadcast(means), by, "left")
    filled = {c: F.coalesce(F.col(c).cast("double"), F.col(f"__mean_{c}")) for c in columns}
    return joined.withColumns(filled).drop(*[f"__mean_{c}" for c in columns]).select(*df.columns)


def audit_by_split(df: DataFrame, columns: Sequence[str], stage: str) -> DataFrame:
    """(split, stage, column_name, null_count) for each split and column, in one pass."""
    wide = df.groupBy("split").agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return (wide.unpivot(["split"], list(columns), "column_name", "null_count")
            .select("split", F.lit(stage).alias("stage"), "column_name",
                    F.col("null_count").cast("bigint")))
