"""Totals, season distributions and slump features kept current as plays arrive.

Running totals live in Spark's state store, so a batch costs its own plays and
not those before it.  Each batch appends the new totals of the keys it changed
(see ``batch_tables``).  Late plays only change totals again: no watermark drops
them.

The season distribution and the slump features need more than one key's totals.
They are computed again for the seasons, or batter seasons, that a batch changed.

The state grows with the number of keys.  With many games, set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider, which
keeps it on disk.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playstats.plans import distribution, slumps
from playstats.sources.sinks import read_or_empty, write_partitioned
from playstats.sources.storage import saved
from playstats.streaming.batch_tables import MERGE_BATCHES, BatchTable

GAME_KEYS = ("mlb_season", "game_id", "game_date", "batter")
SEASON_KEYS = ("mlb_season", "batter")
TYPES = {"mlb_season": "int", "game_id": "string", "game_date": "date", "batter": "string", "hits": "bigint",
         "plays": "bigint", "strikeouts": "bigint"}
VALUES = ("hits", "plays", "strikeouts")


@dataclass(frozen=True)
class RollupPaths:
    """Folders of one incremental job."""

    root: str

    @property
    def changes(self) -> str:
        return os.path.join(self.root, "changed_totals")

    @property
    def merged(self) -> str:
        return os.path.join(self.root, "merged_totals")

    def totals(self, keys: Sequence[str]) -> BatchTable:
        return BatchTable(self.changes, self.merged, tuple(keys), ", ".join(f"{c} {TYPES[c]}" for c in (*keys, *VALUES)))

    @property
    def distribution(self) -> str:
        return os.path.join(self.root, "season_distribution")

    @property
    def feature_log(self) -> str:
        return os.path.join(self.root, "slump_feature_log")

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "checkpoint")


#: What a job does after the totals that a batch changed are written: gets these and the batch's number.
Refresh = Callable[[DataFrame, int], None]


def start_totals(prepared_stream: DataFrame, keys: Sequence[str], paths: RollupPaths,
                 refresh: Refresh | None = None, available_now: bool = True,
                 merge_batches: int = MERGE_BATCHES) -> StreamingQuery:
    """Keep hits, plays and strikeouts per ``keys`` current over a stream of prepared plays."""
    totals = (prepared_stream.filter(F.col("batter").isNotNull()).groupBy(*keys)
              .agg(F.sum("hit_flag").cast("bigint").alias("hits"), F.count(F.lit(1)).alias("plays"),
                   F.sum("strikeout_flag").cast("bigint").alias("strikeouts")))

    table = paths.totals(keys)

    def write(changed: DataFrame, batch_id: int) -> None:
        written = table.write(changed, batch_id)
        if refresh is not None:
            refresh(written, batch_id)
        if (batch_id + 1) % merge_batches == 0:
            table.merge(changed.sparkSession, batch_id)

    writer = (totals.writeStream.outputMode("update").option("checkpointLocation", paths.checkpoint)
              .foreachBatch(write))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_totals(spark: SparkSession, paths: RollupPaths, keys: Sequence[str],
                   seasons: Sequence[int] | None = None) -> DataFrame:
    """The latest totals of every key, or of those in ``seasons``; no rows before the first batch."""
    return paths.totals(keys).current(spark, seasons=seasons)


def current_games(spark: SparkSession, paths: RollupPaths, seasons: Sequence[int] | None = None) -> DataFrame:
    """Player-game totals, as the batch job gives them."""
    return current_totals(spark, paths, GAME_KEYS, seasons).select(
        *GAME_KEYS, "hits", (F.col("hits") / F.col("plays")).alias("batting_avg"), "strikeouts")


def _seasons(changed: DataFrame) -> list[int]:
    return [r["mlb_season"] for r in changed.select("mlb_season").distinct().collect()]


def refresh_distribution(paths: RollupPaths, min_hits: int) -> Refresh:
    """Rewrite the distribution of the seasons in which a batter's totals changed."""
    def refresh(changed: DataFrame, batch_id: int) -> None:
        seasons = _seasons(changed)
        if seasons:
            totals = current_totals(changed.sparkSession, paths, SEASON_KEYS, seasons)
            batting = totals.select(*SEASON_KEYS, "hits", (F.col("hits") / F.col("plays")).alias("batting_average"),
                                    F.col("plays").alias("at_bats"))
            write_partitioned(distribution.distribution_from_totals(batting, "player", min_hits), paths.distribution)

    return refresh


def refresh_slump_features(paths: RollupPaths) -> Refresh:
    """Compute the slump features of the changed batter seasons again, from all their games."""
    def refresh(changed: DataFrame, batch_id: int) -> None:
        seasons = _seasons(changed)
        if seasons:
            games = current_games(changed.sparkSession, paths, seasons)
            games = saved(games.join(changed.select(*SEASON_KEYS).distinct(), list(SEASON_KEYS), "left_semi"), "changed_seasons")
            features = slumps.slump_features(games).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            write_partitioned(features, paths.feature_log, ("mlb_season", "batch_id"))

    return refresh


FEATURE_LOG_SCHEMA = ("batter string, " + ", ".join(
    f"{c} {'double' if c.endswith('avg_len') else 'bigint'}" for c in slumps.feature_columns())
    + ", mlb_season int, batch_id bigint")


def current_slump_features(spark: SparkSession, feature_log: str) -> DataFrame:
    """Each batter season's features from its latest batch in the feature log; no rows before the first."""
    log = read_or_empty(spark, feature_log, FEATURE_LOG_SCHEMA)
    latest = Window.partitionBy(*SEASON_KEYS)
    return (log.withColumn("__last", F.max("batch_id").over(latest))
            .filter(F.col("batch_id") == F.col("__last"))
            .select(*SEASON_KEYS, *slumps.feature_columns()))
