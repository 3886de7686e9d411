"""Slump alerts while the season runs: raised and cleared as plays arrive, late ones included.

A batter is in a slump when the last ten games are much worse than the season so
far, as in ``slump_choices.in_season_watch``.  Plays must arrive in the order of
their loading.  A loading date is complete once a play of a later date is there;
only then its alerts are appended, so they never depend on where batches end.

What is kept of a batter season is small: its sums, its number of games and the
ten latest games.  Two such standings add up to one, so a day's plays are first
summed over all tasks, and what is followed one by one are days, not plays.
Which games are known already is looked up in a table, as a late play may
belong to an old game or be the first of its own.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playstats.plans.slump_choices import RECENT_GAMES, much_worse
from playstats.sources.sinks import read_or_empty, write_table
from playstats.streaming.batch_tables import MERGE_BATCHES, BatchTable, batch_folder, batches_in

SEASON_KEYS = ("mlb_season", "batter")
GAME_KEYS = (*SEASON_KEYS, "game_date", "game_id")
METRICS = ("hits", "strikeouts")
GAME_DAYS = "mlb_season int, batter string, game_date date, game_id string, day date, hits bigint, strikeouts bigint"
STANDING = ("day date, hits bigint, strikeouts bigint, games bigint, "
            "latest array<struct<game_date: date, game_id: string, hits: bigint, strikeouts: bigint>>")
ALERT = "metric: string, alert_date: date, game_id: string, status: string"
ALERTS = "metric string, mlb_season int, batter string, alert_date date, game_id string, status string"


@dataclass(frozen=True)
class AlertPaths:
    """Folders of one alert stream."""

    root: str

    def _folder(self, name: str) -> str:
        return os.path.join(self.root, name)

    @property
    def arrived(self) -> str:
        """Per batch: its plays by game and day, and those of the day that was still open before it."""
        return self._folder("arrived")

    @property
    def alerts(self) -> str:
        return self._folder("alerts")

    @property
    def checkpoint(self) -> str:
        return self._folder("checkpoint")

    @property
    def games(self) -> BatchTable:
        return BatchTable(self._folder("games"), self._folder("merged_games"), GAME_KEYS, f"{GAME_DAYS}, new_game int")

    @property
    def standings(self) -> BatchTable:
        return BatchTable(self._folder("standings"), self._folder("merged_standings"), SEASON_KEYS,
                          f"mlb_season int, batter string, {STANDING}, alerts array<struct<{ALERT}>>")


def start_alerts(prepared_stream: DataFrame, paths: AlertPaths, available_now: bool = True,
                 merge_batches: int = MERGE_BATCHES) -> StreamingQuery:
    """Append slump alerts to ``paths.alerts`` over a stream of prepared plays.

    Plays without a batter or a valid game date raise no alerts.  A play that
    comes with a date that is complete already counts on the first open one.
    """
    loaded_on = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    plays = (prepared_stream.filter("batter IS NOT NULL AND mlb_season IS NOT NULL")
             .select(*GAME_KEYS, loaded_on.alias("day"), F.col("hit_flag").alias("hits"), F.col("strikeout_flag").alias("strikeouts")))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        waiting = _open_day(spark, paths, batch_id - 1)
        day = F.greatest("day", F.lit(_last_day(waiting)).cast("date"))
        arrived = (batch.withColumn("day", day).unionByName(waiting).groupBy(*GAME_KEYS, "day")
                   .agg(*(F.sum(m).alias(m) for m in METRICS)))
        write_table(arrived, batch_folder(paths.arrived, batch_id))
        arrived = _arrived(spark, paths, batch_id)
        complete = arrived.filter(F.col("day") < F.lit(_last_day(arrived)).cast("date"))

        seasons = _seasons(complete)
        games = paths.games.write(_with_new_games(complete, paths.games.rows(spark, batch_id - 1, seasons)), batch_id)
        standings = paths.standings.write(_followed(games, paths.standings.current(spark, batch_id - 1, seasons)), batch_id)
        write_table(_alerts(standings), batch_folder(paths.alerts, batch_id))
        if (batch_id + 1) % merge_batches == 0:
            paths.games.merge(spark, batch_id)
            paths.standings.merge(spark, batch_id)

    writer = plays.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def slump_alerts(spark: SparkSession, paths: AlertPaths, all_arrived: bool = False) -> DataFrame:
    """All alerts so far.

    With ``all_arrived`` the last loading date counts as complete too.  Its alerts
    are only computed here, not stored, so the stream can still go on.
    """
    out = read_or_empty(spark, paths.alerts, ALERTS).drop("batch_id")
    last = max(batches_in(read_or_empty(spark, paths.arrived, GAME_DAYS)), default=None)
    if all_arrived and last is not None:
        waiting = _open_day(spark, paths, last)
        seasons = _seasons(waiting)
        games = _with_new_games(waiting, paths.games.rows(spark, last, seasons))
        out = out.unionByName(_alerts(_followed(games, paths.standings.current(spark, last, seasons))))
    return out


def _arrived(spark: SparkSession, paths: AlertPaths, batch_id: int) -> DataFrame:
    return read_or_empty(spark, batch_folder(paths.arrived, batch_id), GAME_DAYS)


def _open_day(spark: SparkSession, paths: AlertPaths, batch_id: int) -> DataFrame:
    """Plays of the last loading date that had arrived after a batch."""
    arrived = _arrived(spark, paths, batch_id)
    return arrived.filter(F.col("day") == F.lit(_last_day(arrived)).cast("date"))


def _last_day(arrived: DataFrame):
    return arrived.agg(F.max("day")).first()[0]


def _seasons(days: DataFrame) -> list[int]:
    return [r["mlb_season"] for r in days.select("mlb_season").distinct().collect()]


def _with_new_games(days: DataFrame, known: DataFrame) -> DataFrame:
    """Mark, with 1 in ``new_game``, the day on which the first play of a game arrived."""
    both = (known.select(*GAME_KEYS, "day", *METRICS, F.lit(True).alias("known"))
            .unionByName(days.withColumn("known", F.lit(False))))
    first = F.row_number().over(Window.partitionBy(*GAME_KEYS).orderBy(F.desc("known"), "day")) == 1
    return both.withColumn("new_game", first.cast("int")).filter(~F.col("known")).drop("known")


def _followed(games: DataFrame, before: DataFrame) -> DataFrame:
    """Each changed batter season's standing after the days in ``games``, with the alerts on the way."""
    day = (*SEASON_KEYS, "day")
    place = F.row_number().over(Window.partitionBy(*day).orderBy(F.desc("game_date"), F.desc("game_id")))
    # Sums are made before the shuffle, and each task sends on at most ten games of a batter's day.
    sums = games.groupBy(*day).agg(*(F.sum(m).alias(m) for m in METRICS), F.sum("new_game").alias("games"))
    latest = (games.withColumn("place", place).filter(F.col("place") <= RECENT_GAMES).groupBy(*day)
              .agg(F.collect_list(F.struct("game_date", "game_id", *METRICS)).alias("latest")))
    steps = (sums.join(latest, list(day)).withColumn("stood", F.lit(False))
             .unionByName(before.drop("alerts").withColumn("stood", F.lit(True))))
    # One row for each day of a season: as many as the calendar has, whatever the number of plays.
    step = F.struct("day", "stood", *METRICS, "games", "latest")
    follow = F.udf(_follow, f"standing struct<{STANDING}>, alerts array<struct<{ALERT}>>", useArrow=False)
    return (steps.groupBy(*SEASON_KEYS).agg(F.sort_array(F.collect_list(step)).alias("steps"), F.every("stood").alias("unchanged"))
            .filter(~F.col("unchanged")).select(*SEASON_KEYS, follow("steps").alias("f"))
            .select(*SEASON_KEYS, "f.standing.*", "f.alerts"))


def _follow(steps: Sequence[Row]) -> tuple:
    """Add up a batter season's standings by day; tell where a slump begins or ends.

    A game that is not among the ten latest stays out when a late play names it
    again, as ten later games are known; so the sums of those kept are whole.
    """
    games, totals, latest = 0, dict.fromkeys(METRICS, 0), {}
    slumps, alerts = dict.fromkeys(METRICS, False), []
    for step in steps:
        games += step["games"]
        for game in step["latest"]:
            sums = latest.setdefault((game["game_date"], game["game_id"]), dict.fromkeys(METRICS, 0))
            for metric in METRICS:
                sums[metric] += game[metric]
        latest = dict(sorted(latest.items())[-RECENT_GAMES:])
        for metric in METRICS:
            totals[metric] += step[metric]
            recent = sum(sums[metric] for sums in latest.values())
            now = games >= RECENT_GAMES and much_worse(metric, games, totals[metric], recent)
            if now != slumps[metric] and not step["stood"]:
                alerts.append((metric, step["day"], max(latest)[1], "raised" if now else "cleared"))
            slumps[metric] = now
    kept = [(*game, *(sums[m] for m in METRICS)) for game, sums in latest.items()]
    return (steps[-1]["day"], *(totals[m] for m in METRICS), games, kept), alerts


def _alerts(standings: DataFrame) -> DataFrame:
    alert = standings.select(*SEASON_KEYS, F.explode("alerts").alias("a"))
    return alert.select("a.metric", *SEASON_KEYS, "a.alert_date", "a.game_id", "a.status")
