"""Runs that each batter's plays added, against what was to be expected of the situation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstats.sources.storage import saved

#: What tells situations apart: outs, and whether each base is occupied.
STATE = ("outs", "on_first", "on_second", "on_third")


def plays_with_runs(plays: DataFrame) -> DataFrame:
    """Each play with its runs, its situation and those after it in its half-inning.

    ``plays`` has one row per (game, event number).  Runs are how much the batting
    team's score differs at the game's next play; the last play of a game counts its
    runs batted in.  Windows look at one game, which is a few hundred plays.
    """
    game = Window.partitionBy("game_id").orderBy("event_number")
    half = Window.partitionBy("game_id", "inning", "batting_team").orderBy("event_number")
    score = F.when(F.col("batting_team") == 0, F.col("vis_score")).otherwise(F.col("home_score"))
    after = F.when(F.col("batting_team") == 0, F.lead("vis_score").over(game)).otherwise(F.lead("home_score").over(game))
    state = F.struct("outs", *(F.col(f"{base}_runner").isNotNull().alias(f"on_{base}") for base in ("first", "second", "third")))
    return (plays.withColumns({"runs": F.coalesce(after - score, F.col("rbi_on_play")), "state": state})
            .select("mlb_season", "batter", "runs", "state", F.lead("state").over(half).alias("next_state"),
                    F.sum("runs").over(half.rowsBetween(0, Window.unboundedFollowing)).alias("runs_to_come")))


def expected_runs(runs: DataFrame) -> DataFrame:
    """Per season and situation: the mean runs from such a play to the end of its half-inning."""
    return runs.groupBy("mlb_season", "state").agg(F.avg("runs_to_come").alias("expected"), F.count("*").alias("plays"))


def batter_run_values(plays: DataFrame, expected_path: str) -> DataFrame:
    """Per season and batter: plays and the runs that they added.

    A play's value is its runs, plus those expected after it, minus those expected
    before.  The expected runs are written to ``expected_path``.  Plays without a
    batter count for these only.
    """
    runs = saved(plays_with_runs(plays), "play_runs")
    expected_runs(runs).select("mlb_season", "state.*", "expected", "plays").write.parquet(expected_path)
    expected = (plays.sparkSession.read.parquet(expected_path)
                .select(F.col("mlb_season").alias("season"), F.struct(*STATE).alias("of"), "expected"))
    # Plays of a batter in the same situation with the same outcome count together before anything is looked up.
    changes = (runs.where("batter IS NOT NULL").groupBy("mlb_season", "batter", "state", "next_state")
               .agg(F.count("*").alias("plays"), F.sum("runs").alias("runs")))
    before, after = (expected.withColumnsRenamed({"season": f"{w}_season", "of": f"{w}_of", "expected": w}) for w in ("before", "after"))
    valued = (changes.join(before, (F.col("mlb_season") == F.col("before_season")) & (F.col("state") == F.col("before_of")))
              .join(after, (F.col("mlb_season") == F.col("after_season")) & (F.col("next_state") == F.col("after_of")), "left"))
    value = F.col("runs") + F.col("plays") * (F.coalesce("after", F.lit(0.0)) - F.col("before"))
    return valued.groupBy("mlb_season", "batter").agg(F.sum("plays").alias("plays"), F.sum(value).alias("run_value"))
