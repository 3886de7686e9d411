"""Runs of pitches that occur in many plays of a season, and how they end.

Every part of a frequent pattern is frequent too.  Patterns are therefore looked
for by length: a pattern of up to twice a known length is covered by its first and
its last piece of that length, and only plays that have two such frequent pieces
close together can hold it.  The length doubles until nothing longer is frequent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstats.sources.storage import saved

#: A pattern is listed if at least one in so many plays of the season has it.
ONE_IN = 100


def _places(last: Column) -> Column:
    """1 to ``last``, or nothing."""
    return F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))


def _frequent(found: DataFrame, totals: DataFrame, one_in: int) -> DataFrame:
    """Plays and strikeouts of the patterns in ``found`` that are frequent enough."""
    counted = (found.select("mlb_season", F.explode(F.array_distinct("patterns")).alias("pattern"), "plays", "strikeouts")
               .groupBy("mlb_season", "pattern").agg(F.sum("plays").alias("plays"), F.sum("strikeouts").alias("strikeouts")))
    # One row per season.
    enough = counted.join(F.broadcast(totals), "mlb_season").where(F.col("plays") * one_in >= F.col("season_plays"))
    return saved(enough.select("mlb_season", "pattern", "plays", "strikeouts"), "pitch_patterns")


def strikeout_pitch_patterns(plays: DataFrame, one_in: int = ONE_IN) -> DataFrame:
    """Per season and frequent run of two or more pitches: plays, strikeouts, their share, and that over the usual share.

    Runs are taken exactly as written.  A play counts once for a run, however
    often it has it, and not at all without a pitch sequence.  ``lift`` is null in a
    season without strikeouts.
    """
    # Plays with the same pitches are looked at once.
    sequences = saved(plays.where("pitch_sequence != ''").groupBy("mlb_season", "pitch_sequence").agg(
        F.count("*").alias("plays"), F.sum("strikeout_flag").alias("strikeouts")), "pitch_sequences")
    totals = saved(sequences.groupBy("mlb_season").agg(F.sum("plays").alias("season_plays"),
                                                       F.sum("strikeouts").alias("season_strikeouts")), "pitch_totals")
    text, length = F.col("pitch_sequence"), 2
    pieces = F.transform(_places(F.length(text) - 1), lambda i: F.substring(text, i, F.lit(2)))
    levels = [_frequent(sequences.withColumn("patterns", pieces), totals, one_in)]
    while True:
        # A play adds to at most as many patterns of one length as it has pitches, so frequent ones are few.
        known = (levels[-1].where(F.length("pattern") == length).groupBy("mlb_season")
                 .agg(F.collect_set("pattern").alias("known")))
        if known.isEmpty():
            break
        held = sequences.join(F.broadcast(known), "mlb_season").withColumn("at", F.filter(
            _places(F.length(text) - length + 1), lambda i: F.array_contains("known", F.substring(text, i, F.lit(length)))))
        longer = F.flatten(F.transform("at", lambda i: F.transform(
            F.filter("at", lambda j: (j > i) & (j <= i + length)), lambda j: F.substring(text, i, j - i + length))))
        levels.append(_frequent(held.where(F.size("at") > 1).withColumn("patterns", longer), totals, one_in))
        length *= 2
    patterns = levels[0]
    for level in levels[1:]:
        patterns = patterns.union(level)
    rate = F.col("strikeouts") / F.col("plays")
    usual = F.col("season_strikeouts") / F.col("season_plays")
    return (patterns.join(F.broadcast(totals), "mlb_season")
            .select("mlb_season", "pattern", "plays", "strikeouts", rate.alias("strikeout_rate"), F.try_divide(rate, usual).alias("lift")))
