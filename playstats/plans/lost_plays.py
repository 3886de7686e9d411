"""Games that lost plays on the way from the yearly files, and where these plays are."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstats.functions.columns import game_date_from_id, season_of, strict_int
from playstats.sources.event_files import parse_lines
from playstats.sources.storage import saved


def games_with_lost_plays(lines: DataFrame, names: Sequence[str], min_year: int, max_year: int) -> DataFrame:
    """One row for each game with gaps in its numbered plays: how many it has, lacks, and where those are.

    A game's plays are numbered from 1, so a number below its largest that no good
    line of the year range carries is a lost play.  It may stand in a line that was
    set aside as bad, begun by the game and the number, or in a file outside the
    range; ``unexplained`` counts those in neither.  Only numbers that occur are
    looked at, so a wrong, very large one costs no more than others.
    """
    files = [f"all{y}.csv" for y in range(min_year, max_year + 1)]
    inside = F.coalesce(F.col("file_name").isin(files), F.lit(False))
    parsed = parse_lines(lines.select("file_name", "line"), names)
    read = saved(parsed.select(
        inside.alias("inside"), F.col("reason").isNull().alias("good"), F.col(names[0]).alias("game_id"),
        F.when(F.col("reason").isNull(), strict_int("event_number")).alias("number"),
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")), "numbered_lines")

    numbers = saved(read.where("good AND number >= 1").groupBy("game_id", "number")
                    .agg(F.max("inside").alias("here"), F.max(~F.col("inside")).alias("elsewhere")), "play_numbers")
    games = saved(numbers.where("here").groupBy("game_id").agg(F.count("*").alias("plays"), F.max("number").alias("largest"))
                  .where("plays < largest"), "games_with_gaps")

    other = (numbers.where("elsewhere AND NOT here").join(games, "game_id").where("number <= largest")
             .select("game_id", "number", F.lit(False).alias("quarantined")))
    # A game id may itself hold a comma; what stands before the first one brings lines and games together.
    start = F.substring_index("line", ",", 1)
    bad = read.where("inside AND line IS NOT NULL").select("line", start.alias("start"))
    number = F.regexp_extract(F.substring(F.col("line"), F.length("game_id") + 2, F.lit(11)), "^([1-9][0-9]*),", 1)
    quarantined = (games.withColumn("start", F.substring_index("game_id", ",", 1)).join(bad, "start")
                   .where(F.col("line").startswith(F.concat("game_id", F.lit(","))))
                   .select("game_id", "largest", number.try_cast("int").alias("number")).where("number <= largest")
                   .join(numbers.where("here"), ["game_id", "number"], "left_anti")
                   .select("game_id", "number", F.lit(True).alias("quarantined")))
    found = (other.union(quarantined).groupBy("game_id", "number")
             .agg(F.max("quarantined").alias("quarantined"), F.max(~F.col("quarantined")).alias("other"))
             .groupBy("game_id").agg(F.count_if("quarantined").alias("in_quarantine"), F.count_if("other").alias("in_other_files"),
                                     F.count("*").alias("found")))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("in_quarantine", "in_other_files")]
    lost = F.col("largest") - F.col("plays")
    return (games.join(found, "game_id", "left")
            .select(season_of(game_date_from_id("game_id")).alias("mlb_season"), "game_id", "plays", lost.alias("lost_plays"),
                    *counts, (lost - F.coalesce("found", F.lit(0))).alias("unexplained")))
