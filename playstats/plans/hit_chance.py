"""Each batter's chance of a hit in a game, from what was known before it."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstats.sources.storage import saved

#: Average plays that are added to a player's own, so that few plays say little.
BATTER_PRIOR, PITCHER_PRIOR, DATES_PRIOR = 150, 300, 5
#: No chance comes closer to 0 or 1 than this.
CERTAIN = 1e-6
FEATURES = ("batter_rate", "pitcher_rate", "plays_a_date")


def batter_games(plays: DataFrame) -> DataFrame:
    """One row for each batter and game: whether there was a hit, and the first pitcher that the batter met.

    Of several pitchers in the first such play the smallest id is taken.
    """
    met = F.when(F.col("pitcher").isNotNull(), F.struct("event_number", "pitcher"))
    return (plays.where("batter IS NOT NULL").groupBy("mlb_season", "game_id", "game_date", "batter")
            .agg(F.min(met)["pitcher"].alias("first_pitcher"), F.max("hit_flag").alias("got_hit")))


def form_before(plays: DataFrame, role: str) -> DataFrame:
    """Per player and date: ``form``, the season's hit share on earlier dates, and plays, hits and dates of the whole past.

    Plays are summed by date first, so a player has one row a day at most.
    """
    days = (plays.where(F.col(role).isNotNull()).groupBy("mlb_season", "game_date", role)
            .agg(F.count("*").alias("plays"), F.sum("hit_flag").alias("hits")))
    career = Window.partitionBy(role).orderBy("game_date").rowsBetween(Window.unboundedPreceding, -1)
    season = Window.partitionBy(role, "mlb_season").orderBy("game_date").rowsBetween(Window.unboundedPreceding, -1)
    past = [F.coalesce(f.over(career), F.lit(0)).alias(f"{role}_{n}") for n, f in (
        ("plays", F.sum("plays")), ("hits", F.sum("hits")), ("dates", F.count("*")))]
    return days.select("game_date", role, (F.sum("hits").over(season) / F.sum("plays").over(season)).alias(f"{role}_form"), *past)


def _drawn_to(mean: Column, total: str, count: str, prior: int) -> Column:
    return (F.coalesce(total, F.lit(0)) + prior * mean) / (F.coalesce(count, F.lit(0)) + prior)


def next_game_hit_chance(plays: DataFrame) -> DataFrame:
    """Every batter's games of the latest season with ``hit_chance``, learnt from all earlier seasons.

    Of a game itself only its date and the first pitcher are used, and of other
    games those of earlier dates.  Forms are null without earlier plays in the
    season.  Without an earlier season the chance is a half.
    """
    pitchers = form_before(plays, "pitcher").withColumnRenamed("pitcher", "first_pitcher")
    games = saved(batter_games(plays).join(form_before(plays, "batter"), ["batter", "game_date"])
                  .join(pitchers, ["first_pitcher", "game_date"], "left"), "games_with_form")
    latest = games.agg(F.max("mlb_season")).first()[0]
    columns = ["mlb_season", "game_id", "game_date", "batter", "first_pitcher", "batter_form", "pitcher_form", "got_hit"]
    tested = games.where(F.col("mlb_season") == latest)
    past = games.where(F.col("mlb_season") < latest)
    usual = plays.where((F.col("mlb_season") < latest) & F.col("batter").isNotNull()).agg(
        F.avg("hit_flag").alias("rate"), F.try_divide(F.count("*"), F.count_distinct("batter", "game_date")).alias("plays")).first()
    if usual["rate"] is None:
        return tested.select(*columns, F.lit(0.5).alias("hit_chance"))
    rate = F.lit(usual["rate"])
    features = {"batter_rate": _drawn_to(rate, "batter_hits", "batter_plays", BATTER_PRIOR),
                "pitcher_rate": _drawn_to(rate, "pitcher_hits", "pitcher_plays", PITCHER_PRIOR),
                "plays_a_date": _drawn_to(F.lit(usual["plays"]), "batter_plays", "batter_dates", DATES_PRIOR)}
    model = Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="known"),
                             LogisticRegression(featuresCol="known", labelCol="got_hit", maxIter=100)]).fit(past.withColumns(features))
    chance = vector_to_array("probability")[1]
    return (model.transform(tested.withColumns(features))
            .select(*columns, F.least(F.greatest(chance, F.lit(CERTAIN)), F.lit(1 - CERTAIN)).alias("hit_chance")))
