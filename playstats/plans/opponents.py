"""Batters and pitchers told apart: everyone's hit average against an average opponent.

The log-odds of a hit are a season's level plus an effect of the batter plus one of
the pitcher.  A penalty on squared effects pulls players with few plays towards the
middle.  That is a logistic regression with one column for each player, which Spark
fits by repeated sums over the meetings of batters and pitchers.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from playstats.plans.plays import union_seasons
from playstats.sources.sinks import write_partitioned
from playstats.sources.storage import new_run_dir

#: Cost of a squared effect, against log-likelihood.
PENALTY = 12.5
ROLES = ("batter", "pitcher")
#: Seasons that are fitted at the same time.
AT_ONCE = 8


def player_effects(meetings: DataFrame, penalty: float = PENALTY) -> tuple[float, DataFrame]:
    """A season's level, and ``role``, ``player`` and ``effect`` of each player.

    ``meetings`` has one row for each pair with ``plays`` and ``hits``, and both
    hits and other plays.  One number for each player passes through the driver.
    """
    outcomes = F.explode(F.array(F.struct(F.lit(1.0).alias("hit"), F.col("hits").cast("double").alias("weight")),
                                 F.struct(F.lit(0.0).alias("hit"), (F.col("plays") - F.col("hits")).cast("double").alias("weight"))))
    rows = meetings.select(*ROLES, outcomes.alias("o")).select(*ROLES, "o.*").where("weight > 0").cache()
    plays = rows.agg(F.sum("weight")).first()[0]
    columns = [f"{r}_column" for r in ROLES]
    prepare = Pipeline(stages=[StringIndexer(inputCols=list(ROLES), outputCols=[f"{r}_number" for r in ROLES]),
                               OneHotEncoder(inputCols=[f"{r}_number" for r in ROLES], outputCols=columns, dropLast=False),
                               VectorAssembler(inputCols=columns, outputCol="players")]).fit(rows)
    # The library divides the likelihood by the number of plays and halves the squares.
    model = LogisticRegression(featuresCol="players", labelCol="hit", weightCol="weight", standardization=False,
                               regParam=2 * penalty / plays, maxIter=500, tol=1e-10).fit(prepare.transform(rows))
    rows.unpersist()
    effects = iter(model.coefficients.toArray().tolist())
    found = [(role, player, next(effects)) for role, players in zip(ROLES, prepare.stages[0].labelsArray) for player in players]
    return model.intercept, meetings.sparkSession.createDataFrame(found, "role string, player string, effect double")


def opponent_adjusted_averages(plays: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Per season, role and player: plays, hits, their share, and the chance of a hit against an average opponent.

    Plays without a batter or pitcher are left out; seasons stand alone.  In one
    without hits, or with nothing else, the adjusted average is the raw one.
    """
    totals = (plays.where("batter IS NOT NULL AND pitcher IS NOT NULL").groupBy("mlb_season", *ROLES)
              .agg(F.count("*").alias("plays"), F.sum("hit_flag").alias("hits")))
    # By season, so that each fit reads its own meetings only.
    path = new_run_dir(plays.sparkSession, "meetings")
    write_partitioned(totals, path)
    meetings = plays.sparkSession.read.schema(totals.schema).parquet(path)
    seasons = meetings.groupBy("mlb_season").agg(F.sum("plays").alias("plays"), F.sum("hits").alias("hits")).collect()

    def chances(season: Row) -> DataFrame:
        level, effects = player_effects(meetings.where(F.col("mlb_season") == season["mlb_season"]), penalty)
        chance = 1 / (1 + F.exp(-(F.lit(level) + F.col("effect"))))
        return effects.select(F.lit(season["mlb_season"]).alias("mlb_season"), "role", "player", chance.alias("chance"))

    with ThreadPool(AT_ONCE) as pool:
        fitted = pool.map(chances, [s for s in seasons if 0 < s["hits"] < s["plays"]])
    none = meetings.sparkSession.createDataFrame([], "mlb_season int, role string, player string, chance double")
    sides = F.explode(F.array(*(F.struct(F.lit(r).alias("role"), F.col(r).alias("player")) for r in ROLES)))
    players = (meetings.select("mlb_season", sides.alias("side"), "plays", "hits").groupBy("mlb_season", "side.role", "side.player")
               .agg(F.sum("plays").alias("plays"), F.sum("hits").alias("hits"))
               .withColumn("raw_average", F.col("hits") / F.col("plays")))
    return (players.join(union_seasons([none, *fitted]), ["mlb_season", "role", "player"], "left")
            .select("mlb_season", "role", "player", "plays", "hits", "raw_average",
                    F.coalesce("chance", "raw_average").alias("adjusted_average")))
