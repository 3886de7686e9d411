"""Choosing slump thresholds from data, and spotting slumps while a season runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstats.operators.sequence import exact_ratio, in_order, running
from playstats.plans.slumps import KEYS, ORDER
from playstats.sources.storage import saved

#: Shares of games, in percent, that count as a batter's worst.
WORST_SHARES = (5, 10, 15, 20, 25, 30)
RECENT_GAMES = 10
#: Games of one batter season that a window looks at together.
BLOCK_GAMES = 1000
GROUP = ["metric", *KEYS]


def _by_metric(games: DataFrame) -> DataFrame:
    """One row per metric and batter game, with the metric's value."""
    metrics = F.array(*(F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in ("hits", "strikeouts")))
    return games.select(*KEYS, *ORDER, F.explode(metrics).alias("m")).select("m.metric", *KEYS, *ORDER, "m.value")


def _season_to_date(games: DataFrame, value: Column) -> DataFrame:
    """``total`` of ``value`` and number ``n`` of each batter season's games so far, per metric."""
    order = ["metric", *KEYS, *ORDER]
    return running(in_order(_by_metric(games), order), GROUP, order, {"total": value, "n": F.lit(1)})


def threshold_sensitivity(games: DataFrame, shares: tuple[int, ...] = WORST_SHARES) -> DataFrame:
    """Slump counts, days and average length per batter season for a grid of percentiles.

    A game is flagged when its season-to-date mean ranks among the batter's
    worst ``share`` percent: the lowest for hits, the highest for strikeouts.
    The means are sorted once; the places that the shares lead to give the last
    mean that each of them flags.
    """
    bad = F.when(F.col("metric") == "hits", F.col("value")).otherwise(-F.col("value"))
    total, n = F.col("total"), F.col("n")
    # The mean before a game follows from the sums after it, so no game has to look for the one before.
    means = saved(_season_to_date(games, bad).select(
        *GROUP, *ORDER, exact_ratio(total, n).alias("badness"),
        F.when(n > 1, exact_ratio(total - bad, F.greatest(n - 1, F.lit(1)))).alias("before")), "season_means")
    order = [*GROUP, "badness", *ORDER]
    ranked = running(in_order(means.drop("before"), order), GROUP, order, {"place": F.lit(1)})
    sizes = means.groupBy(*GROUP).agg(F.count("*").alias("games"))
    ends = [F.call_function("div", (F.col("games") - 1) * share, F.lit(100)) + 1 for share in shares]
    last = (ranked.join(sizes, GROUP).where(F.col("place").isin(*ends)).groupBy(*GROUP)
            .agg(*(F.max(F.when(F.col("place") == e, F.col("badness"))).alias(f"last_{s}") for s, e in zip(shares, ends))))

    def flagged(mean: str, share: int) -> Column:
        return F.coalesce(F.col(mean) <= F.col(f"last_{share}"), F.lit(False))

    counts = F.array(*(F.struct(
        F.when(F.col("metric") == "hits", share).otherwise(100 - share).alias("percentile"),
        F.count_if(flagged("badness", share) & ~flagged("before", share)).alias("slump_count"),
        F.count_if(flagged("badness", share)).alias("slump_days")) for share in shares))
    return (means.join(last, GROUP).groupBy(*GROUP).agg(counts.alias("grid")).withColumn("g", F.explode("grid"))
            .select("metric", "g.percentile", *KEYS, "g.slump_count", "g.slump_days",
                    (F.col("g.slump_days") / F.col("g.slump_count")).alias("slump_avg_len")))


def much_worse(metric: str, games: int | Column, season: int | Column, recent: int | Column) -> bool | Column:
    """Whether the mean of the last ten games is over 15% worse than that of all ``games`` so far.

    ``season`` and ``recent`` are sums.  They are compared as integers, so a
    difference of exactly 15% is none.
    """
    twice = 2 * games * recent
    return twice < 17 * season if metric == "hits" else twice > 23 * season


def in_season_watch(games: DataFrame) -> DataFrame:
    """Each batter game's last ten games against the season to date, from games up to then only.

    A slump is a last-ten mean more than 15% worse than the season's so far.
    """
    # A season's games are looked at in blocks, to which the last few of the block before are added.
    block = F.call_function("div", F.col("n") - 1, F.lit(BLOCK_GAMES))
    carried = F.pmod(F.col("n") - 1, F.lit(BLOCK_GAMES)) > BLOCK_GAMES - RECENT_GAMES
    blocks = F.explode(F.when(carried, F.array(block, block + 1)).otherwise(F.array(block)))
    played = Window.partitionBy(*GROUP, "block").orderBy("n").rowsBetween(1 - RECENT_GAMES, 0)
    out = (_season_to_date(games, F.col("value")).withColumn("block", blocks)
           .withColumn("recent", F.sum("value").over(played)).where(F.col("block") == block))
    sums = F.col("n"), F.col("total"), F.col("recent")
    worse = F.when(F.col("metric") == "hits", much_worse("hits", *sums)).otherwise(much_worse("strikeouts", *sums))
    full = F.col("n") >= RECENT_GAMES
    return out.select("metric", *KEYS, *ORDER, (F.col("total") / F.col("n")).alias("season_to_date"),
                      F.when(full, F.col("recent") / RECENT_GAMES).alias("last_10_games"),
                      F.coalesce((full & worse).cast("int"), F.lit(0)).alias("in_slump"))
