"""Opponent-adjusted averages: the conditions that only the best fit meets, and seasons without a fit."""

from __future__ import annotations

import math
import random
from collections import Counter

from playstats.plans import opponents

SCHEMA = "mlb_season int, batter string, pitcher string, hit_flag int"


def test_best_fit(spark):
    """Made-up players of known strength; some met few others, one id plays both roles."""
    rng, rows = random.Random(4), []
    for _ in range(4000):
        b, p = int(12 * rng.random() ** 2), int(8 * rng.random() ** 2)
        chance = 1 / (1 + math.exp(1 - 0.2 * b + 0.3 * p))
        rows.append((2014, "both" if b == 3 else f"b{b}", "both" if p == 2 else f"p{p}", int(rng.random() < chance)))
    plays = spark.createDataFrame([*rows, (2014, None, "p1", 1), (2014, "b1", None, 1)], SCHEMA)
    got = {(r.role, r.player): r for r in opponents.opponent_adjusted_averages(plays).collect()}
    odds = {k: math.log(r.adjusted_average / (1 - r.adjusted_average)) for k, r in got.items()}
    # Effects of each role add up to nothing, which gives the level away.
    level = sum(v for (role, _), v in odds.items() if role == "batter") / sum(role == "batter" for role, _ in odds)
    surplus = Counter()
    for _, b, p, hit in rows:
        fitted = 1 / (1 + math.exp(-(odds["batter", b] + odds["pitcher", p] - level)))
        surplus["batter", b] += hit - fitted
        surplus["pitcher", p] += hit - fitted
    assert set(got) == set(surplus)
    assert all(abs(surplus[k] - 25 * (odds[k] - level)) < 0.01 for k in got)
    assert sum(r.plays for (role, _), r in got.items() if role == "pitcher") == 4000


def test_seasons_without_a_fit(spark):
    plays = spark.createDataFrame([(2014, "a", "p", 1), (2015, "a", "p", 0), (2015, "a", "q", 0)], SCHEMA)
    got = {(r.mlb_season, r.role, r.player): (r.plays, r.adjusted_average) for r in opponents.opponent_adjusted_averages(plays).collect()}
    assert got == {(2014, "batter", "a"): (1, 1.0), (2014, "pitcher", "p"): (1, 1.0), (2015, "batter", "a"): (2, 0.0),
                   (2015, "pitcher", "p"): (1, 0.0), (2015, "pitcher", "q"): (1, 0.0)}
    assert opponents.opponent_adjusted_averages(plays.limit(0)).count() == 0


def test_each_fit_reads_its_own_season(spark, monkeypatch):
    """Made-up plays of two seasons: a fit's scan leaves the other season's files out."""
    plays = spark.createDataFrame([(y, b, "p", int(b == "a")) for y in (2014, 2015) for b in "ab"], SCHEMA)
    files, effects = [], opponents.player_effects

    def seen(meetings, penalty):
        files.append(meetings._jdf.queryExecution().executedPlan().toString())
        return effects(meetings, penalty)

    monkeypatch.setattr(opponents, "player_effects", seen)
    assert opponents.opponent_adjusted_averages(plays).count() == 6
    assert len(files) == 2 and all("PartitionFilters: [isnotnull(mlb_season" in f for f in files)
