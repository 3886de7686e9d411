"""Stretches of steady form against all possible cuts of short seasons."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from playstats.plans import turning_points


def _misfit(p, h):
    return -sum(x * math.log(x / p) for x in (h, p - h) if x)


def _cheapest(plays, hits):
    """The cheapest cut by trying all, in order of number of stretches and dates."""
    found = []
    for more in range(len(plays)):
        for inner in combinations(range(1, len(plays)), more):
            begins = [0, *inner, len(plays)]
            cost = sum(_misfit(sum(plays[a:b]), sum(hits[a:b])) for a, b in zip(begins, begins[1:])) + more * math.log(sum(plays))
            found.append((cost, list(begins[:-1])))
    best = min(c for c, _ in found)
    return next(b for c, b in found if c <= best * (1 + 5e-10))


def test_same_as_trying_all_cuts():
    rng = random.Random(1)
    for case in range(150):
        days = rng.randint(1, 9)
        rates = [rng.choice([0, 0.1, 0.9, 1]) for _ in range(days)]
        plays = [rng.choice([1, 2, 10, 40]) for _ in range(days)]
        hits = [round(p * r) for p, r in zip(plays, rates)]
        if case % 3 == 0:  # equal halves, so that several cuts cost the same
            plays, hits = plays + plays[::-1], hits + hits[::-1]
            plays, hits = plays[:10], hits[:10]
        assert turning_points.stretches(np.array(plays), np.array(hits)) == _cheapest(plays, hits)


def test_season(spark):
    """A made-up batter who gets much better after a month, one with a single play, and plays without a batter."""
    rows = [(2014, "bmade001", dt.date(2014, 4, 1) + dt.timedelta(days=i), int(i >= 30 or k == 0)) for i in range(60) for k in range(4)]
    rows += [(2014, "bmade002", dt.date(2014, 4, 1), 0), (2014, None, dt.date(2014, 4, 1), 1)]
    plays = spark.createDataFrame(rows, "mlb_season int, batter string, game_date date, hit_flag int")
    got = turning_points.season_turning_points(plays).orderBy("batter", "stretch").collect()
    assert [tuple(r) for r in got] == [
        (2014, "bmade001", 1, dt.date(2014, 4, 1), dt.date(2014, 4, 30), 120, 30, 0.25),
        (2014, "bmade001", 2, dt.date(2014, 5, 1), dt.date(2014, 5, 30), 120, 120, 1.0),
        (2014, "bmade002", 1, dt.date(2014, 4, 1), dt.date(2014, 4, 1), 1, 0, 0.0)]
    assert turning_points.season_turning_points(plays.where(F.lit(False))).count() == 0
