"""Dates on which a batter's hitting changed: each season cut into stretches of steady form.

The cut is the best of all possible ones, found by dynamic programming over a
season's dates.  Plays are summed by date first, so a batter season is at most as
many rows as a year has days, however many plays it has.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs that differ by less than this share are the same.
SAME = 5e-10


def _misfits(plays: np.ndarray, hits: np.ndarray) -> np.ndarray:
    """For each first and last date: how badly one hit rate describes the plays between them; infinite where there are none."""
    p, h = (np.concatenate([[0], np.cumsum(x)]) for x in (plays, hits))
    n, k = (np.subtract.outer(x[1:], x[:-1]).T.astype(float) for x in (p, h))
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = [np.where(x > 0, x * np.log(x / n), 0.0) for x in (k, n - k)]
    return np.where(np.tri(len(plays), k=-1, dtype=bool), np.inf, -(parts[0] + parts[1]))


def stretches(plays: np.ndarray, hits: np.ndarray) -> list[int]:
    """Numbers of the dates at which a stretch begins, for the cheapest cut.

    A cut costs the misfit of its stretches and, for each but the first, the
    logarithm of all plays.  Of equally cheap cuts one with fewer stretches is
    taken, then the one that first begins a stretch earlier.
    """
    days, misfit = len(plays), _misfits(plays, hits)
    price, least = math.log(plays.sum()), float(np.trace(misfit))
    # rest[m][i]: cheapest way to cut what begins at date i into m + 1 stretches.
    rest = [np.append(misfit[:, -1], np.inf)]
    best = rest[0][0]
    while len(rest) < days and len(rest) * price + least <= best * (1 + SAME):
        rest.append(np.append((misfit + price + rest[-1][1:]).min(axis=1), np.inf))
        best = min(best, rest[-1][0])
    limit = best * (1 + SAME)
    left = next(m for m, costs in enumerate(rest) if costs[0] <= limit)
    begins, spent = [0], 0.0
    while left:
        at = begins[-1]
        following = spent + misfit[at] + price + rest[left - 1][1:]
        last = int(np.argmax(following <= limit))
        spent += misfit[at, last] + price
        begins.append(last + 1)
        left -= 1
    return begins


def season_turning_points(plays: DataFrame) -> DataFrame:
    """One row for each stretch of each batter season: its dates, plays, hits and hit rate.

    Stretches are numbered from 1 by date.  Plays without a batter are left out.
    """
    days = (plays.where("batter IS NOT NULL").groupBy("mlb_season", "batter", "game_date")
            .agg(F.count("*").alias("plays"), F.sum("hit_flag").alias("hits")))

    def cut(season: pd.DataFrame) -> pd.DataFrame:
        order = np.argsort(season["game_date"].to_numpy())
        dates, plays, hits = (season[c].to_numpy()[order] for c in ("game_date", "plays", "hits"))
        begins = stretches(plays, hits)
        played, hit = np.add.reduceat(plays, begins), np.add.reduceat(hits, begins)
        return pd.DataFrame({
            "mlb_season": season["mlb_season"].iloc[0], "batter": season["batter"].iloc[0], "stretch": np.arange(1, len(begins) + 1),
            "first_date": dates[begins], "last_date": dates[[*(b - 1 for b in begins[1:]), -1]], "plays": played, "hits": hit,
            "hit_rate": hit / played})

    return days.groupBy("mlb_season", "batter").applyInPandas(
        cut, "mlb_season int, batter string, stretch int, first_date date, last_date date, plays bigint, hits bigint, hit_rate double")
