"""Threshold grids, in-season slumps and repeated plays on hand-computed cases."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction

from playstats.plans import repeats, slump_choices
from tests.fixtures import games_df, play, plays_df


def test_threshold_grid(spark):
    # Season-to-date means: 0, 1, 1, 3/4, 3/5; from the worst: games 1, 5, 4, then 2 and 3 together.
    games = games_df(spark, {"bmade001": [0, 2, 1, 0, 0]}, "hits")
    got = {(r.percentile): (r.slump_count, r.slump_days, r.slump_avg_len)
           for r in slump_choices.threshold_sensitivity(games).where("metric = 'hits'").collect()}
    assert got == {5: (1, 1, 1.0), 10: (1, 1, 1.0), 15: (1, 1, 1.0), 20: (1, 1, 1.0), 25: (2, 2, 1.0), 30: (2, 2, 1.0)}


def test_in_season_watch_compares_exactly(spark):
    # After game 20 the season has 40 hits in 20 games; the last ten have 17 (exactly 15% under 2.0) or 16.
    for recent, expected in ((17, 0), (16, 1)):
        values = [0] * 9 + [40 - recent] + [0] * 9 + [recent]
        games = games_df(spark, {"bmade001": values}, "hits")
        rows = slump_choices.in_season_watch(games).where("metric = 'hits'").orderBy("game_date").collect()
        assert rows[8].last_10_games is None and rows[8].in_slump == 0
        assert (rows[19].season_to_date, rows[19].last_10_games, rows[19].in_slump) == (2.0, recent / 10, expected)


def _made_up_season(n):
    rng = random.Random(n)
    return [rng.choice([0, 0, 1, 2, 3]) for _ in range(n)]


def test_threshold_grid_by_brute_force(spark):
    seasons = {f"bmade{i:03d}": _made_up_season(n) for i, n in enumerate((1, 2, 7, 60, 161))}
    got = {(r.batter, r.percentile): (r.slump_count, r.slump_days) for r in slump_choices.threshold_sensitivity(
        games_df(spark, seasons, "hits")).where("metric = 'hits'").collect()}
    expected = {}
    for batter, values in seasons.items():
        means = [Fraction(sum(values[:i + 1]), i + 1) for i in range(len(values))]
        for share in slump_choices.WORST_SHARES:
            flags = [100 * sum(m < own for m in means) <= share * (len(means) - 1) for own in means]
            expected[batter, share] = sum(f and not before for f, before in zip(flags, [False, *flags])), sum(flags)
    assert got == expected


def test_in_season_watch_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(slump_choices, "BLOCK_GAMES", 16)
    values = _made_up_season(150)
    rows = slump_choices.in_season_watch(games_df(spark, {"bmade001": values}, "hits")).where("metric = 'hits'").orderBy("game_date").collect()
    assert len(rows) == 150
    assert [r.last_10_games for r in rows[9:]] == [sum(values[i - 9:i + 1]) / 10 for i in range(9, 150)]


def test_repeated_plays(spark):
    early, late = dt.datetime(2014, 5, 1), dt.datetime(2014, 6, 1)
    rows = [play("ABC201404010", "bmade001", 1, 0, 1, loaded_at=early), play("ABC201404010", "bmade001", 4, 1, 1, loaded_at=late),
            play("ABC201404010", "bmade001", 4, 1, 1, loaded_at=late, file_year=2015),
            play("ABC201404010", None, 1, 0, 2, loaded_at=late), play("ABC201404010", "bmade002", 1, 0, 2, loaded_at=late),
            play("ABC201404010", "bmade003", 1, 0, 2, loaded_at=early)]
    events = plays_df(spark, rows)
    versions = repeats.latest_versions(events)
    assert [(r.event_number, r.event_type, r.copies) for r in repeats.reconciled(versions).collect()] == [(1, 4, 3)]
    assert repeats.conflicting(events, versions).count() == 3
