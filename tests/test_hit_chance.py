"""Chances of a hit: what they are learnt from, and that they beat a constant guess."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from playstats import jobs
from playstats.plans.hit_chance import next_game_hit_chance
from playstats.plans.plays import prepared_plays_from
from playstats.sources import tables
from tests.fixtures import glossary_df, play, plays_df


def test_form_and_first_pitcher(spark):
    rows = [play("ABC201304010", "b1", 1, 1, 1), play("ABC201304010", "b2", 1, 0, 2),
            play("ABC201404010", "b1", 1, 1, 1, pitcher="p2"), play("ABC201404010", "b1", 1, 0, 2, pitcher="p2"),
            play("ABC201404020", "b1", 1, 0, 3, pitcher="p3"), play("ABC201404020", "b1", 1, 1, 2, pitcher="p2"),
            play("ABC201404020", "b1", 1, 0, 2, pitcher="p1"), play("ABC201404020", "b1", 1, 0, 1, pitcher=None),
            play("ABC201404021", "b1", 1, 0, 1, pitcher=None), play("ABC201404030", "b2", 1, 0, 1, pitcher="p2"),
            play("ABC201404030", None, 1, 1, 2, pitcher="p2")]
    plays = prepared_plays_from(plays_df(spark, rows), glossary_df(spark, [(1, 1, "out")]))
    got = {r.game_id: (r.first_pitcher, r.batter_form, r.pitcher_form, r.got_hit) for r in next_game_hit_chance(plays).collect()}
    assert got == {"ABC201404010": ("p2", None, None, 1), "ABC201404020": ("p1", 0.5, None, 1), "ABC201404021": (None, 0.5, None, 0),
                   "ABC201404030": ("p2", None, 2 / 3, 0)}
    only = next_game_hit_chance(plays.where("mlb_season = 2014"))
    assert only.count() == 4 and {r.hit_chance for r in only.collect()} == {0.5}
    assert next_game_hit_chance(plays.limit(0)).count() == 0


def test_chances_on_real_size(spark, medium_dir):
    rows = jobs.next_game_hit_chance(spark, medium_dir).collect()
    plays = prepared_plays_from(tables.read_play_events(spark, medium_dir), tables.read_glossary(spark, medium_dir))
    games = jobs.player_game_totals(spark, medium_dir)
    latest = rows[0].mlb_season
    assert len(rows) == games.where(F.col("mlb_season") == latest).count() >= 1000
    usual = games.where(F.col("mlb_season") < latest).agg(F.avg((F.col("hits") > 0).cast("int"))).first()[0]

    def loss(chance):
        return -sum(math.log(chance(r) if r.got_hit else 1 - chance(r)) for r in rows) / len(rows)

    assert all(0 < r.hit_chance < 1 for r in rows)
    assert loss(lambda r: r.hit_chance) < loss(lambda r: usual)
    # Without all other games of its date or later, a row stays the same.
    some = sorted(rows, key=lambda r: (r.game_date, r.game_id, r.batter))[len(rows) // 2]
    known = plays.where((F.col("game_date") < F.lit(some.game_date)) | (F.col("game_id") == some.game_id))
    again = next_game_hit_chance(known).where((F.col("game_id") == some.game_id) & (F.col("batter") == some.batter)).first()
    assert again[:8] == some[:8] and abs(again.hit_chance - some.hit_chance) < 1e-9
