"""Naming, dates, flags, hit types and the glossary lookup on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from playstats.functions import columns as C
from playstats.operators.lookup import collect_listing, listing_names, resolve_glossary
from playstats.plans import plays
from tests.fixtures import glossary_df, play, plays_df


def test_enrichment_values(spark):
    g = glossary_df(spark, [(1, 1, "out"), (2, 2, "so"), (3, 3, "walk"), (4, 4, "hit")])
    rows = [play("ANA201403310", "b1", 4, 1), play("ANA201403310", "b1", 4, 4),
            play("ANA201403310", "b1", 2, 0), play("XYZ201507041", "b2", 9, None),
            play("XYZ201507042", "b2", 4, 5)]
    out = plays.prepare_plays(plays_df(spark, rows), resolve_glossary(g))
    got = [(r.game_date, r.mlb_season, r.event_descr, r.hit_flag, r.strikeout_flag, r.hit_type)
           for r in out.collect()]
    assert got == [
        (dt.date(2014, 3, 31), 2014, "hit", 1, 0, "single"),
        (dt.date(2014, 3, 31), 2014, "hit", 1, 0, "home_run"),
        (dt.date(2014, 3, 31), 2014, "so", 0, 1, None),
        (dt.date(2015, 7, 4), 2015, None, 0, 0, None),
        (dt.date(2015, 7, 4), 2015, "hit", 1, 0, None),
    ]


def test_column_order(spark):
    g = glossary_df(spark, [(1, 1, "out")])
    out = plays.prepare_plays(plays_df(spark, [play("ANA201403310", "b1", 1, 0)]), resolve_glossary(g))
    assert out.columns[:14] == list(plays.IDENTIFIER_COLUMNS)
    assert out.columns[-2:] == ["mlb_season", "hit_type"]
    assert out.columns[14:16] == ["hit_value", "event_text"]


def test_later_glossary_line_wins_and_null_wins(spark):
    g = glossary_df(spark, [(1, 5, "walk"), (2, 5, "Walk "), (3, 6, "hbp"), (4, 6, None), (5, 7, "so")])
    got = {r.code: r.event for r in resolve_glossary(g).collect()}
    assert got == {5: "Walk ", 6: None, 7: "so"}


def test_strikeout_label_is_exact(spark):
    g = glossary_df(spark, [(1, 1, "so "), (2, 2, "SO"), (3, 3, "so")])
    rows = [play("ANA201403310", "b1", c, 0) for c in (1, 2, 3, None)]
    out = plays.prepare_plays(plays_df(spark, rows), resolve_glossary(g))
    assert [r.strikeout_flag for r in out.orderBy(F.col("event_type").asc_nulls_last()).collect()] == [0, 0, 1, 0]


@pytest.mark.parametrize("gid,valid", [
    ("ANA201403310", True), ("XYZ201402310", False), ("XYZ201413010", False), ("XYZ000001010", False),
    ("XYZ20140229", False), ("XYZ201602290", True), ("XY", False), (None, False), ("XYZ2014O3310", False),
])
def test_game_date_validity(spark, gid, valid):
    row = spark.createDataFrame([(gid,)], "game_id string").select(C.is_valid_game_date("game_id")).first()
    assert row[0] is valid


@pytest.mark.parametrize("text,ok,value", [
    ("12", True, 12), ("-3", True, -3), ("+7", True, 7), ("", True, None), (None, True, None),
    ("?", False, None), ("1.5", False, None), ("2147483647", True, 2147483647),
    ("2147483648", False, None), ("-2147483648", True, -2147483648), (" 4", False, None),
    ("9" * 50, False, None),
])
def test_strict_integers(spark, text, ok, value):
    row = spark.createDataFrame([(text,)], "t string").select(C.is_strict_int("t"), C.strict_int("t")).first()
    assert row[0] is ok
    if ok:
        assert row[1] == value


def test_listing_names(spark):
    listing = spark.createDataFrame([(1, "Game ID"), (2, "Pitcher-Hand"), (3, "Hit Value "), (4, "ÉVÉNEMENT")],
                                    "position int, description string")
    assert collect_listing(listing) == ["game_id", "pitcher_hand", "hit_value_", "événement"]


def test_listing_with_repeated_name_fails(spark):
    listing = spark.createDataFrame([(1, "Game ID"), (2, "game-id")], "position int, description string")
    with pytest.raises(PySparkException):
        listing_names(listing).collect()


def test_game_sample_is_exact(spark):
    g = glossary_df(spark, [(1, 1, "out")])
    rows = [play("ANA201404010", "b1", 1, 0), play("ANA201404010", "b2", 1, 0, event_number=2),
            play("ANA201404010", "b2", 1, 0, event_number=2), play("ana201404010", "b1", 1, 0)]
    prepared = plays.prepare_plays(plays_df(spark, rows), resolve_glossary(g))
    assert plays.game_sample(prepared, "ANA201404010").count() == 3
    assert plays.default_sample_game(prepared, 2014) == "ANA201404010"
    assert plays.game_sample(prepared, "NOPE").count() == 0


def test_rename_and_union(spark):
    a = spark.createDataFrame([(2014, 1)], "mlb_season int, sum bigint")
    b = spark.createDataFrame([(2015, 2, "x")], "mlb_season int, sum bigint, note string")
    renamed = plays.rename_columns(a, {"sum": "hits"})
    assert renamed.columns == ["mlb_season", "hits"]
    with pytest.raises(ValueError):
        plays.rename_columns(a, {"nope": "x"})
    both = plays.union_seasons([a, b, a])
    assert both.count() == 3 and both.columns == ["mlb_season", "sum", "note"]
