"""Small tables built by the tests; every id and value here is made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (DateType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

PLAY_FIELDS = [
    ("game_id", StringType()), ("event_number", IntegerType()), ("batter", StringType()),
    ("pitcher", StringType()), ("pitch_sequence", StringType()), ("pitcher_hand", StringType()),
    ("batted_ball_type", StringType()), ("fielded_by", StringType()), ("hit_location", StringType()),
    ("event_type", IntegerType()), ("hit_value", IntegerType()), ("event_text", StringType()),
    ("inning", IntegerType()), ("batting_team", IntegerType()), ("outs", IntegerType()),
    ("balls", IntegerType()), ("strikes", IntegerType()), ("vis_score", IntegerType()),
    ("home_score", IntegerType()), ("first_runner", StringType()), ("second_runner", StringType()),
    ("third_runner", StringType()), ("rbi_on_play", IntegerType()), ("file_year", IntegerType()),
    ("loaded_at", TimestampType()),
]
PLAY_SCHEMA = StructType([StructField(n, t, True) for n, t in PLAY_FIELDS])

GLOSSARY_SCHEMA = StructType([StructField("line_no", IntegerType()), StructField("code", IntegerType()),
                              StructField("event", StringType())])

GAMES_SCHEMA = StructType([
    StructField("mlb_season", IntegerType()), StructField("game_id", StringType()),
    StructField("game_date", DateType()), StructField("batter", StringType()),
    StructField("hits", LongType()), StructField("batting_avg", StringType()),
    StructField("strikeouts", LongType()),
])


def play(game_id: str, batter: str | None, event_type: int | None, hit_value: int | None,
         event_number: int = 1, **extra) -> tuple:
    """One play row with neutral values in the columns a test does not care about."""
    values = dict(game_id=game_id, event_number=event_number, batter=batter, pitcher="pmade001",
                  pitch_sequence="CX", pitcher_hand="R", batted_ball_type=None, fielded_by=None,
                  hit_location=None, event_type=event_type, hit_value=hit_value, event_text="X",
                  inning=1, batting_team=0, outs=0, balls=0, strikes=0, vis_score=0, home_score=0,
                  first_runner=None, second_runner=None, third_runner=None, rbi_on_play=0,
                  file_year=int(game_id[3:7]), loaded_at=dt.datetime(2014, 1, 1))
    values.update(extra)
    return tuple(values[n] for n, _ in PLAY_FIELDS)


def plays_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, PLAY_SCHEMA)


def glossary_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, GLOSSARY_SCHEMA)


def games_df(spark: SparkSession, seq: dict[str, list[int]], metric: str, season: int = 2014) -> DataFrame:
    """One season of player-games: for each batter, ``metric`` per game in game order."""
    rows = []
    for batter, values in seq.items():
        for i, v in enumerate(values):
            day = dt.date(season, 4, 1) + dt.timedelta(days=i)
            gid = f"XYZ{day:%Y%m%d}0"
            hits = v if metric == "hits" else 0
            so = v if metric == "strikeouts" else 0
            rows.append((season, gid, day, batter, hits, None, so))
    return spark.createDataFrame(rows, GAMES_SCHEMA)
