"""Profiles of the play table: careers and late arrivals.

Both are single grouped aggregates with map-side combine, so a hot batter or
a busy season costs no more than any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def batter_career_spans(prepared: DataFrame) -> DataFrame:
    """Per batter: first and last season, seasons played and gap years between them.

    A gap year is a season between the first and last in which the batter has
    no play; next-season labels are null for the season before a gap.
    """
    seasons = prepared.filter(F.col("batter").isNotNull()).select("batter", "mlb_season").distinct()
    return (seasons.groupBy("batter")
            .agg(F.min("mlb_season").alias("first_season"),
                 F.max("mlb_season").alias("last_season"),
                 F.count(F.lit(1)).alias("seasons_played"))
            .withColumn("gap_years", (F.col("last_season") - F.col("first_season") + 1
                                      - F.col("seasons_played")).cast("bigint")))


def late_arrival_profile(prepared: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Per season and file year: plays, plays loaded more than ``late_after_days`` days
    after their game, and the largest delay in days.

    The load day is the UTC calendar day of ``loaded_at``, whatever the
    session's time zone.
    """
    load_day = F.floor(F.unix_seconds(F.col("loaded_at")) / 86400)
    delay = load_day - F.datediff(F.col("game_date"), F.lit("1970-01-01").cast("date"))
    return (prepared.groupBy("mlb_season", "file_year")
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.count_if(delay > F.lit(late_after_days)).alias("late_plays"),
                 F.max(delay).alias("max_delay_days")))
