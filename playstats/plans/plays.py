"""Play enrichment: dates, seasons, event names, flags and hit types.

``prepare_plays`` is a narrow transformation plus one broadcast lookup, so the
plays are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstats.functions.columns import game_date_from_id, hit_flag, hit_type, season_of, strikeout_flag
from playstats.operators.lookup import resolve_glossary, with_event_descr

# Identifier columns that lead the prepared table, in this order.
IDENTIFIER_COLUMNS = (
    "game_id", "game_date", "event_number", "batter", "pitcher", "pitch_sequence",
    "pitcher_hand", "hit_flag", "strikeout_flag", "batted_ball_type", "fielded_by",
    "hit_location", "event_type", "event_descr",
)


def with_game_date(df: DataFrame) -> DataFrame:
    return df.withColumn("game_date", game_date_from_id("game_id"))


def with_season(df: DataFrame) -> DataFrame:
    return df.withColumn("mlb_season", season_of("game_date"))


def order_columns(df: DataFrame, first: Sequence[str], keep_rest: bool = True) -> DataFrame:
    """Move ``first`` to the front; keep the other columns in their order."""
    first = [c for c in first if c in df.columns]
    rest = [c for c in df.columns if c not in first] if keep_rest else []
    return df.select(*first, *rest)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Give columns their domain names; names not present are an error."""
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise ValueError(f"no such columns: {missing}")
    return df.withColumnsRenamed(mapping)


def union_seasons(frames: Sequence[DataFrame]) -> DataFrame:
    """Append per-season tables by column name, keeping duplicates; a missing column is null."""
    frames = list(frames)
    if not frames:
        raise ValueError("nothing to union")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def prepare_plays(df: DataFrame, resolved_glossary: DataFrame | None = None,
                  hit_types: bool = True) -> DataFrame:
    """Enrich plays with date, season, event name, flags and hit type.

    Without a glossary the input must already carry ``event_descr``.  Rows are
    neither dropped nor multiplied.  Identifier columns come first, then the
    other input columns in order, then ``mlb_season`` and ``hit_type``.
    """
    out = df.withColumn("game_date", game_date_from_id("game_id"))
    if resolved_glossary is not None:
        out = with_event_descr(out, resolved_glossary)
    elif "event_descr" not in out.columns:
        raise ValueError("plays need event_descr when no glossary is given")
    out = out.withColumns({
        "hit_flag": hit_flag("hit_value"),
        "strikeout_flag": strikeout_flag("event_descr"),
        "mlb_season": season_of("game_date"),
    })
    if hit_types:
        out = out.withColumn("hit_type", hit_type("hit_value"))
    return order_columns(out, IDENTIFIER_COLUMNS)


def prepared_plays_from(play_events: DataFrame, glossary: DataFrame) -> DataFrame:
    """``prepare_plays`` with the glossary resolved first (later line wins)."""
    return prepare_plays(play_events, resolve_glossary(glossary))


def game_sample(plays: DataFrame, game_id: str) -> DataFrame:
    """Every play of one game, compared exactly."""
    return plays.filter(F.col("game_id") == F.lit(game_id))


def default_sample_game(plays: DataFrame, year: int = 2014) -> str | None:
    """The smallest game id among games dated in ``year``, or None."""
    row = (plays.filter(F.substring("game_id", 4, 4) == F.lit(f"{year:04d}"))
           .filter(F.year(game_date_from_id("game_id")) == F.lit(year))
           .agg(F.min("game_id").alias("g")).first())
    return None if row is None else row["g"]


def unmapped_event_types(plays: DataFrame, resolved_glossary: DataFrame) -> DataFrame:
    """Event codes the glossary does not name, with the number of plays of each.

    Counts are taken per code before the lookup, so the join touches one row
    per distinct code rather than one per play.
    """
    per_code = plays.groupBy("event_type").agg(F.count(F.lit(1)).alias("plays"))
    named = with_event_descr(per_code, resolved_glossary)
    return named.filter(F.col("event_descr").isNull()).select("event_type", "plays")
