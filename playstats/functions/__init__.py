"""Column expressions shared by the jobs."""

from playstats.functions.columns import (
    HIT_TYPE_NAMES,
    STRIKEOUT_EVENT,
    column_name_from_description,
    game_date_from_id,
    hit_flag,
    hit_type,
    is_strict_int,
    is_valid_game_date,
    season_of,
    strict_int,
    strikeout_flag,
)

__all__ = [
    "HIT_TYPE_NAMES",
    "STRIKEOUT_EVENT",
    "column_name_from_description",
    "game_date_from_id",
    "hit_flag",
    "hit_type",
    "is_strict_int",
    "is_valid_game_date",
    "season_of",
    "strict_int",
    "strikeout_flag",
]
