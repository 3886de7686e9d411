"""Column expressions for play enrichment and raw-line validation.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names of the hit values 1 to 4; any other value has no name.
HIT_TYPE_NAMES = {1: "single", 2: "double", 3: "triple", 4: "home_run"}

# The event name that marks a strikeout, compared exactly (case and spaces count).
STRIKEOUT_EVENT = "so"

INT_MIN = -2147483648
INT_MAX = 2147483647


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def game_date_from_id(game_id: str | Column = "game_id") -> Column:
    """Date in characters 4 to 11 of a game id (``ANA201403310`` -> 2014-03-31).

    Null when those characters are not a real calendar date; see
    ``is_valid_game_date`` for the full test.
    """
    part = F.substring(_col(game_id), 4, 8)
    return F.when(
        part.rlike("^[0-9]{8}$") & (F.substring(part, 1, 4) != F.lit("0000")),
        F.try_to_date(part, "yyyyMMdd"),
    )


def is_valid_game_date(game_id: str | Column = "game_id") -> Column:
    """True when characters 4 to 11 of ``game_id`` are a real calendar date.

    Eight digits are required, year 0000 is rejected (there is no year zero in
    the calendar) and the month and day must exist, so 13th months and
    February 30 fail.  Null or short ids are invalid.
    """
    return F.coalesce(game_date_from_id(game_id).isNotNull(), F.lit(False))


def season_of(game_date: str | Column = "game_date") -> Column:
    """The season is the calendar year of the game date."""
    return F.year(_col(game_date))


def hit_flag(hit_value: str | Column = "hit_value") -> Column:
    """1 when the play was a hit (value above 0), otherwise 0, also for null."""
    return F.when(_col(hit_value) > 0, F.lit(1)).otherwise(F.lit(0))


def strikeout_flag(event_descr: str | Column = "event_descr", label: str = STRIKEOUT_EVENT) -> Column:
    """1 when the event name equals the strikeout label exactly, otherwise 0."""
    return F.when(_col(event_descr) == F.lit(label), F.lit(1)).otherwise(F.lit(0))


def hit_type(hit_value: str | Column = "hit_value") -> Column:
    """Name of a hit value (single to home_run), null for anything else."""
    pairs = [x for k, v in HIT_TYPE_NAMES.items() for x in (F.lit(k), F.lit(v))]
    return F.try_element_at(F.create_map(*pairs), _col(hit_value))


def column_name_from_description(description: str | Column = "description") -> Column:
    """Field name from a listing description: lower case, spaces and hyphens to ``_``.

    Nothing is trimmed; ``lower`` works per character and handles non-ASCII letters.
    """
    return F.translate(F.lower(_col(description)), " -", "__")


def is_strict_int(text: str | Column) -> Column:
    """True when text is null, empty, or an optionally signed integer that fits 32 bits."""
    t = _col(text)
    digits = t.rlike("^[+-]?[0-9]+$")
    fits = t.try_cast("decimal(38,0)").between(INT_MIN, INT_MAX)
    return F.coalesce((t == F.lit("")) | (digits & F.coalesce(fits, F.lit(False))), F.lit(True))


def strict_int(text: str | Column) -> Column:
    """The integer value of a text accepted by ``is_strict_int``; null when empty."""
    t = _col(text)
    return F.when(t.rlike("^[+-]?[0-9]+$"), t.try_cast("decimal(38,0)").try_cast("int"))
