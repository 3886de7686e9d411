"""One row per play from plays that were sent more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstats.sources.storage import saved

PLAY = ("game_id", "event_number")


def latest_versions(play_events: DataFrame) -> DataFrame:
    """Per play: its latest content, whether the latest copies agree, and how many copies there are.

    Content is every column but the file and loading time.  The rows are shuffled
    once, by play, before they are compared: most plays were sent once, so comparing
    them earlier would sort every row without making fewer of them.
    """
    content = [c for c in play_events.columns if c not in ("file_year", "loaded_at")]
    rows = play_events.repartition(*PLAY).select(*PLAY, "loaded_at", F.struct(*content).alias("content"))
    loads = rows.groupBy(*PLAY, "loaded_at").agg(F.min("content").alias("least"), F.max("content").alias("most"),
                                                 F.count("*").alias("copies"))
    return (loads.groupBy(*PLAY).agg(F.max(F.struct("loaded_at", "least", "most")).alias("last"), F.sum("copies").alias("copies"))
            .select(*PLAY, "last.loaded_at", F.col("last.least").alias("content"),
                    F.col("last.least").eqNullSafe(F.col("last.most")).alias("agree"), "copies"))


def reconciled(versions: DataFrame) -> DataFrame:
    """The plays whose latest copies agree."""
    return versions.where("agree").select("content.*", "loaded_at", "copies")


def conflicting(play_events: DataFrame, versions: DataFrame) -> DataFrame:
    """All rows, unchanged, of plays whose latest copies contradict each other.

    These plays are written first: a few of them are then looked up without a shuffle of all rows.
    """
    contradicted = saved(versions.where("NOT agree").select(*PLAY), "contradicted_plays")
    return play_events.join(contradicted, list(PLAY), "left_semi").select(*play_events.columns)
