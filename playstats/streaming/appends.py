"""Append-only streams: enriched plays and raw-line ingest.

Both use Spark's file sink, whose commit log makes every micro-batch land
exactly once; a restart from the checkpoint resumes after the last committed
batch.  Enrichment is a per-row transformation plus a stream-static join
with the broadcast glossary, so a row's result never depends on its batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playstats.operators.lookup import resolve_glossary
from playstats.plans.ingest import combined_from_parsed
from playstats.plans.plays import prepare_plays
from playstats.sources.event_files import parse_lines, quarantine, select_year_files
from playstats.sources.sinks import keep_partitions_open


def _start_append(df: DataFrame, path: str, checkpoint: str, partition_by: tuple[str, ...],
                  available_now: bool) -> StreamingQuery:
    writer = (df.writeStream.format("parquet")
              .option("checkpointLocation", checkpoint)
              .outputMode("append"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    keep_partitions_open(df.sparkSession)
    return writer.start(path)


def start_prepared_plays(plays_stream: DataFrame, glossary: DataFrame, out_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Enrich arriving plays and append them to ``out_path``, partitioned by season."""
    prepared = prepare_plays(plays_stream, resolve_glossary(glossary))
    return _start_append(prepared, out_path, checkpoint, ("mlb_season",), available_now)


def start_event_line_ingest(lines_stream: DataFrame, names: list[str], glossary: DataFrame,
                            min_year: int, max_year: int, plays_path: str, quarantine_path: str,
                            checkpoint_root: str, available_now: bool = True) -> list[StreamingQuery]:
    """Ingest arriving raw lines: good plays to ``plays_path``, bad lines to the quarantine.

    Two queries read the same source, each with its own checkpoint, so each
    output is exactly-once on its own.
    """
    parsed = parse_lines(select_year_files(lines_stream, min_year, max_year), names)
    good = prepare_plays(combined_from_parsed(parsed, names), resolve_glossary(glossary))
    bad = quarantine(parsed)
    return [
        _start_append(good, plays_path, os.path.join(checkpoint_root, "plays"), ("mlb_season",),
                      available_now),
        _start_append(bad, quarantine_path, os.path.join(checkpoint_root, "quarantine"), (),
                      available_now),
    ]
