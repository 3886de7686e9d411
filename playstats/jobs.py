"""Runnable jobs: each reads the input tables from a data folder and returns its result.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds the
Parquet tables ``play_events``, ``event_lines``, ``event_glossary`` and
``column_listing``.  Jobs that save tables write them under a fresh folder
inside the session's checkpoint folder (see ``sources.storage``) and return
the written table read back, which also cuts the lineage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstats.operators.aggregates import season_span as _season_span
from playstats.operators.lookup import collect_listing, listing_names, resolve_glossary
from playstats.plans import (dataset, distribution, forecast, hit_chance, ingest, lost_plays, opponents, pitch_patterns, plays,
                             repeats, run_values, slump_choices, slumps, turning_points)
from playstats.sources import tables
from playstats.sources.sinks import read_csv, read_or_empty, write_csv, write_partitioned, write_table
from playstats.sources.storage import new_run_dir, saved

MIN_YEAR = 2010
MAX_YEAR = 2016
MIN_HITS_PLAYER = 40
MIN_HITS_GAME = 1
HITS_PERCENTILE = slumps.HITS.percentile
STRIKEOUTS_PERCENTILE = slumps.STRIKEOUTS.percentile
PREVIEW_ROWS = 2000
SAMPLE_YEAR = 2014


def _written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return spark.read.parquet(path).select(*df.columns)


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return plays.prepared_plays_from(tables.read_play_events(spark, data_dir),
                                     tables.read_glossary(spark, data_dir))


def _games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player-game totals, written once: every slump stage reads this small table
    instead of aggregating the plays again."""
    games = slumps.player_game_totals(_prepared(spark, data_dir))
    return _written(spark, games, new_run_dir(spark, "player_games"))


# Enrichment and lookups

def prepare_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every play with date, season, event name, flags and hit type."""
    return _prepared(spark, data_dir)


def resolved_event_glossary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One event name per code, the later glossary line winning."""
    return resolve_glossary(tables.read_glossary(spark, data_dir))


def column_names_from_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names for the headerless event files, by position."""
    return listing_names(tables.read_listing(spark, data_dir))


def unmapped_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event codes the glossary does not name, with their play counts."""
    return plays.unmapped_event_types(tables.read_play_events(spark, data_dir),
                                      resolve_glossary(tables.read_glossary(spark, data_dir)))


def season_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasons present in the plays, with the first and last."""
    events = tables.read_play_events(spark, data_dir).select("game_id")
    return _season_span(plays.with_season(plays.with_game_date(events)))


def game_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """All prepared plays of the first game of 2014, written for inspection."""
    prepared = _prepared(spark, data_dir)
    game = plays.default_sample_game(tables.read_play_events(spark, data_dir), SAMPLE_YEAR)
    sample = plays.game_sample(prepared, game if game is not None else "")
    return _written(spark, sample, new_run_dir(spark, "game_sample"))


# Season distribution

def batting_totals_player(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.batting_totals(_prepared(spark, data_dir), "player")


def batting_totals_game(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.batting_totals(_prepared(spark, data_dir), "game")


def season_distribution_player(spark: SparkSession, data_dir: str, min_hits: int = MIN_HITS_PLAYER) -> DataFrame:
    out = distribution.season_distribution(_prepared(spark, data_dir), "player", min_hits)
    return _written(spark, out, new_run_dir(spark, "player_level_analysis"))


def season_distribution_game(spark: SparkSession, data_dir: str, min_hits: int = MIN_HITS_GAME) -> DataFrame:
    out = distribution.season_distribution(_prepared(spark, data_dir), "game", min_hits)
    return _written(spark, out, new_run_dir(spark, "game_level_analysis"))


def season_dispersion_summary(spark: SparkSession, data_dir: str, min_hits: int = MIN_HITS_PLAYER) -> DataFrame:
    return distribution.season_dispersion_summary(_prepared(spark, data_dir), min_hits)


def approx_season_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.approx_season_quartiles(_prepared(spark, data_dir), MIN_HITS_PLAYER)


def approx_distinct_batters(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.approx_distinct_batters(_prepared(spark, data_dir))


# Games, seasons and slumps

def player_game_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return slumps.player_game_totals(_prepared(spark, data_dir))


def player_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return slumps.player_season_totals(slumps.player_game_totals(_prepared(spark, data_dir)))


def _slump_detail(spark: SparkSession, data_dir: str, metric: str, mode: str, percentile: int) -> DataFrame:
    spec = slumps.spec_for(metric, percentile)
    detail = slumps.metric_detail(slumps.slump_detail(_games(spark, data_dir), [spec], mode), spec)
    return _written(spark, detail, new_run_dir(spark, f"slump_detail_{metric}_{mode}"))


def slump_detail_hits(spark: SparkSession, data_dir: str, percentile: int = HITS_PERCENTILE) -> DataFrame:
    return _slump_detail(spark, data_dir, "hits", "corrected", percentile)


def slump_detail_strikeouts(spark: SparkSession, data_dir: str, percentile: int = STRIKEOUTS_PERCENTILE) -> DataFrame:
    return _slump_detail(spark, data_dir, "strikeouts", "corrected", percentile)


def slump_detail_hits_literal(spark: SparkSession, data_dir: str, percentile: int = HITS_PERCENTILE) -> DataFrame:
    return _slump_detail(spark, data_dir, "hits", "literal", percentile)


def slump_detail_strikeouts_literal(spark: SparkSession, data_dir: str, percentile: int = STRIKEOUTS_PERCENTILE) -> DataFrame:
    return _slump_detail(spark, data_dir, "strikeouts", "literal", percentile)


def slump_features(spark: SparkSession, data_dir: str, hits_percentile: int = HITS_PERCENTILE,
                   strikeouts_percentile: int = STRIKEOUTS_PERCENTILE) -> DataFrame:
    specs = [slumps.spec_for("hits", hits_percentile), slumps.spec_for("strikeouts", strikeouts_percentile)]
    return slumps.slump_features(_games(spark, data_dir), specs, "corrected")


def slump_features_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    return slumps.slump_features(_games(spark, data_dir), mode="literal")


def slump_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return slumps.slump_runs(_games(spark, data_dir))


def slump_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    spec = slumps.HITS
    detail = slumps.metric_detail(slumps.slump_detail(_games(spark, data_dir), [spec]), spec)
    return _written(spark, slumps.slump_preview(detail, PREVIEW_ROWS), new_run_dir(spark, "slump_preview"))


def player_season_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return slumps.player_season_features(_games(spark, data_dir), mode="corrected")


def player_season_features_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    return slumps.player_season_features(_games(spark, data_dir), mode="literal")


# Training tables and forecast

def _features_table(spark: SparkSession, data_dir: str, mode: str, job: str) -> DataFrame:
    """Player-season features, written once so the later stages reuse them."""
    feats = slumps.player_season_features(_games(spark, data_dir), mode=mode)
    return _written(spark, feats, new_run_dir(spark, job))


def next_season_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return dataset.with_next_season_label(_features_table(spark, data_dir, "corrected", "features"))


def _split(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    labelled = dataset.with_next_season_label(_features_table(spark, data_dir, mode, f"features_{mode}"))
    return dataset.split_by_season(labelled)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split(spark, data_dir, "corrected")


def incomplete_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return dataset.incomplete_rows(_split(spark, data_dir, "literal"))


def _imputed_literal(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    split = _split(spark, data_dir, "literal")
    filled = dataset.impute_from_incomplete(split, [*dataset.FEATURES, dataset.LABEL])
    return split, filled


def impute_train_test_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed training and testing tables, written in one pass as the two
    partitions ``split=train`` and ``split=test`` of one dataset."""
    _, filled = _imputed_literal(spark, data_dir)
    path = new_run_dir(spark, "impute_literal")
    write_partitioned(filled, path, ("split",))
    return spark.read.parquet(path).select(*filled.columns)


def feature_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    split, filled = _imputed_literal(spark, data_dir)
    cols = [*dataset.FEATURES, dataset.LABEL]
    return dataset.audit_by_split(split, cols, "before").unionByName(
        dataset.audit_by_split(filled, cols, "after"))


def _write_forecast(spark: SparkSession, job: str, train: DataFrame, test: DataFrame,
                    predictions: DataFrame) -> DataFrame:
    root = new_run_dir(spark, job)
    write_table(train, os.path.join(root, "training"))
    write_table(test, os.path.join(root, "testing"))
    return _written(spark, predictions, os.path.join(root, "predictions"))


def forecast_next_season_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test, predictions = forecast.forecast(_split(spark, data_dir, "corrected"))
    return _write_forecast(spark, "forecast", train, test, predictions)


def forecast_next_season_hits_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    _, filled = _imputed_literal(spark, data_dir)
    train, test, predictions = forecast.forecast(filled)
    return _write_forecast(spark, "forecast_literal", train, test, predictions)


def forecast_backtest_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = next_season_labels(spark, data_dir)
    seasons = [r["mlb_season"] for r in labelled.select("mlb_season").distinct().collect()]
    out = forecast.backtest_by_season(labelled, seasons)
    return _written(spark, out, new_run_dir(spark, "forecast_backtest"))


def slump_features_forecast_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, the forecast's error with and without the slump features."""
    labelled = saved(next_season_labels(spark, data_dir).where(F.col(dataset.LABEL).isNotNull()), "labelled")
    seasons = [r["mlb_season"] for r in labelled.select("mlb_season").distinct().collect()]
    return forecast.slump_feature_value(labelled, seasons)


# Sinks

def write_plays_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = _prepared(spark, data_dir)
    path = new_run_dir(spark, "plays_by_season")
    write_partitioned(prepared, path, ("mlb_season",))
    return spark.read.parquet(path).select(*prepared.columns)


def export_plays_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = _prepared(spark, data_dir)
    path = new_run_dir(spark, "plays_csv")
    write_csv(prepared, path)
    return read_csv(spark, path, prepared.schema)


# Raw event-file ingest

def _ingest(spark: SparkSession, data_dir: str, min_year: int, max_year: int, strict: bool) -> ingest.IngestPaths:
    return ingest.ingest_event_files(
        spark, tables.read_event_lines(spark, data_dir), tables.read_listing(spark, data_dir),
        tables.read_glossary(spark, data_dir), min_year, max_year,
        new_run_dir(spark, "ingest"), strict=strict)


def ingest_event_files(spark: SparkSession, data_dir: str, min_year: int = MIN_YEAR,
                       max_year: int = MAX_YEAR) -> DataFrame:
    """Ingest the raw lines of the year files; returns the season-partitioned prepared table read back."""
    paths = _ingest(spark, data_dir, min_year, max_year, strict=False)
    return ingest.read_prepared(spark, paths.prepared, list(paths.prepared_columns))


def ingest_event_files_strict(spark: SparkSession, data_dir: str, min_year: int = MIN_YEAR,
                              max_year: int = MAX_YEAR) -> DataFrame:
    """As ``ingest_event_files``, but any bad line fails the job before anything is written."""
    paths = _ingest(spark, data_dir, min_year, max_year, strict=True)
    return ingest.read_prepared(spark, paths.prepared, list(paths.prepared_columns))


def event_line_quarantine(spark: SparkSession, data_dir: str, min_year: int = MIN_YEAR,
                          max_year: int = MAX_YEAR) -> DataFrame:
    names = collect_listing(tables.read_listing(spark, data_dir))
    parsed = ingest.classify_lines(tables.read_event_lines(spark, data_dir), names, min_year, max_year)
    return ingest.quarantine(parsed)


def combined_raw_plays(spark: SparkSession, data_dir: str, min_year: int = MIN_YEAR,
                       max_year: int = MAX_YEAR) -> DataFrame:
    names = collect_listing(tables.read_listing(spark, data_dir))
    parsed = ingest.classify_lines(tables.read_event_lines(spark, data_dir), names, min_year, max_year)
    return _written(spark, ingest.combined_from_parsed(parsed, names), new_run_dir(spark, "combined"))


def combined_plays_by_file_year(spark: SparkSession, data_dir: str, min_year: int = MIN_YEAR,
                                max_year: int = MAX_YEAR) -> DataFrame:
    return ingest.combined_by_file_year(
        spark, tables.read_event_lines(spark, data_dir), tables.read_listing(spark, data_dir),
        min_year, max_year, new_run_dir(spark, "combined_by_file_year"))


# Streaming: each job consumes the table as a file stream until it is used up
# (an available-now trigger), then returns the table it maintains.

def _play_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    from playstats.streaming.sources import table_stream
    return table_stream(spark, data_dir, tables.PLAY_EVENTS)


def streaming_prepared_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich plays as they arrive and append them, by season, with exactly-once output."""
    from playstats.streaming.appends import start_prepared_plays
    root = new_run_dir(spark, "streaming_prepared_plays")
    out = os.path.join(root, "prepared")
    query = start_prepared_plays(_play_stream(spark, data_dir), tables.read_glossary(spark, data_dir),
                                 out, os.path.join(root, "checkpoint"))
    query.awaitTermination()
    return spark.read.parquet(out).select(*_prepared(spark, data_dir).columns)


def streaming_event_line_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw lines as they arrive: plays by season, bad lines to a quarantine."""
    from playstats.streaming.appends import start_event_line_ingest
    from playstats.streaming.sources import table_stream
    root = new_run_dir(spark, "streaming_event_line_ingest")
    names = collect_listing(tables.read_listing(spark, data_dir))
    plays_path, quarantine_path = os.path.join(root, "plays"), os.path.join(root, "quarantine")
    for query in start_event_line_ingest(table_stream(spark, data_dir, tables.EVENT_LINES), names,
                                         tables.read_glossary(spark, data_dir), MIN_YEAR, MAX_YEAR,
                                         plays_path, quarantine_path, os.path.join(root, "checkpoint")):
        query.awaitTermination()
    columns = ingest.read_prepared(spark, plays_path, [
        "game_id", "game_date", "event_number", "batter", "pitcher", "pitch_sequence", "pitcher_hand",
        "hit_flag", "strikeout_flag", "batted_ball_type", "fielded_by", "hit_location", "event_type",
        "event_descr", "hit_value", "event_text", "mlb_season", "hit_type"])
    return columns


def _prepared_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return plays.prepare_plays(_play_stream(spark, data_dir), resolve_glossary(tables.read_glossary(spark, data_dir)))


def streaming_player_game_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batter game totals, updated as plays arrive, late plays included."""
    from playstats.streaming import rollups
    paths = rollups.RollupPaths(new_run_dir(spark, "streaming_player_game_totals"))
    rollups.start_totals(_prepared_stream(spark, data_dir), rollups.GAME_KEYS, paths).awaitTermination()
    return rollups.current_games(spark, paths)


def streaming_player_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batter season totals, updated as plays arrive."""
    from playstats.streaming import rollups
    paths = rollups.RollupPaths(new_run_dir(spark, "streaming_player_season_totals"))
    rollups.start_totals(_prepared_stream(spark, data_dir), rollups.SEASON_KEYS, paths).awaitTermination()
    return rollups.current_totals(spark, paths, rollups.SEASON_KEYS).drop("plays")


def streaming_season_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season distribution of qualifying batters, rewritten for the seasons each batch touches."""
    from playstats.streaming import rollups
    paths = rollups.RollupPaths(new_run_dir(spark, "streaming_season_distribution"))
    rollups.start_totals(_prepared_stream(spark, data_dir), rollups.SEASON_KEYS, paths,
                         rollups.refresh_distribution(paths, MIN_HITS_PLAYER)).awaitTermination()
    return plays.order_columns(read_or_empty(spark, paths.distribution, distribution.PLAYER_SCHEMA), ["mlb_season"])


def streaming_slump_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slump features, recomputed for the batter seasons each batch touches."""
    from playstats.streaming import rollups
    paths = rollups.RollupPaths(new_run_dir(spark, "streaming_slump_features"))
    rollups.start_totals(_prepared_stream(spark, data_dir), rollups.GAME_KEYS, paths,
                         rollups.refresh_slump_features(paths)).awaitTermination()
    return rollups.current_slump_features(spark, paths.feature_log)


def streaming_slump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts raised when a batter enters a slump and cleared when it ends, as plays arrive."""
    from playstats.streaming import alerts
    paths = alerts.AlertPaths(new_run_dir(spark, "streaming_slump_alerts"))
    alerts.start_alerts(_prepared_stream(spark, data_dir), paths).awaitTermination()
    return alerts.slump_alerts(spark, paths, all_arrived=True)


# Choices and repeats

def slump_threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slump counts per batter season for a grid of percentiles."""
    return slump_choices.threshold_sensitivity(_games(spark, data_dir))


def in_season_slump_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batter's last ten games against the season to date."""
    return slump_choices.in_season_watch(_games(spark, data_dir))


def batter_run_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs that each batter's plays added, against the expected runs of their situations, which are written."""
    expected = os.path.join(new_run_dir(spark, "run_values"), "expected_runs")
    return run_values.batter_run_values(reconcile_repeated_plays(spark, data_dir), expected)


def strikeout_pitch_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent runs of pitches, and how much more often than usual their plays end in a strikeout."""
    return pitch_patterns.strikeout_pitch_patterns(_prepared(spark, data_dir))


def opponent_adjusted_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each season's batters and pitchers by their hit average against an average opponent."""
    return opponents.opponent_adjusted_averages(_prepared(spark, data_dir))


def season_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batter season cut into stretches of steady form."""
    return turning_points.season_turning_points(_prepared(spark, data_dir))


def next_game_hit_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every batter's chance of a hit in each game of the latest season, from what was known before it."""
    return hit_chance.next_game_hit_chance(_prepared(spark, data_dir))


def games_with_lost_plays(spark: SparkSession, data_dir: str, min_year: int = MIN_YEAR, max_year: int = MAX_YEAR) -> DataFrame:
    """Games that lost plays in the ingest, and where the lost plays are."""
    names = collect_listing(tables.read_listing(spark, data_dir))
    return lost_plays.games_with_lost_plays(tables.read_event_lines(spark, data_dir), names, min_year, max_year)


def reconcile_repeated_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """One enriched row per play that was sent more than once; contradicting rows are set aside."""
    root = new_run_dir(spark, "reconciled_plays")
    events = tables.read_play_events(spark, data_dir)
    versions = _written(spark, repeats.latest_versions(events), os.path.join(root, "versions"))
    write_table(repeats.conflicting(events, versions), os.path.join(root, "conflicts"))
    out = plays.prepared_plays_from(repeats.reconciled(versions), tables.read_glossary(spark, data_dir))
    out = out.select(*[c for c in out.columns if c != "copies"], "copies")
    return _written(spark, out, os.path.join(root, "plays"))


# Profiles

def batter_career_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batter: first and last season, seasons played and gap years."""
    from playstats.plans.profiles import batter_career_spans as spans
    return spans(_prepared(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season and file year: plays, late plays and the largest delay in days."""
    from playstats.plans.profiles import late_arrival_profile as profile
    return profile(_prepared(spark, data_dir))
