"""From yearly event files to a forecast of the season that has not been played yet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstats.plans import ingest, slumps
from playstats.plans.dataset import FEATURES, LABEL, last_season, with_next_season_label
from playstats.plans.forecast import as_double, fill_with_train_means, fit_forest
from playstats.sources.event_files import read_event_files
from playstats.sources.sinks import write_table
from playstats.sources.storage import saved


def upcoming_season_forecast(spark: SparkSession, folder: str, listing: DataFrame, glossary: DataFrame, out_dir: str,
                             min_year: int = 2010, max_year: int = 2016, min_hits: int = 40,
                             hits_percentile: int = 15, strikeouts_percentile: int = 85) -> DataFrame:
    """Predict next season's hits of every batter who played in the latest season of the files.

    ``folder`` holds one ``all{year}.csv`` for each year of the range; a missing
    one is an error.  The model learns from all earlier batter seasons whose
    following season is known.  Under ``out_dir`` it writes the ingested plays,
    bad lines and season distribution, and then ``training`` and ``predictions``.
    """
    lines = read_event_files(spark, folder, min_year, max_year)
    paths = ingest.ingest_event_files(spark, lines, listing, glossary, min_year, max_year, out_dir,
                                      analysis_level="player", min_hits=min_hits)
    plays = ingest.read_prepared(spark, paths.prepared, list(paths.prepared_columns))
    games = saved(slumps.player_game_totals(plays), "player_games")
    specs = [slumps.spec_for("hits", hits_percentile), slumps.spec_for("strikeouts", strikeouts_percentile)]
    features = saved(slumps.player_season_features(games, specs), "features")

    latest = last_season(features)
    known = as_double(with_next_season_label(features).where(F.col(LABEL).isNotNull()), [*FEATURES, LABEL])
    current = as_double(features.where(F.col("mlb_season") == F.lit(latest)), FEATURES)
    known, current = fill_with_train_means(known, [known, current])
    training = os.path.join(out_dir, "training")
    write_table(known, training)
    model = fit_forest(spark.read.parquet(training))
    predictions = model.transform(current).select(
        (F.col("mlb_season") + 1).alias("forecast_season"), "batter", F.col("hits").cast("bigint").alias("hits"),
        F.col("strikeouts").cast("bigint").alias("strikeouts"), "predictedValue")
    written = os.path.join(out_dir, "predictions")
    write_table(predictions, written)
    return spark.read.parquet(written)
