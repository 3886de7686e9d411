"""Next-season hit forecast with an MLlib random forest.

The training table is one row per batter season, far smaller than the plays,
and is cached before fitting.  The forest trains in parallel over the
cluster; prediction is a narrow ``transform``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstats.plans.dataset import FEATURES, KEYS, LABEL
from playstats.plans.plays import union_seasons

NUM_TREES = 12
SEED = 42


def forest_pipeline(features: Sequence[str] = FEATURES, label: str = LABEL, num_trees: int = NUM_TREES,
                    seed: int = SEED, max_depth: int = 10, max_bins: int = 64) -> Pipeline:
    """Assemble the features in order, then a random-forest regression.

    Every tree is grown on a bootstrap sample and considers every feature at
    each split.
    """
    assembler = VectorAssembler(inputCols=list(features), outputCol="__features", handleInvalid="error")
    forest = RandomForestRegressor(featuresCol="__features", labelCol=label, predictionCol="predictedValue",
                                   numTrees=num_trees, featureSubsetStrategy="all", bootstrap=True,
                                   subsamplingRate=1.0, maxDepth=max_depth, maxBins=max_bins, seed=seed)
    return Pipeline(stages=[assembler, forest])


def as_double(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("double") for c in columns})


def fill_with_train_means(train: DataFrame, frames: Sequence[DataFrame],
                          columns: Sequence[str] = FEATURES) -> list[DataFrame]:
    """Fill remaining nulls of ``columns`` in each frame with the training rows' column mean."""
    means = train.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in columns]).first()
    values = {c: float(means[c]) for c in columns if means[c] is not None}
    return [f.fillna(values) if values else f for f in frames]


def fit_forest(train: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL,
               seed: int = SEED, **params) -> PipelineModel:
    """Fit on training rows that have a label."""
    fit_rows = train.filter(F.col(label).isNotNull())
    return forest_pipeline(features, label, seed=seed, **params).fit(fit_rows)


def predict_next_season(model: PipelineModel, test: DataFrame, label: str = LABEL) -> DataFrame:
    """``predictedValue`` and ``residual`` = |prediction - label| (null without a label)."""
    scored = model.transform(test).drop("__features")
    return scored.withColumn("residual", F.abs(F.col("predictedValue") - F.col(label)))


def forecast(split: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL,
             seed: int = SEED, **params) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Train on the ``train`` rows and score the ``test`` rows of a split table.

    Returns (train, test, predictions), features and label as double.
    Features still null take the training column mean.
    """
    typed = as_double(split, [*features, label])
    train = typed.filter(F.col("split") == "train").drop("split")
    test = typed.filter(F.col("split") == "test").drop("split")
    train, test = fill_with_train_means(train, [train, test], features)
    train = train.cache()
    model = fit_forest(train, features, label, seed=seed, **params)
    train.unpersist()
    predictions = predict_next_season(model, test, label)
    cols = [*KEYS, *features, label, "predictedValue", "residual"]
    return train, test, predictions.select(*cols)


def backtest_by_season(labelled: DataFrame, seasons: Sequence[int], features: Sequence[str] = FEATURES,
                       label: str = LABEL, seed: int = SEED, **params) -> DataFrame:
    """For each season s after the first, fit on earlier seasons and predict season s.

    ``seasons`` is the short list of labelled seasons.  Each fit runs on the
    cluster; the loop only chains one fit per season.
    """
    typed = as_double(labelled, features).withColumn(label, F.col(label).cast("double")).cache()
    parts = []
    for s in sorted(seasons)[1:]:
        train = typed.filter(F.col("mlb_season") < F.lit(s))
        test = typed.filter(F.col("mlb_season") == F.lit(s))
        train_f, test_f = fill_with_train_means(train, [train, test], features)
        if train_f.filter(F.col(label).isNotNull()).limit(1).count() == 0:
            raise ValueError(f"no season before {s} has a known following season to learn from")
        model = fit_forest(train_f, features, label, seed=seed, **params)
        scored = predict_next_season(model, test_f, label)
        parts.append(scored.select(F.col("mlb_season").alias("test_season"), "batter",
                                   F.col(label).cast("bigint").alias(label), "predictedValue",
                                   "residual"))
    typed.unpersist()
    if not parts:
        raise ValueError("backtest needs at least two labelled seasons")
    return union_seasons(parts)


def slump_feature_value(labelled: DataFrame, seasons: Sequence[int], label: str = LABEL,
                        totals: Sequence[str] = ("hits", "strikeouts"), **params) -> DataFrame:
    """Per test season: mean absolute errors of the forecast with and without slump features.

    Only rows with a label count; each season after the first is predicted from
    all earlier ones.  Two simple guesses, the mean training label and the
    batter's own hits, show what the forests add.
    """
    known = as_double(labelled.where(F.col(label).isNotNull()), [*FEATURES, label]).cache()
    rows = []
    for s in sorted(seasons)[1:]:
        train = known.where(F.col("mlb_season") < F.lit(s))
        train, test = fill_with_train_means(train, [train, known.where(F.col("mlb_season") == F.lit(s))])
        learnt = train.agg(F.count("*").alias("n"), F.avg(label).alias("mean")).first()
        if not learnt["n"]:
            continue
        scored = test.withColumns({"mean_label": F.lit(learnt["mean"]), "same_hits": F.col("hits")})
        for name, features in (("totals_only", totals), ("all_features", FEATURES)):
            scored = (fit_forest(train, features, label, **params).transform(scored).drop("__features")
                      .withColumnRenamed("predictedValue", name))
        found = scored.agg(F.count("*").alias("n"), *[F.avg(F.abs(F.col(c) - F.col(label))).alias(c) for c in (
            "mean_label", "same_hits", "totals_only", "all_features")]).first()
        if found["n"]:
            rows.append((s, learnt["n"], *found))
    known.unpersist()
    return labelled.sparkSession.createDataFrame(
        rows, "test_season int, train_rows bigint, test_rows bigint, mean_label_error double, same_hits_error double, "
              "totals_only_error double, all_features_error double")
