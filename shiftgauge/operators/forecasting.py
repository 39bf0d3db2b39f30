"""Monthly panel forecasting with one pooled regression per horizon.

The target is the log change from a forecast origin. The features are the entity's own seasonal
changes in earlier years, year-over-year changes and changes over recent months. Training pools all
entities and recent origins, so entities with short histories still get a forecast.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    map_from_entries,
    sequence,
    struct,
    when,
    zeroifnull,
)

from shiftgauge.functions.dates import months_since
from shiftgauge.operators.linear import fit_predictors, model_table, with_prediction

SEASONS = (12, 24, 36)
RECENT_MONTHS = (1, 2, 3, 6)


class TrainingConfig(NamedTuple):
    """Training settings for the forecaster.

    `origins` is the number of recent months used as forecast origins. `largest_change` is the
    outlier threshold for absolute log changes: features are clipped to it, and targets that reach
    it are excluded from the fit.
    """

    origins: int = 24
    largest_change: float = 0.25


def build_training_examples(
    panel: DataFrame,
    entity: str,
    last_month: date,
    horizon: int,
    config: TrainingConfig,
) -> DataFrame:
    """Return every observed `target` from recent origins, with `is_believed` false for outliers."""
    return (
        _build_log_histories(panel, entity, last_month, config.origins)
        .withColumn("origin", explode(sequence(lit(1), lit(config.origins))))
        .withColumn("variant", explode(sequence(lit(1), least("origin", lit(horizon)))))
        .withColumn("target", expr("logs[origin - variant] - logs[origin]"))
        .dropna(subset="target")
        .withColumn("is_believed", F.abs("target") < config.largest_change)
    )


def fit_forecaster(
    panel: DataFrame,
    entity: str,
    last_month: date,
    horizon: int,
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Fit the forecaster on data up to `last_month` and return the model table."""
    examples = build_training_examples(
        panel, entity, last_month, horizon, config
    ).filter("is_believed")
    features = _build_features(config.largest_change)
    predictors = fit_predictors(
        examples.withColumns(features), "target", list(features), ridge=0.01
    )
    return model_table(panel.sparkSession, predictors)


def forecast(
    panel: DataFrame,
    model: DataFrame,
    entity: str,
    last_month: date,
    horizon: int,
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Forecast the next `horizon` months for each entity with a `baseline` value in `last_month`."""
    features = _build_features(config.largest_change)
    features_df = (
        _build_log_histories(panel, entity, last_month, origins=0)
        .dropna(subset="baseline")
        .withColumn("origin", lit(0))
        .withColumn("variant", explode(sequence(lit(1), lit(horizon))))
        .withColumns(features)
    )
    return with_prediction(features_df, model, list(features), "change").select(
        entity,
        add_months(lit(last_month), "variant").alias("month_start"),
        "baseline",
        (col("baseline") * exp(zeroifnull("change"))).alias("forecast"),
    )


def _build_log_histories(
    panel: DataFrame, entity: str, last_month: date, origins: int
) -> DataFrame:
    """Build a `logs` array of lagged log values for each entity.

    `logs[k]` is the log of the mean k months before `last_month`, or null if that mean is missing
    or not positive.
    """
    max_lag = origins + max(SEASONS)
    lag = -months_since("month_start", last_month)
    packed_df = (
        panel.filter(lag.between(0, max_lag))
        .groupBy(entity)
        .agg(
            F.max(when(lag == 0, col("mean_value"))).alias("baseline"),
            map_from_entries(collect_list(struct(lag, log("mean_value")))).alias(
                "logs"
            ),
        )
    )
    return packed_df.withColumn(
        "logs", expr(f"transform(sequence(0, {max_lag}), age -> logs[age])")
    )


def _build_features(max_change: float) -> dict[str, Column]:
    """Build clipped log-change features as of `origin` months ago, for the horizon in `variant`."""
    lag_pairs = [
        *[(f"{season} - variant", season) for season in SEASONS],
        *[(season - 12, season) for season in SEASONS],
        *[(0, months) for months in RECENT_MONTHS],
    ]
    limit = lit(max_change)
    changes = (
        expr(f"zeroifnull(logs[origin + {end}] - logs[origin + {start}])")
        for end, start in lag_pairs
    )
    return {
        f"_feature{i}": greatest(-limit, least(c, limit)) for i, c in enumerate(changes)
    }
