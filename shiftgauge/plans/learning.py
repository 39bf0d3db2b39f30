"""Imputation and forecasting models, each saved, reloaded and evaluated on a hold-out set."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr, isnotnull, isnull, when

from shiftgauge.functions.dates import shift_months
from shiftgauge.operators.forecasting import (
    TrainingConfig,
    fit_forecaster,
    forecast,
    build_training_examples,
)
from shiftgauge.operators.imputation import fit_imputer, impute
from shiftgauge.operators.word_rules import apply_word_rules, fit_word_rules
from shiftgauge.plans.feeds import load_monthly_panel
from shiftgauge.plans.occupations import load_measures, map_sectors
from shiftgauge.run import Run
from shiftgauge.session import checkpoint
from shiftgauge.settings import MEASURES

FORECAST_MONTHS = 6


def impute_missing_ratings(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Impute missing occupation ratings from the other measures.

    Returns one row per code with at least one other measure. `subset` is `train`, `test` or
    `missing`. Reports the hold-out RMSE of the model and of a training-mean baseline.
    """
    run = Run(spark, data_dir, **options)
    features = [measure for measure in MEASURES if measure != "rating"]
    subset = when(isnull("rating"), "missing").otherwise(_train_test_split())
    codes = checkpoint(
        load_measures(run).dropna("all", subset=features).withColumn("subset", subset)
    )
    training = codes.filter("subset = 'train'")
    model = run.store("rating_model", fit_imputer(training, "rating", features))
    result = impute(codes, model, features, "predicted").select(
        "occ_code", "subset", "rating", "predicted"
    )

    test_rows = result.filter("subset = 'test'").withColumn(
        "usual", training.agg(avg("rating")).scalar()
    )
    metrics = test_rows.selectExpr(
        "count(*) AS n_test",
        "sqrt(avg(pow(rating - predicted, 2))) AS rmse",
        "sqrt(avg(pow(rating - usual, 2))) AS baseline_rmse",
    )
    run.report("impute_missing_ratings", **metrics.first().asDict())
    return result


def sector_from_title(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Predict a sector from title keywords for occupations with no matching sector rule.

    Returns one row per code with a title. `subset` is `train`, `test` or `unruled` (no matching
    rule). Reports the hold-out accuracy.
    """
    run = Run(spark, data_dir, **options)
    mapping = map_sectors(
        *run.read_all("occupation_employment", "sector_rules"), run.settings
    )
    has_rule = isnotnull("code_pattern")
    codes = checkpoint(
        mapping.dropna(subset="occ_title").select(
            "occ_code",
            "occ_title",
            when(has_rule, _train_test_split()).otherwise("unruled").alias("subset"),
            when(has_rule, col("sector_name")).alias("rule_sector"),
        )
    )
    rules = fit_word_rules(codes.filter("subset = 'train'"), "occ_title", "rule_sector")
    model = run.store("title_model", rules)
    result = checkpoint(
        apply_word_rules(codes, model, "occ_code", "occ_title", "predicted_sector")
    )
    metrics = result.filter("subset = 'test'").selectExpr(
        "count(*) AS n_test", "avg(int(predicted_sector = rule_sector)) AS accuracy"
    )
    run.report("sector_from_title", **metrics.first().asDict())
    return result


def postings_forecast(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Forecast six months per sector from the end of history, and evaluate against actuals.

    Returns one row per forecast month for each sector present in the last month of history.
    `baseline` is a naive no-change forecast. Reports the MAE of both by month, and the number of
    historical changes excluded from training as outliers.
    """
    run = Run(spark, data_dir, **options)
    origin = shift_months(run.settings.history_end.replace(day=1), -1)
    horizon_end = shift_months(origin, FORECAST_MONTHS)
    panel = load_monthly_panel(run, "sector_postings", last=horizon_end)
    training_config = TrainingConfig(
        run.settings.forecast_origins, run.settings.largest_change
    )
    args = "sector_name", origin, FORECAST_MONTHS, training_config
    model = run.store("forecast_model", fit_forecaster(panel, *args))
    join_keys = ["sector_name", "month_start"]
    actual = panel.filter(col("month_start") > origin).withColumnRenamed(
        "mean_value", "actual"
    )
    predicted = forecast(panel, model, *args)
    result = checkpoint(
        predicted.join(actual, join_keys, "left").select(
            *join_keys, "baseline", "actual", "forecast"
        )
    )

    metrics = result.groupBy("month_start").agg(
        expr("avg(abs(forecast - actual))").alias("mae"),
        expr("avg(abs(baseline - actual))").alias("baseline_mae"),
    )
    run.report(
        "postings_forecast",
        errors=[row.asDict() for row in sorted(metrics.collect())],
        n_ignored_changes=build_training_examples(panel, *args)
        .filter("NOT is_believed")
        .count(),
    )
    return result


def _train_test_split() -> Column:
    """Split deterministically: codes ending in a digit go to `test` and the rest to `train`."""
    return when(col("occ_code").rlike(r"[0-9]\z"), "test").otherwise("train")
