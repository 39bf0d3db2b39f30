"""Regression imputation of one measure from a few others, any of which may be missing.

One linear predictor is fitted per missingness pattern, encoded as a bitmask of the available
measures. Each training row contributes to every pattern that is a subset of its non-null measures.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, isnotnull, lit, sequence

from shiftgauge.functions.arithmetic import sum_columns
from shiftgauge.operators.linear import fit_predictors, model_table, with_prediction


def fit_imputer(
    training_df: DataFrame, target: str, measures: Sequence[str]
) -> DataFrame:
    """Fit the imputer and return the model table.

    A pattern with too few examples falls back to the predictor of its best sub-pattern.
    """
    patterns = range(2 ** len(measures))
    variant = explode(sequence(lit(0), lit(patterns[-1])))
    has_measures = _availability_bitmask(measures).bitwiseAND(col("variant")) == col(
        "variant"
    )
    examples = training_df.withColumn("variant", variant).filter(has_measures)
    features = _build_features(measures)
    fitted = fit_predictors(examples.withColumns(features), target, list(features))
    best_predictors = {
        pattern: min(
            (fitted[subset] for subset in sorted(fitted) if subset & pattern == subset),
            key=lambda predictor: predictor.expected_error,
        )
        for pattern in (patterns if fitted else ())
    }
    return model_table(training_df.sparkSession, best_predictors)


def impute(
    df: DataFrame, model: DataFrame, measures: Sequence[str], output_col: str
) -> DataFrame:
    """Add `output_col` with the model's prediction from each row's non-null measures."""
    features = _build_features(measures)
    features_df = df.withColumn("variant", _availability_bitmask(measures)).withColumns(
        features
    )
    return with_prediction(features_df, model, list(features), output_col).select(
        *df.columns, output_col
    )


def _availability_bitmask(measures: Sequence[str]) -> Column:
    return sum_columns(
        isnotnull(name).cast("int") * 2**bit for bit, name in enumerate(measures)
    )


def _build_features(measures: Sequence[str]) -> dict[str, Column]:
    return {
        f"_feature{bit}": expr(f"if(getbit(variant, {bit}) = 1, `{name}`, 0)")
        for bit, name in enumerate(measures)
    }
