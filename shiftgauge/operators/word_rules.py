"""Decision list text classifier (Yarowsky, 1994): the highest-confidence word sets the label.

The model has one rule per word regardless of the number of labels, so scoring is one equi-join.
A model with a weight for every word and label would grow with their product.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    explode,
    lit,
    split,
    struct,
    translate,
    when,
)

from shiftgauge.operators.joins import skew_join

# Empty token added to every text. Its rule predicts the most frequent label and ranks last.
_FALLBACK_WORD = ""


def fit_word_rules(training_df: DataFrame, text_col: str, label_col: str) -> DataFrame:
    """Learn each word's most frequent `label` and the smoothed share of its texts with it."""
    words = training_df.select(explode(_words(text_col)).alias("word"), label_col)
    counts = words.groupBy("word", label_col).count()
    most_frequent = F.max(struct("count", label_col))
    confidence = most_frequent["count"] / (F.sum("count") + 1)
    return counts.groupBy("word").agg(
        most_frequent[label_col].alias("label"),
        when(col("word") != _FALLBACK_WORD, confidence)
        .otherwise(0.0)
        .alias("confidence"),
        F.sum("count").alias("n_texts"),
    )


def apply_word_rules(
    df: DataFrame, rules: DataFrame, key_col: str, text_col: str, output_col: str
) -> DataFrame:
    """Replace the text of each distinct key with the label of its highest-confidence word."""
    passthrough_cols = [
        column for column in df.columns if column not in (key_col, text_col)
    ]
    words = df.select(
        key_col, *passthrough_cols, explode(_words(text_col)).alias("word")
    )
    candidates = skew_join(words, rules, "word", "n_texts").unionByName(
        df.drop(text_col), allowMissingColumns=True
    )
    return candidates.groupBy(key_col, *passthrough_cols).agg(
        F.max(struct("confidence", "label"))["label"].alias(output_col)
    )


def _words(text_col: str) -> Column:
    lowered = translate(text_col, string.ascii_uppercase, string.ascii_lowercase)
    return array_union(
        split(lowered, r"[^\p{L}\p{M}\p{N}]+"), array(lit(_FALLBACK_WORD))
    )
