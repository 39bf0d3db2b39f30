"""Collocations: frequent phrases whose parts seldom occur without each other.

A phrase is only as strong as its weakest joint, so it is scored by the Dice coefficient of the cut
that scores lowest. The counts come from `phrases`; everything here is a built-in expression.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    col,
    collect_list,
    expr,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
)

from shiftgauge.llm.phrases import PhraseCounts
from shiftgauge.operators.joins import broadcast_if_small, skew_join
from shiftgauge.operators.ordering import with_running_sums
from shiftgauge.session import checkpoint

# Scores are in millionths.
_SCALE = 1_000_000


def score_collocations(counts: PhraseCounts, absorbed_percent: int = 80) -> DataFrame:
    """Score each counted phrase: `lang`, `phrase`, `count`, `cut`, `left`, `right`, `n`, `score`.

    Cutting after `cut` words gives two parts that occur `left` and `right` times, and the `score`
    floor(2,000,000 * count / (left + right)), in exact arithmetic. The lowest score counts, and of
    tied cuts the first. `n` is the number of words in the language. A phrase is left out if one
    longer phrase that contains it has `absorbed_percent` of its count. No phrases give no rows.
    """
    standing = _drop_subsumed_phrases(counts.phrases, absorbed_percent)
    scored = checkpoint(_find_weakest_splits(standing, counts))
    spelled = _with_phrase_text(scored, counts.words).join(
        broadcast_if_small(counts.totals), "lang"
    )
    return spelled.select(
        "lang", "phrase", "count", "cut", "left", "right", "n", "score"
    )


def top_collocations(scored: DataFrame, limit: int) -> DataFrame:
    """Each language's first `limit` collocations, with their `rank` from 1.

    They are ordered by score and count, both descending, and then by the bytes of the phrase.
    """
    keys = {
        "rank": lit(1).cast("long"),
        "by_score": -col("score"),
        "by_count": -col("count"),
    }
    order = ["by_score", "by_count", "phrase"]
    ranked = with_running_sums(scored.withColumns(keys), "lang", order, ["rank"])
    return ranked.filter(col("rank") <= limit).select(*scored.columns, "rank")


def _as_decimal(name: str) -> Column:
    return col(name).cast("decimal(20, 0)")


def _drop_subsumed_phrases(phrases: DataFrame, percent: int) -> DataFrame:
    inner = (
        phrases.filter("size(ids) > 2")
        .withColumn("length", expr("explode(sequence(2, size(ids) - 1))"))
        .withColumn("start", expr("explode(sequence(1, size(ids) - length + 1))"))
        .groupBy(F.slice("ids", "start", "length").alias("ids"))
        .agg(F.max("count").alias("longer"))
    )
    absorbed = _as_decimal("longer") * 100 >= _as_decimal("count") * percent
    return (
        phrases.join(inner, "ids", "left")
        .filter(isnull("longer") | ~absorbed)
        .drop("longer")
    )


def _find_weakest_splits(phrases: DataFrame, counts: PhraseCounts) -> DataFrame:
    parts = (
        counts.words.select(array("id"), "count")
        .union(counts.phrases)
        .toDF("part", "seen")
    )
    halves = array(expr("slice(ids, 1, cut)"), expr("slice(ids, cut + 1, size(ids))"))
    cuts = phrases.withColumn("cut", expr("explode(sequence(1, size(ids) - 1))"))
    sides = checkpoint(cuts).select("*", posexplode(halves).alias("side", "part"))
    counted = (
        skew_join(sides, parts, "part", "seen")
        .groupBy("ids", "count", "cut")
        .agg(
            expr("max(seen) FILTER (WHERE side = 0)").alias("left"),
            expr("max(seen) FILTER (WHERE side = 1)").alias("right"),
        )
    )
    score = call_function(
        "div",
        _as_decimal("count") * (2 * _SCALE),
        _as_decimal("left") + _as_decimal("right"),
    )
    weakest = F.min(struct(score.alias("score"), "cut", "left", "right")).alias(
        "weakest"
    )
    return (
        counted.groupBy("ids", "count").agg(weakest).select("ids", "count", "weakest.*")
    )


def _with_phrase_text(phrases: DataFrame, words: DataFrame) -> DataFrame:
    places = phrases.select("*", posexplode("ids").alias("place", "id"))
    named = skew_join(places, words.withColumnRenamed("count", "seen"), "id", "seen")
    in_order = sort_array(collect_list(struct("place", "word")))
    phrase = array_join(in_order["word"], " ").alias("phrase")
    return named.groupBy("lang", *phrases.columns).agg(phrase)
