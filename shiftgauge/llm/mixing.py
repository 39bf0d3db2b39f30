"""Mix sources to target weights by upsampling or downsampling their documents.

Word counts are summed per source, each source gets a sampling rate, and every document is emitted
floor(rate) times plus one hash-seeded Bernoulli copy. Only the aggregates are shuffled; the rates
of the largest sources are joined by broadcast. Only built-in expressions are used.

Sampling variance can leave a source with few documents far from its target. Use
`resample_off_target_sources` to resample those sources.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from shiftgauge.llm.rows import pack_rows, text_or_empty, unpack_rows
from shiftgauge.operators.joins import skew_join
from shiftgauge.operators.ordering import with_position
from shiftgauge.session import checkpoint

# Adds a `weight` column to a DataFrame with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]

_DRAW_BITS = 53

# Hoeffding's bound limits the probability of missing a target by this many times `spread` to ~3e-8.
_MAX_DEVIATION = 3


def word_count() -> Column:
    """Count the words in `text`, split on ASCII whitespace. Returns 0 for null."""
    return regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name, using `default` for unlisted sources."""
    _validate_weights([default, *weights.values()])
    cases = [
        when(col("source").eqNullSafe(name), value) for name, value in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*cases, lit(float(default)))
    )


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""
    _validate_weights(weights)

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", isnull("source"))
        weight_index = ((col("position") - 1) % len(weights)).cast("int")
        weight = lit([float(value) for value in weights])[weight_index]
        ordered = with_position(flagged, ["unnamed", "source"], "position")
        return ordered.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def compute_sampling_rates(
    docs: DataFrame, weighting: Weighting, volume: float = 1.0, max_repeats: float = 4.0
) -> DataFrame:
    """Return one row per `source`: `n_docs`, `source_size`, `weight`, `target` words and `rate`.

    A budget of `volume` times the corpus word count is allocated by weight. Each target is capped
    at `max_repeats` times its source's size; the excess is redistributed by weight, or left
    unallocated if all sources are capped. Null is treated as its own source. A source with no words
    or zero weight has rate 0. `spread` is the L2 norm of the source's document sizes, and `attempt`
    is the index of its sampling attempt.
    """
    if volume < 0 or max_repeats <= 0:
        raise ValueError(
            "volume must not be negative, and max_repeats must be positive"
        )
    sizes = docs.select("source", word_count().alias("size")).groupBy("source")
    sizes = sizes.agg(
        count("*").alias("n_docs"),
        F.sum("size").alias("source_size"),
        sqrt(F.sum(F.pow("size", 2))).alias("spread"),
    )
    sources = checkpoint(weighting(sizes))
    cap = col("source_size") * float(max_repeats)
    target = least(cap, col("weight") * _solve_words_per_weight(sources, cap, volume))
    rate = zeroifnull(try_divide(target, "source_size"))
    return sources.withColumns({"target": target, "rate": rate, "attempt": lit(0)})


def resample_off_target_sources(
    docs: DataFrame,
    rates: DataFrame,
    tolerance: float = 0.02,
    max_attempts: int = 32,
    seed: int = 0,
) -> DataFrame:
    """Return `rates` with each source's `attempt` set to the first within `tolerance` of target.

    Each attempt is a new set of Bernoulli draws at the same rate (rejective sampling, Hajek, 1964).
    If none of the `max_attempts` is within tolerance, the closest is used, with ties going to the
    earliest. Sources large enough to stay within tolerance keep their first attempt without being
    checked. Use the same `seed` when mixing.
    """
    if tolerance < 0 or max_attempts < 1:
        raise ValueError(
            "tolerance must not be negative, and there must be at least one attempt"
        )
    allowed_error = col("target") * tolerance
    may_miss_target = (col("rate") % 1 > 0) & (
        col("spread") * _MAX_DEVIATION > allowed_error
    )
    attempt_ids = explode(sequence(lit(0), lit(max_attempts - 1)))
    clamped_error = greatest(F.abs(col("taken") - col("target")), allowed_error)
    best_attempts = (
        _join_rates(docs, rates.filter(may_miss_target), seed)
        .withColumn("attempt", attempt_ids)
        .groupBy("stratum", "target", "attempt")
        .agg(F.sum(col("size") * _sample_copy_count()).alias("taken"))
        .groupBy("stratum")
        .agg(F.min(struct(clamped_error, "attempt"))["attempt"].alias("chosen"))
    )
    resampled = rates.withColumn("stratum", struct("source")).join(
        best_attempts, "stratum", "left"
    )
    return checkpoint(
        resampled.withColumn("attempt", zeroifnull("chosen")).select(rates.columns)
    )


def with_copies(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Add each row's `size` in words, its source's `source_size` and `target`, and its `copies`.

    `rates` comes from `compute_sampling_rates`; rows whose source is missing from it are dropped.
    Sampling uses a hash of the seed, id, text and attempt, so it is deterministic across reruns,
    task retries and duplicate rows. A null or empty text has size 0 and is sampled at its source's
    rate like any other. Empty input gives empty output.
    """
    return unpack_rows(
        _join_rates(docs, rates, seed),
        "size",
        "source_size",
        "target",
        copies=_sample_copy_count(),
    )


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Emit each row of `docs`, unchanged, the number of times computed by `with_copies`."""
    rows = pack_rows(docs, **{name: col(name) for name in ("doc_id", "text", "source")})
    repeats = explode(array_repeat(lit(True), col("copies").cast("int")))
    return unpack_rows(with_copies(rows, rates, seed).select("row", repeats))


def _join_rates(docs: DataFrame, rates: DataFrame, seed: int) -> DataFrame:
    """Pack each row with its `size` and seeded `hash`, then join it to `rates` by source."""
    row_hash = xxhash64(lit(seed), "doc_id", "text")
    rows = pack_rows(docs, stratum=struct("source"), size=word_count(), hash=row_hash)
    lookup = rates.withColumn("stratum", struct("source"))
    return skew_join(rows, lookup, "stratum", frequency="n_docs")


def _sample_copy_count() -> Column:
    """Return floor(`rate`), plus one with probability equal to the rate's fractional part."""
    random_bits = shiftrightunsigned(xxhash64("hash", "attempt"), 64 - _DRAW_BITS)
    base_copies = floor("rate")
    return base_copies + (
        random_bits / 2.0**_DRAW_BITS < col("rate") - base_copies
    ).cast("long")


def _solve_words_per_weight(sources: DataFrame, cap: Column, volume: float) -> float:
    """Find the words per unit of weight by water-filling until no more sources reach their cap."""
    level = 0.0
    while True:
        is_capped = cap <= col("weight") * level
        remaining_words = F.sum("source_size") * float(volume) - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        (next_level,) = sources.agg(
            try_divide(remaining_words, uncapped_weight)
        ).first()
        if next_level is None or next_level <= level:
            return level
        level = next_level


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or not all(weight >= 0 for weight in weights):
        raise ValueError("there must be weights, and none may be negative")
