"""Containment join: for each term, find the entity that appears in the most of its documents.

Joining every term in a text to every entity in it would be quadratic in text length, which is
expensive for logs. Three optimizations avoid this without losing any results:

1. Entities that appear in exactly the same texts form one equivalence class, as do such terms.
2. A term with exactly the same texts as some entity skips the search, since that match is optimal.
3. Prefix filtering: other terms draw candidates only from their texts with the fewest entities. An
   entity absent from all of those cannot reach the overlap threshold. Each candidate's overlap is
   then counted over all of the term's texts.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_distinct,
    desc,
    isnull,
    length,
    lit,
    struct,
    xxhash64,
)

from shiftgauge.session import checkpoint


def roster() -> Column:
    """Return an aggregate that fingerprints a set of text `key`s by `size` and a 128-bit digest."""
    hashes = (
        bit_xor(xxhash64(lit(salt), "key")).alias(salt) for salt in ("high", "low")
    )
    return struct(count("*").alias("size"), *hashes).alias("roster")


def group_equivalent_entities(mentions: DataFrame, min_texts: int) -> DataFrame:
    """Keep the `mentions` of one representative `entity` per set of texts, adding `entity_docs`.

    Entities in fewer than `min_texts` texts are dropped. `mentions` must be materialized and have
    one row per entity and text `key`, with the text's `copies`.
    """
    entities = mentions.groupBy("entity").agg(
        roster(), F.sum("copies").alias("entity_docs")
    )
    classes = entities.filter(col("roster.size") >= min_texts).groupBy(
        "roster", "entity_docs"
    )
    return mentions.join(classes.agg(F.min("entity").alias("entity")), "entity")


def find_best_containing_entities(
    occurrences: DataFrame,
    entities: DataFrame,
    is_enough: Callable[[Column], Column],
    min_witnesses: int,
) -> DataFrame:
    """Return each `term`, its `count` and its document overlap (`together`) with its best entity.

    `occurrences` has one row per term and text `key`, with the term's corpus-wide document `count`
    and the text's `copies`, `witness` and number of entity classes (`crowd`). An entity qualifies
    if the overlap satisfies `is_enough`, which may reference `count`, and covers at least
    `min_witnesses` distinct `witness` values. The best entity has the largest overlap, with ties
    broken by the lowest `entity_docs`. Both inputs are read multiple times.
    """
    overlap = F.sum("copies").alias("together")
    has_support = (count_distinct("witness") >= min_witnesses).alias("attested")
    terms = occurrences.groupBy("term", "count").agg(roster(), overlap, has_support)
    terms = checkpoint(terms.filter(col("attested") & is_enough(col("together"))))
    classes = terms.groupBy("roster", "count", "together").agg(
        F.min("term").alias("term")
    )
    fingerprints = entities.select("roster", "entity_docs").distinct()
    classes = checkpoint(classes.join(fingerprints, "roster", "left"))

    unmatched = classes.filter(isnull("entity_docs")).select("term", "roster")
    unmatched = checkpoint(occurrences.join(unmatched, "term"))
    entities = entities.select("entity", "entity_docs", "key")
    matches = (
        _candidates(unmatched, entities, is_enough)
        .join(unmatched, "term")
        .join(entities, ["entity", "key"])
        .groupBy("roster", "count", "entity", "entity_docs")
        .agg(overlap, has_support)
        .filter(col("attested") & is_enough(col("together")))
    )
    columns = ["roster", "count", "together", "entity_docs"]
    qualified = matches.select(columns).union(
        classes.dropna(subset="entity_docs").select(columns)
    )
    best = F.min(struct(-col("together"), "entity_docs", "together")).alias("best")
    best_matches = qualified.groupBy("roster", "count").agg(best)
    return terms.join(best_matches, ["roster", "count"]).select(
        "term", "count", "best.together", "best.entity_docs"
    )


def _candidates(
    occurrences: DataFrame, entities: DataFrame, is_enough: Callable[[Column], Column]
) -> DataFrame:
    """Generate candidate (`term`, `entity`) pairs by prefix filtering, with no false negatives."""
    bucketed = occurrences.withColumn("grade", length(F.bin("crowd")))
    buckets = bucketed.groupBy("term", "count", "grade").agg(
        F.sum("copies").alias("copies")
    )
    remaining_docs = F.sum("copies").over(
        Window.partitionBy("term").orderBy(desc("grade"))
    )
    prefix = buckets.withColumn("left", remaining_docs).filter(is_enough(col("left")))
    pairs = bucketed.join(prefix.select("term", "grade"), ["term", "grade"]).join(
        entities, "key"
    )
    return (
        pairs.filter(is_enough(col("entity_docs"))).select("term", "entity").distinct()
    )
