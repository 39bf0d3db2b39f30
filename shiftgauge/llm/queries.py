"""Jobs that run each corpus operator with production settings on a directory of Parquet tables.

The directory contains `documents` (doc_id, text, lang, source), `labels` (doc_id, toxic) and
`benchmark` (item_id, text). All jobs except the collocations job return one row per document. Jobs
that train a model exclude one fold and flag it as `held_out`, so the output can be used for
evaluation.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    xxhash64,
    zeroifnull,
)

from shiftgauge.llm.class_model import fit_and_score
from shiftgauge.llm.collocations import score_collocations, top_collocations
from shiftgauge.llm.decontamination import find_leaks
from shiftgauge.llm.exact_dedup import find_exact_duplicates
from shiftgauge.llm.identifiers import IDENTIFIER_KINDS
from shiftgauge.llm.language import fit_language_model, with_language
from shiftgauge.llm.line_dedup import drop_repeated_lines
from shiftgauge.llm.mixing import (
    round_robin_weights,
    resample_off_target_sources,
    compute_sampling_rates,
    with_copies,
)
from shiftgauge.llm.near_dedup import find_near_duplicates
from shiftgauge.llm.phrases import count_phrases
from shiftgauge.llm.sanitising import find_disclosing_terms, sanitise
from shiftgauge.llm.sharding import assign_shards
from shiftgauge.llm.toxicity import ToxicityModel, fit_toxicity_model, with_toxicity

TOXICITY_THRESHOLD = 0.3
NUM_SHARDS = 8
COLLOCATIONS_PER_LANGUAGE = 2000

EXACT_DUPLICATE_GROUPS_SQL = (
    files(__package__) / "sql/exact_duplicate_groups.sql"
).read_text()
STRONGEST_COLLOCATIONS_SQL = (
    files(__package__) / "sql/strongest_collocations.sql"
).read_text()


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def held_out(num_folds: int) -> Column:
    """Flag rows in the held-out fold. Rows with a null id are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(2)
        .alias("held_out")
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labels from three of four folds."""
    labels = read(spark, data_dir, "labels").filter(~held_out(4))
    return fit_toxicity_model(read(spark, data_dir, "documents"), labels)


def mixture_rates(docs: DataFrame) -> DataFrame:
    """Compute per-source sampling rates targeting 150% of the corpus word count.

    Sources are assigned weights 5, 2, 1 in round-robin order and are used at most twice.
    """
    rates = compute_sampling_rates(
        docs, round_robin_weights([5, 2, 1]), volume=1.5, max_repeats=2
    )
    return resample_off_target_sources(docs, rates)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label at `TOXICITY_THRESHOLD`."""
    scored = with_toxicity(
        read(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(4), "score", predicted)


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with the size and checksum of its text.

    The sharding policy (`law`) balances row counts. Adding a shard moves rows across all shards, so
    `grown_shard` is left null. A null text is treated as zero bytes and has checksum 0.
    """
    doc_stats = read(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (zeroifnull(octet_length("text")).cast("long") + 1).alias("size"),
        zeroifnull(crc32("text")).alias("text_crc32"),
        xxhash64("text").alias("text_hash"),
    )
    return assign_shards(doc_stats, NUM_SHARDS, text_hash=col("text_hash")).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, its probability and an ambiguity flag."""
    docs = read(spark, data_dir, "documents")
    predictions = with_language(docs, fit_language_model(docs.filter(~held_out(4))))
    return predictions.select("doc_id", held_out(4), "lang_pred", "score", "ambiguous")


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines, keeping first occurrences, and report the lines removed per document."""
    deduplicated = drop_repeated_lines(read(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "text", "n_lines", "n_removed", "removed_runs")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 75% similarity of five-word shingles."""
    return find_near_duplicates(read(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's target."""
    docs = read(spark, data_dir, "documents")
    sampled_words = (col("size") * col("copies")).alias("taken")
    sampling_plan = with_copies(docs, mixture_rates(docs))
    return sampling_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a class-based model fit on 6 of 7 folds."""
    model, scores = fit_and_score(
        read(spark, data_dir, "documents"), learn=~held_out(7)
    )
    return scores.select(
        "doc_id",
        held_out(7),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document identifier counts by kind, their span digest and all sanitised spans."""
    docs = read(spark, data_dir, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialise_spans(spans: Column | str) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return sanitise(docs, find_disclosing_terms(docs)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        sha2(serialise_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialise_spans("spans").alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items, if any, each document contains and the amount of overlap."""
    return find_leaks(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace differences."""
    return find_exact_duplicates(read(spark, data_dir, "documents"))


def strongest_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top-scoring phrases of two to four words with at least 30 occurrences.

    `a` is the phrase count, `l` and `r` are the counts of the left and right parts of its weakest
    split, and `n` is the language's total word count.
    """
    scored = score_collocations(count_phrases(read(spark, data_dir, "documents")))
    return top_collocations(scored, COLLOCATIONS_PER_LANGUAGE).selectExpr(
        "lang", "rank", "phrase", "count AS a", "left AS l", "right AS r", "n", "score"
    )
