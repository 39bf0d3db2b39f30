"""Information-theoretic sanitisation of personal data (based on Sanchez and Batet, 2016).

Direct identifiers are the protected entities. Masking them is not enough when another word, such
as a rare surname or street, occurs almost only with one of them. An entity e carries IC(e) = -log2
p(e) bits, and a term t reveals PMI(e; t) = log2(p(e, t) / (p(e) p(t))) of them, with all
probabilities estimated from corpus-wide document frequencies. A term discloses an entity when it
leaves too few bits hidden. It is then generalised to its prefix if that discloses nothing, and
removed otherwise.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    expr,
    isnull,
    left,
    length,
    lit,
    log2,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shiftgauge.llm.containment import (
    find_best_containing_entities,
    group_equivalent_entities,
)
from shiftgauge.llm.counting import sum_counts_by_key
from shiftgauge.llm.identifiers import Span, find_identifiers, may_contain_identifiers
from shiftgauge.llm.near_dedup import find_near_duplicates
from shiftgauge.llm.rows import (
    document_key,
    join_documents,
    pack_rows,
    text_or_empty,
    unpack_rows,
)
from shiftgauge.llm.sketches import MinHash
from shiftgauge.llm.words import (
    CHUNK_ROWS,
    chunk_batches,
    distinct,
    hash_strings,
    tokenise_unicode,
)
from shiftgauge.session import checkpoint, checkpoint_and_count

REMOVED = "[REMOVED]"

_STEM_LENGTH = 3

# Size in bits (2 MB) of the bitmap that filters out most words before the join with disclosing terms.
_FILTER_BITS = 1 << 24

_SANITISED_SCHEMA = "text string, spans array<struct<kind:string,start:long,end:long>>"


@dataclass(frozen=True)
class DisclosureConfig:
    """Thresholds for deciding whether a term discloses an entity.

    Attributes:
        min_hidden_bits: A term is disclosing if IC - PMI is below this value. At 0.25 bits, the
            entity appears, at any distance, in more than 84% of the term's documents.
        min_texts: Minimum support: the number of distinct texts in which the term and entity must
            co-occur. A single text, however often it is duplicated, is not enough to distinguish
            a disclosing term from a rare one.
        near_copies: Near-duplicate settings for texts that contain a recurring identifier. Each
            cluster of near duplicates counts once towards `min_texts`.
    """

    min_hidden_bits: float = 0.25
    min_texts: int = 2
    near_copies: MinHash = MinHash()


def find_disclosing_terms(
    docs: DataFrame, config: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Return each disclosing `term`, its `replacement`, and scores for its most exposed entity.

    Terms are lowercase alphanumeric tokens. The most exposed entity has the fewest bits left
    hidden, with ties going to the rarest. The columns `entity_bits` and `revealed_bits` are IC and
    PMI; the entities themselves are not returned. Every row counts as a document, including null
    and duplicate rows, and empty input yields no terms. Cost is linear in the length of a long
    identifier list and any copies of it; see `containment`.
    """

    def is_disclosing(cooccurrences: Column) -> Column:
        return log2(col("count") / cooccurrences) < config.min_hidden_bits

    texts = docs.select(xxhash64("text").alias("key"), text_or_empty().alias("text"))
    mentions = texts.mapInArrow(_extract_mentions, "key long, entity string")
    mentions = checkpoint(
        mentions.groupBy("key", "entity").agg(count("*").alias("copies"))
    )
    entities, entity_texts = _find_supported_mentions(
        texts, checkpoint(group_equivalent_entities(mentions, config.min_texts)), config
    )
    candidates = _find_candidate_terms(
        texts, entity_texts, is_disclosing, config.min_texts
    )
    occurrences = checkpoint(_find_term_occurrences(entity_texts, candidates))
    disclosing = checkpoint(
        find_best_containing_entities(
            occurrences, entities, is_disclosing, config.min_texts
        )
    )

    entity_bits = log2(docs.count() / col("entity_docs"))
    stem = concat(left("term", lit(_STEM_LENGTH)), lit("*"))
    unsafe_stems = disclosing.select(
        col("term").alias("stem"), lit(True).alias("unsafe")
    )
    can_generalise = isnull("unsafe") & (length("term") > _STEM_LENGTH)
    return (
        disclosing.where(~col("term").endswith("*"))
        .withColumn("stem", stem)
        .join(unsafe_stems, "stem", "left")
        .select(
            "term",
            when(can_generalise, col("stem")).otherwise(REMOVED).alias("replacement"),
            entity_bits.alias("entity_bits"),
            (entity_bits - expr("log2(count / together)")).alias("revealed_bits"),
        )
    )


def sanitise(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Redact each row's `text`, and add the `spans` of the original text that were changed.

    An identifier is replaced by its kind, such as `[EMAIL]`. Each of `terms` is replaced wherever
    it occurs, since it discloses its entity even in texts that do not mention it. A span has a
    `kind`, `start` and exclusive `end` in code points. Identifier spans come first, ordered by kind
    and start, followed by spans of kind `term`. Overlapping identifiers of different kinds are
    masked together. Null, empty and clean texts are unchanged and have no spans. Duplicate rows get
    the same result, and empty input yields empty output.
    """
    rows = pack_rows(docs, key=document_key(), text=text_or_empty())
    terms = checkpoint(terms.select("term", "replacement"))
    matches, num_matches = checkpoint_and_count(
        _find_term_matches(rows.select("key", "text"), terms)
    )
    edits = matches.groupBy("key").agg(
        collect_list(struct("term", "replacement")).alias("edits")
    )
    result_type = to_arrow_type(StructType.fromDDL(_SANITISED_SCHEMA))

    @arrow_udf(_SANITISED_SCHEMA)
    def redact_batch(texts: pa.Array, edits: pa.Array) -> pa.Array:
        results = [(None, [])] * len(texts)
        has_edits = edits.is_valid().to_numpy(zero_copy_only=False)
        for row in np.flatnonzero(may_contain_identifiers(texts) | has_edits):
            replacements = {
                edit["term"]: edit["replacement"] for edit in edits[row].as_py() or ()
            }
            results[row] = _redact_text(texts[row].as_py(), replacements)
        return pa.array(results, result_type)

    rows = join_documents(rows, edits, num_matches, "left")
    rows = rows.select("row", redact_batch("text", "edits").alias("new"))
    return unpack_rows(
        rows, text=coalesce("new.text", "row.text"), spans=col("new.spans")
    )


def _terms_outside_identifiers(
    text: str, identifiers: list[Span]
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the terms that overlap no identifier, with start and end offsets in code points."""
    tokens = tokenise_unicode(pa.array([text]))
    is_lead_byte = np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
    char_offsets = np.append(0, np.cumsum(is_lead_byte))
    starts = char_offsets[tokens.starts]
    ends = char_offsets[tokens.starts + tokens.lengths]
    masked = np.zeros(len(text) + 1, bool)
    for span in identifiers:
        masked[span.start + 1 : span.end + 1] = True
    masked_before = np.cumsum(masked)
    is_unmasked = masked_before[starts] == masked_before[ends]
    return (
        tokens.vocabulary.take(tokens.ids[is_unmasked]).to_pylist(),
        starts[is_unmasked],
        ends[is_unmasked],
    )


def _extract_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per document and distinct `entity`, with the text's `key`."""
    schema = pa.schema({"key": pa.int64(), "entity": pa.string()})
    for chunk in chunk_batches(batches):
        records = []
        for row in chunk.filter(may_contain_identifiers(chunk["text"])).to_pylist():
            identifiers = find_identifiers(row["text"])
            entities = {f"{span.kind}:{value}" for span, value in identifiers.items()}
            records += [{"key": row["key"], "entity": entity} for entity in entities]
        yield pa.RecordBatch.from_pylist(records, schema)


def _find_supported_mentions(
    texts: DataFrame, entities: DataFrame, config: DisclosureConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the mentions of entities that meet minimum support, and the texts containing them.

    Each text appears once, with its duplicate count (`copies`), near-duplicate cluster id
    (`witness`) and number of entity classes (`crowd`).
    """
    entity_texts = join_documents(
        texts, *checkpoint_and_count(entities.select("key").distinct()), "inner"
    )
    entity_texts = checkpoint(entity_texts.dropDuplicates(["key"]))
    clusters = find_near_duplicates(
        entity_texts.withColumnRenamed("key", "doc_id"), config.near_copies
    )
    cluster_ids = clusters.selectExpr("doc_id AS key", "component_id AS witness")
    entities = checkpoint(entities.join(cluster_ids, "key"))
    supported = entities.groupBy("entity").agg(
        count_distinct("witness").alias("witnesses")
    )
    supported = supported.where(col("witnesses") >= config.min_texts).select("entity")
    entities = checkpoint(entities.join(supported, "entity"))
    entity_counts = entities.groupBy("key", "copies", "witness").agg(
        count("*").alias("crowd")
    )
    return entities, checkpoint(
        join_documents(entity_texts, *checkpoint_and_count(entity_counts), "inner")
    )


def _find_candidate_terms(
    texts: DataFrame,
    entity_texts: DataFrame,
    is_disclosing: Callable[[Column], Column],
    min_texts: int,
) -> DataFrame:
    """Return terms and stems that rarely occur outside `entity_texts`, with their corpus `count`."""
    entity_text_counts = sum_counts_by_key(
        entity_texts.select("text", "copies"), _document_frequencies, "term string"
    )
    entity_text_counts = entity_text_counts.toDF("term", "held").where(
        col("held") >= min_texts
    )
    corpus_counts = sum_counts_by_key(
        texts.select("text", lit(1).alias("copies")),
        _document_frequencies,
        "term string",
    )
    return checkpoint(
        corpus_counts.join(entity_text_counts, "term")
        .where(is_disclosing(col("held")))
        .drop("held")
    )


def _find_term_occurrences(entity_texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return one row per text and candidate term that occurs outside the text's identifiers."""
    bitmap = _build_bitmap_filter(candidates)
    passthrough_schema = entity_texts.drop("text").schema

    def prefilter_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            term_lists = []
            for text in chunk["text"].to_pylist():
                words = set(
                    _terms_outside_identifiers(text, list(find_identifiers(text)))[0]
                )
                term_lists.append(
                    [*words, *{f"{word[:_STEM_LENGTH]}*" for word in words}]
                )
            term_lists = pa.array(term_lists, pa.list_(pa.string()))
            might_match = _might_contain(bitmap, term_lists.flatten())
            rows = chunk.drop_columns("text").take(
                term_lists.value_parent_indices().filter(might_match)
            )
            yield rows.append_column("term", term_lists.flatten().filter(might_match))

    schema = StructType([*passthrough_schema, *StructType.fromDDL("term string")])
    return entity_texts.mapInArrow(prefilter_terms, schema).join(candidates, "term")


def _document_frequencies(chunk: pa.RecordBatch) -> dict:
    """Compute the document frequency of each term and stem, weighting each text by `copies`."""
    tokens = tokenise_unicode(chunk["text"])
    copies = chunk["copies"].to_numpy()
    prefixes = pc.utf8_slice_codeunits(tokens.vocabulary, 0, _STEM_LENGTH)
    stems = pc.binary_join_element_wise(prefixes, "*", "").dictionary_encode()
    ids = np.append(
        tokens.ids, stems.indices.to_numpy()[tokens.ids] + len(tokens.vocabulary)
    )
    term_ids, rows = np.divmod(
        distinct(ids * CHUNK_ROWS + np.tile(tokens.owners(), 2)), CHUNK_ROWS
    )
    return {
        "term": pa.concat_arrays([tokens.vocabulary, stems.dictionary]),
        "count": np.bincount(term_ids, copies[rows]).astype(np.int64),
    }


def _build_bitmap_filter(terms: DataFrame) -> np.ndarray:
    """Build a fixed-size bitmap filter of every `term`. False positives only affect performance."""

    @arrow_udf("long")
    def hash_to_bit(terms: pa.Array) -> pa.Array:
        return pa.array(_bits(terms))

    bitmap_words = terms.select(hash_to_bit("term").alias("bit")).groupBy(
        shiftright("bit", 6)
    )
    bitmap_words = bitmap_words.agg(
        bit_or(expr("shiftleft(1L, int(bit & 63))"))
    ).toArrow()
    bitmap = np.zeros(_FILTER_BITS // 64, np.int64)
    bitmap[bitmap_words[0].to_numpy()] = bitmap_words[1].to_numpy()
    return bitmap


def _bits(terms: pa.Array) -> np.ndarray:
    return (hash_strings(terms) % np.uint64(_FILTER_BITS)).view(np.int64)


def _might_contain(bitmap: np.ndarray, terms: pa.Array) -> np.ndarray:
    bit_positions = _bits(terms)
    return (bitmap[bit_positions >> 6] >> (bit_positions & 63) & 1).astype(bool)


def _find_term_matches(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the document `key`, `term` and `replacement` for each of `terms` in each document."""
    bitmap = _build_bitmap_filter(terms)

    def prefilter_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            tokens = tokenise_unicode(chunk["text"])
            might_match = _might_contain(bitmap, tokens.vocabulary)[tokens.ids]
            pairs = distinct(
                tokens.ids[might_match] * CHUNK_ROWS + tokens.owners()[might_match]
            )
            term_ids, rows = np.divmod(pairs, CHUNK_ROWS)
            yield pa.record_batch(
                {
                    "key": chunk["key"].take(rows),
                    "term": tokens.vocabulary.take(term_ids),
                }
            )

    schema = StructType([texts.schema["key"], *StructType.fromDDL("term string")])
    return texts.mapInArrow(prefilter_terms, schema).join(terms, "term").distinct()


def _redact_text(
    text: str, replacements: dict[str, str]
) -> tuple[str | None, list[Span]]:
    """Return the redacted text (None if unchanged) and the changed spans."""
    changes = {span: f"[{span.kind.upper()}]" for span in find_identifiers(text)}
    if replacements:
        for term, start, end in zip(*_terms_outside_identifiers(text, list(changes))):
            if term in replacements:
                changes[Span("term", int(start), int(end))] = replacements[term]
    parts, cursor = [], 0
    for span in sorted(changes, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], changes[span]]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]]) if changes else None, list(changes)
