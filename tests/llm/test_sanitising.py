"""Test PII detection against reference regexes, and term disclosure against known counts.

All addresses and numbers here are synthetic test data.
"""

import hashlib
import math
import random
import re
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shiftgauge.llm import containment, queries, sanitising
from shiftgauge.llm.identifiers import find_identifiers
from shiftgauge.llm.sanitising import find_disclosing_terms, sanitise
from tests.llm.corpora import (
    brute_force_near_duplicates,
    collect_by_doc_id,
    create_documents_df,
    prose,
    table,
)
from tests.support import create_df


def extract_digits(match):
    return [int(char) for char in match if char.isdigit()]


def passes_luhn_check(match):
    weighted = [
        digit * (1 + index % 2)
        for index, digit in enumerate(reversed(extract_digits(match)))
    ]
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 13 <= len(extract_digits(match)) <= 19
        and passes_luhn_check(match),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}

TEXT_FRAGMENTS = [
    *"a@.+-_ (é😀٣019",
    "256",
    "b@c.d",
    "1.2.3.4",
    "4111 1111 1111 1111",
    "+1 (555) 010",
    "55501",
]


def reference_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_identifiers_match_reference_regexes(text):
    assert list(find_identifiers(text)) == reference_pii_spans(text)


def test_phone_number_requires_digit_after_plus():
    assert list(
        find_identifiers("+ 555 0100 0199, +(555) 0100 0199, +555 0100 0199")
    ) == [("phone", 35, 49)]


def test_long_runs_take_linear_time():
    assert not find_identifiers(f"{'a' * 500_000}@ {'9' * 500_000}.1.1.1")


CORPUS = [
    "😀 write to Quillfeather at qf@example.org, the harbourmaster",
    "the Harbourmaster QUILLFEATHER: QF@example.org",
    "write to the harvest office at noon",
    *["lonely call +1 555 010 0199"] * 3,
    None,
    "",
]


@pytest.mark.parametrize("filter_bits", [64, 1 << 24])
def test_disclosing_terms_are_generalised_or_removed(spark, monkeypatch, filter_bits):
    monkeypatch.setattr(sanitising, "_FILTER_BITS", filter_bits)
    docs_df = create_documents_df(spark, CORPUS)
    terms_df = find_disclosing_terms(docs_df)
    expected_bits = pytest.approx(math.log2(len(CORPUS) / 2))
    assert sorted(terms_df.collect()) == [
        ("harbourmaster", "har*", expected_bits, expected_bits),
        ("quillfeather", "[REMOVED]", expected_bits, expected_bits),
    ]
    rows_by_id = collect_by_doc_id(sanitise(docs_df, terms_df))
    assert rows_by_id[0].spans == [
        ("email", 27, 41),
        ("term", 11, 23),
        ("term", 47, 60),
    ]
    assert [rows_by_id[index].text for index in range(len(CORPUS))] == [
        "😀 write to [REMOVED] at [EMAIL], the har*",
        "the har* [REMOVED]: [EMAIL]",
        CORPUS[2],
        *["lonely call [PHONE]"] * 3,
        None,
        "",
    ]


def test_detects_disclosing_term_far_from_identifier(spark):
    # The letters, including the name and email address, are synthetic test data.
    letters = [
        f"Dear Quillfeather, {prose(seed, 60)} qf@example.org" for seed in range(3)
    ]
    docs_df = create_documents_df(
        spark, [*letters, *[letters[0]] * 6, *["Dear reader, quiet please"] * 9]
    )
    expected_bits = pytest.approx(math.log2(18 / 9))
    assert find_disclosing_terms(docs_df).collect() == [
        ("quillfeather", "qui*", expected_bits, expected_bits)
    ]


def test_near_duplicates_count_once_towards_minimum_support(spark):
    page = "Photosynthesis converts sunlight inside chloroplasts, says qf@example.org"
    letter = f"{prose(1, 80)} ab@example.org"
    docs_df = create_documents_df(
        spark, [page, f"{page} ", letter, f"Forwarded: {letter}", prose(2, 20)]
    )
    rows_by_id = collect_by_doc_id(sanitise(docs_df, find_disclosing_terms(docs_df)))
    assert [
        [span.kind for span in rows_by_id[doc_id].spans] for doc_id in range(5)
    ] == [["email"]] * 4 + [[]]


def test_disclosing_terms_match_brute_force_pmi(spark):
    rng, texts = random.Random(0), []
    for _ in range(150):
        words = rng.sample(prose("filler", 150).split(), 4)
        for person in rng.sample(range(25), rng.choice([1, 1, 1, 2, 6])):
            words += [f"p{person}@example.org"] * (rng.random() < 0.9)
            words += [word for word in prose(person, 4).split() if rng.random() < 0.7]
        texts.append(" ".join(words))
    texts += [*texts[:20], *(f"{text} " for text in texts[15:40])]

    inverted_index = defaultdict(set)
    component_ids = [row[2] for row in brute_force_near_duplicates(texts)]
    for doc_id, text in enumerate(texts):
        for word in text.split():
            for token in [word] if "@" in word else [word, f"{word[:3]}*"]:
                inverted_index[token].add(doc_id)
    entity_postings = [
        doc_ids for token, doc_ids in inverted_index.items() if "@" in token
    ]
    best_scores = {}
    for term, term_docs in inverted_index.items():
        scores = [
            (
                math.log2(len(term_docs) / len(term_docs & entity_docs)),
                -math.log2(len(texts) / len(entity_docs)),
            )
            for entity_docs in entity_postings
            if len({component_ids[doc_id] for doc_id in term_docs & entity_docs}) >= 2
        ]
        if "@" not in term and scores and min(scores)[0] < 0.25:
            best_scores[term] = min(scores)
    expected = [
        (
            term,
            (
                "[REMOVED]"
                if len(term) <= 3 or f"{term[:3]}*" in best_scores
                else f"{term[:3]}*"
            ),
            pytest.approx(-entity_log_prob),
            pytest.approx(-entity_log_prob - residual_bits),
        )
        for term, (residual_bits, entity_log_prob) in sorted(best_scores.items())
        if "*" not in term
    ]
    assert 30 < len(expected) < 200
    assert (
        sorted(find_disclosing_terms(create_documents_df(spark, texts)).collect())
        == expected
    )


def test_long_logs_avoid_pairwise_candidate_search(spark, monkeypatch):
    lines = [f"10.0.{i // 256}.{i % 256} user{i}" for i in range(50_000)]
    log = "\n".join(lines)
    other_log = "\n".join(reversed(lines[:20_000]))
    docs_df = create_documents_df(
        spark, [log, f"{log}\nrotated", other_log, "username policy"]
    )
    row_counts = []
    original_candidates = containment._candidates

    def candidates_spy(occurrences, *args):
        row_counts.append(occurrences.count())
        return original_candidates(occurrences, *args)

    monkeypatch.setattr(containment, "_candidates", candidates_spy)
    terms = find_disclosing_terms(docs_df).select("term", "replacement").collect()
    assert set(terms) == {(f"user{i}", "use*") for i in range(20_000)}
    assert row_counts == [0]


def test_overlapping_identifiers_are_masked_together(spark):
    terms_df = create_df(spark, [("example", "x")], "term string, replacement string")
    row = sanitise(
        create_documents_df(spark, ["to 10.0.0.1@example.org, for example"]), terms_df
    ).first()
    assert row.text == "to [EMAIL], for x"
    assert [span.kind for span in row.spans] == ["email", "ip", "term"]


def test_sample_corpus_pii_spans_match_reference(spark, corpus_dir):
    rows_by_id = collect_by_doc_id(queries.personal_data_spans(spark, corpus_dir))
    for doc in table(corpus_dir, "documents"):
        spans, row = reference_pii_spans(doc["text"]), rows_by_id[doc["doc_id"]]
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in PII_PATTERNS
        ]
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert row.spans.startswith(serialised_spans) and bool(row.spans) == bool(spans)
