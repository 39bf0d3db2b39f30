"""Small test corpora. All texts, names and numbers in this directory are synthetic."""

import random
import re
import string
import zlib
from itertools import combinations

import pyarrow.parquet as pq

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed, words, letters="abcdefghiklmnoprstu"):
    """Generate a text of `words` random words, with a different sequence for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 7))) for _ in range(words)
    )


def create_documents_df(spark, texts, partitions=3):
    """Create a documents DataFrame from `texts`, with `doc_id` starting at 0."""
    rows = [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    return create_df(spark, rows, DOCUMENT_SCHEMA).repartition(partitions)


def collect_by_doc_id(df):
    """Collect rows into a dictionary keyed by `doc_id`, asserting that the key is unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def table(data_dir, name):
    """Read a sample Parquet table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def tokenize(text):
    """Lowercase ASCII letters and split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))


def shingles(text):
    """Return the set of word 5-grams; a shorter, non-empty text forms a single shingle."""
    words = tokenize(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_near_duplicates(texts):
    """Compute the expected rows of `find_near_duplicates` by comparing all pairs of texts."""
    shingle_sets, labels = list(map(shingles, texts)), list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= 75 * (len(a) + len(b) - overlap):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (i, len(shingle_sets[i]), label, i == label, labels.count(label))
        for i, label in enumerate(labels)
    ]


def is_held_out(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds == 2


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE\n",
    "Éclair ÉCLAIR İstanbul ß 漢字かな 😀 a b ́\x00",
    "12345 !!! ???",
    "x" * 200_000,
    prose("long", 250_000),
]
