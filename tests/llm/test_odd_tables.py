"""Every job and the pipeline on awkward tables, and what their plans may contain."""

import re
import zlib
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import create_map, lit
from pyspark.sql.classic.dataframe import DataFrame

import corpus_pipeline
from shiftgauge.llm import queries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    DOCUMENT_SCHEMA,
    create_documents_df,
    is_held_out,
    prose,
    shingles,
    tokenize,
    table,
)
from tests.support import create_df, collect_sorted_tuples

JOBS = {
    queries.toxicity_scores: [
        "score <= 1",
        "score > 0",
        "predicted = int(score >= 0.3)",
    ],
    queries.shard_manifest: ["size", "text_crc32"],
    queries.language_predictions: ["lang_pred = 'und'", "score BETWEEN 0 AND 1"],
    queries.texts_without_repeated_lines: ["text", "n_removed"],
    queries.near_duplicate_groups: ["n_shingles", "component_id", "group_size"],
    queries.source_mixture: ["size", "source_size", "taken IN (0, size, 2 * size)"],
    queries.language_model_scores: ["n_tokens", "n_known", "score < 0"],
    queries.personal_data_spans: ["n_email", "spans"],
    queries.benchmark_leaks: ["contaminated"],
    queries.exact_duplicate_groups: ["keep_id", "group_size"],
}

CONFLICTING_COLUMN_NAMES = (
    "row key Score size count label toxic rate copies target shard slot stratum cell draw node "
    "content word term spans lines identity held_out item_id hash attempt spread a.b"
).split()


def write_corpus(spark, folder, docs, labels, items):
    extra = [lit("kept").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    wide = create_df(spark, docs, DOCUMENT_SCHEMA).select(
        "*", *extra, create_map(lit(1), "lang").alias("meta")
    )
    wide.write.parquet(f"{folder}/documents.parquet")
    create_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    create_df(spark, items, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module", params=["odd", "empty"])
def awkward_dir(request, spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    if request.param == "empty":
        return write_corpus(spark, folder, [], [], [])
    docs = [(index, text, "en", "web") for index, text in enumerate(EDGE_CASE_TEXTS)]
    docs += [
        (None, None, None, None),
        (None, prose(1, 40), "de", None),
        (3, prose(2, 40), None, ""),
    ]
    docs += [(-7, prose(3, 40), "fr", "web")] * 3
    # The address is made up for the test.
    docs += [(20, "to qf@example.org", "en", "web")]
    labels = [
        (0, 1),
        (1, 0),
        (3, 0),
        (3, 1),
        (6, 1),
        (None, 1),
        (4, None),
        (-7, 0),
        (7, 0),
    ]
    return write_corpus(
        spark, folder, docs, labels, [(None, prose(1, 40)), (1, None), (2, "")]
    )


@pytest.fixture(scope="module")
def results(spark, awkward_dir):
    def run(job):
        return job(spark, awkward_dir).selectExpr("doc_id", *JOBS[job]).collect()

    # Leaving the pool waits for all jobs, so none runs on into a test that records plans.
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {job: pool.submit(run, job) for job in JOBS}


def reference_results(docs):
    """For each document, what every job should give in its columns of `JOBS`."""
    for doc in docs:
        doc.update(
            words=tokenize(doc["text"]), bare=re.sub(r"[ \t-\r]", "", doc["text"] or "")
        )
    learned = [
        doc
        for doc in docs
        if doc["doc_id"] is None or not is_held_out(doc["doc_id"], 7)
    ]
    known = {word for doc in learned for word in doc["words"]}
    for doc in docs:
        text, words = doc["text"] or "", doc["words"]
        alike = [
            other["doc_id"]
            for other in docs
            if other is doc or other["words"] == words != []
        ]
        equal = [other for other in docs if other["bare"] == doc["bare"]]
        source_size = sum(
            len(other["words"]) for other in docs if other["source"] == doc["source"]
        )
        results = [
            (True, any(map(str.isalnum, text)), True),
            (len(text.encode()) + 1, zlib.crc32(text.encode())),
            (not any(map(str.isalpha, text)), True),
            (doc["text"], 0),
            (len(shingles(text)), min(alike), len(alike)),
            (len(words), source_size, True),
            (len(words) + 1, sum(word in known for word in words) + 1, True),
            (1, "email:3:17") if "@" in text else (0, ""),
            (text == prose(1, 40),),
            (
                max(equal, key=lambda other: len(other["text"] or ""))["doc_id"],
                len(equal),
            ),
        ]
        yield {
            job: (doc["doc_id"], *result)
            for job, result in zip(JOBS, results, strict=True)
        }


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_every_row_gets_its_result(results, awkward_dir, job):
    expected = [row[job] for row in reference_results(table(awkward_dir, "documents"))]
    assert sorted(map(tuple, results[job].result()), key=str) == sorted(
        expected, key=str
    )


def test_pipeline_carries_extra_columns(spark, awkward_dir, tmp_path):
    result = corpus_pipeline.run_pipeline(spark, awkward_dir, str(tmp_path))
    schema = queries.read(spark, awkward_dir, "documents").schema
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert spark.read.parquet(str(tmp_path / name)).schema == schema
    assert result.dtypes[-2:] == [("shard", "int"), ("slot", "bigint")]
    assert all(
        row["a.b"] == row.copies == row.key == "kept" for row in result.collect()
    )


def test_each_stage_acts_on_what_the_last_one_kept(spark, corpus_dir, tmp_path):
    result = collect_sorted_tuples(
        corpus_pipeline.run_pipeline(spark, corpus_dir, str(tmp_path / "out"))
    )
    stages = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    ids = [sorted(row.doc_id for row in stage.collect()) for stage in stages]
    harmless = queries.toxicity_scores(spark, corpus_dir).where("predicted = 0")
    assert ids[0] == sorted(row.doc_id for row in harmless.collect())

    copies_by = [
        (queries.near_duplicate_groups, lambda row: row.kept),
        (queries.benchmark_leaks, lambda row: not row.contaminated),
        (queries.source_mixture, lambda row: row.copies),
    ]
    for index, (job, copies) in enumerate(copies_by):
        folder = f"{tmp_path}/{index}"
        stages[index].write.parquet(f"{folder}/documents.parquet")
        queries.read(spark, corpus_dir, "benchmark").write.parquet(
            f"{folder}/benchmark.parquet"
        )
        expected = [
            row.doc_id
            for row in job(spark, folder).collect()
            for _ in range(copies(row))
        ]
        assert ids[index] != ids[index + 1] == sorted(expected)
    assert ids[4] == ids[3]
    for shard in range(queries.NUM_SHARDS):
        files = sorted(tmp_path.glob(f"out/sharding/shard={shard}/*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots and slots == list(range(len(slots)))
    assert (
        collect_sorted_tuples(
            corpus_pipeline.run_pipeline(spark, corpus_dir, str(tmp_path / "out"))
        )
        == result
    )


@pytest.mark.parametrize(
    "job",
    [
        queries.shard_manifest,
        queries.texts_without_repeated_lines,
        queries.source_mixture,
        queries.exact_duplicate_groups,
    ],
    ids=lambda job: job.__name__,
)
def test_built_in_operators_run_no_python_and_no_cross_join(
    spark, tmp_path, monkeypatch, job
):
    plans = []

    def recording(action):
        return lambda df: plans.append(df._jdf.queryExecution().toString()) or action(
            df
        )

    for name in ("checkpoint", "collect"):
        monkeypatch.setattr(DataFrame, name, recording(getattr(DataFrame, name)))
    texts = [f"{prose(1, 9)}\n{prose(2, 9)}"] * 2
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    assert len(job(spark, str(tmp_path)).collect()) == 2
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans))
