"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Run it with `spark-submit corpus_pipeline.py DATA_DIR OUT_DIR`. Each stage is written as Parquet and
read back by the next, so an interrupted run resumes from the first incomplete stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from shiftgauge.llm.decontamination import drop_contaminated
from shiftgauge.llm.mixing import mix_sources
from shiftgauge.llm.near_dedup import drop_near_duplicates
from shiftgauge.llm.queries import (
    NUM_SHARDS,
    TOXICITY_THRESHOLD,
    mixture_rates,
    read,
    train_toxicity_model,
)
from shiftgauge.llm.sharding import assign_shards
from shiftgauge.llm.toxicity import drop_toxic
from shiftgauge.run import Run
from shiftgauge.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on `sf_dir` labels. Keep null and empty texts."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate group. Texts with no words are all kept."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item from `sf_dir`. Keep null and empty texts."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Copies keep the original id.

    A null source is treated as a separate source. Null and empty texts count as zero words and are
    sampled at their source's rate. Rows with the same id and text are counted separately and get
    the same sampling decision.
    """
    return mix_sources(docs, mixture_rates(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a `shard` and a `slot`, preserving the overall source mix in every shard.

    Null and empty texts also get slots, and a null source is treated as a separate source. Rows
    with the same id are ordered by text hash and spread across different shards where possible.
    """
    return assign_shards(docs, NUM_SHARDS).sortWithinPartitions("shard", "slot")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output.

    Each stage writes a table named after it under `out_dir`, which defaults to a new directory
    under `spark.checkpoint.dir`. Completed tables are reused, so use a new `out_dir` for new
    documents. The final table is partitioned by shard, and sorting a partition's files by name
    gives slot order. Extra columns pass through, and empty input produces empty output.
    """
    run = Run(spark, sf_dir, out_dir)
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        # An empty partitioned write leaves no files to infer the schema from.
        if run.has_written(name) and run.files.children(run.path(name)):
            docs = spark.read.parquet(run.path(name))
        else:
            docs = run.store(
                name, stage(spark, docs, sf_dir), ["shard"] if stage is shard else []
            )
    return docs.select(docs.colRegex("`(?s)(?!shard$|slot$).*`"), "shard", "slot")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("out_dir", help="folder for the table of each stage")
    arguments = parser.parse_args()
    run_pipeline(build_session(), arguments.data_dir, arguments.out_dir)
