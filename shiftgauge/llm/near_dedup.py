"""Near-duplicate detection with MinHash LSH, odd-sketch filtering and exact set verification.

Documents with identical shingle sets are deduplicated first. The LSH buckets are then resolved in
up to three passes, none of which materialises all pairs in a bucket:

1. Compare each member with its bucket's pivot, the member with the largest total bucket size across
   all bands. The pivot is central to its cluster, so the cluster is connected in linear time.
2. If many members remain unconnected, as with pages from one template, rebucket them by their
   rarest shingles. This loses no matches; see `rare_shingles`. Members that still share a bucket
   are compared with the new pivots.
3. Split buckets that still span several components into blocks, and compare pairs of blocks (tiles)
   so that no match is missed. Pairs within a bucket's largest component are skipped.

Each pass compares sketches first and joins the text only for members with a candidate match. The
text is joined once per pivot rather than once per band.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shiftgauge.llm.rare_shingles import build_rare_shingle_buckets
from shiftgauge.llm.rows import (
    BROADCAST_KEYS,
    document_key,
    join_documents,
    deduplicate_by_group,
    text_or_empty,
)
from shiftgauge.llm.sketches import (
    TILE_MEMBER_COLUMNS,
    SIGNATURE_SCHEMA,
    MinHash,
    confirm_tiles,
    screen_tiles,
)
from shiftgauge.llm.words import chunk_batches
from shiftgauge.operators.components import connected_components
from shiftgauge.operators.joins import broadcast_if_small
from shiftgauge.session import checkpoint, checkpoint_and_count, get_shuffle_partitions

# Average number of documents per tile block. A task keeps one block's shingles in memory at a time.
BLOCK_SIZE = 256

# Members are rebucketed if more than this many lie outside their bucket's largest component.
CROWD = 32

_EDGE_SCHEMA = StructType().add("a", "long").add("b", "long")


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept` and `group_size` for each input row.

    Text is split on ASCII whitespace and A to Z are lowercased. A text shorter than one shingle is
    treated as a single shingle. A text that is null or has no words has no shingles and matches
    nothing. `component_id` is the smallest id in the connected component (nulls last), and `kept`
    flags the document with that id. Rows with the same id and text are treated as one document, but
    each counts towards `group_size`. Empty input returns no rows.
    """
    return _find_duplicate_groups(docs, minhash, block_size).select(
        "key.doc_id",
        "n_shingles",
        col("keeper.doc_id").alias("component_id"),
        expr("key = keeper").alias("kept"),
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return one row per `find_near_duplicates` group and all rows without words, unchanged."""
    return deduplicate_by_group(docs, _find_duplicate_groups(docs, minhash, block_size))


def _find_duplicate_groups(
    docs: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    signatures = checkpoint(_compute_signatures(texts, minhash))
    shingle_sets = checkpoint(_distinct_shingle_sets(signatures))
    labelled = shingle_sets.select(
        "digest", "key", "copies", col("node").alias("label")
    )
    labelled = checkpoint(
        reduce(
            _relabel,
            _find_components(shingle_sets, texts, minhash, block_size),
            labelled,
        )
    )
    groups = labelled.groupBy("label").agg(
        F.min("key").alias("keeper"), F.sum("copies").alias("group_size")
    )
    groups = broadcast_if_small(groups.where("group_size > 1"))
    groups_by_digest = labelled.select("digest", "label").join(groups, "label")
    return signatures.join(groups_by_digest, "digest", "left").select(
        "key",
        "n_shingles",
        coalesce("keeper", "key").alias("keeper"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def _find_components(
    shingle_sets: DataFrame, texts: DataFrame, minhash: MinHash, block_size: int
) -> list[DataFrame]:
    """Return one component mapping per pass, to be applied to the node labels in order."""
    bands = shingle_sets.select("node", explode("bands").alias("bucket"))
    members = checkpoint(_with_pivots(_shared_buckets(bands)))
    candidates = shingle_sets.select("key", "node", "sketch").join(
        members.select("node").distinct(), "node"
    )
    candidates, num_candidates = checkpoint_and_count(candidates)
    sketches = (
        broadcast(candidates) if num_candidates <= BROADCAST_KEYS else candidates
    ).drop("key")
    candidate_texts = join_documents(texts, candidates, num_candidates, "inner")
    candidate_texts = checkpoint(candidate_texts.drop("key").dropDuplicates(["node"]))

    def filter_by_sketch(tiles: DataFrame) -> DataFrame:
        tile_members = tiles.select(*TILE_MEMBER_COLUMNS)
        return _map_tiles(
            tile_members.join(sketches, "node"),
            screen_tiles,
            minhash,
            tile_members.schema,
        )

    def verify_and_cluster(tiles: DataFrame) -> DataFrame:
        edges = _map_tiles(
            tiles.join(candidate_texts, "node"), confirm_tiles, minhash, _EDGE_SCHEMA
        )
        return connected_components(edges)

    mappings = []

    def update_labels(rows: DataFrame) -> DataFrame:
        return reduce(_relabel, mappings, rows)

    mappings.append(
        verify_and_cluster(filter_by_sketch(_build_pivot_tiles(members, block_size)))
    )
    unresolved = _find_unresolved_groups(
        checkpoint(update_labels(_merge_overlapping_buckets(members, minhash.bands)))
    )
    to_rebucket = (
        unresolved.where(col("n_minor") > CROWD).select("node", "label").distinct()
    )
    to_rebucket, num_to_rebucket = checkpoint_and_count(to_rebucket)
    if num_to_rebucket:
        to_rebucket = (
            broadcast(to_rebucket) if num_to_rebucket <= BROADCAST_KEYS else to_rebucket
        )
        members = checkpoint(
            build_rare_shingle_buckets(
                candidate_texts.join(to_rebucket, "node"), minhash
            )
        )
        members, num_rebucketed = checkpoint_and_count(
            _with_pivots(_shared_buckets(members), "merit")
        )
        if num_rebucketed:
            mappings.append(
                verify_and_cluster(
                    filter_by_sketch(
                        update_labels(_build_pivot_tiles(members, block_size))
                    )
                )
            )
        # The new buckets cover pairs of rebucketed nodes. Other pairs still need their old bucket.
        retained_groups = (
            unresolved.join(to_rebucket, "node", "left_anti").select("group").distinct()
        )
        groups = _merge_overlapping_buckets(members, minhash.bands)
        groups = groups.union(
            unresolved.join(retained_groups, "group").select("group", "node", "node")
        )
        unresolved = _find_unresolved_groups(
            checkpoint(update_labels(groups.distinct()))
        )
    sketch_matches = filter_by_sketch(_block_tiles(unresolved, block_size))
    sketch_matches = sketch_matches.select(
        col("tile.group.pivot").alias("group"), "node", "label"
    )
    sketch_matches = _find_unresolved_groups(checkpoint(sketch_matches.distinct()))
    return [*mappings, verify_and_cluster(_block_tiles(sketch_matches, block_size))]


def _compute_signatures(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            yield pa.record_batch(
                {"key": chunk["key"], **minhash.signatures(chunk["text"])}
            )

    return texts.mapInArrow(
        compute_batch_signatures,
        StructType([texts.schema["key"], *StructType.fromDDL(SIGNATURE_SCHEMA)]),
    )


def _distinct_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Deduplicate non-empty shingle sets, giving each a `node` id and its smallest `key`."""
    shingle_sets = signatures.where("n_shingles > 0").groupBy(
        "digest", "sketch", "bands"
    )
    shingle_sets = shingle_sets.agg(
        F.min("key").alias("key"), count("*").alias("copies")
    )
    return shingle_sets.sortWithinPartitions("digest").withColumn(
        "node", monotonically_increasing_id()
    )


def _shared_buckets(entries: DataFrame) -> DataFrame:
    """Return the entries of each `bucket` with more than one `node`, adding the bucket `size`.

    Buckets often have identical members, so they are deduplicated by membership.
    """
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("size"),
        F.min("node").alias("least"),
        bit_xor(xxhash64("node")).alias("roster"),
    )
    by_membership = buckets.where("size > 1").groupBy("size", "least", "roster")
    return entries.join(
        by_membership.agg(F.min("bucket").alias("bucket")).select("bucket", "size"),
        "bucket",
    )


def _with_pivots(members: DataFrame, *rank_cols: str) -> DataFrame:
    """Add each bucket's `pivot` and `company`, the total size of all buckets containing the pivot.

    The pivot is the member with the highest `rank_cols`, with ties broken by total bucket size.
    """
    total_bucket_size = F.sum("size").over(Window.partitionBy("node"))
    members = checkpoint(members.withColumn("company", total_bucket_size).drop("size"))
    top_member = F.max(struct(*rank_cols, "company", col("node").alias("pivot"))).alias(
        "best"
    )
    pivots = (
        members.groupBy("bucket")
        .agg(top_member)
        .select("bucket", "best.company", "best.pivot")
    )
    return members.drop("company", *rank_cols).join(
        broadcast_if_small(pivots), "bucket"
    )


def _build_pivot_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Build tiles that each compare one pivot with a block of members from its buckets."""
    block = pmod(xxhash64("node"), ceil(col("company") / block_size)).alias("block")
    tile_members = members.where("node != pivot").select(
        struct("pivot", block).alias("tile"),
        explode(array("pivot", "node")).alias("node"),
    )
    is_pivot = expr("node = tile.pivot")
    return tile_members.distinct().withColumns(
        {"held": is_pivot, "probing": ~is_pivot, "label": col("node")}
    )


def _merge_overlapping_buckets(members: DataFrame, bands: int) -> DataFrame:
    """Assign non-pivot nodes to a `group`: either one bucket or the union of a pivot's buckets.

    A pivot's buckets are merged when they overlap enough that the union has fewer pairs to compare.
    """
    non_pivots = members.where("node != pivot")
    union_sizes = non_pivots.groupBy("pivot", "company").agg(
        count_distinct("node").alias("union")
    )
    merged = union_sizes.where(col("company") >= col("union") * math.sqrt(bands))
    merged = broadcast_if_small(merged.select("pivot", "union"))
    group_key = struct("pivot", when(isnull("union"), col("bucket")).alias("bucket"))
    grouped = non_pivots.join(merged, "pivot", "left").select(
        group_key.alias("group"), "node"
    )
    return grouped.distinct().withColumn("label", col("node"))


def _find_unresolved_groups(members: DataFrame) -> DataFrame:
    """Filter checkpointed `members` to groups with more than one label, and add group statistics.

    `main` is the most frequent label; `n_main` and `n_minor` count the members with and without it.
    """
    label_counts = members.groupBy("group", "label").count().groupBy("group")
    label_counts = label_counts.agg(
        F.max(struct("count", "label")).alias("top"), F.sum("count").alias("total")
    )
    groups = label_counts.where("total > top.count").selectExpr(
        "group",
        "top.label AS main",
        "top.count AS n_main",
        "total - top.count AS n_minor",
    )
    return members.join(broadcast_if_small(groups), "group")


def _block_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Build tiles covering all pairs in each group, except pairs within its `main` component.

    `members` comes from `_find_unresolved_groups`. Members outside `main` fill the first
    `minor_blocks` blocks, each of which is paired with itself and with every later block.
    """
    minor_blocks, main_blocks = (
        ceil(col(name) / block_size) for name in ("n_minor", "n_main")
    )
    node_hash = xxhash64("node")
    is_main = expr("label = main")
    block = when(is_main, minor_blocks + pmod(node_hash, main_blocks))
    last_block = when(is_main, 0).otherwise(main_blocks) + minor_blocks - 1
    build_block = least("block", "other")
    probe_block = greatest("block", "other")
    return (
        members.withColumn("block", block.otherwise(pmod(node_hash, minor_blocks)))
        .withColumn("other", explode(sequence(lit(0), last_block)))
        .select(
            struct(
                "group", build_block.alias("host"), probe_block.alias("guest")
            ).alias("tile"),
            "node",
            (col("block") == build_block).alias("held"),
            (col("block") == probe_block).alias("probing"),
            "label",
        )
    )


def _map_tiles(
    rows: DataFrame, tile_func: Callable, minhash: MinHash, schema: StructType
) -> DataFrame:
    """Stream each tile's members through `tile_func`, with build-side (`held`) rows first."""
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records in batched(tile_func(minhash, batches), 4096):
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    partitioned = rows.repartition(get_shuffle_partitions(rows.sparkSession), "tile")
    return partitioned.sortWithinPartitions("tile", desc("held"), "node").mapInArrow(
        process_partition, schema
    )


def _relabel(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.toDF("label", "component"), "label", "left")
    return joined.withColumn("label", coalesce("component", "label")).drop("component")
