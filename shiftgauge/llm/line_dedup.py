"""Deduplicate repeated runs of lines, such as boilerplate and quoted passages.

Lines are mapped to ids using a 128-bit hash, and a suffix array is built over the id sequences.
All occurrences of a run of d lines then form one interval of that array, in which neighbours have
a longest common prefix of at least d. Those intervals give the maximal repeated runs, and the first
occurrence of each is kept. Only built-in expressions are used.

A unique line cannot be part of a repeated run, so only sequences of repeated lines are sorted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    flatten,
    greatest,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from shiftgauge.functions.parsing import evaluate_once
from shiftgauge.llm.intervals import Repeats, find_repeats
from shiftgauge.llm.rows import document_key, pack_rows, unpack_rows
from shiftgauge.llm.suffixes import assign_ordered_ids, build_suffix_array
from shiftgauge.session import checkpoint

_PADDING = " \t\r"

_RUNS_TYPE = "array<struct<start:int,end:int>>"


def find_maximal_runs(docs: DataFrame, min_chars: int = 2) -> DataFrame:
    """Find repeated runs of lines that cannot be extended either way without losing an occurrence.

    Returns one row per run: the `doc_id` and `line` of its first occurrence, `n_lines` and
    `copies`. Lines are split on line feeds and compared after trimming spaces, tabs and carriage
    returns. A run needs a letter or digit and at least `min_chars` characters, counting each line
    ending as one.
    """
    lines, repeats = _find_repeats(docs, min_chars)
    runs = lines.join(repeats.maximal, "place").filter("depth >= min_depth")
    return runs.selectExpr("key.doc_id", "line", "depth AS n_lines", "copies")


def drop_repeated_lines(docs: DataFrame, min_chars: int = 2) -> DataFrame:
    """Remove from `text` all but the first occurrence of each run from `find_maximal_runs`.

    By default, every duplicate line with a letter or digit is removed, however short. A blank line
    or lone bracket is only removed as part of a repeated run containing such a line. Occurrences
    are ordered by id (nulls last), then by line; they may be in the same document and may overlap.

    Adds `n_lines`, `n_removed` and `removed_runs`, the maximal removed line ranges (zero-based, end
    exclusive). No rows are dropped: a text that loses all its lines becomes empty, a null text
    stays null with no lines, and empty input gives empty output. Rows with the same id and text are
    treated as one document and get the same result.
    """
    lines, repeats = _find_repeats(docs, min_chars)
    runs = _merge_runs(lines.join(repeats.later, "place").filter("depth >= min_depth"))
    rows = pack_rows(docs, key=document_key()).join(runs, "key", "left")
    rows = rows.withColumns(
        {
            "lines": split("row.text", "\n"),
            "removed_runs": coalesce("removed_runs", array().cast(_RUNS_TYPE)),
        }
    )
    return unpack_rows(
        rows,
        text=array_join(_lines_outside_runs(col("lines"), col("removed_runs")), "\n"),
        n_lines=zeroifnull(array_size("lines")),
        n_removed=aggregate(
            "removed_runs", lit(0), lambda acc, run: acc + run.end - run.start
        ),
        removed_runs=col("removed_runs"),
    )


def _find_repeats(docs: DataFrame, min_chars: int) -> tuple[DataFrame, Repeats]:
    if min_chars < 1:
        raise ValueError("min_chars must be positive")
    lines = checkpoint(_build_line_sequences(_find_repeated_lines(docs), min_chars))
    return lines, find_repeats(build_suffix_array(lines))


def _find_repeated_lines(docs: DataFrame) -> DataFrame:
    """Return repeated lines as document `key`, `line` number, `chars`, `has_word` and `symbol`."""
    keyed_docs = docs.select("text", evaluate_once(key=document_key()))
    lines = keyed_docs.select(
        "key", posexplode(split("text", "\n")).alias("line", "content")
    )
    lines = lines.withColumn("content", _trim_line(col("content")))
    hash_cols = ["high", "low"]
    char_count = (length("content") + 1).alias("chars")
    hashes = [xxhash64(lit(name), "content").alias(name) for name in hash_cols]
    has_word = col("content").rlike(r"[\p{L}\p{N}]").alias("has_word")
    lines = checkpoint(lines.select("key", "line", char_count, has_word, *hashes))
    repeated = lines.groupBy(hash_cols).count().filter("count > 1").select(hash_cols)
    return lines.join(
        assign_ordered_ids(repeated, hash_cols, "symbol"), hash_cols
    ).drop(*hash_cols)


def _trim_line(line: Column) -> Column:
    """Trim the line only if padded, as trimming a character set is slow and few lines need it."""
    is_padded = greatest(
        *[line.startswith(char) | line.endswith(char) for char in _PADDING]
    )
    return when(is_padded, btrim(line, lit(_PADDING))).otherwise(line)


def _build_line_sequences(lines: DataFrame, min_chars: int) -> DataFrame:
    """Group consecutive repeated lines into sequences and assign positions in corpus order.

    `min_depth` is the length of the shortest valid run starting at a line, or null if none exists.
    """
    doc_window = Window.partitionBy("key").orderBy("line")
    cumulative_chars = F.sum("chars").over(doc_window)
    sequences = lines.repartitionByRange("key").distinct()
    sequences = sequences.withColumns(
        {
            "stretch": col("line") - row_number().over(doc_window),
            "before": cumulative_chars - col("chars"),
            "through": cumulative_chars,
        }
    )
    seq_window = Window.partitionBy("key", "stretch")
    lookahead = seq_window.orderBy("before").rangeBetween(0, min_chars - 1)
    has_min_chars = F.sum("chars").over(lookahead) >= min_chars
    next_word_line = expr("min(if(has_word, line, NULL))").over(
        seq_window.orderBy(desc("line"))
    )
    depths = [
        when(has_min_chars, count("*").over(lookahead)),
        next_word_line - col("line") + 1,
    ]
    with_depths = sequences.withColumns(
        {
            "room": F.max("line").over(seq_window) - col("line") + 1,
            "min_depth": when(isnotnull(sum(depths)), greatest(*depths)),
        }
    )
    return (
        with_depths.withColumn("counts", count("min_depth").over(seq_window) > 0)
        .filter("counts")
        .sortWithinPartitions("key", "line")
        .withColumn("place", monotonically_increasing_id())
        .withColumn("end", col("place") + col("room"))
        .select("key", "line", "symbol", "place", "end", "min_depth")
    )


def _merge_runs(duplicate_runs: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent runs into maximal line ranges per document."""
    end = (col("line") + col("depth")).cast("int")
    doc_window = Window.partitionBy("key").orderBy("line", "depth")
    prev_max_end = F.max(end).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        duplicate_runs.withColumn("apart", col("line") > prev_max_end)
        .withColumn("run", count_if("apart").over(doc_window))
        .groupBy("key", "run")
        .agg(
            struct(F.min("line").alias("start"), F.max(end).alias("end")).alias("range")
        )
        .groupBy("key")
        .agg(sort_array(collect_list("range")).alias("removed_runs"))
    )


def _lines_outside_runs(lines: Column, runs: Column) -> Column:
    """Return the lines not covered by `runs`, which must be sorted."""
    starts = array_prepend(runs["end"], 0)
    ends = array_append(runs["start"], array_size(lines))
    return flatten(
        zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
    )
