"""Deduplicate repeated runs of lines, using only DataFrame functions.

Each document is encoded as a sequence of line ids. In the suffix array of these sequences, all
occurrences of a run fall in one longest-common-prefix (LCP) interval. The first occurrence in each
interval is kept and the rest are removed. A unique line cannot be part of a repeated run, so it
terminates a sequence and is excluded from the suffix array.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_list,
    flatten,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    replace,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from gradecast.llm.suffix_array import build_suffix_array
from gradecast.llm.support.documents import (
    DOCUMENT_KEY,
    join_on_document_key,
    broadcast_if_small,
    select_id_and_text,
    select_key_and_text,
    get_unused_column_name,
)
from gradecast.llm.support.workspace import CheckpointFn, workspace
from gradecast.operators.joins import skew_join
from gradecast.storage import checkpoint

# Headings and greetings can repeat by chance, but a repeated line this long is treated as a copy.
LONG_LINE_BYTES = 100
_WHITESPACE = " \t\n\x0b\x0c\r"


def find_repeated_runs(
    documents: DataFrame,
    min_lines: int = 2,
    long_line_bytes: int | None = LONG_LINE_BYTES,
) -> DataFrame:
    """Return `doc_id`, `text_hash` and the duplicate `runs` (`first_line`, `last_line`) to remove.

    A line is a duplicate if it is in a run of at least `min_lines` consecutive lines that also
    starts earlier, either in a document with a lower id or in the same document. A line of at least
    `long_line_bytes` UTF-8 bytes, such as a paragraph, counts as a run by itself; pass None to
    disable this. Lines are numbered from 0 and trimmed of whitespace before being measured and
    compared by 64-bit hash. Blank lines neither count towards a run nor interrupt it, and are
    removed if the lines on both sides are.

    Null and empty texts have no runs, and long texts are not truncated. Null ids sort first, and
    ties on id are broken by text hash. Rows with the same id and text are treated as one document,
    not as duplicates of each other. Empty input returns no rows.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    with workspace(documents.sparkSession) as checkpoint_fn:
        lines = checkpoint_fn(
            _assign_sequence_positions(
                _filter_repeated_lines(
                    checkpoint_fn(_assign_line_ids(documents, long_line_bytes))
                )
            )
        )
        depths = [min_lines] if long_line_bytes is None else [1, min_lines]
        intervals = build_suffix_array(lines, checkpoint_fn).intervals(*depths)
        return checkpoint(
            _merge_runs(_mark_duplicate_runs(lines, intervals, min_lines))
        )


def dedup_lines(
    documents: DataFrame,
    min_lines: int = 2,
    long_line_bytes: int | None = LONG_LINE_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_lines`, `n_removed` and the deduplicated `text` for each input row.

    See `find_repeated_runs` for which lines are removed. A null text has zero lines and stays null.
    A text with all its lines removed becomes an empty string.
    """
    n_newlines = octet_length("text") - octet_length(replace("text", lit("\n")))
    runs = find_repeated_runs(documents, min_lines, long_line_bytes)
    return _with_removed_lines(select_id_and_text(documents), runs, "removed").select(
        "doc_id",
        zeroifnull(n_newlines + 1).cast("long").alias("n_lines"),
        zeroifnull(array_size("removed")).cast("long").alias("n_removed"),
        _text_without_lines("removed").alias("text"),
    )


def remove_repeated_lines(
    documents: DataFrame,
    min_lines: int = 2,
    long_line_bytes: int | None = LONG_LINE_BYTES,
) -> DataFrame:
    """Remove the runs found by `find_repeated_runs` from `text`, preserving all columns.

    Rows that become blank as a result are dropped.
    """
    removed_col = get_unused_column_name(documents, "removed")
    runs = find_repeated_runs(documents, min_lines, long_line_bytes)
    return (
        _with_removed_lines(documents, runs, removed_col)
        .withColumn("text", _text_without_lines(removed_col))
        .filter(isnull(removed_col) | (btrim("text", lit(_WHITESPACE)) != ""))
        .drop(removed_col)
    )


def find_line_sources(documents: DataFrame, checkpoint_fn: CheckpointFn) -> DataFrame:
    """Pair each `document` with every earlier `source` in which one of its lines first occurs.

    Pairs are distinct, and both columns are structs of `doc_id` and `text_hash`. Line matching and
    document order are the same as in `find_repeated_runs`.
    """
    lines = checkpoint_fn(
        _assign_line_ids(documents, None).select(
            struct(*DOCUMENT_KEY).alias("document"), "symbol"
        )
    )
    occurrence_bounds = lines.groupBy("symbol").agg(
        F.min("document").alias("source"), F.max("document").alias("last")
    )
    shared_lines = skew_join(
        lines, occurrence_bounds.filter("source < last"), ["symbol"]
    )
    return (
        shared_lines.filter("source < document").select("document", "source").distinct()
    )


def _with_removed_lines(
    documents: DataFrame, runs: DataFrame, removed_col: str
) -> DataFrame:
    """Add `removed_col` with each document's line numbers to remove, or null if there are none."""
    runs = runs.withColumnRenamed("runs", removed_col)
    line_numbers = transform(
        removed_col, lambda run: sequence(run.first_line, run.last_line)
    )
    joined = join_on_document_key(documents, broadcast_if_small(runs, removed_col))
    return joined.withColumn(removed_col, flatten(line_numbers))


def _text_without_lines(removed_col: str) -> Column:
    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), array_size(lines) - 1), removed_col
        )
        return array_join(
            transform(retained_indices, lambda index: get(lines, index)), "\n"
        )

    # Bind to a lambda argument so the text is split once. A plain column could be inlined per line.
    deduped_text = get(transform(array(split("text", "\n")), rebuild_text), 0)
    return when(isnull(removed_col), col("text")).otherwise(deduped_text)


def _assign_line_ids(documents: DataFrame, long_line_bytes: int | None) -> DataFrame:
    """Explode documents into one row per non-blank line.

    Each row has the line's hash (`symbol`), `number`, `index` among non-blank lines and `is_long`.
    """

    def build_line_struct(content: Column, line_number: Column) -> Column:
        is_long = (octet_length(content) >= long_line_bytes).alias("is_long")
        return struct(
            line_number.alias("number"), xxhash64(content).alias("symbol"), is_long
        )

    trimmed_lines = transform(
        split("text", "\n"), lambda line: btrim(line, lit(_WHITESPACE))
    )
    lines = transform(trimmed_lines, build_line_struct)
    non_blank = F.filter(lines, lambda line: line.symbol != xxhash64(lit("")))
    exploded = select_key_and_text(documents).select(
        *DOCUMENT_KEY, posexplode(non_blank).alias("index", "line")
    )
    return exploded.select(*DOCUMENT_KEY, "index", "line.*")


def _filter_repeated_lines(lines: DataFrame) -> DataFrame:
    repeated_symbols = (
        lines.groupBy("symbol").count().filter("count > 1").select("symbol")
    )
    return skew_join(lines, repeated_symbols, ["symbol"], "left_semi").distinct()


def _assign_sequence_positions(lines: DataFrame) -> DataFrame:
    """Add each line's position in corpus order (`place`) and its sequence's `start` and `end`."""
    sequence_window = Window.partitionBy(*DOCUMENT_KEY, col("place") - col("index"))
    bounds = {
        "start": F.min("place").over(sequence_window),
        "end": F.max("place").over(sequence_window) + 1,
    }
    return (
        lines.repartitionByRange(*DOCUMENT_KEY)
        .sortWithinPartitions(*DOCUMENT_KEY, "index")
        .withColumn("place", monotonically_increasing_id())
        .withColumns(bounds)
    )


def _mark_duplicate_runs(
    lines: DataFrame, intervals: DataFrame, min_lines: int
) -> DataFrame:
    """Mark the start of each duplicate run with `reaches`, a lower bound on its exclusive end.

    A suffix belongs to one interval at each depth up to its length. It is a duplicate at that depth
    unless it is the interval's first occurrence. A first occurrence at one depth is also the first
    at all greater depths.
    """
    first_occurrences = intervals.groupBy(col("first_place").alias("place"))
    joined = lines.join(
        first_occurrences.agg(F.min("depth").alias("first_from")), "place", "left"
    )
    position = col("place")
    first_occurrence_depth = col("first_from")
    is_duplicate_run = (
        position + min_lines <= col("end")
    ) & first_occurrence_depth.isNull()
    is_duplicate_line = col("is_long") & ~first_occurrence_depth.eqNullSafe(1)
    return joined.withColumn(
        "reaches",
        position + when(is_duplicate_run, min_lines).when(is_duplicate_line, 1),
    )


def _merge_runs(lines: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent duplicate runs into maximal runs."""
    document_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("place")
    return (
        lines.withColumn(
            "covered", F.max("reaches").over(document_window) > col("place")
        )
        .filter("covered")
        .withColumn("run", col("index") - row_number().over(document_window))
        .groupBy(*DOCUMENT_KEY, "run")
        .agg(F.min("number").alias("first_line"), F.max("number").alias("last_line"))
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_list(struct("first_line", "last_line"))).alias("runs"))
    )
