"""Read a directory of CSV exports in which every file has its own header.

Spark's CSV reader applies the first file's header to all files, and reports neither a record's
position nor its field count. Log ordering and validation need per-file headers, positions and field
counts, so files are read as text and parsed with built-in string functions, entirely in the JVM.

The dialect is RFC 4180 in UTF-8: quoted fields may contain commas, line breaks and doubled quotes,
and lines end in LF or CRLF. A leading byte-order mark and empty lines are ignored.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_position,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    count_if,
    get,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
)

from gradecast import storage
from gradecast.operators.frames import union_all
from gradecast.operators.joins import BROADCAST_ROWS, broadcast_if_few
from gradecast.operators.ordering import with_running_total
from gradecast.sources.listing import (
    decode_file_name,
    extract_file_ids,
    list_files,
    assign_sequential_file_ids,
)

# Files up to this size are read whole by a single task. Larger files are split across tasks.
WHOLE_FILE_BYTES = 64 * 2**20

# Field values parsed as null, whether quoted or not.
NULL_WORDS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None")

# Possessive quantifiers keep matching linear and non-recursive, regardless of field length.
_RECORD = r'(?:[^"\r\n]++|"[^"]*+"?+|\r(?!\n|\z))++'
_FIELD_AFTER_COMMA = r',((?:"[^"]*+")*+[^,]*+)'


@dataclass(frozen=True)
class CsvFiles:
    """Paths to CSV exports, with a checkpointed `listing` of their names, sizes and IDs."""

    paths: Sequence[str]
    listing: DataFrame

    @classmethod
    def at(cls, spark: SparkSession, path: str, id_pattern: str | None = None) -> Self:
        """List the exports at `path`, which may be a directory or a single file.

        IDs are assigned in file name order, or extracted from the name with `id_pattern`. Either
        way, `file_id` must increase in export order.
        """
        files = list_files(spark, path)
        listing = (
            extract_file_ids(files, id_pattern)
            if id_pattern
            else assign_sequential_file_ids(files)
        )
        return cls([path], storage.checkpoint(listing))

    def text(self, large: bool) -> DataFrame:
        """Read either the large files by line or the small files whole. Others are not opened."""
        options = {"lineSep": "\n"} if large else {"wholetext": True}
        reader = self.listing.sparkSession.read
        text_df = reader.text(list(self.paths), pathGlobFilter="*.csv", **options)
        return text_df.filter(
            (col("_metadata.file_size") > WHOLE_FILE_BYTES) == large
        ).select(
            decode_file_name("_metadata.file_name"),
            col("_metadata.file_block_start").alias("block"),
            "value",
        )


def read_records(files: CsvFiles, columns: Sequence[str]) -> DataFrame:
    """Return one row per record, resolving `columns` against each file's own header.

    The result has `file_id`, `file_name`, `name_fault`, `record_no`, the record's `text` and raw
    `fields`, the `header_width`, the `positions` of the requested columns in the header, and those
    columns as strings. Every file has a header row with `record_no` 0, even if it is empty or is
    skipped because of an invalid name.
    """
    file_cols = ["file_id", "file_name", "name_fault"]
    is_readable = (col("size") > 0) & isnull("name_fault")
    is_large = is_readable & (col("size") > WHOLE_FILE_BYTES)
    [(file_count, large_count)] = files.listing.agg(
        count("*"), count_if(is_large)
    ).collect()
    readable_df = files.listing.filter(is_readable).select(*file_cols)
    readable_df = (
        broadcast(readable_df) if file_count <= BROADCAST_ROWS else readable_df
    )
    contents = (
        files.text(large=False)
        .join(readable_df, "file_name")
        .select(*file_cols, "value")
    )
    skipped_df = files.listing.filter(~is_readable).select(*file_cols, lit(""))
    record_dfs = [_records_from_contents(contents.union(skipped_df), columns)]
    if large_count:
        lines = (
            files.text(large=True)
            .join(readable_df, "file_name")
            .drop("file_name", "name_fault")
        )
        headers = files.listing.filter(is_large).select(
            *file_cols, lit(0).alias("record_no")
        )
        record_dfs.append(_join_headers(_records_from_lines(lines), headers, columns))
    records = union_all(record_dfs).withColumn("fields", _split_fields(col("text")))
    raw_df = records.withColumns(
        {name: get("fields", col("positions")[name]) for name in columns}
    )
    return raw_df.withColumns({name: parse_field(col(name)) for name in columns})


def parse_field(field: Column) -> Column:
    """Unquote a raw field, returning null if it is missing or matches a null marker."""
    null_markers = [*NULL_WORDS, *(f'"{marker}"' for marker in NULL_WORDS)]
    return when(~field.isin(null_markers), _unquote(field))


def _records_from_contents(contents: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Split whole-file contents into records without a shuffle."""
    text = col("value")
    text = when(text.startswith("\ufeff"), substr(text, lit(2))).otherwise(text)
    return (
        contents.withColumn("records", regexp_extract_all(text, lit(_RECORD), 0))
        .drop("value")
        .transform(_bind_header, get("records", 0), columns)
        .select("*", posexplode_outer("records").alias("record_no", "text"))
        .withColumn("record_no", zeroifnull("record_no").cast("bigint"))
        .drop("records")
    )


def _records_from_lines(lines: DataFrame) -> DataFrame:
    """Reassemble records from lines. A line after an odd number of quotes is a continuation."""
    value = col("value")
    window_keys = (["file_id"], ["block", "line"])
    lines = storage.checkpoint(lines.withColumn("line", monotonically_increasing_id()))
    quote_count = octet_length(value) - octet_length(replace(value, lit('"')))
    lines = storage.checkpoint(
        with_running_total(lines, *window_keys, quote_count)
        .select(*lines.columns, (1 - col("total_before") % 2).alias("starts"))
        .filter((col("starts") == 0) | ~value.isin("", "\r"))
    )
    sorted_lines = sort_array(collect_list(struct("block", "line", value)))["value"]
    return storage.checkpoint(
        with_running_total(lines, *window_keys, col("starts"))
        .groupBy(
            "file_id", (col("total_before") + col("starts") - 1).alias("record_no")
        )
        .agg(regexp_replace(array_join(sorted_lines, "\n"), r"\r\z", "").alias("text"))
    )


def _join_headers(
    records: DataFrame, header_keys: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join records from large files to their header layout. A blank file gets a null header."""
    is_header = col("record_no") == 0
    headers = header_keys.join(
        records.filter(is_header), ["file_id", "record_no"], "left"
    )
    headers = storage.checkpoint(_bind_header(headers, col("text"), columns))
    layouts = broadcast_if_few(headers.drop("record_no", "text"))
    return records.filter(~is_header).join(layouts, "file_id").unionByName(headers)


def _bind_header(files: DataFrame, header: Column, columns: Sequence[str]) -> DataFrame:
    """Add `header_width` and the zero-based `positions` of `columns` (-1 if missing)."""
    positions = (
        (array_position("names", name) - 1).cast("int").alias(name) for name in columns
    )
    return (
        files.withColumn("names", transform(_split_fields(header), _unquote))
        .withColumns({"header_width": size("names"), "positions": struct(*positions)})
        .drop("names")
    )


def _split_fields(record: Column) -> Column:
    matches = regexp_extract_all(concat(lit(","), record), lit(_FIELD_AFTER_COMMA), 1)
    return when(record.contains('"'), matches).otherwise(split(record, ","))


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
