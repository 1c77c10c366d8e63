"""Parsing of small CSV uploads, each stored whole as the `body` of an `export_files` row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    floor,
    format_string,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lastro.functions import delimited
from lastro.operators.ordered import OrderedGroups, get_max_group_rows
from lastro.operators.validation import with_pushdown_barrier
from lastro.sources.layouts import CsvLayout

MAX_ROWS_PER_FILE = 3_000

# Estimated rows per file, used for task sizing.
_TYPICAL_ROWS = 100


def parse_uploads(files: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse the files of the layout's kind into one row of string fields per data line.

    `row_no` numbers a file's data lines from 1. Empty and missing fields are null. A file missing
    a required header produces no rows; `find_rejected_uploads` lists those files.
    """
    return _parse_data_rows(_resolve_column_positions(files, layout), layout)


def numbered_upload_rows(files: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse like `parse_uploads`, adding `entry_no`, a 1-based row number per user across files.

    The running count is computed over files, not rows, and is split across tasks for skewed users.
    """
    max_files = max(get_max_group_rows(files.sparkSession) // _TYPICAL_ROWS, 1)
    user_groups = OrderedGroups.of(
        _resolve_column_positions(files, layout),
        keys=["user_id"],
        order=["file_id"],
        segment=floor(col("file_id") / max_files),
        max_rows=max_files,
        sized_by=files.filter(col("kind") == layout.kind),
    )
    line_count = size("lines").cast("long")
    offsets_df = user_groups.running_sum(rows_through=line_count).rows
    offsets_df = offsets_df.withColumn("rows_before", col("rows_through") - line_count)
    parsed_df = _parse_data_rows(offsets_df, layout, "rows_before")
    return parsed_df.withColumn("entry_no", col("rows_before") + col("row_no")).drop(
        "rows_before"
    )


def find_rejected_uploads(files: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return the files of the layout's kind that lack required headers, with `missing_headers`."""
    return (
        _split_header_and_lines(files, layout)
        .filter(size("missing_headers") > 0)
        .select("file_id", "user_id", "kind", "file_name", "missing_headers")
    )


def pack_uploads(
    df: DataFrame, layout: CsvLayout, order: str, segment: Column
) -> DataFrame:
    """Serialize each user's string rows into CSV files of a layout; the inverse of `parse_uploads`.

    Files are returned as `export_files`-style rows, because a physical file for each of millions
    of users would overload the file system. Users with many rows get multiple files. `order` must
    be unique per user, and `segment` splits it into ranges as required by `OrderedGroups`.
    """
    user_groups = OrderedGroups.of(df, ["user_id"], [order], segment)
    numbered_df = user_groups.running_sum(position=lit(1).cast("long")).rows
    text = delimited.format_delimited_line(
        map(col, layout.columns.values()), layout.separator
    )
    lines_df = numbered_df.select(
        "user_id",
        ceil(col("position") / MAX_ROWS_PER_FILE).alias("part"),
        struct("position", text.alias("text")).alias("line"),
    )
    header = lit(layout.separator.join(layout.columns))
    body = concat_ws("\n", header, sort_array(collect_list("line"))["text"], lit(""))
    return (
        lines_df.groupBy("user_id", "part")
        .agg(body.alias("body"))
        .select(
            xxhash64("user_id", "part").alias("file_id"),
            "user_id",
            lit(layout.kind).alias("kind"),
            format_string(f"{layout.kind}_%d.csv", "part").alias("file_name"),
            "body",
        )
    )


def _split_header_and_lines(files: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return each file with its data `lines`, `header` and `missing_headers`."""
    matching_files = files.filter(col("kind") == layout.kind)
    split_df = matching_files.withColumn(
        "lines", delimited.split_lines(coalesce("body", lit("")))
    )
    if layout.has_header:
        header = delimited.parse_header(get("lines", 0), layout.separator)
        lines = F.slice("lines", 2, size("lines"))
    else:
        header = lit(list(layout.columns))
        lines = col("lines")
    parsed_df = with_pushdown_barrier(split_df, {"header": header, "lines": lines})
    return parsed_df.withColumn(
        "missing_headers", array_except(lit(layout.required), "header")
    )


def _resolve_column_positions(files: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return each file's data lines (empty if rejected) and the positions of the layout columns."""
    has_required_headers = size("missing_headers") == 0
    return _split_header_and_lines(files, layout).select(
        "file_id",
        "user_id",
        when(has_required_headers, col("lines")).otherwise(array()).alias("lines"),
        delimited.find_column_indexes(col("header"), layout.columns).alias("positions"),
    )


def _parse_data_rows(
    files: DataFrame, layout: CsvLayout, *extra_cols: str
) -> DataFrame:
    lines_df = files.select("*", posexplode("lines").alias("line_index", "line"))
    fields_df = lines_df.withColumn(
        "cells", delimited.split_fields(col("line"), layout.separator)
    )
    values = delimited.extract_named_fields(
        col("cells"), col("positions"), layout.columns.values()
    )
    row_no = (col("line_index") + 1).alias("row_no")
    return with_pushdown_barrier(fields_df, values).select(
        "file_id", row_no, "user_id", *extra_cols, *values
    )
