"""Parse and format CSV lines whose columns are defined by each file's own header.

Spark's CSV reader applies one column order to all files in a scan, which silently misaligns
exports with reordered headers. Fields may be double-quoted, with inner quotes escaped by doubling,
but multiline fields are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
)


def strip_bom(text: Column) -> Column:
    return when(text.startswith("\N{BYTE ORDER MARK}"), substr(text, lit(2))).otherwise(
        text
    )


def split_lines(text: Column) -> Column:
    """Split a file's contents into non-empty lines."""
    return array_remove(split(strip_bom(text), r"\r?\n|\r\z"), "")


def split_fields(line: Column, separator: str) -> Column:
    """Split a line into fields, preserving their quotes."""
    escaped_sep = re.escape(separator)
    field_pattern = rf'("[^"]*+(?:""[^"]*+)*+"|[^{escaped_sep}]*+){escaped_sep}'
    quoted = regexp_extract_all(concat(line, lit(separator)), lit(field_pattern), 1)
    return when(line.contains('"'), quoted).otherwise(split(line, escaped_sep))


def parse_header(line: Column, separator: str) -> Column:
    """Return the column names in a header line, or an empty array if the line is null."""
    return coalesce(transform(split_fields(line, separator), _unquote), array())


def find_column_indexes(header: Column, names: Iterable[str]) -> Column:
    """Return an array with each name's first index in the header, or -1 if it is missing."""
    return array(*((array_position(header, name) - 1).cast("int") for name in names))


def extract_named_fields(
    fields: Column, positions: Column, names: Iterable[str]
) -> dict[str, Column]:
    """Map each name to the unquoted field at its position, or null if it is empty or missing."""

    def parse_field(cell: Column) -> Column:
        return when((cell != "") & (cell != '""'), _unquote(cell))

    return {
        name: parse_field(get(fields, positions[index]))
        for index, name in enumerate(names)
    }


def format_delimited_line(fields: Iterable[Column], separator: str) -> Column:
    """Join string fields into a line, quoting as needed. Nulls become empty fields."""

    def format_field(cell: Column) -> Column:
        quoted = concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
        needs_quotes = cell.rlike(rf'["\r\n{re.escape(separator)}]')
        return coalesce(when(needs_quotes, quoted), cell, lit(""))

    return concat_ws(separator, *map(format_field, fields))


def _unquote(cell: Column) -> Column:
    unquoted = regexp_replace(cell, r'^"|"(")|"\z', "$1")
    return when(cell.startswith('"'), unquoted).otherwise(cell)
