"""Strict JSON array parsing, independent of the session configuration."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    create_map,
    from_json,
    get,
    lit,
    map_concat,
    map_entries,
    map_filter,
    regexp_replace,
    sha2,
    to_variant_object,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    zip_with,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'


def parse_json_array(text: Column) -> Column:
    """Parse text into an array of variants, or null unless the entire text is a valid JSON array.

    Spark's parsers stop after the first complete value. To detect trailing content, the text is
    wrapped as `[text, [sentinel]]`, so the sentinel is reached only if nothing follows that value.
    The sentinel is the text's own SHA-256, which the text cannot contain. If an element has
    duplicate keys, the last value is used.
    """
    sentinel = sha2(text, 256)
    wrapped = concat(lit("["), text, lit(',["'), sentinel, lit('"]]'))

    def extract_array(parsed: Column) -> Column:
        is_complete = try_variant_get(parsed, "$[1][0]", "string") == sentinel
        return when(is_complete, try_variant_get(parsed, "$[0]", "array<variant>"))

    def parse_elements(parts: Column) -> Column:
        # Blank out string literals so a string containing JSON is not read as an object or array.
        kinds = from_json(regexp_replace(text, _JSON_STRING, '""'), "array<string>")
        is_complete = get(get(parts, 1), 0) == sentinel
        return when(is_complete, zip_with(get(parts, 0), kinds, _parse_element))

    # By default the fast variant parser rejects any input with a duplicate key, hence the fallback.
    return coalesce(
        transform(array(try_parse_json(wrapped)), extract_array)[0],
        transform(
            array(from_json(wrapped, "array<array<string>>", _STRICT_JSON_OPTIONS)),
            parse_elements,
        )[0],
    )


def _parse_element(text: Column, kind: Column) -> Column:
    """Parse an object or array as a variant; a duplicate key at any depth makes members strings."""
    entries = map_entries(from_json(text, "map<string,string>"))
    empty_map = create_map().cast("map<string,string>")

    def upsert_entry(acc: Column, entry: Column) -> Column:
        other_entries = map_filter(acc, lambda key, _: key != entry["key"])
        return map_concat(other_entries, create_map(entry["key"], entry["value"]))

    as_object = to_variant_object(aggregate(entries, empty_map, upsert_entry))
    as_array = to_variant_object(from_json(text, "array<string>"))
    fallback = when(kind.startswith("{"), as_object).otherwise(as_array)
    return when(kind.rlike(r"^[{\[]"), coalesce(try_parse_json(text), fallback))
