"""Parse user-selected ids from a JSON object such as ``{"CustomerID": ["007", 12]}``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    coalesce,
    concat,
    flatten,
    from_json,
    get,
    lit,
    map_contains_key,
    map_entries,
    nullif,
    regexp_replace,
    substr,
    transform,
    when,
)

from metercast.functions.text import matches

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_NONZERO_INTEGER = r"-?[1-9][0-9]*"
_STRING_TAG = "s"


def _parse_json_entries(text: Column) -> Column:
    """Parse a JSON object into (key, value) string pairs; null unless the input is exactly one valid object.

    ``from_json`` parses 0 and "0" to the same string, so every string is tagged with a prefix first. It also
    ignores trailing content, so the input is only accepted if a sentinel appended after it is parsed too.
    """
    tagged = regexp_replace(text, _JSON_STRING, f'"{_STRING_TAG}$1"')
    with_sentinel = concat(lit("["), tagged, lit(',{"end":""}]'))
    objects = from_json(
        with_sentinel, "array<map<string,string>>", _STRICT_JSON_OPTIONS
    )
    return when(map_contains_key(get(objects, 1), "end"), map_entries(get(objects, 0)))


def _deduplicate_keys(entries: Column) -> Column:
    return aggregate(
        entries,
        array().cast("array<struct<key:string,value:string>>"),
        lambda acc, entry: array_append(
            F.filter(acc, lambda existing: existing.key != entry.key), entry
        ),
    )


def _decode_element(element: Column) -> Column:
    text = nullif(substr(element, lit(len(_STRING_TAG) + 1)), lit(""))
    return when(element.startswith(_STRING_TAG), text).when(
        matches(element, _NONZERO_INTEGER), element
    )


def listed_items(text: Column, key: str | None = None) -> Column:
    """Extract the distinct items from the JSON array under ``key``, or from all arrays if ``key`` is None.

    Non-empty strings and non-zero integers are returned as strings. Other elements and non-array values are
    ignored, and invalid JSON gives an empty array. For duplicate keys, the last value is used.
    """
    array_entries = F.filter(
        _deduplicate_keys(_parse_json_entries(text)),
        lambda entry: entry.value.startswith("["),
    )
    if key is not None:
        array_entries = F.filter(
            array_entries, lambda entry: entry.key == _STRING_TAG + key
        )
    elements = flatten(
        transform(
            array_entries,
            lambda entry: from_json(entry.value, "array<string>", _STRICT_JSON_OPTIONS),
        )
    )
    return coalesce(
        array_distinct(array_compact(transform(elements, _decode_element))), array()
    )
