"""Strict string parsing, normalization and message templating."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    coalesce,
    concat,
    get,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    translate,
    trim,
    when,
    zip_with,
)

NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_PLACEHOLDER_PATTERN = r"\{([A-Za-z0-9_]+)\}"


def matches(text: Column, pattern: str) -> Column:
    """Return true if the entire string matches ``pattern``; false for null."""
    return coalesce(text.rlike(rf"\A(?:{pattern})\z"), lit(False))


def is_blank(text: Column) -> Column:
    """Return true if the string is null, empty or only ASCII whitespace."""
    return text.isNull() | matches(text, r"\s*")


def trim_to_null(text: Column) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def to_number(text: Column, limit: float) -> Column:
    """Parse a number in decimal or scientific notation; null unless it is valid and its magnitude is below ``limit``.

    A plain cast would also accept ``NaN``, ``inf`` and suffixes such as ``1d``.
    """
    number = text.try_cast("double")
    return when(matches(text, NUMBER_PATTERN) & (F.abs(number) < limit), number)


def to_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if it is invalid."""
    return when(matches(text, _ISO_DATE_PATTERN), text.try_cast("date"))


def lower_case(text: Column) -> Column:
    """Lowercase a string. An ASCII fast path avoids loading the Unicode case tables, which takes seconds per JVM."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, translate(text, ascii_uppercase, ascii_lowercase)).otherwise(
        lower(text)
    )


def normalize_method_name(name: Column) -> Column:
    """Normalize a method name for comparison by lowercasing it and removing spaces."""
    return lower_case(replace(name, lit(" "), lit("")))


def to_printable_ascii(text: Column) -> Column:
    """Remove control characters and non-ASCII characters."""
    return regexp_replace(text, r"[^\x20-\x7E]+", "")


def render_template(template: Column, context: Column) -> Column:
    """Replace each ``{name}`` placeholder with the first non-null value for that name in ``context``.

    ``context`` is an array of (field_name, field_value) structs. Substitution is not recursive, and the
    template is returned unchanged if any placeholder has no value.
    """

    def lookup_value(name: Column) -> Column:
        fields = F.filter(
            context,
            lambda field: (field.field_name == name) & field.field_value.isNotNull(),
        )
        return get(fields, 0).field_value

    values = transform(
        regexp_extract_all(template, lit(_PLACEHOLDER_PATTERN)), lookup_value
    )
    segments = zip_with(
        split(template, _PLACEHOLDER_PATTERN),
        array_append(values, ""),
        lambda a, b: concat(a, b),
    )
    return coalesce(
        aggregate(segments, lit(""), lambda acc, segment: concat(acc, segment)),
        template,
    )
