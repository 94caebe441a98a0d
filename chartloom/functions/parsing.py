"""Lenient parsing of numbers, durations, dates and JSON from string columns.

None of these functions raises on malformed input, whether or not ANSI mode is enabled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    concat,
    from_json,
    get,
    isnull,
    lit,
    regexp_extract,
    transform,
    try_add,
    try_multiply,
    when,
)

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating an expensive `expr` once however often it is referenced."""
    return get(transform(array(expr), func), 0)


def parse_json(text: Column | str, schema: str) -> Column:
    """Parse exactly one valid JSON value with the given schema, or return null.

    `from_json` ignores trailing content after the first value. To detect it, the input is wrapped
    in an array with a trailing null sentinel and accepted only if the parser reaches the sentinel.
    """
    wrapped = concat(lit('{"values":['), text, lit(",null]}"))
    parsed = from_json(wrapped, f"values array<{schema}>, corrupt string", _STRICT_JSON)

    def extract_single_value(document: Column) -> Column:
        values = document["values"]
        has_sentinel = (array_size(values) == 2) & isnull(get(values, 1))
        return when(isnull(document["corrupt"]) & has_sentinel, get(values, 0))

    return evaluate_once(parsed, extract_single_value)


def parse_list(text: Column | str) -> Column:
    """Parse a JSON array of strings, returning an empty array for null or invalid input."""
    return coalesce(parse_json(text, "array<string>"), array())


def parse_object(text: Column | str) -> Column:
    """Parse a JSON object into a string map, returning null for any other input."""
    return parse_json(text, "map<string,string>")


def parse_integer(text: Column | str) -> Column:
    """Parse a 64-bit integer with optional sign and surrounding whitespace, or return null."""
    return regexp_extract(text, r"(?U)^\s*([+-]?[0-9]+)\s*\z", 1).try_cast("bigint")


def parse_count(text: Column | str) -> Column:
    """Parse a count from an API response, returning 0 for non-integer input such as "1.2M"."""
    return coalesce(parse_integer(text), lit(0))


def parse_digits(text: Column | str) -> Column:
    """Parse a digits-only string as a 64-bit integer, or return null."""
    return regexp_extract(text, r"^[0-9]+\z", 0).try_cast("bigint")


def _parse_seconds(
    text: Column | str, pattern: str, multipliers: Iterable[int]
) -> Column:
    total = lit(0)
    for group, multiplier in enumerate(multipliers, start=1):
        amount = concat(lit("0"), regexp_extract(text, pattern, group)).try_cast(
            "bigint"
        )
        total = try_add(total, try_multiply(amount, lit(multiplier)))
    return coalesce(total, lit(0))


def short_duration_seconds(duration: Column | str) -> Column:
    """Convert a leading "PT<minutes>M<seconds>S" to seconds. Durations with hours return 0."""
    return _parse_seconds(duration, r"^PT(?:(\d+)M)?(?:(\d+)S)?", (60, 1))


def full_duration_seconds(duration: Column | str) -> Column:
    """Convert an ISO 8601 duration (days, hours, minutes, seconds) to seconds, or 0 if invalid."""
    pattern = r"^P(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?)?\z"
    return _parse_seconds(duration, pattern, (86_400, 3_600, 60, 1))


def parse_date(text: Column | str) -> Column:
    """Parse a strict "YYYY-MM-DD" date from year 1 onwards, or return null."""
    return regexp_extract(text, r"^(?!0000)\d{4}-\d\d-\d\d\z", 0).try_cast("date")


def parse_release_date(text: Column | str) -> Column:
    """Parse like `parse_date`, also accepting "YYYY-MM" and "YYYY" as the period's first day."""
    return regexp_extract(text, r"^(?!0000)\d{4}(?:-\d\d){0,2}\z", 0).try_cast("date")


def count_non_null(columns: Iterable[str]) -> Column:
    """Count the non-null values across the given columns in each row."""
    return F.expr(" + ".join(f"int(`{column}` is not null)" for column in columns))
