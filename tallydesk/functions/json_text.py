"""Strict validation and lenient casting for JSON from external sources."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?\d+(?:\.\d+)?(?:[eE][-+]?\d+)?"


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one complete JSON object. The result is never null."""
    return _is_single_json_value(text, "{")


def is_json_array(text: Column) -> Column:
    """Check whether the text is exactly one complete JSON array. The result is never null."""
    return _is_single_json_value(text, "[")


def _is_single_json_value(text: Column, opening_char: str) -> Column:
    # Spark's parser stops after the first value and ignores trailing content. Append the text's own hash
    # as a sentinel: the text was fully consumed only if the sentinel is parsed as the very next value.
    sentinel = F.md5(text)
    wrapped = F.concat(F.lit('{"items":['), text, F.lit(',"'), sentinel, F.lit('"]}'))
    parsed = F.from_json(
        wrapped, "items array<string>, broken string", _STRICT_JSON_OPTIONS
    )
    is_valid = F.exists(
        F.array(parsed),
        lambda record: record["broken"].isNull()
        & (F.slice(record["items"], 2, 2) == F.array(sentinel)),
    )
    return F.coalesce(
        F.ltrim(text, F.lit(" \t\r\n")).startswith(opening_char) & is_valid,
        F.lit(False),
    )


def cast_json_value(text: Column, type_name: str) -> Column:
    """Cast a JSON value read as a string to the given type. Return null if it is invalid for that type."""
    if type_name == "bigint":
        return F.regexp_extract(text, r"\A(-?\d+)(?:\.0+)?\z", 1).try_cast("bigint")
    if type_name == "double":
        return F.when(text.rlike(rf"\A{_NUMBER_PATTERN}\z"), text.try_cast("double"))
    if type_name == "boolean":
        return F.when(text.isin("true", "false"), text == "true")
    return text.try_cast(type_name)


def count_numbers(json: Column) -> Column:
    """Count the numeric values in a JSON string at any depth. Return 0 for null."""
    count = F.regexp_count(
        F.regexp_replace(json, _STRING_PATTERN, ""), F.lit(_NUMBER_PATTERN)
    )
    return F.coalesce(count, F.lit(0)).cast("bigint")
