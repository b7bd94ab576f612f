"""Strict JSON object parsing, and serialisation with placeholders for missing values."""

import uuid
from collections.abc import Callable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    reverse,
    rint,
    size,
    struct,
    substr,
    to_json,
    transform,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import StructType

from wickline.functions.columns import ColumnOrName, as_column, first_matching_label

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+")'

# The sentinel field name is random so that input data cannot spoof it.
_SENTINEL = f"seal_{uuid.uuid4().hex[:12]}"

# In valid JSON a quote after a letter or digit closes a string, so if a colon follows, it ends a field name.
_FIELD_NAME_END = r'\w":'
_PLAIN_TEXT = r'[^"\\\x00-\x1f]++'
_PLAIN_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?=[,}])"

# Below this magnitude a double has enough precision to detect a fractional part in the source number.
_SAFE_INTEGER_LIMIT = 2.0**40


def utf8_text(payload: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return try_validate_utf8(as_column(payload).cast("string"))


def parse_json_object(text: ColumnOrName, schema_ddl: str) -> Column:
    """Parse exactly one JSON object into a struct matching `schema_ddl`; return null for any other input.

    A field of the wrong type becomes null without affecting the others. Spark handles a malformed string the same
    way and keeps parsing, so string literals are also validated whenever a field is null.
    """

    def extract_valid_object(parsed: Column) -> Column:
        record = get(parsed, 0)
        is_complete = reduce(
            and_,
            (record[name].isNotNull() for name in StructType.fromDDL(schema_ddl).names),
        )
        return when(
            _is_single_json_value(parsed) & (is_complete | _has_valid_strings(text)),
            record.dropFields(_SENTINEL),
        )

    return _evaluate_once(
        _parse_with_sentinel(text, f"struct<{schema_ddl}, {_SENTINEL} string>"),
        extract_valid_object,
    )


def is_plain_object(text: ColumnOrName, first_field: str) -> Column:
    """Check whether `text` is a JSON object that starts with `first_field` and has only numbers and unescaped strings.

    This fast path matches nearly all lines and is several times faster than a parser, so only the rest need parsing.
    """
    value_pattern = f': ?(?:"{_PLAIN_TEXT}"|{_PLAIN_NUMBER})'
    return coalesce(
        as_column(text).rlike(
            rf'^\{{"{first_field}"{value_pattern}(?:, ?"\w++"{value_pattern})*+\}}\z'
        ),
        lit(False),
    )


def json_integer(text: ColumnOrName, field: str, double_value: Column) -> Column:
    """Convert a field parsed as a double to a bigint; return null unless it is integral, like 10 or 10.0.

    A double cannot represent large integers exactly, so those rare values are reparsed from the JSON as decimals.
    """
    decimal_value = from_json(text, f"{field} decimal(38,19)", _STRICT_JSON_OPTIONS)[
        field
    ]
    from_decimal = when(decimal_value % 1 == 0, decimal_value.try_cast("bigint"))
    from_double = when(double_value == rint(double_value), double_value.cast("bigint"))
    return when(F.abs(double_value) >= _SAFE_INTEGER_LIMIT, from_decimal).otherwise(
        from_double
    )


def json_skeleton(text: ColumnOrName) -> Column:
    """Replace plain numbers and strings with 0 or "0", preserving JSON validity, field names and value types.

    Millions of messages share only a few skeletons, so these can be counted first and inspected once each.
    """
    value_pattern = (
        f'(?<name>{_FIELD_NAME_END} ?)(?:(?<quote>"){_PLAIN_TEXT}"|{_PLAIN_NUMBER})'
    )
    return regexp_replace(text, value_pattern, "${name}${quote}0${quote}")


def json_field_types(text: ColumnOrName) -> Column:
    """Return a JSON object's top-level fields as an array of (field_name, value_kind); null for any other input.

    For duplicate field names, the last value is used.
    """
    return transform(
        _evaluate_once(_parse_tagged_members(text), _deduplicate_members),
        lambda member: struct(
            _field_name(member), _json_value_type(member["value"]).alias("value_kind")
        ),
    )


def json_members(text: ColumnOrName) -> Column:
    """Return a JSON object's top-level members in order, as an array of (field_name, value); null for any other input.

    String values are unquoted, nulls stay null, and all other values are returned as JSON text.
    """

    def strip_tags(value: Column) -> Column:
        untagged_json = regexp_replace(
            value, _STRING_TOKEN.replace('"', '"s', 1), '"$1'
        )
        return (
            when(value.startswith("s"), substr(value, lit(2)))
            .otherwise(untagged_json)
            .alias("value")
        )

    return transform(
        _parse_tagged_members(text),
        lambda member: struct(_field_name(member), strip_tags(member["value"])),
    )


def to_json_object(
    fields: Mapping[str, Column], nulls_as_empty: bool = False
) -> Column:
    """Serialise `fields` as a JSON object, writing nulls as null or optionally "". Names must use word characters."""
    text = to_json(
        struct(*[value.alias(name) for name, value in fields.items()]),
        {"ignoreNullFields": "false"},
    )
    return (
        regexp_replace(text, f"null(?<={_FIELD_NAME_END}null)", '""')
        if nulls_as_empty
        else text
    )


def _parse_tagged_members(text: ColumnOrName) -> Column:
    """Parse an object's members as text, first prefixing every string with 's' to distinguish "12" from 12."""
    parsed = _parse_with_sentinel(
        regexp_replace(text, _STRING_TOKEN, '"s$1'), "map<string, string>"
    )
    return _evaluate_once(
        parsed,
        lambda objects: when(
            _is_single_json_value(objects), map_entries(get(objects, 0))
        ),
    )


def _field_name(member: Column) -> Column:
    return substr(member["key"], lit(2)).alias("field_name")


def _parse_with_sentinel(text: ColumnOrName, object_type: str) -> Column:
    """Parse `[text, sentinel]`, because `from_json` alone ignores trailing content after the first object."""
    with_sentinel = concat(lit("["), text, lit(f',{{"{_SENTINEL}":""}}]'))
    return from_json(with_sentinel, f"array<{object_type}>", _STRICT_JSON_OPTIONS)


def _is_single_json_value(parsed: Column) -> Column:
    """Check that the sentinel is the second and last element, which means the input was one complete JSON value."""
    return (size(parsed) == 2) & get(parsed, 1)[_SENTINEL].isNotNull()


def _has_valid_strings(text: ColumnOrName) -> Column:
    """Check that every string literal is terminated and has no control characters or invalid escape sequences."""
    escape_pattern = r'\\(?:["\\/bfnrt]|u\p{XDigit}{4})'
    return as_column(text).rlike(
        rf'^(?:[^"]++|"(?:{_PLAIN_TEXT}|{escape_pattern})*+")*+\z'
    )


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating the expensive `expr` only once however often `func` references it."""
    return get(transform(array(expr), func), 0)


def _deduplicate_members(members: Column) -> Column:
    names = members["key"]
    return when(size(array_distinct(names)) == size(members), members).otherwise(
        F.filter(
            members,
            lambda member, i: array_position(reverse(names), member["key"])
            == size(members) - i,
        )
    )


def _json_value_type(value: Column) -> Column:
    type_conditions = {
        "null": value.isNull(),
        "empty_string": value == "s",
        "string": value.startswith("s"),
        "object": value.startswith("{"),
        "array": value.startswith("["),
        "boolean": value.isin("true", "false"),
    }
    return first_matching_label(type_conditions, otherwise="number")
