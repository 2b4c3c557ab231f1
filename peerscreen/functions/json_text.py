"""Strict parsing of JSON objects whose schema is not known in advance.

Input is *valid* if the entire string is a single JSON object. Unquoted ``NaN``, ``Infinity`` and
``-Infinity`` are accepted as numbers, and duplicate keys resolve to the last value. These rules apply
regardless of nesting depth or the length of keys, strings and numbers.
"""

from __future__ import annotations

import math
import secrets
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    concat,
    expr,
    from_json,
    json_object_keys,
    lit,
    map_entries,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    size,
    struct,
    to_json,
    transform,
    when,
)

from peerscreen.functions.numbers import parse_decimal
from peerscreen.functions.text import trim_bytes

EMPTY_OBJECT = "{}"

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
STRING_PATTERN = f'"{_STRING_BODY_PATTERN}"'

_UNLIMITED_PARSER_OPTIONS = dict.fromkeys(
    ["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)
)
_STRICT_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "corrupt",
    **_UNLIMITED_PARSER_OPTIONS,
}
# The only limit in Spark's JSON parser that is not configurable.
_MAX_KEY_LENGTH = 50_000
_STRING_TAG = "$"
# Sentinel key appended during parsing. Randomized so that input data cannot spoof it.
_END_SENTINEL = f"end_{secrets.token_hex(6)}"


def is_valid_object(text: Column) -> Column:
    """Check whether the entire string is a single JSON object. Returns false for null."""
    return _parse_values(text, (), "string").isNotNull()


def object_or_empty(text: Column) -> Column:
    """Return ``text`` unchanged if it is a valid JSON object, otherwise ``{}``."""
    return when(is_valid_object(text), text).otherwise(EMPTY_OBJECT)


def extract_raw_values(text: Column, keys: Sequence[str]) -> Column:
    """Extract the values of top-level ``keys`` as an array, or return null for invalid input.

    Missing keys yield null. Decode strings with ``string_value``; other values are returned as JSON text.
    """
    return _parse_values(text, keys, "string", prepare=tag_strings)


def string_value(raw: Column) -> Column:
    """Return the untagged content of an ``extract_raw_values`` element, or null if it is not a string."""
    return when(raw.startswith(_STRING_TAG), trim_bytes(raw, len(_STRING_TAG), 0))


def extract_numbers(text: Column, keys: Sequence[str]) -> Column:
    """Extract the values of top-level ``keys`` as an array of doubles, or return null for invalid input.

    Numbers, decimal strings and booleans are converted. Missing keys and JSON nulls yield null, and
    any other value yields NaN. Most payloads contain plain numbers and need one fast parse; only
    the rest are parsed again as strings.
    """
    return coalesce(
        _parse_values(text, keys, "double"),
        transform(extract_raw_values(text, keys), number_value),
    )


def number_value(raw: Column) -> Column:
    """Convert an ``extract_raw_values`` element to a double, using the rules of ``extract_numbers``."""
    decimal = parse_decimal(coalesce(string_value(raw), raw))
    fallback = (
        when(raw == "true", 1.0)
        .when(raw == "false", 0.0)
        .when(raw.isNotNull(), math.nan)
    )
    return coalesce(decimal, fallback)


def members(valid_json: Column) -> Column:
    """Return the top-level ``(key, value)`` pairs of a valid JSON object, with values as unescaped text."""

    def deduplicate_keys(entries: Column) -> Column:
        keys = entries["key"]
        deduped = F.filter(
            entries,
            lambda entry, i: ~array_contains(
                F.slice(keys, i + 2, size(keys)), entry["key"]
            ),
        )
        return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
            deduped
        )

    return _let(_parse_entries(valid_json), deduplicate_keys)


def extract_array_elements(array: Column) -> Column:
    """Return the elements of a valid JSON array as unescaped text."""
    return coalesce(
        from_json(array, "array<string>", _UNLIMITED_PARSER_OPTIONS),
        transform(_tokenize_items(array), _decode_tokens),
    )


def count_keys(valid_json: Column) -> Column:
    """Count the distinct top-level keys of a valid JSON object."""
    # json_object_keys is faster because it skips values, but returns null on an unquoted NaN.
    return size(
        array_distinct(
            coalesce(json_object_keys(valid_json), _parse_entries(valid_json)["key"])
        )
    ).cast("long")


def type_name(raw: Column) -> Column:
    """Return the JSON type name of a value parsed from ``tag_strings`` output."""
    return (
        when(raw.isNull(), "null")
        .when(raw.startswith(_STRING_TAG), "string")
        .when(raw.startswith("{"), "object")
        .when(raw.startswith("["), "array")
        .when(raw.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def typed_keys(valid_json: Column) -> Column:
    """Return ``(key, type)`` for each top-level member of a valid object, using JSON type names."""

    def to_typed_key(member: Column) -> Column:
        return struct(
            member["key"].alias("key"), type_name(member["value"]).alias("type")
        )

    return transform(members(tag_strings(valid_json)), to_typed_key)


def shape(valid_json: Column) -> Column:
    """Mask string and number contents in a valid JSON object with 0, preserving keys and types."""
    prefix_pattern = rf'\G(?<kept>(?:[^"\d]++|{STRING_PATTERN}\s*+:)*+)'
    value_pattern = rf'(?:(?<quote>"){_STRING_BODY_PATTERN}"|\d[\d.eE+-]*+)'
    return regexp_replace(
        valid_json, prefix_pattern + value_pattern, "${kept}${quote}0${quote}"
    )


def tag_strings(text: Column) -> Column:
    """Prefix every string value with a tag, so ``"true"`` and ``true`` stay distinct when parsed as strings."""
    prefix_pattern = rf'\G(?:[^"]++|{STRING_PATTERN}\s*+:)*+"'
    return regexp_replace(
        text, f'({prefix_pattern})({_STRING_BODY_PATTERN}")', rf"$1\{_STRING_TAG}$2"
    )


def encode(value: Column) -> Column:
    """Serialize a struct or map to JSON, keeping null fields and using ISO 8601 for dates and timestamps."""
    options = {
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    }
    return to_json(value, options)


def _parse_values(
    text: Column,
    keys: Sequence[str],
    value_type: str,
    prepare: Callable[[Column], Column] | None = None,
) -> Column:
    """Parse the values of ``keys`` into an array; return null on invalid input or a ``value_type`` mismatch.

    ``from_json`` ignores content after the first object and returns partial results for malformed ones.
    To detect both, a sentinel key is inserted before the last brace and must appear in the parsed object.
    """
    trimmed = when(text.endswith("}"), text).otherwise(btrim(text, lit(" \t\r\n")))
    suffix = when(text.contains('"'), f',"{_END_SENTINEL}":0}}').otherwise(
        f'"{_END_SENTINEL}":0}}'
    )
    with_sentinel = _let(
        when(trimmed.endswith("}"), concat(trim_bytes(trimmed, 0, 1), suffix)),
        _blank_long_keys,
    )
    schema = ", ".join(
        [
            *(f"`{key}` {value_type}" for key in keys),
            f"{_END_SENTINEL} int",
            "corrupt string",
        ]
    )

    def extract_if_valid(parsed: Column) -> Column:
        is_valid = (
            parsed["corrupt"].isNull()
            & parsed[_END_SENTINEL].isNotNull()
            & ~_has_unsupported_infinity(text)
        )
        return when(is_valid, F.array(*[parsed[key] for key in keys]))

    return _let(
        from_json(
            prepare(with_sentinel) if prepare else with_sentinel,
            schema,
            _STRICT_PARSER_OPTIONS,
        ),
        extract_if_valid,
    )


def _blank_long_keys(text: Column) -> Column:
    """Replace well-formed keys that are too long for the parser with ``""``. Such keys are never looked up."""
    long_key = rf'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{{XDigit}}{{4}}){{{_MAX_KEY_LENGTH},}}+"(?=\s*+:)'
    blanked = regexp_replace(
        text, rf'\G((?:[^"]++|(?!{long_key}){STRING_PATTERN})*+){long_key}', '$1""'
    )
    return when(octet_length(text) > _MAX_KEY_LENGTH, blanked).otherwise(text)


def _parse_entries(valid_json: Column) -> Column:
    """Parse top-level ``(key, value)`` pairs like ``members``, but keep duplicate keys."""

    def parse_entry(tokens: Column) -> Column:
        key = F.slice(tokens, 1, 1)
        value = F.slice(tokens, 2, size(tokens))
        return struct(
            _decode_tokens(key).alias("key"), _decode_tokens(value).alias("value")
        )

    parsed = map_entries(
        from_json(valid_json, "map<string, string>", _UNLIMITED_PARSER_OPTIONS)
    )
    return coalesce(parsed, transform(_tokenize_items(valid_json), parse_entry))


def _tokenize_items(container: Column) -> Column:
    """Tokenize each top-level item of a valid, non-empty object or array by tracking bracket depth.

    This is the slow fallback for rare inputs that exceed the parser's key length or nesting limits.
    """

    def track_boundaries(state: Column, token: Column) -> Column:
        opens = token.isin("{", "[").cast("int")
        closes = token.isin("}", "]").cast("int")
        depth = state["depth"] + opens - closes
        position = state["place"] + 1
        is_boundary = (depth == 0) | (depth == 1) & (token == ",")
        boundaries = when(is_boundary, array_append(state["cuts"], position)).otherwise(
            state["cuts"]
        )
        return struct(
            depth.alias("depth"), position.alias("place"), boundaries.alias("cuts")
        )

    def split_items(tokens: Column) -> Column:
        def slice_at_boundaries(state: Column) -> Column:
            boundaries = state["cuts"]
            ends = F.slice(state["cuts"], 2, size(state["cuts"]))
            return transform(
                ends,
                lambda end, i: F.slice(
                    tokens, boundaries[i] + 1, end - boundaries[i] - 1
                ),
            )

        initial_state = expr("named_struct('depth', 0, 'place', 0, 'cuts', array(1))")
        return aggregate(tokens, initial_state, track_boundaries, slice_at_boundaries)

    return _let(
        regexp_extract_all(
            container,
            lit(rf"{STRING_PATTERN}(?:\s*+:)?|[\[\]{{}},]|[^\s\[\]{{}},]++"),
            0,
        ),
        split_items,
    )


def _decode_tokens(tokens: Column) -> Column:
    """Decode a key or value as the parser would: unescape strings, map null to null, keep the rest as text."""
    content = from_json(
        concat(lit("["), rtrim(tokens[0], lit(":")), lit("]")),
        "array<string>",
        _UNLIMITED_PARSER_OPTIONS,
    )
    return when(tokens[0].startswith('"'), content[0]).when(
        tokens[0] != "null", array_join(tokens, "")
    )


def _has_unsupported_infinity(text: Column) -> Column:
    """Check for an unquoted ``+INF``, ``-INF`` or ``+Infinity``, which Spark's parser would accept."""
    is_clean = text.rlike(rf'\A(?:[^"+-]++|{STRING_PATTERN}|-(?!IN)|\+(?!I))*+\z')
    return (text.contains("+I") | text.contains("-IN")) & ~is_clean


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how often ``func`` references it."""
    return transform(F.array(value), func)[0]
