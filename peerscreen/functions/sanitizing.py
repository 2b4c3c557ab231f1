"""Sanitize payloads into strict JSON by replacing NaN and infinite values with null.

This covers unquoted literals, overflowing numbers and strings such as ``"NaN"``, at any depth. The
text is split on these values and rejoined, so all other content is preserved verbatim.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    flatten,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    transform,
    try_parse_json,
    when,
)

from peerscreen.functions.json_text import (
    STRING_PATTERN,
    extract_array_elements,
    members,
    object_or_empty,
    tag_strings,
)
from peerscreen.functions.text import WHITE_SPACE, strip


def _build_escape_aware_pattern(word: str) -> str:
    """Build a regex matching ``word`` inside a JSON string, where any character may be a ``\\u`` escape."""
    return "".join(rf"(?:[{c}]|\\u(?:{ord(c):04x}|{ord(c.upper()):04x}))" for c in word)


# Non-finite literals: nan, and inf or infinity with an optional sign.
_NON_FINITE_WORD_PATTERN = f"{_build_escape_aware_pattern('nan')}|(?:{_build_escape_aware_pattern('+')}|{_build_escape_aware_pattern('-')})?(?:{_build_escape_aware_pattern('inf')}|{_build_escape_aware_pattern('infinity')})"
_ESCAPED_SPACES = "|".join(f"{ord(c):04x}" for c in WHITE_SPACE)
_PADDING_PATTERN = rf"(?:[{WHITE_SPACE}]|\\[tnfr]|\\u(?:{_ESCAPED_SPACES}))*+"
# A quoted non-finite literal, ignoring case and padding. Keys (followed by a colon) are excluded.
_NON_FINITE_STRING_PATTERN = rf'"(?i:{_PADDING_PATTERN}(?:{_NON_FINITE_WORD_PATTERN}){_PADDING_PATTERN})"(?!\s*+:)'
# Without an exponent, a number needs 309 digits to overflow a double.
_LARGE_NUMBER_PATTERN = r"-?\d(?:[\d.]*+[eE][+-]?\d++|\d{308}[\d.]*+)"
_NON_FINITE_CANDIDATE_PATTERN = (
    f"{_NON_FINITE_STRING_PATTERN}|NaN|-?Infinity|{_LARGE_NUMBER_PATTERN}"
)

# Fast path: most strings and numbers can be ruled out as candidates without lookaheads.
_FAST_PATH_PATTERN = r'"[A-HJ-MO-Za-hj-mo-z][^"\\]*+"[:, ]*+|-?\d[\d.]{0,99}+[,}\]] ?+'
_SAFE_TOKEN_PATTERN = rf'{_FAST_PATH_PATTERN}|[^"\dNI-]++|(?!{_NON_FINITE_STRING_PATTERN}){STRING_PATTERN}|(?!{_LARGE_NUMBER_PATTERN})-?\d[\d.]*+'


def sanitize(text: Column) -> Column:
    """Return a strict JSON object with non-finite values replaced by null, or ``{}`` for invalid input."""
    return join_json_fragments(split_on_non_finite(text))


def split_on_non_finite(text: Column) -> Column:
    """Split JSON into fragments, with a null for each non-finite value. Clean input yields one fragment."""

    def nullify_non_finite(fragment: Column) -> Column:
        # Only a non-finite candidate can start with a quote, a letter, a digit or a minus sign.
        overflows = when(
            fragment.rlike(r"\A[\d-]"), F.abs(fragment.try_cast("double")) == math.inf
        )
        return when(~coalesce(overflows, fragment.rlike(r'\A["NI]')), fragment)

    fragments = regexp_extract_all(
        object_or_empty(text),
        lit(f"(?:{_SAFE_TOKEN_PATTERN})++|{_NON_FINITE_CANDIDATE_PATTERN}"),
        0,
    )
    return transform(fragments, nullify_non_finite)


def join_json_fragments(fragments: Column) -> Column:
    """Join the fragments from ``split_on_non_finite`` into a strict JSON string."""
    return array_join(fragments, "", "null")


def count_nulled(fragments: Column) -> Column:
    """Count the values nulled by ``split_on_non_finite``, excluding any overridden by a duplicate key."""
    null_count = size(fragments) - size(array_compact(fragments))
    keys_are_unique = try_parse_json(join_json_fragments(fragments)).isNotNull()
    return (
        when((null_count == 0) | keys_are_unique, null_count)
        .otherwise(_count_effective_nulls(fragments))
        .cast("long")
    )


def _count_effective_nulls(fragments: Column) -> Column:
    """Replace null fragments with untagged placeholders, flatten each nesting level, and count those remaining."""
    text = strip(array_join(transform(fragments, tag_strings), "", '"gap"'))

    def unnest(value: Column) -> Column:
        return (
            when(value.startswith("{"), members(value)["value"])
            .when(value.startswith("["), extract_array_elements(value))
            .otherwise(array(value))
        )

    levels = sequence(lit(1), regexp_count(text, lit(r"[{\[]")))
    leaves = aggregate(
        levels, array(text), lambda values, _: flatten(transform(values, unnest))
    )
    return size(F.filter(leaves, lambda leaf: leaf == "gap"))
