"""Validate and parse doubles. Spark sorts NaN above infinity, so an unfiltered NaN would rank first."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from peerscreen.functions.text import WHITE_SPACE, strip

_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def positive_or_null(value: Column) -> Column:
    """Return ``value`` if it is finite and positive, otherwise null."""
    return when((value > 0) & (value < math.inf), value)


def parse_decimal(text: Column) -> Column:
    """Parse decimal or scientific notation as a double, returning null for any other input.

    A plain cast would also accept Java-specific literals such as ``1d`` and ``0x1p3``.
    """
    is_decimal = text.rlike(
        rf"\A(?:{_DECIMAL_PATTERN}|[{WHITE_SPACE}]*+{_DECIMAL_PATTERN}[{WHITE_SPACE}]*+)\z"
    )
    return when(is_decimal, strip(text).cast("double"))
