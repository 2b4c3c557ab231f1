"""Parse a single CSV line into cells according to RFC 4180.

Spark's CSV reader silently repairs malformed quoting and requires the same header in all files. Each
listing file has its own header, and malformed lines must be quarantined rather than repaired.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract_all, replace, when

from peerscreen.functions.text import trim_bytes

_BYTE_ORDER_MARK = "\ufeff"
_QUOTED_CELL_PATTERN = r'"(?:[^"]++|"")*+"'
_CELL_PATTERN = rf'(?:{_QUOTED_CELL_PATTERN}|[^",]*+)'


def strip_bom_and_cr(line: Column) -> Column:
    """Strip a leading byte order mark and a trailing carriage return."""
    bom_length = line.startswith(_BYTE_ORDER_MARK).cast("int") * len(
        _BYTE_ORDER_MARK.encode()
    )
    return trim_bytes(line, bom_length, line.endswith("\r").cast("int"))


def has_valid_quoting(line: Column) -> Column:
    """Check that quotes enclose only whole cells and that embedded quotes are doubled."""
    return ~line.contains('"') | line.rlike(
        rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"
    )


def split_cells(line: Column) -> Column:
    """Split a line into cells, preserving their quotes."""
    return regexp_extract_all(
        concat(line, lit(",")), lit(rf"({_QUOTED_CELL_PATTERN}|[^,]*+),"), 1
    )


def unquote(cell: Column) -> Column:
    """Strip a cell's enclosing quotes and unescape embedded quotes. Assumes valid quoting."""
    content = replace(trim_bytes(cell, 1, 1), lit('""'), lit('"'))
    return when(cell.startswith('"'), content).otherwise(cell)
