"""String trimming and conversion of exchange codes to provider tickers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, concat, lit, octet_length, substring, when

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The provider's ticker suffix for the default exchange.
EXCHANGE_SUFFIX = ".AX"


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` removes only ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def trim_bytes(text: Column, leading: Column | int, trailing: Column | int) -> Column:
    """Trim a known number of bytes from each end, avoiding the character scan of a string ``substring``."""
    length = octet_length(text) - leading - trailing
    return substring(text.cast("binary"), leading + 1, length).cast("string")


def to_provider_ticker(code: Column, suffix: str = EXCHANGE_SUFFIX) -> Column:
    """Trim the exchange code and append ``suffix``, unless a dot indicates that it already has one."""
    return concat(strip(code), when(code.contains("."), "").otherwise(suffix))
