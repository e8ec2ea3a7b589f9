"""String trimming, parsing and regex helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, nullif, regexp_extract

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Strip Unicode whitespace from both ends. Unlike ``trim``, this covers line breaks and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def try_cast_integer(digits: Column, data_type: str = "long") -> Column:
    """Cast ``digits`` to an integer, returning null if the string is empty or overflows ``data_type``."""
    # A failed cast costs a JVM exception, so convert the common empty string to null first.
    return nullif(digits, lit("")).try_cast(data_type)


def extract_integer(text: Column, pattern: str, data_type: str = "long") -> Column:
    """Extract the first capture group of ``pattern`` as an integer; null if unmatched or it overflows ``data_type``."""
    return try_cast_integer(regexp_extract(text, pattern, 1), data_type)


def escape_regex(text: str) -> str:
    """Escape ``text`` so that it matches literally in a Java regular expression."""
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"
