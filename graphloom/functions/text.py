"""Column expressions for the text conventions shared by every reader.

All of them are built from JVM-side Spark functions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate follower tokens: space, tab, CR, LF, VT and FF.
SPACE_CLASS = r" \t\r\n\x0B\f"
# One follower token: a maximal run of any other characters.
TOKEN_PATTERN = r"[^ \t\r\n\x0B\f]+"
# A signed decimal integer written with ASCII digits only. \z is the absolute
# end of the text; $ would also match before a final line break.
INTEGER_PATTERN = r"^-?[0-9]+\z"
# A decimal number with optional sign, fraction and exponent, or NaN.
DECIMAL_PATTERN = r"^(NaN|[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(c: Column | str) -> Column:
    """Follower tokens of a text field as an array; an empty array for NULL."""
    return F.regexp_extract_all(F.coalesce(_col(c), F.lit("")), F.lit(TOKEN_PATTERN), 0)


def strip_space(c: Column | str) -> Column:
    """Trim the token separators (space, tab, CR, LF, VT, FF) from both ends."""
    return F.regexp_replace(_col(c), rf"^[{SPACE_CLASS}]+|[{SPACE_CLASS}]+\z", "")


def strip_blanks(c: Column | str) -> Column:
    """Trim spaces and tabs only from both ends."""
    return F.regexp_replace(_col(c), r"^[ \t]+|[ \t]+\z", "")


def drop_trailing_cr(c: Column | str) -> Column:
    """Remove one carriage return at the very end of a line, if present."""
    # \z is the absolute end; $ would also match before a final line break.
    return F.regexp_replace(_col(c), r"\r\z", "")


def is_blank(c: Column | str) -> Column:
    """True for an empty line or one made only of token separators."""
    return _col(c).rlike(rf"^[{SPACE_CLASS}]*\z")


def is_integer_text(c: Column | str) -> Column:
    """True when the text is a signed ASCII decimal integer (any size)."""
    return _col(c).rlike(INTEGER_PATTERN)


def to_long(c: Column | str) -> Column:
    """Parse an integer text already checked by is_integer_text; NULL when it overflows 64 bits.

    Spark's checked cast reads any number of leading zeros and returns NULL
    instead of wrapping around on overflow.
    """
    return _col(c).try_cast("long")


def is_decimal_text(c: Column | str) -> Column:
    """True when the text is a decimal number with optional sign, fraction and exponent, or NaN."""
    return _col(c).rlike(DECIMAL_PATTERN)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a UTC wall-clock timestamp (``timestamp_ntz``)."""
    return F.to_date(_col(ts))


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the hour holding a UTC wall-clock timestamp."""
    return F.date_trunc("hour", _col(ts))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(micros / F.lit(1_000_000)).cast("long")
