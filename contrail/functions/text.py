"""Cleaning and lenient parsing of raw text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space accepted around a number: space, tab, LF, VT, FF, CR.
_WS = r"[ \t\n\x0B\f\r]*"
# Optional white space, optional sign, digits, optional '.' and digits, optional
# white space. Group 1 is the integer part.
INT_TEXT_PATTERN = rf"^{_WS}([+-]?[0-9]+)(\.[0-9]*)?{_WS}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs and other spaces stay."""
    return F.trim(_col(c))


def normalize_code(c: str | Column) -> Column:
    """Airport and status codes: trimmed of U+0020 and upper-cased."""
    return F.upper(strip_spaces(c))


def blank(c: str | Column) -> Column:
    """True when the value is NULL or empty after trimming U+0020."""
    return _col(c).isNull() | (strip_spaces(c) == F.lit(""))


def parse_int_text(c: str | Column) -> Column:
    """Integer part of a number written as text; NULL when the text is not one.

    ``'12.7'`` gives 12, ``' -5 '`` gives -5, ``'n/a'``, ``'.5'`` and values
    outside the int range give NULL. ANSI-safe: never raises.
    """
    digits = F.regexp_extract(_col(c), INT_TEXT_PATTERN, 1)
    return digits.try_cast("int")


# Text of exactly the form yyyy-MM-dd HH:mm:ss.
ISO_SECONDS_PATTERN = "yyyy-MM-dd HH:mm:ss"
ISO_SECONDS_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_timestamp(c: str | Column, pattern: str) -> Column:
    """Parse text that exactly matches ``pattern``; anything else is NULL.

    No trimming: a leading space, a ``T`` separator, a zone suffix, unpadded
    fields or an impossible date all give NULL. For ``yyyy-MM-dd HH:mm:ss`` the
    text is matched against the exact shape and then cast, which validates the
    fields like the pattern parser at about two thirds of its cost.
    """
    col = _col(c)
    if pattern == ISO_SECONDS_PATTERN:
        return F.when(col.rlike(ISO_SECONDS_TEXT), col.try_cast("timestamp"))
    return F.try_to_timestamp(col, F.lit(pattern))
