"""Turning score text into numbers.

The dumps hold numbers as text with sentinels such as ``'N/A'`` and ``'\\N'``.
Parsing uses ``try_cast`` so that anything unparsable becomes NULL while ANSI
mode stays on for the rest of the plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Casts alone would also take '5d', 'NaN' and 'Infinity'.
NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _bare(col: Column | str) -> Column:
    """Text without the white space around it."""
    return F.btrim(_c(col).cast("string"), F.lit(" \t\n\r\x0b\x0c"))


def parse_number(col: Column | str) -> Column:
    """Text read as a double, surrounding white space ignored; NULL when not a number."""
    text = _bare(col)
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def parse_count(col: Column | str) -> Column:
    """Text read as a whole number (bigint); NULL when not a number or not whole."""
    text = _bare(col)
    d = F.when(text.rlike(NUMBER), text.try_cast("decimal(38,10)"))  # exact beyond the 53 bits of a double
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def rescale_tenths(col: Column | str, factor: int = 10) -> Column:
    """A 0-10 score with decimals as text, times ``factor`` and truncated to an int.

    The text is read as an exact decimal so that '7.3' gives 73, not 72.
    """
    text = F.regexp_replace(_bare(col), r"(\.\d{12})\d+$", "$1")  # cut, not rounded
    return (F.when(text.rlike(NUMBER), text.try_cast("decimal(24,12)")) * F.lit(factor)).try_cast("int")


def whole_number(col: Column | str) -> Column:
    """Text read as an int when it is an integer literal, else NULL."""
    return _bare(col).try_cast("int")


def round_half_even(col: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals with exact halves going to the even digit."""
    return F.bround(_c(col), digits)


def percent_label(col: Column | str) -> Column:
    """A percentage as text without a trailing '.0', followed by '%'."""
    return F.concat(F.regexp_replace(_c(col).cast("string"), r"\.0$", ""), F.lit("%"))
