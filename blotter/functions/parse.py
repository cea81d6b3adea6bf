"""Parsing text fields into numbers and years, as null-safe column expressions.

Every parser returns NULL for text it cannot read, so a bad value drops or
quarantines one row instead of failing the job. All of them are built-in
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer numeral: optional sign and digits, surrounding white space allowed.
INT_NUMERAL = r"^\s*[+-]?[0-9]+\s*$"
# A finite decimal number: optional sign, digits with an optional fraction; no exponent.
DECIMAL_NUMERAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$"
# Exact type used to add up parsed rates without order-dependent rounding.
EXACT_SUM_TYPE = "decimal(38,12)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove white space at both ends."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def is_int_numeral(c: Column | str) -> Column:
    """True when the text is an integer numeral (any length), surrounding white space allowed."""
    return _col(c).rlike(INT_NUMERAL)


def parse_int(c: Column | str, dtype: str = "int") -> Column:
    """Integer numeral to ``dtype`` (int or bigint); leading zeros and surrounding white space allowed.

    Text that is not a numeral, or does not fit the type, gives NULL.
    """
    c = _col(c)
    return F.when(c.rlike(INT_NUMERAL), strip_ws(c).try_cast(dtype))


def parse_decimal(c: Column | str) -> Column:
    """Finite decimal number to double, else NULL ('n/a', '', 'NaN', '1e5')."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_NUMERAL), strip_ws(c).try_cast("double"))


def exact(c: Column | str) -> Column:
    """A double as an exact decimal, so sums do not depend on row order."""
    return _col(c).try_cast(EXACT_SUM_TYPE)


def exact_mean(c: Column | str) -> Column:
    """Arithmetic mean of a double column, summed exactly, divided once in double."""
    c = _col(c)
    return F.sum(exact(c)).cast("double") / F.count(c)


def year_before(c: Column | str, sep: str) -> Column:
    """The text before the first ``sep`` (all of it when absent), read as an integer."""
    return parse_int(F.substring_index(_col(c), sep, 1))


def year_third_slash_part(c: Column | str) -> Column:
    """Text up to the first space, split at '/', third part read as an integer.

    Day and month are not checked; 'MM/dd/yy' yields a two-digit year.
    """
    head = F.substring_index(_col(c), " ", 1)
    return parse_int(F.get(F.split(head, "/"), 2))


def valid_slash_date(c: Column | str) -> Column:
    """The first ten characters as a calendar date in the layout yyyy/MM/dd, else NULL."""
    head = F.substring(_col(c), 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"),
                  F.try_to_date(head, "yyyy/MM/dd"))


# Date layouts of the feeds, each with the pattern its text must match exactly.
DATE_LAYOUTS = {
    "yyyy/MM/dd": r"\A[0-9]{4}/[0-9]{2}/[0-9]{2}\z",
    "yyyy-MM-dd": r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "MM/dd/yyyy": r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z",
}


def strict_date(c: Column | str) -> Column:
    """A valid calendar date written exactly in one of the feeds' layouts, else NULL."""
    c = _col(c)
    return F.coalesce(*[F.when(c.rlike(pattern), F.try_to_date(c, layout)) for layout, pattern in DATE_LAYOUTS.items()])
