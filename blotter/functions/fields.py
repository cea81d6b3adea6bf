"""Splitting raw delimited lines into fields, with or without CSV quoting."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field followed by its comma: either a double-quoted field (doubled
# quotes inside) or a run of non-comma characters.
# Possessive runs match without recursion, so fields may be of any length.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_CSV_FIELD = rf'({_QUOTED}|[^,]*+),'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_plain(c: Column | str, sep: str = ",") -> Column:
    """Split at every separator, no quoting; trailing empty fields are kept.

    'a,b,' has three fields and '' has one.
    """
    return F.split(_col(c), re.escape(sep), -1)


def field(tokens: Column, index: int) -> Column:
    """Zero-based field, NULL past the end."""
    return F.get(tokens, index)


def strip_one_cr(c: Column | str) -> Column:
    """Drop one trailing carriage return (the rest of a CRLF line break)."""
    return F.regexp_replace(_col(c), r"\r\z", "")


def split_csv(c: Column | str) -> Column:
    """Split a CSV line into raw fields; commas inside double quotes do not split.

    Fields keep their quotes; ``unquote`` resolves them.
    """
    return F.regexp_extract_all(F.concat(_col(c), F.lit(",")), F.lit(_CSV_FIELD), 1)


def unquote(c: Column | str) -> Column:
    """Remove enclosing double quotes and turn doubled quotes into one."""
    c = _col(c)
    inner = F.replace(F.substring(c, F.lit(2), F.length(c) - 2), F.lit('""'), F.lit('"'))
    return F.when(c.rlike(rf"\A{_QUOTED}\z"), inner).otherwise(c)


def csv_field(tokens: Column, index: int) -> Column:
    """Zero-based CSV field with quotes resolved; empty or missing fields are NULL."""
    value = unquote(F.get(tokens, index))
    return F.when(value != "", value)
