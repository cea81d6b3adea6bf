"""Ordered keyword rules that sort free-text offence descriptions into categories.

A description is lower-cased; the first rule with a keyword occurring
anywhere in it (plain substring, no word boundaries) names the category.
Unmatched descriptions keep their lower-cased text, untrimmed, as their own
category. The rules are a parameter; ``DEFAULT_RULES`` is the standard set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The standard rules in priority order: (keywords, category).
DEFAULT_RULES: tuple[tuple[tuple[str, ...], str], ...] = (
    (("theft", "larceny"), "Larceny"),
    (("harassment", "sex", "assault"), "Harassment/Sex Offense"),
    (("hit", "runaway"), "Hit & Run/runaway"),
    (("robbery", "burglary"), "Burglary"),
    (("drug", "narcotic"), "Drug/Narcotic"),
    (("vandalism",), "Vandalism"),
    (("shot", "fired", "illegal"), "Shots Fired/Illegal Hunting"),
    (("domestic", "disturbance"), "Domestic Disturbance"),
)

Rules = Sequence[tuple[Sequence[str], str]]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def all_keywords(rules: Rules = DEFAULT_RULES) -> list[str]:
    return [kw for keywords, _ in rules for kw in keywords]


def contains_any(c: Column | str, keywords: Sequence[str]) -> Column:
    """True when any keyword occurs in the text as a plain substring."""
    c = _col(c)
    test = F.lit(False)
    for kw in keywords:
        test = test | c.contains(kw)
    return test


def classify(c: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Category of a description: first matching rule, else the lower-cased text.

    NULL gives NULL and '' gives ''. One CASE expression, evaluated per row
    inside generated code.
    """
    lowered = F.lower(_col(c))
    out = None
    for keywords, category in rules:
        cond = contains_any(lowered, keywords)
        out = F.when(cond, F.lit(category)) if out is None else out.when(cond, F.lit(category))
    return lowered if out is None else out.otherwise(lowered)


def is_unclassified(c: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """True when the lower-cased text holds none of the rules' keywords."""
    return ~contains_any(F.lower(_col(c)), all_keywords(rules))
