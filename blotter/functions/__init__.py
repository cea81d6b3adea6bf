"""Column expressions: parsers, text keys, keyword classification, field splitting."""

from blotter.functions.classify import DEFAULT_RULES, all_keywords, classify, contains_any, is_unclassified
from blotter.functions.fields import csv_field, field, split_csv, split_plain, strip_one_cr, unquote
from blotter.functions.parse import (
    exact,
    exact_mean,
    parse_decimal,
    parse_int,
    valid_slash_date,
    year_before,
    year_third_slash_part,
)
from blotter.functions.text import folded_key, normalize_description, trim_control

__all__ = [
    "DEFAULT_RULES", "all_keywords", "classify", "contains_any", "is_unclassified",
    "csv_field", "field", "split_csv", "split_plain", "strip_one_cr", "unquote",
    "exact", "exact_mean", "parse_decimal", "parse_int", "valid_slash_date", "year_before",
    "year_third_slash_part", "folded_key", "normalize_description", "trim_control",
]
