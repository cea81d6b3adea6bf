"""SQL fragments for DuckDB reference queries, mirroring the column parsers.

The analyses are written with the DataFrame API; these fragments let each
analysis carry an independent SQL statement of what it returns, which the
tests run on DuckDB and compare with the Spark result.
"""

from __future__ import annotations


def strip(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def parse_int(x: str) -> str:
    return rf"(CASE WHEN regexp_matches({x}, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST({strip(x)} AS INTEGER) END)"


def parse_decimal(x: str) -> str:
    return (rf"(CASE WHEN regexp_matches({x}, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$') "
            rf"THEN TRY_CAST({strip(x)} AS DOUBLE) END)")


def year_before(x: str, sep: str) -> str:
    return parse_int(f"split_part({x}, '{sep}', 1)")


def year_third_slash_part(x: str) -> str:
    return parse_int(f"(string_split(split_part({x}, ' ', 1), '/'))[3]")


def exact_sum(x: str) -> str:
    return f"CAST(SUM(CAST({x} AS DECIMAL(38,12))) AS DOUBLE)"


def exact_mean(x: str) -> str:
    return f"({exact_sum(x)} / COUNT({x}))"


def trim_control(x: str) -> str:
    chars = "".join(f"chr({i}) || " for i in range(0x21))[:-4]
    return f"trim({x}, {chars})"


def classify(x: str) -> str:
    from blotter.functions.classify import DEFAULT_RULES

    low = f"lower({x})"
    arms = []
    for keywords, category in DEFAULT_RULES:
        test = " OR ".join(f"contains({low}, '{kw}')" for kw in keywords)
        arms.append(f"WHEN {test} THEN '{category}'")
    return f"(CASE WHEN {x} IS NULL THEN NULL {' '.join(arms)} ELSE {low} END)"


def no_keyword(x: str) -> str:
    from blotter.functions.classify import all_keywords

    low = f"lower({x})"
    return "NOT (" + " OR ".join(f"contains({low}, '{kw}')" for kw in all_keywords()) + ")"


CURRENT_OFFENCES = """(SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (
    PARTITION BY report_id ORDER BY updated_at DESC) AS _rn FROM offence_reports) WHERE _rn = 1)"""

DISTINCT_INCIDENTS = "(SELECT DISTINCT * FROM incident_reports)"

DISTINCT_SHIFTS = "(SELECT DISTINCT * FROM shift_incidents)"
