"""Auditing the keyword rules: the words in which each keyword is found."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.classify import DEFAULT_RULES, Rules, classify
from blotter.plans import sqltext as q
from blotter.plans.offences import current, reports


def keyword_hits(rows: DataFrame, text: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The words that hold a keyword: keyword, word, category, reports, decided.

    A word is an unbroken run of letters of the lower-cased text. ``reports``
    counts the rows whose text has the word; ``decided`` those that the rules
    put in the keyword's category, the others having met an earlier rule.
    Equal texts are counted together before they are cut into words.
    """
    texts = rows.where(F.col(text).isNotNull()).groupBy(F.lower(text).alias("_text")).agg(F.count(F.lit(1)).alias("_rows"))
    words = texts.select("_rows", classify("_text", rules).alias("_category"),
                         F.explode(F.array_distinct(F.regexp_extract_all("_text", F.lit(r"(\p{L}+)"), 1))).alias("word"))
    known = F.array(*[F.struct(F.lit(kw).alias("keyword"), F.lit(category).alias("category"))
                      for keywords, category in rules for kw in keywords])
    found = words.select("_rows", "_category", "word", F.inline(F.filter(known, lambda k: F.contains(F.col("word"), k["keyword"]))))
    decided = F.when(F.col("_category") == F.col("category"), F.col("_rows")).otherwise(0)
    return found.groupBy("keyword", "word", "category").agg(F.sum("_rows").alias("reports"), F.sum(decided).alias("decided"))


def keyword_match_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which words of current reports each classification keyword is found in, and how many it decides."""
    return keyword_hits(current(reports(spark, base_dir), ["description"]), "description")


KEYWORD_MATCH_AUDIT_SQL = f"""
WITH k AS (SELECT unnest({[kw for kws, _ in DEFAULT_RULES for kw in kws]}) AS keyword,
  unnest({[category for kws, category in DEFAULT_RULES for _ in kws]}) AS category),
w AS (SELECT DISTINCT report_id, {q.classify('description')} AS decision,
  unnest(regexp_extract_all(lower(description), '\\p{{L}}+')) AS word FROM {q.CURRENT_OFFENCES} WHERE description IS NOT NULL)
SELECT keyword, word, category, COUNT(*) AS reports, COUNT(*) FILTER (decision = category) AS decided
FROM w JOIN k ON contains(word, keyword) GROUP BY ALL"""
