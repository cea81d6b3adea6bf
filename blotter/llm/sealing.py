"""Carrying a table's other columns through an operation without clashes of names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def seal(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The text as ``text`` and all other columns inside the struct ``other``."""
    return docs.select(docs[text_col].cast("string").alias("text"), F.struct(*[docs[c] for c in docs.columns if c != text_col]).alias("other"))


def unseal(sealed: DataFrame, columns: list[str], text_col: str = "text", **added: Column) -> DataFrame:
    """The original ``columns`` in their order, then ``added`` ones, which replace columns of the same name."""
    kept = [(F.col("text") if c == text_col else F.col("other")[c]).alias(c) for c in columns if c not in added]
    return sealed.select(*kept, *[value.alias(name) for name, value in added.items()])
