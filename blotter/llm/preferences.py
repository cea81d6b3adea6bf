"""Chosen and rejected conversations as training pairs, with DataFrame functions only.

Both conversations of a pair begin alike. The longest common beginning, turn
by turn, is rendered once as the prompt; what follows is rendered for either
side, with the spans that a model should learn: the assistant's own words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

OPEN, CLOSE, END = "<|", "|>\n", "<|end|>\n"


def _head(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), turn["role"], F.lit(CLOSE))


def render(turns: Column) -> Column:
    """The turns as one text: each role in a tag, its words, an end mark."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), t["text"], F.lit(END))), "")


def learned_spans(turns: Column, role: str = "assistant") -> Column:
    """Start and end, in characters of the rendered text, of each turn by ``role`` with its end mark."""
    kind = "struct<at:int,spans:array<struct<start:int,end:int>>>"

    def add(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(_head(turn))
        end = start + F.length(turn["text"]) + len(END)
        own = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["role"] == role, F.concat(state["spans"], own)).otherwise(state["spans"]).alias("spans")).cast(kind)

    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), F.array().alias("spans")).cast(kind), add, lambda state: state["spans"])


def preference_examples(turns: DataFrame) -> DataFrame:
    """One row per pair from turns (pair_id, side 'chosen' or 'rejected', turn, role, text).

    Columns: pair_id, prompt_turns, prompt, and for either side its completion
    and the spans to learn. Turns are ordered by number, then role and text; a
    null role or text is empty. Pairs without an id, with one side only or
    with equal sides give no row, since they express no preference.
    """
    turn = F.struct("turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    def side(name: str) -> Column:
        return F.transform(F.array_sort(F.collect_list(F.when(F.col("side") == name, turn))), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias(name)

    pairs = turns.filter("pair_id IS NOT NULL").groupBy("pair_id").agg(side("chosen"), side("rejected")).filter("size(chosen) > 0 AND size(rejected) > 0 AND chosen <> rejected")
    differs = F.array_position(F.zip_with("chosen", "rejected", lambda a, b: F.coalesce(a == b, F.lit(False))), False)
    split = pairs.withColumn("prompt_turns", (differs - 1).cast("int"))
    rest = {name: F.slice(name, F.col("prompt_turns") + 1, F.greatest(F.size(name) - F.col("prompt_turns"), F.lit(0))) for name in ("chosen", "rejected")}
    return split.select("pair_id", "prompt_turns", render(F.slice("chosen", F.lit(1), F.col("prompt_turns"))).alias("prompt"),
                        render(rest["chosen"]).alias("chosen"), learned_spans(rest["chosen"]).alias("chosen_spans"),
                        render(rest["rejected"]).alias("rejected"), learned_spans(rest["rejected"]).alias("rejected_spans"))
