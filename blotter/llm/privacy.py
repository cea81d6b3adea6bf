"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Plain formats with their check digits and ranges are always found. Beyond
them, generous patterns propose further spans, which may overlap: addresses
spelt out with "at" and "dot", numbers that run into their neighbours or lack
a prefix. Boosted trees judge each by its format and the text around it, and
the best of those above their kind's threshold are added.

Nobody has labelled such spans. The trees learn from the plain findings, each
rewritten in the looser ways, and from look-alikes put in the same places:
numbers with a wrong check digit, versions, dates, prices, prose.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from blotter.llm import boosting
from blotter.llm.sealing import seal, unseal

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: bigint, end: bigint>>"
AROUND = 40

Span = tuple[int, int, int]  # start, end, number of the kind

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Addresses spelt out; only what follows the name, which is then read backwards.
_SPELT = re.compile(
    r"(?:@| ?[\[({<] ?(?:at|AT|@) ?[\])}>] ?| (?:at|AT|@) )[A-Za-z0-9-]{1,63}"
    r"(?:(?:\.| ?[\[({<] ?(?:dot|DOT|\.) ?[\])}>] ?| (?:dot|DOT) )[A-Za-z0-9-]{1,63}){1,5}")
# Possible further spans of the other kinds. Lengths are bounded, so that no text makes the search slow.
_NUMBERS = {
    1: re.compile(r"(?<![0-9A-Za-z.])[0-9]{1,3}(?: ?(?:\.|\[\.\]|\(\.\)|,) ?[0-9]{1,3}){3}(?![0-9A-Za-z])"),
    2: re.compile(r"(?<![0-9A-Za-z])(?:[0-9]{14,19}|[0-9]{4}(?:[ ./_-]{1,2}[0-9]{4}){3}|[0-9]{4}[ ./_-]{1,2}[0-9]{6}[ ./_-]{1,2}[0-9]{5})(?![0-9A-Za-z])"),
    3: re.compile(r"(?<![0-9A-Za-z+])(?:\+?[0-9]{1,3}[ .-]{0,2})?(?:\([0-9]{3}\)|[0-9]{3})[ ./-]{0,2}[0-9]{3}[ ./-]?[0-9]{4}(?![0-9A-Za-z])"),
}
CUES = tuple(re.compile(cue, re.I) for cue in (
    r"mail|contact|write|reach", r"\bip\b|host|server|addr|client|login", r"card|visa|master|credit|pay", r"phone|tel|call|fax|mobile|cell",
    r"order|invoice|version|isbn|serial|ticket|\bno\b|\bid\b|item|ref|date|price|release"))


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def plain_emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses with a dotted domain, sought from their @, so that long words cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def plain_spans(text: str) -> list[Span]:
    """The plain formats, leftmost and without overlap per kind, in order of start and kind."""
    found = [(start, end, 0) for start, end in plain_emails(text)]
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append((*match.span(), 1))
    for match in _CARD.finditer(text):
        digits = _digits(match[0]) if match.end() - match.start() <= 37 else ""
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((*match.span(), 2))
    if "+" in text:
        found += [(*match.span(), 3) for match in _PHONE.finditer(text) if 10 <= len(_digits(match[0])) <= 15]
    return sorted(found, key=lambda span: (span[0], span[2]))


def candidates(text: str) -> list[Span]:
    """Spans that could be personal data; those of different kinds may overlap."""
    found = []
    for match in _SPELT.finditer(text):
        start = match.start()
        while start > max(0, match.start() - 64) and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            found.append((start, match.end(), 0))
    return found + [(*match.span(), kind) for kind, pattern in _NUMBERS.items() for match in pattern.finditer(text)]


def features(text: str, span: Span) -> list[float]:
    """Format of a span and what stands around it."""
    start, end, kind = span
    inside, before, after = text[start: end], text[max(0, start - AROUND): start], text[end: end + AROUND]
    digits = _digits(inside)
    groups = [len(g) for g in re.findall(r"[0-9]+", inside)]
    numbers = [min(int(g), 1000) for g in re.findall(r"[0-9]+", inside)]
    return [
        *(float(kind == k) for k in range(len(KINDS))), len(inside), len(digits), len(groups), max(groups, default=0), min(groups, default=0),
        max(numbers[:4], default=0), float(bool(digits) and luhn(digits)), inside.count(" "), inside.count("."), inside.count("-"), inside.count("/"), inside.count(","),
        float("@" in inside), float(bool(re.search(r"[\[({<]", inside))), float("(" in inside), float(inside[:1] == "+"), float(digits[:2] in ("19", "20")),
        len(re.split(r"\W+", inside)[-1]), float(bool(re.search(r"[0-9][ .,-]?$", before))), float(bool(re.match(r"[ .,-]?[0-9]", after))),
        float(bool(re.match(r"\.[0-9]", after))), float(bool(re.search(r"[$€£#v]\s?$", before))),
        *(float(bool(cue.search(before))) for cue in CUES), *(float(bool(cue.search(after[:15]))) for cue in CUES)]


# ---------------------------------------------------------------- examples

def _loosely_written(kind: int, value: str, draw: random.Random) -> str:
    """A finding in another way of writing it."""
    digits = _digits(value)
    if kind == 0:
        at, dot = draw.choice([("@", "."), (" [at] ", " [dot] "), ("(at)", "."), (" at ", " dot "), (" @ ", "."), ("[at]", "[dot]")])
        name, _, domain = value.partition("@")
        # Shorter names and domains too, so that the trees don't take the corpus's own for the rule.
        name, domain = draw.choice([name, re.sub("[^A-Za-z]+", "", name) or name]), draw.choice([domain, ".".join(domain.split(".")[-2:])])
        return (name.rstrip(".") or "info") + at + domain.replace(".", dot)
    if kind == 1:
        return draw.choice([".", ".", "[.]", "(.)", " . "]).join(value.split("."))
    if kind == 2:
        separator = draw.choice(["", "", " ", ".", "-", "  "])
        return separator.join(digits[i: i + 4] for i in range(0, len(digits), 4)) if len(digits) == 16 else digits
    last = digits[-10:]
    return draw.choice(["({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "+1 ({}) {}-{}", "+1 {} {} {}", "1-{}-{}-{}"]).format(last[:3], last[3:6], last[6:])


def _look_alike(kind: int, value: str, draw: random.Random) -> str:
    """Something harmless that the same pattern proposes."""
    digits = _digits(value)
    number = "".join(draw.choices("0123456789", k=16))
    if kind == 0:
        return draw.choice(["look at example dot paper", "at noon at work. Then", "meet @ noon.today", "be at home . Later", "stay at the.end"])
    if kind == 1:
        return draw.choice([f"{number[:3]}.{draw.randrange(256, 999)}.1.2", ", ".join(str(draw.randrange(100)) for _ in range(4)), f"{value}.{number[0]}", "1,200,300,400"])
    if kind == 2:
        wrong = digits[:-1] + str((int(digits[-1]) + draw.randrange(1, 10)) % 10)
        return draw.choice([wrong, " ".join(wrong[i: i + 4] for i in range(0, 16, 4)), "2019 2020 2021 2022"])
    return draw.choice([number[:10], "1" + number[:9], f"20{number[:2]}0{number[2]}1{number[3]}{number[4:6]}", f"{number[:3]} {number[3:6]} {number[6:10]}.50", f"{number[:10]}-{number[10]}"])


def examples(text: str) -> Iterator[tuple[list[float], int]]:
    """Features and label of each finding, rewritten, and of a look-alike in its place."""
    draw = random.Random(len(text))
    for start, end, kind in plain_spans(text):
        before, after = text[max(0, start - AROUND): start], text[end: end + AROUND]
        crowded = draw.choice(["", "", "4929348385146306 "])
        for label, write in ((1, _loosely_written), (0, _look_alike)):
            value = write(kind, text[start: end], draw)
            made = before + crowded + value + draw.choice(["", " 2390409500648"]) + after
            at = len(before) + len(crowded)
            for span in candidates(made):
                if span[2] == kind and span[0] < at + len(value) and span[1] > at:
                    exact = span[:2] == (at, at + len(value))
                    yield features(made, span), int(label and exact)


# ---------------------------------------------------------------- model and search

class Model(NamedTuple):
    trees: boosting.BoostedTrees | None
    thresholds: tuple[float, ...]  # one per kind


def fit(docs: DataFrame, text_col: str = "text", sample_rows: int = 50_000, precision: float = 0.98) -> Model:
    """Learn to judge proposed spans from the findings in about ``sample_rows`` documents.

    Every fourth example is kept back. Each kind's threshold is the lowest
    score from which on at least ``precision`` of its examples there are
    right. Without findings to learn from, no spans are added.
    """
    share = min(1.0, sample_rows / max(docs.count(), 1))
    drawn = docs.filter(F.rand(7) < share).select(F.col(text_col).cast("string").alias("text")).filter(r"text RLIKE '[0-9]|@'")

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(x, y) for text in batch.column(0) for x, y in examples(text.as_py())]
            yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in rows], pa.list_(pa.float64())), pa.array([y for _, y in rows], pa.int32())], ["x", "y"])

    found = drawn.mapInArrow(collect, "x array<double>, y int")
    most = 4 * sample_rows
    table = found.orderBy(F.xxhash64("x")).limit(most).toArrow()
    x, y = np.array(table["x"].to_pylist(), float), table["y"].to_numpy()
    if len(set(y.tolist())) < 2:
        return Model(None, (1.0,) * len(KINDS))
    kept_back = np.arange(len(y)) % 4 == 0
    trees = boosting.fit(x[~kept_back], y[~kept_back])
    scores = trees.probability(x[kept_back])
    return Model(trees, tuple(_threshold(scores[of], y[kept_back][of], precision) for of in (x[kept_back][:, k] == 1 for k in range(len(KINDS)))))


def _threshold(scores: np.ndarray, labels: np.ndarray, precision: float) -> float:
    order = np.argsort(-scores, kind="stable")
    right = np.cumsum(labels[order]) / np.arange(1, len(order) + 1)
    enough = np.flatnonzero(right >= precision)
    return max(0.5, float(scores[order][enough[-1]])) if len(enough) else 1.0


def all_spans(text: str, model: Model) -> tuple[list[Span], list[Span]]:
    """The plain findings, and the same with the proposals that the model accepts; no addition overlaps another span."""
    plain = plain_spans(text)
    proposed = candidates(text) if model.trees is not None else []
    if not proposed:
        return plain, plain
    taken = bytearray(len(text))
    for start, end, _ in plain:
        taken[start: end] = b"\1" * (end - start)
    proposed = [span for span in proposed if taken.find(1, span[0], span[1]) < 0]
    added = []
    if proposed:
        scores = model.trees.probability(np.array([features(text, span) for span in proposed]))
        for score, span in sorted(zip(scores.tolist(), proposed), key=lambda x: (-x[0], x[1])):
            if score >= model.thresholds[span[2]] and taken.find(1, span[0], span[1]) < 0:
                taken[span[0]: span[1]] = b"\1" * (span[1] - span[0])
                added.append(span)
    return plain, sorted(plain + added, key=lambda span: (span[0], span[2]))


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one, named by the first."""
    parts, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            parts += [text[done: start], f"[{KINDS[kind].upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def redact(docs: DataFrame, model: Model, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """Replace personal data by its kind, and list what was found.

    ``plain_spans`` holds the spans in plain formats, ``spans`` these and the
    added ones, both in order of start and kind, in characters of the
    original text. Null texts stay null and have empty lists. Other columns
    are kept, but those two names are replaced. Without ``keep_text`` the
    text is left out.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    sealed = seal(docs, text_col)
    kept = ["text", "other"] if keep_text else ["other"]
    listed = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = [], ([], [])
            for value in batch.column(0):
                text = value.as_py()
                both = all_spans(text or "", sent.value)
                for spans, column in zip(both, found):
                    column.append([{"kind": KINDS[kind], "start": start, "end": end} for start, end, kind in spans])
                if keep_text:
                    texts.append(text and masked(text, both[1]))
            columns = [pa.array(texts, pa.string())] if keep_text else []
            yield pa.RecordBatch.from_arrays([*columns, batch.column(1), *(pa.array(column, listed) for column in found)], [*kept, "plain_spans", "spans"])

    none = F.lit(None).cast(SPANS)
    done = sealed.mapInArrow(run, sealed.select(*kept, none.alias("plain_spans"), none.alias("spans")).schema)
    return unseal(done, [c for c in docs.columns if keep_text or c != text_col], text_col, plain_spans=F.col("plain_spans"), spans=F.col("spans"))
