"""Personal data in texts. All names, addresses and numbers are made up for the tests."""

import random
import re

import numpy as np

from blotter.llm import boosting, privacy

PARTS = ["a", "b.c", "@", "x@y.z", "@d-e.fg", "_", "%", ".", "..", "+", "+1", "(", ") ", "-", " ", "  ", "1", "22", "255", "256.", "007.", "1.2.3.4", "4111111111111111",
         "4111 1111 1111 1111", "5", "+49 30 1234567", "é", "\n", ","]


def literal_spans(text):
    """The plain formats by straightforward patterns, without regard to speed."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [(*m.span(), 0) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(*m.span(), 1) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) <= 255]
    found += [(*m.span(), 2) for m in re.finditer(r"[0-9]([ -]?[0-9])+", text) if 14 <= len(digits(m)) <= 19 and privacy.luhn(digits(m))]
    found += [(*m.span(), 3) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 10 <= len(digits(m)) <= 15]
    return sorted(found, key=lambda s: (s[0], s[2]))


def corpus(seed, count):
    """Sentences with personal data in plain formats, none of them next to another number."""
    draw = random.Random(seed)
    texts = []
    for n in range(count):
        card = "4" + "".join(draw.choices("0123456789", k=14))
        card += next(d for d in "0123456789" if privacy.luhn(card + d))
        phone = "+1 ({}) 555-{}".format(draw.randrange(200, 999), draw.randrange(1000, 9999))
        address = ".".join(str(draw.randrange(256)) for _ in range(4))
        words = [draw.choice(["lorem", "ipsum", "dolor", "sit", "amet"]) for _ in range(30)]
        for value in (card, phone, address, f"name{n}@mail{n % 9}.example.com"):
            words.insert(draw.randrange(0, len(words), 3), value + " word")
        texts.append(" ".join(words))
    return texts


def test_plain_formats_match_their_patterns():
    draw = random.Random(6)
    for _ in range(20_000):
        text = "".join(draw.choices(PARTS, k=draw.randint(1, 9)))
        assert privacy.plain_spans(text) == literal_spans(text), text


def test_long_texts_take_no_longer_than_their_length():
    for text in ("a" * 2_000_000, "1" * 2_000_000, "1 " * 1_000_000, "+1 " * 500_000, "a@" * 500_000, "1." * 500_000, "a at " * 200_000):
        privacy.plain_spans(text)
        privacy.candidates(text)


def test_trees_learn_a_rule_from_examples():
    generator = np.random.default_rng(1)
    x = generator.normal(size=(4000, 6)).round(1)
    y = ((x[:, 0] > 0.3) ^ (x[:, 1] > 0)).astype(int)
    trees = boosting.fit(x[:3000], y[:3000])
    assert ((trees.probability(x[3000:]) > 0.5) == y[3000:]).mean() > 0.97


def test_added_spans_on_unseen_texts(spark):
    model = privacy.fit(spark.createDataFrame([(t,) for t in corpus(1, 600)], "text string"))
    wanted = {
        "lorem 4929348385146305 4111111111111111 ipsum": ["4111111111111111"],
        "lorem +1 (417) 555-3436 2390409500648960 ipsum": ["+1 (417) 555-3436"],
        "please write to jane [at] example [dot] org soon": ["jane [at] example [dot] org"],
        "in 2019 2020 2021 2022 it was version 1.300.2.4": [],
        "order 4111111111111112 of 2020-01-02 came at noon, 1,200 items": [],
    }
    for text, values in wanted.items():
        plain, spans = privacy.all_spans(text, model)
        assert not plain and [text[start: end] for start, end, _ in spans] == values


def test_redacted_documents(spark):
    texts = [None, "", "write to a@b.cd, é", "write to a@b.cd, é", "no data", "a@1.2.3.4"]
    docs = spark.createDataFrame([(n, t, "kept") for n, t in enumerate(texts)], "doc_id long, text string, spans string")
    model = privacy.fit(docs)
    rows = {r.doc_id: r for r in privacy.redact(docs, model).collect()}
    assert [rows[n].text for n in range(len(texts))] == [None, "", "write to [EMAIL], é", "write to [EMAIL], é", "no data", "[EMAIL]"]
    assert [tuple(s) for s in rows[5].plain_spans] == [("email", 0, 9), ("ip", 2, 9)] and rows[0].spans == []


def test_no_documents(spark):
    docs = spark.createDataFrame([], "text string")
    assert privacy.redact(docs, privacy.fit(docs)).count() == 0
