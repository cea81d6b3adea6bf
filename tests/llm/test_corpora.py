"""Corpus operations against brute force, round trips and held-out labels. All texts are made up for the tests."""

import hashlib
import itertools
import os
import random
import re
import textwrap
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from blotter.llm import contamination, exact, files, idcoder, idfiles, jaccard, licenses, lines, packing, preferences, queries, tokens, toxicity, warc
from blotter.llm.automaton import LexiconAutomaton
from blotter.llm.fmindex import FMIndex

ODD_TEXTS = [None, "", " \n\t", "one", "Ünï çodé", "a b c", "a b c", "word " * 30_000]


def documents(spark, texts):
    """Documents with an extra column whose name the operations use themselves."""
    return spark.createDataFrame([(n, t, n) for n, t in enumerate(texts)], "doc_id long, text string, token long")


def varied(seed, count):
    """Random texts, many of them near copies of each other."""
    draw = random.Random(seed)
    base = [[draw.choice("abcdefgh") * draw.randint(1, 3) for _ in range(draw.randint(4, 60))] for _ in range(count // 4)]
    texts = []
    for _ in range(count):
        words = list(draw.choice(base))
        for _ in range(draw.choice((0, 0, 1, 2))):
            words[draw.randrange(len(words))] = "new"
        texts.append(" ".join(words))
    return texts


def test_similar_sets_match_brute_force(spark):
    texts = ODD_TEXTS + varied(1, 120)
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[k: k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    got = {r["doc_id"]: (r["size"], r["component_id"]) for r in jaccard.similar_sets(documents(spark, texts)).collect()}
    assert got == {n: (len(s), root[n]) for n, s in enumerate(sets)}


def test_exact_deduplication_over_deliveries(spark):
    texts = ODD_TEXTS + ["Same", "same", "SAME", "other"]
    digests = exact.text_digests(documents(spark, texts))
    got = {r["doc_id"]: (r["keep_id"], r["copies"], r["kept"]) for r in
           exact.deduplicate_deliveries(digests.filter("doc_id < 9"), digests.filter("doc_id >= 9")).collect()}
    groups = defaultdict(list)
    for n, text in enumerate(texts):
        groups[(text or "").lower()].append(n)
    assert got == {n: (max(g), len(g), n == max(g)) for g in groups.values() for n in g}


def test_shards_grow_with_the_larger_delivery(spark, monkeypatch):
    monkeypatch.setattr(exact, "SHARD_SIZE", 20)
    dealt = []
    monkeypatch.setattr(exact, "build_index", lambda classes, shards, build=exact.build_index: dealt.append(shards) or build(classes, shards))
    digests = exact.text_digests(documents(spark, ["first"] + [f"text {n}" for n in range(999)] + ["FIRST"]))
    kept = exact.deduplicate_deliveries(digests.filter("doc_id = 0"), digests.filter("doc_id > 0")).filter("kept").count()
    assert kept == 1000 and dealt == [50]


def test_perfect_hash_is_minimal():
    digests = np.frombuffer(b"".join(hashlib.sha256(str(n).encode()).digest() for n in range(5000)), np.uint64).reshape(-1, 4)
    assert sorted(exact.PerfectHash(digests).slots(digests)) == list(range(5000))


@pytest.mark.parametrize("ids", [
    [5], [0] * 5000, list(range(7000)), [2_000_000, 1] * 30, [7] * 1500 + list(range(300_000, 300_500)), [9] * 2000 + list(range((1 << 21) - 48, 1 << 21))])
def test_ids_survive_coding(ids):
    ids = np.array(ids, "<u4")
    sums, coded, low_bits = idcoder.encode_group(ids)
    assert (idcoder.decode_group(len(ids), low_bits, sums, coded) == ids).all()
    with pytest.raises(ValueError):
        idcoder.decode_group(len(ids), low_bits, sums + np.uint32(1), coded)


def reference_ids(name, texts, end):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(queries.vocabulary(name))
    return [tokenizer.encode(text or "", add_special_tokens=False).ids + [end] for text in texts]


def test_object_store_paths_are_known_to_arrow():
    assert [files.arrow_uri(p) for p in ("s3a://store/a b", "s3n://store/x", "hdfs://host/x", "/tmp/s3a")] == ["s3://store/a b", "s3://store/x", "hdfs://host/x", "/tmp/s3a"]


def test_id_files_round_trip(spark, scratch):
    texts = ODD_TEXTS[:-1] + ["tabs\t and  spaces \n\n x's", "  lead"]
    written = idfiles.write_id_files(documents(spark, texts), f"{scratch}/ids", queries.vocabulary("byte_bpe_50k.json"))
    got = {r["doc_id"]: (r["start"], list(np.frombuffer(r["ids"], "<u4"))) for r in idfiles.read_id_files(written).collect()}
    start, want = 0, {}
    for n, ids in enumerate(reference_ids("byte_bpe_50k.json", texts, 0)):
        want[n], start = (start, ids), start + len(ids)
    assert got == want


def test_packed_pieces_cover_every_id_once(spark):
    texts = ODD_TEXTS + varied(2, 60)
    rows = packing.lay_out(packing.token_pieces(documents(spark, texts), queries.vocabulary("word_bpe_49k.json"), 256)).collect()
    own, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        own[r["doc_id"]][r["start"]] = list(np.frombuffer(r["ids"], "<u4"))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for n, ids in enumerate(reference_ids("word_bpe_49k.json", texts, 1)):
        assert [i for start in sorted(own[n]) for i in own[n][start]] == ids
    for pieces in sequences.values():
        ends = [0] + [at + length for at, length in sorted(pieces)]
        assert [at for at, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 256


def test_edit_distance_matches_brute_force():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    draw = random.Random(3)
    pairs = [tuple(bytes(draw.choice(b"ab") for _ in range(draw.randint(0, 7))) for _ in "xy") for _ in range(1500)]
    for edits in range(4):
        assert list(lines.within_edits(*map(list, zip(*pairs)), edits)) == [distance(a, b) <= edits for a, b in pairs]


def test_letter_difference_never_exceeds_two_per_edit(spark):
    draw, pairs = random.Random(6), []
    for _ in range(400):
        line = bytearray(draw.choices(b"abcdefgh ", k=draw.randint(3, 2000)))
        other = bytearray(line)
        for _ in range(2):
            at = draw.randrange(len(other))
            other[at: at + draw.randint(0, 1)] = draw.choices(b"xyz", k=draw.randint(0, 1))
        pairs.append((bytes(line), bytes(other)))
    pairs.append((b"a" * 7, b"b" * 7))
    x, y = [lines._letter_counts(list(side)).tolist() for side in zip(*pairs)]
    rows = [(n, *a, *b) for n, (a, b) in enumerate(zip(x, y))]
    difference = lines.letter_difference(F.col("a"), F.col("c")) + lines.letter_difference(F.col("b"), F.col("d"))
    got = spark.createDataFrame(rows, "n int, a long, b long, c long, d long").orderBy("n").select(difference).collect()
    assert max(r[0] for r in got[:-1]) <= 4 and got[-1][0] == 14


def test_line_groups_match_brute_force(spark):
    """Lines made up for the test; most have close relatives."""
    draw, texts = random.Random(8), []
    for _ in range(12):
        base = draw.choices("abcdefgh ", k=draw.randint(44, 60))
        for _ in range(12):
            line = list(base)
            for _ in range(draw.randint(0, 4)):
                line[draw.randrange(len(line))] = draw.choice(["", "x", "yz"])
            texts.append("".join(line))
    encoded = [text.lower().encode() for text in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        others = [b for b in range(a) if len(encoded[a]) >= 40 and len(encoded[b]) >= 40]
        for b, alike in zip(others, lines.within_edits([encoded[a]] * len(others), [encoded[b] for b in others], 2)):
            if alike:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    held = defaultdict(set)
    for row in lines.line_groups(documents(spark, texts)).collect():
        held[row["group"]].add(row["doc_id"])
    want = defaultdict(set)
    for n, r in enumerate(root):
        if len(encoded[n]) >= 40:
            want[r].add(n)
    assert sorted(map(sorted, held.values())) == sorted(map(sorted, want.values())) and len(want) < 130


def test_shared_lines_are_cut_but_for_the_first(spark):
    notice = "This made-up notice stands in very many documents, word for word."
    texts = [f"own line {n}\n{notice[:-1]}{'.!'[n % 2]}" for n in range(12)] + [None, "", notice]
    got = {r["doc_id"]: r for r in lines.remove_shared_lines(documents(spark, texts)).collect()}
    assert got[0]["text"] == texts[0] and got[13]["text"] == "" and got[12]["text"] is None
    assert all(got[n]["text"] == f"own line {n}" and got[n]["token"] == n for n in range(1, 12)) and 14 not in got


@pytest.mark.parametrize("count", [2, 3, 9])
def test_long_passages_are_cut_from_the_second_place_on(spark, count):
    passage, short = " ".join(f"word{n}" for n in range(51)), " ".join(f"word{n}" for n in range(50))
    texts = [f"own line {n}\n{passage}{'.!'[n % 2]}\n{short}" for n in range(count)]
    got = {r["doc_id"]: r["text"] for r in lines.remove_shared_lines(documents(spark, texts)).collect()}
    assert got == {0: texts[0]} | {n: f"own line {n}\n{short}" for n in range(1, count)}


def test_short_lines_repeated_within_few_documents_are_cut(spark):
    short = "This short line is repeated many times in two documents."
    texts = [f"own line {n}\n" + "\n".join([short] * 5) for n in range(2)]
    got = {r["doc_id"]: r["text"] for r in lines.remove_shared_lines(documents(spark, texts)).collect()}
    assert got == {0: f"own line 0\n{short}", 1: "own line 1"}


def test_index_finds_all_occurrences():
    draw = np.random.default_rng(4)
    text = draw.integers(1, 4, 300)
    patterns, lengths = draw.integers(1, 5, (50, 4)), draw.integers(1, 5, 50)
    index = FMIndex(text)
    for pattern, length, low, high in zip(patterns, lengths, *index.search(patterns, lengths)):
        want = [k for k in range(len(text) - length + 1) if (text[k: k + length] == pattern[:length]).all()]
        assert sorted(index.locate(np.arange(low, high))) == want


def test_passages_are_found_and_cut(spark):
    passage = " ".join(f"term{n}" for n in range(15))
    items = spark.createDataFrame([(7, passage), (8, "tiny item"), (9, None)], "item_id long, text string")
    docs = documents(spark, [f"Before, {passage.upper()}! after", "a TINY  item", "term1 term2", None, ""])
    found = contamination.find_passages(docs, items)
    got = found.select("doc_id", "n_words", contamination.hit_words().alias("hit"), "hit_items", contamination.without_spans(F.col("text")).alias("rest")).collect()
    assert [tuple(r)[1:4] for r in sorted(got)] == [(17, 15, ["7"]), (3, 2, ["8"]), (2, 0, []), (0, 0, []), (0, 0, [])]
    assert sorted(got)[0]["rest"] == "Before, ! after"


def test_misspelled_terms_match():
    match = LexiconAutomaton(["rotten", "bad", "spoil*"]).match
    assert [match(w) for w in ("rotten", "rottn", "rxtten", "rottenn", "bad", "bat", "spoiling", "spoxling", "fresh")] == [
        (0, 0), (1, 0), (1, 0), (1, 0), (0, 1), None, (0, 2), (1, 2), None]


def test_toxicity_ranks_held_out_documents(spark):
    draw = random.Random(5)
    rows = []
    for n in range(300):
        words = [draw.choice("sun rain wind cloud river stone grass bird".split()) for _ in range(30)]
        if n % 4 == 0:
            words[3:3], words[9:9] = [draw.choice(["rotten", "wretch"])], ["wretch"]
        rows.append((n, " ".join(words), int(n % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.filter("doc_id < 200").select("text", "toxic"))
    scored = toxicity.score(docs.filter("doc_id >= 200").unionByName(spark.createDataFrame([(-1, None, 0)], docs.schema)), model).collect()
    assert min(r["toxicity"] for r in scored if r["toxic"]) > 0.7 > max(r["toxicity"] for r in scored if not r["toxic"])


def test_lexicon_holds_every_qualifying_term(spark):
    words = ["".join(letters) for letters in itertools.islice(itertools.product("abcdefghij", repeat=4), 2500)]
    rows = [(" ".join(words[n % 50:: 50]), 1) for n in range(300)] + [("sun rain wind", 0)] * 300
    terms, _ = toxicity.learn_terms(spark.createDataFrame(rows, "text string, toxic int"))
    assert sorted(terms) == [f"{word}*" for word in words]


def test_sample_keeps_its_size_when_texts_repeat(spark):
    docs = documents(spark, ["same text"] * 2000 + [None] * 2000 + [f"text {n}" for n in range(2000)])
    labels = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit(1).alias("toxic"))
    drawn = toxicity.sample(toxicity.with_labels(docs, labels), 600)
    got = {r["kind"]: r["count"] for r in drawn.groupBy(F.when(F.col("text").isNull(), "null").when(F.col("text") == "same text", "same").otherwise("own").alias("kind")).count().collect()}
    assert set(got) == {"null", "same", "own"} and all(130 < n < 270 for n in got.values())


def test_licence_lines_are_named(spark):
    docs = documents(spark, ["Intro\nreleased under the  MIT license", "This is no licence at all.", None, ""])
    assert [tuple(r)[:3] for r in licenses.scan_licences(docs).collect()] == [(0, 1, "MIT")]


@pytest.mark.parametrize("licence, opening", [("MIT", "Permission is hereby granted"), ("BSD-3-Clause", "Redistribution and use")])
def test_wrapped_notices_are_found(spark, licence, opening):
    wording = next(w for name, w in licenses.NOTICES if name == licence and w.startswith(opening))
    comment = "\n".join(f" * {line}" for line in textwrap.wrap(wording, 60))
    docs = documents(spark, [f"/*\n * Parser of tables\n *\n{comment}\n */\nimport tables", f"Intro\n\n{wording}"])
    assert sorted(tuple(r) for r in licenses.scan_licences(docs).collect()) == [(0, 3, licence, 1.0), (1, 2, licence, 1.0)]


def test_common_licences_are_told_apart(spark):
    wanted = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "Licensed under CC BY-ND 4.0.": "CC-BY-ND-4.0", "Licensed under CC BY 4.0.": "CC-BY-4.0",
        "Released under the ISC license": "ISC", "Licensed under the BSD 2-Clause License": "BSD-2-Clause", "SPDX-License-Identifier: AGPL-3.0-only": "AGPL-3.0-only",
        "This work is licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0-only",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0-only"}
    got = {r["doc_id"]: r["licence"] for r in licenses.scan_licences(documents(spark, list(wanted))).collect()}
    assert got == dict(enumerate(wanted.values()))


def test_every_notice_finds_its_licence(spark):
    texts = ["\n".join(textwrap.wrap(wording, 70)) for _, wording in licenses.NOTICES]
    got = [(r["doc_id"], r["licence"], r["dice"]) for r in licenses.scan_licences(documents(spark, texts)).collect()]
    assert sorted(got) == [(n, licence, 1.0) for n, (licence, _) in enumerate(licenses.NOTICES)]


def test_preferences_share_their_prompt(spark):
    turns = [("p", side, k, role, text) for side, answer in (("chosen", "yes"), ("rejected", "no"))
             for k, (role, text) in enumerate([("user", "hi"), ("assistant", "hello"), ("user", None), ("assistant", answer)])]
    rows = preferences.preference_examples(spark.createDataFrame(turns + [("q", "chosen", 0, "user", "alone")], "pair_id string, side string, turn int, role string, text string")).collect()
    row = rows[0]
    assert len(rows) == 1 and row["prompt_turns"] == 3 and row["prompt"].startswith("<|user|>\nhi<|end|>\n")
    assert [row[s][p["start"]: p["end"]] for s in ("chosen", "rejected") for p in row[f"{s}_spans"]] == ["yes<|end|>\n", "no<|end|>\n"]


def test_registered_queries_match_sql(spark, sf001, odd):
    from oracle import assert_same, duck_rows, spark_rows
    for base in (sf001, odd):
        assert_same(spark_rows(queries.archived_pages(spark, base)), duck_rows(base, queries.ARCHIVED_PAGES_SQL))
    assert_same(spark_rows(queries.identical_documents(spark, sf001)), duck_rows(sf001, queries.IDENTICAL_DOCUMENTS_SQL))


def test_empty_tables_give_empty_results(spark):
    docs = documents(spark, []).select("doc_id", "text")
    assert not jaccard.similar_sets(docs).collect() and not lines.remove_shared_lines(docs).collect() and not licenses.scan_licences(docs).collect()
    assert not packing.lay_out(packing.token_pieces(docs, queries.vocabulary("word_bpe_49k.json"))).collect()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_texts_encoded_in_pieces_keep_their_ids(name):
    """Random strings of letters, marks, digits and unusual white space, made up for the test."""
    draw = random.Random(5)
    letters = [*"aAbZ 's't1,.\n\t\r", "\x85", "\xa0", " ", "　", "́", "̸", "é", "İ", "Σ", "中", "😀", "\x1c", "​", "\x00"]
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 40))) for _ in range(5000)]
    encoder = tokens.encoder(queries.vocabulary(name))
    assert encoder.pieces is not None
    whole = encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    assert encoder.encode(texts) == [np.array(e.ids, "<u4").tobytes() for e in whole]


def test_new_words_are_encoded_together():
    encoder = tokens.TokenEncoder(queries.vocabulary("byte_bpe_50k.json"))
    tokenizer, given = encoder.tokenizer, []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    texts = [f"see w{n}x, (w{n}x) and\nw{n}x.y" for n in range(3000)]
    whole = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    encoder.tokenizer = Counted()
    assert encoder.encode(texts) == [np.array(e.ids, "<u4").tobytes() for e in whole]
    assert len(given) < 50


def test_columns_are_encoded_from_any_row_on():
    encoder = tokens.TokenEncoder(queries.vocabulary("byte_bpe_50k.json"))
    assert [(n.tolist(), ids.tolist()) for n, ids in encoder.encode_column(pa.array(["", None]))] == [([0, 0], [])]
    column = pa.array(["left out", "one two", None, "", "three", "left out"])[1:5]
    (lengths, ids), = encoder.encode_column(column)
    want = [encoder.tokenizer.encode(text or "").ids for text in column.to_pylist()]
    assert lengths.tolist() == list(map(len, want)) and ids.tolist() == sum(want, [])


def test_frequent_ids_take_few_bytes():
    ids = np.minimum(np.random.default_rng(4).geometric(0.02, 50_000) * 151, 50_000).astype("<u4")
    _, coded, frequencies = idcoder.encode_group(ids)
    assert len(frequencies) + sum(map(len, coded)) < 1.05 * len(ids)


def test_repeated_ngrams_are_counted_in_place():
    draw = np.random.default_rng(3)
    sets = {key: np.unique(draw.integers(0, 1 << 40, 20_000).astype(np.uint64)) for key in range(50)}
    sets[50] = np.sort(np.concatenate((sets[0][:10], sets[1][:5])))
    sets[51] = sets[0][:3].copy()
    values, counts = np.unique(np.concatenate(list(sets.values())), return_counts=True)
    size = sum(ngrams.nbytes for ngrams in sets.values())
    tracemalloc.start()
    often, repeats = jaccard._repeated(sets)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert often.tolist() == values[counts > 1].tolist() and repeats.tolist() == counts[counts > 1].tolist()
    assert peak < 1.5 * size
