import datetime as dt
import random

import pytest
from oracle import duck_rows, spark_rows

from blotter.plans import offences as o
from blotter.plans import patterns as p
from blotter.plans import shifts as s
from blotter.plans.sqltext import CURRENT_OFFENCES
from blotter.session import checkpointed


def _grams(t):
    return {t[i:i + 3] for i in range(len(t) - 2)}


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_near_duplicates_against_all_pairs(spark, request, folder):
    base = request.getfixturevalue(folder)
    texts = [r[0] for r in duck_rows(base, f"""SELECT DISTINCT {o._normalized_sql('description')} AS t
        FROM offence_reports WHERE description IS NOT NULL""") if len(r[0]) >= 3]
    grams = {t: _grams(t) for t in texts}
    truth = {}
    ordered = sorted(texts)
    for i, a in enumerate(ordered):
        ga = grams[a]
        for b in ordered[i + 1:]:
            gb = grams[b]
            if min(len(ga), len(gb)) < 0.6 * max(len(ga), len(gb)):
                continue
            sim = len(ga & gb) / len(ga | gb)
            if sim >= 0.6:
                truth[(a, b)] = sim
    got = {(a, b): sim for a, b, sim in spark_rows(p.near_duplicate_descriptions(spark, base))}
    assert truth
    for pair, sim in got.items():
        assert pair[0] < pair[1] and sim >= 0.6 and abs(sim - truth[pair]) < 1e-12
    assert len(got.keys() & truth.keys()) >= 0.95 * len(truth)


def _brute_force_groups(rows):
    by_block = {}
    for ccn, block, start in rows:
        by_block.setdefault(block, []).append((start, ccn))
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for items in by_block.values():
        items.sort()
        for i, (t, c) in enumerate(items):
            for t2, c2 in items[i + 1:]:
                if t2 - t > dt.timedelta(minutes=60):
                    break
                parent[find(c)] = find(c2)
    groups = {}
    for ccn, _, _ in rows:
        groups.setdefault(find(ccn), []).append(ccn)
    out = {}
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                out[m] = (min(members), len(members))
    return out


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_linked_groups_against_pairwise_links(spark, request, folder):
    base = request.getfixturevalue(folder)
    rows = duck_rows(base, "SELECT DISTINCT ccn, block, start_at FROM shift_incidents WHERE start_at IS NOT NULL")
    want = _brute_force_groups(rows)
    got = {ccn: (g, n) for ccn, g, n in spark_rows(s.linked_incident_groups(spark, base))}
    assert want and got == want


def test_hotspot_clusters_cover_all_positions(spark, sf001):
    rows = spark_rows(p.hotspot_clusters(spark, sf001))
    n = duck_rows(sf001, f"SELECT COUNT(*) FROM {CURRENT_OFFENCES} WHERE NOT (lat = 0 AND lon = 0)")[0][0]
    assert len(rows) == 8 and sum(r[3] for r in rows) == n
    assert all(-90 <= r[1] <= 90 and -180 <= r[2] <= 180 for r in rows)


def test_code_classifier_beats_majority_class(spark, sf001):
    rows = spark_rows(p.offence_code_classifier(spark, sf001))
    assert len(rows) > 100
    accuracy = sum(1 for r in rows if r[4]) / len(rows)
    codes = [r[2] for r in rows]
    majority = max(codes.count(c) for c in set(codes)) / len(codes)
    assert accuracy > max(0.5, majority + 0.2), (accuracy, majority)


def test_similar_pairs_on_odd_texts(spark):
    from blotter.operators.similarity import similar_pairs

    # Made-up texts: emoji outside the basic plane, accents, tabs, texts under three characters.
    texts = ["theft of bicycle 😀", "theft of bicycle 😀!", "theft of bicycles 😀", "théft of bicycle",
             "ab", "", "a😀", "abcdef", "abcdeg", "zzzz zzzz", "zzzz zzzz z", "x\ty\tz w", "x\ty\tz wv"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    want = {}
    for i, a in enumerate(texts):
        for b in texts[i + 1:]:
            ga, gb = _grams(a), _grams(b)
            if ga and gb and len(ga & gb) / len(ga | gb) >= 0.6:
                want[(min(a, b), max(a, b))] = len(ga & gb) / len(ga | gb)
    got = {(a, b): s for a, b, s in spark_rows(similar_pairs(df, "t", 0.6))}
    assert want and got.keys() <= want.keys()
    assert len(got) >= 0.95 * len(want)
    assert all(abs(got[k] - want[k]) < 1e-12 for k in got)


def test_similar_pairs_store_no_pairs_of_texts_that_differ(spark, monkeypatch):
    from blotter.operators import similarity

    # Made-up words of few syllables: any two texts share about half of their trigrams.
    draw = random.Random(5)
    syllables = "ka lo mi tor vex wyn zan pel ost gal hu jor nar qui ren sil tas ul vo fen".split()
    texts = [" ".join("".join(draw.choices(syllables, k=draw.randint(1, 3))) for _ in range(250)) for _ in range(150)]
    texts += [text[:-9] + "theft" for text in texts[:7]]
    stored = []

    def counted(df, *name):
        table = checkpointed(df, *name)
        stored.append(table.count())
        return table

    monkeypatch.setattr(similarity, "checkpointed", counted)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {(a, b) for a, b, _ in spark_rows(similarity.similar_pairs(df, "t", 0.6))}
    assert {tuple(sorted(pair)) for pair in zip(texts[:7], texts[150:])} <= got
    assert max(stored) <= len(texts)


def test_similar_pairs_between_blocks(spark, monkeypatch):
    from blotter.operators import similarity

    monkeypatch.setattr(similarity, "BLOCK_TEXTS", 7)
    draw = random.Random(8)
    texts = sorted({"".join(draw.choices("abc ", k=draw.randint(3, 30))) for _ in range(60)})
    want = {(a, b): len(_grams(a) & _grams(b)) / len(_grams(a) | _grams(b)) for i, a in enumerate(texts) for b in texts[i + 1:]}
    want = {pair: value for pair, value in want.items() if value >= 0.4}
    rows = spark_rows(similarity.similar_pairs(spark.createDataFrame([(t,) for t in texts], "t string"), "t", 0.4))
    assert want and len(rows) == len(want) and {(a, b): s for a, b, s in rows} == want
