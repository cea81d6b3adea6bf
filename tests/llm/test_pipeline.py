"""All stages of the corpus pipeline in a row, on a small corpus made up for the test."""

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, n_chars long"


def test_stages_drop_and_cut_what_they_should(spark, scratch):
    draw = random.Random(5)

    def prose(words):
        return " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(words))

    copied, passage, question = prose(120), prose(60), prose(30)
    texts = {1: None, 2: "", 3: copied, 4: copied, 5: copied + " more", 6: f"{prose(40)}\n{passage}", 7: f"{prose(45)}\n{passage}",
             8: f"{prose(50)} {question} {prose(50)}", 9: "short"} | {n: prose(50) for n in range(10, 20)}
    rows = [(n, text, "en", len(text or "")) for n, text in texts.items()]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(n, 0) for n in range(10, 20)] + [(None, 1)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("q1", question), ("q2", None)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs, after = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        if name != "packing":
            assert docs.columns == ["doc_id", "text", "lang", "n_chars"]
            after[name] = {r.doc_id: r.text for r in docs.collect()}
    assert after["toxicity"] == texts
    assert passage in after["line_dedup"][6] and passage not in after["line_dedup"][7]
    assert not {4, 5} & set(after["similar_documents"]) and set(range(6, 20)) <= set(after["similar_documents"])
    kept = after["benchmark_passages"]
    assert question not in kept[8] and set(kept) == set(after["similar_documents"])
    assert {n: text for n, text in kept.items() if n >= 9} == {n: text for n, text in texts.items() if n >= 9}
    assert {r.doc_id for r in docs.select("doc_id").distinct().collect()} == set(kept)
