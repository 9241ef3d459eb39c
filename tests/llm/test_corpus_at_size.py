"""Unusual texts, larger inputs and the whole pipeline. All texts, insults and credentials are made up."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shoplens.llm import near_copies, neighbours, packing, templates, toxicity, warc


@pytest.mark.parametrize("blank", [" ", "\n"])
def test_a_million_blanks_get_their_tokens(blank):
    from tokenizers import Tokenizer

    ranks = packing.default_ranks_file()
    plain = Tokenizer.from_file(os.path.splitext(ranks)[0] + ".json")
    text = "before" + blank * 1_000_001 + "after"
    assert packing.token_ids(text, ranks) == plain.encode(text, add_special_tokens=False).ids


def test_many_short_texts_in_one_batch(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "200000")
    try:
        texts = spark.range(100_000, numPartitions=1).selectExpr("id as doc_id", "concat_ws(' ', 'a', id, 'b', id, 'c', id) as text")
        assert near_copies.shingle_sets(texts).groupBy("n").count().collect() == [(2, 100_000)]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_a_very_short_item_is_only_found_alone(spark):
    docs = spark.createDataFrame([(0, "Yes"), (1, "Yes, that is how it goes, and yes again"), (2, "no")], "doc_id long, text string")
    items = spark.createDataFrame([(5, "Yes")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in templates.find_leaks(docs, items).collect()] == [(0, 5)]


def test_a_page_without_id_keeps_its_payload(spark):
    pages = spark.createDataFrame([(None, None, "hello"), (1, None, "hello"), (2, None, "hello")], "page_id long, url string, html string")
    rows = Counter((r.record_type, r.payload_bytes, r.payload is None) for r in warc.page_records(pages).collect())
    assert rows == {("response", 5, False): 2, ("revisit", 5, True): 1}


def test_insults_of_one_language_leave_another_alone(spark):
    rng = random.Random(3)
    one, two = ([f"{a}{b}" for a in x for b in "aeiou"] for x in (["bl", "tr", "sk", "mon"], ["ge", "sch", "ung", "keit"]))
    insults = ["numbskull", "blockhead", "nitwit"]
    rows = []
    for i in range(600):
        text = rng.choices(one if i % 2 else two, k=40)
        if toxic := i % 10 == 1:
            text[rng.randrange(40)] = rng.choice(insults)
        rows.append((i, " ".join(text), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    known, held = docs.where("doc_id < 400"), docs.where("doc_id >= 400")
    scored = toxicity.score(held, toxicity.fit(known, known.select("doc_id", "label"))).join(held, "doc_id")
    assert scored.where((F.col("score") >= 0.5) != (F.col("label") == 1)).count() == 0


def test_neighbour_graph_finds_nearly_all_neighbours(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(40, 16))[rng.integers(40, size=2000)] + 0.4 * rng.normal(size=(2000, 16))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = neighbours.nearest(frame, F.col("vec_id") % 50 == 0).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 2000, 50):
        near = unit @ unit[q]
        near[q] = -2
        hits += len(set(np.argsort(-near)[:5].tolist()) & {r.vec_id for r in got if r.query_id == q})
    assert len(got) == 200 and hits >= 180


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(8)

    def prose(words=60):
        return " ".join(rng.choice("the of and to in is that it was for on are with as his they at be this".split()) +
                        rng.choice(["", "ing", "ed", "er"]) for _ in range(words)) + "."

    item = "if a train leaves at 9 and covers 120 km before it meets Maria then how long does the whole trip take her"
    texts = [prose() for _ in range(30)]
    copied = texts[0] + " end"
    texts += [copied, "so " + prose() + " " + item, prose() + " password = hunter2xyz", "12345 !!! 678", None]
    docs = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path)).checkpoint()
        assert left.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id for r in left.select("doc_id").collect()})
    everything = set(range(35))
    assert kept == [everything - {33, 34}, everything - {33, 34, 30}, everything - {33, 34, 30, 31}, everything - {33, 34, 30, 31}]
    hidden = left.where("doc_id = 32").first()
    assert "hunter2xyz" not in hidden.text and hidden.n_chars == len(hidden.text)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").collect()} == kept[-1]
