"""Operators on training text against brute force, exact round trips and expected spans. All texts are made up."""

import os
import random
import re
import tempfile
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import language, near_copies, neighbours, packing, passages, quality, secrets, templates, toxicity, warc

DOCS = "doc_id long, text string, n string, digest string"  # extra columns have names used inside the operators


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], DOCS)


def prose(seed, words, vocabulary=4000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def word_sets(texts):
    out = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        out.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    return out


def test_near_copies_equal_brute_force(spark):
    base, rng = prose(1, 60).split(), random.Random(2)
    texts = [None, "", " \n ", "one two", "One  two", "one two three", prose(3, 300), prose(3, 300) + " end"]
    for _ in range(200):  # a family whose members are now above, now below the threshold
        w = list(base)
        for _ in range(rng.randrange(7)):
            w[rng.randrange(60)] = f"new{rng.randrange(99)}"
        texts.append(" ".join(w[rng.choice([0, 0, 5]):rng.choice([60, 60, 50])]))
    texts += [" ".join(base)] * 3 + [prose(s, 40) for s in range(10, 20)]
    sets, root = word_sets(texts), list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(texts)), 2):
        both = len(sets[i] & sets[j])
        if both and 100 * both >= 75 * len(sets[i] | sets[j]):
            a, b = sorted((find(i), find(j)))
            root[b] = a
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copies(frame(spark, texts)).collect()}
    assert got == {i: (len(sets[i]), find(i)) for i in range(len(texts))}


def test_parity_bits_never_hide_a_common_shingle():
    rng = np.random.default_rng(5)
    for size in (1, 40, 700):
        a, b = (np.unique(rng.integers(0, 2 * size, size).astype(np.uint64) * np.uint64(0x9E3779B97F4B)) for _ in range(2))
        differ = int(np.bitwise_count((near_copies.parity(a) ^ near_copies.parity(b)).view(np.uint64)).sum())
        assert len(a) + len(b) - differ >= 2 * len(np.intersect1d(a, b))


def test_a_large_group_among_near_misses_equals_brute_force(spark):
    rng, base = random.Random(8), prose(77, 120).split()
    texts = []
    for i in range(150):  # every text has 1 to 6 words of its own, so many pairs lie just beside the threshold
        own = base[:]
        for at in rng.sample(range(120), 1 + i % 6):
            own[at] = f"own{i}at{at}"
        texts.append(" ".join(own))
    sets = word_sets(texts)
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = {r.doc_id: r.component_id for r in near_copies.near_copies(frame(spark, texts)).collect()}
    assert 1 < len(set(group)) < len(texts)
    assert got == dict(enumerate(group))


def test_packing_is_gapless_and_keeps_ids(spark):
    from tokenizers import Tokenizer
    texts = [None, "", "a short one", prose(5, 900), "naïve café\n\n  x", "one  <|endoftext|> two<|endoftext|>"] + [prose(s, s * 7) for s in range(20)]
    pieces = packing.token_pieces(frame(spark, texts))
    rows = packing.pack(pieces, key=["doc_id", "piece"]).collect()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids.setdefault(r.doc_id, []))
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert ids == {i: [*plain.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 1024
    assert len(sequences) <= -(-sum(sequences.values()) // 1024) + 1


def test_secrets_and_redaction(spark):
    body = "0123456789abcdefghijABCDEFGHIJ"  # made-up token with a right checksum
    value, check = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        check = secrets.DIGITS[digit] + check
    texts = ["é Api_Key = 'abc123x' done", "token=abc", f"see ghp_{body}{check} ok", f"see ghp_{body}000000 ok",
             "AKIA" + "Z" * 16, "f" * 24 + "g", None, ""]
    got = [[(s.kind, s.start, s.end) for s in r.spans] for r in secrets.secret_spans(frame(spark, texts)).orderBy("doc_id").collect()]
    assert got == [[("assign", 2, 20)], [], [("checked", 4, 44)], [], [("access", 0, 20)], [("hex", 0, 24)], [], []]
    clean = [r.text for r in secrets.redact(frame(spark, texts)).orderBy("doc_id").collect()]
    assert clean[0] == "é [secret]' done" and clean[1] == texts[1] and clean[6] is None


def test_warc_round_trip_and_filters(spark):
    pages = [(3, "http://a/\n", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "http://b/", None), (4, "http://c/", "x" * 70_000)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    warc.register(spark)
    warc.page_records(spark.createDataFrame(pages, "page_id long, url string, html string")) \
        .write.format("warc").mode("append").save(folder)
    rows = {r.record_id: r for r in spark.read.format("warc").option("payload", "true").load(folder).collect()}
    assert rows["<urn:page:3>"].record_type == "revisit" and rows["<urn:page:3>"].refers_to == "<urn:page:1>"
    assert rows["<urn:page:3>"].payload_bytes == 9 and rows["<urn:page:3>"].target_uri == "http://a/%0A"
    assert {i: bytes(r.payload).decode() for i, r in rows.items() if r.payload is not None} == \
        {"<urn:page:1>": "<p>é</p>", "<urn:page:2>": "", "<urn:page:4>": "x" * 70_000}
    assert spark.read.format("warc").load(folder).where("record_type = 'revisit'").count() == 1


def test_repeated_passage_goes_and_offsets_stay(spark):
    passage = "The same words stand here again. " + " ".join(f"p{i}" for i in range(40)) + "."
    texts = [f"first {passage} tail", f"second é start {passage} other end", "All rights reserved.", "All rights reserved.", None, ""]
    rows = passages.remove_repeats(frame(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [texts[0], "second é start  other end", *texts[2:]]
    (span,) = rows[1].removed
    assert texts[1][span.start:span.stop] == passage


def test_changed_benchmark_item_is_found(spark):
    item = "if a train leaves at 9 and covers 120 km before it meets Maria then how long does the 120 km trip take her"
    other = item.replace("120", "75").replace("Maria", "Peter")
    mixed = item.replace("120", "75", 1)  # one value with two counterparts
    docs = frame(spark, ["so, " + item, "well " + other + " I ask", "well " + mixed, prose(1, 50), None, ""])
    marks = spark.createDataFrame([(7, item), (8, None), (7, item)], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.changed) for r in templates.find_leaks(docs, marks).collect()}
    assert got == {(0, 7, False), (1, 7, True)}


def test_item_with_added_words_or_merged_values_is_found(spark):
    item = ("a farmer in the north has 3 red barns and 5 green sheds that he wants to paint before winter and so he asks Maria "
            "to bring 1200 small tins of paint from the shop in town by the end of this week")
    changes = [("Maria", "Mary Ann"), ("1200", "1 200"), ("before winter", "long before winter"), ("3", "6")]
    docs = frame(spark, [f"{prose(i, 20)} {item.replace(*change).replace('5', '6')} {prose(i + 9, 20)}" for i, change in enumerate(changes)])
    found = templates.find_leaks(docs, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert {(r.doc_id, r.changed) for r in found.collect()} == {(0, True), (1, True), (2, True), (3, True)}


def test_short_and_numeric_items_are_found_inside_longer_documents(spark):
    items = ["What is the capital of France?", "12 7 19 + 5 3", "Who wrote the old book about Maria and her two sisters?"]
    docs = frame(spark, [f"{prose(i, 20)} {item} {prose(i + 9, 20)}" for i, item in enumerate(items)] + ["and 12 7 18 + 5 3 is no copy of it at all"])
    marks = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.changed) for r in templates.find_leaks(docs, marks).collect()}
    assert got == {(0, 0, False), (1, 1, False), (2, 2, False)}


def test_languages(spark):
    one, two = ("the cat and the dog sat on the mat " * 3, "el perro y los gatos comen pan con queso " * 3)
    learn = spark.createDataFrame([("en", one), ("es", two), (None, one), ("en", None)] * 5, "lang string, text string")
    rows = language.identify(frame(spark, ["the dog and the cat", "los perros comen queso", None, "123 !?", ""]), language.fit(learn))
    assert [r.lang_pred for r in rows.orderBy("doc_id").collect()] == ["en", "es", "und", "und", "und"]


def test_rare_language_is_learned_in_a_large_table(spark):
    rare = [f"el perro y los gatos comen pan con queso {end}" for end in ("siempre", "ahora")]
    common = spark.range(70_000).select(F.lit("en").alias("lang"), F.concat(F.lit("the cat sat on mat "), "id").alias("text"))
    model = language.fit(common.unionByName(spark.createDataFrame([("es", t) for t in rare], "lang string, text string")))
    assert model.languages == ["en", "es"]
    assert language.identify(frame(spark, ["los perros comen queso"]), model).first().lang_pred == "es"


def test_quality_tells_noise_from_prose(spark):
    texts = [prose(i, 80) for i in range(30)] + [f"buy{i} " * 60 for i in range(30)] + [None]
    rows = quality.document_statistics(frame(spark, texts)).withColumn("label", F.when(F.col("doc_id") < 30, 1).when(F.col("doc_id") < 60, 0))
    score = {r.doc_id: r.score for r in quality.score(rows, quality.fit(rows)).collect()}
    assert min(score[i] for i in range(30)) > 0.5 > max(score[i] for i in range(30, 60)) and 0 <= score[60] <= 1


def test_disguised_insults_are_toxic(spark):
    texts = [prose(i, 30) + (". what a blockhead you are" if i % 2 else ". what a day") for i in range(40)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, label int")
    model = toxicity.fit(frame(spark, texts), labels)
    rows = toxicity.score(frame(spark, ["you block-head", "you b l o c k h e a d", "you blockhxead", "a fine day", None, ""]), model)
    score = [r.score for r in rows.orderBy("doc_id").collect()]
    assert min(score[:3]) > 0.5 > max(score[3:])


def test_short_insults_with_an_inserted_letter_or_spelled_out_are_toxic(spark):
    # made-up texts; "morion" is an ordinary word here, though it is "moron" with one letter more
    ends = [". what a fine morion", ". what an idiot", ". what a day", ". you moron", ". a good day", ". such a loser"]
    texts = [prose(i, 30) + ends[i % 6] for i in range(60)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, label int")
    model = toxicity.fit(frame(spark, texts), labels)
    late = "everybody in this town knows that you are an idiot"
    asked = ["you idxiot", "you moxron", "you loxser", "idiiot", " ".join(late.replace(" ", "")), late.replace(" ", "_"),
             " ".join("youareanidiot"), "a morion", "come closer", " ".join("everybodyinthistownknowsthatitisafineday")]
    score = [r.score for r in toxicity.score(frame(spark, asked), model).orderBy("doc_id").collect()]
    assert min(score[:7]) >= 0.5 > max(score[7:])


def test_neighbours_of_small_tables_are_exact(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(60, 8))
    x[5] = x[50] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(60, None), (61, [0.0] * 8), (62, [float("nan")] * 8), (63, [None] * 8)]
    got = {}
    for r in neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect():
        got.setdefault(r.query_id, {})[r.rank] = r.vec_id
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    for q in (0, 50):
        s = np.round(unit @ unit[q], 12)
        s[q] = -2
        assert [got[q][k] for k in range(1, 6)] == np.lexsort((np.arange(60), -s))[:5].tolist()
    assert set(got) == {0, 50}


@pytest.mark.parametrize("run", [
    near_copies.near_copies, secrets.secret_spans, passages.remove_repeats, quality.document_statistics,
    lambda d: packing.pack(packing.token_pieces(d), ["doc_id", "piece"]), lambda d: language.identify(d, language.fit(d.withColumn("lang", F.lit("en")))),
    lambda d: toxicity.score(d, toxicity.fit(d, d.select("doc_id", F.lit(1).alias("label")))),
    lambda d: templates.find_leaks(d, d.select(F.col("doc_id").alias("item_id"), "text"))])
def test_empty_tables(spark, run):
    assert run(spark.createDataFrame([], DOCS)).count() == 0
