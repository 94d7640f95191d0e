"""Corpus operators against their libraries, brute force and round trips, on small made-up rows."""

import base64
import hashlib
import itertools
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from faultline.llm import (byte_bpe, fingerprints, language_id, membership, neighbours, ngram_join, packing, queries,
                           secret_scan, sharding, token_counts, warc)
from faultline.llm.byte_units import encoding_of_ranks, parse_ranks
from faultline.llm.tables import tokenizer_file

WORDS = "the a of and Haus élan don't 2024 ok — 日本語 naïve under_score x".split()


def made_up_texts(seed=3, n=60):
    rng = random.Random(seed)
    gaps = [" ", " ", " ", "  ", "\n", "\t", " \n ", "   ", " ", "▁"]
    texts = ["".join(rng.choice(WORDS) + rng.choice(gaps) for _ in range(rng.choice([1, 3, 20, 200]))) for _ in range(n)]
    return [None, "", " ", "   ", "\n\n", "a", "🙂🙂", "\u0000x", "word " * 3000, "x" * 5000, *texts, texts[0]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "clash") for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, key string").repartition(5)


def test_token_counts_equal_the_library(docs):
    import sentencepiece

    model = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    want = {r.doc_id: len(library.encode(r.text or "")) for r in docs.collect()}
    for chunk in (7, 65_536):
        got = token_counts.count_tokens(docs, model, chunk_chars=chunk).collect()
        assert {r.doc_id: r.n_tokens for r in got} == want


def test_token_counts_of_repeated_rows_and_null_keys(spark):
    import sentencepiece

    model = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = [(1, "one two three"), (1, "one two three"), (None, "red green"), (None, "old house"), (None, None), (1, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    want = sorted((str(key), len((text or "").encode()), len(library.encode(text or ""))) for key, text in rows)
    for chunk in (4, 65_536):
        got = token_counts.count_tokens(table, model, chunk_chars=chunk).collect()
        assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in got) == want


def test_byte_bpe_equals_the_library_and_decodes(docs):
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    with open(ranks, "rb") as file:
        library = encoding_of_ranks(parse_ranks(file.read()))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = byte_bpe.decode(byte_bpe.encode(docs, ranks, block_chars=2000), ranks).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.ids == library.encode_ordinary(texts[r.doc_id])
        assert bytes(r.decoded) == texts[r.doc_id].encode()


def test_packing_keeps_every_id_once(docs):
    from tokenizers import Tokenizer

    file = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    rows = packing.pack(docs, file, end_id=1, window=64).collect()
    pieces, sequences = {}, {}
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.length == len(r.ids)
        pieces.setdefault(r.doc_id, []).append((r.start, r.ids))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for r in docs.collect():
        ids = [*library.encode(r.text or "", add_special_tokens=False).ids, 1]
        assert list(itertools.chain(*(ids for _, ids in sorted(pieces[r.doc_id])))) == ids
    for spans in sequences.values():
        ends = list(itertools.accumulate(length for _, length in sorted(spans)))
        assert [offset for offset, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert sum(sum(n for _, n in spans) < 64 for spans in sequences.values()) <= docs.rdd.getNumPartitions()


def test_packing_leaves_no_words_in_its_worker(spark):
    file = tokenizer_file("byte_bpe_50k.json")
    # One task packs all these made-up words, then another in the same worker looks at what is left.
    words = spark.range(5000).select("id", F.concat(F.lit("some word"), F.col("id"), F.lit(" and more")).alias("text")).coalesce(1)
    assert packing.pack(words, file, end_id=1, key="id", with_ids=False).agg(F.sum("length")).first()[0] > 5000

    def left(batches):
        for batch in batches:
            encoder = packing._encoder(file)
            yield batch.from_pydict({"words": [len(encoder.words)], "library": ["library" in vars(encoder)]})

    assert set(map(tuple, spark.range(40).repartition(20).mapInArrow(left, "words long, library boolean").collect())) == {(0, False)}


def test_shards_change_only_into_the_new_one(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    rows = sharding.shard_documents(docs, sharding.even_tree(10), sharding.even_tree(11),
                                    sharding.even_tree(32)).collect()
    assert all(r.grown_shard in (r.shard, 10) for r in rows)
    for shard in range(10):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and 1700 < len(slots) < 2300


def test_shards_take_keys_by_weight_and_only_changed_ones_move_them(spark):
    layout = [sharding.Shard(n // 8, n // 3, n, 1.0 + n % 3) for n in range(24)]
    small = [s._replace(weight=s.weight / 2) for s in layout if s.shard % 4]
    grown = [s._replace(weight=s.weight * 1.8) if s.shard == 5 else s for s in small]
    keys = spark.range(40_000).select(F.when(F.col("id") > 0, F.col("id")).alias("key"))
    placed = keys.select(*[sharding.place("key", tree, layout).alias(name) for name, tree in (
        ("small", small), ("grown", grown), ("lone", small[:1]), ("two", small[:2]))]).collect()
    total = sum(s.weight for s in small)
    for s in small:
        share = sum(r.small == s.shard for r in placed) / len(placed)
        assert abs(share - s.weight / total) < 0.006
    assert all(r.grown in (r.small, 5) for r in placed) and any(r.grown != r.small for r in placed)
    # Two shards of 24 leave many keys without used room in every descent; they keep the same law.
    assert {r.lone for r in placed} == {1} and {r.two for r in placed} == {1, 2}
    with pytest.raises(ValueError):
        sharding.place("key", grown, small)


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(size=8)]) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(30)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0] * 7 + [None])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in neighbours.nearest(table, "vec_id % 50 = 0", block_rows=40, recall=1.0).collect()}
    vectors = np.array([v for _, v in rows])
    for q in range(0, 330, 50):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        distance[q] = np.inf
        for rank, i in enumerate(np.lexsort((np.arange(330), distance))[:10], 1):
            assert got[q, rank] == (i, pytest.approx(distance[i]))
    assert neighbours.nearest(table.limit(0), "true").count() == 0
    assert neighbours.nearest(table.filter("vec_id in (3, 900)"), "true").count() == 0


@pytest.mark.parametrize("directions", [4, 16])
def test_nearest_vectors_are_found_on_curves_of_many_blocks(spark, directions):
    rng = np.random.default_rng(11)
    vectors = rng.normal(size=(6000, directions)) @ rng.normal(size=(directions, 32)) + 0.01 * rng.normal(size=(6000, 32))
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, "vec_id % 40 = 0", block_rows=60).toPandas()
    pairs, hits = set(zip(found["query_id"], found["vec_id"])), 0
    for q in range(0, 6000, 40):
        distance = ((vectors - vectors[q]) ** 2).sum(1)
        distance[q] = np.inf
        hits += sum((q, int(i)) in pairs for i in np.argsort(distance)[:10])
    assert len(pairs) == len(found) == 1500 and hits >= 0.9 * 1500


def word_set(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
def test_similar_texts_equal_brute_force(spark, words, percent):
    rng = random.Random(9)
    texts = [None, "", " ", "one two", "One  TWO", "É a b c", "é a b c"]
    passage = [f"shared{i}" for i in range(30)]
    for family in range(12):
        base = [f"w{rng.randrange(4000)}" for _ in range(rng.choice([6, 40, 90]))] + passage * (family % 3 == 0)
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = f"edit{rng.randrange(10 ** 6)}"
            texts.append(" ".join(copy))
    texts.append(texts[-1])
    sets = [word_set(text, words) for text in texts]
    least = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(range(len(texts)), 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    table = spark.createDataFrame([*enumerate(texts), (None, "no key")], "doc_id long, text string")
    rows = ngram_join.similar_texts(table, words=words, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows if r.doc_id is not None} == {
        i: (len(sets[i]), least[i]) for i in range(len(texts))}
    assert [r.component_id for r in rows if r.doc_id is None] == [None]
    assert ngram_join.similar_texts(table.limit(0)).count() == 0


def test_id_filter_splits_exactly(spark):
    rows = spark.range(1000).withColumnRenamed("id", "k").unionByName(spark.createDataFrame([(None,)], "k long"))
    ids = rows.filter("k % 7 = 0")
    assert membership.among(rows, ids, "k").count() == 143
    assert membership.not_among(rows, ids, "k").count() == 1001 - 143


def test_fingerprints_estimate_likeness(spark):
    rng = random.Random(2)
    pairs = [("", None), ("a b", " a\tb "), ("a b", "")]
    for _ in range(40):
        words = [f"w{rng.randrange(10 ** 6)}" for _ in range(400)]
        cut = rng.randrange(400)
        pairs.append((" ".join(words), " ".join(words[:cut] + [f"v{i}" for i in range(400 - cut)])))
    table = spark.createDataFrame(pairs, "a string, b string")
    prints = table.select("a", "b", fingerprints.fingerprint(F.col("a")).alias("x"), fingerprints.fingerprint(F.col("b")).alias("y"))
    rows = prints.withColumn("near", fingerprints.likeness(F.col("x"), F.col("y"))).collect()
    assert [r.near for r in rows[:3]] == [1.0, 1.0, 0.0]
    errors = [r.near - len(word_set(r.a, 5) & word_set(r.b, 5)) / len(word_set(r.a, 5) | word_set(r.b, 5)) for r in rows[3:]]
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.08


def test_secret_spans(spark):
    # These credentials are made up for the test.
    key = "AKIA" + "Q7" * 8
    random_key = "kJ8vQ2xLp0ZrT5wYn3Bd7HsGf1Mc9RaE6uXi"
    text = f'é🙂 Password: "hunter22x" then {key} and {"0123456789abcdef" * 2}; API_KEY=short token = abc {random_key} plain words'
    found = spark.createDataFrame([(text,), (None,), ("",)], "text string").select(
        "text", secret_scan.secret_spans(F.col("text")).alias("s")).withColumn(
        "masked", secret_scan.redact(F.col("text"), F.col("s.all"))).collect()
    kinds = [(secret_scan.KINDS[s["rank"]], text[s["start"]:s["end"]]) for s in found[0].s["all"]]
    assert kinds == [("assign", 'Password: "hunter22x'), ("access", key), ("hex", "0123456789abcdef" * 2), ("random", random_key)]
    assert found[0].masked == 'é🙂 [secret]" then [secret] and [secret]; API_KEY=short token = abc [secret] plain words'
    assert found[1].s["all"] == [] and found[1].masked is None and found[2].masked == ""


def known_secrets(text):
    """Spans of the known forms by Python's own regex engine."""
    assigned = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?((?-i:[A-Za-z0-9+/_.=-]+))""", re.IGNORECASE)
    found = [(m.start(), 0, m.end()) for m in assigned.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_secrets_in_texts_of_any_length(spark):
    # These credentials are made up for the test.  Long texts put every kind across every cut.
    rng = random.Random(4)
    parts = ["password", "Token", " ", "  ", "=", ": ", '"', "'", "\n", ".", "é", "🙂", "plain words", "AKIA" + "Q7" * 8, "short",
             "hunter22", "0123456789abcdef" * 2, "api_key = ", "secret:", "kJ8vQ2xLp0ZrT5wYn3Bd7HsGf1Mc9RaE6uXi", "x" * 40, "/", ",",
             "\u017fecret=", "PA\u017fSWORD: ", "to\u212aen", "AP\u0130_\u212aEY=", "ap\u0131key"]
    texts = ["".join(rng.choices(parts, k=k)) for k in (1, 5, 50, 500, 2000, 4000) for _ in range(12)] + ["=" * 5000, "a " * 5000, "\n" * 4096]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").repartition(8).select(
        "text", secret_scan.secret_spans(F.col("text")).alias("s")).withColumn(
        "masked", secret_scan.redact(F.col("text"), F.col("s.all"))).collect()
    for r in rows:
        assert [tuple(s) for s in r.s["known"]] == known_secrets(r.text)
        expected, at = [], 0
        for start, _, end in map(tuple, r.s["all"]):
            if start >= at:
                expected += [r.text[at:start], "[secret]"]
            at = max(at, end)
        assert r.masked == "".join(expected) + r.text[at:]


def test_time_of_secret_scan_follows_text_length(spark):
    def seconds(words):
        rows = spark.createDataFrame([(words,)], "n int").select(F.array_join(F.transform(
            F.sequence(F.lit(1), "n"), lambda i: F.md5(i.cast("string").cast("binary"))), " ").alias("text"))
        start = time.monotonic()
        found = rows.select("text", secret_scan.secret_spans(F.col("text"))["all"].alias("s")).select(
            F.size("s"), F.length(secret_scan.redact(F.col("text"), F.col("s")))).first()
        assert tuple(found) == (words, 9 * words - 1)
        return time.monotonic() - start

    seconds(1_000)
    assert seconds(160_000) < 60


def found_share(spark, texts, keys):
    """The share of the keys that are found whole in their texts."""
    rows = spark.createDataFrame([*zip(texts, keys)], "text string, key string").repartition(8).select(
        "text", "key", secret_scan.secret_spans(F.col("text"))["all"].alias("spans")).collect()
    return sum(any(r.text[s["start"]:s["end"]] == r.key for s in r.spans) for r in rows) / len(rows)


@pytest.mark.parametrize(("symbols", "sizes"), [
    ("0123456789ABCDEF", (20, 24, 32, 40, 64)), ("0123456789abcdef", (20, 23)),
    (secret_scan._BASE32, (20, 24, 32, 40, 64)), (secret_scan._BASE64, (20, 24, 32, 40, 64))])
def test_random_keys_are_found_in_every_encoding(spark, symbols, sizes):
    # These keys are made up for the test.
    rng = random.Random(8)
    for size in sizes:
        keys = ["".join(rng.choices(symbols, k=size)) for _ in range(400)]
        assert found_share(spark, [f"a key {key} here" for key in keys], keys) > 0.84


def test_numbers_repeats_and_words_are_no_keys(spark):
    rng = random.Random(8)
    numbers = ["".join(rng.choices("0123456789", k=22)) + "A" for _ in range(200)]
    repeats = [("".join(rng.choices("0123456789ABCDEF", k=7)) + "1A") * 4 for _ in range(200)]
    words = ["".join(rng.choices("THE WATER HOUSE CHAPTER REPORT ANNUAL MEETING STATION".split(), k=5)) + "2" for _ in range(200)]
    for texts in (numbers, repeats, words):
        assert found_share(spark, texts, texts) < 0.02


def test_long_words_do_not_hide_keys(spark):
    # These keys are made up for the test.
    rng = random.Random(6)
    keys = ["".join(rng.choices(secret_scan._BASE64, k=24)) for _ in range(300)]
    words = " ".join(["incomprehensibilities", "-" * 30, "usr/share/dictionaries/words"] * 17)
    assert found_share(spark, [f"{words} {key} {words}" for key in keys], keys) > 0.88


def test_least_score_ranks_every_labelled_text(spark):
    rows = spark.range(40_000).select(F.when(F.col("id") % 4 > 0, "en").alias("lang"), F.struct(
        F.when(F.col("id") % 4 == 1, language_id.UNKNOWN).otherwise("en").alias("lang_pred"),
        (F.pmod(F.xxhash64("id"), F.lit(10_007)) / 10_007).alias("score")).alias("__language"))
    scores = sorted(r.score for r in rows.filter("lang = 'en' and __language.lang_pred = 'en'").select("__language.score").collect())
    assert language_id.least_score(rows) == scores[len(scores) // 200 - 1]
    assert language_id.least_score(rows.filter("lang is null")) == 0.0


def test_languages_of_held_out_texts(spark):
    words = {"en": "the and with from this that house water", "de": "der und mit von dieser dass haus wasser",
             "fr": "le et avec depuis cette que maison eau"}
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(words[lang].split(), k=12)), lang) for i, lang in enumerate(list(words) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs.filter("doc_id < 120"))
    got = language_id.predict(docs.filter("doc_id >= 120"), model).collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in got)
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    assert [r.lang_pred for r in language_id.predict(odd, model).collect()] == ["und"] * 3


def test_only_known_languages_stay(spark):
    words = {"en": "the and with from this that house water", "de": "der und mit von dieser dass haus wasser"}
    rng = random.Random(4)
    known = [(i, " ".join(rng.choices(words[lang].split(), k=12)), lang) for i, lang in enumerate(list(words) * 200)]
    others = ["Это обычный русский текст о погоде и о доме у реки", "今天天气很好，我们去公园散步。", "=== 17 | x | 2024 ###", "12 !"]
    docs = spark.createDataFrame([*known, *((1000 + i, text, None) for i, text in enumerate(others))], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert max(kept) < 1000 and len(kept) >= 0.99 * len(known)


def test_archives_round_trip(spark, scratch_dir):
    pages = [(1, "http://b.example/x", "<p>é</p>"), (2, "http://a.example/", "<p>é</p>"), (3, None, None), (4, "not a url", ""),
             (5, "http://a.example/\r\nX: y", "WARC/1.1\r\n\r\n"), (6, "http://b.example/x", "<p>é</p>")]
    path = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), os.path.join(scratch_dir, "warc"))
    rows = {int(r.record_id.removeprefix(warc.RECORD_ID)): r for r in warc.capture_index(spark, path).collect()}
    assert [rows[i].record_type for i in range(1, 7)] == ["revisit", "revisit", "revisit", "response", "response", "response"]
    assert rows[1].refers_to == rows[2].refers_to == warc.RECORD_ID + "6" and rows[4].refers_to is None
    for i, _, html in pages:
        assert rows[i].payload_bytes == len((html or "").encode())
        assert rows[i].payload_digest == base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_pages_without_id_are_archived(spark, scratch_dir):
    pages = [(7, "http://a.example/", "<p>x</p>"), (None, "http://b.example/", "<p>x</p>"), (None, "http://c.example/", "<p>y</p>"),
             (None, "http://d.example/", "<p>y</p>"), (None, None, None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(os.path.join(scratch_dir, "pages.parquet"))
    rows = queries.archived_pages(spark, scratch_dir).collect()
    assert sorted((str(r.page_id), str(r.url), r.payload_bytes) for r in rows) == sorted(
        (str(i), str(url), len(html or "")) for i, url, html in pages)
    kinds = {r.url: (r.record_type, r.refers_to) for r in rows}
    assert kinds["http://a.example/"] == ("response", None) and kinds["http://b.example/"] == ("revisit", 7)
    assert sorted(kinds[f"http://{host}.example/"][0] for host in "cd") == ["response", "revisit"]


def test_one_copy_stays_without_unique_ids(spark):
    text, other = " ".join(f"w{i}" for i in range(50)), " ".join(f"v{i}" for i in range(50))
    rows = [(1, text), (1, text), (None, text), (None, other), (None, other), (2, "a text of its own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(r.text for r in kept) == sorted([text, other, "a text of its own"])
