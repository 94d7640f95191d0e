"""Collocations against a plain count of every phrase, on small made-up rows."""

import random
import re
from collections import Counter

import pytest

from faultline.llm import collocations


def plainly(rows, least, top):
    """Counts and scores of all phrases with Python integers."""
    counts, total = Counter(), Counter()
    for text, language in rows:
        language = "und" if language is None else language
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[language] += len(words)
            for n in (1, 2, 3):
                counts.update((language, tuple(words[i:i + n])) for i in range(len(words) - n + 1))
    found = {}
    for (language, words), a in counts.items():
        if len(words) < 2 or a < least:
            continue
        longer = [b for (other, long), b in counts.items() if other == language and len(long) > len(words) and b >= least
                  and any(long[i:i + len(words)] == words for i in range(len(long)))]
        if any(100 * b >= 50 * a for b in longer):
            continue
        cuts = [(1_000_000 * a * a // (counts[language, words[:k]] * counts[language, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        found.setdefault(language, []).append((-score, -a, " ".join(words).encode(), counts[language, words[:k]], counts[language, words[k:]]))
    return {(language, rank, phrase.decode(), -a, left, right, total[language], -score)
            for language, phrases in found.items()
            for rank, (score, a, phrase, left, right) in enumerate(sorted(phrases)[:top], 1)}


def made_up_rows(n=150, seed=5):
    rng = random.Random(seed)
    words = ["New", "york", "the", "a", "of", "größe", "日本", "x\u0000", "Big", " ", "apple", "ÉLAN"]
    gaps = [" "] * 9 + ["\t", ", ", ".", "\n", "  ", "!?"]
    rows = [("".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.choice([1, 4, 60]))), rng.choice(["en", "de", None, "und"]))
            for _ in range(n)]
    return [(None, "en"), ("", "fr"), (" \t", None), *rows, rows[0], rows[0]]


@pytest.mark.parametrize("held, burst, chunk", [(collocations.HELD_PHRASES, collocations.BURST, collocations._CHUNK_BYTES), (300, 20, 50)])
def test_collocations_equal_a_plain_count(spark, monkeypatch, held, burst, chunk):
    rows = made_up_rows()
    monkeypatch.setattr(collocations, "BURST", burst)
    monkeypatch.setattr(collocations, "_CHUNK_BYTES", chunk)
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "text string, lang string, n long, phrase string").repartition(5)
    for sizes in ((1, 2), (3,), (2,)):
        # The counter alone, with runs that leave early, hash tables that burst and word ids that start anew.
        counter, counted = collocations.PhraseCounter(sizes, held=held, max_ids=1 << 21 if held > 300 else 40), Counter()
        runs = [run for text, language in rows for run in counter.count("und" if language is None else language, [text or ""])]
        for run in [*runs, *counter.spill(0)]:
            for r in run.to_pylist():
                counted[r["lang"], r["phrase"]] += r["n"]
        assert {(r.lang, r.phrase): r.n for r in collocations.phrase_counts(docs, sizes).collect()} == dict(counted)
    got = {tuple(r) for r in collocations.collocations(docs, least_count=5, top=12).collect()}
    assert got == plainly(rows, 5, 12) and len(got) > 20


def test_collocations_of_large_counts_are_exact(spark):
    # Products pass 64 bits, and the two scores differ in their last digit only.
    assert spark.sql("""select cast(3000000019 as decimal(15,0)) * cast(3000000019 as decimal(15,0)) * cast(1000000 as decimal(7,0))
        div (cast(3000000021 as decimal(15,0)) * cast(3000000020 as decimal(15,0)))""").first()[0] == \
        1_000_000 * 3000000019 ** 2 // (3000000021 * 3000000020)


def test_no_documents_have_no_collocations(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
