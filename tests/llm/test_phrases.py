"""Collocations against a plain count of all phrases, on made-up texts."""

import random
import re
from collections import Counter

import pytest

from logpulse.llm import phrases

DOCS = "doc_id long, text string, lang string, n long, word string, phrase string"


def plain_collocations(rows, longest, least, most, explained=100):
    total, counts = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for i in range(len(words)):
                for j in range(i + 1, min(len(words), i + longest) + 1):
                    counts[lang, tuple(words[i:j])] += 1
    frequent = {k: n for k, n in counts.items() if n >= least}
    out = []
    for (lang, phrase), a in frequent.items():
        if len(phrase) == 1:
            continue
        inside = lambda long: any(long[i : i + len(phrase)] == phrase for i in range(len(long) - len(phrase) + 1))
        if any(lang == other and len(long) > len(phrase) and 100 * n >= explained * a and inside(long) for (other, long), n in frequent.items()):
            continue
        cuts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
        score, _, (l, r) = min((1000 * a * total[lang] // (l * r), k, (l, r)) for k, (l, r) in enumerate(cuts))
        out.append((lang, " ".join(phrase), a, l, r, total[lang], score))
    ranked = []
    for lang in sorted(total):
        own = sorted((r for r in out if r[0] == lang), key=lambda r: (-r[6], -r[2], r[1].encode()))[:most]
        ranked += [(lang, i + 1, *r[1:]) for i, r in enumerate(own)]
    return ranked


@pytest.fixture(scope="module")
def rows():
    """Made-up texts over few words, with fixed phrases, odd blanks, marks, repeats, nulls and a very long one."""
    rng = random.Random(7)
    parts = ["a", "b", "B", "é", "数", "c d", "new york city", "San Francisco", "san francisco bay", "a a a", ".", ",", "\n", "\t", " ", "x-y", "!"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(300)]
    texts += ["", None, "   ", "..", "the end", "word " * 5000, texts[0], texts[0]]
    return [(t, rng.choice(["en", "en", "fr", None, "und"])) for t in texts]


@pytest.mark.parametrize("least,most,explained,chunk", [(8, 50, 100, 2_000_000), (3, 100_000, 80, 500)])
def test_collocations_equal_a_plain_count(spark, rows, monkeypatch, least, most, explained, chunk):
    monkeypatch.setattr(phrases, "CHUNK_WORDS", chunk)
    docs = spark.createDataFrame([(i, t, lang, 1, "x", "y") for i, (t, lang) in enumerate(rows)], DOCS).repartition(3)
    found = phrases.collocations(docs, 5, least, most, explained).orderBy("lang", "rank").collect()
    assert [tuple(r) for r in found] == plain_collocations(rows, 5, least, most, explained)


def test_scores_beyond_64_bits_are_exact(spark):
    found = spark.createDataFrame([("en", "x y", 2, 3_000_000_001), ("en", "x", 1, 4_000_000_007), ("en", "y", 1, 5_000_000_003)], "lang string, phrase string, words int, n long")
    totals = spark.createDataFrame([("en", 90_000_000_000_001)], "lang string, total long")
    (row,) = phrases.rank_phrases(found, totals).collect()
    assert row["score"] == 1000 * 3_000_000_001 * 90_000_000_000_001 // (4_000_000_007 * 5_000_000_003)


def test_texts_without_frequent_phrases_have_no_collocations(spark):
    for texts in ([], [(1, None, None, 1, "x", "y")], [(1, "one two. three", "en", 1, "x", "y")]):
        assert phrases.collocations(spark.createDataFrame(texts, DOCS)).count() == 0
