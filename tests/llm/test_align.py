"""Token alignment against encoding whole texts and counting links one by one, on made-up texts."""

import hashlib
import random
from collections import Counter
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from logpulse.llm import align, tokens

BYTES, PIECES = tokens.tokenizer_file("byte_bpe_50k.json"), tokens.tokenizer_file("piece_bpe_32k.model")
DOCS = "doc_id long, text string, a string, b string, place int, block int"


def plain_alignment(rows):
    first, second = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    letters = {decoders.ByteLevel().decode([c]): c for c in first.get_vocab() if len(c) == 1}
    del letters["�"]  # single bytes of longer characters; their lengths are enough here
    found, counts = [], Counter()
    for doc_id, text in rows:
        whole = (" " + (text or "")).encode()
        a, b = first.encode(whole.decode(), add_special_tokens=False).ids, second.encode(text or "")
        in_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        groups, links = [], []
        if text and b"".join(in_b) == whole:
            ends_a = list(accumulate(len(first.id_to_token(i)) for i in a))  # one character stands for one byte
            ends_b = list(accumulate(map(len, in_b)))
            assert ends_a[-1] == len(whole)
            begin = 0
            for end in sorted({*ends_a} & {*ends_b}):
                inside = lambda ids, ends: [i for i, e in zip(ids, ends) if begin < e <= end]
                groups.append(",".join(map(str, inside(a, ends_a))) + "|" + ",".join(map(str, inside(b, ends_b))))
                links.append((inside(a, ends_a)[-1], inside(b, ends_b)[-1]))
                begin = end
        else:
            a = b = []
        counts.update(links)
        found.append((doc_id, a, b, groups, links))
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return sorted(
        (d, len(a), len(b), len(g), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), hashlib.sha256(";".join(g).encode()).hexdigest() if a else "")
        for d, a, b, g, links in found
    )


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: odd blanks, special strings, marks that look like blanks, repeats, nulls and a very long one."""
    rng = random.Random(3)
    parts = ["the", "The,", "cafés", "é", "straße", "it's", "<|endoftext|>", "<s>", "<0x0A>", "\n", "\n\n", "\t", "\xa0", "\x1c", "数据", "😀", "12345", "a▁b", "x\ny", "\x00", "...", "unbelievable", "tokenization"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", " ", " ", "  "]) for _ in range(rng.randint(0, 14))) for _ in range(700)]
    texts += [" ".join(rng.choices(parts[:6], k=30)) for _ in range(100)]
    texts += [None, "", " ", "  ", "▁", "plain words only", "plain words only", "tokenization of the café " * 3000, "x" * 20_000]
    return [(i, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("block,words", [(1 << 15, 1_500_000), (64, 500)])
def test_alignment_equals_whole_texts(spark, rows, monkeypatch, block, words):
    monkeypatch.setattr(align, "BLOCK", block)
    monkeypatch.setattr(align, "BLOCK_WORDS", words)
    docs = spark.createDataFrame([(i, t, "x", "y", 1, 2) for i, t in rows], DOCS).repartition(3)
    found = align.align_tokens(docs, BYTES, PIECES)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(tuple(r) for r in found.collect()) == plain_alignment(rows)


def test_bitmaps_count_documents_and_links(spark):
    docs = spark.createDataFrame([(1, "the the the the"), (2, "the end"), (2, "the end"), (None, "end")], "doc_id long, text string")
    index = align.build_index(docs, BYTES, PIECES)
    counts = {(r["n_docs"], r["n_pair_links"]) for r in align.pair_counts(index).collect()}
    assert counts == {(3, 6), (3, 3)}


def test_no_documents_have_no_links(spark):
    assert align.align_tokens(spark.createDataFrame([], DOCS), BYTES, PIECES).count() == 0
