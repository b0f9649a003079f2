"""Corpus operators against brute-force versions on small made-up rows, odd ones included."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logpulse.llm import blocks, components, counts, mix, naming, nearest, pack, pages, quality, shingles, similar, tokens, toxicity, wavelet

DOCS = "doc_id long, text string, source string, size int, copies string, node long"


def words(rng, n):
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: near and exact copies, nulls, blanks, a repeated row, a repeated id, a very long text."""
    rng = random.Random(4)
    base = [words(rng, n) for n in (3, 8, 40, 40, 200, 900)]
    near = base[4].replace(" ", "  ", 3).upper()
    part = " ".join(base[4].split()[:190]) + " " + words(rng, 9)
    texts = [*base, base[1], near, part, "", None, "   ", "one two", "ONE two", "a" * 30_000, words(rng, 12_000), "x\ny, z. <|endoftext|>!"]
    out = [(i * 3, t, ["b", "a", None, "é"][i % 4], 1, "x", 2) for i, t in enumerate(texts)]
    return [*out, out[2], (3, "same id, other text", "a", 1, "x", 2), (None, "no id", None, 1, "x", 2), (None, "no id", None, 1, "x", 2)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def lower(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_wise_encoding_equals_whole_encoding(name):
    path = tokens.tokenizer_file(name)
    own, whole = tokens.Encoder(open(path, encoding="utf-8").read()), Tokenizer.from_file(path)
    rng = random.Random(1)
    parts = ["the", "The,", "ÀÉx", "straße", "İ", "ΑΣ", "it's", "'S", "12a", "½5", "a½", ",.", "?!", "<|endoftext|>", "<|ENDOFTEXT|>", "\n", "\t", "\x1c", " ", "  ", "é", "数据", "", "A.\nB", "\n\n", "\n\n\n"]
    for _ in range(1500):
        text = "".join(rng.choice(parts) + rng.choice(["", " ", " "]) for _ in range(rng.randint(0, 9)))
        assert np.frombuffer(own.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("newlines", range(1, 7))
def test_runs_of_newlines_are_encoded_as_a_whole(name, newlines):
    path, run = tokens.tokenizer_file(name), "\n" * newlines
    own, whole = tokens.Encoder(open(path, encoding="utf-8").read()), Tokenizer.from_file(path)
    for text in (f"one two{run}three", f"one two{run}", f"one two{run}three four{run}", f"{run}one two", f"one two.{run}- three", run):
        assert np.frombuffer(own.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_mix_keeps_each_source_near_its_target(spark, docs, nothing):
    rng = random.Random(2)
    many = spark.createDataFrame([(i, words(rng, rng.randint(1, 60)), rng.choice(["a", "b", "c", "c", "c", None])) for i in range(900)], "doc_id long, text string, source string")
    chosen = mix.choose_copies(many).toPandas()
    for _, own in chosen.groupby("source", dropna=False):
        assert own["size"].sum() == own.source_size.iloc[0]
        assert abs(own.taken.sum() - own.target.iloc[0]) <= 60
    assert (chosen.taken <= 3 * chosen["size"]).all()
    assert chosen.target.groupby(chosen.source.fillna("-")).first().sum() == pytest.approx(chosen["size"].sum())
    again = mix.choose_copies(many.repartition(7)).toPandas()
    assert dict(zip(again.doc_id, again.taken)) == dict(zip(chosen.doc_id, chosen.taken))
    assert mix.mix_sources(many).count() == chosen.copies.sum()
    assert mix.choose_copies(docs).count() == docs.count() and mix.mix_sources(docs).columns == docs.columns
    assert mix.choose_copies(nothing).count() == 0 and mix.mix_sources(nothing).count() == 0


def test_targets_stop_at_three_times_a_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 2000)], "source string, source_size long")
    assert {r.source: round(r.target) for r in mix.source_targets(sizes).collect()} == {"a": 30, "b": 1987, "c": 993}


def test_best_fit_plan_fills_sequences_without_overlap():
    rng = random.Random(3)
    for _ in range(30):
        sizes = {rng.randint(1, 64): rng.randint(1, 300) for _ in range(rng.randint(1, 25))}
        used = {}
        for size, first, number, each, sequence, offset in pack.plan_best_fit(sizes, 64):
            for i in range(number):
                used.setdefault(sequence + i // each, []).append((offset + i % each * size, size))
        assert sum(map(len, used.values())) == sum(sizes.values())
        for places in used.values():
            end = 0
            for at, size in sorted(places):
                assert at == end
                end += size
            assert end <= 64


def test_packed_documents_hold_all_tokens(docs, rows, nothing):
    path = tokens.tokenizer_file("word_bpe_49k.json")
    packed = pack.pack_documents(docs, path, length=256).toPandas()
    whole = Tokenizer.from_file(path)
    expected = sorted(len(whole.encode(r[1] or "").ids) + 1 for r in rows)
    ends = packed[packed.piece == 0].shape[0]
    assert ends == len(rows) and packed.length.sum() == sum(expected) and packed.length.max() <= 256
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum().tolist()[:-1]]
    assert pack.pack_documents(nothing, path).count() == 0


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(0, 0.2, (400, 12)).round(2)
    vectors[50:60] = vectors[7]
    odd = [(1000, None), (1001, [None] * 12), (1002, [float("nan")] * 12), (1003, [float("inf")] * 12), (None, [1.0] * 12)]
    data = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>")
    got = nearest.top_products(data, F.col("vec_id") % 10 == 0, k=7).toPandas().sort_values(["query_id", "rank"])
    scaled = np.floor(vectors.astype(np.float32).astype(float) * 1024).astype(int)
    for q in range(0, 400, 10):
        scores = scaled @ scaled[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:7]
        own = got[got.query_id == q]
        assert own.vec_id.tolist() == best and own.score.tolist() == scores[best].tolist()
    assert set(got.query_id) == set(range(0, 400, 10))
    assert nearest.top_products(data.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_large_components_keep_their_value(spark):
    rows = [(0, [1.0, -0.5]), (1, [100_000.0, 0.0]), (2, [200_000.0, 0.0]), (3, [-2_000_000.0, 0.0])]
    got = nearest.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") == 0, k=1).collect()
    assert [(r.vec_id, r.score) for r in got] == [(2, 200_000 * 1024 * 1024)]
    for value in (3_000_000.0, -1e30):
        with pytest.raises(ValueError, match="too long"):
            nearest.top_products(spark.createDataFrame([*rows, (4, [value, 0.0])], "vec_id long, embedding array<float>"), F.col("vec_id") == 0)


def test_copies_are_found_by_text_alone(docs, rows, nothing):
    for size in (7, 8192):
        got = naming.find_copies(docs, size).toPandas()
        groups = {}
        for r in rows:
            groups.setdefault(hashlib.sha256(lower(r[1]).encode()).hexdigest(), []).append(r[0])
        assert len(got) == len(rows)
        for digest, own in got.groupby("text_sha256"):
            assert len(own) == len(groups[digest]) == own.group_size.iloc[0] and own.kept.sum() == 1
            known = [i for i in groups[digest] if i is not None]
            assert not known or (own.keep_id == max(known)).all()
    assert naming.drop_copies(docs).count() == len(groups)
    assert naming.find_copies(nothing).count() == 0 and naming.drop_copies(nothing).count() == 0


def _sets(rows):
    out = []
    for r in rows:
        own = [w for w in lower(r[1]).replace("\n", " ").split(" ") if w]
        out.append({tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set())
    return out


# With 0, all pairs are left after one turn; with one set a key, frequent keys are split over buckets.
@pytest.mark.parametrize("worth_a_turn, sets_per_key", [(similar.WORTH_A_TURN, similar.SETS_PER_KEY), (0, similar.SETS_PER_KEY), (0, 1)])
def test_similar_groups_equal_brute_force(spark, docs, rows, nothing, monkeypatch, worth_a_turn, sets_per_key):
    monkeypatch.setattr(similar, "WORTH_A_TURN", worth_a_turn)
    monkeypatch.setattr(similar, "SETS_PER_KEY", sets_per_key)
    rng = random.Random(8)
    made = list(rows)
    for start in range(12):  # groups of edited copies, some just above and some just below the limit
        text = words(rng, rng.randint(5, 70)).split()
        for i in range(6):
            text = [w if rng.random() > 0.02 else "new" for w in text]
            made.append((1000 + start * 10 + i, " ".join(text), None, 1, "x", 2))
    common = words(rng, 60).split()
    for i in range(40):  # one large group, whose sets differ in one or two places each
        made.append((2000 + i, " ".join(f"new{i}" if rng.random() < 0.025 else w for w in common), None, 1, "x", 2))
    table = spark.createDataFrame(made, DOCS).repartition(4)
    got = similar.similar_groups(table).toPandas()
    sets = _sets(made)
    root = list(range(len(made)))
    for i in range(len(made)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * len(sets[i] | sets[j]) and root[i] != root[j]:
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    expected = []
    for i, r in enumerate(made):
        known = [made[j][0] for j in range(len(made)) if root[j] == root[i] and made[j][0] is not None]
        expected.append((r[0] if r[0] is not None else -1, len(sets[i]), min(known) if known else -1))
    assert sorted(zip(got.doc_id.fillna(-1), got.n_shingles, got.component_id.fillna(-1))) == sorted(expected)
    assert similar.similar_groups(nothing).count() == 0 and similar.drop_similar(nothing).count() == 0
    assert similar.drop_similar(table).columns == table.columns


def test_sets_of_unlike_size_do_not_meet(spark):
    rng = random.Random(11)
    passage = words(rng, 30)
    texts = [passage, f"{passage} {words(rng, 200)}", words(rng, 60), f"{passage} {words(rng, 3)}"]
    counters = np.zeros(similar.COUNTERS)

    def met(*chosen):
        rows = spark.createDataFrame([(i, texts[i]) for i in chosen], "doc_id long, text string")
        return similar._meetings(rows, counters, 2, 400, 75).select("node").distinct().count()

    assert met(0, 1, 2) == 0 and met(0, 1, 2, 3) == 2


def test_profiles_tell_large_sets_apart():
    rng = np.random.default_rng(3)
    one, other = (np.unique(rng.integers(0, 1 << 64, 20_000, np.uint64)) for _ in range(2))
    near = np.unique(np.concatenate([one[rng.random(len(one)) < 0.9], other[:500]]))
    shorter = one[rng.random(len(one)) < 0.8][:16_000]
    profile = {name: similar._profile(s) for name, s in (("one", one), ("other", other), ("near", near), ("shorter", shorter))}
    assert not similar._fine_parts_fit(profile["one"], profile["other"], 75)
    assert similar._fine_parts_fit(profile["one"], profile["near"], 75) and similar._fine_parts_fit(profile["shorter"], profile["one"], 75)
    assert similar._fine_parts_fit(profile["one"], similar._profile(one[:1000]), 75)  # without finer parts nothing is ruled out


def test_only_the_near_copy_of_a_repeated_id_goes(spark):
    rng = random.Random(5)
    text = words(rng, 80)
    made = [(1, text), (6, text + " more"), (6, words(rng, 50)), (6, None), (7, "")]
    left = similar.drop_similar(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert sorted(left, key=str) == sorted(made[:1] + made[2:], key=str)


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 90), (95, 100), (7, 7)], "a long, b long")
    roots = {r.node: r.root for r in components.components(links).collect()}
    assert roots == {**{i: 0 for i in range(61)}, 90: 90, 95: 90, 100: 90}


def test_shingles_ignore_blanks_and_case():
    one, other, short, none = shingles.shingle_sets(["A b\tc  d e f", "a B c d\ne f ", "a b", None])
    assert len(one) == 2 and (one == other).all() and len(short) == 1 and len(none) == 0


def test_token_counts_come_from_the_cache_next_time(spark, docs, rows, scratch, nothing):
    path, cache = tokens.tokenizer_file("byte_bpe_50k.json"), f"{scratch}/cache"
    whole = Tokenizer.from_file(path)
    expected = sorted((r[0] if r[0] is not None else -1, len((r[1] or "").encode()), len(whole.encode(r[1] or "").ids)) for r in rows)
    for _ in range(2):
        got = counts.count_tokens(docs, path, cache).toPandas()
        assert sorted(zip(got.doc_id.fillna(-1), got.n_bytes, got.n_tokens)) == expected
    assert spark.read.parquet(cache).count() == len({r[1] or "" for r in rows})
    assert counts.count_tokens(nothing, path, f"{scratch}/none").count() == 0


def test_wavelet_matrix_answers_without_decoding():
    rng = np.random.default_rng(6)
    ids = rng.integers(0, 50, 3000)
    matrix = wavelet.WaveletMatrix.build(ids, 6)
    assert (matrix.decode() == ids).all()
    assert [matrix.access(i) for i in range(0, 3000, 97)] == ids[::97].tolist()
    for value in (0, 17, 49, 63, 64):
        places = np.flatnonzero(ids == value)
        assert matrix.rank(value, 3000) == len(places) and matrix.rank(value, 1000) == (places < 1000).sum()
        assert [matrix.select(value, k) for k in range(min(5, len(places)))] == places[:5].tolist()
        assert matrix.select(value, len(places)) == -1
    assert wavelet.WaveletMatrix.build(ids[:0], 6).decode().size == 0


def test_token_files_round_trip(spark, docs, rows, scratch, monkeypatch, nothing):
    path = tokens.tokenizer_file("word_bpe_49k.json")
    wavelet.write_shards(docs, path, f"{scratch}/shards")
    got = wavelet.read_documents(spark, f"{scratch}/shards").toPandas().sort_values("start")
    whole = Tokenizer.from_file(path)
    crc = sorted(zlib.crc32(np.array([*whole.encode(r[1] or "").ids, 2], "<u4").tobytes()) for r in rows)
    assert sorted(got.ids_crc32) == crc and got.start.tolist() == [0, *got.n_tokens.cumsum().tolist()[:-1]]
    assert got.doc_id.fillna(-1).is_monotonic_increasing
    wavelet.write_shards(nothing, path, f"{scratch}/empty")
    assert wavelet.read_documents(spark, f"{scratch}/empty").count() == 0


@pytest.mark.parametrize("score, label, least", [(toxicity.score_toxicity, "toxic", 0.9), (quality.score_quality, "quality", 0.95)])
def test_classifiers_on_held_out_labels(spark, data_root, docs, nothing, score, label, least):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    got = score(spark.read.parquet(f"{folder}/documents.parquet"), labels)
    right = got.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0]
    assert right >= least
    odd = score(docs, labels).toPandas()
    assert len(odd) == docs.count() and odd.score.between(0, 1).all()
    assert score(nothing, labels).count() == 0 and score(docs, labels.limit(0)).count() == docs.count()


def test_insults_make_any_text_toxic():
    """Made-up training texts; the insult is an invented word."""
    rng = random.Random(9)
    clean = [words(rng, 50) for _ in range(80)]
    toxic = [t[:60] + " zkrumpfler " + t[60:] for t in clean[:40]]
    model = toxicity.train(clean + toxic, [0] * 80 + [1] * 40)
    scorer = toxicity.Scorer(model.leanings(), float(model.bias[1] - model.bias[0]))
    assert scorer.score(words(rng, 3000) + " zkrumpflers " + words(rng, 3000)) > 0.7 > scorer.score(words(rng, 3000))


def test_each_model_scores_its_own_texts(spark):
    """Made-up texts and invented insults; what one set of labels calls toxic is harmless in the other."""
    rng = random.Random(10)
    texts = [words(rng, 20) + (" zkrumpfler " if i % 2 else " vombiquast ") + words(rng, 20) for i in range(300)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    for turn in range(3):
        labels = spark.createDataFrame([(i, (i + turn) % 2) for i in range(300)], "doc_id long, toxic int")
        got = {r.doc_id: r.predicted for r in toxicity.score_toxicity(table, labels).collect()}
        assert got == {i: (i + turn) % 2 for i in range(300)}


@pytest.mark.parametrize("odd, left", [
    ("<svg-icon></svg-icon>", ""), ("<select-box>x</select-box>", "x"), ("<script-note>x</script-note>", "x"), ("<svg/>", ""), ('<svg class="i" />', ""),
    ("<svg>", ""), ("<SELECT><option>x", "x"), ("<template>", ""), ("<svg><title>x</title></svg >", ""), ("<select><option>x</select>", ""), ("<script/>x</script>", ""),
])
def test_only_skipped_elements_lose_their_text(odd, left):
    assert [b.text for b in blocks.leaf_blocks(f"<p>a</p>{odd}<p>b</p>")] == list(filter(None, ["a", left, "b"]))
    assert [b.text for b in blocks.leaf_blocks("a<script>x<p>b")] == ["a"]


def test_main_text_of_pages(spark):
    html = """<html><head><title>t</title><script>var a="<p>no</p>";</script></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav>
    <article><h1>Head &amp;  line</h1><p>First <b>bold</b>
    words.<p>Second &#233; part.</article><div class="comments"><p>I liked this a lot.</p></div><footer>&copy; us</footer>"""
    table = spark.createDataFrame([(1, "u", html, "x"), (2, None, None, "x"), (3, "u", "", "x")], "page_id long, url string, html string, text string")
    model = pages.page_model(pages=250)
    got = {r.page_id: (r.text, r.n_chars) for r in pages.extract_main_text(table, model).collect()}
    text = "Head & line\nFirst bold words.\nSecond é part."
    assert got == {1: (text, len(text)), 2: ("", 0), 3: ("", 0)}
    assert [b.text for b in blocks.leaf_blocks("a<br>b<!-- <p>c --><hr>d<style>e")] == ["a b", "d"]
