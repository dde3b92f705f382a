"""Training-data operators against plain versions of the same results, on small made-up rows."""

from __future__ import annotations

import hashlib
import json
import os
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from labelgate.llm import byte_pairs, fingerprints, hidden_markov, languages, near_copies, packing, quality, secret_scan, shards, top_products
from labelgate.llm.common import held_out, runs
from labelgate.llm.hamming import as_words, close_strips

TOKENIZERS = os.environ["TOKENIZER_DIR"]
DOCS = "doc_id long, text string, lang string, source string, score string, found string"
# Made-up texts: the last is a made-up credential.
TEXTS = [None, "", "   ", "One", "one two", "a b c d e f g h", "the cat sat on the mat. " * 300, "Ünï cödé ΑΣ İx\n\n!!", "password=abcdef123456"]


def documents(spark, texts=TEXTS):
    """Rows with nulls in every column, a repeated row, and columns named like the operators' results."""
    rows = [(i, t, ("en", "de", None)[i % 3], ("a", None)[i % 2], "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], (None, "no id", None, None, None, None)] if rows else [], DOCS)


def words(text):
    return (text or "").encode().lower().split()


def test_likelihoods_count_words_as_a_plain_count_does(spark):
    docs = documents(spark, [*TEXTS, *(f"word{i % 7} common word{i % 5}" for i in range(60))])
    found = hidden_markov.score_texts(docs, held_out("doc_id", 10, 0), classes=64, rounds=2, block_bytes=500).toPandas()
    texts = docs.toPandas()
    learned = texts[[pd.notna(i) and zlib.crc32(str(int(i)).encode()) % 10 != 0 for i in texts["doc_id"]]]
    count = Counter(w for t in learned["text"] for w in [*words(t), None])
    total, distinct = sum(count.values()), len(count)
    expected = sorted(sum(np.log10((count[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in [*words(t), None]) for t in texts["text"])
    assert np.allclose(sorted(found["base_score"]), expected)
    assert set(found["train_tokens"]) == {total} and len(found) == len(texts)
    assert found["held_out"][found["doc_id"].isna()].all()


def test_forward_recursion_sums_over_all_state_paths():
    rng = np.random.default_rng(0)
    draw = lambda *shape: (x := rng.random(shape)) / x.sum(-1, keepdims=True)
    model = hidden_markov.Model(draw(2), draw(2), draw(2, 2), draw(2, 5).T)
    symbols, sizes = np.array([0, 3, 1, 4, 2, 2]), np.array([4, 2])
    for found, text in zip(hidden_markov.log_likelihoods(model, symbols, sizes), ([0, 3, 1, 4], [2, 2]), strict=True):
        total = 0.0
        for path in np.ndindex(*[2] * len(text)):
            p = model.start[path[0]] * model.emit[text[0], path[0]]
            for (a, b), symbol in zip(zip(path, path[1:], strict=False), text[1:], strict=True):
                p *= model.move[a, b] * model.emit[symbol, b]
            total += p
        assert np.isclose(found, np.log10(total))


def test_training_raises_the_likelihood():
    rng = np.random.default_rng(1)
    symbols, sizes = np.concatenate([rng.integers(0, 4, 300), rng.integers(4, 8, 300)]), np.array([300, 300])
    emit = np.full((8, 2), 1 / 8) * rng.lognormal(0, 0.3, (8, 2))
    model = hidden_markov.Model(*[np.full(2, 0.5)] * 2, np.array([[0.9, 0.1], [0.1, 0.9]]), emit / emit.sum(0))
    before = hidden_markov.log_likelihoods(model, symbols, sizes).sum()
    for _ in range(8):
        counts = hidden_markov.expected_counts(model, symbols, sizes, 300)
        assert np.isclose(counts[:16].sum(), 600)
        emit, move = counts[:16].reshape(8, 2) + 1e-3, counts[16:20].reshape(2, 2) + 1e-3
        model = hidden_markov.Model(model.start, model.inside, move / move.sum(1, keepdims=True), emit / emit.sum(0))
    assert hidden_markov.log_likelihoods(model, symbols, sizes).sum() > before + 50


@pytest.mark.parametrize("spread", [0.1, 2.0])
def test_top_products_equal_all_products(spark, spread):
    rng = np.random.default_rng(2)
    vectors = rng.normal(0, 1, (300, 6)) * rng.lognormal(0, spread, (300, 1))
    vectors[100:180] = vectors[100]  # ties
    vectors[5] = 0
    rows = [(i, v.tolist(), None) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [1.0, None], 1), (902, [float("nan")] * 6, 1), (None, [1.0] * 6, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score int")
    found = top_products.top_products(table, F.col("vec_id") % 20 == 0, k=10, bucket_rows=40, block_queries=5).toPandas()
    whole = np.floor(1024 * vectors).astype(int)
    for q in range(0, 300, 20):
        scores = whole @ whole[q]
        best = sorted((-s, i) for i, s in enumerate(scores) if i != q)[:10]
        got = found[found["query_id"] == q].sort_values("rank")
        assert list(zip(-got["score"], got["vec_id"], strict=True)) == best
    assert len(found) == 150 and top_products.top_products(table.limit(0), F.lit(True)).count() == 0


def test_repeated_query_rows_ask_once(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (0, [2.0, -1.0]), *((i, [float(i), 0.0]) for i in range(1, 31))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_products.top_products(table, F.col("vec_id") == 0, k=10, bucket_rows=5).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in found] == [(n, 31 - n, (31 - n) << 20) for n in range(1, 11)]


def test_pieces_cover_every_token_once_and_fit_their_sequences(spark):
    docs, path = documents(spark), f"{TOKENIZERS}/byte_bpe_50k.json"
    stored = packing.materialize(packing.token_pieces(docs, path, 1, 64), "test-pieces")
    found = packing.pack(stored, 64).toPandas().sort_values(["sequence_id", "offset"])
    for _, some in found.groupby("sequence_id"):
        assert list(some["offset"]) == [0, *some["length"].cumsum()[:-1]] and some["length"].sum() <= 64
    tokenizer = Tokenizer.from_file(path)
    expected = Counter(tuple([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]) for t in docs.toPandas()["text"])
    for text, times in expected.items():
        data = np.array(text, "<u4").tobytes()
        for at in range(0, len(data), 256):
            same = (found["start"] == at // 4) & (found["doc_tokens"] == len(text)) & (found["ids"].map(bytes) == data[at : at + 256])
            assert same.sum() >= times
    assert found["length"].sum() == sum(len(t) * n for t, n in expected.items())
    assert packing.pack(stored.limit(0), 64).count() == 0


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 60), min_size=1))
@settings(deadline=None, max_examples=60)
def test_plan_places_every_piece_without_overlap(histogram):
    taken, ranks = {}, Counter()
    for length, first, packs, each, pack, offset in packing.plan_packs(histogram, 40):
        assert first == ranks[length]
        ranks[length] += packs * each
        for p in range(pack, pack + packs):
            assert taken.get(p, 0) == offset
            taken[p] = offset + each * length
    assert ranks == histogram and max(taken.values()) <= 40 and set(taken) == set(range(len(taken)))


def test_many_pieces_of_one_short_length_leave_little_padding():
    packs = lambda histogram: sum(p * (offset == 0) for _, _, p, _, _, offset in packing.plan_packs(histogram, 2048))
    assert packs({300: 100_000}) == 16_667
    lengths = np.random.default_rng(7).lognormal(5.5, 1, 200_000).astype(int).clip(1, 2048)
    histogram = Counter(lengths.tolist()) + Counter({300: 100_000})
    assert packs(histogram) * 2048 < 1.01 * sum(length * n for length, n in histogram.items())


# Letters that Unicode gained lately are letters for some libraries only.
@given(st.text(st.characters(codec="utf-8", exclude_categories=("Cn", "Cs")), max_size=40) | st.lists(st.sampled_from(["the", " ", ".", "\n", "It's", "é", "é", "Σ", "<|endoftext|>", "\x1c", "　", "12", "!?"])).map("".join))
@settings(deadline=None, max_examples=400)
def test_byte_pairs_equal_the_library(text):
    coder, library = _coder("word_bpe_49k.json")
    ids, decoded = coder.encode(text)
    expected = library.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(ids, "<u4").tolist() == expected
    assert decoded == library.decode(expected, skip_special_tokens=False)
    assert_byte_level_ids(text)


def assert_byte_level_ids(text):
    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    expected = _coder("byte_bpe_50k.json")[1].encode(text, add_special_tokens=False).ids
    assert np.frombuffer(packing.byte_level_ids(path)(text), "<u4").tolist() == expected


@pytest.mark.parametrize("text", ["\n" * 1_500_000, " " * 1_500_000 + "a", "x" * 500_000, "<|endoftext|>" * 3])
def test_extreme_texts_have_the_library_ids(text):
    assert_byte_level_ids(text)


_loaded = {}


def _coder(name):
    if name not in _loaded:
        path = f"{TOKENIZERS}/{name}"
        _loaded[name] = byte_pairs.BytePairs(path) if "word" in name else None, Tokenizer.from_file(path)
    return _loaded[name]


def test_texts_are_compared_with_the_next_one(spark):
    texts = [t for t in TEXTS if t] + [f"text number {i} of some length" for i in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    stored = packing.materialize(fingerprints.compared_with_next(docs), "test-next")
    columns = ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "next_fingerprint"]
    found = stored.where("edge is null").select(columns).unionByName(fingerprints.close_edges(stored).select(columns)).toPandas()
    assert sorted(found["doc_id"]) == list(range(len(texts)))
    for row in found.itertuples():
        text, after = texts[row.doc_id], texts[row.doc_id - 1]
        third = len(text) // 3
        assert row.edited == text[: len(text) - third] + after[:third]
        assert row.fingerprint == fingerprints.simhash(text.encode()) and row.next_fingerprint == fingerprints.simhash(after.encode())
        assert row.edited_fingerprint == fingerprints.simhash(row.edited.encode())


@pytest.mark.parametrize(("radius", "rows"), [(7, 1 << 18), (31, 1 << 18), (31, 4), (0, 100)])
def test_block_tables_find_every_close_fingerprint(spark, radius, rows):
    rng = np.random.default_rng(4)
    prints = {int.from_bytes(rng.bytes(32)) for _ in range(40)}
    for p in list(prints)[:10]:
        prints |= {p ^ sum(1 << int(b) for b in rng.choice(256, n, replace=False)) for n in (1, 3, 7, 9, 20, 31, 32)}
    names = [f"{p:064x}" for p in prints]
    expected = Counter(x for a, b in combinations(names, 2) if (int(a, 16) ^ int(b, 16)).bit_count() <= radius for x in (a, b))
    found = fingerprints.neighbours(spark.createDataFrame([(n,) for n in names], "fingerprint string"), radius, rows)
    assert {r["fingerprint"]: r["n_near"] for r in found.collect()} == expected


def test_search_finds_edited_copies(spark):
    rng = random.Random(8)
    vocabulary = [f"word{n}" for n in range(5000)]
    texts = [[rng.choice(vocabulary) for _ in range(400)] for _ in range(60)]
    copies = [[*t[:100], "changed", *t[101:300], "again", *t[301:]] for t in texts[:20]]
    names = [fingerprints.simhash(" ".join(t).encode()) for t in texts + copies]
    found = fingerprints.neighbours(spark.createDataFrame([(n,) for n in names], "fingerprint string")).collect()
    assert {r["fingerprint"]: r["n_near"] for r in found} == dict.fromkeys(names[:20] + names[60:], 1)


def test_near_copies_equal_all_comparisons(spark):
    rng = np.random.default_rng(5)
    texts = [*TEXTS]
    for _ in range(12):
        base = [f"w{x}" for x in rng.integers(0, 500, 400)]
        texts += [" ".join([*base[:at], "new", *base[at:]]) for at in (3, 50, 200, 400)]
    docs = documents(spark, texts)
    found = near_copies.near_copies(docs).toPandas()

    def simhash(text):
        found = words(text)
        hashes = [xxh64_intdigest(b" ".join(found[i : i + 3]), 42) for i in range(max(1, len(found) - 2))] if found else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = [(None if pd.isna(i) else int(i), simhash(t)) for i, t in docs.toPandas()[["doc_id", "text"]].itertuples(index=False)]
    root = list(range(len(rows)))
    for _ in rows:
        for a, b in combinations(range(len(rows)), 2):
            if (rows[a][1] ^ rows[b][1]).bit_count() <= 2:
                root[a] = root[b] = min(root[a], root[b])
    least = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None) for r in root}
    expected = sorted((-1 if i is None else i, f"{p:016x}", -1 if least[r] is None else least[r]) for (i, p), r in zip(rows, root, strict=True))
    assert sorted(found.fillna(-1).astype({"doc_id": int, "component_id": int}).itertuples(index=False, name=None)) == expected


def test_long_chains_of_links_form_one_group(spark):
    links = spark.createDataFrame([(f"{i:04}", f"{i + 1:04}") for i in range(200)] + [("x", "y")], "a string, b string")
    found = near_copies.groups(links).toPandas()
    assert len(found) == 203 and sorted(found.groupby("root").size()) == [2, 201]


def test_spanning_links_connect_what_all_pairs_do():
    rng = np.random.default_rng(6)
    left, right = ([f"{x:016x}" for x in set(rng.integers(0, 64, 12).tolist())] for _ in range(2))
    links = near_copies.spanning_links(left, right, 1)
    a, b = map(np.concatenate, zip(*close_strips(as_words(left), as_words(right), 1), strict=True))
    assert len(links) < len(left) + len(right) and (len(links) > 0) == any(left[i] != right[j] for i, j in zip(a, b, strict=True))


def test_patterns_find_secrets_from_the_left():
    # Made-up credentials.
    text = 'é password = secret: abcdefgh1 API_KEY="0123456789" AKIA' + "A1" * 8 + " " + "0a" * 17 + " toKen=short"
    found = [(secret_scan.KINDS[k], text[a:b]) for a, k, b in secret_scan.base_spans(text)]
    assert found == [("assign", 'API_KEY="0123456789'), ("access", "AKIA" + "A1" * 8), ("hex", "0a" * 17)]


def test_network_adds_secrets_that_no_pattern_covers(spark):
    rng = np.random.default_rng(8)
    token = lambda: bytes(rng.choice(np.frombuffer(b"0123456789abcdef", "uint8"), 40)).decode()
    # Made-up credentials and card-like numbers.
    texts = [f'some words token = "{token()}" and card {"".join(map(str, rng.integers(0, 10, 16)))} end' for _ in range(300)]
    docs = documents(spark, [*TEXTS, *texts])
    net = secret_scan.train(docs)
    odd = f"value {token()[:31]} kept beside 4111222233334444"
    spans = secret_scan.all_spans([odd, None, texts[0]], net)
    assert spans[0] == [(6, 3, 37)] and spans[1] == [] and len(spans[2]) == 2
    masked = documents(spark).select(secret_scan.redacted("text", net).alias("t")).toPandas()["t"]
    assert masked[8] == "[secret]" and masked[0] is None and masked[3] == "One"
    assert secret_scan.train(documents(spark, [])) is None


def test_network_finds_formats_that_no_pattern_covers(spark):
    rng = np.random.default_rng(10)
    draw = lambda letters, n: "".join(rng.choice(list(letters), n))
    mixed, upper = "abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789", "0123456789ABCDEF"
    # Made-up credentials, some of a format that no pattern covers, and made-up numbers and addresses.
    texts = [f'some words password = "{draw(mixed, rng.integers(8, 40))}" and secret: {draw(upper, 40)} end' for _ in range(300)]
    texts += [f"some words password: {draw('abcdefghijklmnoprstu', rng.integers(8, 24))} end" for _ in range(300)]
    texts += [f"we saw {draw(upper, 40)} there" for _ in range(900)]
    texts += [f"card {draw('0123456789', 16)} of user{i}@mail{i % 9}.example.com on 2024-01-{i % 28 + 10} Note: ordinary JavaScript" for i in range(600)]
    net = secret_scan.train(documents(spark, texts))
    fresh = [f"we saw {draw(upper, 40)} there" for _ in range(100)]
    assert sum(map(len, secret_scan.all_spans(fresh, net))) >= 90
    harmless = [f"card {draw('0123456789', 16)} of anna{i}@mail3.example.com on 2023-07-{i % 18 + 10} Note: ordinary" for i in range(100)]
    assert sum(map(len, secret_scan.all_spans(harmless, net))) <= 5
    short = ["pwd: Xk9fQ2Lm", "passphrase: correcthorsebattery"]
    assert [[t[a:b] for a, _, b in s] for t, s in zip(short, secret_scan.all_spans(short, net), strict=True)] == [["Xk9fQ2Lm"], ["correcthorsebattery"]]


def test_threshold_keeps_the_recall_when_secrets_are_unlikely():
    same, secret = np.ones((400, 76), "int64"), (np.arange(400) % 10 == 0).astype("float64")
    net = secret_scan.fit_network(same, secret)
    assert net.threshold < 0.5 and (net.probability(same[secret == 1]) >= net.threshold).mean() >= 0.98


def test_candidates_are_short_and_may_lack_digits():
    # Made-up credentials.
    text = "an international pwd: Xk9fQ2Lm, passphrase: correcthorsebattery or XkQfLmRtBw everywhere."
    assert [text[a:b] for a, b in secret_scan.candidates(text)] == ["Xk9fQ2Lm", "correcthorsebattery", "XkQfLmRtBw"]


def test_languages_of_unseen_texts(spark):
    english, german = "the house of the brother is where they think", "das haus des bruders ist wo sie denken und schlafen"
    rows = [(i, " ".join(np.random.default_rng(i).permutation((english, german)[i % 2].split())), ("en", "de")[i % 2]) for i in range(80)]
    docs = spark.createDataFrame([*rows, (90, None, "en"), (91, "12 !!", "en"), (92, "the brother", None), (93, "", None)], "doc_id long, text string, lang string")
    learn = F.col("doc_id") < 40
    found = docs.select("doc_id", languages.language("text", *languages.train(docs, learn), docs).alias("p")).select("doc_id", "p.*").toPandas().set_index("doc_id")
    assert all(found["lang_pred"][i] == ("en", "de")[i % 2] for i in range(80)) and found["score"].between(0, 1).all()
    assert list(found["lang_pred"][[90, 91, 92, 93]]) == ["und", "und", "en", "und"]
    strange = docs.select("doc_id", languages.language(F.lit("zqx jvk wqz xkj qqv zzx"), *languages.train(docs, learn), docs)["strangeness"].alias("s")).first()["s"]
    usual = docs.where("doc_id < 80").select(languages.language("text", *languages.train(docs, learn), docs)["strangeness"].alias("s")).toPandas()["s"]
    assert strange > 3 * usual.max()
    untaught = docs.select(languages.language("text", *languages.train(docs, F.lit(False)), docs).alias("p")).select("p.lang_pred").distinct().collect()
    assert [r[0] for r in untaught] == ["und"]


def test_language_slices_add_up():
    text = "Hello wörld, again and again. " * 50
    total = lambda room: sum(np.bincount(b.ravel(), minlength=languages.BUCKETS)[1:] for _, _, b in languages.grams([text, "x", text], room))
    assert (total(1 << 20) == total(64)).all()


def test_quality_of_held_out_texts(spark):
    rng = np.random.default_rng(9)
    good = lambda: " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(50)) + "."
    texts = [good() if i % 3 else good().upper().replace(" ", "!! ") for i in range(300)]
    docs, labels = documents(spark, [*texts, *TEXTS]), spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(301, None)], "doc_id long, quality int")
    folds = F.when(F.col("doc_id") < 150, "fit").when(F.col("doc_id") < 220, "calibrate")
    found = docs.select("doc_id", quality.quality("text", quality.train(docs, labels, folds)).alias("p")).toPandas()
    held = found[found["doc_id"].between(220, 299)]
    assert ((held["p"] >= 0.5) == (held["doc_id"] % 3 > 0)).mean() > 0.95 and found["p"].between(0, 1).all()
    untaught = quality.train(docs, labels.limit(0), folds)
    assert {r[0] for r in docs.select(quality.quality("text", untaught)).collect()} == {0.5}


def test_isotonic_curve_rises_and_keeps_the_mean():
    x, p = quality.isotonic(np.arange(5), np.array([1, 0, 2, 1, 3]), np.full(5, 3))
    assert (np.diff(p) > 0).all() and np.allclose(p, [1 / 6, 0.5, 1])


def test_shards_are_even_and_mixed(spark):
    rows = [(i, f"text {i}", None if i % 10 == 9 else "abc"[max(0, i % 10 - 6)]) for i in range(1000)]
    docs = spark.createDataFrame([*rows, rows[0], (None, None, None)], "doc_id long, text string, source string")
    found = shards.interleave(docs, shards=7, bucket_rows=90).toPandas()
    assert len(found) == 1002 and np.ptp(found.groupby("shard").size().to_numpy()) <= 1
    for _, some in found.groupby("shard"):
        assert sorted(some["slot"]) == list(range(len(some)))
    mixture = pd.crosstab(found["shard"], found["source"].fillna("none"))
    assert (mixture.max() - mixture.min()).max() <= 2
    assert shards.interleave(docs.limit(0)).count() == 0


def test_runs_cover_all_items():
    assert list(runs([5, 1, 1, 9, 1], 6)) == [(0, 2), (2, 4), (4, 5)] and list(runs([], 6)) == []


def test_vocabulary_file_has_what_the_encoder_reads():
    spec = json.loads(open(f"{TOKENIZERS}/word_bpe_49k.json", encoding="utf-8").read())
    assert [n["type"] for n in spec["normalizer"]["normalizers"]] == ["NFC", "Replace", "Lowercase"]
    assert hashlib.sha256(b"").hexdigest().startswith("e3b0")


def test_long_candidates_are_read_in_full():
    rng = np.random.default_rng(0)
    shape = secret_scan.WIDTH, secret_scan.SYMBOLS, secret_scan.FILTERS
    net = secret_scan.Network(rng.normal(0, 0.3, shape), rng.normal(0, 0.3, secret_scan.FILTERS), rng.normal(0, 0.3, secret_scan.FILTERS + 1))
    texts = ["".join(map(chr, rng.integers(33, 127, n))) for n in (8, 43, 44, 45, 115, 116, 117, 3000)]
    seen = [secret_scan.surroundings(f"key = {t} end", 6, 6 + len(t)) for t in texts]
    whole = [net.probability(np.frombuffer(s, "uint8")[None])[0] for s in seen]
    assert np.allclose(net.read(seen), whole)
