"""Corpus operators against brute force, on small rows with nulls, empty and long texts, ties and repeats."""

from __future__ import annotations

import base64
import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from cobscope.llm import bpe, exact_dedup, gru, htmltext, lm, packing, quality, sharding, simhash, suffixes, topk, units

RNG = random.Random(5)
WORDS = ["".join(RNG.choice("abcdeé") for _ in range(RNG.randint(1, 7))) for _ in range(300)]
LONG = " ".join(RNG.choice(WORDS) for _ in range(3000))
SHARED = " ".join(RNG.choice(WORDS) for _ in range(150))
#: Made up for the test: copies, near copies, a shared passage, a long text, blanks, null and empty.
TEXTS = [
    LONG, LONG, LONG.replace(" ", "  ", 1), None, "", "", " \n\t ", "one", "One", "one two three",
    "x " + SHARED + " y", SHARED + " z. End.", "no no no no " * 150, "a\x00b\r\n c 😀 　 d", "it's 12ab 's",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", i % 3) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, digest string, row int").repartition(3)


@pytest.fixture(scope="module")
def codec():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return bpe.Codec({base64.b64decode(a): int(b) for a, b in map(bytes.split, f)})


def _by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


@pytest.mark.parametrize("digest", [exact_dedup.md5_bytes, lambda text: F.lit(b"same")])
def test_exact_duplicates_survive_digest_collisions(docs, digest):
    found, groups = _by_id(exact_dedup.exact_duplicates(docs, keep="largest", digest=digest)), defaultdict(list)
    for i, t in enumerate(TEXTS):
        groups[t or ""].append(i)
    for i, t in enumerate(TEXTS):
        own = groups[t or ""]
        want = (max(own), len(own), i == max(own), hashlib.sha256((t or "").encode()).hexdigest())
        assert tuple(found[i])[1:] == want


def test_shards_are_stable_and_numbered(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    rows = sharding.assign_shards(docs, 8, slice_rows=100).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 8)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 8
    assert 0.08 < sum(r["grown_shard"] == 8 for r in rows) / 5000 < 0.15


def test_near_duplicates_match_all_pairs(docs):
    found = _by_id(simhash.near_duplicates(docs))
    prints = [simhash.fingerprint(t or "") for t in TEXTS]
    root = list(range(len(TEXTS)))
    for _ in TEXTS:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 4:
                    root[i] = root[j] = min(root[i], root[j])
    assert [found[i]["component_id"] for i in range(len(TEXTS))] == root


@pytest.mark.parametrize("count", [10, 10**9])
def test_masks_and_vantage_links_miss_nothing(count):
    rng = np.random.default_rng(2)
    centre = rng.integers(0, 1 << 63, 12, np.uint64)
    points = np.unique(np.concatenate([centre, *(centre ^ (np.uint64(1) << rng.integers(0, 64, 12, np.uint64)) for _ in range(9))]))
    root = {int(p): int(p) for p in points}

    def find(a):
        while root[a] != a:
            a = root[a]
        return a

    for mask in simhash.shard_masks(4, count):
        for value in np.unique(points & np.uint64(mask)):
            for a, b in simhash.vantage_links(points[points & np.uint64(mask) == value], 4):
                assert (a ^ b).bit_count() <= 4
                root[find(a)] = find(b)
    for a in map(int, points):
        for b in map(int, points):
            assert (a ^ b).bit_count() > 4 or find(a) == find(b)


def _check_repeats(docs, texts):
    length, count = 400, defaultdict(int)
    data = [(t or "").encode() for t in texts]
    for b in data:
        for i in range(len(b) - length + 1):
            count[b[i : i + length]] += 1
    found = _by_id(suffixes.remove_repeats(docs, length))
    for i, b in enumerate(data):
        gone = np.zeros(len(b), bool)
        for j in range(len(b) - length + 1):
            gone[j : j + length] |= count[b[j : j + length]] > 1
        assert bytes(found[i]["kept"]) == np.frombuffer(b, np.uint8)[~gone].tobytes()


def test_repeats_match_brute_force(docs):
    _check_repeats(docs, TEXTS)


def test_suffix_levels_stay_few():
    index, seen = suffixes.SuffixIndex(5), defaultdict(list)
    rng = np.random.default_rng(3)
    for batch in range(20):
        data = rng.integers(0, 4, 60, np.uint8)
        index.add(data, np.arange(56))
        for i in range(56):
            seen[data[i : i + 5].tobytes()].append(batch * 56 + i)
    want = {n for places in seen.values() if len(places) > 1 for n in places}
    assert set(np.flatnonzero(index.repeated)) == want and len(index.levels) < 8


def test_an_index_of_repeats_is_given_up_between_keys(monkeypatch):
    indexes = []

    class Seen(suffixes.SuffixIndex):
        def __init__(self, length):
            super().__init__(length)
            indexes.append(self)

    monkeypatch.setattr(suffixes, "SuffixIndex", Seen)
    monkeypatch.setattr(suffixes, "BATCH", 100)
    rng = np.random.default_rng(3)
    stretches = [(key, rng.integers(0, 4, 30, np.uint8).tobytes()) for key in range(50) for _ in range(4)]
    found = [runs for part in suffixes.repeated_starts(iter(stretches), 5) for runs in part]
    assert len(found) == len(stretches) and max(len(i.repeated) for i in indexes) <= 208
    for key in range(50):
        own = [data for k, data in stretches if k == key]
        strings = [data[i : i + 5] for data in own for i in range(26)]
        marked = {own[n][i : i + 5] for n in range(4) for a, b in found[4 * key + n].tolist() for i in range(a, b)}
        assert {s for s in strings if strings.count(s) > 1} <= marked


def test_crowded_anchors_are_spread_and_lose_no_repeat(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "CROWD", 5)
    rng = random.Random(8)

    def words(n):
        return "".join(rng.choice("abcdefgh ") for _ in range(n))

    common, longer = words(200), words(330)
    texts = [words(300) + common + words(300) for _ in range(30)] + [words(90) + longer + common + words(rng.randint(0, 400)) for _ in range(12)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    _check_repeats(docs, texts)
    stretches = spark.createDataFrame([(7, i, bytearray(t[200:872].encode()), True) for i, t in enumerate(texts[:30])], "anchor long, digest long, data binary, crowded boolean")
    assert suffixes._spread(stretches, 400).groupBy("key").count().agg(F.max("count")).first()[0] == 1


def test_encoding_equals_tiktoken_and_decodes_back(docs, codec):
    other = tiktoken.Encoding("test", pat_str=units.PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    found = _by_id(bpe.decode_ids(bpe.encode_texts(docs, codec), codec))
    for i, t in enumerate(TEXTS):
        assert found[i]["ids"] == other.encode_ordinary(t or "") and bytes(found[i]["decoded"]) == (t or "").encode()


def test_best_cuts_match_all_choices():
    places, costs = [2, 3, 5, 8, 9, 11, 14], [1, 0, 4, 0, 2, 1, 0]

    def total(cuts):
        return sum(6 - (b - a) + costs[places.index(b)] for a, b in zip([0, *cuts], cuts, strict=False))

    options = [[p for i, p in enumerate(places) if bits >> i & 1] for bits in range(1 << 6, 1 << 7)]
    fitting = [c for c in options if all(b - a <= 6 for a, b in zip([0, *c], c, strict=False))]
    assert total(packing.best_cuts(places, costs, 6)) == min(map(total, fitting))


def test_packed_pieces_make_up_the_documents(docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = packing.Tokenizer(f.read())
    pieces, texts, windows = packing.pack_documents(docs, tokenizer, width=64).collect(), defaultdict(bytes), defaultdict(int)
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        assert p["start"] * 4 == len(texts[p["doc_id"]])
        texts[p["doc_id"]] += p["tokens"]
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == windows[p["sequence_id"]]
        windows[p["sequence_id"]] += p["length"]
    assert max(windows.values()) <= 64
    assert {i: tokenizer.merge.encode_ordinary(t or "") + [1] for i, t in enumerate(TEXTS)} == {i: np.frombuffer(b, "<u4").tolist() for i, b in texts.items()}


def test_top_products_match_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.integers(-2, 3, 8).astype(float).tolist()) for i in range(300)]
    odd = [(900, None), (901, [1.0, None] * 4), (902, [float("nan")] * 8), (903, [1.0]), (904, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = topk.top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), k=7, scale=1).collect()
    for q in range(0, 300, 50):
        scores = sorted((-int(np.dot(rows[q][1], v)), i) for i, v in rows if i != q)[:7]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        assert own == [(n + 1, i, -s) for n, (s, i) in enumerate(scores)]


def test_page_text_without_templates(spark):
    promo = "<div><div>Only today</div></div>"
    page = "<body><nav>Menu</nav>" + promo + "<p>Text {0} &amp;  more<br>here<p>Second <b>{0}</b></p><form>x</form><script>if (a<b) {{}}</script></body>"
    rows = [(i, f"http://h.example/{i}", page.format(i)) for i in range(6)]
    rows += [(10, None, None), (11, "http://o.example/", "<article><h1>A</h1><div class='user-comments'>no</div><p>B<p>C</article>tail"), (12, "x", "<p")]
    found = {r["page_id"]: r["text"] for r in htmltext.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**{i: f"Text {i} & more here\n\nSecond {i}" for i in range(6)}, 10: "", 11: "A\n\nB\n\nC", 12: ""}


def test_quality_of_held_out_texts(spark):
    good = [(i, " ".join(RNG.choice(WORDS) for _ in range(80)), 1) for i in range(120)]
    poor = [(i, " ".join([RNG.choice(WORDS)] * 80), 0) for i in range(120, 240)]
    rows = spark.createDataFrame(good + poor + [(999, None, None)], "doc_id long, text string, label int")
    model = quality.train(rows, rows.where("doc_id % 2 = 0").select("doc_id", "label"))
    scores = {r["doc_id"]: r["s"] for r in rows.select("doc_id", quality.quality_score(spark, model, F.col("text")).alias("s")).collect()}
    assert 0 <= scores[999] <= 1
    assert sum((scores[i] > 0.5) == (i < 120) for i in range(1, 240, 2)) >= 115


def test_network_probabilities_add_up():
    network = gru.start_parameters(np.arange(gru.FREQUENT), np.ones(gru.KINDS))
    after = [next(f for _, f, _ in gru.run(network, [np.array([3, n], np.int32)]))[1] for n in range(gru.FREQUENT + gru.KINDS)]
    assert abs(np.exp(after).sum() - 1) < 1e-3


def test_base_score_is_the_smoothed_unigram_model(docs):
    split = [lm.words(t or "") + ["end"] for t in TEXTS]
    counts = defaultdict(int)
    for own in split[::2]:
        for w in own:
            counts[w] += 1
    everything = np.log10(sum(counts.values()) + len(counts) + 1)
    found = _by_id(lm.score_texts(docs, F.col("doc_id") % 2 == 0))
    for i, own in enumerate(split):
        assert found[i]["n_known"] == sum(w in counts for w in own)
        assert found[i]["base_score"] == pytest.approx(sum(np.log10(counts.get(w, 0) + 1) - everything for w in own))


def test_network_learns_from_every_text(spark):
    """Whichever text is the only one to learn from, its word order is learned."""
    words = ["ping", "pong", "pang"]
    for i in range(4):
        rows = [(0, " ".join([*words, str(i)] * 8000)), (1, " ".join([*words, str(i)] * 50)), (2, " ".join([str(i), *reversed(words)] * 50))]
        found = _by_id(lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") == 0))
        assert found[1]["score"] > found[2]["score"] + 20


def test_empty_table(spark, codec):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert not exact_dedup.exact_duplicates(none).count() + sharding.assign_shards(none, 8).count() + simhash.near_duplicates(none).count()
    assert not suffixes.remove_repeats(none).count() + bpe.encode_texts(none, codec).count() + lm.score_texts(none, F.lit(True)).count()


@pytest.mark.parametrize("known", [1, 7, 40, 500])
def test_known_words_are_the_most_frequent(spark, monkeypatch, known):
    monkeypatch.setattr(lm, "KNOWN_WORDS", known)
    counts = [(f"w{i}".encode(), 2 ** (i % 7) + i % 3) for i in range(100)]
    found = lm.learn_vocabulary(spark.createDataFrame(counts, "word binary, n long"), 5)
    assert list(found.counts.items()) == sorted(counts, key=lambda c: (-c[1], c[0]))[:known]
    assert found.tokens == sum(n for _, n in counts) + 5
