"""Near duplicates, learned scores, mixing, search and packing against plain computations on small rows."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tidemark.llm import bag_minhash, language_model, mixing, near_duplicates, packing, toxicity, vector_search
from tidemark.llm.word_hashes import WordHasher

SCHEMA = "doc_id bigint, text string, node string, label int"
WORDS = [f"word{i}" for i in range(400)]


def _texts(n, seed=0):
    draw = np.random.default_rng(seed)
    return [" ".join(draw.choice(WORDS, 80)) for _ in range(n)]


def test_word_hashes_follow_the_words():
    texts = ["a bb\tccc", None, "", "bb", " é bb ", "x" * 5000 + " bb"]
    rows, hashes = WordHasher().words(pa.array(texts))
    words = [w for t in texts for w in (t or "").split()]
    assert rows.tolist() == [i for i, t in enumerate(texts) for _ in (t or "").split()]
    assert len(set(zip(words, hashes.tolist()))) == len(set(words)) == len(set(hashes.tolist()))


def test_signatures_estimate_weighted_similarity():
    draw = np.random.default_rng(1)
    weights = draw.integers(0, 9, (2, 300))
    exact = np.minimum(*weights).sum() / np.maximum(*weights).sum()
    ids = np.tile(np.arange(1, 301, dtype=np.uint64), (2, 1))
    keep = weights > 0
    rows = np.repeat([0, 1], keep.sum(axis=1))
    signs = bag_minhash.signatures(2, rows, bag_minhash.mix(ids[keep]), weights[keep], 4096)
    assert (signs[0] == signs[1]).mean() == pytest.approx(exact, abs=0.04)


def test_near_duplicates_of_odd_rows(spark):
    a, b, c = _texts(3)
    near = a.replace(a.split()[40], "changed", 1)
    rows = [(5, a, "x", 1), (3, near, None, 1), (9, a, "x", None), (9, a, "x", None), (2, b, "x", 1), (7, None, "x", 1), (6, "", "x", 1), (None, c, "x", 1), (8, "short text", "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sorted(((r.doc_id, r.group_id) for r in near_duplicates.near_duplicate_groups(docs).collect()), key=str)
    assert got == sorted([(5, 3), (3, 3), (9, 3), (9, 3), (2, 2), (7, 6), (6, 6), (None, None), (8, 8)], key=str)
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([3, 2, 6, None, 8], key=str)
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def _overlap(a, b, width=5):
    """Weighted Jaccard similarity of the word shingles, counted plainly."""
    a, b = (Counter(tuple(w[i : i + width]) for i in range(len(w) - width + 1)) for w in (a.split(), b.split()))
    return (a & b).total() / (a | b).total()


def test_no_link_is_lost_in_a_template_family(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 40_000)  # many blocks in a bucket
    draw = np.random.default_rng(11)
    template = " ".join(draw.choice(WORDS, 300)).split()
    texts = []
    for i in range(300):  # invented fillings of one template: most pairs lie just below 0.8
        words = list(template)
        for k in draw.choice(60, 3 + i % 4, replace=False):
            words[5 * k] = f"fill{i}x{k}"
        texts.append(" ".join(words))
    other = _texts(1, 12)[0]
    texts += [other, f"{other} more"]  # a bucket of its own, done long before the family's
    top = list(range(len(texts)))

    def root(i):
        while top[i] != i:
            i = top[i]
        return i

    links = [(i, j) for i in range(len(texts)) for j in range(i) if _overlap(texts[i], texts[j]) >= 0.8]
    for i, j in links:
        a, b = sorted((root(i), root(j)))
        top[b] = a
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA))
    assert 50 < len(links) < 20_000 and len({root(i) for i in top}) > 1
    assert {r.doc_id: r.group_id for r in got.collect()} == {i: root(i) for i in range(len(texts))}


def test_chain_of_versions_is_joined_without_rounds(spark, monkeypatch):
    words = " ".join(_texts(3, 5)).split()
    texts = []
    for i in range(30):  # invented versions, each with one more word changed: only the next four are similar
        words[6 * i + 3] = f"changed{i}"
        texts.append(" ".join(words))
    stored, store = [], near_duplicates.Stored.__call__
    monkeypatch.setattr(near_duplicates.Stored, "__call__", lambda self, table: stored.append(1) or store(self, table))
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA))
    assert {r.group_id for r in got.collect()} == {0}
    assert len(stored) <= 12


def test_bucket_gives_one_link_for_each_joined_text():
    texts = _texts(3, 6)
    words = texts[0].split()
    family = [" ".join([*words[:k], "changed", *words[k + 1 :]]) for k in range(40, 60)]
    node = pa.array([{"a": 99 - i, "b": 0} for i in range(22)])
    batch = pa.record_batch({"node": node, "text": pa.array(family + texts[1:])})
    links = near_duplicates._compared_bucket(0.8)(pa.Table.from_batches(near_duplicates._bags(5)(iter([batch]))))
    assert sorted(x["a"] for x in links["left"].to_pylist()) == list(range(81, 100))
    assert {x["a"] for x in links["right"].to_pylist()} == {80}


def test_different_texts_stay_whatever_their_ids(spark):
    a, b, c, d, e = _texts(5, 7)
    near = e.replace(e.split()[40], "changed", 1)
    rows = [(None, a, "x", 1), (None, b, "x", 1), (4, c, "x", 1), (4, d, "x", 1), (None, e, "x", 1), (4, near, "x", 1)]
    for part, want in ((rows[:4], [a, b, c, d]), (rows, [a, b, c, d, e])):
        kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(part, SCHEMA))
        assert sorted(r.text for r in kept.collect()) == sorted(want)


def test_toxicity_on_held_out_texts(spark):
    # invented texts; "scumword" stands for an insult
    texts = _texts(600, 2)
    toxic = [i % 5 == 0 for i in range(600)]
    rows = [(i, t + " scumword scumwords" * bad, None, None) for i, (t, bad) in enumerate(zip(texts, toxic))]
    docs = spark.createDataFrame([*rows, (600, None, None, None), (601, "", None, None)], SCHEMA)
    labels = spark.createDataFrame([(i, int(bad)) for i, bad in enumerate(toxic)], "doc_id bigint, toxic int")
    model = toxicity.train(docs.filter("doc_id < 400"), labels.filter("doc_id < 400"))
    scores = {r.doc_id: r.toxicity for r in toxicity.score(docs, model).collect()}
    assert all((scores[i] >= 0.5) == toxic[i] for i in range(400, 600))
    assert scores[600] == scores[601] < 0.5
    unlearned = toxicity.train(docs, labels.limit(0))
    assert max(r.toxicity for r in toxicity.score(docs, unlearned).collect()) < 0.5


def test_network_gradient_and_word_order(spark):
    draw = np.random.default_rng(3)
    network = language_model.Network(draw.normal(0, 0.3, language_model.Network.LENGTH))
    context, target = draw.integers(0, 4096, (5, 4)), draw.integers(0, 4096, 5)
    slope = network.gradient(context, target)
    for at in np.argsort(-abs(slope))[:20]:
        moved = [language_model.Network(network.flat + d * (np.arange(len(slope)) == at)) for d in (1e-2, -1e-2)]
        up, down = (-m.forward(context, target)[0].mean() for m in moved)
        assert slope[at] == pytest.approx((up - down) / 2e-2, rel=0.05, abs=1e-3)

    cycle = " ".join(f"t{i % 12}" for i in range(400))
    mixed = " ".join(draw.permutation(cycle.split()))
    docs = spark.createDataFrame([(i, cycle, None, None) for i in range(200)], SCHEMA)
    texts = docs.select("text")
    words = language_model.Vocabulary.of(texts)
    trained = language_model.train(texts, words.classes, rounds=8, every=1)
    odd = spark.createDataFrame([(1, cycle, None, None), (2, mixed, None, None), (3, None, None, None), (4, "", None, None)], SCHEMA)
    got = {r.doc_id: r for r in language_model.score_texts(odd, words, trained).collect()}
    assert got[1].mean_log_likelihood > got[2].mean_log_likelihood + 0.5
    assert got[3].log_likelihood == 0 and got[4].mean_log_likelihood is None and got[1].n_tokens == 400


def test_words_are_scored_by_class_and_frequency(spark, monkeypatch):
    """Compares with plain Python, word by word; the frequent words alone would give other sums."""
    monkeypatch.setattr(language_model, "_FREQUENT", 20)
    draw = np.random.default_rng(5)
    names = [f"w{i}" for i in range(9000)]
    texts = [" ".join(names[int(k)] for k in np.minimum(draw.zipf(1.2, 150), 9000) - 1) for _ in range(200)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "w0 W1 w8999"), (None, "w1"), (7, None), (8, " ")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    words = language_model.Vocabulary.of(docs)
    network = language_model.Network.fresh(1)
    counts = Counter(w for _, t in rows for w in (t or "").lower().split())

    hasher = WordHasher(lower=True)
    slot = {w: int(hasher.words(pa.array([w]))[1][0]) >> 48 for w in counts}
    of_class = Counter()
    for w, n in counts.items():
        of_class[words.classes[slot[w]]] += n
    assert max(Counter(words.classes[slot[w]] for w in counts).values()) > 1 and 0 < len(words.frequent) < 20

    def expected(text):
        own = [w for w in (text or "").lower().split()]
        ids = [4096] * 2 + [int(words.classes[slot[w]]) for w in own] + [4096] * 2
        total = 0.0
        for i, w in enumerate(own):
            context = np.array([[ids[i], ids[i + 1], ids[i + 3], ids[i + 4]]])
            total += float(network.forward(context, np.array([ids[i + 2]]))[0][0]) + np.log(counts[w] / of_class[ids[i + 2]])
        return total

    got = sorted((r.doc_id is not None, r.doc_id or 0, r.n_tokens, r.log_likelihood) for r in language_model.score_texts(docs, words, network).collect())
    want = sorted((i is not None, i or 0, len((t or "").split()), expected(t)) for i, t in rows)
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert [g[3] for g in got] == pytest.approx([w[3] for w in want], rel=1e-4)
    empty = language_model.pseudo_likelihood(docs.limit(0))
    assert empty.collect() == []


def test_rare_word_scores_below_a_common_one_of_its_class(spark):
    """Both words stand between the same neighbours; the made-up rare one shares the common one's hash slot."""
    hasher = WordHasher(lower=True)
    names = np.array([f"x{i}" for i in range(300_000)])
    slots = hasher.words(pa.array(names))[1] >> np.uint64(48)
    common, rare = names[slots == slots[0]][:2]
    docs = spark.createDataFrame([(i, f"a b {common if i else rare} c d") for i in range(100)], "doc_id bigint, text string")
    got = {r.doc_id: r.log_likelihood for r in language_model.pseudo_likelihood(docs).collect()}
    assert got[0] == pytest.approx(got[1] - np.log(99), abs=1e-3)


def test_targets_are_capped_and_shared_anew():
    assert mixing.capped_targets([100, 100, 100], [3, 1, 2], 450) == pytest.approx([200, 250 / 3, 500 / 3])
    assert mixing.capped_targets([0, 10], [1, 1], 15) == pytest.approx([0, 15])


def test_tree_deals_every_block_once():
    blocks, shards = [37, 0, 5, 120], 7
    dealt = Counter()
    for shard in range(shards):
        first, count = mixing.shard_blocks(shard, shards, blocks, seed=4)
        assert abs(count.sum() - sum(blocks) / shards) <= 3
        dealt.update((s, b) for s, (f, n) in enumerate(zip(first, count)) for b in range(f, f + n))
    assert dealt == Counter((s, b) for s, n in enumerate(blocks) for b in range(n))


def test_mix_comes_near_its_targets(spark):
    rows = [(i, [None, "a", "b"][i % 3], i % 40, "kept") for i in range(3000)] + [(1, None, 1, "kept")] * 3
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint, shard string")
    whole = defaultdict(int)
    for _, source, size, _ in rows:
        whole[source] += size
    share = {None: 0.5, "a": 1.0, "b": 1.7}
    targets = spark.createDataFrame([(s, whole[s], whole[s] * share[s]) for s in whole], "source string, source_size bigint, target double")
    mixed = mixing.mix(docs, targets, "source", "size", "doc_id", block_size=500, shard_size=5000).collect()
    for source in whole:
        assert sum(r["size"] for r in mixed if r["source"] == source) == pytest.approx(whole[source] * share[source], abs=40)
    assert max(Counter(r.doc_id for r in mixed if r["source"] == "b").values()) <= 2
    assert mixing.mix(docs.limit(0), targets.limit(0), "source", "size", "doc_id").count() == 0


def test_search_equals_brute_force(spark):
    draw = np.random.default_rng(5)
    vectors = draw.integers(-200, 200, (500, 40)).astype(float)
    vectors[100:120] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [float("nan")] * 40), (903, [1.0, 2.0]), (None, vectors[0].tolist())]
    table = spark.createDataFrame([*rows, *odd], "vec_id bigint, vector array<double>")
    got = defaultdict(list)
    for r in vector_search.top_k(table, table.filter("vec_id % 25 = 0"), k=4, block=8).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    for q in range(0, 500, 25):
        best = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:4]
        assert got[q] == [(i, -s) for s, i in best]
    assert set(got) == set(range(0, 500, 25))


def test_packing_is_a_round_trip(spark):
    sizes = [None, 0, 1, 64, 65, 700, 700, 30, 30, *range(1, 200)]
    rows = [(None if i == 5 else i, n) for i, n in enumerate(sizes)] + [(6, 700)]
    packed = packing.pack_sequences(spark.createDataFrame(rows, "doc_id bigint, size bigint"), "size", lengths=(64, 128, 256), group_size=5000).collect()
    got = Counter()
    for row in packed:
        assert row.capacity in (64, 128, 256) and sum(p.n for p in row.pieces) == row.filled <= row.capacity
        assert not any(row.filled <= n < row.capacity for n in (64, 128, 256))
        got.update((p.doc_id, p.first + k) for p in row.pieces for k in range(p.n))
    assert got == Counter((d, k) for d, n in rows for k in range(n or 0))
    assert sum(r.filled for r in packed) > 0.9 * sum(r.capacity for r in packed)


def test_packed_pieces_hold_their_texts(spark):
    long = " \n" + " \n".join(f"w{i}" for i in range(9000)) + "\n"
    rows = [(1, long, "x", 1), (None, "a  b\tc", "x", 1), (None, "d e", "x", 1), (2, "f", "x", 1), (2, "g h ", "x", 1), (2, "f", "x", 1), (3, None, "x", 1), (4, " ", "x", 1)]
    packed = corpus_pipeline.pack(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    pieces = sorted((p for r in packed for p in r.pieces), key=lambda p: p.first)
    assert all(len(p.text.split()) == p.n for p in pieces) and all(sum(p.n for p in r.pieces) == r.filled for r in packed)
    assert "".join(p.text for p in pieces if p.doc_id == 1) == long
    assert Counter((p.doc_id, p.text) for p in pieces if p.doc_id != 1) == Counter((d, t) for d, t, *_ in rows[1:6])


def test_pipeline_stages(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder)
        assert result.columns == docs.columns, name
        assert 0 < result.count()
        docs = result.checkpoint()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {p.doc_id for r in packed.collect() for p in r.pieces} <= {r.doc_id for r in docs.collect()}
