import numpy as np
import xxhash

from strata.llm import simhash_dedup, vector_dedup
from strata.llm.graph import components

from .rows import documents, empty_documents


def simhash(text, shingle):
    words = [w for w in (text or "").encode().lower().split()]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), 42) for i in range(max(1, len(words) - shingle + 1))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(ids, linked):
    """Brute force: smallest id that each row reaches."""
    best = list(ids)
    changed = True
    while changed:
        changed = False
        for i in range(len(ids)):
            for j in range(len(ids)):
                if linked(i, j) and best[j] is not None and (best[i] is None or best[j] < best[i]):
                    best[i], changed = best[j], True
    return best


def test_simhash_groups_match_brute_force(spark):
    docs = documents(spark)
    rows = docs.collect()
    prints = [simhash(r.text, 4) for r in rows]
    want = smallest_reachable([r.doc_id for r in rows], lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    got = simhash_dedup.near_duplicates(docs, 4, 4).collect()
    key = lambda x: (x[0] is None, x)
    assert sorted([(r.doc_id, r.fp % 2**64, r.component) for r in got], key=key) == sorted(
        zip([r.doc_id for r in rows], prints, want), key=key)
    kept = simhash_dedup.without_duplicates(docs, 4, 4)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted({c for c in want if c is not None})
    assert simhash_dedup.near_duplicates(empty_documents(spark), 4, 4).count() == 0


def test_every_close_pair_shares_a_shard():
    rng = np.random.default_rng(5)
    one = rng.integers(0, 2**64, 3000, dtype=np.uint64)
    other = one.copy()
    for i in range(len(one)):
        for bit in rng.choice(64, rng.integers(0, 5), replace=False):
            other[i] ^= np.uint64(1 << int(bit))
    shards = []
    for values in (one, other):
        shard, at = simhash_dedup._shards(values, 4, 3, 9)
        owned = [set() for _ in values]
        for s, i in zip(shard.tolist(), at.tolist()):
            owned[i].add(s)
        shards.append(owned)
    assert all(a & b for a, b in zip(*shards))


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 700)] + [(7, 7)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(101, 161)}, **{i: 500 for i in range(501, 700)}}


def test_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "LEAF_ROWS", 60)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(300, 32))
    near = base[:100] + rng.normal(size=(100, 32)) * 0.2
    crowd = base[0] + rng.normal(size=(150, 32)) * 0.15
    values = [*base, *near, *crowd, base[5], base[5] * 3]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [float("inf")] + [1.0] * 31, [1.0, 2.0], [2.0, 4.0]]
    rows = [(i, v if v is None or isinstance(v, list) else [float(x) for x in v]) for i, v in enumerate([*values, *odd])]
    got = {r.vec_id: r for r in vector_dedup.link_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    units = np.array(values) / np.linalg.norm(values, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    np.fill_diagonal(linked, False)
    found = sum(got[i].n_links for i in range(len(values)))
    assert 0.99 * linked.sum() <= found <= linked.sum()
    assert all(got[i].n_links <= n for i, n in enumerate(linked.sum(axis=1)))
    assert got[0].component_id == 0 and all(got[i].component_id == 0 for i in range(400, 550))
    first = len(values)
    assert [(got[i].n_links, got[i].component_id) for i in range(first, first + 6)] == [(0, i) for i in range(first, first + 6)]
    assert [(got[i].n_links, got[i].component_id) for i in (first + 6, first + 7)] == [(1, first + 6)] * 2


def test_tiny_and_huge_vectors_link_by_direction(spark):
    rows = [(1, [1e-170, 2e-170]), (2, [1e170, 2e170]), (3, [1.0, 2.0]), (4, [-1.0, 2.0]), (5, [5e-324, 0.0])]
    got = vector_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == [(1, 2, 1), (2, 2, 1), (3, 2, 1), (4, 0, 4), (5, 0, 5)]
