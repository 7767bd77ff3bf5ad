import numpy as np
import xxhash

from moodtide.llm import components, pivots, simhash

DOCS = "doc_id bigint, text string, component_id string, node int"


def brute_components(linked, ids):
    """Smallest id reachable, by repeated minimum over a matrix of links."""
    low = np.array(ids)
    for _ in ids:
        low = np.where(linked, low[None, :], np.iinfo(np.int64).max).min(axis=1)
    return low.tolist()


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7), (1, 0)]
    found = dict(map(tuple, components.connected_components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()))
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 140), 100)}


def test_simhash_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    words = [f"w{k}" for k in range(400)]
    base = [" ".join(rng.choice(words, 300)) for _ in range(12)]
    texts = [*base, *base[:3], base[0].upper(), base[1] + " w1", base[2].replace(" ", "\n", 9), None, "", " \t", "one", "ONE", "two words"]
    rows = [(k + 1, t, "clash", 0) for k, t in enumerate(texts)]
    got = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}

    def bits(text):
        w = (text or "").lower().split()
        hashes = [xxhash.xxh64_intdigest(" ".join(w[k : k + 3]), 42) for k in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if w else 0

    prints = np.array([bits(t) for t in texts], np.uint64)
    assert [got[i].fingerprint for i, *_ in rows] == [f"{p:016x}" for p in prints.tolist()]
    linked = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
    assert [got[i].component_id for i, *_ in rows] == brute_components(linked, [i for i, *_ in rows])


def test_tiles_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 16)
    rng = np.random.default_rng(9)
    prints = rng.integers(0, 2**63, 150, np.int64)
    prints = np.unique(np.concatenate([prints, prints[:60] ^ (1 << 5), prints[:40] ^ 0b111, prints[:20] ^ (0b1111 << 20)]))
    links = simhash.near_links(spark.createDataFrame([(int(p),) for p in prints], "node bigint"))
    found = dict(map(tuple, components.connected_components(links).collect()))
    linked = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
    assert [found.get(int(p), int(p)) for p in prints] == brute_components(linked, prints)


def test_simhash_without_ids_and_rows(spark):
    rows = [(None, "a b c d", None, None), (3, "a b c d", None, None), (3, "a b c d", None, None), (None, "z y x", None, None)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 3), (3, 3), (3, 3)]
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(150, 24))
    near = centres[:60] + rng.normal(size=(60, 24)) * rng.uniform(0.02, 0.5, (60, 1))
    vectors = np.concatenate([centres, near, centres[:5], centres[:5] * 3, centres[:1] + rng.normal(size=(40, 24)) * 0.01])
    odd = [None, [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, [float("inf")] * 24, [1.0, 2.0], []]
    rows = [(k, v, "x") for k, v in enumerate([*vectors.tolist(), *odd])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, n_links string")
    got = {r.vec_id: r for r in pivots.near_duplicates(table).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    ids = list(range(len(vectors)))
    assert [got[i].n_links for i in ids] == (linked.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in ids] == brute_components(linked, ids)
    for k in range(len(vectors), len(rows)):
        assert (got[k].n_links, got[k].component_id, got[k].kept) == (0, k, True)
    assert pivots.near_duplicates(table.limit(0)).count() == 0


def test_vectors_that_all_lie_close_together_still_link(spark):
    rng = np.random.default_rng(4)
    copies = rng.normal(size=24) + rng.normal(size=(60, 24)) * 0.01
    cone = np.full(24, 1.0) + rng.normal(size=(90, 24)) * 0.25
    for vectors in (copies, cone):
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        linked = unit @ unit.T >= 0.95
        rows = [(k, v) for k, v in enumerate(vectors.tolist())]
        got = {r.vec_id: r for r in pivots.near_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
        assert linked.sum() > 2 * len(rows)
        assert [got[k].n_links for k, _ in rows] == (linked.sum(axis=1) - 1).tolist()
        assert [got[k].component_id for k, _ in rows] == brute_components(linked, [k for k, _ in rows])
