"""Near-duplicate operators against brute force on small rows made for the tests."""

import numpy as np
import xxhash

from corpus_pipeline import drop_near_copies
from tradeledger.llm.components import connected_components
from tradeledger.llm.simhash import fingerprint, simhash_groups, similar_fingerprints
from tradeledger.llm.vector_dedup import vector_groups


def roots(n, linked):
    root = list(range(n))
    changed = True
    while changed:
        changed = False
        for i, j in linked:
            low = min(root[i], root[j])
            changed |= root[i] != low or root[j] != low
            root[i] = root[j] = low
    return root


def test_components_of_a_chain_a_star_and_loose_ends(spark):
    order = np.random.default_rng(1).permutation(60).tolist()
    links = [*zip(order, order[1:]), *((100, 100 + i) for i in range(1, 50)), (300, 300), (None, 5), (100, 101)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(1, 60)}, **{100 + i: 100 for i in range(1, 50)}}


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = [" ".join(rng.choice(["red", "Tea", "É x", "sun", "öl"], 300)) for _ in range(12)]
    texts = [None, "", " \n", "one", "One", "two words", *base]
    for text in base:
        for _ in range(4):
            words = text.split(" ")
            words[int(rng.integers(len(words)))] = "new"
            texts.append(" ".join(words))
    texts += [base[0]] * 5 + ["long " * 70_000]
    prints = [plain_fingerprint(t) for t in texts]
    assert [fingerprint(t and t.encode()) for t in texts] == prints
    near = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    rows = [(i, t, "clash", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits string, id long")
    got = {r[0]: (r[1], r[2]) for r in simhash_groups(docs).collect()}
    expected = roots(len(texts), near)
    assert got == {i: (f"{p:016x}", expected[i]) for i, p in enumerate(prints)}
    assert len(set(expected)) < len(set(prints))  # some links join different fingerprints


def test_fingerprints_of_an_empty_table_and_null_ids(spark):
    kind = "doc_id long, text string"
    assert simhash_groups(spark.createDataFrame([], kind)).count() == 0
    got = simhash_groups(spark.createDataFrame([(None, "a b"), (4, "a b"), (None, "x y")], kind)).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in got) == [("4", "4"), ("None", "4"), ("None", "None")]


def test_variants_of_fingerprints_are_never_broadcast(spark, tmp_path):
    spark.range(3000).selectExpr("id", "xxhash64(id) bits").write.parquet(str(tmp_path / "prints"))
    links = similar_fingerprints(spark.read.parquet(str(tmp_path / "prints")))
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((150, 16)).astype("f4")
    x[20:60] = x[3] + 0.05 * rng.standard_normal((40, 16))  # a dense group, more than a cell holds
    x[60:70] = x[4]
    x[70:80] = x[5] * np.arange(1, 11)[:, None]
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16]
    rows += [(1000 + i, v, "clash") for i, v in enumerate(odd)]
    unit = x.astype("f8") / np.linalg.norm(x.astype("f8"), axis=1, keepdims=True)
    near = np.argwhere(np.triu(unit @ unit.T >= 0.95, 1)).tolist()
    degree = np.bincount(np.array(near).ravel(), minlength=150)
    expected = roots(150, near)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, bucket string")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept)
           for r in vector_groups(df, recall=0.999999, cell_rows=16).collect()}
    assert got == {**{i: (degree[i], expected[i], expected[i] == i) for i in range(150)},
                   **{1000 + i: (0, 1000 + i, True) for i in range(len(odd))}}
    assert vector_groups(df.limit(0)).count() == 0


def test_different_vectors_with_one_id_count_once_each(spark):
    a, b = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0]
    rows = [(1, a), (1, b), (2, [1.0, 0.01, 0.0]), (3, [0.01, 1.0, 0.0]), (4, [0.0, 0.0, 1.0])]
    got = {r.vec_id: (r.n_links, r.component_id)
           for r in vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    assert {i: got[i] for i in (2, 3, 4)} == {2: (1, 1), 3: (1, 1), 4: (0, 4)}


def test_pairs_just_above_the_limit_are_found(spark):
    rng = np.random.default_rng(11)
    a, b = rng.standard_normal((2, 3000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    x = np.concatenate([a, 0.951 * a + np.sqrt(1 - 0.951**2) * b])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    missed = vector_groups(df).where("n_links = 0").count() // 2
    assert missed <= 3


def test_different_texts_with_one_id_are_both_kept(spark):
    one, two, three, four = ("red tea " * 20, "blue sun and moon " * 20, "old grey stones " * 20, "a long way home " * 20)
    rows = [(5, one), (5, two), (5, two), (3, two), (9, one), (7, three), (7, four), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted((str(r.doc_id), r.text) for r in drop_near_copies(spark, docs, "").collect())
    assert kept == sorted([("5", one), ("3", two), ("7", three), ("7", four), ("None", one)])
