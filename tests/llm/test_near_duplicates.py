import random

import numpy as np

from meterline.llm.components import components
from meterline.llm.near_duplicates import near_duplicates
from meterline.llm.shingles import CirculantMinHash, shingle_set, similar
from meterline.llm.steps import Steps
from tests.llm.conftest import prose


def edited(text, share, seed):
    r = random.Random(seed)
    return " ".join(w if r.random() > share else w + "x" for w in text.split())


def brute_force(rows):
    sets, root = [(i, {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if (w := (t or "").lower().split()) else set()) for i, t in rows], {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for a, x in sets:
            for b, y in sets:
                if x and y and root[a] < root[b] and 100 * len(x & y) >= 75 * len(x | y):
                    root[b], changed = root[a], True
    return root


def test_components_match_all_pairs(spark):
    rows = [(10 * k + i, edited(prose(k, 80), 0.01 * i, k + i)) for k in range(12) for i in range(8)]
    want = brute_force(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for block in (4_000_000, 150):
        got = near_duplicates(docs, block_shingles=block).collect()
        assert {r.doc_id: r.component_id for r in got} == want
        assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert len(set(want.values())) < len(want)


def test_odd_documents(odd_documents):
    rows = near_duplicates(odd_documents).collect()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in rows}
    assert len(rows) == 12
    assert got[1] == (56, 1) and got[2] == (56, 1) and got[3] == (57, 1)
    assert all(got[i] == (0, i) for i in (4, 5, 6)) and got[7] == (1, 7)
    assert got[None][1] is None


def test_empty_table(odd_documents):
    assert near_duplicates(odd_documents.limit(0)).count() == 0


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in components(links, Steps(links, "chain")).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_signatures_estimate_similarity():
    a, b = shingle_set(prose(1, 2_000)), shingle_set(prose(1, 2_000) + " " + prose(2, 700))
    minhash = CirculantMinHash()
    same = np.mean(minhash.signature(a) == minhash.signature(b))
    assert abs(same - len(np.intersect1d(a, b)) / len(np.union1d(a, b))) < 0.15
    assert similar(a, a, 100) and not similar(a, b, 90)


def test_long_unrelated_texts_share_no_bucket():
    minhash, rng = CirculantMinHash(), np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 2**64, 200_000, dtype=np.uint64)) for _ in range(8)]
    keys = [set(minhash.band_keys(s).tolist()) for s in sets]
    assert len(set.union(*keys)) == 8 * minhash.bands
    near = np.unique(np.concatenate([sets[0][20_000:], sets[1][:20_000]]))  # similarity 0.82
    assert keys[0] & set(minhash.band_keys(near).tolist())
