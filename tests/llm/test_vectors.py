"""Vector operators against brute force, on made-up vectors."""

import numpy as np

from driftline.llm.nearest import nearest_vectors
from driftline.llm.vector_dedup import LEADING, _near_pairs, linked_vectors


def made_up(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    x = np.concatenate([centres[rng.integers(0, 40, 500)] + rng.normal(size=(500, 16)) * 0.25, rng.normal(size=(200, 16))]).astype(np.float32)
    x[650:] = x[0]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] + [1.0] * 15), (903, [None] + [1.0] * 15), (904, [float("inf")] * 16)]
    return x.astype(float), spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<float>")


def test_links_and_components(spark):
    x, table = made_up(spark)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    part = np.arange(len(x))
    while True:
        new = np.array([min([part[i], *part[near[i]]]) for i in range(len(x))])
        if (new == part).all():
            break
        part = new
    got = {r.vec_id: r for r in linked_vectors(table).collect()}
    assert len(got) == len(x) + 5
    assert [(got[i].n_links, got[i].component_id) for i in range(len(x))] == list(zip(near.sum(1).tolist(), part.tolist(), strict=True))
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 905))


def test_nearest_vectors_are_found(spark):
    x, table = made_up(spark)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    got = nearest_vectors(table, table.where("vec_id % 10 = 0")).collect()
    hits = 0
    for q in range(0, len(x), 10):
        cosine = unit @ unit[q]
        cosine[q] = -2
        rows = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
        assert [r[0] for r in rows] == [1, 2, 3, 4, 5]
        assert all(abs(cosine[i] - s) < 1e-12 for _, i, s in rows)
        hits += sum(s >= np.sort(cosine)[-5] - 1e-12 for *_, s in rows)
    assert hits >= 0.9 * 5 * len(range(0, len(x), 10))


def test_blocks_meet_without_a_shuffle(spark):
    blocks = spark.createDataFrame([(i, b"", [i / 10] * LEADING, [i / 10] * LEADING) for i in range(6)], "node long, data binary, low array<double>, high array<double>")
    pairs = _near_pairs(blocks, 0.3)
    assert "Exchange" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.a_node, r.b_node) for r in pairs.collect()) == [(a, b) for a in range(6) for b in (a, a + 1) if b < 6]
