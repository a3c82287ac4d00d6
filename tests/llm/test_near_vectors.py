import numpy as np
import pyarrow as pa
import pytest

from citymetrics.llm import near_vectors


def brute_force(ids, vectors, cosine):
    """Links and the smallest reachable id of each usable vector, by comparing all of them."""
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = units @ units.T >= cosine
    np.fill_diagonal(near, False)
    component = ids.copy()
    for _ in ids:
        component = np.minimum(component, np.where(near, component, ids.max()).min(axis=1))
    return near.sum(axis=1), component


def chained_vectors(n, seed):
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(n // 4, 12))
    return np.concatenate([base] + [base + rng.normal(size=base.shape) * spread for spread in (0.1, 0.3, 0.45)])


def test_groups_match_a_comparison_of_all_vectors(spark):
    vectors = chained_vectors(240, seed=1)
    ids = np.random.default_rng(2).permutation(len(vectors)) + 10
    odd = [(1, None), (2, [0.0] * 12), (3, [float("nan")] + [1.0] * 11), (4, [None] + [1.0] * 11), (5, [float("inf")] * 12)]
    rows = [(int(i), v.tolist(), "x") for i, v in zip(ids, vectors)] + [(i, v, None) for i, v in odd]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_vectors.group_near_vectors(df).collect()}
    links, component = brute_force(ids, vectors, 0.9)
    assert links.max() > 1
    expected = {int(i): (int(n), int(c), bool(i == c)) for i, n, c in zip(ids, links, component)}
    assert got == expected | {i: (0, i, True) for i, _ in odd}


def test_empty_table_gives_no_rows(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert near_vectors.group_near_vectors(df).count() == 0


@pytest.mark.parametrize("blocks", [1, 2])
def test_tiles_lose_no_link(monkeypatch, blocks):
    monkeypatch.setattr(near_vectors, "TILE", 7)
    vectors = chained_vectors(80, seed=3)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    side = np.arange(len(vectors)) % blocks
    table = pa.table({
        "vec_id": np.arange(len(vectors)), "side": side, "copies": np.ones(len(vectors), np.int64),
        "vector": pa.array(vectors.tolist()), "i": np.zeros(len(vectors), int), "j": np.full(len(vectors), blocks - 1),
    })
    found = near_vectors._compare(table, 0.9).to_pandas().groupby("vec_id")["links"].sum()
    near = vectors @ vectors.T >= 0.9
    np.fill_diagonal(near, False)
    if blocks == 2:
        near &= side[:, None] != side
    assert found.reindex(range(len(vectors)), fill_value=0).tolist() == near.sum(axis=1).tolist()
