"""Near-duplicate embeddings against a comparison of all pairs."""

import numpy as np
import pytest

from ripple.llm import similar_vectors as module
from ripple.llm.similar_vectors import join_groups, similar_vectors


def plain_groups(rows, threshold):
    """Links and smallest reachable id by the definition, for rows of (id, vector, label)."""
    usable = [v is not None and None not in v and np.isfinite(v).all() and np.any(v) and label is not None for _, v, label in rows]
    size = max(len(v) for v, ok in zip((r[1] for r in rows), usable) if ok)
    unit = np.array([np.resize([*v, *[0.0] * (size - len(v))], size) / np.linalg.norm(v) if ok else np.zeros(size) for (_, v, _), ok in zip(rows, usable)])
    near = unit @ unit.T >= threshold
    labels = np.array([-1 if label is None else label for *_, label in rows])
    near &= labels[:, None] == labels
    np.fill_diagonal(near, False)
    group = join_groups(np.arange(len(rows)), *np.nonzero(near))
    ids = np.array([r[0] for r in rows])
    return {(r[0], int(near[i].sum()), int(ids[group == group[i]].min())) for i, r in enumerate(rows)}


def noisy_copies(rng, groups, size, dims, noise):
    base = rng.normal(size=(groups, 1, dims))
    return (base + rng.normal(size=(groups, size, dims)) * noise).reshape(-1, dims).astype(np.float32)


def test_odd_vectors(spark):
    one = [0.5, 0.25, 0.0]
    rows = [(7, one, 1), (3, one, 1), (9, [x * 4 for x in one], 1), (1, one, 2), (2, one, None), (4, None, 1), (5, [], 1), (6, [0.0, 0.0], 1),
            (8, [None, 1.0], 1), (10, [float("nan"), 1.0], 1), (11, [float("inf"), 1.0], 1), (12, one[:2], 1), (13, [1e30, 1e30, 0.0], 3), (14, [1e-30, 1e-30], 3)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, node string")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in similar_vectors(vectors).collect()}
    linked = {7: 3, 3: 3, 9: 3, 12: 3}
    assert got == {i: (3, 3, i == 3) if i in linked else (1, 13, i == 13) if i in (13, 14) else (0, i, True) for i, *_ in rows}
    assert similar_vectors(vectors.where("vec_id = 4")).count() == 1
    assert similar_vectors(vectors.limit(0)).count() == 0


def test_repeated_rows_and_missing_ids(spark):
    vectors = spark.createDataFrame([(5, [1.0], 1), (5, [1.0], 1), (None, [1.0], 1), (None, [-1.0], 1)], "vec_id long, embedding array<double>, label int")
    assert sorted(map(str, map(tuple, similar_vectors(vectors).collect()))) == sorted(map(str, [(5, 2, 5, True)] * 2 + [(None, 2, 5, False), (None, 0, None, True)]))


def test_one_list_finds_exactly_the_near_pairs(spark):
    rng = np.random.default_rng(1)
    values = np.concatenate([noisy_copies(rng, 40, 6, 20, 0.13), noisy_copies(rng, 1, 150, 20, 0.12), rng.normal(size=(200, 20)).astype(np.float32)])
    rows = [(int(i) * 3, v.tolist(), int(i) % 2) for i, v in zip(rng.permutation(len(values)), values)]
    rows += [(i + 10_000, v, label) for i, v, label in rows[::7]]
    got = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(5))
    assert {(r.vec_id, r.n_links, r.component_id) for r in got.collect()} == plain_groups(rows, 0.98)


@pytest.mark.parametrize("dims, least", [(2, 1.0), (64, 0.99)])
def test_many_short_lists_find_nearly_all(spark, monkeypatch, dims, least):
    monkeypatch.setattr(module, "ROWS_PER_CENTROID", 100)
    monkeypatch.setattr(module, "BLOCK_VALUES", 1)  # parts of 64 rows
    rng = np.random.default_rng(2)
    values = noisy_copies(rng, 300, 10, dims, 0.13)
    rows = [(i, v.tolist(), int(i % 7 == 0)) for i, v in enumerate(values)]
    got = {r.vec_id: r.n_links for r in similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    expected = {i: n for i, n, _ in plain_groups(rows, 0.98)}
    assert all(got[i] <= n for i, n in expected.items())
    assert sum(got.values()) >= least * sum(expected.values()) > 1000


def test_lists_that_a_label_only_visits(spark, monkeypatch):
    monkeypatch.setattr(module, "ROWS_PER_CENTROID", 20)
    rng = np.random.default_rng(3)
    rows = [(i, v.tolist(), i // 4) for i, v in enumerate(noisy_copies(rng, 150, 4, 2, 0.05))]
    got = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert {(r.vec_id, r.n_links, r.component_id) for r in got.collect()} == plain_groups(rows, 0.98)
