"""Near-duplicate embeddings against a comparison of all pairs."""

import numpy as np

from strider.llm import embeddings
from strider.llm.common import bounded_sample
from strider.llm.embeddings import near_duplicates


def test_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 40)  # so that cells are compared in several blocks
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 16))
    vectors[100:300] = vectors[5] + rng.normal(size=(200, 16)) * 0.12
    vectors[300:380] = vectors[6]
    vectors[400:450] = vectors[7:57] * rng.uniform(0.1, 9, (50, 1))
    vectors = vectors.astype(np.float32)
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16, []]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + [(1000 + i, v, 0) for i, v in enumerate(odd)]
    result = near_duplicates(spark.createDataFrame(rows + [rows[3]], "vec_id long, embedding array<float>, id int")).collect()
    assert len(result) == len(rows) + 1
    found = {r.vec_id: r for r in result}

    unit = vectors.astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.95
    np.fill_diagonal(links, False)
    low = np.arange(len(unit))
    while (new := np.minimum(low, np.where(links, low[None, :], 10**6).min(1))).tolist() != low.tolist():
        low = new
    counted = np.array([found[i].n_links for i in range(len(unit))])
    assert (counted <= links.sum(1)).all() and counted.sum() >= 0.99 * links.sum()
    assert np.mean([found[i].component_id == low[i] for i in range(len(unit))]) > 0.99
    for r in result:
        assert r.kept == (r.vec_id == r.component_id)
        assert r.vec_id < 1000 or (r.n_links, r.kept) == (0, True)


def test_tables_without_usable_vectors(spark):
    kind = "vec_id long, embedding array<double>"
    assert near_duplicates(spark.createDataFrame([], kind)).count() == 0
    assert near_duplicates(spark.createDataFrame([(3, None)], kind).repartition(1)).first().kept


def test_vectors_of_another_length(spark):
    rows = [(1, [1.0, 0.0, 2.0, 0.0]), (2, [1.0, 0.01, 2.0, 0.0]), (3, [0.0, 5.0, 0.0, 1.0]), (4, [1.0, 2.0]), (5, [1.0, 2.0]), (6, [1.0, 2.1])]
    found = near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == [(1, 1, 1), (2, 1, 1), (3, 0, 3), (4, 1, 4), (5, 1, 4), (6, 0, 6)]


def test_sample_takes_copies_once(spark):
    rows = spark.createDataFrame([(i % 7 if i % 3 else 0,) for i in range(300)], "x int")
    assert sorted(r.x for r in bounded_sample(rows, 10).collect()) == list(range(7))
    assert bounded_sample(rows, 4).count() == 4
