"""Near-duplicate vectors, compared with all pairs."""

from __future__ import annotations

import numpy as np

from stemtally.llm import embedding_dedup
from stemtally.llm.embedding_dedup import embedding_groups


def test_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 64)  # so that crowded keys are split
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 24))
    vectors[100:260] = vectors[5] + 0.05 * rng.normal(size=(160, 24))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(300, None), (301, [0.0] * 24), (302, [float("nan")] * 24), (303, [1.0]), (304, [None] * 24), rows[7]]
    found = embedding_groups(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).toPandas()
    assert len(found) == 306
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    by_id = found.drop_duplicates("vec_id").set_index("vec_id").sort_index()
    assert by_id.n_links[:300].tolist() == (close.sum(axis=1) - 1).tolist()
    assert set(by_id.component_id[100:260]) == {5}
    assert by_id.n_links[300:].sum() == 0 and by_id.kept[300:].all()


def test_each_length_is_compared_by_itself(spark):
    rng = np.random.default_rng(5)
    short, long = rng.normal(size=(40, 8)), rng.normal(size=(1, 9))
    pair = np.concatenate((short[:1], short[:1] * 2))
    rows = [(i, v.tolist()) for i, v in enumerate([*short, *pair, *long])]
    found = embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas()
    links = found.set_index("vec_id").n_links
    assert links[[0, 40, 41]].min() >= 2 and links[42] == 0
    assert set(found[found.vec_id.isin([0, 40, 41])].component_id) == {0}


def test_equal_vectors_are_compared_once(spark, monkeypatch):
    compared = []
    plan = embedding_dedup.Codes.plan.__func__

    def noted(cls, dims, vectors, *rest):
        compared.append(vectors)
        return plan(cls, dims, vectors, *rest)

    monkeypatch.setattr(embedding_dedup.Codes, "plan", classmethod(noted))
    base = np.random.default_rng(5).normal(size=(3, 64))
    near = base[0] + 0.01
    rows = [(i, base[0].tolist()) for i in range(500)] + [(500, near.tolist()), (501, base[1].tolist())]
    found = embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas()
    assert compared == [3]
    assert found.sort_values("vec_id").n_links.tolist() == [500] * 501 + [0]
    assert found[found.kept].vec_id.tolist() in ([0, 501], [501, 0])


def test_empty_table(spark):
    assert embedding_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
