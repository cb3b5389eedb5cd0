import os
from collections import Counter
from decimal import Decimal
from math import isfinite

import numpy as np
import pytest
from pyspark.sql import functions as F

from masquerade.llm import jobs, whitening


def plain(x: np.ndarray) -> tuple:
    sums = x.astype(object).sum(axis=0)
    deviation = ((len(x) * x.astype(object) - sums) ** 2).sum(axis=1)
    values, vectors = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    white = (x - x.mean(axis=0)) @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    return deviation, white, values[::-1][:8] / values.sum()


def check(rows: list, x: dict) -> None:
    deviation, white, explained = plain(np.array(list(x.values())))
    found = {key: np.zeros(white.shape[1]) for key in x}
    for r in rows:
        at = list(x).index(r.vec_id)
        assert r.n == len(x) and r.deviation == deviation[at] and r.identity_error < 1e-9
        assert r.explained == pytest.approx(explained[r.component - 1], rel=1e-9)
        found[r.vec_id][r.component - 1] = r.whitened
    found = np.array(list(found.values()))
    assert np.allclose(np.abs((found * white).mean(axis=0)), 1) and np.allclose(np.abs(found), np.abs(white), atol=1e-6)


def test_components_equal_plain_ones(spark, data_dir, odd_dir):
    for folder in (data_dir, odd_dir):
        table = spark.read.parquet(os.path.join(folder, "embeddings.parquet"))
        rows = [r for r in table.collect() if r.embedding and all(v is not None and isfinite(v) for v in r.embedding)]
        ids = Counter(r.vec_id for r in rows)
        assert Counter(r.vec_id for r in jobs.whitened_embeddings(spark, folder).collect()) == {k: 8 * n for k, n in ids.items()}
        if max(ids.values()) == 1:
            x = {r.vec_id: np.floor(1024 * np.array(r.embedding, float)).astype(int) + 100_000 for r in rows}
            check(jobs.whitened_embeddings(spark, folder).collect(), x)


def test_repeated_and_odd_vectors(spark):
    spread = np.random.default_rng(1).integers(-50, 50, (40, 3)).tolist()
    vectors = [*spread, *[[1, 2, 3]] * 60, None, [], [1, 2], [1 << 30, 5, 6]]
    rows = spark.createDataFrame([(i, v, "clash", 7) for i, v in enumerate(vectors)], "id int, x array<bigint>, key string, n int")
    found = whitening.whitened(rows).orderBy("id").collect()
    assert [r.id for r in found] == [*range(100), 103] and {r.key for r in found} == {"clash"}
    deviation, white, _ = plain(np.array([vectors[r.id] for r in found]))
    assert [r.deviation for r in found] == [Decimal(int(d)) for d in deviation]
    assert np.allclose(np.abs([r.whitened for r in found]), np.abs(white), atol=1e-6)
    assert {r.n for r in whitening.whitened(rows, by_count=False).collect()} == {42 - (40 - len({*map(tuple, spread)}))}
    same = whitening.whitened(rows.where("id between 40 and 99")).collect()
    assert len(same) == 60 and {(len(r.whitened), r.deviation) for r in same} == {(0, 0)}
    assert whitening.whitened(rows.where("id < 0")).count() == 0


def test_vectors_that_are_not_finite_are_null(spark):
    odd = [[1.5, -0.001], None, [], [1.0, None], [float("nan")], [float("inf")], [3e38]]
    rows = spark.createDataFrame(list(enumerate(odd)), "i int, v array<float>").select("i", whitening.whole(F.col("v")).alias("x"))
    found = [r.x for r in rows.orderBy("i").collect()]
    assert found == [[101_536, 99_998], None, None, None, None, None, [whitening.LARGEST + 100_000]]
