"""The top-k search against all scores, sorted."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratum.llm import nearest
from stratum.llm.nearest import segment_statistics, top_k, whole_components


def expected(rows, k):
    whole = {}
    for i, v in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            whole[i] = [math.floor(256 * x) for x in v]
    found = set()
    for q in whole:
        if q % 4 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
            found |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return found


def searched(spark, rows, k):
    df = spark.createDataFrame(rows, "q long, vector array<float>").repartition(5)
    df = df.withColumn("id", whole_components(F.col("vector")))
    return {tuple(r) for r in top_k(df, "q", "id", F.col("q") % 4 == 0, k).collect()}


@pytest.mark.parametrize("block", [1 << 14, 40])
def test_against_all_scores(spark, monkeypatch, block):
    monkeypatch.setattr(nearest, "QUERY_BLOCK", block)
    random = np.random.default_rng(3)
    centres = random.normal(size=(6, 24))
    rows = [(int(i), (centres[i % 6] + random.normal(size=24) / 5).astype("float32").tolist()) for i in random.permutation(700)]
    rows += [(i, rows[i % 3][1]) for i in range(700, 740)]  # equal vectors tie
    rows += [(800, None), (804, [1.0, None]), (808, [float("nan")] * 24), (812, [float("inf")] * 24), (None, [1.0] * 24)]
    rows += [(816, [1.0, -2.0]), (820, [0.5, 1e6]), (824, []), (828, [-0.001])]
    assert searched(spark, rows, 5) == expected(rows, 5)


def test_few_and_no_rows(spark):
    assert searched(spark, [], 5) == set()
    rows = [(0, [1.0]), (1, [2.0]), (4, [2.0])]
    assert searched(spark, rows, 5) == expected(rows, 5)


def test_statistics_bound_the_product():
    random = np.random.default_rng(5)
    a, b = random.normal(size=(2, 200, 30))
    exact = a @ b.T
    coarse, fine = (segment_statistics(a, n) @ segment_statistics(b, n).T for n in (4, 16))
    assert (coarse >= exact - 1e-9).all() and (fine >= exact - 1e-9).all()
    assert fine.mean() < coarse.mean()
