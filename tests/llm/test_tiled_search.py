"""Exact top-k search against brute force with Python's whole numbers, on small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from txwatch.llm import tiled_search
from txwatch.llm.tiled_search import top_products

TABLE = "vec_id long, embedding array<double>, score string"


def _expected(rows, queries, k):
    whole = [(i, [max(min(math.floor(x * 1024), 2**63 - 1), -(2**63)) for x in v]) for i, v in rows]
    found = []
    for query, v in whole:
        if query in queries:
            scores = sorted((-max(min(sum(a * b for a, b in zip(v, w)), 2**63 - 1), 1 - 2**63), i) for i, w in whole if i != query and len(w) == len(v))
            found += [(query, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize(("block", "scale"), [(16_384, 1.0), (40, 1.0), (40, 1e9)])
def test_top_products_equal_brute_force(spark, monkeypatch, block, scale):
    for name, value in {"BLOCK_ROWS": block, "BLOCK_QUERIES": block, "TILE_ROWS": 16, "TILE_QUERIES": 7, "FAN_IN": 2}.items():
        monkeypatch.setattr(tiled_search, name, value)
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(180, 6)) * scale
    vectors[40:70] = vectors[40]  # more ties than places
    vectors[70] = 0
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(180, [1.0, 2.0]), (190, [3.0, -2.0])]
    odd = [(300, None), (302, [float("nan")] * 6), (303, [None] * 6), (None, [1.0] * 6), (310, []), (320, [float("inf")] * 6)]
    table = spark.createDataFrame([(*row, "clash") for row in rows + odd], TABLE)
    found = top_products(table.where("vec_id % 10 = 0"), table, k=5).collect()
    assert sorted(map(tuple, found)) == _expected(rows, set(range(0, 200, 10)), 5)


def test_repeated_rows_and_empty_tables(spark):
    table = spark.createDataFrame([(0, [1.0]), (0, [1.0]), (0, [2.0]), (1, [1.5]), (1, [1.5]), (2, [-3.0])], "vec_id int, embedding array<float>")
    found = top_products(table.where("vec_id = 0"), table, k=3).collect()
    one = [(0, 1, 1, 1024 * 1536), (0, 2, 1, 1024 * 1536), (0, 3, 2, -1024 * 3072)]
    assert sorted(map(tuple, found)) == sorted(one + [(q, r, v, 2 * s) for q, r, v, s in one])
    assert top_products(table.limit(0), table).count() == 0
    assert top_products(table, table.limit(0)).count() == 0
