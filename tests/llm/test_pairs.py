"""Near duplicates and nearest neighbours against brute force, on small made-up rows."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from txwatch.llm.block_neighbours import nearest_neighbours


def _texts() -> list[str | None]:
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    licence = " ".join(draw.choices(vocabulary, k=40))
    texts: list[str | None] = [None, "", " \t\n", "one", "one", "One", "two words", "a b c d e", "a b c d e f", "a b c d e f g h"]
    for _ in range(12):
        words = draw.choices(vocabulary, k=draw.choice([9, 30, 120, 400]))
        for edits in (0, 0, 1, 2, 4, 8):
            copy = list(words)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            texts.append(" ".join(copy))
        texts.append(licence + " " + " ".join(words[:60]))
    return texts


def _expected(texts: list[str | None]) -> list[tuple[int, int, int]]:
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root, links = list(range(len(texts))), [0] * len(texts)
    for a, b in itertools.combinations(range(len(texts)), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 80 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return [(len(s), r, n) for s, r, n in zip(sets, root, links)]


def test_neighbours_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(300, 8)).astype(np.float32).astype(float)
    vectors[50:120] = vectors[50]  # more ties than places
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(300, None), (301, [0.0] * 8), (302, [float("nan")] * 8), (303, [None] * 8), (None, [1.0] * 8), (304, [1.0, 2.0]), (305, []), (306, [float("inf")] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table.where("vec_id % 20 = 0"), table, k=5).toPandas()
    for query in range(0, 300, 20):
        scores = (vectors * vectors[query]).sum(axis=1)
        others = np.delete(np.arange(300), query)
        best = others[np.lexsort((others, -scores[others]))][:5]
        own = found[found["query_id"] == query].sort_values("rank")
        assert own["vec_id"].tolist() == best.tolist()
        assert own["score"].tolist() == pytest.approx(scores[best].tolist())
    assert set(found["query_id"]) == set(range(0, 300, 20))
    assert nearest_neighbours(table.limit(0), table).count() == 0


def test_neighbours_fewer_than_asked(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [2.0, 0.0])], "vec_id long, embedding array<double>")
    expected = pd.DataFrame({"query_id": [0], "rank": [1], "vec_id": [1], "score": [2.0]})
    pd.testing.assert_frame_equal(nearest_neighbours(table.where("vec_id = 0"), table).toPandas(), expected, check_dtype=False)
