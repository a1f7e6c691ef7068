"""Fill-in-the-middle texts against plain slicing and as an exact round trip."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from txwatch.llm import fill_in_middle as fim

ALPHABET = ["a", "b c", "\n", "é", "語", "🙂", "<", "<P", "S>", "wörter und mehr "]


def _expected(doc_id, text):
    """The transformation by characters, with the default rates."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return (doc_id, n, "plain", None, None, text, text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if h[3] % 100 < 20:
        return (doc_id, n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}", text)
    return (doc_id, n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", text)


@pytest.mark.parametrize(("bits", "longest"), [(9, 1 << 14), (3, 50)])
def test_outputs_equal_plain_slicing_and_restore(spark, monkeypatch, bits, longest):
    monkeypatch.setattr(fim, "CHUNK_BITS", bits)
    monkeypatch.setattr(fim, "LONGEST_CHUNK", longest)
    draw = random.Random(6)
    shared = "".join(draw.choices(ALPHABET, k=400))
    texts = [None, "", "x", "🙂", "<P>", "a" * 3_000, "語" * 70_000]
    texts += ["".join(draw.choices(ALPHABET, k=draw.choice([3, 40, 900]))) + shared * (i % 2) for i in range(150)]
    texts += [draw.choice("ab🙂") * i + mark for i in range(60) for mark in ("<P>", "<S>é", "<M")]
    rows = [(i, text, "clash") for i, text in enumerate(texts)] + [(None, "no id", ""), (7, texts[7], "")]
    made = fim.restore_texts(fim.fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, output string")))
    order = lambda row: (row[0] is None, row[0] or 0)
    assert sorted(map(tuple, made.collect()), key=order) == sorted((_expected(i, text) for i, text, _ in rows), key=order)
    assert fim.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_rates_are_parameters(spark):
    table = spark.createDataFrame([(i, "some text") for i in range(300)], "doc_id long, text string")
    forms = {r["form"] for r in fim.fill_in_middle(table, fim_percent=100, spm_percent=100).collect()}
    assert forms == {"spm"}
    assert {r["form"] for r in fim.fill_in_middle(table, fim_percent=0).collect()} == {"plain"}


def test_shared_passages_fall_into_the_same_chunks():
    draw = np.random.default_rng(0)
    passage = draw.integers(32, 127, 20_000, dtype=np.uint8)
    pieces = []
    for before in (0, 5, 777):
        data = np.concatenate([draw.integers(32, 127, before, dtype=np.uint8), passage])
        pieces.append(set(fim._pieces(data.tobytes(), fim.chunk_ends(data))))
    assert len(pieces[0] & pieces[1] & pieces[2]) > len(pieces[0]) - 3
