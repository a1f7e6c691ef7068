"""Token alignment against both tokenizers run on whole texts and a plain count of all links."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from txwatch.llm import token_alignment
from txwatch.llm.token_alignment import PerfectHash, align_tokens

TEXTS = [
    None,
    "",
    " ",
    "one",
    "one two  three   four ",
    " leading and trailing\t\n ",
    "line\nbreaks \n\n and\r\ntabs\t x",
    "don't we'll I'm 12,345.67 ½ ² ﬁ",
    "naïve Überraschung 日本語のテキスト ไทย 🙂🙂 é",
    "a piece mark ▁ changes its bytes",  # the second tokenizer reads the mark as a space
    "<|endoftext|> <s> </s> <unk> <0x41>",
    "non breaking 　wide thin \x85 \x1c end",
    "    indented    code()    ",
    "one two  three   four ",
]


def _tokens():
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_VOCABULARY))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECE_VOCABULARY))
    letters = token_alignment._byte_letters()

    def both(text):
        a = first.encode(" " + text, add_special_tokens=False)
        b = second.encode(text)
        spelled_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a.ids]
        pieces = [second.id_to_piece(i) for i in b]
        spelled_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        whole = (" " + text).encode()
        return (a.ids, spelled_a, b, spelled_b) if b"".join(spelled_a) == b"".join(spelled_b) == whole else None

    return both


def _spans(spelled):
    ends = np.cumsum([len(x) for x in spelled]).tolist()
    return list(zip([0, *ends], ends))


def _expected(texts):
    both, counts, aligned = _tokens(), Counter(), []
    for text in texts:
        found = both(text) if text else None
        if found is None:
            aligned.append(None)
            continue
        a, spelled_a, b, spelled_b = found
        spans_a, spans_b = _spans(spelled_a), _spans(spelled_b)
        links = [(x, y) for x, (s, e) in zip(a, spans_a) for y, (t, f) in zip(b, spans_b) if s < f and t < e]
        common = sorted({e for _, e in spans_a} & {e for _, e in spans_b})
        groups = [
            ",".join(str(x) for x, (_, e) in zip(a, spans_a) if low < e <= high) + "|" + ",".join(str(y) for y, (_, e) in zip(b, spans_b) if low < e <= high)
            for low, high in zip([0, *common], common)
        ]
        counts.update(links)
        aligned.append((len(a), len(b), groups, links))
    highest = Counter()
    for (_, y), n in counts.items():
        highest[y] = max(highest[y], n)
    rows = []
    for found in aligned:
        if found is None:
            rows.append(("", 0, 0, 0, 0, 0, 0))
            continue
        n_a, n_b, groups, links = found
        best = sum(counts[link] == highest[link[1]] for link in links)
        rows.append((";".join(groups), n_a, n_b, len(groups), len(links), best, sum(counts[link] for link in links)))
    return rows


@pytest.mark.parametrize("small", [False, True])
def test_alignments_equal_whole_text_tokens(spark, monkeypatch, small):
    if small:  # several passes, vector sums over several levels, and a memory that often forgets
        for name, value in {"PAIRS_AT_ONCE": 100, "FAN_IN": 2, "MEMORY_BYTES": 100}.items():
            monkeypatch.setattr(token_alignment, name, value)
    draw = random.Random(8)
    texts = TEXTS + [" ".join(draw.choices("the cat's Überweisung naïve 日本語 x\ny 42 <|endoftext|> antidisestablishment".split(" ") + [""], k=40)) for _ in range(30)]
    rows = [(i, text, 5) for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_a int").repartition(7)
    found = {r["doc_id"]: tuple(r)[1:] for r in align_tokens(table).collect()}
    assert [found[i] for i in range(len(texts))] == _expected(texts)


def test_empty_table_and_null_id(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    found = align_tokens(spark.createDataFrame([(None, "one"), (None, "one")], "doc_id long, text string")).collect()
    assert [tuple(r)[2:] for r in found] == [(1, 1, 1, 1, 1, 2)] * 2


def test_perfect_hash_is_minimal_and_survives_packing():
    draw = np.random.default_rng(2)
    for n in (0, 1, 2, 1_000, 50_000):
        keys = draw.choice(1 << 31, n, replace=False)
        hashed = PerfectHash.unpack(*PerfectHash.build(keys).pack())
        assert np.array_equal(np.sort(hashed.places(keys)), np.arange(n))
