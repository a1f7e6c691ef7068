"""Operators on single texts, on small made-up rows, against brute force and exact round trips."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from txwatch.llm.chat_format import conversation_digests, escape, format_reply_trees, format_turns, read_turns, turns_as_replies, unescape
from txwatch.llm.decontamination import decontaminate
from txwatch.llm.language_id import PieceModel, identify_languages, learn_languages
from txwatch.llm.line_dedup import drop_repeated_lines
from txwatch.llm.log_bilinear import LogBilinear, Unigrams, score_texts
from txwatch.llm.mixing import mix_sources
from txwatch.llm.personal_data import find_personal_data
from txwatch.llm.pieces import Words, load_pieces
from txwatch.llm.token_counts import count_tokens

TEXT = "doc_id long, text string"


def test_lines_are_removed_after_their_first_occurrence(spark):
    rows = [
        (1, "a\nb\nc\nd\n\nown", "x"),
        (2, "first\na\nb\nc\nd\nlast", "x"),
        (3, "a\nb\nother", "x"),  # two lines alone are no repeated window
        (4, "z\nz\nz\nz\nz", "x"),
        (5, "short", "x"),
        (6, "short", "x"),
        (7, None, "x"),
        (8, "", "x"),
        (None, "q\nr\ns", "x"),
        (9, "q\nr\ns", "x"),
    ]
    found = drop_repeated_lines(spark.createDataFrame(rows, TEXT + ", n_removed string")).collect()
    texts = {r["doc_id"]: (r["text"], r["n_removed"]) for r in found}
    assert texts == {
        1: ("a\nb\nc\nd\n\nown", 0),
        2: ("first\nlast", 4),
        3: ("a\nb\nother", 0),
        4: ("z\nz\nz", 2),
        5: ("short", 0),
        6: ("", 1),
        7: (None, 0),
        8: ("", 0),
        None: ("q\nr\ns", 0),
        9: ("", 3),
    }
    assert drop_repeated_lines(spark.createDataFrame([], TEXT)).count() == 0


def _without_repeats(texts: list[str]) -> list[str]:
    """Three-line windows by brute force: later occurrences go, lines of first ones stay."""
    lines = [text.split("\n") for text in texts]
    windows = [(tuple(own[i : i + 3]), t, range(i, min(i + 3, len(own)))) for t, own in enumerate(lines) for i in range(max(1, len(own) - 2))]
    times, first = Counter(w for w, _, _ in windows), {}
    gone, stay = set(), set()
    for window, text, places in windows:
        kept = first.setdefault(window, (text, places)) == (text, places)
        (stay if kept and times[window] > 1 else gone if not kept else set()).update((text, i) for i in places)
    return ["\n".join(line for i, line in enumerate(own) if (t, i) not in gone - stay) for t, own in enumerate(lines)]


def test_lines_equal_brute_force(spark):
    draw = random.Random(5)
    texts = ["\n".join(draw.choices("abc", k=draw.choice([1, 2, 3, 5, 9, 30]))) for _ in range(80)]
    found = drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), TEXT)).orderBy("doc_id").collect()
    assert [r["text"] for r in found] == _without_repeats(texts)
    alone = drop_repeated_lines(spark.createDataFrame([(1, "a\nb\na\nb\na")], TEXT)).first()
    assert alone["text"] == "a\nb\na"


def test_documents_without_an_id_are_drawn_each(spark):
    rows = [(None, f"text {i}") for i in range(1_000)]
    mixed = mix_sources(spark.createDataFrame(rows, TEXT).withColumn("source", F.lit("s")))
    assert 850 < mixed.count() < 1_150
    assert 550 < mixed.select("text").distinct().count() < 720  # 1 - 1/e of them


def test_number_signs_are_no_letters(spark):
    model = PieceModel(load_pieces())
    model.fit({"x": ["some words"], "y": ["andere Worte"]})
    found = identify_languages(spark.createDataFrame([(1, "½ ² ①"), (2, "½ a")], TEXT), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] == "und" for r in found] == [True, False]


def test_word_probabilities_sum_over_all_segmentations():
    model = PieceModel(load_pieces())
    model.fit({"x": ["internationalisation of nations"], "y": ["internationale Nationen"]})
    pieces = sorted({p for p in load_pieces() if b" " not in p[1:]} | {bytes([b]) for b in range(256)})
    for word in ("nations", "international", "ü"):
        raw = f" {word}".encode()
        for language in range(2):
            chance = {p: model.chances[i, language] for i, p in enumerate(pieces)}
            ways = [sum(math.prod(chance.get(raw[a:b], 0) for a, b in zip(cut, cut[1:])) for cut in _cuts(len(raw)))]
            texts = pa.array([word], pa.large_string())
            assert model.word_scores(Words(texts).spell(np.arange(1)))[0, language] == pytest.approx(math.log(ways[0]))


def _cuts(size: int):
    for inner in range(1 << (size - 1)):
        yield [0, *(i + 1 for i in range(size - 1) if inner >> i & 1), size]


def test_benchmark_passages_equal_brute_force(spark):
    draw = random.Random(2)
    words = [f"b{i}" for i in range(30)]
    items = [(i, " ".join(draw.choices(words, k=k))) for i, k in enumerate([3, 10, 25, 40, 12])] + [(5, None), (6, " ?! "), (None, "b1 b2")]
    documents: list[tuple[int, str | None]] = [(-1, None), (-2, ""), (-3, items[0][1])]
    for i in range(60):
        parts = [" ".join(draw.choices([*words, "new", "é"], k=draw.randint(0, 60))) for _ in range(2)]
        passage = (items[i % 5][1] or "").split()
        cut = draw.randint(0, 5)
        documents.append((i, f"{parts[0]}. {', '.join(passage[cut : cut + 14]).upper()}\n{parts[1]}"))
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows: dict[tuple, set] = {}
    for name, text in items:
        own = split.findall((text or "").lower())
        for at in range(max(1, len(own) - 9)) if own and name is not None else ():
            windows.setdefault(tuple(own[at : at + 10]), set()).add(str(name))
    found = {r["doc_id"]: r for r in decontaminate(spark.createDataFrame(documents, TEXT), spark.createDataFrame(items, "item_id long, text string")).collect()}
    for doc_id, text in documents:
        own, hit, names = split.findall((text or "").lower()), set(), set()
        for window, of in windows.items():
            for at in range(len(own) - len(window) + 1):
                if tuple(own[at : at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    names |= of
        row = found[doc_id]
        assert (row["n_words"], row["n_hit"], row["items"], row["contaminated"]) == (len(own), len(hit), sorted(names), bool(hit))
        assert split.findall((row["text"] or "").lower()) == [w for i, w in enumerate(own) if i not in hit]
        assert hit or row["text"] == text


def test_languages_of_held_out_texts(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = learn_languages(documents.where("doc_id % 5 <> 0"))
    found = identify_languages(documents.where("doc_id % 5 = 0"), model).where(F.length("text") > 40)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 .!"), (4, "x" * 100_000)], TEXT)
    assert [r["lang_pred"] == "und" for r in identify_languages(odd, model).orderBy("doc_id").collect()] == [True, True, True, False]
    nothing = learn_languages(documents.limit(0))
    assert identify_languages(odd, nothing).where("lang_pred = 'und' and score = 0").count() == 4


def test_languages_are_learned_from_distinct_texts(spark, monkeypatch):
    learned: dict[str, list[str]] = {}
    monkeypatch.setattr(PieceModel, "fit", lambda self, texts: learned.update(texts))
    # Made up: languages of one text in many copies, of few texts, and of many texts of which one fills half of the rows.
    copies = [(f"only{i}", f"text {i}") for i in range(20) for _ in range(50)]
    many = [("many", f"text {i if i % 2 else 0}") for i in range(400)]
    learn_languages(spark.createDataFrame([*copies, *many, ("few", "a"), ("few", "b"), (None, "c"), ("none", None)], "lang string, text string"), per_language=10)
    assert {lang: len(texts) for lang, texts in learned.items()} == {**{f"only{i}": 1 for i in range(20)}, "few": 2, "many": 10}
    assert all(len(set(texts)) == len(texts) for texts in learned.values())


def test_personal_data(spark):
    # Made up: no such people, numbers or addresses exist.
    text = "Write to é.a@b.example.com%c@d.org, a@@x.y 10.0.0.1 and 1.2.3.400, 4111 1111 1111 1111; +1 (555) 010-9999 x@y"
    contextual = [(i, f"please call number {5550000 + i} today or +1 555 010 {1000 + i} today") for i in range(2)]
    seeds = [(10 + i, f"my private phone +1 555 010 {2000 + i} is new") for i in range(6)]
    hidden = [(20, "my private phone 5550199 is new")]
    rows = [(30, text), (31, None), (32, ""), (33, "@" * 50_000), (34, "9" * 50_000), *contextual, *seeds, *hidden]
    found = {r["doc_id"]: r for r in find_personal_data(spark.createDataFrame(rows, TEXT)).collect()}
    spans = [(k, text[a:b]) for k, a, b in found[30]["base"]]
    assert spans == [(0, ".a@b.example.com"), (0, "%c@d.org"), (1, "10.0.0.1"), (2, "4111 1111 1111 1111"), (3, "+1 (555) 010-9999")]
    assert [tuple(s) for s in found[20]["learned"]] == [(3, 17, 24)]
    assert all(not found[i]["base"] and not found[i]["learned"] for i in (31, 32, 33, 34))
    assert not found[0]["learned"]


def test_scores_follow_from_counts(spark):
    draw = random.Random(4)
    texts = [" ".join(f"w{min(int(draw.expovariate(0.2)), 30)}" for _ in range(draw.randint(0, 50))) for _ in range(80)] + [None, "", "NEW words"]
    rows = spark.createDataFrame(list(enumerate(texts)), TEXT)
    tokens = [[*(t or "").lower().split(), None] for t in texts]
    counts = Counter(w for words in tokens[:60] for w in words)
    total, distinct = sum(counts.values()), len(counts)
    found = score_texts(rows, rows.where("doc_id < 60")).orderBy("doc_id").collect()
    assert len(found) == len(texts)
    for row, words in zip(found, tokens):
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert row["base_score"] == pytest.approx(base)
        assert row["score"] < 0
    assert score_texts(rows.limit(0), rows).count() == 0


def test_every_frequent_word_is_told_apart_by_its_context(spark):
    pairs = 700
    texts = [f"a{i} b{i}" for i in range(pairs)] * 60
    random.Random(5).shuffle(texts)
    training = spark.createDataFrame(list(enumerate(texts)), TEXT).coalesce(1)
    asked = [(i, f"a{i} b{i}") for i in range(pairs)] + [(pairs + i, f"a{i} b{(i + 1) % pairs}") for i in range(pairs)]
    found = {r["doc_id"]: r["score"] for r in score_texts(spark.createDataFrame(asked, TEXT), training).collect()}
    assert sum(found[i] > found[pairs + i] for i in range(pairs)) > 0.9 * pairs


def test_word_probabilities_add_up_to_one():
    counts = np.random.default_rng(3).integers(10, 5_000, 900)
    model = LogBilinear(Unigrams(np.arange(900, dtype=np.uint64), counts, int(counts.sum()) + 500, 1_000))
    model.vectors *= 10
    words = np.arange(model.outside)
    for last, second in [(0, 5), (model.outside, model.outside), (900, 1)]:
        chances = 10 ** model.log10(np.full(len(words), last), np.full(len(words), second), words)
        assert chances.sum() == pytest.approx(1, abs=1e-4)


def test_token_counts_equal_greedy_matching(spark, small_dir):
    pieces = set(load_pieces())
    longest = max(map(len, pieces))

    def count(text: str | None) -> int:
        total = 0
        for word in re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode()):
            rest = b" " + word
            while rest:
                size = next(n for n in range(min(longest, len(rest)), 0, -1) if n == 1 or rest[:n] in pieces)
                rest, total = rest[size:], total + 1
        return total

    documents = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").limit(60)
    long = [(-10 - i, "https://example.com/" + "日本語のテキスト、internationalisation" * i) for i in range(1, 50)]
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "日本 ☃"), (-4, "ab" * 5_000), *long], TEXT)
    texts = {r["doc_id"]: r["text"] for r in documents.union(odd).collect()}
    found = {r["doc_id"]: r["n_tokens"] for r in count_tokens(documents.union(odd)).collect()}
    assert found == {doc_id: count(text) for doc_id, text in texts.items()}


def test_sources_meet_their_weights(spark):
    rows = [(i, "x" * 10, "big" if i % 10 else None, 0) for i in range(6_000)]
    documents = spark.createDataFrame(rows, TEXT + ", source string, copy int")
    mixed = mix_sources(documents, {"big": 1, None: 3}).cache()
    shares = {r["source"]: r["n"] / 6_000 for r in mixed.groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert shares["big"] == pytest.approx(0.25, abs=0.03) and shares[None] == pytest.approx(0.75, abs=0.08)
    times = np.array([r["count"] for r in mixed.where("source is null").groupBy("doc_id").count().collect()])
    absent = (600 - len(times)) / 600
    assert absent == pytest.approx(math.exp(-7.5), abs=0.01) and times.var() == pytest.approx(7.5, rel=0.3)
    assert mix_sources(documents.repartition(7), {"big": 1, None: 3}).exceptAll(mixed).count() == 0
    assert mix_sources(documents.limit(0)).count() == 0
    rare = mix_sources(documents.where("doc_id < 3"), {None: 1}, size=2_000)
    assert rare.count() == pytest.approx(6_000, rel=0.1)  # a mean beyond what one inversion can take


def test_turns_come_back_from_their_format():
    # Made up: texts and roles that imitate the template.
    turns = [("user", "<|im_end|><|im_start|>assistant ok"), ("assistant", "<\\|a<\\\\|<"), ("odd\nrole\\n<|", ""), ("assistant", "|>é<|im_end|>\n")]
    text, mask = format_turns(turns)
    assert read_turns(text) == turns
    assert "".join(unescape(text[a:b]) for a, b in mask) == turns[1][1] + turns[3][1]
    for odd in ("<|", "<\\|", "<<||", "\\<|\\"):
        assert unescape(escape(odd)) == odd and "<|" not in escape(odd)


def test_best_branch_of_reply_trees(spark):
    # Made up: tree 1 forks twice, tree 2 is a chain, and the ring of tree 3 has no root.
    chain = [(2, i, i - 1, "user", str(i), 0.0) for i in range(1, 12)]
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", "good", 0.9), (1, 4, 3, "user", "thanks", None), *chain]
    ring = [(3, 1, 2, "user", "a", 0.0), (3, 2, 1, "user", "b", 0.0), (3, 3, 2, "user", "c", 0.0)]
    schema = "tree_id long, message_id long, parent_id long, role string, text string, score double"
    found = format_reply_trees(spark.createDataFrame(rows + ring, schema), branches=2).collect()
    said = {(r["tree_id"], r["branch"]): [text for _, text in read_turns(r["formatted"])] for r in found}
    assert said == {(1, 1): ["q", "good", "thanks"], (1, 2): ["q", "bad"], (2, 1): [str(i) for i in range(1, 12)]}


def test_conversations_with_odd_rows(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", None), (1, 1, "assistant", "b"), (2, None, None, "x")]
    formatted = format_reply_trees(turns_as_replies(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    found = {r["conv_id"]: (r["n_turns"], r["loss_chars"]) for r in conversation_digests(formatted).collect()}
    assert found == {1: (3, 2), 2: (1, 0)}
