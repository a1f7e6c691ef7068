"""Language-model scores from a log-bilinear model trained with noise-contrastive estimation.

The model predicts a word from the two words before it (Mnih and Hinton, 2007). Every word seen at least ten times has
vectors of its own, so their number grows with the corpus; the rarer words share theirs, and have their unigram
probabilities among each other. Words of similar frequency form classes of equal weight, and these fall into parts of equal
weight. A word's probability is that of its class, times its part's within the class, times its own within the part (Morin and
Bengio, 2005). With the cube root of the number of words as the number of branches, exact normalisation takes three small sums
instead of one over all words. Every task trains on its own
documents from the same start, against noise (Mnih and Teh, 2012), and the results are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.llm.language_id import held_out
from txwatch.llm.word_arrays import changes, chunks, tokens
from txwatch.session import materialize

LEAST = 10  # times that a word has to be seen to have vectors of its own
WIDTH = 16
NOISE = 32  # noise nodes per batch and level, shared by its words
BATCH = 16_384
RATE = 0.05
BLOCK = 1 << 16  # numbers, about, that normalisation holds at once: they fit the cache
SCORED_BYTES = 1 << 22  # of text, about, whose words are sorted together for scoring
ALPHA = 0.1  # added to every count
END = 0x2545F4914F6CDD1D  # stands for the end of a text among word hashes

_U = np.uint64


@dataclass
class Unigrams:
    """Counts of the frequent words by sorted hash, and the number of all tokens and of distinct ones."""

    hashes: np.ndarray
    counts: np.ndarray
    total: int
    distinct: int

    def log10(self, counts: np.ndarray) -> np.ndarray:
        """log10 of the smoothed probability of words seen ``counts`` times."""
        return np.log10((counts + ALPHA) / (self.total + ALPHA * (self.distinct + 1)))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's place among the frequent words, or -1."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        order, place = np.argsort(hashes), np.empty(len(hashes), dtype=np.int64)
        place[order] = np.searchsorted(self.hashes, hashes[order])  # neighbours in order are neighbours in the cache
        place = np.minimum(place, len(self.hashes) - 1)
        return np.where(self.hashes[place] == hashes, place, -1)


class Level:
    """One level of the tree of choices: its nodes are ranges of word numbers, in order.

    ``node`` gives each word's node, ``children`` the first node below each node of the level above, and its end. ``chance`` is a
    node's probability without a context, and ``row`` the place of the level's first vector.
    """

    def __init__(self, starts: np.ndarray, above: np.ndarray, chance: np.ndarray, row: int):
        self.node = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(chance))))
        self.children = np.append(self.node[above], len(starts))
        self.chance = np.add.reduceat(chance, starts)
        self.edges = np.cumsum(self.chance)
        self.row = row

    def drawn(self, draw: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        """Different nodes drawn by their probability, and how often each was."""
        places = np.sort(np.searchsorted(self.edges, draw.random(NOISE) * self.edges[-1], side="right"))
        starts = changes(places)
        return np.minimum(places[starts], len(self.chance) - 1), np.diff(np.append(starts, NOISE)).astype(np.float32)


class LogBilinear:
    """Word probabilities given the two words before.

    Words are numbered from 1 by falling frequency; 0 is every word without vectors of its own, and ``outside`` stands before a
    text's first word. ``vectors`` has three parts: for what is predicted, for the last word and for the one before it.
    The classes of both upper levels have their vectors after the words.
    """

    def __init__(self, unigrams: Unigrams):
        order = np.argsort(-unigrams.counts, kind="stable")
        self.number_of = np.zeros(len(order) + 1, dtype=np.int64)  # the last is for words that are not frequent
        self.number_of[order] = np.arange(1, len(order) + 1)
        known = (unigrams.counts[order] + ALPHA) / (unigrams.total + ALPHA * (unigrams.distinct + 1))
        self.chance = np.append(max(1 - known.sum(), 1e-12), known)
        self.chance /= self.chance.sum()
        self.outside = len(self.chance)
        middle = (np.cumsum(known) - known / 2) / max(known.sum(), 1e-12)
        branches = math.ceil(np.cbrt(len(known)))
        part = (middle * branches**2).astype(np.int64)
        classes, parts = (np.append(0, 1 + changes(p)) for p in (part // max(branches, 1), part))
        self.levels = [
            Level(classes, np.zeros(1, np.int64), self.chance, self.outside + 1),
            Level(parts, classes, self.chance, self.outside + 1 + len(classes)),
            Level(np.arange(self.outside), parts, self.chance, 0),
        ]
        rows = self.outside + 1 + len(classes) + len(parts)
        self.vectors = np.random.default_rng(1).standard_normal((3, rows, WIDTH), dtype=np.float32) * np.float32(0.1)
        self.moved = np.zeros((3, rows), dtype=np.float32)

    def _context(self, last: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self.vectors[1].take(last, axis=0) + self.vectors[2].take(second, axis=0)

    def _step(self, part: int, rows: np.ndarray, change: np.ndarray) -> None:
        """Moves vectors of different rows; steps shrink with what a vector has moved already (Duchi et al., 2011)."""
        moved = self.moved[part, rows] + np.einsum("ij,ij->i", change, change) / np.float32(WIDTH)
        self.moved[part, rows] = moved
        self.vectors[part, rows] += change * (np.float32(RATE) / np.sqrt(moved + np.float32(1e-12)))[:, None]

    def train(self, last: np.ndarray, second: np.ndarray, target: np.ndarray, draw: np.random.Generator) -> None:
        """One step of noise-contrastive estimation on a batch of words with their contexts.

        Each level tells the words' nodes from nodes drawn by frequency, whose logarithm thus cancels out. The batch shares
        its noise, so all comparisons with it are matrix products.
        """
        order = np.argsort(target)
        last, second, target = last[order], second[order], target[order]
        context = self._context(last, second)
        to_context = np.zeros_like(context)
        for level in self.levels:
            node = level.node[target]  # in order, as the words are
            starts, (drawn, times) = changes(node), level.drawn(draw)
            right, noise = self.vectors[0].take(level.row + node, axis=0), self.vectors[0, level.row + drawn]
            up = _pull(np.einsum("ij,ij->i", context, right))[:, None]
            down = _push(context @ noise.T) * (times / np.float32(NOISE))
            to_context += up * right
            to_context += down @ noise
            self._step(0, level.row + node[starts], np.add.reduceat(up * context, starts, axis=0))
            self._step(0, level.row + drawn, down.T @ context)
        for part, rows in ((1, last), (2, second)):
            order = np.argsort(rows)
            starts = changes(rows[order])
            self._step(part, rows[order[starts]], np.add.reduceat(to_context.take(order, axis=0), starts, axis=0))

    def log10(self, last: np.ndarray, second: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Normalised log10 probabilities of the target words."""
        order = np.argsort(target)
        target = target[order]
        context = self._context(last[order], second[order])
        found, above = np.zeros(len(target)), np.zeros(len(target), dtype=np.int64)
        for level in self.levels:
            # Sorted words have the nodes of every level in order, so those with the same choice are neighbours.
            node, starts = level.node[target], changes(above)
            for start, end in zip(starts, np.append(starts[1:], len(target))):
                first, stop = level.children[above[start]], level.children[above[start] + 1]
                if stop - first > 1:
                    vectors = self.vectors[0, level.row + first : level.row + stop]
                    found[start:end] += _log_shares(context[start:end], vectors, level.chance[first:stop], node[start:end] - first)
            above = node
        result = np.empty(len(target))
        result[order] = found / math.log(10)
        return result


def _pull(odds: np.ndarray) -> np.ndarray:
    """Gradient of log P(data | word) by the log odds of data against noise."""
    return 1 / (1 + np.exp(np.minimum(odds, 30)))


def _push(odds: np.ndarray) -> np.ndarray:
    """Gradient of log P(noise | word) by the log odds of data against noise."""
    return -1 / (1 + np.exp(np.minimum(-odds, 30)))


def _log_shares(context: np.ndarray, vectors: np.ndarray, chance: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log probability of one choice per context, where all choices have ``chance * exp(context . vector)``, normalised."""
    weights = (chance / chance.sum()).astype(np.float32)
    found = np.log(weights)[target]
    step = max(1, BLOCK // len(vectors))
    for at in range(0, len(context), step):
        energy = vectors @ context[at : at + step].T
        energy -= energy.max(axis=0)
        chosen = energy[target[at : at + step], np.arange(energy.shape[1])]
        found[at : at + step] += chosen - np.log(weights @ np.exp(energy, out=energy))
    return found


def _with_ends(part: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts, each text's followed by END, and the texts' bounds."""
    found = tokens(part)
    return np.insert(found.hashes, found.bounds[1:], _U(END)), found.bounds + np.arange(len(found.bounds))


def _contexts(words: np.ndarray, bounds: np.ndarray, outside: int) -> tuple[np.ndarray, np.ndarray]:
    """The words one and two words before each word; ``outside`` before a text's start."""
    last, second = np.append(outside, words[:-1]), np.append([outside, outside], words[:-2])[: len(words)]
    last[bounds[:-1]] = second[bounds[:-1]] = outside
    following = bounds[:-1][np.diff(bounds) > 1] + 1
    second[following] = outside
    return last, second


def count_words(documents: DataFrame) -> DataFrame:
    """``(word, n)``: how often each word, by hash, and the end of a text occur in ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.unique(_with_ends(part)[0], return_counts=True) for _, part in chunks(batch.column("text"))]
            if parts:
                words, place = np.unique(np.concatenate([w for w, _ in parts]), return_inverse=True)
                sums = np.bincount(place, np.concatenate([n for _, n in parts])).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(sums)], ["word", "n"])

    return documents.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _packed(places: np.ndarray, weights: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
    """Rows of vectors for the way between tasks, in half precision: its rounding is far below what training leaves open."""
    data = pa.py_buffer(np.clip(vectors, -60_000, 60_000).astype(np.float16).tobytes())
    binary = pa.Array.from_buffers(pa.binary(6 * WIDTH), len(places), [None, data]).cast(pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(places), pa.array(weights), binary], ["place", "weight", "vectors"])


def _opened(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places, weights and vectors of packed rows."""
    vectors = np.frombuffer(b"".join(batch.column("vectors").to_pylist()), dtype=np.float16).reshape(-1, 3 * WIDTH)
    return batch.column("place").to_numpy(), batch.column("weight").to_numpy(), vectors.astype(np.float32)


def _train(documents: DataFrame, unigrams: Unigrams) -> LogBilinear:
    """Averages the vectors that all tasks train on their documents, weighted by how often each task has the word."""
    shared = documents.sparkSession.sparkContext.broadcast(unigrams)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, draw = LogBilinear(shared.value), np.random.default_rng(2)
        seen = np.zeros(own.vectors.shape[1], dtype=np.int64)
        for batch in batches:
            for _, part in chunks(batch.column("text")):
                hashes, bounds = _with_ends(part)
                words = own.number_of[shared.value.find(hashes)]
                last, second = _contexts(words, bounds, own.outside)
                order = draw.permutation(len(words))
                for at in range(0, len(order), BATCH):
                    pick = order[at : at + BATCH]
                    own.train(last[pick], second[pick], words[pick], draw)
                seen[: own.outside] += np.bincount(words, minlength=own.outside)
                seen[own.outside] += len(part)
        for level in own.levels[:-1]:
            seen[level.row : level.row + len(level.chance)] = np.bincount(level.node, seen[: own.outside])
        rows = np.flatnonzero(seen)
        for at in range(0, len(rows), 10_000):
            some = rows[at : at + 10_000]
            yield _packed(some, seen[some], own.vectors[:, some].transpose(1, 0, 2))

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, weights, sums = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, 3 * WIDTH), np.float32)
        for batch in batches:
            place, weight, values = _opened(batch)
            places, weights = np.append(places, place), np.append(weights, weight)
            sums = np.concatenate([sums, values * weight[:, None].astype(np.float32)])
            order = np.argsort(places, kind="stable")
            starts = changes(places[order])
            if len(starts):
                places, weights, sums = places[order[starts]], np.add.reduceat(weights[order], starts), np.add.reduceat(sums[order], starts, axis=0)
        if len(places):
            yield _packed(places, weights, sums / weights[:, None])

    kind = "place long, weight long, vectors binary"
    means = documents.select("text").mapInArrow(run, kind).repartition("place").mapInArrow(average, kind).toArrow()
    model = LogBilinear(unigrams)
    for batch in means.to_batches():
        place, _, values = _opened(batch)
        model.vectors[:, place] = values.reshape(-1, 3, WIDTH).transpose(1, 0, 2)
    del model.moved
    return model


def score_texts(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probabilities of every ``text`` under a unigram and a log-bilinear model of the ``training`` texts.

    Tokens are the words between ASCII white space, with A-Z lower-cased, and one end per text. Returns one row
    per input row: ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (every
    token has the probability (c + 0.1) / (N + 0.1 (V + 1)), with its count c, N tokens and V distinct ones in
    training) and ``score`` (the log-bilinear model's). Null and empty texts consist of the end alone. Other columns
    are ignored. Without training texts nothing is known and both scores follow from equal chances.
    """
    counts = materialize(count_words(training))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = counts.where(F.col("n") >= LEAST).toPandas().sort_values("word", key=lambda w: w.astype("int64").to_numpy().view(np.uint64))
    unigrams = Unigrams(frequent["word"].to_numpy(np.int64).view(np.uint64), frequent["n"].to_numpy(np.int64), int(total), int(distinct))
    model = _train(training, unigrams)
    shared = documents.sparkSession.sparkContext.broadcast((unigrams, model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unigrams, model = shared.value
        log_chance = np.append(unigrams.log10(unigrams.counts), 0)
        log_other = math.log10(model.chance[0])
        for batch in batches:
            for at, part in chunks(batch.column("text"), SCORED_BYTES):
                hashes, bounds = _with_ends(part)
                place = unigrams.find(hashes)
                words = model.number_of[place]
                modelled = model.log10(*_contexts(words, bounds, model.outside), words) - np.where(words == 0, log_other, 0)
                text = np.repeat(np.arange(len(part)), np.diff(bounds))
                rare = np.flatnonzero(place < 0)
                order = rare[np.lexsort((hashes[rare], text[rare]))]
                new = np.append(True, (hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1]))[: len(order)]
                first = np.flatnonzero(new)
                times = np.diff(np.append(first, len(order)))
                entries = pa.StructArray.from_arrays([pa.array(hashes[order[first]].view(np.int64)), pa.array(times)], ["word", "n"])
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(text[order[first]], np.arange(len(part) + 1)), pa.int32()), entries)
                own = batch.slice(at, len(part))
                yield pa.RecordBatch.from_arrays(
                    [
                        own.column("row"),
                        own.column("doc_id"),
                        pa.array(np.diff(bounds)),
                        pa.array(np.bincount(text, place >= 0, len(part)).astype(np.int64)),
                        pa.array(np.bincount(text, log_chance[place], len(part))),
                        pa.array(np.bincount(text, modelled, len(part))),
                        lists,
                    ],
                    ["row", "doc_id", "n_tokens", "known", "base", "modelled", "rare"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    parts = rows.mapInArrow(score, f"row long, doc_id {kind}, n_tokens long, known long, base double, modelled double, rare array<struct<word:long,n:long>>")
    # The words that are not frequent meet their counts by a join; one more row per text carries what is known already.
    entry = F.explode(F.concat(F.array(F.struct(F.lit(None).cast("long").alias("word"), F.lit(0).cast("long").alias("n"))), "rare"))
    opened = parts.select("row", "doc_id", "n_tokens", "known", "base", "modelled", entry.alias("entry")).select(
        "row", *[F.when(F.col("entry.word").isNull(), F.col(c)).alias(c) for c in ("doc_id", "n_tokens", "known", "base", "modelled")], "entry.word", F.col("entry.n").alias("times")
    )
    seen = F.coalesce("n", F.lit(0))
    chance = F.log10((seen + ALPHA) / F.lit(total + ALPHA * (distinct + 1))) * F.col("times")
    summed = (
        opened.join(counts, "word", "left")
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max("n_tokens").alias("n_tokens"),
            (F.max("known") + F.sum(F.when(seen > 0, F.col("times")).otherwise(0))).alias("n_known"),
            F.max("base").alias("base"),
            F.max("modelled").alias("modelled"),
            F.sum(chance).alias("rare"),
        )
    )
    return summed.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("base") + F.col("rare")).alias("base_score"),
        (F.col("modelled") + F.col("rare")).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under models learned from nine tenths of them."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scores = score_texts(documents, documents.where(~held_out(10)))
    return scores.select("doc_id", held_out(10).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
