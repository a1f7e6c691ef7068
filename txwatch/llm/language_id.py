"""Language identification with unigram piece models, summed over all segmentations.

Each language gives every piece of a fixed public vocabulary a probability. A word can be cut into pieces in many ways;
a forward pass over its bytes adds up the probabilities of all of them. The probabilities are learned from
labelled texts by expectation maximisation, starting from equal ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from txwatch.llm.pieces import Spelling, WordMemory, Words, load_pieces
from txwatch.llm.word_arrays import chunks, prefix_sums, range_hashes

SAMPLE_PER_LANGUAGE = 500  # distinct labelled texts, at most, that a language is learned from
LONGEST_WORD = 64  # bytes; the probability of a longer run of text is that of its parts of this length
ROUNDS = 4
UNKNOWN = "und"
_SLOT_BITS = 20
_FLOOR = 1e-4  # least probability of a single byte
HAS_LETTER = r"\p{L}"  # number signs such as ½ are no letters


class PieceModel:
    """Probabilities of pieces per language, and the sums over segmentations they give."""

    def __init__(self, pieces: list[bytes]):
        single = [bytes([b]) for b in range(256)]
        # Words hold no space but the first, so runs of spaces can't occur in them.
        pieces = sorted({p for p in pieces if b" " not in p[1:]} | set(single))
        self.longest = max(map(len, pieces))
        sums = prefix_sums(np.frombuffer(b"".join(pieces), dtype=np.uint8))
        ends = np.cumsum([len(p) for p in pieces])
        hashes = range_hashes(sums, np.append(0, ends[:-1]), ends)
        # Two small tables find a piece by its hash: the second holds those whose place in the first is taken.
        self.first, self.second = (np.full(1 << _SLOT_BITS, len(pieces), dtype=np.int32) for _ in range(2))
        self.hashes = np.append(hashes, 0)
        slot = (hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
        self.first[slot] = np.arange(len(pieces))
        taken = np.flatnonzero(self.first[slot] != np.arange(len(pieces)))
        self.second[(hashes[taken] & np.uint64((1 << _SLOT_BITS) - 1)).astype(np.int64)] = taken
        self.single = np.array([len(p) == 1 for p in pieces] + [False])
        self.languages: list[str] = []
        self._memory: WordMemory | None = None
        self.chances = np.zeros((len(pieces) + 1, 0))

    def _piece(self, hashes: np.ndarray) -> np.ndarray:
        """The number of the piece with each hash; the last number where there is none."""
        none = len(self.hashes) - 1
        found = self.first[hashes >> np.uint64(64 - _SLOT_BITS)]
        other = np.flatnonzero(self.hashes[found] != hashes)
        again = self.second[hashes[other] & np.uint64((1 << _SLOT_BITS) - 1)]
        found[other] = np.where(self.hashes[again] == hashes[other], again, none)
        return found

    def _arcs(self, words: Spelling) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """``(end, length, words, pieces)`` for all pieces in the words, of which the longest come first."""
        sums = prefix_sums(words.data)
        for end in range(1, int(words.sizes[0]) + 1 if len(words.sizes) else 1):
            active = int(np.searchsorted(-words.sizes, -end, side="right"))
            stops = words.starts[:active] + end
            for length in range(1, min(end, self.longest) + 1):
                piece = self._piece(range_hashes(sums, stops - length, stops))
                held = np.flatnonzero(piece < len(self.hashes) - 1)
                if len(held):
                    yield end, length, held, piece[held]

    def word_scores(self, words: Spelling) -> np.ndarray:
        """Log probability of every word in every language; the longest words come first."""
        # What the first bytes add up to, for the words that are that long.
        longer = np.searchsorted(-words.sizes, -np.arange(int(words.sizes[0]) + 1 if len(words.sizes) else 1), side="right")
        reached = [np.full((count, len(self.languages)), float(not end)) for end, count in enumerate(longer)]
        for end, length, held, piece in self._arcs(words):
            reached[end][held] += reached[end - length][held] * self.chances[piece]
        scores = np.zeros((len(words.sizes), len(self.languages)))
        for sums, after in zip(reached, [*longer[1:], 0]):
            scores[after : len(sums)] = np.log(sums[after:])
        return scores

    def fit(self, texts: dict[str, list[str]]) -> None:
        """Learn the languages' piece probabilities from texts of each."""
        self.languages, self._memory = sorted(texts), None
        self.chances = np.zeros((len(self.hashes), len(self.languages)))
        for column, language in enumerate(self.languages):
            slabs = []
            for _, part in chunks(pa.array(texts[language], pa.large_string())):
                distinct = Words(part, LONGEST_WORD)
                words = distinct.spell(np.arange(len(distinct.hashes)))
                times = np.bincount(distinct.places, minlength=len(words.sizes))
                slabs.append((words, times, list(self._arcs(words))))
            chance = np.full(len(self.hashes), 1 / len(self.hashes))
            for _ in range(ROUNDS):
                expected = np.zeros(len(self.hashes))
                for words, times, arcs in slabs:
                    if not len(times):
                        continue
                    every = np.arange(len(times))
                    ahead = np.zeros((int(words.sizes[0]) + 1, len(times)))
                    behind = np.zeros_like(ahead)
                    ahead[0], behind[words.sizes, every] = 1, 1
                    for end, length, held, piece in arcs:
                        ahead[end, held] += ahead[end - length, held] * chance[piece]
                    share = times / ahead[words.sizes, every]
                    for end, length, held, piece in reversed(arcs):
                        through = behind[end, held] * chance[piece]
                        behind[end - length, held] += through
                        expected += np.bincount(piece, ahead[end - length, held] * through * share[held], len(expected))
                chance = (expected + 0.01) / (expected + 0.01).sum()
                chance = np.where(self.single, np.maximum(chance, _FLOOR), chance)
            chance[-1] = 0
            self.chances[:, column] = chance

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text, and its probability if all are equally likely beforehand."""
        names, scores = [], []
        if self._memory is None:
            self._memory = WordMemory(self.word_scores)
        for _, part in chunks(texts):
            words = Words(part, LONGEST_WORD)
            places, bounds = words.places, words.bounds
            sums = np.zeros((len(places) + 1, len(self.languages)))
            np.cumsum(self._memory.values(words)[places], axis=0, out=sums[1:])
            total = sums[bounds[1:]] - sums[bounds[:-1]]
            for text, row in zip(part.to_pylist(), total):
                known = bool(self.languages) and regex.search(HAS_LETTER, text) is not None
                names.append(self.languages[int(row.argmax())] if known else UNKNOWN)
                scores.append(1 / np.exp(row - row.max()).sum() if known else 0.0)
        return names, np.array(scores)


def learn_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, vocabulary: str | None = None) -> PieceModel:
    """A model of every ``lang`` in ``labelled``, each learned from ``per_language`` of its distinct texts, or from all if it has fewer.

    The texts with the smallest hashes are taken, so copies of a text neither add to a language's share nor take it away.
    """
    labelled = labelled.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("hash"))
    smallest = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    taken = labelled.select("lang", "hash").distinct().withColumn("place", smallest).where(F.col("place") <= per_language).drop("place")
    chosen = labelled.join(F.broadcast(taken), ["lang", "hash"]).dropDuplicates(["lang", "hash"])
    texts: dict[str, list[str]] = {}
    for lang, text in chosen.select("lang", "text").toLocalIterator():
        texts.setdefault(lang, []).append(text)
    model = PieceModel(load_pieces(vocabulary))
    model.fit(texts)
    return model


def identify_languages(documents: DataFrame, model: PieceModel) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` (0 to 1), found from the whole ``text`` alone.

    Input columns of these names are replaced, all others are kept. A text that is null or has no letter is ``und`` with a
    score of 0, as is every text if the model knows no language.
    """
    documents = documents.drop("lang_pred", "score")
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = shared.value.predict(batch.column("text"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())], [*batch.schema.names, "lang_pred", "score"])

    schema = StructType([*documents.schema.fields]).add("lang_pred", StringType()).add("score", DoubleType())
    return documents.mapInArrow(identify, schema)


def held_out(parts: int) -> Column:
    """Whether a document belongs to the part of the corpus that models don't learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model learned from four fifths of them."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = learn_languages(documents.where(~held_out(5)))
    return identify_languages(documents.select("doc_id", "text"), model).select("doc_id", held_out(5).alias("held_out"), "lang_pred", "score")
