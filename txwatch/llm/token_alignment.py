"""Alignment of two tokenizers over a corpus, and how often their tokens stand for the same bytes.

Both tokenizers cut a text's bytes into tokens. Where both end a token, a group ends; tokens whose bytes overlap are
linked. How often each pair of token ids is linked in the whole corpus is counted in dense vectors without keys: a
minimal perfect hash gives every pair that occurs a place of its own. The vectors of all tasks are summed as a tree.
A second pass aligns the texts again and looks their pairs up.

Neither tokenizer joins the end of a word to the white space after it, so a text is cut there, and what was found
for a word is remembered for its next occurrence.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from txwatch.llm.word_arrays import changes, chunks, mix
from txwatch.session import materialize

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

PARTS = 256  # the pair table is split by piece id; a part has at most 1/256 of all possible pairs
FAN_IN = 32  # vectors that one task sums
PAIRS_AT_ONCE = 1 << 22  # pairs that a pass over the texts looks up, about 50 MB; more take further passes
MEMORY_BYTES = 8 << 20  # bytes of different words that a task remembers
MEMORY_WORDS = 1 << 18

COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
SEPARATORS = ",|;"
SPECIAL = {"<|endoftext|>"}
# The byte-level vocabulary joins bytes within these parts of a text only: contractions, words, numbers, other characters, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_START = re.compile(r"(?<=\S)(?= +\S)")


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for every byte: itself if it is printable, else one from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


@dataclass
class Alignments:
    """Aligned words: word ``i`` has the links ``bounds[i]`` to ``bounds[i + 1]`` of ``pairs``, and its written groups in ``texts[i]``."""

    texts: list[str]
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    pairs: np.ndarray
    bounds: np.ndarray


class Vocabulary:
    """What every token id stands for: its bytes, their number, and its decimal digits with each separator."""

    def __init__(self, spelled: list[bytes]):
        self.spelled = spelled
        self.sizes = np.array([len(x) for x in spelled], dtype=np.int64)
        self.written = pa.array([f"{i}{mark}" for i in range(len(spelled)) for mark in SEPARATORS])


class Aligner:
    """Two tokenizers, sent to the tasks as their files' contents and opened there once per process."""

    def __init__(self, byte_vocabulary: str | None = None, piece_vocabulary: str | None = None):
        folder = os.environ.get("TOKENIZER_DIR", "")
        with open(byte_vocabulary or os.path.join(folder, BYTE_VOCABULARY), encoding="utf-8") as file:
            self._entries = json.load(file)["model"]["vocab"]
        with open(piece_vocabulary or os.path.join(folder, PIECE_VOCABULARY), "rb") as file:
            self._pieces = file.read()

    def __getstate__(self) -> dict:
        return {"_entries": self._entries, "_pieces": self._pieces}

    @cached_property
    def _first(self) -> tuple[tiktoken.Encoding, Vocabulary]:
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in entry): i for entry, i in self._entries.items() if all(c in letters for c in entry) and entry not in SPECIAL}
        spelled = [b""] * (max(ranks.values()) + 1)
        for entry, i in ranks.items():
            spelled[i] = entry
        return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), Vocabulary(spelled)

    @cached_property
    def _second(self) -> tuple[SentencePieceProcessor, Vocabulary]:
        model = SentencePieceProcessor(model_proto=self._pieces)
        pieces = map(model.id_to_piece, range(model.get_piece_size()))
        return model, Vocabulary([bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)])

    @cached_property
    def n_pieces(self) -> int:
        return self._second[0].get_piece_size()

    def align(self, words: list[str]) -> Alignments:
        """Aligns words that each begin with a space; one whose bytes a tokenizer doesn't keep gets ``n_a`` -1 and no links."""
        (encoding, first), (model, second) = self._first, self._second
        a, b = [encoding.encode_ordinary(w) for w in words], model.encode([w[1:] for w in words], num_threads=1)
        raw = "".join(words).encode()
        if _spell(first, chain(*a)) != raw or _spell(second, chain(*b)) != raw:
            kept = np.array([_spell(first, x) == w.encode() == _spell(second, y) for w, x, y in zip(words, a, b)])
            if not kept.all():
                return self._without(words, kept)
        n_a, n_b = np.array([len(x) for x in a]), np.array([len(x) for x in b])
        a, b = np.fromiter(chain(*a), np.int64, n_a.sum()), np.fromiter(chain(*b), np.int64, n_b.sum())
        ends_a, ends_b = np.cumsum(first.sizes[a]), np.cumsum(second.sizes[b])
        # Between two neighbouring token ends of either kind lies exactly one link.
        ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")  # merges the two sorted runs
        ends = ends[changes(ends)]
        in_a, in_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        common = ends[(ends_a[in_a] == ends) & (ends_b[in_b] == ends)]
        stops = ends_a[np.cumsum(n_a) - 1]
        n_groups = np.diff(np.searchsorted(common, stops, side="right"), prepend=0)
        bounds = np.append(0, np.searchsorted(ends, stops, side="right"))
        texts = _written_groups(common, (first, a, ends_a), (second, b, ends_b), n_a + n_b)
        return Alignments(texts, n_a, n_b, n_groups, a[in_a] * self.n_pieces + b[in_b], bounds)

    def _without(self, words: list[str], kept: np.ndarray) -> Alignments:
        """The alignment of the kept words, and empty places for the others."""
        found = self.align([w for w, keep in zip(words, kept) if keep]) if kept.any() else Alignments([], *[np.zeros(0, np.int64)] * 4, np.zeros(1, np.int64))
        place = np.cumsum(kept) - 1
        n_a, n_b, n_groups, n_links = (np.where(kept, np.append(x, 0)[place], 0) for x in (found.n_a, found.n_b, found.n_groups, np.diff(found.bounds)))
        texts = [found.texts[i] if keep else "" for i, keep in zip(place, kept)]
        return Alignments(texts, np.where(kept, n_a, -1), n_b, n_groups, found.pairs, np.append(0, np.cumsum(n_links)))


def _spell(vocabulary: Vocabulary, ids: Iterable[int]) -> bytes:
    return b"".join(map(vocabulary.spelled.__getitem__, ids))


def _written_groups(common: np.ndarray, first: tuple, second: tuple, sizes: np.ndarray) -> list[str]:
    """The groups of every word, each as ``a1,a2|b1,b2;``; ``common`` are the groups' ends and ``sizes`` the words' numbers of tokens."""
    (a_words, a, ends_a), (b_words, b, ends_b) = first, second
    group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
    marks_a = np.where(common[group_a] == ends_a, SEPARATORS.index("|"), SEPARATORS.index(","))
    marks_b = np.where(common[group_b] == ends_b, SEPARATORS.index(";"), SEPARATORS.index(","))
    place_a = np.arange(len(a)) + np.searchsorted(group_b, group_a)
    place_b = np.arange(len(b)) + np.searchsorted(group_a, group_b, side="right")
    which = np.empty(len(a) + len(b), dtype=np.int64)
    which[place_a], which[place_b] = a * len(SEPARATORS) + marks_a, b * len(SEPARATORS) + marks_b + len(a_words.written)
    items = pa.chunked_array([a_words.written, b_words.written]).combine_chunks().take(pa.array(which)) if len(which) else pa.array([], pa.string())
    starts = np.frombuffer(items.buffers()[1], dtype=np.int32)[: len(items) + 1] if len(items) else np.zeros(1, np.int32)
    text = items.buffers()[2].to_pybytes().decode() if len(items) else ""
    bounds = starts[np.append(0, np.cumsum(sizes))].tolist()
    return [text[x:y] for x, y in pairwise(bounds)]


class WordMemory:
    """Aligned words of a task, numbered as they come; forgotten together once they take too much room.

    ``counts`` has a row per word: tokens of both kinds, groups and links, then its links' ``n_best`` and ``count_sum`` if a pair table is given.
    """

    def __init__(self, aligner: Aligner, table: PairCounts | None = None):
        self._aligner, self._table = aligner, table
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[str, int] = {}
        self.texts: list[str] = []
        self.size = 0
        self.counts = np.zeros((0, len(COUNTS)), dtype=np.int64)
        self.pairs = np.zeros(0, dtype=np.int64)
        self.bounds = np.zeros(1, dtype=np.int64)

    @property
    def full(self) -> bool:
        return self.size > MEMORY_BYTES or len(self.texts) > MEMORY_WORDS

    def read(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words of all texts, where each text's words begin, and whether its tokens keep its bytes.

        Text ``i`` has the words ``bounds[i]`` to ``bounds[i + 1]``; null and empty texts have none.
        """
        words, sizes = [], []
        for text in texts:
            own = WORD_START.split(" " + text) if text else []
            words += own
            sizes.append(len(own))
        if new := [w for w in dict.fromkeys(words) if w not in self.numbers]:
            self._add(new)
        places = np.fromiter(map(self.numbers.__getitem__, words), dtype=np.int64, count=len(words))
        bounds = np.append(0, np.cumsum(sizes)).astype(np.int64)
        return places, bounds, _sums(self.counts[places, 0] < 0, bounds) == 0

    def _add(self, words: list[str]) -> None:
        found = self._aligner.align(words)
        counts = [found.n_a, found.n_b, found.n_groups, np.diff(found.bounds)]
        if self._table:
            links, best = self._table.look_up(found.pairs)
            counts += [_sums(best, found.bounds), _sums(links, found.bounds)]
        else:
            counts += [np.zeros_like(found.n_a)] * 2
        self.numbers.update(zip(words, range(len(self.texts), len(self.texts) + len(words))))
        self.texts += found.texts
        self.size += sum(map(len, words)) + sum(map(len, found.texts))
        self.counts = np.vstack([self.counts, np.stack(counts, axis=1)])
        self.bounds = np.append(self.bounds, found.bounds[1:] + len(self.pairs))
        self.pairs = np.append(self.pairs, found.pairs)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each text's values."""
    return np.diff(np.append(0, np.cumsum(values))[bounds])


class PerfectHash:
    """A place below ``len(keys)`` for each of some different keys, without gaps or collisions.

    Keys that share a slot of a bit array with no other are placed by it; the rest go on to the next, smaller array.
    A key's place is the number of set bits before its own.
    """

    def __init__(self, sizes: list[int], bits: np.ndarray):
        self.sizes, self.bits = sizes, bits

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, levels = [], []
        while len(keys):
            size = 2 * len(keys)
            slot = cls._slots(keys, len(sizes), size)
            alone = np.bincount(slot, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            keys = keys[~alone[slot]]
        return cls(sizes, np.concatenate(levels) if levels else np.zeros(0, dtype=bool))

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys.astype(np.uint64) + np.uint64((level + 1) << 40)) % np.uint64(size)).astype(np.int64)

    @cached_property
    def _ranks(self) -> np.ndarray:
        return np.cumsum(self.bits) - 1

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Every key's place; a key that the hash wasn't built for gets any place, or -1."""
        found = np.full(len(keys), -1, dtype=np.int64)
        left, start = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            slot = start + self._slots(keys[left], level, size)
            hit = self.bits[slot]
            found[left[hit]] = self._ranks[slot[hit]]
            left, start = left[~hit], start + size
        return found

    def pack(self) -> tuple[list[int], bytes]:
        return self.sizes, np.packbits(self.bits).tobytes()

    @classmethod
    def unpack(cls, sizes: list[int], packed: bytes) -> PerfectHash:
        return cls(list(sizes), np.unpackbits(np.frombuffer(packed, dtype=np.uint8), count=sum(sizes)).astype(bool))


class PairCounts:
    """Parts of the corpus-wide pair table: perfect hash, the keys that prove a hit, counts, and which are their piece's highest."""

    def __init__(self, rows: list, n_pieces: int):
        self._rows, self._n_pieces = rows, n_pieces

    def __getstate__(self) -> dict:
        return {"_rows": self._rows, "_n_pieces": self._n_pieces}

    @cached_property
    def _parts(self) -> dict[int, tuple]:
        parts = {}
        for row in self._rows:
            keys, counts = np.frombuffer(row["keys"], dtype=np.uint32), np.frombuffer(row["counts"], dtype=np.int64)
            highest = np.zeros(self._n_pieces, dtype=np.int64)
            np.maximum.at(highest, keys % self._n_pieces, counts)
            parts[row["part"]] = PerfectHash.unpack(row["sizes"], row["bits"]), keys, counts, counts == highest[keys % self._n_pieces]
        return parts

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts of the pairs and whether each is its piece's highest; zero for pairs of other parts."""
        counts, best = np.zeros(len(pairs), dtype=np.int64), np.zeros(len(pairs), dtype=np.int64)
        part = pairs % self._n_pieces % PARTS
        order = np.argsort(part, kind="stable")
        starts = changes(part[order])
        for own in np.split(order, starts[1:]) if len(order) else []:
            if (known := self._parts.get(int(part[own[0]]))) is None:
                continue
            hashed, keys, own_counts, own_best = known
            place = hashed.places(pairs[own])
            hit = (place >= 0) & (keys[place] == pairs[own])
            counts[own[hit]], best[own[hit]] = own_counts[place[hit]], own_best[place[hit]]
        return counts, best


def count_pairs(documents: DataFrame, aligner: Broadcast) -> DataFrame:
    """How often each task's texts link each pair of token ids: ``task``, ``part``, ``pairs``, ``links``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, task = WordMemory(aligner.value), TaskContext.get().partitionId()
        seen = np.zeros(0, dtype=np.int64)

        def emit() -> pa.RecordBatch:
            pairs, links = _grouped(memory.pairs, np.repeat(seen, np.diff(memory.bounds)))
            pairs, links = pairs[links > 0], links[links > 0]
            part = pairs % aligner.value.n_pieces % PARTS
            order = np.argsort(part, kind="stable")
            starts = changes(part[order])
            bounds = pa.array(np.append(starts, len(order)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(bounds, pa.array(x[order])) for x in (pairs, links)]
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(starts), task)), pa.array(part[order][starts]), *lists], ["task", "part", "pairs", "links"])

        for batch in batches:
            for _, part in chunks(batch.column("text")):
                if memory.full:
                    yield emit()
                    memory.clear()
                    seen = np.zeros(0, dtype=np.int64)
                places, bounds, kept = memory.read(part.to_pylist())
                now = np.bincount(places[np.repeat(kept, np.diff(bounds))], minlength=len(memory.texts))
                now[: len(seen)] += seen
                seen = now
        yield emit()

    return documents.select("text").mapInArrow(count, "task long, part long, pairs array<long>, links array<long>")


def _grouped(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys, sorted, with the sums of their values."""
    order = np.argsort(keys, kind="stable")
    starts = changes(keys[order])
    return keys[order][starts], np.add.reduceat(values[order], starts) if len(starts) else values[:0]


def pair_table(tasks: DataFrame) -> DataFrame:
    """The corpus-wide counts as perfect hashes and dense vectors: ``part``, ``n``, ``sizes``, ``bits``, ``keys``, ``counts``."""

    def build(key: tuple, rows: pa.Table) -> pa.Table:
        pairs = np.sort(rows["pair"].to_numpy())
        hashed = PerfectHash.build(pairs)
        keys = np.zeros(len(pairs), dtype=np.uint32)
        keys[hashed.places(pairs)] = pairs
        sizes, bits = hashed.pack()
        return pa.table({"part": [key[0].as_py()], "n": [len(pairs)], "sizes": pa.array([sizes], pa.list_(pa.int64())), "bits": [bits], "keys": [keys.tobytes()]})

    def count(key: tuple, rows: pa.Table) -> pa.Table:
        hashed = PerfectHash.unpack(rows["sizes"][0].as_py(), rows["bits"][0].as_py())
        total = np.zeros(rows["n"][0].as_py(), dtype=np.int64)
        for pairs, links in zip(rows["pairs"], rows["links"]):
            total[hashed.places(pairs.values.to_numpy())] += links.values.to_numpy()
        return pa.table({"part": [key[0].as_py()], "node": [key[1].as_py()], "counts": [total.tobytes()]})

    def add(key: tuple, rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), dtype=np.int64) for x in rows["counts"])
        return pa.table({"part": [key[0].as_py()], "node": [key[1].as_py()], "counts": [total.tobytes()]})

    pairs = tasks.select("part", F.explode("pairs").alias("pair")).distinct()
    hashes = materialize(pairs.groupBy("part").applyInArrow(build, "part long, n long, sizes array<long>, bits binary, keys binary"))
    nodes = (tasks.agg(F.max("task")).first()[0] or 0) // FAN_IN + 1
    node = F.floor(F.col("task") / FAN_IN).alias("node")
    vectors = tasks.join(hashes.drop("keys"), "part").withColumn("node", node).groupBy("part", "node").applyInArrow(count, "part long, node long, counts binary")
    while nodes > 1:
        nodes = -(-nodes // FAN_IN)
        vectors = vectors.withColumn("node", F.floor(F.col("node") / FAN_IN)).groupBy("part", "node").applyInArrow(add, "part long, node long, counts binary")
    return materialize(hashes.join(vectors.drop("node"), "part"))


def align_tokens(documents: DataFrame, byte_vocabulary: str | None = None, piece_vocabulary: str | None = None) -> DataFrame:
    """Aligns two tokenizers' tokens of every text: ``doc_id``, ``groups`` and six counts.

    The first tokenizer is a byte-level BPE file, the second a SentencePiece model; both default to files in the folder
    that ``TOKENIZER_DIR`` names, and only the driver reads them. Tokens are those of a space and the text; strings of
    special tokens are plain text. ``groups`` lists the shortest runs of tokens that cover the same bytes, as
    ``a1,a2|b1;a3|b2,b3``. ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and overlapping pairs.
    ``count_sum`` adds up how often the pair of each link is linked in all ``documents``; ``n_best`` counts the links whose pair is the most
    frequent one of its second token, ties included. Null and empty texts, and texts whose bytes a tokenizer changes, have
    no tokens, zero counts and empty ``groups``. Repeated rows count each; other columns are ignored.
    """
    send = documents.sparkSession.sparkContext.broadcast
    aligner = send(Aligner(byte_vocabulary, piece_vocabulary))
    table = pair_table(materialize(count_pairs(documents, aligner)))
    passes, room = [[]], PAIRS_AT_ONCE
    for part, n in sorted(map(tuple, table.select("part", "n").collect())):
        if n > room and passes[-1]:
            passes.append([])
            room = PAIRS_AT_ONCE
        passes[-1].append(part)
        room -= n
    kind = documents.schema["doc_id"].dataType.simpleString()
    out = documents.select("doc_id", "text", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    for parts in passes[:-1]:
        counts = send(PairCounts(table.where(F.col("part").isin(parts)).collect(), aligner.value.n_pieces))
        out = out.mapInArrow(_add_counts(aligner, counts), f"doc_id {kind}, text string, n_best long, count_sum long")
    counts = send(PairCounts(table.where(F.col("part").isin(passes[-1])).collect(), aligner.value.n_pieces))
    return out.mapInArrow(_add_counts(aligner, counts, write=True), f"doc_id {kind}, groups string, {', '.join(f'{c} long' for c in COUNTS)}")


def _add_counts(aligner: Broadcast, table: Broadcast, write: bool = False):
    """Adds the counts that a table has for the texts' pairs; with ``write``, the alignment takes the text's place."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = WordMemory(aligner.value, table.value)
        for batch in batches:
            for at, part in chunks(batch.column("text")):
                if memory.full:
                    memory.clear()
                places, bounds, kept = memory.read(part.to_pylist())
                sums = [np.where(kept, _sums(memory.counts[places, i], bounds), 0) for i in range(len(COUNTS))]
                before = batch.slice(at, len(part))
                sums[4:] = [now + before.column(name).to_numpy() for now, name in zip(sums[4:], COUNTS[4:])]
                if write:
                    texts = list(map(memory.texts.__getitem__, places))
                    groups = ["".join(texts[a:b])[:-1] if keep else "" for (a, b), keep in zip(pairwise(bounds), kept)]
                    yield pa.RecordBatch.from_arrays([before.column("doc_id"), pa.array(groups, pa.string()), *map(pa.array, sums)], ["doc_id", "groups", *COUNTS])
                else:
                    yield pa.RecordBatch.from_arrays([before.column("doc_id"), before.column("text"), *map(pa.array, sums[4:])], before.schema.names)

    return add


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token alignment counts of every document, with its groups as a hash."""
    found = align_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.withColumn("groups_sha256", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))).drop("groups")
