"""Benchmark decontamination: find benchmark passages in documents and cut them out.

A passage is found by its windows of ten words. Each task puts the words of its documents into an
FM-index and searches it for all windows. Words that no benchmark item has, and runs of words too short to
hold any window, are left out of the index; no window can lie there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructType

from txwatch.llm.fm_index import FMIndex
from txwatch.llm.word_arrays import LETTERS_DIGITS, chunks, ranges, tokens

WINDOW_WORDS = 10
BLOCK_CHARS = 32_000_000  # benchmark text that is broadcast at once
SHARD_BYTES = 8 << 20

_RESULT = {"n_words": LongType(), "n_hit": LongType(), "items": ArrayType(StringType()), "contaminated": BooleanType()}


class Phrases:
    """The windows of some benchmark items: numbered words, one row per window, and whose each window is."""

    def __init__(self, items: list[tuple[str, str]]):
        found = tokens(pa.array([text for _, text in items], pa.large_string()), LETTERS_DIGITS)
        self.words, ids = np.unique(found.hashes, return_inverse=True)
        ids = ids + 1
        rows, owners = [], []
        for item, (start, end) in enumerate(zip(found.bounds[:-1], found.bounds[1:])):
            width = min(WINDOW_WORDS, end - start)
            for at in range(start, end - width + 1) if width else ():
                rows.append(np.pad(ids[at : at + width], (0, WINDOW_WORDS - width)))
                owners.append(item)
        table = np.array(rows, dtype=np.int32).reshape(-1, WINDOW_WORDS)
        self.table, window = np.unique(table, axis=0, return_inverse=True)
        self.lengths = (self.table > 0).sum(axis=1)
        order = np.argsort(window.ravel(), kind="stable")
        self.owner = np.array(owners, dtype=np.int64)[order]
        self.owner_bounds = np.searchsorted(window.ravel()[order], np.arange(len(self.table) + 1))
        self.names = [name for name, _ in items]


def occurrences(hashes: np.ndarray, text: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Window number and place of its first word, for every window in a sequence of words of several texts."""
    none = np.zeros(0, dtype=np.int64)
    if not len(hashes) or not len(phrases.table):
        return none, none
    place = np.minimum(np.searchsorted(phrases.words, hashes), len(phrases.words) - 1)
    symbol = np.where(phrases.words[place] == hashes, place + 1, 0)
    starts = np.flatnonzero((symbol > 0) & np.append(True, (symbol[:-1] == 0) | (text[1:] != text[:-1])))
    ends = np.flatnonzero((symbol > 0) & np.append((symbol[1:] == 0) | (text[1:] != text[:-1]), True)) + 1
    long = ends - starts >= phrases.lengths.min()
    starts, sizes = starts[long], (ends - starts)[long]
    if not len(starts):
        return none, none
    origin = ranges(starts, sizes + 1)  # each run with one place behind it, which ends it
    sequence = symbol[np.minimum(origin, len(symbol) - 1)]
    sequence[np.cumsum(sizes + 1) - 1] = 0
    index = FMIndex(sequence, len(phrases.words))
    low, high = index.search(phrases.table, phrases.lengths)
    return np.repeat(np.arange(len(low)), high - low), origin[index.locate(ranges(low, high - low))]


def _merge(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Marks the places that lie in any of the ranges."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(change[:size]) > 0


def _search(blocks: list):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, shard in chunks(batch.column("text"), SHARD_BYTES):
                yield _clean(batch.slice(at, len(shard)), [block.value for block in blocks])

    return run


def _clean(batch: pa.RecordBatch, blocks: list[Phrases]) -> pa.RecordBatch:
    parts = [(at, part, tokens(part, LETTERS_DIGITS)) for at, part in chunks(batch.column("text"))]
    hashes = np.concatenate([found.hashes for _, _, found in parts])
    counts = np.concatenate([np.diff(found.bounds) for _, _, found in parts])
    text = np.repeat(np.arange(len(batch)), counts)
    hit = np.zeros(len(hashes), dtype=bool)
    items: dict[int, set[str]] = {}
    for phrases in blocks:
        window, place = occurrences(hashes, text, phrases)
        hit |= _merge(place, place + phrases.lengths[window], len(hashes))
        for doc, number in np.unique(np.stack([text[place], window]), axis=1).T:
            owners = phrases.owner[phrases.owner_bounds[number] : phrases.owner_bounds[number + 1]]
            items.setdefault(int(doc), set()).update(phrases.names[i] for i in owners)
    cleaned = {}
    first = np.append(0, np.cumsum(counts))
    for at, part, found in parts:
        base = first[at]
        for i in range(len(part)):
            if at + i not in items:
                continue
            own = slice(found.bounds[i], found.bounds[i + 1])
            marks = np.diff(np.concatenate([[0], hit[base + own.start : base + own.stop].view(np.int8), [0]]))
            begins, ends = found.starts[own][np.flatnonzero(marks == 1)], found.ends[own][np.flatnonzero(marks == -1) - 1]
            raw, offset = part[i].as_py().encode(), found.offsets[i]
            bounds = [0, *np.stack([begins - offset, ends - offset], axis=1).ravel().tolist(), len(raw)]
            cleaned[at + i] = b"".join(raw[a:b] for a, b in zip(bounds[::2], bounds[1::2])).decode()
    texts = batch.column("text")
    if cleaned:
        texts = texts.to_pylist()
        for i, value in cleaned.items():
            texts[i] = value
        texts = pa.array(texts, batch.schema.field("text").type)
    columns = {name: batch.column(name) for name in batch.schema.names} | {
        "text": texts,
        "n_words": pa.array(counts, pa.int64()),
        "n_hit": pa.array(np.bincount(text[hit], minlength=len(batch)), pa.int64()),
        "items": pa.array([sorted(items.get(i, ())) for i in range(len(batch))], pa.list_(pa.string())),
        "contaminated": pa.array([i in items for i in range(len(batch))]),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _blocks(benchmark: DataFrame) -> list:
    """The benchmark's items as broadcasts of a bounded size each, read one after the other."""
    rows = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("string"), "text").distinct()
    found, block, size = [], [], 0
    context = benchmark.sparkSession.sparkContext
    for name, text in rows.toLocalIterator():
        block.append((name, text))
        size += len(text)
        if size >= BLOCK_CHARS:
            found.append(context.broadcast(Phrases(block)))
            block, size = [], 0
    return [*found, context.broadcast(Phrases(block))] if block else found


def decontaminate(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` with the benchmark's passages cut out of ``text``.

    Words are runs of letters and digits, with A-Z lower-cased and everything beyond ASCII a letter. A
    window is ten consecutive words of a benchmark item; an item of fewer words is one window. A word
    of a document inside any occurrence of a window is hit, and hit words go with what stands between
    them. Adds ``n_words``, ``n_hit``, ``items`` (the ids of the items found, as sorted text) and
    ``contaminated``; input columns of these names are replaced, all others are kept. Null texts have
    no words and stay null. Items without an id or words are ignored; items that repeat an id count as
    one. An empty benchmark changes nothing.
    """
    documents = documents.drop(*_RESULT)
    schema = StructType([*documents.schema.fields])
    for name, kind in _RESULT.items():
        schema = schema.add(name, kind)
    return documents.mapInArrow(_search(_blocks(benchmark)), schema)


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies in benchmark passages, and a digest of the items found."""
    read = spark.read.parquet
    found = decontaminate(read(f"{data_dir}/documents.parquet").select("doc_id", "text"), read(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
