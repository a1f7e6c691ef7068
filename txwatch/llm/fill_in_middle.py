"""Fill-in-the-middle training texts, cut by characters without counting repeated passages again.

A rolling hash over the last bytes cuts texts into chunks, so a passage that many documents share falls into the same
chunks wherever it stands. A task remembers each chunk it has seen, by its whole content, with a summary: its number
of characters and whether it holds a control string. Adding up the chunks' counts finds the chunk in which a
cut falls, and only that chunk is read by character.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.llm.word_arrays import chunks, mix

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
FIM_PERCENT = 90
SPM_PERCENT = 20
SEED = 1

WINDOW = 16  # bytes that decide whether a chunk ends
CHUNK_BITS = 9  # a chunk has 2**9 bytes on average
LONGEST_CHUNK = 1 << 14
MEMORY_BYTES = 16 << 20

_MARKS = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
_LETTERS = mix(np.arange(256, dtype=np.uint64))


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Where chunks end: after bytes at which the hash of the last ``WINDOW`` bytes has zeros on top."""
    if len(data) <= WINDOW:
        return np.zeros(0, dtype=np.int64)
    # Doubling: the hash of 2n bytes is that of the first n, multiplied, plus that of the last n.
    rolled, size, factor = _LETTERS[data], 1, 0x9E3779B97F4A7C15
    while size < WINDOW:
        rolled = rolled[:-size] * np.uint64(factor) + rolled[size:]
        size, factor = 2 * size, factor * factor % (1 << 64)
    return np.flatnonzero(rolled >> np.uint64(64 - CHUNK_BITS) == 0) + WINDOW


class ChunkMemory:
    """Summaries of chunks by content: characters, and whether a control string is inside."""

    def __init__(self):
        self._known: dict[bytes, tuple[int, bool]] = {}
        self._size = 0

    def summary(self, chunk: bytes) -> tuple[int, bool]:
        if (known := self._known.get(chunk)) is None:
            known = count_characters(chunk), any(m in chunk for m in _MARKS)
            if self._size > MEMORY_BYTES:
                self._known.clear()
                self._size = 0
            self._known[chunk] = known
            self._size += len(chunk)
        return known


def count_characters(data: bytes) -> int:
    """Code points of UTF-8 bytes: all bytes but those that continue one."""
    return int(np.count_nonzero(np.frombuffer(data, dtype=np.int8) >= -64))


def cut_places(pieces: list[bytes], counts: list[int], cuts: tuple[int, int]) -> list[int]:
    """The bytes at which the characters with the given numbers begin."""
    places = []
    for cut in cuts:
        start = 0
        for piece, count in zip(pieces, counts):
            if cut < count:
                start += int(np.flatnonzero(np.frombuffer(piece, dtype=np.int8) >= -64)[cut])
                break
            cut, start = cut - count, start + len(piece)
        places.append(start)
    return places


def _pieces(data: bytes, ends: np.ndarray) -> list[bytes]:
    """A text in its chunks, none longer than ``LONGEST_CHUNK``, and none but the last shorter than a control string."""
    stops = [0]
    for end in [*ends.tolist(), len(data)]:
        while end - stops[-1] > LONGEST_CHUNK:
            stops.append(stops[-1] + LONGEST_CHUNK)
        if end - stops[-1] >= WINDOW or end == len(data):
            stops.append(end)
    return [data[a:b] for a, b in pairwise(stops)]


def _transformed(memory: ChunkMemory, data: bytes, ends: np.ndarray, draw: tuple[int, ...], percent: tuple[int, int]) -> tuple:
    """Characters, form, prefix and middle length, and output of one text."""
    pieces = _pieces(data, ends)
    counts, marked = zip(*map(memory.summary, pieces))
    n = sum(counts)
    marked = any(marked) or any(m in left[-2:] + right[:2] for left, right in pairwise(pieces) for m in _MARKS)
    if not data or marked or draw[2] % 100 >= percent[0]:
        return n, "plain", None, None, data
    low, high = sorted((draw[0] % (n + 1), draw[1] % (n + 1)))
    a, b = cut_places(pieces, counts, (low, high))
    prefix, middle, suffix = data[:a], data[a:b], data[b:]
    p, s, m = _MARKS
    if draw[3] % 100 < percent[1]:
        return n, "spm", low, high - low, b"".join([s, suffix, p, prefix, m, middle])
    return n, "psm", low, high - low, b"".join([p, prefix, s, suffix, m, middle])


def fill_in_middle(documents: DataFrame, fim_percent: int = FIM_PERCENT, spm_percent: int = SPM_PERCENT, seed: int = SEED) -> DataFrame:
    """Every text cut into prefix, middle and suffix and put in an order in which the middle comes last.

    Returns ``doc_id``, ``n`` (characters), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``. ``form`` is ``psm``
    (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain`` (the text as it is, with null lengths).
    ``fim_percent`` of the texts are cut, of those ``spm_percent`` in the second form. Both cuts fall anywhere from before the
    first to after the last character, drawn from ``seed`` and ``doc_id``, so every run gives the same result. Texts that hold a control string stay plain, and
    so do empty ones; null counts as empty. Repeated rows give repeated results, a null ``doc_id`` draws like an
    empty one, and other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]
    kind = documents.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = ChunkMemory()
        for batch in batches:
            for at, part in chunks(batch.column("text")):
                offsets = np.frombuffer(part.buffers()[1], dtype=np.int64)[part.offset : part.offset + len(part) + 1]
                data = np.frombuffer(part.buffers()[2], dtype=np.uint8) if offsets[-1] else np.zeros(0, np.uint8)
                rows = []
                for i, draw in enumerate(zip(*(batch.column(f"h{k}").slice(at, len(part)).to_pylist() for k in range(1, 5)))):
                    own = data[offsets[i] : offsets[i + 1]]
                    rows.append(_transformed(memory, own.tobytes(), chunk_ends(own), draw, (fim_percent, spm_percent)))
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), [*types[:-1], pa.binary()])]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(part)), *columns[:-1], columns[-1].cast(pa.string())], names)

    return documents.select("doc_id", "text", *draws).mapInArrow(transform, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restore_texts(transformed: DataFrame) -> DataFrame:
    """Adds ``restored``, the original text, from ``form`` and ``output``; a null text comes back empty."""
    parts = F.split("output", f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    prefix = F.when(F.col("form") == "psm", parts[1]).otherwise(parts[2])
    suffix = F.when(F.col("form") == "psm", parts[2]).otherwise(parts[1])
    return transformed.withColumn("restored", F.when(F.col("form") == "plain", F.col("output")).otherwise(F.concat(prefix, parts[3], suffix)))


def document_infills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forms and lengths of every document's training text, with hashes of the text and of what it restores to."""
    made = restore_texts(fill_in_middle(spark.read.parquet(f"{data_dir}/documents.parquet")))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
