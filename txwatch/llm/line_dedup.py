"""Removal of repeated lines by overlapping three-line windows.

Every run of three consecutive lines is hashed. A run that occurs more than once in the whole corpus
is kept where it comes first and removed everywhere else; overlapping runs together remove whole
passages of any length, while single lines that merely look alike stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.llm.word_arrays import NOT_NEWLINE, NOT_SPACE, chunks, tokens, windows
from txwatch.session import materialize

WINDOW_LINES = 3


def _line_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per window: its hash, its text's key and place, and the numbers of its lines."""
    for batch in batches:
        for at, part in chunks(batch.column("text")):
            found = tokens(part, NOT_NEWLINE, lower=False)
            ink = np.append(0, np.cumsum(NOT_SPACE[found.data]))
            newlines = np.append(0, np.cumsum(~NOT_NEWLINE[found.data]))
            filled = ink[found.ends] > ink[found.starts]
            hashes, lines, rows = [], [], []
            for i in range(len(part)):
                own = slice(found.bounds[i], found.bounds[i + 1])
                number = (newlines[found.starts[own]] - newlines[found.offsets[i]])[filled[own]]
                if not len(number):
                    continue
                hashed = windows(found.hashes[own][filled[own]], WINDOW_LINES)
                place = np.arange(len(hashed))[:, None] + np.arange(WINDOW_LINES)[None, :]
                hashes.append(hashed)
                lines.append(number[np.minimum(place, len(number) - 1)])
                rows.append(np.full(len(hashed), at + i))
            if not hashes:
                continue
            rows = pa.array(np.concatenate(rows))
            covered = pa.FixedSizeListArray.from_arrays(pa.array(np.concatenate(lines).ravel()), WINDOW_LINES).cast(pa.list_(pa.int64()))
            columns = [pa.array(np.concatenate(hashes).view(np.int64)), batch.column("doc_id").take(rows), batch.column("row_key").take(rows), covered]
            yield pa.RecordBatch.from_arrays(columns, ["window", "doc_id", "row_key", "lines"])


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with later occurrences of repeated three-line windows removed from ``text``.

    Adds ``n_lines`` (lines that are not blank) and ``n_removed`` (those removed); input columns of
    these names are replaced, all others are kept. Lines end at a line feed and are compared exactly,
    blank ones left out. A text of one or two lines is one window, so only its whole copies go.
    Occurrences are ordered by ``doc_id`` (nulls first), then by place in the text. All lines of a first occurrence stay, also
    where a later one overlaps it, so every window of the corpus is left somewhere. Null texts stay null, and a text may become empty. Rows
    that agree in both ``doc_id`` and ``text`` count as one document and are treated alike.
    """
    keyed = documents.drop("n_lines", "n_removed").withColumn("row_key", F.xxhash64("doc_id", "text"))
    rows = materialize(keyed.select(F.col("doc_id").cast("long").alias("doc_id"), "row_key", "text").mapInArrow(_line_windows, "window long, doc_id long, row_key long, lines array<long>"))
    place = F.struct("doc_id", "row_key", F.col("lines")[0].alias("line"))
    first = rows.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last")
    # Windows overlap: a line that also belongs to the first occurrence of another repeated window stays.
    repeated = rows.join(first, "window").select("row_key", place.eqNullSafe(F.col("first")).alias("stays"), F.explode("lines").alias("line"))
    later = repeated.groupBy("row_key", "line").agg(F.max("stays").alias("stays")).where("not stays")
    removed = later.groupBy("row_key").agg(F.collect_list("line").alias("removed"))
    gone = F.coalesce("removed", F.array().cast("array<long>"))
    lines = F.split("text", "\n", -1)
    left = F.array_except(F.sequence(F.lit(0).cast("long"), F.size(lines).cast("long") - 1), gone)
    kept = F.array_join(F.transform(left, lambda i: F.get(lines, i.cast("int"))), "\n")
    filled = F.size(F.filter(lines, lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    return keyed.join(removed, "row_key", "left").select(
        *[F.when(F.size(gone) > 0, kept).otherwise(F.col("text")).alias("text") if c == "text" else F.col(c) for c in keyed.columns if c != "row_key"],
        F.when(F.col("text").isNull(), 0).otherwise(filled).cast("long").alias("n_lines"),
        F.size(gone).cast("long").alias("n_removed"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its repeated passages removed, and how many lines went."""
    return drop_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
