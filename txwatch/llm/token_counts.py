"""Token counts by greedy longest match, in time linear in the text.

The vocabulary's trie has, at every node, a failure link and the number of pieces that are certain once the
next byte doesn't fit (Song et al., 2021). Counting then needs one pass over a word and never goes back or
builds a piece. All distinct words of a batch move through the trie together, until only a few long ones are left; these
go on one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from txwatch.llm.pieces import Spelling, WordMemory, Words, load_pieces
from txwatch.llm.word_arrays import chunks

FEW = 32  # words that move through the trie faster one by one than together


class LongestMatch:
    """Counts the pieces that greedy longest match cuts words into; every single byte is a piece too."""

    def __init__(self, pieces: list[bytes]):
        children: list[dict[int, int]] = [{}]
        whole = [False]
        for piece in [*pieces, *(bytes([b]) for b in range(256))]:
            node = 0
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    whole.append(False)
                node = children[node][byte]
            whole[node] = node > 0
        link, popped = [0] * len(children), [0] * len(children)
        layer = [0]
        while layer:
            for parent in layer:
                for byte, node in children[parent].items():
                    if whole[node]:
                        popped[node] = 1
                        continue
                    after, done = link[parent], popped[parent]
                    while byte not in children[after]:
                        done += popped[after]
                        after = link[after]
                    link[node], popped[node] = children[after][byte], done
            layer = [node for parent in layer for node in children[parent].values()]
        self.link, self.popped = np.array(link), np.array(popped)
        steps = sorted((node * 256 + byte, to) for node, below in enumerate(children) for byte, to in below.items())
        self.keys, self.targets = np.array(steps).T.copy()
        self.steps = dict(steps)

    def counts(self, words: Spelling) -> np.ndarray:
        """Number of pieces of every word; the longest come first."""
        state, found = np.zeros(len(words.sizes), dtype=np.int64), np.zeros(len(words.sizes), dtype=np.int64)
        together = int(words.sizes[FEW]) if len(words.sizes) > FEW else 0
        for place in range(together):
            active = np.arange(np.searchsorted(-words.sizes, -place, side="left"))
            byte = words.data[words.starts[: len(active)] + place]
            while len(active):
                key = state[active] * 256 + byte
                at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                fits = self.keys[at] == key
                state[active[fits]] = self.targets[at[fits]]
                active, byte = active[~fits], byte[~fits]
                found[active] += self.popped[state[active]]
                state[active] = self.link[state[active]]
        for word in range(int(np.searchsorted(-words.sizes, -together, side="left"))):
            state[word], found[word] = self._go_on(words, word, together, int(state[word]), int(found[word]))
        active = np.flatnonzero(state)
        while len(active):
            found[active] += self.popped[state[active]]
            state[active] = self.link[state[active]]
            active = active[state[active] > 0]
        return found

    def _go_on(self, words: Spelling, word: int, place: int, node: int, count: int) -> tuple[int, int]:
        """The node and the count after the rest of a word, from those before its byte number ``place``."""
        start = int(words.starts[word])
        for byte in words.data[start + place : start + int(words.sizes[word])].tobytes():
            while (after := self.steps.get(node * 256 + byte)) is None:
                count += int(self.popped[node])
                node = int(self.link[node])
            node = after
        return node, count


def count_tokens(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every text, by greedy longest match on a public vocabulary.

    Words are separated by ASCII white space, and a word's first piece may hold its preceding space. Bytes
    that no piece covers count one token each. Null, empty and blank texts have no words and no tokens. Other
    columns are ignored; repeated rows are counted each.
    ``vocabulary`` is the path of a SentencePiece model that the driver can read.
    """
    matcher = documents.sparkSession.sparkContext.broadcast(LongestMatch(load_pieces(vocabulary)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = WordMemory(matcher.value.counts)
        for batch in batches:
            for at, part in chunks(batch.column("text")):
                words = Words(part)
                sums = np.append(0, np.cumsum(memory.values(words)[words.places]))
                columns = [batch.column("doc_id").slice(at, len(part)), pa.array(np.diff(words.bounds)), pa.array(np.diff(sums[words.bounds]))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_tokens"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and tokens of every document."""
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"))
