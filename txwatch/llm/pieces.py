"""The pieces of a public tokenizer's vocabulary, and the distinct words of texts they are matched with."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from txwatch.llm.word_arrays import prefix_sums, range_hashes, ranges, tokens

VOCABULARY = "piece_bpe_32k.model"


def load_pieces(path: str | None = None) -> list[bytes]:
    """The text pieces of a SentencePiece model as UTF-8; a leading space marks the start of a word.

    ``path`` defaults to the 32,000-piece model in the folder that ``TOKENIZER_DIR`` names.
    """
    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    ids = [i for i in range(model.get_piece_size()) if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i))]
    return sorted({model.id_to_piece(i).replace("▁", " ").encode() for i in ids})


@dataclass
class Spelling:
    """Words as one array of bytes, each after a space: word ``i`` is ``data[starts[i] : starts[i] + sizes[i]]``."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray


class Words:
    """The distinct words of some texts, the longest first.

    ``hashes`` has one entry per distinct word. Text ``j`` consists of the words ``places[bounds[j]:bounds[j + 1]]``.
    With ``longest``, a word of more bytes is taken as several words of at most that length.
    """

    def __init__(self, texts: pa.Array, longest: int | None = None):
        found = tokens(texts, lower=False)
        starts, ends, self.bounds, hashes = found.starts, found.ends, found.bounds, found.hashes
        if longest and len(starts) and (ends - starts).max() > longest:
            parts = -(-(ends - starts) // longest)
            order = ranges(np.zeros(len(starts), dtype=np.int64), parts)
            self.bounds = np.append(0, np.cumsum(parts))[self.bounds]
            stops = np.repeat(ends, parts)
            starts = np.repeat(starts, parts) + order * longest
            ends = np.minimum(starts + longest, stops)
            hashes = range_hashes(prefix_sums(found.data), starts, ends)
        distinct, first, places = np.unique(hashes, return_index=True, return_inverse=True)
        order = np.argsort((starts - ends)[first], kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        self.hashes, self.places = distinct[order], rank[places]
        self._data, self._starts, self._sizes = found.data, starts[first[order]], (ends - starts)[first[order]]

    def spell(self, which: np.ndarray) -> Spelling:
        """The bytes of some of the distinct words, given by their rising numbers."""
        sizes = self._sizes[which] + 1
        starts = np.cumsum(sizes) - sizes
        data = np.full(int(sizes.sum()), 0x20, dtype=np.uint8)
        data[ranges(starts + 1, sizes - 1)] = self._data[ranges(self._starts[which], sizes - 1)]
        return Spelling(data, starts, sizes)


class WordMemory:
    """Remembers what was worked out for words, in a fixed number of slots; a newer word takes an older one's slot."""

    def __init__(self, compute: Callable[[Spelling], np.ndarray], slots: int = 1 << 18):
        self._compute, self._mask = compute, np.uint64(slots - 1)
        self._known = np.zeros(slots, dtype=np.uint64)
        self._values: np.ndarray | None = None

    def values(self, words: Words) -> np.ndarray:
        """``compute``'s result for every distinct word."""
        slot = words.hashes & self._mask
        new = np.flatnonzero(self._known[slot] != words.hashes)
        made = self._compute(words.spell(new))
        if self._values is None:
            self._values = np.zeros((len(self._known), *made.shape[1:]), dtype=made.dtype)
        out = self._values[slot]
        out[new] = made
        kept = new[np.unique(slot[new], return_index=True)[1]]
        self._known[slot[kept]], self._values[slot[kept]] = words.hashes[kept], out[kept]
        return out
