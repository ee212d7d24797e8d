"""Token ids of whole texts by a ready-made tokenizer, one piece at a time.

Byte-pair tokenizers spend nearly all their time on words they have seen before. Where a
tokenizer never joins what stands before and after a blank, a text's ids are those of its
pieces in a row. So each worker asks the tokenizer for a piece once, and finds it again by
hash for whole batches of texts at a time.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from strider.llm.pieces import PieceBook
from strider.llm.text import buffer, hashed_pieces

# Spark runs a task on every core; threads of the tokenizer's own would only get in the way.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

#: White space beyond ASCII, and how it begins in UTF-8.
WIDE_BLANKS = "\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WIDE_STARTS = ("\x1c", "\x1d", "\x1e", "\x1f", "\x85", "\xa0", "\u1680", "\u205f", "\u3000")
_PROBE = ("Ab", " cd", "\nef", ", gh", " it's", "  x", "...y", " 12")


class WordwiseTokenizer:
    """Gives texts' ids as integers of type ``dtype``. ``remember`` bounds the pieces kept."""

    def __init__(self, path: str, remember: int = 600_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.piecewise = self._ids("".join(_PROBE)) == sum(map(self._ids, _PROBE), [])
        self.drops_blanks = not self._ids(" \n ")
        self.folds_case = self._ids("AZ") == self._ids("az")
        # Texts with these are left to the tokenizer as a whole.
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        wide = [] if self.drops_blanks else [f"[{WIDE_BLANKS}]"]
        self.odd = re.compile("|".join([*map(re.escape, special), *wide]) or r"(?!)")
        self.odd_starts = [t.encode() for t in [*special, *(WIDE_STARTS if wide else ())]]
        self.odd_starts += [b"\xe2\x80"] if wide else []
        self.book = PieceBook(self._learn, [self.dtype], remember)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, pieces: list[str]) -> list[tuple]:
        ids = [found.ids for found in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return [(np.fromiter(chain.from_iterable(ids), self.dtype, sizes.sum()), sizes)]

    def _apart(self, texts: pa.Array, odd: list[int], end_id: int | None):
        """``encode`` with the texts numbered in ``odd`` run through the tokenizer whole."""
        ids, sizes, done = [np.zeros(0, self.dtype)], [np.zeros(1, np.int64)], 0
        for k in [*odd, len(texts)]:
            if k > done:
                some, at = self.encode(texts.slice(done, k - done), end_id)
                ids.append(some)
                sizes.append(np.diff(at))
            if k < len(texts):
                own = self._ids(texts[k].as_py() or "") + ([] if end_id is None else [end_id])
                ids.append(np.array(own, self.dtype))
                sizes.append(np.array([len(own)]))
            done = k + 1
        return np.concatenate(ids), np.cumsum(np.concatenate(sizes))

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, each text closed by ``end_id`` if given, and the index of
        each text's first id, plus the end. A null or empty text has no ids of its own."""
        data, at = buffer(texts)
        raw = data.tobytes()
        odd = range(len(texts)) if not self.piecewise else []
        if self.piecewise and any(x in raw for x in self.odd_starts):
            odd = [k for k, t in enumerate(texts.to_pylist()) if t and self.odd.search(t)]
        if len(odd):
            return self._apart(texts, odd, end_id)
        begin, hashes = hashed_pieces(data, at, self.folds_case)
        ids, stop = self.book.columns[0].take(self.book.find(data, begin, hashes))
        first = stop[np.searchsorted(begin, at)]
        if end_id is not None:
            ids = np.insert(ids, first[1:], end_id)
            first = first + np.arange(len(first))
        return ids, first


@lru_cache(maxsize=1)
def tokenizer(path: str) -> WordwiseTokenizer:
    """One for each worker process, so that it goes on remembering from task to task."""
    return WordwiseTokenizer(path)
