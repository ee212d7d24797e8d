"""What has been worked out for pieces of text, kept in a worker so that each piece is worked out
once and found again by hash for whole batches of texts at a time."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_SLOTS = 1 << 21


class Ragged:
    """Rows of differing length, in one array that grows."""

    def __init__(self, dtype):
        self.values, self.bounds, self.n = np.zeros(1 << 16, dtype), np.zeros(1 << 12, np.int64), 0

    def add(self, values: np.ndarray, sizes: np.ndarray) -> None:
        used, n = int(self.bounds[self.n]), self.n + len(sizes)
        if used + len(values) > len(self.values):
            self.values = np.concatenate([self.values, np.zeros(len(self.values) + len(values), self.values.dtype)])
        if n >= len(self.bounds):
            self.bounds = np.concatenate([self.bounds, np.zeros(n, np.int64)])
        self.values[used:used + len(values)] = values
        self.bounds[self.n + 1:n + 1] = used + np.cumsum(sizes)
        self.n = n

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of these rows one after another, and where each row begins, plus the end."""
        low = self.bounds[rows]
        sizes = self.bounds[rows + 1] - low
        stop = np.concatenate([[0], np.cumsum(sizes)])
        return self.values[np.arange(stop[-1]) + np.repeat(low - stop[:-1], sizes)], stop

    def keep(self, rows: np.ndarray) -> None:
        self.values, self.bounds = self.take(rows)
        self.n = len(rows)


class PieceBook:
    """``learn`` gets new pieces and returns, for each column, their values and sizes. Beyond
    ``remember`` pieces, the less used half is forgotten."""

    def __init__(self, learn: Callable[[list[str]], list[tuple]], dtypes: list, remember: int):
        self.learn, self.remember = learn, remember
        self.columns = [Ragged(d) for d in dtypes]
        self.names, self.rows = np.zeros(0, np.uint64), np.zeros(0, np.int32)  # by hash, ascending
        self.keys, self.places = np.zeros(_SLOTS, np.uint64), np.full(_SLOTS, -1, np.int32)
        self.uses = np.zeros(0, np.int64)

    def _forget(self) -> None:
        kept = np.sort(np.argpartition(self.uses, len(self.uses) // 2)[len(self.uses) // 2:])
        for column in self.columns:
            column.keep(kept)
        row = np.full(len(self.uses), -1, np.int32)
        row[kept] = np.arange(len(kept))
        self.rows = row[self.rows]
        self.names, self.rows = self.names[self.rows >= 0], self.rows[self.rows >= 0]
        self.keys[:], self.places[:] = 0, -1
        self.uses = self.uses[kept] // 2

    def find(self, data: np.ndarray, begin: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """The row of each piece in the columns, learning the new ones."""
        if len(self.names) > self.remember:
            self._forget()
        slot = (hashes & np.uint64(_SLOTS - 1)).astype(np.int64)
        place = np.where(self.keys[slot] == hashes, self.places[slot], -1)
        missed = np.flatnonzero(place < 0)
        if len(missed):
            each, first, back = np.unique(hashes[missed], return_index=True, return_inverse=True)
            place_in = np.searchsorted(self.names, each)
            held = np.append(self.names, np.uint64(0))[place_in] == each
            held &= place_in < len(self.names)
            new, known = np.flatnonzero(~held), np.zeros(len(each), np.int32)
            known[held] = self.rows[place_in[held]]
            known[new] = len(self.names) + np.arange(len(new))
            at = missed[first[new]]
            low, high = begin[at].tolist(), np.append(begin, len(data))[at + 1].tolist()
            for k in range(0, len(new), 4096):  # what a tokenizer returns takes much memory
                found = self.learn([data[a:b].tobytes().decode("utf-8", "replace")
                                    for a, b in zip(low[k:k + 4096], high[k:k + 4096])])
                for column, (values, sizes) in zip(self.columns, found):
                    column.add(values, sizes)
            self.names = np.insert(self.names, place_in[new], each[new])
            self.rows = np.insert(self.rows, place_in[new], known[new])
            place[missed] = known[back]
            slot = (each & np.uint64(_SLOTS - 1)).astype(np.int64)
            self.keys[slot] = each
            own = self.keys[slot] == each  # of several pieces for a slot one stays
            self.places[slot[own]] = known[own]
        uses = np.bincount(place, minlength=len(self.names))
        uses[:len(self.uses)] += self.uses
        self.uses = uses
        return place
