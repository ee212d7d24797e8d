"""Hashed bags of byte n-grams: features of whole texts for small linear models."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strider.llm.text import buffer

_SEGMENT = 1 << 17


class Grams:
    """N-grams of the given sizes over ``codes``, a value for every byte. No n-gram has one of
    ``breaks`` inside it, though it may begin or end with one. Each falls into one of
    2**``bits`` buckets. A text counts as if line breaks stood around it."""

    def __init__(self, codes: np.ndarray, breaks: bytes, sizes: tuple[int, ...], bits: int = 18):
        self.codes = (codes.astype(np.uint32) + np.uint32(1)) * np.uint32(2654435761)
        self.breaks = np.zeros(256, bool)
        self.breaks[list(breaks + b"\n")] = True
        self.codes[self.breaks] = 1
        self.sizes, self.bits, self.buckets = sizes, bits, 1 << bits

    def _segments(self, texts: pa.Array,
                  ahead: int = 0) -> tuple[np.ndarray, Iterator[tuple[int, int, list]]]:
        """Offsets of the texts, and for each stretch of bytes (begin, end, buckets of the
        n-grams that begin there or up to ``ahead`` bytes later, by size; the number of buckets
        stands for none)."""
        edge, nothing = (pa.scalar(x, pa.large_string()) for x in ("\n", ""))
        framed = pc.binary_join_element_wise(
            edge, pc.fill_null(texts.cast(pa.large_string()), nothing), edge, nothing)
        data, at = buffer(framed)

        def run():
            most = max(self.sizes)
            for begin in range(0, len(data), _SEGMENT):
                end = min(begin + _SEGMENT, len(data))
                last = end + ahead + most - 1
                part = np.concatenate([data[begin:last],
                                       np.full(max(0, last - len(data)), 10, np.uint8)])
                code, inner = self.codes[part], self.breaks[part]
                n, out = end + ahead - begin, []
                h = code[:n].copy()
                bad = np.zeros(n, bool)
                for size in range(2, most + 1):
                    if size > 2:
                        bad |= inner[size - 2:size - 2 + n]
                    h = h * np.uint32(0x01000193) + code[size - 1:size - 1 + n]
                    if size in self.sizes:
                        b = (h ^ (h >> np.uint32(15))) * np.uint32(0x9E3779B1 + 2 * size)
                        b = (b >> np.uint32(32 - self.bits)).astype(np.int32)
                        b[bad] = self.buckets
                        out.append(b)
                yield begin, end, out

        return at, run()

    def means(self, texts: pa.Array, weights: np.ndarray) -> np.ndarray:
        """For each text the mean weight of its n-grams; 0 for a text that has none."""
        table = np.append(weights, 0).astype(np.float32)
        at, parts = self._segments(texts)
        total, count = np.zeros(len(at) - 1), np.zeros(len(at) - 1)
        for begin, end, buckets in parts:
            low, high = np.searchsorted(at, begin, "right") - 1, np.searchsorted(at, end, "left")
            edge = np.clip(at[low:high + 1], begin, end) - begin
            value = np.concatenate([[0], np.cumsum(sum(table[b] for b in buckets), dtype=np.float64)])
            have = np.concatenate([[0], np.cumsum(sum((b < self.buckets).astype(np.int8) for b in buckets),
                                                  dtype=np.int64)])
            total[low:high] += np.diff(value[edge])
            count[low:high] += np.diff(have[edge])
        return total / np.maximum(count, 1)

    def peaks(self, texts: pa.Array, weights: np.ndarray, width: int) -> np.ndarray:
        """For each text the largest mean weight over any ``width`` bytes in a row; a shorter
        text counts as filled up with weight 0."""
        table = np.append(weights, 0).astype(np.float32)
        at, parts = self._segments(texts, width)
        out = np.full(len(at) - 1, -np.inf)
        for begin, end, buckets in parts:
            total = np.concatenate([[0], np.cumsum(sum(table[b] for b in buckets), dtype=np.float64)])
            low, high = np.searchsorted(at, begin, "right") - 1, np.searchsorted(at, end, "left")
            edge = np.clip(at[low:high + 1], begin, end) - begin
            stop = np.repeat(np.minimum(at[low + 1:high + 1] - begin, len(total) - 1), np.diff(edge))
            there = np.arange(end - begin)
            value = total[np.minimum(there + width, stop)] - total[:end - begin]
            out[low:high] = np.maximum(out[low:high], np.maximum.reduceat(value, edge[:-1]))
        return out / (width * len(self.sizes))

    def peak_bags(self, text: str, weights: np.ndarray, width: int,
                  most: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Bags of one text's stretches of ``width`` bytes of largest mean weight, at most
        ``most`` and none overlapping."""
        table = np.append(weights, 0)
        _, parts = self._segments(pa.array([text]))
        rows = np.concatenate([np.stack(buckets) for _, _, buckets in parts], 1)
        total = np.concatenate([[0], np.cumsum(table[rows].sum(0)), ])
        value = total[np.minimum(np.arange(rows.shape[1]) + width, rows.shape[1])] - total[:-1]
        out = []
        for _ in range(min(most, -(-rows.shape[1] // width))):
            k = int(np.argmax(value))
            if value[k] == -np.inf:
                break
            own = rows[:, k:k + width]
            bucket, count = np.unique(own[own < self.buckets], return_counts=True)
            out.append((bucket.astype(np.int32),
                        (count / (width * len(self.sizes))).astype(np.float32)))
            value[max(0, k - width + 1):k + width] = -np.inf
        return out

    def bag(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """One text's buckets and the share of its n-grams in each."""
        _, parts = self._segments(pa.array([text or ""]))
        all_of = np.concatenate([b for _, _, buckets in parts for b in buckets])
        bucket, count = np.unique(all_of[all_of < self.buckets], return_counts=True)
        return bucket.astype(np.int32), (count / max(count.sum(), 1)).astype(np.float32)


class Bags:
    """Bags of several texts, one after another."""

    def __init__(self, bags: list[tuple[np.ndarray, np.ndarray]]):
        self.at = np.concatenate([[0], np.cumsum([len(b) for b, _ in bags])]).astype(np.int64)
        self.bucket = np.concatenate([np.zeros(0, np.int32), *(b for b, _ in bags)])
        self.share = np.concatenate([np.zeros(0, np.float32), *(s for _, s in bags)])

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For some texts: each entry's place among them, its bucket and its share."""
        n = (self.at[rows + 1] - self.at[rows])
        flat = np.arange(n.sum()) + np.repeat(self.at[rows] - np.cumsum(n) + n, n)
        return np.repeat(np.arange(len(rows)), n), self.bucket[flat], self.share[flat]


class Adam:
    """One parameter array under the Adam rule."""

    def __init__(self, value: np.ndarray, rate: float):
        self.value, self.rate, self.step = value, rate, 0
        self.m, self.v = np.zeros_like(value), np.zeros_like(value)

    def move(self, gradient: np.ndarray) -> None:
        self.step += 1
        self.m += 0.1 * (gradient - self.m)
        self.v += 0.01 * (gradient * gradient - self.v)
        self.value -= self.rate * (self.m / (1 - 0.9 ** self.step)) / (
            np.sqrt(self.v / (1 - 0.99 ** self.step)) + 1e-8)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
