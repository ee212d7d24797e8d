"""Vectorised word and n-gram hashing over the UTF-8 bytes of Arrow text columns.

A column is taken as one byte buffer with document offsets, so that no Python string is made
per document or word. Work goes on in short segments, which bounds memory however long a text
is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SEGMENT = 1 << 17
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def word_table(separators: bytes) -> np.ndarray:
    """Per byte a 64-bit value, 0 for separators. A-Z counts as a-z."""
    table = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    table[65:91] = table[97:123]
    table[np.frombuffer(separators, np.uint8)] = 0
    return table


#: Words are runs of anything but blanks.
BLANKS = word_table(b" \t\n\v\f\r")
#: Words are runs of ASCII letters, digits and anything beyond ASCII.
PUNCTUATION = word_table(bytes(c for c in range(128) if not chr(c).isalnum()))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base))
    out[0] = 1
    return np.multiply.accumulate(out)


_up = _powers(_BASE, _SEGMENT + 1)
_down = _powers(pow(_BASE, -1, 1 << 64), _SEGMENT + 1)


def buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offset of each row's first, plus the end. A null is
    an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if not pa.types.is_binary(column.type) else b"")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def words(data: np.ndarray, at: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of all rows in order, and the index of each row's first word,
    plus the end. No word runs across rows."""
    global _up, _down
    hashes, counts, begin, size = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0, _SEGMENT
    edges = np.unique(at)
    while begin < len(data):
        code = table[data[begin:begin + size]]
        is_word = code != 0
        inner = edges[np.searchsorted(edges, begin, "right"):
                      np.searchsorted(edges, begin + len(code), "left")] - begin
        if begin + len(code) < len(data):  # end where no word goes on
            gap = np.flatnonzero(~is_word[-4096:])
            cut = max(len(code) - min(4096, len(code)) + gap[-1] + 1 if len(gap) else 0,
                      inner[-1] if len(inner) else 0)
            if not cut:
                gap = np.flatnonzero(~is_word)
                cut = gap[-1] + 1 if len(gap) else 0
            if not cut and begin + len(code) not in edges:
                size *= 2
                if size >= len(_up):
                    _up = _powers(_BASE, size + 1)
                    _down = _powers(pow(_BASE, -1, 1 << 64), size + 1)
                continue
            if cut:
                code, is_word, inner = code[:cut], is_word[:cut], inner[inner < cut]
        first = is_word.copy()
        first[1:] &= ~is_word[:-1]
        first[inner] = is_word[inner]
        last = is_word.copy()
        last[:-1] &= ~is_word[1:]
        last[inner - 1] = is_word[inner - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last)
        total = np.cumsum(code * _up[:len(code)])
        before = np.where(starts > 0, total[starts - 1], np.uint64(0)) if len(starts) else total[:0]
        hashes.append(mix((total[ends] - before) * _down[starts]))
        counts.append(starts + begin)
        begin += len(code)
        size = _SEGMENT
    return np.concatenate(hashes), np.searchsorted(np.concatenate(counts), at)


#: 1 for blanks, 2 for letters, 4 for punctuation but the apostrophe; all ASCII.
_CLASSES = np.zeros(256, np.uint8)
_CLASSES[list(b" \t\n\v\f\r")] = 1
_CLASSES[[c for c in range(128) if chr(c).isalpha()]] = 2
_CLASSES[[c for c in range(33, 127) if not chr(c).isalnum() and c != 39]] = 4
_EVERY_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
_EVERY_BYTE_FOLDED = _EVERY_BYTE.copy()
_EVERY_BYTE_FOLDED[65:91] = _EVERY_BYTE[97:123]


def hashed_pieces(data: np.ndarray, at: np.ndarray, fold: bool) -> tuple[np.ndarray, np.ndarray]:
    """Cut all rows before each run of blanks and between a letter and punctuation. Gives the
    first byte and the hash of every piece; with ``fold``, A-Z counts as a-z."""
    global _up, _down
    table = _EVERY_BYTE_FOLDED if fold else _EVERY_BYTE
    edges = np.unique(at[at < len(data)])
    begins, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    begin, size = 0, _SEGMENT
    while begin < len(data):
        part = data[begin:begin + size]
        kind = _CLASSES[part]
        cut = np.empty(len(part), bool)
        cut[0] = True
        cut[1:] = (kind[1:] == 1) & (kind[:-1] != 1) | (kind[1:] == 4) & (kind[:-1] == 2)
        low, high = np.searchsorted(edges, [begin, begin + len(part)])
        cut[edges[low:high] - begin] = True
        starts = np.flatnonzero(cut)
        end = len(part)
        if begin + end < len(data):  # the last piece may go on
            if len(starts) == 1:
                size *= 2
                if size >= len(_up):
                    _up = _powers(_BASE, size + 1)
                    _down = _powers(pow(_BASE, -1, 1 << 64), size + 1)
                continue
            end, starts = starts[-1], starts[:-1]
        total = np.zeros(end + 1, np.uint64)
        np.cumsum(table[part[:end]] * _up[:end], out=total[1:])
        total = total[np.append(starts, end)]
        hashes.append(mix((total[1:] - total[:-1]) * _down[starts]))
        begins.append(starts + begin)
        begin += int(end)
        size = _SEGMENT
    return np.concatenate(begins), np.concatenate(hashes)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` words of one text; of a shorter text, that of all its
    words; of none, nothing."""
    if not len(hashes):
        return hashes
    n, size = len(hashes), min(size, len(hashes))
    out = np.full(n - size + 1, np.uint64(size))
    for k in range(size):
        out = out * np.uint64(_BASE) + hashes[k:n - size + 1 + k]
    return mix(out)


def slices(batches: Iterator[pa.RecordBatch], column: str,
           most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text; a longer text comes alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = buffer(batch.column(column))
        begin = 0
        while begin < batch.num_rows:
            end = max(begin + 1, int(np.searchsorted(at, at[begin] + most, "right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end
