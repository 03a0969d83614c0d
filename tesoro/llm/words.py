"""Vectorised word hashing over Arrow string batches.

Words are maximal runs of word bytes; ``A-Z`` count as ``a-z``. Each word gets
a 64-bit hash from prefix sums of a polynomial over the batch's UTF-8 bytes, so
the cost is a few NumPy passes however many words there are. Equal words have
equal hashes in every task and on every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_U64 = np.uint64


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection), so that every bit depends on every input bit."""
    x = np.asarray(values, _U64).copy()
    x ^= x >> _U64(30)
    x *= _U64(0xBF58476D1CE4E5B9)
    x ^= x >> _U64(27)
    x *= _U64(0x94D049BB133111EB)
    x ^= x >> _U64(31)
    return x


def _fold() -> np.ndarray:
    fold = np.arange(256)
    fold[65:91] += 32
    return fold


#: A random-looking value for each byte, the same for both cases of a letter.
_BYTE_VALUES = mix((_fold() + 1).astype(_U64) * _U64(_BASE))
#: Odd factors that make a shingle's hash depend on the order of its words.
_PLACES = mix(np.arange(1, 65, dtype=_U64)) | _U64(1)


def _separators(codes: list[int]) -> np.ndarray:
    table = np.ones(256, bool)
    table[codes] = False
    return table


#: Words end at ASCII white space.
SPACED = _separators([9, 10, 11, 12, 13, 32])
#: Words are ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = _separators([c for c in range(128) if not chr(c).isalnum()])


class _Powers:
    """Powers of the polynomial's base and of its inverse, grown on demand."""

    up = np.ones(1, _U64)
    down = np.ones(1, _U64)

    @classmethod
    def reach(cls, n: int) -> None:
        if len(cls.up) < n:
            n = 1 << (n - 1).bit_length()
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                powers = np.full(n, base, _U64)
                powers[0] = 1
                setattr(cls, name, np.multiply.accumulate(powers))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and each text's offsets in them; null reads as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    where = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[where[0] : where[-1]] if data and len(texts) else np.zeros(0, np.uint8)
    return raw, where - where[0] if len(where) else np.zeros(1, np.int64)


def _blocks(raw: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Iterator[tuple[int, int]]:
    """Spans of about BLOCK_BYTES that end at a text's end or after a separator."""
    at = 0
    while at < len(raw):
        step = BLOCK_BYTES
        while True:
            end = min(at + step, len(raw))
            if end == len(raw):
                break
            cut = int(offsets[np.searchsorted(offsets, end, "right") - 1])
            if cut <= at:
                gaps = np.flatnonzero(~table[raw[at:end]])
                cut = at + int(gaps[-1]) + 1 if len(gaps) else at
            if cut > at:
                end = cut
                break
            step *= 2
        yield at, end
        at = end


def hash_words(texts: pa.Array, table: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words of each text."""
    raw, offsets = text_bytes(texts)
    hashes, starts = [], []
    for at, end in _blocks(raw, offsets, table):
        data = raw[at:end]
        _Powers.reach(len(data) + 1)
        inside = table[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        edges = offsets[np.searchsorted(offsets, at, "right") : np.searchsorted(offsets, end)] - at
        first[edges] = inside[edges]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        last[edges - 1] = inside[edges - 1]
        start, stop = np.flatnonzero(first), np.flatnonzero(last)
        sums = np.zeros(len(data) + 1, _U64)
        np.cumsum(_BYTE_VALUES[data] * _Powers.up[: len(data)], out=sums[1:])
        hashes.append(mix((sums[stop + 1] - sums[start]) * _Powers.down[start]))
        starts.append(start + at)
    if not hashes:
        return np.zeros(0, _U64), np.zeros(len(texts), np.int64)
    places = np.searchsorted(np.concatenate(starts), offsets)
    return np.concatenate(hashes), np.diff(places)


def shingles(hashes: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and how many each text has.

    A text with fewer words, but at least one, has its whole sequence as its only shingle.
    """
    total = len(hashes)
    if not total:
        return hashes, np.zeros(len(counts), np.int64)
    first = np.cumsum(counts) - counts
    place = np.arange(total) - np.repeat(first, counts)
    runs = hashes * _PLACES[0]
    for j in range(1, width):
        runs[: total - j] += hashes[j:] * _PLACES[j]
    whole = place + width <= np.repeat(counts, counts)
    for n in range(1, width):
        short = first[counts == n]
        runs[short] = _PLACES[-n]
        for j in range(n):
            runs[short] += hashes[short + j] * _PLACES[j]
        whole[short] = True
    return mix(runs[whole]), np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)


def per_text(values: np.ndarray, counts: np.ndarray) -> Iterator[np.ndarray]:
    """Each text's part of ``values``."""
    ends = np.cumsum(counts)
    for end, n in zip(ends.tolist(), counts.tolist()):
        yield values[end - n : end]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into parts with about ``most_bytes`` of text, and at least one row each."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = int(sizes[at - 1]) if at else 0
            end = max(at + 1, int(np.searchsorted(sizes, before + most_bytes, "right")))
            yield batch.slice(at, end - at)
            at = end
