"""Vectorised words of Arrow text batches: boundaries, 64-bit word hashes, n-gram hashes.

A word is a run of bytes other than blank, tab, newline, vertical tab, form feed and
carriage return. Work runs over slices of bounded size, so a batch of long texts needs no
more memory than its own bytes and eight bytes a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
BATCH_BYTES = 4 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _FOLDED[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins (one more than texts)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_starts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes belong to words, and where words begin; a text's end also ends its last word."""
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    first[edges] |= inside[edges]
    return inside, np.flatnonzero(first)


def word_hashes(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of all texts, in order, and where each text's words begin."""
    data, bounds = text_bytes(texts)
    codes = _FOLDED if fold_case else _CODES
    inside, starts = word_starts(data, bounds)
    return _hash_parts(data, starts, inside, codes), np.searchsorted(starts, bounds)


def string_hashes(strings: pa.Array) -> np.ndarray:
    """A hash of each whole string."""
    data, bounds = text_bytes(strings)
    out = np.zeros(len(strings), np.uint64)
    some = np.diff(bounds) > 0
    out[some] = _hash_parts(data, bounds[:-1][some], np.ones(len(data), bool), _CODES)
    return out


def _hash_parts(data: np.ndarray, starts: np.ndarray, inside: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """A hash of the bytes ``inside`` words from each start to the next."""
    out = np.empty(len(starts), np.uint64)
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(data), SLICE_BYTES)), len(starts)))
    for a, b in zip(cuts[:-1], cuts[1:]):
        lo, hi = starts[a], starts[b] if b < len(starts) else len(data)
        begin = starts[a:b] - lo
        place = np.arange(hi - lo) - np.repeat(begin, np.diff(np.append(begin, hi - lo)))
        terms = codes[data[lo:hi]] * powers(_STEP, int(place.max()) + 1)[place]
        terms *= inside[lo:hi]
        out[a:b] = np.add.reduceat(terms, begin)
    return mix(out)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """For each place with n words from there on, a hash of them in order."""
    count = max(len(words) - n + 1, 0)
    total = np.zeros(count, np.uint64)
    for k, factor in enumerate(powers(np.uint64(0xD6E8FEB86659FD93), n)):
        total += words[k : k + count] * factor
    return mix(total)


def pieces(batches: Iterator[pa.RecordBatch], column: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts hold about ``limit`` bytes, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes) // limit
        cuts = np.append(np.flatnonzero(np.diff(group, prepend=-1)), len(group))
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(a, b - a)


def whole_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Rows sorted by ``column`` in tables that never cut a value's rows apart."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        values = batch.column(column).to_numpy()
        edges = np.flatnonzero(np.diff(values)) + 1
        if held and len(values) and held[-1].column(column)[-1].as_py() != values[0]:
            edges = np.append(0, edges)
        if len(edges):
            yield pa.Table.from_batches([*held, batch.slice(0, edges[-1])], batch.schema)
            held = []
            batch = batch.slice(edges[-1])
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)
