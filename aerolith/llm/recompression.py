"""Names for stretches of text that are equal wherever the text is equal.

Rounds of recompression shorten a text's words: a run of one word becomes one symbol, then
in each round every symbol falls to the left or right side by a bit of its name, and each
left symbol followed by a right one becomes a pair with a name of its own. Names are hashes
of what they stand for, so equal substrings get equal symbols in every document without a
shared dictionary, except near their edges, where a neighbour outside has a say. Each symbol
therefore carries the range of words that decide it.
"""

from __future__ import annotations

import numpy as np

from aerolith.llm.words import mix, ngram_hashes, powers

ROUNDS = 5
_KIND = np.uint64(60)
_RUN, _PAIR = 1, 2
_FAR = np.int64(1) << 40
_BASE = np.uint64(0xD1342543DE82EF95)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


class _Ranges:
    """Hashes of any ranges of words, from running sums."""

    def __init__(self, words: np.ndarray):
        self.sums = np.append(np.uint64(0), np.cumsum(words * powers(_BASE, len(words))))
        self.back = powers(_INVERSE, len(words))

    def hashes(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return mix((self.sums[high] - self.sums[low]) * self.back[low])


def _offer(best: np.ndarray, ranges: _Ranges, kind: int, low: np.ndarray, high: np.ndarray, window: int) -> None:
    """Names each symbol by its kind and all words that decide it, and offers the name to every
    window that holds these words; the highest name stays."""
    fits = (high - low <= window) & (low >= 0) & (high <= len(best) + window - 1)
    low, high = low[fits], high[fits]
    value = (ranges.hashes(low, high) >> np.uint64(4)) | (np.uint64(kind) << _KIND)
    while len(high):
        # Symbols that end the same range of words take turns, so that no two write one window.
        again = np.zeros(len(high), bool)
        again[1:] = high[1:] == high[:-1]
        turn = ~again if again.any() else slice(None)
        start, limit, mine = high[turn] - window, np.minimum(low[turn], len(best) - 1), value[turn]
        for _ in range(window):
            good = np.flatnonzero((start >= 0) & (start <= limit))
            at = start[good]
            best[at] = np.maximum(best[at], mine[good])
            start += 1
        low, high, value = low[again], high[again], value[again]


def window_anchors(words: np.ndarray, bounds: np.ndarray, window: int) -> np.ndarray:
    """For each window of ``window`` words, the highest name of a symbol decided inside it.

    ``bounds`` are the texts' first words; windows across them get a name too and are for the
    caller to leave out. Equal windows get equal names. A window without such a symbol is
    named by its own hash.
    """
    count = len(words) - window + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    best = np.zeros(count, np.uint64)
    edge = np.zeros(len(words) + 1, bool)
    edge[bounds] = True
    # Runs: a single word is decided by its neighbours as well, which must differ.
    new = edge[:-1].copy()
    new[0] = True
    new[1:] |= words[1:] != words[:-1]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(words))
    length = (last - first).astype(np.uint64)
    names = np.where(length > 1, mix(words[first] + length * np.uint64(0xA24BAED4963EE407)), words[first])
    low = np.where(edge[first], -_FAR, first - 1)
    high = np.where(edge[last], _FAR, last + 1)
    text_end = edge[last]
    ranges = _Ranges(words)
    _offer(best, ranges, _RUN, low[length > 1], high[length > 1], window)
    for level in range(2, ROUNDS + 2):
        right = (mix(names ^ np.uint64(level)) & np.uint64(1)).astype(bool)
        pair = np.flatnonzero(~right[:-1] & right[1:] & ~text_end[:-1])
        merged = mix(names[pair] * np.uint64(0x9FB21C651E98DF25) + names[pair + 1] + np.uint64(level))
        # A symbol that stays single was decided by the neighbour it could have joined.
        near_low, near_high = low.copy(), high.copy()
        text_start = np.append(True, text_end[:-1])
        near_low[1:] = np.where(right[1:], np.minimum(low[1:], low[:-1]), low[1:])
        near_low[text_start & right] = -_FAR
        near_high[:-1] = np.where(right[:-1], high[:-1], np.maximum(high[:-1], high[1:]))
        near_high[text_end & ~right] = _FAR
        near_low[pair], near_high[pair] = low[pair], high[pair + 1]
        names[pair] = merged
        text_end[pair] = text_end[pair + 1]
        keep = np.ones(len(names), bool)
        keep[pair + 1] = False
        made = np.zeros(len(names), bool)
        made[pair] = True
        names, low, high, text_end, made = names[keep], near_low[keep], near_high[keep], text_end[keep], made[keep]
        _offer(best, ranges, _PAIR, low[made], high[made], window)
    bare = np.flatnonzero(best == 0)
    if len(bare):
        best[bare] = ngram_hashes(words, window)[bare] >> np.uint64(4)
    return best
