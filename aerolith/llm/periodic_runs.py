"""Periodic runs of words in texts: stretches that repeat a passage three times or more in a row.

A text's suffixes are sorted by prefix doubling. Two neighbouring repeats of a passage of p words
that the next word does not prolong are a branching square: two suffixes, p words apart, that
share exactly p words. So the intervals of the suffix array that share p words are searched for
suffixes whose place in the array p words further lies in the same interval but another child.
Only the smaller child of an interval is walked through, which bounds the work by n log n. Every
run ends in one such square; turning the square back word by word finds where the run begins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType

from aerolith.llm.sizing import unused_name
from aerolith.llm.words import pieces

RUNS = ArrayType(StructType().add("start", "long").add("length", "long").add("period", "long"))
STEP = 1 << 20


def prefix_ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """For k = 0, 1, ...: each place's rank by its next 2 ** k symbols, until all ranks differ.

    Equal ranks mean equal symbols. The last symbol of ``symbols`` occurs nowhere else.
    """
    order = np.argsort(symbols)
    key = symbols[order]
    old = np.zeros(len(key), np.int64)
    ranks, width = [np.zeros(len(symbols), np.int32)], 1
    while len(order):
        new = np.flatnonzero(np.diff(key, prepend=-1))
        size = np.diff(new, append=len(key))
        # A group keeps the rank of the one it comes from, plus its distance from that one's start.
        came_from = np.searchsorted(old, old[new])
        rank = np.repeat(old[new] + new - came_from, size)
        ranks[-1][order] = rank
        tied = np.repeat(size > 1, size)
        order, old = order[tied], rank[tied]
        if len(order) == 0:
            break
        key = old * len(symbols) + ranks[-1][order + width]
        by_key = np.argsort(key)
        order, old, key = order[by_key], old[by_key], key[by_key]
        ranks.append(ranks[-1].copy())
        width *= 2
    return ranks


def shared_words(ranks: list[np.ndarray], left: np.ndarray, right: np.ndarray, back: bool = False) -> np.ndarray:
    """How many words from each ``left`` on equal those from ``right`` on; ``back``: that end just before them."""
    total = np.zeros(len(left), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        shift = -total - (1 << k) if back else total
        a, b = left + shift, right + shift
        inside = np.minimum(a, b) >= 0
        total += (inside & (ranks[k][a * inside] == ranks[k][b * inside])) << k
    return total


def child_bounds(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each border k of a suffix array: where the child before it begins and the one after it ends.

    ``shared[k]`` is what suffix k shares with the one before it. Children that share as much
    as their parent are joined in pairs, so that each border has two.
    """
    count = len(shared)
    tables = [shared]
    while 2 << (len(tables) - 1) < count:
        step = 1 << (len(tables) - 1)
        tables.append(np.minimum(tables[-1][:-step], tables[-1][step:]))
    first, last = np.arange(count), np.arange(1, count + 1)
    for k in range(len(tables) - 1, -1, -1):
        step, least = 1 << k, tables[k]
        at = first - step
        first = np.where((at >= 1) & (least[np.maximum(at, 0)] >= shared), at, first)
        at = np.minimum(last, len(least) - 1)
        last = np.where((last + step <= count) & (least[at] > shared), last + step, last)
    # The suffix before a border's first one belongs to the child as well.
    return first - 1, last


def branching_squares(suffixes: np.ndarray, shared: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, period) of the squares whose halves begin suffixes that share just that half."""
    place = np.full(length, -1, np.int64)
    place[suffixes] = np.arange(len(suffixes))
    first, last = child_bounds(shared)
    border = np.flatnonzero(shared > 0)
    left = border - first[border] <= last[border] - border
    low = np.where(left, first[border], border)
    size = np.where(left, border, last[border]) - low
    other_low, other_high = np.where(left, border, first[border]), np.where(left, last[border], border)
    starts, periods = [], []
    ends = np.cumsum(size)
    cuts = np.unique(np.append(np.searchsorted(ends, np.arange(0, ends[-1] if len(ends) else 0, STEP)), len(border)))
    for a, b in zip(cuts[:-1], cuts[1:]):
        row = np.repeat(np.arange(a, b), size[a:b])
        own = suffixes[np.arange(len(row)) + np.repeat(low[a:b] - (ends[a:b] - size[a:b] - (ends[a] - size[a])), size[a:b])]
        depth = shared[border[row]]
        for partner in (own + depth, own - depth):
            inside = (partner >= 0) & (partner < length)
            at = place[partner * inside]
            hit = inside & (at >= other_low[row]) & (at < other_high[row])
            starts.append(np.minimum(own, partner)[hit])
            periods.append(depth[hit])
    empty = [np.empty(0, np.int64)]
    return np.concatenate(empty + starts), np.concatenate(empty + periods)


def find_runs(symbols: np.ndarray, min_words: int = 24, min_repeats: int = 3) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start, then period.

    A run is a stretch with smallest period p, of at least ``min_words`` and ``min_repeats`` * p
    symbols, that neither neighbour prolongs. ``symbols`` are not negative and the last one occurs
    nowhere else. Needs about 8 * log2 of the longest repeat bytes a symbol.
    """
    if min_repeats < 3 or min_words < 3:
        raise ValueError("runs have three repeats and three words at least")
    none = np.empty((0, 3), np.int64)
    if len(symbols) < min_words:
        return none
    ranks = prefix_ranks(symbols)
    # Every stretch of ``width`` words in a run occurs twice, so suffixes far from any such repeat can go.
    level = (min_words // 3).bit_length() - 1
    width = 1 << level
    if level >= len(ranks):
        return none
    twice = np.bincount(ranks[level], minlength=len(symbols))[ranks[level]] > 1
    near = twice.copy()
    near[width - 1 :] |= twice[: len(twice) - width + 1]
    kept = np.flatnonzero(near)
    if len(kept) == 0:
        return none
    suffixes = kept[np.argsort(ranks[-1][kept])]
    shared = np.append(0, shared_words(ranks, suffixes[:-1], suffixes[1:]))
    start, period = branching_squares(suffixes, shared, len(symbols))
    end = start + 2 * period
    start = start - shared_words(ranks, start, start + period, back=True)
    long = end - start >= np.maximum(min_words, min_repeats * period)
    start, end, period = start[long], end[long], period[long]
    # A stretch also has the multiples of its period; the smallest one counts.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    runs = np.stack([start, end - start, period], axis=1)[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeated_words(runs: np.ndarray, count: int) -> np.ndarray:
    """Which of ``count`` words some run holds after its first period."""
    change = np.zeros(count + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) > 0


def collapse_runs(documents: DataFrame, min_words: int = 24, min_repeats: int = 3) -> DataFrame:
    """All columns of ``documents`` with n_words, runs and collapsed_text.

    ``runs`` has start (the number of a word, from 0), length and period of every run of the
    text's words, by start, then period. ``collapsed_text`` keeps each run's first period alone,
    its words joined by one blank. Words are what stands between white space. A null, empty or
    blank text has no words, no runs and an empty collapsed text. Every row is read by itself,
    repeated ones too; an empty table gives no rows. Where ``documents`` already has a column
    of such a name, the new one gets underscores at its end.
    """
    names = [unused_name(documents, c) for c in ("n_words", "runs", "collapsed_text")]

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 1 << 20):
            texts = [(t or "").encode().split() for t in batch.column("text").to_pylist()]
            count = np.array([len(t) for t in texts], np.int64)
            first = np.append(0, np.cumsum(count + 1))
            words = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode()
            # Equal words of two texts differ, and each text's end is a word of its own.
            text = np.repeat(np.arange(len(texts)), count + 1)
            symbols = text * (len(words.dictionary) + 1)
            inside = np.ones(len(symbols), bool)
            inside[first[1:] - 1] = False
            symbols[inside] += words.indices.to_numpy() + 1
            runs = find_runs(symbols, min_words, min_repeats)
            again = repeated_words(runs, len(symbols))
            owner = np.searchsorted(first, runs[:, 0], "right") - 1
            bounds = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
            runs[:, 0] -= first[owner]
            kept = [
                b" ".join(t if not again[a : a + len(t)].any() else [w for w, gone in zip(t, again[a:]) if not gone]).decode()
                for t, a in zip(texts, first.tolist())
            ]
            fields = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(count), pa.ListArray.from_arrays(bounds, fields), pa.array(kept)],
                [*batch.schema.names, *names],
            )

    schema = StructType(list(documents.schema))
    for name, kind in zip(names, ("long", RUNS, "string")):
        schema = schema.add(name, kind)
    return documents.mapInArrow(collapse, schema)
