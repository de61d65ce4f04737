"""Token ids of whole texts by a byte-level BPE tokenizer file, with each distinct word encoded once.

The tokenizer cuts a text before every single blank that precedes a word, whatever stands
around it, so ids of a text are the ids of its blank-led words in a row. Texts with a blank
before other white space or at their end, or with a token that the file adds to its
vocabulary, are encoded in one go.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aerolith.llm.words import string_hashes

_WIDE_BLANK = re.compile(r" (?:\s|\Z)")
_AT_ONCE = 1 << 17  # characters; the tokenizer needs some hundred bytes for each token that it has in hand


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every range, in a row."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class WordEncoder:
    """Encodes batches of texts; keeps the ids of up to ``keep`` words between batches.

    Kept words are known by their 64-bit hash, which takes a tenth of the memory of a dictionary.
    """

    def __init__(self, tokenizer_file: str, keep: int = 1_000_000):
        # Tasks already use all cores; the tokenizer's own threads would only contend with them.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.keep = keep
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.entry = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.ids = np.empty(1 << 20, np.uint32)
        self.used = 0
        self.starts = np.zeros(1 << 18, np.int64)
        self.entries = 0

    def _add(self, texts: list[str]) -> np.ndarray:
        """Stores the ids of each text, a few at a time; returns the entries' numbers."""
        share = np.cumsum(np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))) // _AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(share)) + 1).tolist(), len(texts)]
        return np.concatenate([np.empty(0, np.int64), *[self._store(texts[a:b]) for a, b in zip(cuts, cuts[1:])]])

    def _store(self, texts: list[str]) -> np.ndarray:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        total = int(lengths.sum())
        if self.used + total > len(self.ids):
            self.ids = np.append(self.ids, np.empty(max(total, len(self.ids)), np.uint32))
        if self.entries + len(texts) + 1 > len(self.starts):
            self.starts = np.append(self.starts, np.zeros(max(len(texts) + 1, len(self.starts)), np.int64))
        self.ids[self.used : self.used + total] = np.fromiter(chain.from_iterable(found), np.uint32, total)
        first = self.entries
        self.entries += len(texts)
        self.starts[first + 1 : self.entries + 1] = self.used + np.cumsum(lengths)
        self.used += total
        return np.arange(first, self.entries)

    def _words(self, words: pa.Array) -> np.ndarray:
        hashes = string_hashes(words)
        place = np.searchsorted(self.hashes, hashes)
        new = np.append(self.hashes, np.uint64(0))[place] != hashes
        new |= place == len(self.hashes)
        out = np.append(self.entry, 0)[place]
        if new.any():
            out[new] = self._add([" " + w for w in words.filter(pa.array(new)).to_pylist()])
            order = np.argsort(hashes[new])
            self.entry = np.insert(self.entry, place[new][order], out[new][order])
            self.hashes = np.insert(self.hashes, place[new][order], hashes[new][order])
        return out

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, ``end_id`` after each text, and where each text's ids begin."""
        if len(self.hashes) > self.keep:
            self._forget()
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = texts.to_pylist()
        odd = [_WIDE_BLANK.search(t) is not None or any(a in t for a in self.added) for t in whole]
        split = pc.split_pattern(pc.if_else(pa.array(odd, pa.bool_()), "", texts), " ")
        words = split.flatten().dictionary_encode()
        bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
        heads = self._add([t if o else t.partition(" ")[0] for t, o in zip(whole, odd)])
        kinds = self._words(words.dictionary)
        entry = kinds[words.indices.to_numpy()]
        entry[bounds[:-1]] = heads
        lengths = self.starts[entry + 1] - self.starts[entry]
        ends = np.append(0, np.cumsum(lengths))[bounds[1:]]
        out = np.empty(len(whole) + int(lengths.sum()), np.uint32)
        stops = ends + np.arange(len(whole))
        body = np.ones(len(out), bool)
        body[stops] = False
        out[body] = self.ids[ragged(self.starts[entry], lengths)]
        out[stops] = end_id
        return out, np.append(0, stops + 1)
