"""Text quality by a small convolutional network over bytes, trained and run in numpy.

Filters slide over every text from end to end. Their rectified responses are averaged within
overlapping chunks, each filter's strongest chunk stands for the text, and a logistic layer
turns those maxima into one probability, so a spoilt stretch counts wherever it lies. Each
byte comes with a mark that says whether its word repeats the word before it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.llm.samples import held_out, labelled_texts
from aerolith.llm.words import pieces, text_bytes, word_hashes, word_starts

WIDTH, STRIDE, HALF = 8, 4, 256
_PAD = 0
#: Padding, every byte value, and every byte value within a repeated word.
SYMBOLS = 1 + 2 * 256


@dataclass
class Network:
    filters: np.ndarray  # (place in filter, symbol, filter)
    bias: np.ndarray
    weights: np.ndarray
    offset: float

    def parts(self) -> list[np.ndarray]:
        return [self.filters, self.bias, self.weights, np.array([self.offset])]


def symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' symbols, each text padded to whole half chunks, and their first half chunks."""
    data, bounds = text_bytes(texts)
    hashes, firsts = word_hashes(texts)
    _, starts = word_starts(data, bounds)
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    again[firsts[firsts < len(hashes)]] = False
    # Marks change where words begin, and end with each text.
    edges = np.append(bounds[:-1], starts)
    order = np.argsort(edges, kind="stable")
    marks = np.append(np.zeros(len(bounds) - 1, np.uint16), again.astype(np.uint16))[order]
    own = np.uint16(1) + data + np.uint16(256) * np.repeat(marks, np.diff(np.append(edges[order], len(data))))
    size = np.diff(bounds)
    halves = np.maximum(-(-size // HALF), 1)
    first = np.append(0, np.cumsum(halves))
    out = np.zeros(int(first[-1]) * HALF + WIDTH, np.uint16)
    out[np.arange(len(data)) + np.repeat(first[:-1] * HALF - bounds[:-1], size)] = own
    return out, first


def responses(net: Network, text: np.ndarray) -> np.ndarray:
    """Rectified filter responses at every ``STRIDE`` bytes; none where only padding follows."""
    places = (len(text) - WIDTH) // STRIDE
    total = np.tile(net.bias, (places, 1))
    for k in range(WIDTH):
        total += net.filters[k].take(text[k : k + places * STRIDE : STRIDE], axis=0)
    np.maximum(total, 0, out=total)
    total[text[: places * STRIDE : STRIDE] == _PAD] = 0
    return total


def chunk_means(net: Network, text: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean responses of each chunk (a half and the next one of the same text), and their sizes."""
    heard = responses(net, text)
    sums = heard.reshape(-1, HALF // STRIDE, heard.shape[1]).sum(axis=1)
    count = (text[: len(sums) * HALF : STRIDE] != _PAD).reshape(-1, HALF // STRIDE).sum(axis=1)
    joined = np.ones(len(sums), bool)
    joined[first[1:] - 1] = False
    size = count + np.append(count[1:], 0) * joined
    sums[:-1] += sums[1:] * joined[:-1, None]
    return sums / np.maximum(size, 1)[:, None], size, heard


def score(net: Network, texts: pa.Array) -> np.ndarray:
    text, first = symbols(texts)
    means, _, _ = chunk_means(net, text, first)
    strongest = np.maximum.reduceat(means, first[:-1], axis=0)
    return 1 / (1 + np.exp(-np.clip(strongest @ net.weights + net.offset, -30, 30)))


def gradients(net: Network, rows: list[tuple[str, int]]) -> list[np.ndarray]:
    """Slopes of the mean log loss over ``rows`` of text and label, for each of the network's parts."""
    truth = np.array([label for _, label in rows], float)
    text, first = symbols(pa.array([t for t, _ in rows], pa.string()))
    means, size, heard = chunk_means(net, text, first)
    best = np.stack([a + means[a:b].argmax(axis=0) for a, b in zip(first[:-1], first[1:])])
    strongest = np.take_along_axis(means, best, axis=0)
    guess = 1 / (1 + np.exp(-np.clip(strongest @ net.weights + net.offset, -30, 30)))
    slope = (guess - truth) / len(rows)
    filters = len(net.bias)
    grads = [np.zeros_like(net.filters, np.float64), np.zeros(filters), strongest.T @ slope, np.array([slope.sum()])]
    places = np.arange(2 * HALF // STRIDE)
    last = first[1:][:, None] * (HALF // STRIDE)
    for f in range(filters):
        at = best[:, f : f + 1] * (HALF // STRIDE) + places
        inside = at < last
        pull = np.broadcast_to((slope * net.weights[f] / np.maximum(size[best[:, f]], 1))[:, None], at.shape)[inside]
        at = at[inside]
        pull = pull * (heard[at, f] > 0)
        grads[1][f] = pull.sum()
        for k in range(WIDTH):
            grads[0][k, :, f] = np.bincount(text[at * STRIDE + k], pull, SYMBOLS)
    return grads


def train(rows: list[tuple[str, int]], filters: int = 12, steps: int = 1000, batch: int = 48, rate: float = 0.01) -> Network:
    """Adam on the log loss; a text's gradient reaches each filter through its strongest chunk."""
    rng = np.random.default_rng(5)
    net = Network(
        rng.normal(0, 0.3, (WIDTH, SYMBOLS, filters)).astype(np.float32), np.zeros(filters, np.float32),
        rng.normal(0, 0.5, filters).astype(np.float32), 0.0,
    )
    state = [(np.zeros_like(p, np.float64), np.zeros_like(p, np.float64)) for p in net.parts()]
    if len({label for _, label in rows}) < 2:
        return net
    turns = -(-steps * batch // len(rows))
    order = np.concatenate([rng.permutation(len(rows)) for _ in range(turns)])
    for step in range(1, steps + 1):
        part = [rows[k] for k in order[(step - 1) * batch : step * batch]]
        grads = gradients(net, part)
        moved = []
        for value, grad, (mean, square) in zip(net.parts(), grads, state):
            mean += 0.1 * (grad - mean)
            square += 0.001 * (grad**2 - square)
            pace = rate * (1 - (step - 1) / steps) / (1 - 0.9**step) * np.sqrt(1 - 0.999**step)
            moved.append((value - pace * mean / (np.sqrt(square) + 1e-8)).astype(np.float32))
        net = Network(*moved[:3], float(moved[3][0]))
    return net


def fit_quality(documents: DataFrame, labels: DataFrame, rows: int = 4000, text_bytes: int = 1 << 16) -> Network:
    """A network fitted to ``labels.quality`` on up to ``rows`` labelled texts that are not held out."""
    wanted = labels.select("doc_id", F.col("quality").alias("label"))
    return train(labelled_texts(documents, wanted, rows, text_bytes))


def score_quality(documents: DataFrame, net: Network, threshold: float = 0.3) -> DataFrame:
    """Per document: doc_id, held_out, score (nearer 1 is better), predicted (1 from ``threshold``).

    Null and empty texts get the score of a text in which no filter responds. Every row is
    judged by its text alone.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 1 << 20):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(score(net, batch.column("text")).astype(np.float64))], ["doc_id", "score"]
            )

    scored = documents.select("doc_id", "text").mapInArrow(judge, "doc_id long, score double")
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(F.col("doc_id"), 5).alias("held_out"), "score", predicted)


def keep_good(documents: DataFrame, net: Network, threshold: float = 0.3) -> DataFrame:
    """The rows, with all their columns, whose text scores at least ``threshold``."""
    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 1 << 20):
            yield batch.filter(pa.array(score(net, batch.column("text")) >= threshold))

    return documents.mapInArrow(sift, documents.schema)
