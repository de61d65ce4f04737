"""Language of texts by sparse multinomial logistic regression on character n-grams.

Texts become hashed counts of letter pairs and triples, weighted by how few documents have
them. One weight vector a language is trained example by example with the follow-the-
regularised-leader rule, whose elastic-net penalty keeps most weights at zero; a temperature
fitted on texts set aside makes the probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.llm.samples import fold, held_out, labelled_texts
from aerolith.llm.words import pieces

FEATURES = 1 << 13
_SIZES = (2, 3)
UNKNOWN = "und"


def letter_table() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def counts(texts: list[str | None], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-gram counts of each text's lower-cased letters, and whether it has a letter."""
    whole = [np.frombuffer((t or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32) for t in texts]
    size = np.array([len(w) + 1 for w in whole])
    chars = np.concatenate([part for w in whole for part in (w, np.zeros(1, np.uint32))] or [np.zeros(0, np.uint32)])
    chars = np.where(letters[chars], chars, 0).astype(np.uint32)
    row = np.repeat(np.arange(len(texts)), size)
    spelt = np.bincount(row, chars > 0, len(texts)) > 0
    found = np.zeros(len(texts) * FEATURES)
    for n in _SIZES:
        places = max(len(chars) - n + 1, 0)
        gram, used = np.full(places, n, np.uint32), np.zeros(places, bool)
        for k in range(n):
            gram = gram * np.uint32(0x01000193) + chars[k : k + places]
            used |= chars[k : k + places] > 0
        gram = (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - 13)
        used &= row[:places] == row[n - 1 :][:places]
        found += np.bincount(row[:places][used] * FEATURES + gram[used], minlength=len(found))
    return found.reshape(len(texts), FEATURES), spelt


def document_weights(documents: DataFrame) -> np.ndarray:
    """log((1 + documents) / (1 + documents with it)) for each feature, over all documents."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, seen, rows = letter_table(), np.zeros(FEATURES, np.int64), 0
        for batch in pieces(batches, "text", 1 << 19):
            texts = batch.column("text").to_pylist()
            for low in range(0, len(texts), 256):
                seen += (counts(texts[low : low + 256], letters)[0] > 0).sum(axis=0)
            rows += len(texts)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(np.arange(FEATURES), -1)), pa.array(np.append(seen, rows))], ["feature", "n"])

    each = documents.select("text").mapInArrow(tally, "feature long, n long")
    total = dict(each.groupBy("feature").agg(F.sum("n").alias("n")).toArrow().to_pandas().itertuples(index=False))
    return np.log((1 + total.get(-1, 0)) / (1 + np.array([total.get(k, 0) for k in range(FEATURES)], float)))


@dataclass
class LanguageModel:
    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, found: np.ndarray) -> np.ndarray:
        tf = np.log1p(found) * self.rarity
        return tf / np.maximum(np.linalg.norm(tf, axis=1, keepdims=True), 1e-12)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return softmax(features @ self.weights / self.temperature)


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(
    rows: list[tuple[str, str]], rarity: np.ndarray, epochs: int = 2, alpha: float = 2.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1
) -> LanguageModel:
    """Follow-the-regularised-leader over four fifths of the rows, the temperature over the rest."""
    languages = sorted({label for _, label in rows})
    model = LanguageModel(languages, rarity, np.zeros((FEATURES, len(languages))))
    if not rows:
        return model
    letters = letter_table()
    cut = max(len(rows) * 4 // 5, 1)
    truth = np.array([languages.index(label) for _, label in rows])
    features = np.concatenate([
        model.features(counts([t for t, _ in rows[k : k + 256]], letters)[0]).astype(np.float32) for k in range(0, len(rows), 256)
    ])
    pull, squares = np.zeros_like(model.weights), np.zeros_like(model.weights)
    for epoch in range(epochs):
        for k in np.random.default_rng(epoch).permutation(cut):
            at = np.flatnonzero(features[k])
            x, z, n = features[k, at].astype(float), pull[at], squares[at]
            w = -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2) * (np.abs(z) > l1)
            error = softmax(x @ w)
            error[truth[k]] -= 1
            grad = x[:, None] * error
            pull[at] += grad - (np.sqrt(n + grad**2) - np.sqrt(n)) / alpha * w
            squares[at] += grad**2
    model.weights = -(pull - np.sign(pull) * l1) / ((beta + np.sqrt(squares)) / alpha + l2) * (np.abs(pull) > l1)
    aside = slice(cut, None) if cut < len(rows) else slice(None)
    raw, right = features[aside] @ model.weights, truth[aside]
    loss = {t: -np.log(softmax(raw / t)[np.arange(len(right)), right] + 1e-12).mean() for t in np.geomspace(0.2, 10, 60)}
    model.temperature = float(min(loss, key=loss.get))
    return model


def fit_language(documents: DataFrame, rows: int = 4000, text_bytes: int = 1 << 16) -> LanguageModel:
    """A model fitted to ``lang`` on up to ``rows`` texts that are not held out.

    How rare features are is counted over all texts that have a language and are not held out.
    """
    labels = documents.select("doc_id", F.col("lang").alias("label"))
    learned = documents.where(F.col("lang").isNotNull() & (fold(F.col("doc_id"), 5) != 0))
    return train(labelled_texts(documents, labels, rows, text_bytes), document_weights(learned))


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document: doc_id, held_out, lang_pred, score (the language's probability).

    A null text and one without a letter is ``und`` with score 0, as is every text if no
    language was learned. Only the text is looked at.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in pieces(batches, "text", 1 << 19):
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                found, spelt = counts(part.column("text").to_pylist(), letters)
                best, sure = np.full(len(spelt), -1), np.zeros(len(spelt))
                if model.languages:
                    chances = model.probabilities(model.features(found))
                    best, sure = np.where(spelt, chances.argmax(axis=1), -1), np.where(spelt, chances.max(axis=1), 0.0)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names[best], pa.string()), pa.array(sure)], ["doc_id", "lang_pred", "score"])

    judged = documents.select("doc_id", "text").mapInArrow(judge, "doc_id long, lang_pred string, score double")
    return judged.select("doc_id", held_out(F.col("doc_id"), 5).alias("held_out"), "lang_pred", "score")
