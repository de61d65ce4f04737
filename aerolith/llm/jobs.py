"""Corpus jobs over landed tables: each reads its tables below a folder and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm import (
    decontamination,
    language,
    language_model,
    minhash_join,
    neighbours,
    packing,
    periodic_runs,
    phrases,
    quality,
    substring_dedup,
    token_files,
    url_filter,
    vector_duplicates,
)
from aerolith.session import scratch_path
from aerolith.sources.tables import read_table

#: Hosts and paths that are settled by hand; subdomains follow their host.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
#: Words in host names of sites for adults, gambling, pills, spam and advertising.
BLOCKED_WORDS = ["ads", "adult", "bets", "casino", "pills", "spam"]


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names, which every executor has."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def substring_dedup_digest(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats passages of earlier ones, and a digest of what is left."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    found = substring_dedup.drop_repeated_passages(documents)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages to fetch or skip by their URL."""
    return url_filter.filter_urls(read_table(spark, root, "pages"), URL_RULES, BLOCKED_WORDS)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each stretch of each document lies in the training sequences."""
    return packing.pack_documents(read_table(spark, root, "documents"), tokenizer_file())


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold benchmark passages, and how much of each they are."""
    return decontamination.find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, to watch the index's recall."""
    vectors = read_table(spark, root, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality, as a network fitted to the labelled ones sees it."""
    documents = read_table(spark, root, "documents")
    return quality.score_quality(documents, quality.fit_quality(documents, read_table(spark, root, "labels")))


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log-probability under the corpus's own language models."""
    return language_model.score_texts(read_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, learned from those that name theirs."""
    documents = read_table(spark, root, "documents")
    return language.identify(documents, language.fit_language(documents))


def token_file_digests(spark: SparkSession, root: str) -> DataFrame:
    """Writes the corpus as token files and reads them back: place, length and checksum of each document."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, root, "documents"), path, tokenizer_file())
    return token_files.read_token_digests(spark, path)


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to, and its number of links."""
    return minhash_join.near_duplicates(read_table(spark, root, "documents"))


def periodic_run_digest(documents: DataFrame) -> DataFrame:
    """Per document the number of its periodic runs, the one with most repeats, and digests of all and of what is left.

    Takes doc_id and text. Ties between runs go to the smallest start, then period.
    """
    found = periodic_runs.collapse_runs(documents.select("doc_id", "text"))
    # Exponents are compared as fractions, multiplied out; of equal ones the first run stays.
    best = F.expr("aggregate(runs, get(runs, 0), (a, b) -> if(b.length * a.period > a.length * b.period, b, a))")
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("(1000 * best.length) div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )


def duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The class of nearly parallel vectors, within a label, that each vector belongs to, and whether it stays."""
    vectors = read_table(spark, root, "embeddings")
    return vector_duplicates.near_vectors(vectors).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """Each language's 2,000 phrases of two or three words that stand together most."""
    return phrases.top_phrases(phrases.score_phrases(read_table(spark, root, "documents")), 2000)
