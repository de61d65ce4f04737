"""Phrases whose words stand together more than their parts suggest, from a weighted word graph.

Nodes of the graph are runs of words one shorter than the longest phrases; each longest phrase
is an edge between the two nodes that overlap in it, weighted by how often it occurs. Only edges
and the ends of pieces of text are counted. What flows out of a node along its edges, and what
ends there, is how often the node's own words occur; the same step gives ever shorter phrases.

A node that passes most of its flow on along one edge is no phrase of its own: it is compacted
into that edge. On unary paths, where all flow goes one way, this leaves the edges alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolith.llm.joins import join_spread
from aerolith.llm.sizing import partitions_for
from aerolith.llm.words import pieces, string_hashes, whole_groups
from aerolith.session import materialize

PACKED = "bucket int, lang string, words int, done boolean, phrases string, times binary"
COUNTED = "lang string, phrase string, words int, a long"
#: Decimals hold the products of counts, which may pass 64 bits.
SCORE = "(1000000BD * cast(a as decimal(16)) * cast(a as decimal(16))) div (cast(l as decimal(19)) * cast(r as decimal(19)))"
SLICE = 4 << 20
# Adding up a partition's phrases takes many times its share of the texts.
PARTITION_TEXT = 8 << 20
END = b"."
# A to Z are lower-cased, and every byte that ends a piece of text becomes the same one.
_READ = bytes(46 if b in b".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b < 91 else b for b in range(256))


def spelled(texts: list[str | None]) -> Iterator[list[bytes]]:
    """The words of all texts in a row, ``END`` after each piece, some megabytes at a time."""
    data = END.join((t or "").encode() for t in texts).translate(_READ) + END
    start = 0
    while start < len(data):
        stop = data.find(END, min(start + SLICE, len(data) - 1)) + 1
        yield data[start:stop].replace(END, b" . ").split()
        start = stop


def count_edges(words: list[bytes], longest: int) -> Iterator[tuple[pa.Array, int, np.ndarray]]:
    """(phrases, words in each, how often): those of ``longest`` words, then what pieces end with, by length."""
    coded = pa.array(words, pa.binary()).dictionary_encode()
    code, kinds = coded.indices.to_numpy().astype(np.int64), len(coded.dictionary)
    end = code == coded.dictionary.index(END).as_py()
    gap = np.flatnonzero(end)
    # How many words the piece has up to each place.
    before = np.arange(len(code)) - np.concatenate([[-1], gap])[np.searchsorted(gap, np.arange(len(code)))] - 1
    for size in range(longest, 0, -1):
        # The last word of each phrase: any, or only those before an end.
        last = np.flatnonzero(~end & (before >= size - 1)) if size == longest else gap[before[gap] >= size] - 1
        number, top = np.zeros(len(last), np.int64), 1
        for k in range(size - 1, -1, -1):
            if top * kinds >= 1 << 62:
                _, number = np.unique(number, return_inverse=True)
                top = len(last)
            number = number * kinds + code[last - k]
            top *= kinds
        order = np.argsort(number)
        new = np.flatnonzero(np.diff(number[order], prepend=-1))
        example = last[order[new]]
        parts = [coded.dictionary.take(pa.array(code[example - k])) for k in range(size - 1, -1, -1)]
        yield pc.binary_join_element_wise(*parts, b" "), size, np.diff(new, append=len(order))


def pack(lang: str, words: int, phrases: pa.Array, times: np.ndarray, buckets: int, done: bool = False) -> pa.RecordBatch:
    """One row for each bucket of hashes that gets any of the phrases."""
    bucket = (string_hashes(phrases) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    lists = pa.ListArray.from_arrays(pa.array(np.append(edges, len(order)), pa.int32()), phrases.take(pa.array(order)))
    sent = np.split(times[order], edges[1:]) if len(edges) else []
    return pa.RecordBatch.from_arrays([
        pa.array(bucket[order[edges]]), pa.repeat(pa.scalar(lang, pa.string()), len(edges)), pa.repeat(pa.scalar(words, pa.int32()), len(edges)),
        pa.repeat(done, len(edges)), pc.binary_join(lists, "\n"), pa.array([t.astype(np.int64).tobytes() for t in sent], pa.binary()),
    ], ["bucket", "lang", "words", "done", "phrases", "times"])


def unpack(rows: pa.Table) -> pa.Table:
    """(phrase, a) of all packed rows; a phrase may come more than once."""
    phrases = pc.split_pattern(rows["phrases"].combine_chunks(), "\n").flatten()
    return pa.table([phrases, np.frombuffer(b"".join(rows["times"].to_pylist()), np.int64)], ["phrase", "a"])


def add_up(counts: pa.Table) -> tuple[pa.Array, np.ndarray]:
    summed = counts.group_by("phrase").aggregate([("a", "sum")]).combine_chunks()
    return summed["phrase"].combine_chunks(), summed["a_sum"].to_numpy()


def count_phrases(documents: DataFrame, longest: int = 3, least: int = 1) -> DataFrame:
    """(lang, phrase, words, a): phrases of up to ``longest`` words that a language's texts have ``least`` times.

    Phrases do not reach across pieces. A null language is ``und``; a null or empty text has no
    words. An empty phrase of 0 words stands for each language, with the number of its words.

    Counts travel packed, by hashes of whole phrases, so that no word or pair of words gathers
    its phrases in one task. Each length takes one shuffle, in which the next longer phrases have
    already been added up.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    # By the texts' size alone: every task sends a row to every bucket.
    buckets = partitions_for(texts, "text", PARTITION_TEXT, texts.sparkSession.sparkContext.defaultParallelism)

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", SLICE):
            for lang in batch.column("lang").unique().to_pylist():
                texts = batch.column("text").filter(pc.equal(batch.column("lang"), lang)).to_pylist()
                for words in spelled(texts):
                    for phrases, size, times in count_edges(words, longest):
                        yield pack(lang, size, phrases.cast(pa.string()), times, buckets)

    def settle(size: int):
        def settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in whole_groups(batches, "bucket"):
                due = pc.equal(table["words"], size)
                for later in table.filter(pc.invert(due)).to_batches():
                    yield pa.RecordBatch.from_arrays(later.columns, later.schema.names)
                for lang in table["lang"].filter(due).unique().to_pylist():
                    phrases, times = add_up(unpack(table.filter(pc.and_(due, pc.equal(table["lang"], lang)))))
                    common = times >= least
                    yield pack(lang, size, phrases.filter(pa.array(common)), times[common], buckets, True)
                    if size == 1:
                        yield pack(lang, 0, pa.array([""]), times.sum(keepdims=True), buckets, True)
                        continue
                    # What flows out of each node along its edges.
                    nodes = pc.replace_substring_regex(phrases, " [^ ]+$", "")
                    yield pack(lang, size - 1, *add_up(pa.table([nodes, times], ["phrase", "a"])), buckets)
            # The worker lives on through other steps, which need the memory.
            del table, due
            pa.default_memory_pool().release_unused()

        return settled

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = pa.Table.from_batches([batch.slice(k, 1)])
                found = unpack(row)
                same = [pa.repeat(row[c][0], len(found)) for c in ("lang", "words")]
                yield pa.RecordBatch.from_arrays(
                    [same[0], found["phrase"].combine_chunks(), same[1], found["a"].combine_chunks()], ["lang", "phrase", "words", "a"]
                )

    packed, done = texts.mapInArrow(edges, PACKED), None
    for size in range(longest, 0, -1):
        dealt = packed.repartitionById(buckets, "bucket").sortWithinPartitions("bucket")
        level = materialize(dealt.mapInArrow(settle(size), PACKED), f"phrases-of-{size}")
        packed, ready = level.where("not done"), level.where("done")
        done = ready if done is None else done.unionByName(ready)
    counted = done.mapInArrow(rows, COUNTED)
    return counted.where("words > 0").unionByName(
        counted.where("words = 0").groupBy("lang", "phrase", "words").agg(F.sum("a").alias("a"))
    )


def score_phrases(documents: DataFrame, longest: int = 3, least: int = 10, absorbed: int = 50) -> DataFrame:
    """Phrases of 2 to ``longest`` words: lang, phrase, a, l, r, n, score, for each language by itself.

    ``a`` is how often the phrase occurs, at least ``least`` times, ``n`` the number of words.
    The phrase is cut in two where 1,000,000 * a * a / (l * r), rounded down, is smallest, at the
    first such cut; ``l`` and ``r`` are how often the parts occur. A phrase is left out if a longer
    one that holds it occurs at least ``absorbed`` % as often. Exact while a * a stays below 10 ** 32.
    A word is what stands between blanks and tabs, pieces end at . , ; : ! ? and line ends, and case
    of A to Z is ignored. Every row counts, repeated ones too; an empty table gives no phrases.
    """
    frequent = materialize(count_phrases(documents, longest, least), "frequent-phrases")
    totals = frequent.where("words = 0").select("lang", F.col("a").alias("n"))
    found = frequent.where("words > 1")

    cuts = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")
    # Both parts of a frequent phrase are frequent too.
    parts = found.select("lang", "phrase", "words", "a", cuts).select(
        "*", F.expr("posexplode(array(substring_index(phrase, ' ', k), substring_index(phrase, ' ', k - words))) as (side, part)"),
    )
    known = frequent.select("lang", F.col("phrase").alias("part"), F.col("a").alias("times"))
    looked_up = join_spread(parts, known, ["lang", "part"])
    sides = looked_up.groupBy("lang", "phrase", "a", "k").agg(
        F.max(F.when(F.col("side") == 0, F.col("times"))).alias("l"), F.max(F.when(F.col("side") == 1, F.col("times"))).alias("r")
    )
    scored = sides.withColumn("score", F.expr(SCORE))
    cut = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    scored = scored.groupBy("lang", "phrase", "a").agg(cut).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    # Each phrase's commonest edge, among those that begin or end with it or hold it inside.
    spans = F.expr(
        "filter(flatten(transform(sequence(1, words), i -> transform(sequence(1, words - i + 1), m ->"
        " struct(m as size, array_join(slice(split(phrase, ' '), i, m), ' ') as inner)))), s -> s.size > 1 and s.size < words)"
    )
    inside = found.where("words > 2").select("lang", "a", F.explode(spans).alias("s"))
    strongest = inside.groupBy("lang", F.col("s.inner").alias("phrase")).agg(F.max("a").alias("longer"))
    kept = scored.join(strongest, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < absorbed * F.col("a"))
    )
    # One row a language.
    return join_spread(kept, totals, ["lang"]).select("lang", "phrase", "a", "l", "r", "n", "score")


def top_phrases(scored: DataFrame, size: int) -> DataFrame:
    """Each language's first ``size`` phrases by score, then count, then the phrase itself, with their rank."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= size)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
