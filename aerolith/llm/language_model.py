"""Log-probability of texts under prediction by partial matching, beside a word-count baseline.

The model reads a text's lower-cased words, one blank between them and an end after the last,
byte by byte. All contexts up to five bytes long that training texts hold are counted with what
followed them. The longest context predicts a byte it has seen; otherwise it escapes to the
next shorter one, which no longer counts the bytes already ruled out.

The counts stay in Spark. Partitions of contexts with the same nearest bytes work out the
probability of every byte that any text has after its context. Texts travel in pieces: each
asks buckets of hashes for the probabilities of its distinct contexts and gets them back.

The baseline needs the count of each word over all training texts. Words go to buckets in the
same way, and each text's share of the sum travels back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.llm.samples import fold, held_out
from aerolith.llm.sizing import partitions_for
from aerolith.llm.words import mix, pieces, text_bytes, word_hashes, word_starts
from aerolith.session import materialize

ORDER = 5
BITS = 8
SYMBOLS = 1 << BITS  # byte values; 0 is the end of a text
NEAR = 2  # there are few contexts this short in any corpus, so all tasks can have them all
PIECE_BYTES = 4 << 20
# Text whose words and contexts one task looks up at once; it needs some ten times as much memory.
BUCKET_BYTES = 16 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_READ = np.arange(256, dtype=np.uint8)
_READ[65:91] += 32
_READ[0] = 1
_READ[_SPACE] = 32
PACKED = "piece long, doc_id array<long>, learned array<boolean>, text array<string>"
ASKED = "bucket int, piece long, code binary, chance binary"
SENT = "bucket int, piece long, word binary, uses binary, text binary, times binary, learned binary"
SUMS = "piece long, text binary, sums binary, known binary, words long, kinds long"


def spelling(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes that the model reads, ``ORDER`` ends before each text and one after it, and the texts' bounds.

    The end of a text is byte 0, which as white space between words never remains in a text;
    a byte 0 inside a word reads as 1.
    """
    data, bounds = text_bytes(texts)
    space = _SPACE[data]
    # Of the white space after a word the first byte stays, as a blank, unless no word follows.
    keep = ~space
    keep[1:] |= ~space[:-1]
    starts = bounds[:-1][np.diff(bounds) > 0]
    keep[starts] = ~space[starts]
    kept = _READ[data[keep]]
    size = np.add.reduceat(keep, starts, dtype=np.int64) if len(starts) else np.empty(0, np.int64)
    last = np.cumsum(size)[size > 0] - 1
    last = last[kept[last] == 32]
    each = np.zeros(len(texts), np.int64)
    each[np.diff(bounds) > 0] = size
    each -= np.bincount(np.searchsorted(np.cumsum(each), last, "right"), minlength=len(texts))
    first = np.append(0, np.cumsum(each + ORDER + 1))
    letters = np.ones(first[-1], bool)
    letters[(first[:-1, None] + np.arange(ORDER)).reshape(-1)] = False
    letters[first[1:] - 1] = False
    out = np.zeros(first[-1], np.uint8)
    out[letters] = np.delete(kept, last)
    return out, first


def contexts(read: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each byte after the leading ends: the bytes before it and its own, as one number."""
    count = max(len(read) - ORDER, 0)
    code = np.zeros(count, np.int64)
    for k in range(ORDER + 1):
        code <<= BITS
        code |= read[k : k + count]
    keep = np.ones(count, bool)
    keep[(first[1:-1, None] - ORDER + np.arange(ORDER)).reshape(-1)] = False
    return code[keep]


def add_up(codes: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in order, and the sum of each one's times."""
    order = np.argsort(codes)
    codes = codes[order]
    new = np.flatnonzero(np.diff(codes, prepend=-1))
    return codes[new], np.add.reduceat(times[order], new) if len(new) else times


def count_up(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in order, and how often each occurs."""
    codes = np.sort(codes)
    new = np.flatnonzero(np.diff(codes, prepend=-1))
    return codes[new], np.diff(new, append=len(codes))


def distinct(codes: np.ndarray) -> np.ndarray:
    """The different codes in order; for many codes much faster than ``np.unique``."""
    codes = np.sort(codes)
    return codes[np.flatnonzero(np.diff(codes, prepend=-1))]


def places(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted number stands in the ordered ``keys``; their length if it does not."""
    at = np.searchsorted(keys, wanted)
    at[np.append(keys, -1)[at] != wanted] = len(keys)
    return at


def follow_escapes(codes: np.ndarray, times: np.ndarray, near: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """log10 of the probability of each code's last byte after the bytes before it.

    ``codes`` are distinct, with how often training texts have them, and complete for the
    nearest ``NEAR + 1`` context bytes that occur; ``near`` has the counts of all codes with
    ``NEAR`` context bytes. A context that saw n bytes of d kinds, those ruled out aside, gives
    a kind its count of n + d parts and the escape d. What no context saw is shared evenly.

    A shorter context has seen all that a longer one has, so what is ruled out in it is just
    what the next longer one saw.
    """
    chance = np.zeros(len(codes))
    todo, left = np.arange(len(codes)), np.ones(len(codes))
    known, count = add_up(codes[times > 0], times[times > 0])
    # Of the next longer contexts: their codes, each one's context, and the kinds a context saw.
    longer, owner, ruled = known[:0], known[:0], np.zeros(1, np.int64)
    held = np.zeros(len(codes), np.int64)
    for length in range(ORDER, -1, -1):
        mask = (1 << BITS * (length + 1)) - 1
        if length == NEAR:
            known, count = near
        elif length < ORDER:
            known, count = add_up(known & mask, count)
        # Known codes are in order, and so are their contexts.
        found, kinds = count_up(known >> BITS)
        row = np.repeat(np.arange(len(found)), kinds)
        kinds, total = np.append(kinds, 0), np.bincount(row, count, len(found) + 1)
        count_or_0 = np.append(count, 0)
        ruled_times = np.bincount(owner, count_or_0[places(known, longer & mask)], len(ruled))
        part = codes[todo] & mask
        here = places(found, part >> BITS)
        new = kinds[here] - ruled[held]
        # With nothing left to escape to, the kinds share everything.
        escape = new * (SYMBOLS - ruled[held] > new)
        parts = np.maximum(total[here] - ruled_times[held] + escape, 1)
        own = count_or_0[places(known, part)]
        chance[todo] = left * own / parts
        miss = own == 0
        left = (left * np.where(new > 0, escape / parts, 1))[miss]
        todo, held = todo[miss], here[miss]
        longer, owner, ruled = known, row, kinds
    chance[todo] = left / np.maximum(SYMBOLS - ruled[held], 1)
    return np.log10(np.maximum(chance, 1e-300)).astype(np.float32)


def to_bytes(numbers: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second ones and so on, which compresses far better."""
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def from_bytes(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).reshape(-1)


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts about a megabyte at a time, as each byte's context takes eight."""
    for part in pieces([pa.RecordBatch.from_arrays([texts], ["text"])], "text", 1 << 20):
        yield part.column("text")


def all_contexts(texts: pa.Array) -> np.ndarray:
    return distinct(np.concatenate([distinct(contexts(*spelling(part))) for part in slices(texts)]))


def add_chances(texts: pa.Array, kinds: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Each text's sum of its contexts' log-probabilities; ``kinds`` are in order."""
    read, first = spelling(texts)
    codes = contexts(read, first)
    cost = np.empty(len(codes))
    # A code leaves 16 bits free for its place, and whole numbers sort much faster than places by codes.
    for k in range(0, len(codes), 1 << 16):
        part = codes[k : k + (1 << 16)] << 16
        part = np.sort(part.view(np.uint64) | np.arange(len(part), dtype=np.uint64))
        place, code = (part & np.uint64(0xFFFF)).astype(np.int64), (part >> np.uint64(16)).view(np.int64)
        new = np.diff(code, prepend=-1) > 0
        cost[k + place] = chance[np.searchsorted(kinds, code[new])][np.cumsum(new) - 1]
    return np.add.reduceat(cost, first[:-1] - ORDER * np.arange(len(texts)))


def by_bucket(hashes: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket that gets any of the hashes, and the places of those in order."""
    bucket = (hashes >> np.uint64(33)).astype(np.int64) % buckets
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(edges)).tolist():
        yield b, order[edges[b] : edges[b + 1]]


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbered pieces of about ``PIECE_BYTES`` of text, one a row."""
    piece = TaskContext.get().partitionId() << 32
    for batch in pieces(batches, "text", PIECE_BYTES):
        lists = [pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(c)) for c in ("doc_id", "learned", "text")]
        yield pa.RecordBatch.from_arrays([pa.array([piece], pa.int64()), *lists], ["piece", "doc_id", "learned", "text"])
        piece += 1


def count_contexts(packed: DataFrame, held: int = 1 << 20) -> DataFrame:
    """(code, n): each context and byte of any text, and how often learned texts have them.

    ``held`` is about how many of them a counting task keeps in memory.
    """
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [(np.empty(0, np.int64), np.empty(0, np.int64))], 0
        for batch in batches:
            for learned, text in zip(batch.column("learned"), batch.column("text")):
                taught = np.asarray(learned.values.to_numpy(zero_copy_only=False), bool)
                for use in (True, False):
                    for part in slices(text.values.filter(pa.array(taught == use))):
                        new, seen = count_up(contexts(*spelling(part)))
                        parts.append((new, seen * use))
                        size += len(new)
                        # Adding up a few slices at once sorts what is held less often.
                        if size > held:
                            parts = [add_up(*map(np.concatenate, zip(*parts)))]
                            size = len(parts[0][0])
                        # Partial counts leave the task once there are many; Spark adds them up.
                        if len(parts) == 1 and size > held:
                            yield pa.RecordBatch.from_arrays([*map(pa.array, parts[0])], ["code", "n"])
                            parts, size = [(np.empty(0, np.int64), np.empty(0, np.int64))], 0
        codes, times = add_up(*map(np.concatenate, zip(*parts)))
        yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(times)], ["code", "n"])

    counted = packed.select("learned", "text").mapInArrow(tally, "code long, n long")
    return materialize(counted.groupBy("code").agg(F.sum("n").alias("n")), "byte-contexts")


def context_chances(counts: DataFrame, buckets: int) -> DataFrame:
    """Rows of ``ASKED`` without a piece: the log-probability of every code, packed by bucket."""
    short = F.col("code").bitwiseAND((1 << BITS * (NEAR + 1)) - 1).alias("code")
    table = counts.where("n > 0").groupBy(short).agg(F.sum("n").alias("n")).orderBy("code").toArrow()
    near = table["code"].to_numpy(), table["n"].to_numpy()

    def work_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column("code").to_numpy(), b.column("n").to_numpy()) for b in batches]
        if not parts:
            return
        codes, times = (np.concatenate(p) for p in zip(*parts))
        chance = follow_escapes(codes, times, near)
        for b, part in by_bucket(mix(codes.astype(np.uint64)), buckets):
            row = {"bucket": b, "code": to_bytes(codes[part]), "chance": to_bytes(chance[part])}
            yield pa.RecordBatch.from_pylist([row], schema=schema)

    schema = arrow_schema(ASKED)
    nearest = F.shiftright("code", BITS).bitwiseAND((1 << BITS * (NEAR + 1)) - 1)
    return counts.repartition(4 * buckets, nearest).mapInArrow(work_out, ASKED)


def ask_chances(packed: DataFrame, buckets: int) -> DataFrame:
    """(piece, bucket, chance): log-probabilities of each piece's distinct contexts, in their order by bucket."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, texts in zip(batch.column("piece").to_pylist(), batch.column("text")):
                codes = all_contexts(texts.values)
                for b, part in by_bucket(mix(codes.astype(np.uint64)), buckets):
                    yield pa.RecordBatch.from_pylist([{"bucket": b, "piece": piece, "code": to_bytes(codes[part])}], schema=schema)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, known = [], []
        for batch in batches:
            for row in batch.to_pylist():
                (known if row["piece"] is None else asked).append(row)
        if not known:
            return
        codes = np.concatenate([from_bytes(r["code"], np.int64) for r in known])
        chance = np.concatenate([from_bytes(r["chance"], np.float32) for r in known])
        order = np.argsort(codes)
        codes, chance = codes[order], chance[order]
        for r in asked:
            found = to_bytes(chance[places(codes, from_bytes(r["code"], np.int64))])
            yield pa.RecordBatch.from_arrays([pa.array([r["piece"]]), pa.array([r["bucket"]], pa.int32()), pa.array([found])], ["piece", "bucket", "chance"])

    schema = arrow_schema(ASKED)
    asked = packed.select("piece", "text").mapInArrow(ask, ASKED).union(context_chances(count_contexts(packed), buckets))
    return asked.repartitionById(buckets, "bucket").mapInArrow(answer, "piece long, bucket int, chance binary")


def arrow_schema(ddl: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    return to_arrow_schema(_parse_datatype_string(ddl))


def score_texts(documents: DataFrame, folds: int = 10) -> DataFrame:
    """Per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    Both models learn from every text outside fold 0 of the ids; rows without a doc_id are
    scored but not learned from. A token is a lower-cased (A to Z) word or a text's end, so a
    null or empty text is one token. ``base_score`` adds 0.1 to every count; ``score`` is the
    context model's log10 probability of the text. Every row is scored by itself, repeated ones too.
    """
    learned = F.coalesce(fold(F.col("doc_id"), folds) != 0, F.lit(False))
    rows = documents.select(F.col("doc_id").cast("long"), learned.alias("learned"), "text")
    buckets = partitions_for(rows, "text", BUCKET_BYTES)
    packed = materialize(rows.mapInArrow(pack, PACKED), "text-pieces")
    chances = ask_chances(packed, buckets)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, learned, texts in zip(*(batch.column(c) for c in ("piece", "learned", "text"))):
                piece, texts = piece.as_py(), texts.values
                out = []
                words, bounds = word_hashes(texts, fold_case=True)
                text = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(bounds))
                order = np.argsort(words, kind="stable")  # texts are in order already
                words, text = words[order], text[order]
                new = np.ones(len(words), bool)
                new[1:] = (words[1:] != words[:-1]) | (text[1:] != text[:-1])
                at = np.flatnonzero(new)
                times = np.diff(np.append(at, len(words))).astype(np.int32)
                words, text = words[at], text[at]
                kind = np.flatnonzero(np.append(True, words[1:] != words[:-1])[: len(words)])
                uses = np.diff(np.append(kind, len(words))).astype(np.int32)
                taught = np.asarray(learned.values.to_numpy(zero_copy_only=False), bool)
                for b, part in by_bucket(words[kind], buckets):
                    entries = np.arange(uses[part].sum()) + np.repeat(kind[part] - (np.cumsum(uses[part]) - uses[part]), uses[part])
                    out.append({
                        "bucket": b, "piece": piece, "word": to_bytes(words[kind[part]]), "uses": to_bytes(uses[part]),
                        "text": to_bytes(text[entries]), "times": to_bytes(times[entries]), "learned": np.packbits(taught[text[entries]]).tobytes(),
                    })
                yield pa.RecordBatch.from_pylist(out, schema=sent_schema)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [row for batch in batches for row in batch.to_pylist()]
        if not parts:
            return
        words = np.concatenate([from_bytes(p["word"], np.uint64) for p in parts])
        kinds, number = np.unique(words, return_inverse=True)
        count, done, at = np.zeros(len(kinds)), 0, []
        for p in parts:
            uses = from_bytes(p["uses"], np.int32)
            at.append(np.repeat(number[done : done + len(uses)], uses))
            done += len(uses)
            taught = np.unpackbits(np.frombuffer(p["learned"], np.uint8), count=len(at[-1]))
            np.add.at(count, at[-1], from_bytes(p["times"], np.int32) * taught)
        value = np.log10(count + 0.1)
        totals = {"words": int(count.sum()), "kinds": int((count > 0).sum())}
        for p, kind in zip(parts, at):
            text, times = from_bytes(p["text"], np.int32), from_bytes(p["times"], np.int32)
            some = np.unique(text)
            sums = np.bincount(text, times * value[kind])[some]
            known = np.bincount(text, times * (count[kind] > 0))[some].astype(np.int64)
            row = {"piece": p["piece"], "text": to_bytes(some), "sums": to_bytes(sums), "known": to_bytes(known)}
            yield pa.RecordBatch.from_pylist([row | totals], schema=sums_schema)
            totals = {}

    sent_schema, sums_schema = arrow_schema(SENT), arrow_schema(SUMS)
    sent = packed.select("piece", "learned", "text").mapInArrow(send, SENT)
    settled = materialize(sent.repartitionById(buckets, "bucket").mapInArrow(settle, SUMS), "word-shares")
    total = settled.agg(F.sum("words"), F.sum("kinds")).first()
    ends = rows.where("learned").count()
    tokens, kinds = (total[0] or 0) + ends, (total[1] or 0) + (ends > 0)
    share = float(np.log10(tokens + 0.1 * (kinds + 1)))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shares = []
        for row in (batch.slice(k, 1) for batch in batches for k in range(batch.num_rows)):
            # A piece's answers come just before its texts and go with them.
            if not row.column("texts")[0].is_valid:
                shares.append(row.drop_columns(["doc_id", "texts"]).to_pylist()[0])
                continue
            ids, texts = row.column("doc_id")[0].values, row.column("texts")[0].values
            kinds = all_contexts(texts)
            chance = np.zeros(len(kinds))
            asked = dict(by_bucket(mix(kinds.astype(np.uint64)), buckets))
            data, bounds = text_bytes(texts)
            count = np.diff(np.searchsorted(word_starts(data, bounds)[1], bounds)) + 1
            base = np.log10(ends + 0.1) - count * share
            known = np.full(len(count), int(ends > 0))
            for part in shares:
                if part["chance"] is not None:
                    chance[asked[part["bucket"]]] = from_bytes(part["chance"], np.float32)
                    continue
                at = from_bytes(part["text"], np.int32)
                base[at] += from_bytes(part["sums"], np.float64)
                known[at] += from_bytes(part["known"], np.int64)
            score = np.concatenate([add_chances(part, kinds, chance) for part in slices(texts)])
            shares = []
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(count), pa.array(known), pa.array(base), pa.array(score)],
                ["doc_id", "n_tokens", "n_known", "base_score", "score"],
            )

    texts = packed.select("piece", "doc_id", F.col("text").alias("texts"))
    parts = texts.unionByName(settled.drop("words", "kinds"), allowMissingColumns=True).unionByName(chances, allowMissingColumns=True)
    ordered = parts.repartition(4 * buckets, "piece").sortWithinPartitions("piece", F.col("texts").isNotNull())
    done = ordered.mapInArrow(
        finish, "doc_id long, n_tokens long, n_known long, base_score double, score double"
    )
    return done.select(
        "doc_id", held_out(F.col("doc_id"), folds).alias("held_out"), "n_tokens", "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )
