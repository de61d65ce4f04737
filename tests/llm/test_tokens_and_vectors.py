"""Exact round trips of tokens and brute-force comparison of neighbours, on made-up rows."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from aerolith.llm import neighbours, packing, token_files
from aerolith.session import scratch_path

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
TEXTS = ["Two words", "", None, "a  b", "trail ", "x\n y  z", "<|endoftext|> end", "naïve café " * 900, "same", "same", " lead", "tab\t end"]


@pytest.fixture(scope="module")
def expected():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(k, t, 1) for k, t in enumerate(TEXTS)], "doc_id long, text string, place int").repartition(3)


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_packing_keeps_every_id(documents, expected):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(documents, TOKENIZER, size=64).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc, ids in enumerate(expected):
        at = 0
        for r in sorted(pieces[doc], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids) + 1)
            assert r.ids_crc32 == crc([*ids, 1][at : at + r.length])
            at += r.length
        assert at == len(ids) + 1
    for rows in sequences.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64 and at & (at - 1) == 0
    assert packing.pack_documents(documents.limit(0), TOKENIZER).count() == 0


def test_hilbert_steps_are_short():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    path = grid[np.argsort(packing.hilbert_number(grid, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_token_files(spark, documents, expected):
    path = scratch_path(spark, "tokens-test")
    token_files.write_token_files(documents, path, TOKENIZER)
    at = 0
    for r, ids in zip(sorted(token_files.read_token_digests(spark, path).collect()), expected, strict=True):
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids) + 1, crc([*ids, 0]))
        at += len(ids) + 1
    assert token_files.read_documents(spark, path, [7])[7].tolist() == [*expected[7], 0]


@pytest.mark.parametrize("width", [1, 7, 16, 17, 31])
def test_bit_packing(width):
    ids = np.random.default_rng(width).integers(0, 2**width, 1000)
    packed = token_files.pack(ids, width)
    assert (token_files.unpack(packed, width, 130, 777) == ids[130:777]).all() and len(packed) == 16 * 8 * width


def test_neighbours(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((12, 16))
    vectors = centres[rng.integers(0, 12, 900)] + 0.4 * rng.standard_normal((900, 16))
    vectors[50:90] = vectors[100]
    rows = [(k, v.astype(np.float32).tolist(), 0) for k, v in enumerate(vectors)]
    odd = [(5000, None, 0), (5100, [0.0] * 16, 0), (5200, [float("nan")] * 16, 0), (5300, [None, *[1.0] * 15], 0), (None, rows[0][1], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, value int").repartition(4)
    found = defaultdict(dict)
    for r in neighbours.nearest(table, table.where("vec_id % 100 = 0")).collect():
        found[r.query_id][r.rank] = (r.vec_id, r.score)
    base = np.array([r[1] for r in rows])
    hits = 0
    assert sorted(found) == list(range(0, 900, 100))
    for query, got in found.items():
        gap = np.sqrt(((base - base[query]) ** 2).sum(axis=1))
        gap[query] = np.inf
        best = np.lexsort((np.arange(900), gap))[:10].tolist()
        assert list(sorted(got)) == list(range(1, 11)) and all(abs(gap[v] - s) < 1e-9 for v, s in got.values())
        hits += len(set(best) & {v for v, _ in got.values()})
    assert hits >= 0.9 * 90
    assert [found[100][k][0] for k in range(1, 11)] == list(range(50, 60))
    few = table.where("vec_id in (0, 1, 2)")
    assert neighbours.nearest(few, few.where("vec_id = 0")).count() == 2
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0
