"""Periodic runs, nearly parallel vectors and phrases against brute force, on made-up rows."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from aerolith.llm import jobs, periodic_runs, phrases, vector_duplicates
from aerolith.llm.components import components


def all_runs(words, least=24, repeats=3):
    found = {}
    for p in range(1, len(words) // repeats + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(least, repeats * p):
                found.setdefault((i, j + p), p)
            i = max(j, i) + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


@pytest.mark.parametrize("kinds", [1, 2, 3])
def test_runs_equal_brute_force(kinds):
    rng = np.random.default_rng(kinds)
    for _ in range(300):
        words = rng.integers(0, kinds, rng.integers(1, 80))
        least, repeats = int(rng.choice([3, 6, 12, 24])), int(rng.choice([3, 4]))
        runs = periodic_runs.find_runs(np.append(words, 9), least, repeats)
        assert [tuple(r) for r in runs.tolist()] == all_runs(words.tolist(), least, repeats)


def test_collapsed_documents(spark):
    rng = np.random.default_rng(5)
    bodies = [" ".join(f"w{k}" for k in rng.integers(0, 40, 60)) for _ in range(20)]
    texts = [a + "\n" + "  ".join(["to be or not"] * (k % 12)) + " " + a for k, a in enumerate(bodies)]
    texts += ["x " * 5000 + "y", "", " \t ", None, "é " * 23, "é " * 24, texts[9], "A a " * 20 + "b c d " * 20]
    table = spark.createDataFrame([(k, t, 7) for k, t in enumerate(texts)], "doc_id long, text string, runs int").repartition(3)
    digests = {r.doc_id: r for r in jobs.periodic_run_digest(table).collect()}
    rows = periodic_runs.collapse_runs(table).collect()
    assert len(rows) == len(texts) and {r.runs for r in rows} == {7}
    for r in rows:
        words = (r.text or "").split()
        runs = all_runs(words)
        dropped = {k for start, length, p in runs for k in range(start + p, start + length)}
        kept = " ".join(w for k, w in enumerate(words) if k not in dropped)
        assert (r.n_words, [tuple(x) for x in r.runs_], r.collapsed_text) == (len(words), runs, kept)
        d = digests[r.doc_id]
        listed = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        assert (d.n_runs, d.runs_sha256, d.collapsed_sha256) == (
            len(runs), hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(kept.encode()).hexdigest()
        )
        best = max(runs, key=lambda x: (x[1] / x[2], -x[0], -x[2]), default=(None,) * 3)
        assert (d.start, d.length, d.period) == best
        assert d.exponent_milli == (1000 * best[1] // best[2] if runs else None)
    assert periodic_runs.collapse_runs(table.limit(0)).count() == 0


def test_near_vectors(spark):
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((60, 24))
    vectors = centres[rng.integers(0, 60, 700)] + rng.choice([0.05, 0.12, 0.9], 700)[:, None] * rng.standard_normal((700, 24))
    vectors[100:160] = vectors[7]
    vectors[160:170] = 3 * vectors[8]
    vectors = vectors.astype(np.float32)
    labels = rng.integers(0, 2, 700)
    labels[100:170] = 1
    rows = [(k, v.tolist(), int(g)) for k, (v, g) in enumerate(zip(vectors, labels))]
    unusable = [(900, None, 1), (901, [0.0] * 24, 1), (902, [float("nan")] * 24, 1), (903, [None] * 24, 1), (904, rows[7][1], None), (905, [], 1)]
    table = spark.createDataFrame([*rows, *unusable, rows[3], (None, rows[3][1], 1)], "vec_id long, embedding array<float>, label int")
    # A small block makes groups that share a key meet in several parts.
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_duplicates.near_vectors(table.repartition(4), block_rows=20).collect()}
    unit = vectors.astype(np.float64) / np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(links, False)
    root = np.arange(700)
    while True:
        lower = np.minimum(root, np.where(links, root[None, :], 700).min(axis=1))
        if (lower == root).all():
            break
        root = lower
    assert links.any() and len(got) == 706
    assert got == {k: (int(links[k].sum()), int(root[k])) for k in range(700)} | {r[0]: (0, r[0]) for r in unusable}
    assert vector_duplicates.near_vectors(table.limit(0)).count() == 0


def test_components_with_a_hub(spark):
    edges = [(0, k) for k in range(1, 400)] + [(k, k + 1) for k in range(1000, 1040)] + [(2000, 1040)]
    table = spark.createDataFrame(edges, "node long, other long")
    found = {r.node: r.part for r in components(table, "part").collect()}
    assert found == {k: 0 for k in range(400)} | {k: 1000 for k in [*range(1000, 1041), 2000]}


def count_all(rows, longest):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for c in ".,;:!?\n\x0b\x0c\r":
            text = text.replace(c, ".")
        for piece in text.split("."):
            tokens = [w for w in piece.replace("\t", " ").split(" ") if w]
            words[lang or "und"] += len(tokens)
            for size in range(1, longest + 1):
                for k in range(len(tokens) - size + 1):
                    counts[lang or "und"][tuple(tokens[k : k + size])] += 1
    return counts, words


@pytest.mark.parametrize("longest", [3, 4])
def test_phrases_equal_brute_force(spark, longest):
    rng = np.random.default_rng(longest)
    vocabulary = ["of", "the", "New", "york", "City", "é", "a\x0bb", "\xa0", "it,", "end.", "so", "Ж"]
    rows = [(str(rng.choice(["en", "fr"])), " ".join(rng.choice(vocabulary, rng.integers(0, 60)))) for _ in range(150)]
    rows += [("en", "new\tYORK city " * 400), (None, "one two " * 30), ("de", None), ("de", ""), (None, ". , ;"), ("en", "x")]
    table = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "doc_id long, lang string, text string").repartition(3)
    counts, words = count_all(rows, longest)
    expected = []
    for lang, known in counts.items():
        frequent = {p: a for p, a in known.items() if len(p) > 1 and a >= 10}
        for p, a in frequent.items():
            score, _, l, r = min((10**6 * a * a // (known[p[:k]] * known[p[k:]]), k, known[p[:k]], known[p[k:]]) for k in range(1, len(p)))
            holds = [b for q, b in frequent.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if all(100 * b < 50 * a for b in holds):
                expected.append((lang, " ".join(p), a, l, r, words[lang], score))
    scored = phrases.score_phrases(table, longest).persist()
    assert sorted(map(tuple, scored.collect())) == sorted(expected) and len(expected) > 20
    top = [tuple(r) for r in phrases.top_phrases(scored, 5).orderBy("lang", "rank").collect()]
    ranked = sorted(expected, key=lambda r: (r[0], -r[6], -r[2], r[1].encode()))
    at = Counter()
    first = []
    for lang, *rest in ranked:
        at[lang] += 1
        if at[lang] <= 5:
            first.append((lang, at[lang], *rest))
    assert top == first
    assert phrases.score_phrases(table.limit(0), longest).count() == 0


def test_products_beyond_64_bits(spark):
    """Counts of a corpus of a hundred billion words still give exact scores."""
    a = 10**11 + 7
    row = spark.createDataFrame([(a, a + 1, a + 2)], "a long, l long, r long").selectExpr(f"{phrases.SCORE} as s")
    assert row.first().s == 10**6 * a * a // ((a + 1) * (a + 2))


def test_a_partition_adds_up_the_phrases_of_few_texts(spark, monkeypatch):
    class Planned(Exception):
        pass

    def plan(rows, name):
        raise Planned(rows._jdf.queryExecution().analyzed().toString())

    monkeypatch.setattr(phrases, "materialize", plan)
    texts = spark.range(80).selectExpr("'en' as lang", "repeat('a made-up text. ', 1 << 16) as text")
    with pytest.raises(Planned) as planned:
        phrases.count_phrases(texts)
    partitions = int(re.search(r"RepartitionByExpression \[.*\], (\d+)", str(planned.value))[1])
    assert 80 / partitions <= 8  # MB, as the memory of a task follows from it
