"""Deduplication and decontamination against plain-Python readings of their rules, on made-up texts."""

import hashlib
import random
import re

import pytest

from aerolith.llm import components as linking
from aerolith.llm import decontamination, minhash_join, substring_dedup
from aerolith.llm.components import components

SCHEMA = "doc_id long, text string, n_words string, bucket int"


def made_up_texts():
    rng = random.Random(4)
    words = ["to", "be", "or", "not", "é", "Ä", "x1", "dog", "cat", "sun"] + [f"w{k}" for k in range(60)]
    shared = [" ".join(rng.choices(words, k=rng.randint(14, 40))) for _ in range(5)]
    texts = []
    for _ in range(50):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 30)))]
        parts += rng.sample(shared, rng.randint(0, 2))
        rng.shuffle(parts)
        texts.append("\n ".join(parts))
    copy = texts[7].split()
    return [*texts, texts[7], " ".join([*copy[:-1], "end"]), "be " * 40, "be " * 30 + "dog", "", " \t", None, "one", "a b c d", "long " + "y" * 70000]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k * 3, t, "taken", k) for k, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[8], (None, rows[7][1], None, None)], SCHEMA).repartition(5)


def test_repeated_passages(documents):
    rows = documents.collect()
    first, expected = {}, {}
    split = {r.doc_id: (r.text or "").encode().split() for r in rows if r.doc_id is not None}
    for doc in sorted(split):
        for k in range(len(split[doc]) - 12):
            first.setdefault(tuple(split[doc][k : k + 13]), doc)
    for doc, words in split.items():
        gone = {k + j for k in range(len(words) - 12) if first[tuple(words[k : k + 13])] < doc for j in range(13)}
        expected[doc] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    found = substring_dedup.drop_repeated_passages(documents)
    assert found.columns == ["doc_id", "text", "n_words", "bucket", "n_words_", "n_removed", "kept_text"]
    out = found.collect()
    assert len(out) == len(rows) and sum(v[1] for v in expected.values()) > 100
    for r in out:
        if r.doc_id is None:
            assert r.n_removed == 0
        else:
            assert (r.n_words_, r.n_removed, r.kept_text) == expected[r.doc_id]


def test_near_duplicates(documents):
    def grams(text):
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
        return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()

    sets = {r.doc_id: grams(r.text) for r in documents.collect() if r.doc_id is not None}
    links = {a: {b for b in sets if b != a and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])} for a in sets}
    out = minhash_join.near_duplicates(documents, block_texts=4).collect()
    assert {r.doc_id: r.n_links for r in out} == {d: len(x) for d, x in links.items()} and any(links.values())
    for r in out:
        reached, todo = set(), {r.doc_id}
        while todo:
            reached |= todo
            todo = set().union(*(links[d] for d in todo)) - reached
        assert r.class_id == min(reached)


def test_contamination(spark, documents):
    texts = made_up_texts()
    items = [(1, " ".join(texts[0].split()[:20])), (10, texts[3].upper()), (2, "dog, cat."), (3, None), (4, "..."), (None, "one"), (2, "dog, cat.")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = [(i, tuple(w[k : k + 13])) for i, t in items if (w := words(t)) for k in range(max(len(w) - 12, 1))]
    out = decontamination.find_contamination(documents, benchmark).collect()
    assert len(out) == documents.count()
    texts = {r.doc_id: r.text for r in documents.collect()}
    for r in out:
        own, hit, named = words(texts[r.doc_id]), set(), set()
        for item, window in windows:
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    named |= {str(item)} - {"None"}
        digest = hashlib.sha256(",".join(sorted(named)).encode()).hexdigest()
        bad = bool(hit) and 20 * len(hit) >= len(own)
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (len(own), len(hit), len(named), digest, bad)
    assert any(r.contaminated for r in out)


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert substring_dedup.drop_repeated_passages(none).count() == 0
    assert minhash_join.near_duplicates(none).count() == 0
    assert decontamination.find_contamination(none, benchmark).count() == 0
    assert decontamination.find_contamination(documents, benchmark).where("n_hit > 0").count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(10, 40)] + [(100, k) for k in range(101, 130)] + [(7, 7)]
    out = {r.node: r.root for r in components(spark.createDataFrame(edges, "node long, other long"), "root").collect()}
    assert out == {**{k: 10 for k in range(10, 41)}, **{k: 100 for k in range(100, 130)}}


def test_plans_of_components_stay_small(spark, monkeypatch):
    scans, write = [], linking.materialize

    def noted(df, name):
        scans.append(df._jdf.queryExecution().optimizedPlan().collectLeaves().size())
        return write(df, name)

    monkeypatch.setattr(linking, "materialize", noted)
    components(spark.createDataFrame([(k, k + 1) for k in range(9)], "node long, other long"), "root")
    assert max(scans) <= 24
