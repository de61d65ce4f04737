"""Held-out accuracy of the trained models, the word baseline by hand, and URL rules, on made-up rows."""

import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from aerolith.llm import language, language_model, quality, url_filter

ODD = [(9000, None, None), (9001, "", "en"), (9002, "12 34 !", "de"), (None, "the cat", None), (9003, "the " * 30000, "en")]


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(1)
    tongues = {"en": "the of and to in is that with".split(), "de": "der und die nicht mit ein ist zu".split()}
    rows = []
    for k in range(400):
        lang = rng.choice(list(tongues))
        words = rng.choices(tongues[lang], k=rng.randint(20, 200))
        rows.append((k, " ".join(w.upper() + "!!" for w in words) if k % 4 == 0 else " ".join(words), lang))
    return spark.createDataFrame([*rows, *ODD, ODD[1]], "doc_id long, text string, lang string").repartition(4)


def test_quality(spark, documents):
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(400)] + [(9000, 1), (None, 0)], "doc_id long, quality int")
    net = quality.fit_quality(documents, labels)
    out = quality.score_quality(documents, net).collect()
    assert len(out) == documents.count() and all(0 <= r.score <= 1 for r in out)
    judged = [r for r in out if r.held_out and r.doc_id < 400]
    assert np.mean([r.predicted == (r.doc_id % 4 > 0) for r in judged]) > 0.95
    assert quality.keep_good(documents, net).count() == sum(r.predicted for r in out)


def score_by_hand(net, text):
    """The network's probability for one text, in loops over its bytes."""
    data = (text or "").encode()
    read, before = [], None
    for part in re.split(rb"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])", data):
        word = part.rstrip(b" \t\n\x0b\x0c\r")
        read += [1 + byte + 256 * (bool(word) and word == before) for byte in part]
        before = word or None
    halves = max(-(-len(read) // quality.HALF), 1)
    read += [0] * (halves * quality.HALF + quality.WIDTH - len(read))
    strongest = np.full(len(net.bias), -np.inf)
    for half in range(halves):
        end = min(half + 2, halves) * quality.HALF
        places = [at for at in range(half * quality.HALF, end, quality.STRIDE) if read[at]]
        heard = [np.maximum(net.bias + sum(net.filters[k, read[at + k]] for k in range(quality.WIDTH)), 0) for at in places]
        strongest = np.maximum(strongest, np.sum(heard, axis=0) / max(len(places), 1) if heard else 0)
    return 1 / (1 + math.exp(-(strongest @ net.weights + net.offset)))


def small_network(filters=3):
    rng = np.random.default_rng(3)
    shape = (quality.WIDTH, quality.SYMBOLS, filters)
    return quality.Network(rng.normal(0, 0.3, shape), rng.normal(0, 0.1, filters), rng.normal(0, 1, filters), 0.2)


# Made-up texts: repeated words, several chunks, other scripts, blanks only.
TEXTS = ["the the cat", "", None, "  ", "go go", " a a  b", "слово слово дело", "слива слива тело", "的一是 不了", "word " * 150, "abc " * 20 + "xyz! " * 200]


def test_quality_network_equals_loops():
    net = small_network()
    scores = quality.score(net, pa.array(TEXTS, pa.string()))
    assert np.allclose(scores, [score_by_hand(net, t) for t in TEXTS])
    assert len({round(s, 9) for s in scores[6:9]}) == 3


def test_quality_gradients_equal_differences():
    net, rows = small_network(), [(t or "", k % 2) for k, t in enumerate(TEXTS)]

    def loss(parts):
        moved = quality.Network(*parts[:3], float(parts[3][0]))
        return -np.mean([math.log(p if label else 1 - p) for (t, label) in rows for p in [score_by_hand(moved, t)]])

    rng = np.random.default_rng(4)
    for part, grad in enumerate(quality.gradients(net, rows)):
        used = np.argwhere(grad)
        for at in map(tuple, used[rng.permutation(len(used))[:6]]):
            ends = []
            for step in (1e-5, -1e-5):
                parts = [p.copy() for p in net.parts()]
                parts[part][at] += step
                ends.append(loss(parts))
            assert (ends[0] - ends[1]) / 2e-5 == pytest.approx(grad[at], rel=1e-3, abs=1e-7)


def test_language(documents):
    out = language.identify(documents, language.fit_language(documents)).collect()
    assert len(out) == documents.count()
    truth = {r.doc_id: r.lang for r in documents.collect()}
    assert all(r.lang_pred == truth[r.doc_id] for r in out if r.held_out and r.doc_id < 400)
    assert {r.doc_id for r in out if r.lang_pred == "und"} == {9000, 9001, 9002}


def test_language_learns_nothing_from_held_out_texts(documents):
    from pyspark.sql import functions as F

    from aerolith.llm.samples import held_out

    other = F.when(held_out(F.col("doc_id"), 5) | F.col("lang").isNull(), "quite other text").otherwise(F.col("text"))
    first, second = language.fit_language(documents), language.fit_language(documents.withColumn("text", other))
    assert (first.rarity == second.rarity).all() and (first.weights == second.weights).all()


def test_language_model(documents):
    def tokens(text):
        return [*(text or "").lower().encode().split(), None]

    rows = documents.collect()
    counts = Counter(w for r in rows if r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 10 for w in tokens(r.text))
    total, kinds = sum(counts.values()), len(counts)
    texts = {r.doc_id: tokens(r.text) for r in rows}
    out = language_model.score_texts(documents).collect()
    assert len(out) == len(rows)
    for r in out:
        own = texts[r.doc_id]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def follow_by_hand(seen, context, byte):
    """Probability of a byte after a context of five, from a dict of what followed each context of up to five."""
    left, ruled = 1.0, set()
    for skip in range(6):
        new = {b: n for b, n in seen.get(context[skip:], {}).items() if b not in ruled}
        escape = len(new) if 256 - len(ruled) > len(new) else 0
        if byte in new:
            return left * new[byte] / (sum(new.values()) + escape)
        if new:
            left *= escape / (sum(new.values()) + escape)
        ruled |= set(new)
    return left / (256 - len(ruled))


def learn_by_hand(texts):
    seen = {}
    for text in texts:
        read = bytes(5) + b" ".join((text or "").encode().lower().split()) + bytes(1)
        for at in range(5, len(read)):
            for length in range(6):
                seen.setdefault(read[at - length : at], Counter())[read[at]] += 1
    return seen


def test_escapes_share_everything():
    rng = random.Random(0)
    seen = learn_by_hand("".join(rng.choices("abc ", k=60)) for _ in range(20))

    def code(text):
        return int.from_bytes(text, "big")

    def counts(length):
        pairs = sorted((code(c + bytes([b])), n) for c, f in seen.items() if len(c) == length for b, n in f.items())
        return tuple(np.array(x, np.int64) for x in zip(*pairs))

    known = dict(zip(*(x.tolist() for x in counts(5))))
    asked = [c for c in seen if len(c) == 5] + [b"zzabc", b"zzzza", b"zzzzz"]
    codes = np.array([code(c + bytes([b])) for c in asked for b in range(256)])
    chance = 10.0 ** language_model.follow_escapes(codes, np.array([known.get(c, 0) for c in codes.tolist()]), counts(language_model.NEAR))
    assert np.allclose(chance.reshape(-1, 256).sum(axis=1), 1, atol=1e-5)
    assert np.allclose(chance, [follow_by_hand(seen, c, b) for c in asked for b in range(256)], rtol=1e-4)


def test_language_model_keeps_all_contexts_and_bytes(spark):
    # Made-up words in four scripts: over 62 byte values and far more than 32,768 contexts.
    rng = random.Random(2)
    letters = ["abcdefghijklmnopqrstuvwxyz", "абвгдежзийклмнопрстуфхцчшщ", "αβγδεζηθικλμνξοπρστυφχψω", "的一是不了人我在有他这中大来上国"]
    texts = [" ".join("".join(rng.choices(letters[k % 4], k=rng.randint(2, 9))) for _ in range(60)) for k in range(400)]
    rows = [*enumerate(texts), (None, "новое слово"), (1000, None)]
    taught = [t for k, t in rows if k is not None and zlib.crc32(str(k).encode()) % 10]
    seen = learn_by_hand(taught)
    assert sum(len(c) == 5 for c in seen) > 1 << 15
    out = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    scores = {r.doc_id: r.score for r in out}
    for k, text in rows:
        read = bytes(5) + (text or "").encode() + bytes(1)
        by_hand = sum(math.log10(follow_by_hand(seen, read[at - 5 : at], read[at])) for at in range(5, len(read)))
        assert scores[k] == pytest.approx(by_hand, rel=1e-4)


def test_url_filter(spark):
    urls = [
        "http://A.Example.org/es/1", "https://example.org/en/12?x", "https://x.org/", "http://notorg/", "http://b.com/fr/#a", "ftp://b.com/de/x",
        None, "no scheme", "", "http://casino-win.net/en/1",
    ]
    urls += [f"http://casino-{k}.net/en/{k}" for k in range(30)] + [f"http://site{k}.net/en/{k}" for k in range(90)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]
    out = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(pages, rules, ["casino"]).collect()}
    assert out[0] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert out[1][2:] == ("example.org/en/1", "block") and out[2][2:] == ("org/", "allow") and out[3][2] is None
    assert out[4][2:] == ("com/fr/", "allow") and out[5] == ("b.com", "/de/x", "com/de/", "block")
    assert all(out[k] == ("", "", None, "allow") for k in (6, 7, 8)) and out[9][2:] == (None, "block")
    assert all(out[k][3] == "allow" for k in range(40, 130))
    assert url_filter.filter_urls(pages.limit(0), rules).count() == 0


def test_url_filter_finds_rare_bad_hosts_among_many_clean_pages(spark):
    urls = ["http://casino-one.net/en/1", "http://casino-two.com/fr/2"] + [f"http://pills-{k}.net/shop/{k}" for k in range(6)]
    urls += ["http://other.net/shop/1"] + [f"http://site{k}.net/en/{k}" for k in range(20000)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    out = {r.page_id: r for r in url_filter.filter_urls(pages, [("com", "/fr/", "allow")], ["casino", "pills"]).collect()}
    assert len(out) == len(urls)
    assert (out[0].verdict, out[0].confidence) == ("block", 1.0) and out[1].verdict == "allow"
    assert all(out[k].verdict == "block" for k in range(2, 8))
    assert all(out[k].verdict == "allow" for k in range(9, len(urls)))


def mine_by_hand(pages, blocked, support_rows, confidence):
    """Every word and combination of up to three words that blocked pages have, with its share of blocked pages."""
    def combinations(words):
        return (frozenset(c) for k in (1, 2, 3) for c in itertools.combinations(sorted(words), k))

    bad = Counter(c for p, b in zip(pages, blocked) if b for c in combinations(p))
    uses = Counter(c for p in pages for c in combinations(p) if c in bad)
    return {c: n / uses[c] for c, n in bad.items() if (len(c) == 1 or n >= support_rows) and n / uses[c] >= confidence}


def test_url_rules_equal_a_plain_miner(spark):
    # Made-up addresses: "shop" under "win" is nearly always bad, each of the two words alone is not.
    rng = random.Random(6)
    urls = []
    for k in range(1500):
        names, folders = rng.sample(["win", "news", "blog", "casino", f"own{k % 400}"], 2), rng.sample(["shop", "a", "b", "c"], 2)
        spoilt = "win" in names and "shop" in folders and rng.random() < 0.97
        urls.append(f"http://{'.'.join(names)}.{'bad' if spoilt else rng.choice(['net', 'org'])}/{'/'.join(folders)}/{k}")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").repartition(3)
    out = {r.page_id: r for r in url_filter.filter_urls(pages, [("bad", "/", "block")], ["casino"]).collect()}
    words = [{"host:" + w for w in u.split("/")[2].split(".")} | {"path:" + w for w in u.split("/")[3:-1]} for u in urls]
    labels = ["host:casino" in w or "host:bad" in w for w in words]
    rules = mine_by_hand(words, labels, 5, 0.9)
    assert any(len(c) > 1 and not any(c > {w} and frozenset([w]) in rules for w in c) for c in rules)
    for k, own in enumerate(words):
        best = max((share for c, share in rules.items() if c <= own), default=None)
        if "host:bad" in own:
            assert (out[k].rule, out[k].verdict) == ("bad/", "block")
        else:
            assert (out[k].confidence, out[k].verdict) == (best, "block" if best else "allow")
    assert any(out[k].verdict == "block" and not labels[k] for k in range(len(urls)))


def test_url_copies_with_many_words(spark):
    long = "http://casino.net/" + "/".join(f"word{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(60))
    urls = [long] * 50 + ["http://clean.org/en/1"]
    out = url_filter.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), [], ["casino"]).collect()
    assert {r.page_id for r in out if r.verdict == "allow"} == {50}


def test_url_rules_combine_any_words_of_a_long_address(spark):
    # Made-up addresses: "aa" with "zz" is bad, and there are more than a dozen frequent words between them.
    between = "/".join(f"m{chr(97 + k)}" for k in range(16))
    urls = [f"http://casino.net/aa/{between}/zz/{k}" for k in range(20)] + [f"http://site.org/{w}/{k}" for k in range(20) for w in ("aa", "zz")]
    urls.append("http://other.org/aa/zz")
    out = url_filter.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), [], ["casino"]).collect()
    verdicts = {r.page_id: r.verdict for r in out}
    assert verdicts.pop(len(urls) - 1) == "block"
    assert all((verdict == "block") == (k < 20) for k, verdict in verdicts.items())


def test_language_model_looks_up_little_text_at_once(spark, monkeypatch):
    class Asked(Exception):
        pass

    def ask(packed, buckets):
        raise Asked(buckets)

    monkeypatch.setattr(language_model, "ask_chances", ask)
    monkeypatch.setattr(language_model, "materialize", lambda df, name: df)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        with pytest.raises(Asked) as asked:
            language_model.score_texts(spark.sql("select id as doc_id, repeat('word ', 2000000) as text from range(5)"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert asked.value.args[0] >= 50_000_000 / (16 << 20)


def test_counted_contexts_are_seldom_sorted_again(spark, monkeypatch):
    sorted_again, add_up = [], language_model.add_up
    monkeypatch.setattr(language_model, "add_up", lambda codes, times: sorted_again.append(len(codes)) or add_up(codes, times))
    monkeypatch.setattr(language_model, "materialize", lambda df, name: df)
    tallies = []

    class Packed:
        def select(self, *columns):
            return self

        def mapInArrow(self, tally, schema):
            tallies.append(tally)
            return spark.createDataFrame([], schema)

    language_model.count_contexts(Packed())
    text = pa.array(["some words " * 100_000] * 6)
    row = [pa.array([[True] * 6]), pa.array([text.to_pylist()])]
    out = list(tallies[0](iter([pa.RecordBatch.from_arrays(row, ["learned", "text"])])))
    assert sum(b.column("n").to_numpy().sum() for b in out) == 6 * len("some words " * 100_000)
    assert len(sorted_again) == 1
