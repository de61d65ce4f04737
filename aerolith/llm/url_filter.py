"""Judges URLs by curated rules and, where none fits, by association rules mined from labels.

Frequent-pattern growth finds combinations of words among the URLs labelled as blocked alone, so
that clean ones, however many, hide none. Words too rare for it, of which there is no bound, are
counted by themselves. Each combination is indexed by its rarest word, under which all URLs look
it up: first to count how many of those that have it are blocked, then to be judged by what is left.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolith.session import materialize

#: (host, path, verdict): a rule holds for the host and its subdomains, for paths that begin so.
Rule = tuple[str, str, str]
#: URLs with more frequent words than this give several baskets, each of ``PART`` words for each word of a combination.
BASKET = 12
PART = 2
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What stands after the first ``://``, A to Z lower-cased; empty if there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 2)


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """A struct of rule text and verdict for the longest rule that fits, else null."""
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0]) + len(r[1])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))
        fitting = F.when(fits, found).otherwise(fitting)
    return fitting


def url_words(host: Column, path: Column) -> Column:
    """Distinct words of host and path, marked by where they stand; numbers say nothing and go."""
    def marked(mark: str, part: Column) -> Column:
        found = F.filter(F.split(F.lower(part), r"[^\p{L}\p{N}]+"), lambda w: (w != "") & ~w.rlike(r"^\p{N}+$"))
        return F.transform(found, lambda w: F.concat(F.lit(mark), w))

    return F.array_sort(F.array_distinct(F.concat(marked("host:", host), marked("path:", path))))


def matches(sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Each of ``sets`` (with ``words``) beside each rule whose words it all has."""
    found = sets.withColumn("word", F.explode("words")).join(rules, "word")
    return found.where(F.size(F.array_except("all", "words")) == 0)


def baskets(sets: DataFrame, words: int) -> DataFrame:
    """``items`` for each of the ``bad`` URLs that have the same ``items``.

    A basket of n words has 2**n combinations, of which only those of up to ``words`` words are
    wanted. So many words are cut into parts, and every ``words`` of these make a basket: each
    wanted combination lies in one of them at least.
    """
    whole = sets.where(F.size("items") <= max(BASKET, PART * words)).select("items", "bad")
    cut = sets.where(F.size("items") > max(BASKET, PART * words)).select(
        F.col("items").alias("own"), "bad", F.array().cast("array<string>").alias("items"), F.lit(0).alias("next")
    )
    last = F.ceil(F.size("own") / PART).cast("int") - 1
    for left in reversed(range(words)):
        part = F.slice("own", F.col("at") * PART + 1, PART)
        cut = cut.withColumn("at", F.explode(F.sequence("next", last - left)))
        cut = cut.withColumns({"items": F.concat("items", part), "next": F.col("at") + 1})
    each = whole.unionByName(cut.select("items", "bad"))
    return each.select("items", F.explode(F.sequence(F.lit(1).cast("long"), "bad"))).select("items")


def mine_rules(labelled: DataFrame, support: float, rows: int, confidence: float, words: int) -> DataFrame:
    """(word, all, confidence) from rows of ``words`` (an array) and ``blocked``.

    Combinations need ``support`` among the blocked URLs and ``rows`` of them; a single word
    needs neither. ``word`` is the rarest of a rule's words and the one that it is indexed by.
    At most the mean number of words a URL divided by ``support`` words can be frequent, whatever
    the size. Baskets may repeat a combination of a long URL, so what is frequent among them is
    counted again among the URLs.
    """
    least = max(math.ceil(support * labelled.where("blocked").count()), rows)
    sets = labelled.groupBy("words").agg(F.count("*").alias("n"), F.sum(F.col("blocked").cast("long")).alias("bad"))
    totals = sets.select(F.explode("words").alias("word"), "n", "bad").groupBy("word").agg(F.sum("n").alias("uses"), F.sum("bad").alias("bad"))
    totals = materialize(totals.where("bad > 0"), "url-word-counts")
    often = totals.where(F.col("bad") >= least).select("word")
    own = sets.where("bad > 0").select("words", "bad", F.explode("words").alias("word")).join(often, "word")
    own = own.groupBy("words", "bad").agg(F.array_sort(F.collect_list("word")).alias("items"))
    items = materialize(baskets(own, words), "url-baskets")
    support = (least - 0.5) / max(items.count(), least)
    frequent = FPGrowth(itemsCol="items", minSupport=support).fit(items).freqItemsets
    combinations = materialize(frequent.where(F.size("items") <= words).select(F.array_sort("items").alias("all")), "url-words")
    rarest = F.min(F.struct("uses", "word")).getField("word").alias("word")
    indexed = combinations.select("all", F.explode("all").alias("word")).join(totals, "word").groupBy("all").agg(rarest)
    frequent = matches(sets, indexed).groupBy("word", "all").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    frequent = frequent.where(F.col("bad") >= least).select("word", "all", (F.col("bad") / F.col("n")).alias("confidence"))
    rare = totals.withColumn("all", F.array("word")).join(combinations, "all", "left_anti")
    rare = rare.select("word", "all", (F.col("bad") / F.col("uses")).alias("confidence"))
    return frequent.unionByName(rare).where(F.col("confidence") >= confidence)


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    blocked_words: Sequence[str] = (),
    support: float = 0.0005,
    support_rows: int = 5,
    confidence: float = 0.9,
    rule_words: int = 3,
) -> DataFrame:
    """Per page: page_id, host, path, rule (null where none fits), verdict and its confidence.

    Labels come from the pages themselves: blocked are those that a curated rule blocks, and
    all whose host has one of ``blocked_words``. Words, and combinations of up to ``rule_words``
    found in at least ``support`` of the blocked pages and ``support_rows`` of them, become mined
    rules if ``confidence`` of all pages that have them are blocked. These alone decide the pages
    without a curated rule; what none matches is allowed. Null URLs and those without ``://`` have an
    empty host and path. Repeated rows are judged alike.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = judged.withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules))
    judged = judged.withColumn("words", url_words(F.col("host"), F.col("path")))
    listed = F.array(*[F.lit("host:" + w) for w in blocked_words]).cast("array<string>")
    blocked = F.arrays_overlap("words", listed) | F.coalesce(F.col("fit.verdict") == "block", F.lit(False))
    labelled = judged.select("words", blocked.alias("blocked"))
    mined = materialize(mine_rules(labelled, support, support_rows, confidence, rule_words), "url-rules")

    open_sets = judged.where("fit is null").select("words").distinct()
    matched = matches(open_sets, mined).groupBy("words").agg(F.max("confidence").alias("confidence"))
    return judged.withColumn("words", F.when(F.col("fit").isNull(), F.col("words"))).join(matched, "words", "left").select(
        "page_id",
        "host",
        "path",
        F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")).alias("verdict"),
        "confidence",
    )
