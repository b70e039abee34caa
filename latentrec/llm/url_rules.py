"""Judging urls by fixed host rules and by rules mined from labelled pages."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latentrec.llm.text import ascii_lower
from latentrec.operators.joins import join_small
from latentrec.plans.lineage import Materializer

_BLOCK = "verdict=block"


class HostRule(NamedTuple):
    """``verdict`` for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty where there is no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return ascii_lower(F.regexp_extract(url, pattern, 1)), F.regexp_extract(url, pattern, 2)


def url_tokens(host: Column, path: Column) -> Column:
    """The parts of a url that rules can name: each domain the host belongs to, and the path's
    lower-cased parts that hold a letter. Numbers are left out, as they name single pages."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.concat(F.lit("host="), F.array_join(F.slice(labels, i, F.size(labels)), ".")))
    parts = F.filter(F.split(F.lower(path), r"[/._-]+"), lambda p: p.rlike(r"\p{L}"))
    return F.array_sort(F.array_distinct(F.concat(domains, F.transform(parts, lambda p: F.concat(F.lit("path="), p)))))


def token_classes(labelled: DataFrame) -> DataFrame:
    """``token, item``: tokens that occur in exactly the same rows of ``labelled(tokens, block)`` share an
    ``item``, the first of them. Rows are compared by two sums of hashes of their numbers."""
    # Numbered in a step of its own: beside explode, every token would get a number.
    rows = labelled.select(F.monotonically_increasing_id().alias("row"), "tokens")
    rows = rows.select("row", F.explode(F.array_distinct("tokens")).alias("token"))
    # 32 bits each, so that the sums of any number of rows that Spark can count fit.
    sums = [F.sum(F.xxhash64(F.lit(i), "row").bitwiseAND((1 << 31) - 1)) for i in range(3)]
    found = rows.groupBy("token").agg(F.struct(F.count("*"), *sums).alias("where"))
    first = found.groupBy("where").agg(F.min("token").alias("item"))
    return found.join(first, "where").select("token", "item")


def as_items(tokens: DataFrame, classes: DataFrame) -> DataFrame:
    """The distinct ``tokens`` of a table with the ``items`` they stand for; tokens without one are left out."""
    each = tokens.select("tokens").distinct().select("tokens", F.explode("tokens").alias("token"))
    return join_small(each, classes, "token", row_bytes=512).groupBy("tokens").agg(F.collect_set("item").alias("items"))


def mine_block_rules(items: DataFrame, min_support: float = 0.002, min_confidence: float = 0.6, min_rows: int = 10) -> DataFrame:
    """Association rules "a url with all these items is to be blocked".

    ``items`` has ``items`` and the boolean ``block``. FP-growth finds the item sets of blocked rows that
    at least ``min_support`` of all rows, and ``min_rows`` rows, share; a rule stays when
    ``min_confidence`` of the rows with its items are blocked, and when no rule with fewer of its
    items does the same. Returns ``rule`` (items) and ``confidence``; no labelled rows give no rules.
    """
    least = max(min_support, min_rows / max(1, items.count()))
    if least > 1:
        return items.sparkSession.createDataFrame([], "rule array<string>, confidence double")
    marked = F.when(F.col("block"), F.array_append("items", _BLOCK)).otherwise(F.col("items"))
    model = FPGrowth(itemsCol="items", minSupport=least, minConfidence=min_confidence).fit(items.select(marked.alias("items")))
    rules = model.associationRules.where(F.col("consequent")[0] == _BLOCK).select(F.array_sort("antecedent").alias("rule"), "confidence")
    # A rule is needless if leaving out one item gives a rule too.
    shorter = rules.select(F.col("rule").alias("longer"), F.explode(F.transform("rule", lambda t: F.array_remove("rule", t))).alias("rule"))
    needless = shorter.join(rules.select("rule"), "rule").select(F.col("longer").alias("rule"))
    return rules.join(needless, "rule", "left_anti")


def matching_item_sets(items: DataFrame, rules: DataFrame) -> DataFrame:
    """The rows of ``items(tokens, items)`` that hold all items of some rule, as distinct ``tokens``.

    An inverted index from each rule's longest item, the most telling one, to the rule finds the
    candidates; the whole rule is then checked on each.
    """
    index = rules.select(F.array_max(F.transform("rule", lambda t: F.struct(F.length(t).alias("n"), t.alias("t"))))["t"].alias("item"), "rule")
    found = join_small(items.select("tokens", "items", F.explode("items").alias("item")), index, "item", row_bytes=512)
    return found.where(F.size(F.array_except("rule", "items")) == 0).select("tokens").distinct()


def judge_urls(pages: DataFrame, labels: DataFrame, host_rules: tuple[HostRule, ...] = (), document: Column | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` ('allow' or 'block') to every page.

    The longest host rule that fits decides and is named in ``rule``; other urls are blocked
    if they match a rule mined from ``labels`` (``doc_id``, ``quality``,
    ``toxic``; low quality or toxic means block) and allowed otherwise. ``document`` gives the
    ``doc_id`` of a page's document, by default its ``page_id``. A null url has an
    empty host and path. Columns of ``pages`` with these four names are replaced; the others
    pass through, repeated rows included.

    Url parts that labelled pages always share count as one item when rules are mined. One of
    them in a url then stands for all, as rules with each of them would have it. So a long path
    that many pages have in common doesn't multiply the item sets.
    """
    host, path = split_url(F.col("url"))
    document = F.col("page_id") if document is None else document
    judged = pages.select(F.struct("*").alias("page"), host.alias("host"), path.alias("path"), document.alias("document"))

    def fits(r: HostRule) -> Column:
        return ((F.col("host") == r.host) | F.col("host").endswith(f".{r.host}")) & F.col("path").startswith(r.path)

    by_length = sorted(host_rules, key=lambda r: -len(r.host + r.path))
    nothing = F.lit(None).cast("string")
    judged = judged.withColumn("rule", F.coalesce(*[F.when(fits(r), F.lit(r.host + r.path)) for r in by_length], nothing))
    fixed = F.coalesce(*[F.when(F.col("rule") == r.host + r.path, F.lit(r.verdict)) for r in by_length], nothing)

    keep = Materializer(pages.sparkSession, cut_every=1)
    judged = judged.withColumn("tokens", url_tokens(F.col("host"), F.col("path")))
    bad = labels.groupBy(F.col("doc_id").alias("document")).agg(F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("block"))
    labelled = keep(judged.select("document", "tokens").join(bad.where(F.col("block").isNotNull()), "document").select("tokens", "block"), final=True)
    classes = keep(token_classes(labelled), final=True)
    rules = mine_block_rules(labelled.join(as_items(labelled, classes), "tokens"))
    blocked = keep(matching_item_sets(as_items(judged, classes), rules).withColumn("matched", F.lit(True)), final=True)

    mined = F.when(F.col("matched"), F.lit("block")).otherwise(F.lit("allow"))
    judged = join_small(judged, blocked, "tokens", "left", row_bytes=1024).withColumn("verdict", F.coalesce(fixed, mined))
    others = [F.col("page")[c].alias(c) for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return judged.select(*others, "host", "path", "rule", "verdict")
