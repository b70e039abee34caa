"""Quality rules, common lines, repeated passages, main text and url rules against plain
Python versions. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from latentrec.llm.jobs import url_verdicts
from latentrec.llm.line_dedup import drop_common_lines
from latentrec.llm.main_text import extract_main_text, main_text
from latentrec.llm.quality import judge_quality
from latentrec.llm.repeats import Symbols, drop_repeats, mark_copies, repeated_spans
from latentrec.llm.url_rules import HostRule, judge_urls, matching_item_sets, mine_block_rules

SPACE = " \t\n\x0b\x0c\r"


def texts(seed: int = 1) -> list[str | None]:
    """Made-up texts with shared passages, copies and odd white space."""
    pick = random.Random(seed)
    vocabulary = ["the", "of", "été", "Über", "x", "and", "kg", "42", "日本"]
    passage = " ".join(pick.choice(vocabulary) + str(i) for i in range(40))
    out = [" ".join(pick.choices(vocabulary, k=n)) + "\n" * (n % 3) + passage[: 5 * n] for n in (0, 1, 5, 30, 60, 90)]
    out += [out[-1], passage, "lead " + passage + " tail", passage + " " + passage, None, "", " \t", "a b " * 30, "same same " * 40]
    return out


def frame(spark, rows: list):
    return spark.createDataFrame([(i, t, "extra") for i, t in enumerate(rows)], "doc_id long, text string, quality string")


def test_quality_counts_match_a_plain_count(spark):
    rows = texts() + ["- a ##\n- a ##\n\n- b", "one two three one two three " * 9]
    for r in judge_quality(frame(spark, rows)).collect():
        text = rows[r.doc_id] or ""
        words = [w for w in re.split(f"[{SPACE}]+", text) if w]
        grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        covered = {j for i, g in enumerate(grams) if grams.count(g) > 1 for j in range(i, i + 3)}
        lines = [x for x in text.split("\n") if x.strip(SPACE)]
        q = r.quality
        assert (q.n_words, q.word_chars, q.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert (q.n_symbols, q.n_dup_lines) == (sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)))
        assert q.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (q.kept and q.base_failed)


def test_common_lines_stay_in_the_last_document(spark):
    shared, rare = "A line that is shared by all", "Another line, but held by two"
    rows = [f"{shared}\none\n{shared}", f"  {shared.upper()}\t\n{rare}", f"{rare}\n\n{shared}", None, "", "short\nshort"]
    table = frame(spark, rows).union(frame(spark, rows[:1]))  # one row repeated
    out = drop_common_lines(table).orderBy("doc_id").collect()
    assert [(r.text, r.n_lines, r.n_dropped) for r in out] == [("one", 3, 2)] * 2 + [(rare, 2, 1), (rows[2], 3, 0), ("", 1, 0), ("", 1, 0), (rows[5], 2, 0)]
    assert drop_common_lines(table.where("false")).count() == 0


def without_repeats(rows: list, split, window: int) -> dict:
    seen, out = set(), {}
    for i, t in enumerate(rows):
        parts = split(t or "")
        gone = [False] * len(parts)
        for s in range(len(parts) - window + 1):
            content = tuple(parts[s : s + window])
            if content in seen:
                gone[s : s + window] = [True] * window
            seen.add(content)
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = ([p for p, g in zip(parts, gone) if not g], len(parts), sum(gone), runs)
    return out


@pytest.mark.parametrize("unit, window", [("word", 20), ("byte", 100), ("word", 3), ("byte", 7)])
def test_repeated_passages_match_a_plain_search(spark, unit, window):
    rows = texts() + texts(2) + ["z" * 300]
    split, join = (lambda t: t.encode().split(), b" ".join) if unit == "word" else (lambda t: t.encode(), bytes)
    expected = without_repeats(rows, split, window)
    found = drop_repeats(frame(spark, rows).repartition(3), unit, window).collect()
    assert len(found) == len(rows)
    for r in found:
        kept, n, removed, runs = expected[r.doc_id]
        assert (bytes(r.kept), r.n_units, r.n_removed, r.n_spans) == (join(kept), n, removed, runs), rows[r.doc_id]


@pytest.mark.parametrize("partitions", ["1", "8"])
def test_split_groups_find_the_same_repeats(spark, partitions):
    def merged(spans):
        covered = sorted({i for s in spans for i in range(s.start, s.end)})
        starts = [i for i in covered if i - 1 not in covered]
        return [(s, next(e for e in range(s, 10**6) if e not in covered)) for s in starts]

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        for first in (5, 100):
            rows = [(first + i, 0, f"{i} " + " ".join(map(str, range(50))) + f" {i}") for i in range(30)]
            marked = mark_copies(spark.createDataFrame(rows, "doc_id long, version int, text string"))
            found = repeated_spans(marked, Symbols("word", 20), group_rows=4).collect()
            assert {(r.doc_id, s, e) for r in found for s, e in merged(r.spans)} == {(first + i, 1, 51) for i in range(1, 30)}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_a_phrase_with_unlike_surroundings_is_never_compared_in_one_task(spark):
    class Bounded(Symbols):
        """Fails in a task that compares a large part of all rows."""

        compared = 0

        def window_hashes(self, payloads, counts):
            self.compared += len(payloads)
            assert self.compared < 300
            return super().window_hashes(payloads, counts)

    phrase = " ".join(f"w{i}" for i in range(18))
    rows = [" ".join([*(f"a{i}x{j}" for j in range(9)), phrase, *(f"b{i}x{j}" for j in range(9))]) for i in range(600)]
    rows.append("new " + rows[3])
    marked = mark_copies(frame(spark, rows).select("doc_id", F.lit(0).alias("version"), "text"))
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = repeated_spans(marked, Bounded("word", 20), group_rows=10).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert {(r.doc_id, i) for r in found for s in r.spans for i in range(s.start, s.end)} == {(600, i) for i in range(1, 37)}


PAGE = """<html><head><title>T</title><script>var x = "<p>no</p>";</script></head><body><nav><a href="/">Home</a></nav>
<div class="ad">Buy this, now.</div><article><h1>A  title</h1><p><b>Bold &amp; plain<br>text, here.<p>Second &eacute;.</p>
<section id="comments"><p>I like this, very much.</p></section></article><aside>More, to read.</aside><footer>&copy; us, here.</footer>"""


def test_main_text_keeps_the_article_only():
    assert main_text(PAGE) == "A title\nBold & plain text, here.\nSecond é."
    assert main_text("<div><ul><li>a<li>b</ul></div><div><p>Prose, with marks. And more.</p><p>Short.</p></div>") == "Prose, with marks. And more.\nShort."
    assert main_text("") == main_text("<p></p>") == "" and main_text("plain < text") == "plain < text"


def test_main_text_inside_a_form_or_a_wrapper_with_a_telling_name():
    # Made-up pages.
    prose = "<h1>Title</h1><p>The first part, which is long. It has more.</p><p>And a second, as long. It ends here.</p>"
    side = '<div class="sidebar"><p>Read on, too.</p></div><div id="comments"><article><p>' + "Nice, very nice. " * 30 + "</p></article></div>"
    text = "Title\nThe first part, which is long. It has more.\nAnd a second, as long. It ends here."
    for start, end in [("<form id=f>", "</form>"), ("<div class='content with-sidebar'>", "</div>"), ("<form><div class='social header'>", "</div></form>")]:
        for article in (f"<article>{prose}</article>", f"<main>{prose}</main>"):
            assert main_text(f"<body>{start}{article}{side}{end}") == text
            assert main_text(f"<body>{start}{article}{end}{side.split('<div id')[0]}") == text
        assert main_text(f"<body>{start}<div>{prose}</div>{end}") == text
    assert main_text(f"<article class='post has-notice'>{prose}</article>") == text
    assert main_text(f"<article>{prose}</article><div class='related'><article><p>Other, short.</p></article></div>{side}") == text


def test_main_text_of_odd_rows(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, 0), (1, "u", PAGE, 0), (2, None, None, 0), (3, "v", "", 0)], "page_id long, url string, html string, text int")
    assert sorted(r.n_chars for r in extract_main_text(pages).collect()) == [0, 0, len(main_text(PAGE)), len(main_text(PAGE))]


def test_url_rules_and_mined_rules(spark):
    # Made-up hosts: pages of bad.net's shop are labelled as low quality.
    urls = [f"http://bad.net/shop/{i}" for i in range(20)] + [f"http://good.net/shop/{i}" for i in range(20)]
    urls += ["HTTP://A.Example.org/es/x?q", "https://example.org", "x.com/fr/", None, "http://bad.net/about"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([(i, int(i >= 20), 0) for i in range(40)], "doc_id long, quality int, toxic int")
    out = {r.page_id: r for r in judge_urls(pages, labels, (HostRule("allow", "org", "/"), HostRule("block", "example.org", "/es/"))).collect()}
    assert len(out) == len(urls)
    assert {out[i].verdict for i in range(20)} == {"block"} and {out[i].verdict for i in range(20, 40)} == {"allow"}
    assert (out[40].host, out[40].path, out[40].rule, out[40].verdict) == ("a.example.org", "/es/x", "example.org/es/", "block")
    assert (out[41].host, out[41].path, out[41].rule) == ("example.org", "", None)
    assert [(out[i].host, out[i].path) for i in (42, 43)] == [("", ""), ("", "")]
    assert judge_urls(pages, labels.where("false")).where("verdict = 'block'").count() == 0


def test_labels_belong_to_the_document_named_in_the_url(spark, scratch_dir):
    # Made-up hosts and labels.
    urls = [f"http://{'bad' if i < 20 else 'good'}.net/en/{1000 + i}{('', '.html', '?page=2', '#top')[i % 4]}" for i in range(40)] + [None, "http://good.net/"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{scratch_dir}/pages.parquet")
    spark.createDataFrame([(1000 + i, int(i >= 20), 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    out = {r.page_id: r.verdict for r in url_verdicts(spark, scratch_dir).collect()}
    assert out == {i: "block" if i < 20 else "allow" for i in range(42)}


def test_mined_rules_are_minimal_and_confident(spark):
    rows = [(["a", "b"], True)] * 8 + [(["a", "c"], False)] * 8 + [(["b", "c"], True)] * 8
    labelled = spark.createDataFrame(rows, "items array<string>, block boolean").withColumn("tokens", F.col("items"))
    rules = mine_block_rules(labelled, 0.1, 0.9)
    assert [r.rule for r in rules.collect()] == [["b"]]
    assert sorted(r.tokens for r in matching_item_sets(labelled, rules).collect()) == [["a", "b"], ["b", "c"]]
    assert mine_block_rules(labelled, 0.1, 0.9, min_rows=17).count() == mine_block_rules(labelled, min_rows=25).count() == 0


def plain_block_rules(rows: list, min_rows: int, confidence: float) -> set:
    """Every minimal token set that blocks, found by trying all."""
    tokens, rules = sorted({t for ts, _ in rows for t in ts}), set()
    for size in range(1, len(tokens) + 1):
        for rule in map(frozenset, combinations(tokens, size)):
            held = [block for ts, block in rows if rule <= set(ts)]
            if sum(held) >= min_rows and sum(held) >= confidence * len(held):
                rules.add(rule)
    return {r for r in rules if not any(r - {t} in rules for t in r)}


def test_verdicts_follow_from_all_rules(spark):
    pick = random.Random(4)
    parts = ["news", "shop", "blog", "old", "en", "ads"]
    urls = ["http://x.net/" + "/".join([p for p in parts if pick.random() < 0.4] + [str(i)]) for i in range(300)]
    block = [("ads" in u) != (pick.random() < 0.2) or "shop/old" in u for u in urls]
    labels = spark.createDataFrame([(i, 1 - int(b), 0) for i, b in enumerate(block[:200])], "doc_id long, quality int, toxic int")
    pages = spark.createDataFrame([(i, u, "own", i) for i, u in enumerate(urls)], "page_id long, url string, tokens string, matched long")
    tokens = [{"host=x.net", "host=net", *(f"path={p}" for p in u.split("/")[3:-1])} for u in urls]
    rules = plain_block_rules(list(zip(tokens, block))[:200], 10, 0.6)
    out = judge_urls(pages, labels).collect()
    assert rules and {r.page_id: (r.verdict, r.tokens, r.matched) for r in out} == {i: ("block" if any(rule <= t for rule in rules) else "allow", "own", i) for i, t in enumerate(tokens)}


def test_pages_that_share_a_long_path_do_not_multiply_rules(spark):
    # Made-up urls with 45 parts in common.
    shared = "/".join(f"part{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(45))
    urls = [f"http://a.b.net/{shared}/{'bad' if i % 2 else 'good'}/{i}" for i in range(80)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(80)], "doc_id long, quality int, toxic int")
    assert {r.page_id: r.verdict for r in judge_urls(pages, labels).collect()} == {i: "block" if i % 2 else "allow" for i in range(80)}
