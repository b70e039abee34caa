"""Whitening, source mixing and fill-in-middle against plain Python versions. All rows are made up
for the tests."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from latentrec.llm.fill_in_middle import fill_in_middle, restored
from latentrec.llm.mixing import mix_sources, permuted
from latentrec.llm.whitening import as_integers, whiten


def plain_fill_in_middle(doc_id, text):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_match_a_plain_cut_and_are_restored(spark):
    texts = [None, "", "\n", "\n\n\n", "one", "a\nb", "a\nb\n", "with <P> in it\nx", "<\nS>\n<", "$1\\\n\r\n é日本𝄞\n\x85x\n", "x\n" * 300_000, "long " * 400_000]
    texts += ["".join(f"{i} 😀 line\n" for i in range(n)) for n in range(40)]
    rows = [(i, t, "extra") for i, t in enumerate(texts)] + [(None, "a\nb\nc", "extra"), (5, "a\nb", "extra")]
    made = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, form string"))
    out = made.withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert len(out) == len(rows)
    assert Counter(r.form for r in out)["spm"] and Counter(r.form for r in out)["psm"]
    expected = Counter((d, *plain_fill_in_middle(d, t), t or "") for d, t, _ in rows)
    assert Counter(tuple(r) for r in out) == expected
    assert {r.form for r in fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, form string"), percent=0).collect()} == {"plain"}


def whitened_by_numpy(x: np.ndarray, components: int):
    centred = x - x.sum(axis=0) / len(x)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1], axes[:, ::-1]
    return centred @ axes[:, :components] / np.sqrt(values[:components]), values[:components] / values.sum()


@pytest.mark.parametrize("deviations", [np.ones(12), np.geomspace(1, 0.03, 12), np.r_[1, 0.6, 0.3, np.zeros(9)]])
def test_whitening_matches_an_eigenvalue_solver(spark, deviations):
    pick = np.random.default_rng(2)
    turn = np.linalg.qr(pick.standard_normal((12, 12)))[0]
    vectors = (pick.standard_normal((400, 12)) * deviations) @ turn
    if deviations[-1] == 0:
        vectors = np.round(pick.standard_normal((400, 3)) * 50) @ np.eye(3, 12)  # nine dimensions without variance
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(900, None, 0), (901, [1.0] * 11 + [None], 0), (902, [float("nan")] * 12, 0), (903, [float("-inf")] + [0.0] * 11, 0), (904, [1.0, 2.0], 0), (905, [], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, component int")
    out = whiten(table.select("*", as_integers(F.col("embedding")).alias("x"))).collect()

    x = np.floor(vectors * 1024).astype(np.int64) + 100_000
    found = min(8, int((deviations > 0).sum()))
    expected, explained = whitened_by_numpy(x, found)
    got = np.zeros((400, found))
    for r in out:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.n == 400 and r.identity_error < 1e-9 and abs(r.explained / explained[r.component - 1] - 1) < 1e-9
        assert r.deviation == sum((400 * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], x.sum(axis=0)))
    assert len(out) == 400 * found
    signs = np.sign((got * expected).sum(axis=0))
    np.testing.assert_allclose(got * signs, expected, atol=1e-8)


def test_whitening_without_variance(spark):
    table = spark.createDataFrame([(1, [3, 4]), (2, [3, 4]), (None, [3, 4])], "vec_id long, x array<long>")
    for few in (table, table.where("vec_id = 1"), table.where("false")):
        assert whiten(few).count() == 0


def shared_out(sizes: list[int], total: float, weights=(5, 2, 1)) -> list[float]:
    """Targets by sharing the excess again and again."""
    target, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_ and total > 1e-9:
        level = total / sum(weights[i % 3] for i in open_)
        total = 0.0
        for i in list(open_):
            target[i] += level * weights[i % 3]
            if target[i] >= 2 * sizes[i]:
                total += target[i] - 2 * sizes[i]
                target[i] = 2.0 * sizes[i]
                open_.remove(i)
    return target


def test_sources_are_mixed_to_their_targets(spark):
    pick = np.random.default_rng(3)
    names = ["Z", "a", "é", "\U0001f600", "￮", None]
    share = [0.5, 0.2, 0.1, 0.1, 0.09, 0.01]
    rows = [(i, " ".join(["w"] * int(pick.integers(0, 400))) or None, names[pick.choice(6, p=share)], 1) for i in range(900)]
    rows += [(1, "same id twice", "Z", 1), (None, "no id", "a", 1), (2000, "word \t\n" * 70_000, "Z", 1)] + [(7000, "a row\x0brepeated", "é", 1)] * 3
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    out = mix_sources(table).collect()
    again = mix_sources(table.repartition(5)).collect()
    assert len(out) == len(rows)
    taken = lambda r: sum(p.length for p in r.pieces)
    key = lambda r: (str(r.doc_id), r.size, taken(r))
    assert sorted(map(key, out)) == sorted(map(key, again))

    size = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert Counter((r.doc_id, r.source, r.size) for r in out) == Counter((d, s, size(t)) for d, t, s, _ in rows)
    order = sorted([n for n in names if n is not None], key=lambda n: [ord(c) for c in n]) + [None]
    sizes = [sum(r.size for r in out if r.source == n) for n in order]
    for name, own, target in zip(order, sizes, shared_out(sizes, 1.5 * sum(sizes))):
        mine = [r for r in out if r.source == name]
        assert all(r.source_size == own and abs(r.target - target) < 1e-6 * target for r in mine)
        assert abs(sum(map(taken, mine)) - target) <= 64
    for r in out:
        uses = Counter(w for p in r.pieces for w in range(p.start, p.start + p.length))
        assert all(0 <= w < r.size and n <= 2 for w, n in uses.items())
    slots = Counter()
    for r in out:
        for p in r.pieces:
            slots[r.source, p.slot] += p.length
    assert max(slots.values()) == 64 and sum(n < 64 for n in slots.values()) <= 2 * len(names)
    assert mix_sources(table.where("false")).count() == 0 and {taken(r) for r in mix_sources(table.where("text is null")).collect()} == {0}


def test_permutations_are_one_to_one(spark):
    for n in (1, 2, 7, 1000):
        order = [r[0] for r in spark.range(n).select(permuted(F.col("id"), F.lit(n), F.lit(3))).collect()]
        assert sorted(order) == list(range(n)) and (n < 8 or order != sorted(order))
