"""Catalogue search against plain searches: top lists, similar movies, list quality, and the recall of
the cluster-pruned search."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from latentrec.plans import saved_model, training
from latentrec.plans.als import train_als
from latentrec.sources.tables import read_factors, read_movies, read_ratings_table


@pytest.mark.parametrize("tables", ["sf0.001", "odd", "sf0.01"])
def test_pruned_search_recall(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    approx = saved_model.approx_top_n_recommendations(spark, folder).collect()
    exact = saved_model.top_n_recommendations(spark, folder).collect()
    a = {(r["user_id"], r["item_id"]) for r in approx}
    e = {(r["user_id"], r["item_id"]) for r in exact}
    assert len(a) == len(e)
    assert len(a & e) / len(e) >= 0.9
    scores = {(r["user_id"], r["item_id"]): r["score"] for r in exact}
    for r in approx:
        if (r["user_id"], r["item_id"]) in scores:
            assert r["score"] == pytest.approx(scores[(r["user_id"], r["item_id"])], rel=1e-12)


def test_recall_report_counts_exact_hits(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    rows = saved_model.approx_top_n_recall_report(spark, folder).collect()
    exact_users = {r["user_id"] for r in saved_model.top_n_recommendations(spark, folder).collect()}
    assert {r["user_id"] for r in rows} == exact_users
    for r in rows:
        assert r["n_returned"] == 10 and 0 <= r["n_found"] <= 10
        assert r["recall"] == pytest.approx(r["n_found"] / 10)
    assert sum(r["recall"] for r in rows) / len(rows) >= 0.9


def plain_top(users: dict, items: dict, k: int, without: set, digits: int | None) -> set:
    out = set()
    for u, x in users.items():
        scored = [(sum(a * b for a, b in zip(x, y)), i) for i, y in items.items() if (u, i) not in without]
        ranked = sorted(scored, key=lambda s: (-(s[0] if digits is None else round(s[0], digits)), s[1]))[:k]
        out |= {(u, i, n) for n, (_, i) in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_similar_movies_equal_a_plain_search(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    titles = {r["item_id"]: r["title"] for r in read_movies(spark, folder).collect()}
    vectors = {r["id"]: np.array(r["features"]) for r in read_factors(spark, folder, "item").collect() if r["id"] in titles and any(r["features"])}
    ids = sorted(vectors)
    x = np.array([vectors[i] / np.linalg.norm(vectors[i]) for i in ids])
    cosine = x @ x.T
    got = saved_model.similar_movies(spark, folder).collect()
    assert len(got) == len(ids) * min(10, len(ids) - 1)
    lists = {}
    for r in got:
        lists.setdefault(r["item_id"], {})[r["position"]] = r
    for a, i in enumerate(ids):
        order = sorted((b for b in range(len(ids)) if b != a), key=lambda b: (-round(cosine[a, b], 9), ids[b]))[:10]
        assert [lists[i][n + 1]["similar_item_id"] for n in range(len(order))] == [ids[b] for b in order]
        for n, b in enumerate(order):
            assert lists[i][n + 1]["similarity"] == pytest.approx(cosine[a, b], abs=1e-12) and lists[i][n + 1]["similar_title"] == titles[ids[b]]


def test_top_list_quality_equals_a_plain_count(spark, data_dir):
    ratings = read_ratings_table(spark, os.path.join(data_dir, "sf0.001"))
    got = {r["method"]: r for r in training.top_list_quality(ratings, 3, 0.1, 2, n=10).collect()}
    rows = training.with_split(ratings).toPandas()
    train, test = rows[rows.split == "train"], rows[rows.split == "test"]
    model = train_als(ratings.where("ts % 10 < 6"), 3, 0.1, 2)
    u = {r["id"]: r["features"] for r in model.user_factors.collect()}
    p = {r["id"]: r["features"] for r in model.item_factors.collect()}
    counts = train.groupby("item_id").size().astype(float)
    seen = set(zip(train.user_id, train.item_id))
    liked = {(a, b) for a, b, r in zip(test.user_id, test.item_id, test.rating) if r >= 4 and b in p and a in u} - seen
    users = {a for a, _ in liked}
    lists = {
        "model": plain_top({a: u[a] for a in users}, p, 10, seen, 6),
        "popularity": plain_top({a: [1.0] for a in users}, {i: [c] for i, c in counts.items()}, 10, seen, None),
    }
    for method, found in lists.items():
        hits = liked & {(a, i) for a, i, _ in found}
        shares = [len([1 for h in hits if h[0] == a]) / len([1 for x in liked if x[0] == a]) for a in users]
        r = got[method]
        assert (r["n_users"], r["n_liked"], r["n_found"]) == (len(users), len(liked), len(hits))
        assert r["recall"] == pytest.approx(sum(shares) / len(shares))
