"""Jobs over the saved model against NumPy, with vectors broadcast and shuffled."""

from __future__ import annotations

import os

import numpy as np
import pytest

from latentrec.operators import scoring
from latentrec.plans import line_ingest, saved_model, training
from latentrec.sources.tables import read_ratings_table
from test_als import numpy_als


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def tables(spark, folder):
    """Valid ratings, user vectors and item vectors as plain Python values."""
    m = saved_model.load_saved_model(spark, folder)
    vectors = [{r["id"]: np.array(r["features"]) for r in side.collect()} for side in (m.users, m.items)]
    return [tuple(r)[:3] for r in read_ratings_table(spark, folder).select("user_id", "item_id", "rating").collect()], *vectors


def ridge(rows, fixed: dict, reg: float = 0.01) -> dict:
    """One regression per key over (key, fixed id, rating) rows."""
    by_key: dict = {}
    for key, other, rating in rows:
        if other in fixed:
            by_key.setdefault(key, []).append((fixed[other], rating))
    out = {}
    for key, pairs in by_key.items():
        y, r = np.array([p[0] for p in pairs]), np.array([p[1] for p in pairs])
        out[key] = np.linalg.solve(y.T @ y + reg * np.eye(y.shape[1]), y.T @ r)
    return out


def assert_vectors(found: dict, expected: dict) -> None:
    assert set(found) == set(expected)
    for k, v in expected.items():
        np.testing.assert_allclose(found[k], v, rtol=1e-6, atol=1e-8)


def test_item_vectors_solved_against_saved_users(spark, folder, tables):
    ratings, users, _ = tables
    found = {r["item_id"]: r["features"] for r in saved_model.solve_item_factors(spark, folder).collect()}
    assert_vectors(found, ridge([(i, u, r) for u, i, r in ratings], users))


def test_merged_and_folded_in_users(spark, folder, tables):
    ratings, users, items = tables
    fresh = ridge(ratings, items)
    merged = saved_model.merge_user_factors(spark, folder).collect()
    assert_vectors({r["user_id"]: r["features"] for r in merged}, users | fresh)
    assert {r["user_id"] for r in merged if r["source"] == "new"} == set(fresh)
    folded = {r["user_id"]: r["features"] for r in saved_model.fold_in_missing_users(spark, folder).collect()}
    assert_vectors(folded, {u: v for u, v in fresh.items() if u not in users})


@pytest.mark.parametrize("how", ["left", "inner"])
def test_predictions_without_broadcast(spark, folder, tables, how):
    ratings, users, items = tables
    m = saved_model.load_saved_model(spark, folder)
    rows = read_ratings_table(spark, folder)
    predicted = scoring.predict(rows, m.users, m.items, how, m.n_users, m.n_items, m.rank, broadcast_bytes=0)
    # The ratings are in the plan once: hot ids were counted before, for both joins.
    plan = predicted._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert sum("Relation" in line and "rating#" in line for line in plan) == 1
    key = lambda r: (r[0], r[1], r[2], r[3] is None, r[3] or 0.0)
    found = sorted((tuple(r) for r in predicted.select("user_id", "item_id", "rating", "prediction").collect()), key=key)
    expected = [(u, i, r, float(users[u] @ items[i]) if u in users and i in items else None) for u, i, r in ratings]
    expected = sorted((r for r in expected if how == "left" or r[3] is not None), key=key)
    assert [r[:3] for r in found] == [r[:3] for r in expected]
    assert [r[3] for r in found] == [r[3] if r[3] is None else pytest.approx(r[3], rel=1e-9, abs=1e-12) for r in expected]


def test_fit_jobs_take_their_parameters(spark, data_dir, scratch_dir):
    small = os.path.join(data_dir, "sf0.001")
    expected = numpy_als(read_ratings_table(spark, small).toPandas(), 3, 0.1, 2)[2]
    assert training.fit_and_evaluate_ratings(spark, small, 3, 0.1, 2).first()["mse"] == pytest.approx(expected, rel=1e-9)
    expected = numpy_als(line_ingest.read_ratings(spark, small).toPandas(), 3, 0.1, 2)[2]
    found = line_ingest.fit_and_evaluate(spark, small, os.path.join(scratch_dir, "bad"), 3, 0.1, 2).first()
    assert found["mse"] == pytest.approx(expected, rel=1e-9) and found["n_dropped"] == 0


def test_grid_of_the_callers_choice(spark, data_dir):
    rows = training.grid_search(spark, os.path.join(data_dir, "sf0.001"), (2, 3), (0.1,), (1, 2)).collect()
    assert [(r["rank"], r["reg"], r["iterations"]) for r in rows] == [(2, 0.1, 1), (2, 0.1, 2), (3, 0.1, 1), (3, 0.1, 2)]
    assert [r["mse"] for r in rows if r["is_best"]] == [min(r["mse"] for r in rows)]


def test_rows_are_scored_alike_whatever_the_size_of_the_vectors(spark):
    # Made-up ratings: user 1 holds half of them, some ids have no vector and some rows no id.
    rows = [(1 if k % 2 else k % 37, None if k % 50 == 0 else k % 23, k % 9 / 2, k, f"row {k}") for k in range(600)] + [(None, 3, 1.0, k, None) for k in range(9)]
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double, ts bigint, note string")
    pick = np.random.default_rng(7)
    users, items = {i: pick.random(5) for i in range(30)}, {i: pick.random(5) for i in range(2, 40)}
    tables = [spark.createDataFrame([(i, v.tolist()) for i, v in t.items()], "id bigint, features array<double>") for t in (users, items)]
    for how in ("left", "inner"):
        want = {}
        for u, i, _, ts, note in rows:
            if u in users and i in items:
                want[u, i, ts, note] = [users[u][:2] @ items[i][:2], users[u][2:] @ items[i][2:]]
            elif how == "left":
                want[u, i, ts, note] = [None, None]
        for limit in (None, 0, 30 * 88):  # both tables broadcast, neither, only the users'
            scored = scoring.score_models(df, *tables, [2, 3], how, 30, 38, limit).collect()
            got = {(r["user_id"], r["item_id"], r["ts"], r["note"]): [r["_score0"], r["_score1"]] for r in scored}
            assert len(scored) == len(want) and set(got) == set(want)
            assert all(got[k] == (v if v[0] is None else pytest.approx(v)) for k, v in want.items())


def test_scoring_shuffles_rows_without_vectors(spark):
    rows = spark.range(200).selectExpr("id % 20 AS user_id", "id % 7 AS item_id", "1.0D AS rating")
    vectors = spark.range(20).selectExpr("id", "array(1.0D, 2.0D) AS features")
    plan = scoring.predict(rows, vectors, vectors, "left", 20, 20, 2, broadcast_bytes=0)._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan and "_u#" not in plan
