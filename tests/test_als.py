"""Training: hand-computed half-steps, agreement with a NumPy trainer, both join paths,
the objective never rising, normal equations met, and resuming a stopped run."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest

from latentrec.operators.blocks import ridge_solution
from latentrec.plans import saved_model, training
from latentrec.plans.als import RatingLayout, train_als, train_together, training_objective
from latentrec.plans.lineage import Materializer
from latentrec.sources.tables import read_ratings_table

FIVE_ROWS = [(1, 1, 5.0, 1000000000), (1, 2, 3.0, 1000000015), (2, 1, 4.0, 1000000026),
             (2, 3, 1.0, 1000000037), (4, 2, 2.0, 1000000048)]
SCHEMA = "user_id bigint, item_id bigint, rating double, ts bigint"


def _as_dict(df):
    return {r["id"]: list(r["features"]) for r in df.collect()}


@pytest.fixture()
def five(spark):
    return spark.createDataFrame(FIVE_ROWS, SCHEMA)


@pytest.fixture()
def start_items(spark):
    return spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 1.0])], "id bigint, features array<double>")


def test_five_row_half_steps(five, start_items):
    seen = {}

    def hook(it, side, users, items):
        seen[side] = (_as_dict(users), _as_dict(items))

    model = train_als(five, rank=2, reg=1.0, iterations=1, initial_items=start_items, on_half_step=hook)
    users = seen["user"][0]
    assert set(users) == {1, 2, 4}
    np.testing.assert_allclose(users[1], [2.5, 1.5], atol=1e-12)
    np.testing.assert_allclose(users[2], [1.8, -0.4], atol=1e-12)
    np.testing.assert_allclose(users[4], [0.0, 1.0], atol=1e-12)
    items = _as_dict(model.item_factors)
    np.testing.assert_allclose(items[1], [1.854080, 0.082738], atol=1e-6)
    np.testing.assert_allclose(items[2], [0.447761, 1.134328], atol=1e-6)
    np.testing.assert_allclose(items[3], [0.409091, -0.090909], atol=1e-6)
    err = training.training_error_on(model, five).first()
    assert err["n_scored"] == 5 and err["n_dropped"] == 0
    assert err["mse"] == pytest.approx(0.275024, abs=1e-6)


def _hashed(side, x, d, seed=42):
    return int(hashlib.md5(f"{seed}:{side}:{x}:{d}".encode()).hexdigest()[:8], 16) / 2**32


def numpy_als(pdf, rank, reg, iterations):
    u_ids, i_ids = np.unique(pdf.user_id), np.unique(pdf.item_id)
    ui, ii, r = np.searchsorted(u_ids, pdf.user_id), np.searchsorted(i_ids, pdf.item_id), pdf.rating.values
    p = np.array([[_hashed("item", x, d) for d in range(rank)] for x in i_ids])

    def solve(si, oi, y, n):
        a = np.zeros((n, rank, rank))
        b = np.zeros((n, rank))
        np.add.at(a, si, y[oi][:, :, None] * y[oi][:, None, :])
        np.add.at(b, si, r[:, None] * y[oi])
        return np.linalg.solve(a + reg * np.eye(rank), b[:, :, None])[:, :, 0]

    for _ in range(iterations):
        u = solve(ui, ii, p, len(u_ids))
        p = solve(ii, ui, u, len(i_ids))
    return dict(zip(u_ids, u)), dict(zip(i_ids, p)), ((r - (u[ui] * p[ii]).sum(1)) ** 2).mean()


def test_matches_numpy_trainer(spark, data_dir):
    ratings = read_ratings_table(spark, os.path.join(data_dir, "sf0.001"))
    users, items, mse = numpy_als(ratings.toPandas(), 10, 0.01, 3)
    model = train_als(ratings, 10, 0.01, 3)
    got = _as_dict(model.item_factors)
    assert set(got) == set(items)
    for k, v in items.items():
        np.testing.assert_allclose(got[k], v, rtol=1e-7, atol=1e-7)
    assert training.training_error_on(model, ratings).first()["mse"] == pytest.approx(mse, rel=1e-9)


@pytest.mark.parametrize("rank", [3, 13])
def test_hot_item_however_the_ratings_are_dealt(spark, rank):
    # Made-up ratings where one item holds a third of all rows.
    rows = [(u, 7 if u % 3 == 0 else u % 11, float(1 + (u * 7) % 9) / 2, u) for u in range(600)]
    rows += [(u, 3, 2.5, 10_000 + u) for u in range(0, 600, 5)]
    df = spark.createDataFrame(rows, SCHEMA)
    want = numpy_als(df.toPandas(), rank, 0.1, 2)
    for partitions in (1, 3, 40):
        model = train_als(df, rank, 0.1, 2, layout=RatingLayout(df, Materializer(spark), partitions))
        for got, side in ((_as_dict(model.user_factors), want[0]), (_as_dict(model.item_factors), want[1])):
            assert set(got) == set(side)
            for k in got:
                np.testing.assert_allclose(got[k], side[k], rtol=1e-7, atol=1e-7)


def test_hot_user_and_hot_item(spark):
    # Made-up ratings where user 5 and item 7 hold about a third of the rows each.
    rows = [(5 if k % 3 == 0 else k % 90, 7 if k % 3 == 1 else k % 41, float(1 + (k * 7) % 9) / 2, k) for k in range(900)]
    df = spark.createDataFrame(rows, SCHEMA)
    want = numpy_als(df.toPandas(), 4, 0.1, 2)
    for partitions, spread in ((2, False), (12, True)):
        layout = RatingLayout(df, Materializer(spark), partitions)
        assert layout.blocks["user"].has_spread == spread
        model = train_als(df, 4, 0.1, 2, layout=layout)
        for got, side in ((_as_dict(model.user_factors), want[0]), (_as_dict(model.item_factors), want[1])):
            assert set(got) == set(side)
            for k in got:
                np.testing.assert_allclose(got[k], side[k], rtol=1e-7, atol=1e-7)


def test_ratings_are_dealt_once_into_few_blocks(spark, data_dir):
    ratings = read_ratings_table(spark, os.path.join(data_dir, "sf0.001"))
    layout = RatingLayout(ratings, Materializer(spark))
    train_als(ratings, 3, 0.1, 2, layout=layout)
    assert list(layout.blocks) == ["user"]
    # More shuffle partitions must not mean more copies of the items' vectors.
    assert layout.blocks["user"].partitions == spark.sparkContext.defaultParallelism


def test_learning_curve_matches_numpy_trainer(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    curve = {r["iteration"]: r for r in training.learning_curve(spark, folder).collect()}
    assert sorted(curve) == list(range(1, 11))
    ratings = read_ratings_table(spark, folder).toPandas()
    for iterations in (1, 4, 10):
        mse = numpy_als(ratings, 10, 0.01, iterations)[2]
        assert curve[iterations]["mse"] == pytest.approx(mse, rel=1e-6)
        assert curve[iterations]["rmse"] == pytest.approx(mse**0.5, rel=1e-6)


def test_high_rank_matches_numpy_trainer(spark, data_dir):
    ratings = read_ratings_table(spark, os.path.join(data_dir, "sf0.001"))
    users, items, _ = numpy_als(ratings.toPandas(), 50, 0.1, 1)
    model = train_als(ratings, 50, 0.1, 1)
    for got, want in ((_as_dict(model.user_factors), users), (_as_dict(model.item_factors), items)):
        assert set(got) == set(want)
        for k, v in want.items():
            np.testing.assert_allclose(got[k], v, rtol=1e-6, atol=1e-6)


def test_objective_never_rises(spark, data_dir):
    ratings = read_ratings_table(spark, os.path.join(data_dir, "sf0.001"))
    values = []

    def hook(it, side, users, items):
        values.append(training_objective(ratings, users, items, 0.01, 4, users.count(), items.count()))

    train_als(ratings, 4, 0.01, 3, on_half_step=hook)
    assert len(values) == 6
    assert all(b <= a * (1 + 1e-12) for a, b in zip(values, values[1:]))


def test_user_solve_meets_normal_equations(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    eq = {r["user_id"]: r for r in saved_model.normal_equations(spark, folder).collect()}
    sol = {r["user_id"]: np.array(r["features"]) for r in saved_model.solve_user_factors(spark, folder).collect()}
    assert set(eq) == set(sol)
    iu = np.triu_indices(10)
    for uid, row in eq.items():
        a = np.zeros((10, 10))
        a[iu] = row["gram"]
        a = a + np.triu(a, 1).T
        rhs = np.array(row["rhs"])
        assert np.linalg.norm(a @ sol[uid] - rhs) <= 1e-9 * max(1.0, np.linalg.norm(rhs))


def test_high_rank_solve_against_given_vectors(spark):
    # Made-up ratings; user 1 holds half of them.
    pick = np.random.default_rng(4)
    vectors = pick.random((40, 15))
    rows = [(1 if i % 2 else int(pick.integers(2, 30)), int(pick.integers(40)), float(pick.integers(1, 11)) / 2) for i in range(900)]
    items = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id bigint, features array<double>")
    ratings = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double")
    found = {r["user_id"]: r["result"] for r in saved_model.solve_side(ratings, items, 15, "user_id", "item_id", ridge_solution([(15, 0.5)])).collect()}
    assert set(found) == {u for u, _, _ in rows}
    for user, got in found.items():
        y = vectors[[i for u, i, _ in rows if u == user]]
        r = np.array([r for u, _, r in rows if u == user])
        np.testing.assert_allclose(got, np.linalg.solve(y.T @ y + 0.5 * np.eye(15), y.T @ r), rtol=1e-9, atol=1e-9)


def test_restart_resumes_with_same_factors(spark, data_dir, scratch_dir):
    folder = os.path.join(data_dir, "sf0.001")
    full = training.train_als_restartable(spark, folder, os.path.join(scratch_dir, "a"), iterations=4)
    state = os.path.join(scratch_dir, "b")
    training.train_als_restartable(spark, folder, state, iterations=4, stop_after=2)
    resumed = training.train_als_restartable(spark, folder, state, iterations=4)
    a = {(r["side"], r["id"]): r["features"] for r in full.collect()}
    b = {(r["side"], r["id"]): r["features"] for r in resumed.collect()}
    assert set(a) == set(b)
    for k in a:
        np.testing.assert_allclose(a[k], b[k], rtol=1e-9, atol=1e-9)


def test_training_rejects_bad_parameters(five):
    with pytest.raises(ValueError):
        train_als(five, rank=0)
    with pytest.raises(ValueError):
        train_als(five, reg=0.0)
    with pytest.raises(ValueError):
        train_als(five, iterations=0)


def test_empty_input_raises(spark):
    with pytest.raises(ValueError):
        train_als(spark.createDataFrame([], SCHEMA))


def test_holdout_reports_every_split(spark, data_dir):
    out = {r["split"]: r for r in training.holdout_fit_and_evaluate(spark, os.path.join(data_dir, "sf0.001")).collect()}
    assert set(out) == {"train", "validation", "test"}
    assert out["train"]["n_dropped"] == 0
    assert out["train"]["mse"] < out["validation"]["mse"]


def test_grid_best_setting_prefers_earliest_on_ties():
    assert training.best_setting([0.5, 0.4, 0.4, 0.9]) == 1
    assert training.best_setting([None, 0.7, 0.7]) == 1
    assert training.best_setting([None, None]) is None
    assert training.best_setting([0.3, 0.3, 0.3]) == 0
    assert [(r, g, i) for r in training.GRID_RANKS for g in training.GRID_REGS for i in training.GRID_ITERATIONS][0] == (8, 0.1, 7)


def test_models_trained_together_equal_models_trained_alone(spark, data_dir):
    ratings = read_ratings_table(spark, os.path.join(data_dir, "sf0.001"))
    settings = [(3, 0.1), (2, 1.0), (3, 5.0)]
    users, items = train_together(ratings, settings, 3)
    for together, side in ((_as_dict(users), "user_factors"), (_as_dict(items), "item_factors")):
        at = 0
        for rank, reg in settings:
            alone = _as_dict(getattr(train_als(ratings, rank, reg, 3), side))
            assert set(alone) == set(together)
            for k, v in alone.items():
                np.testing.assert_allclose(together[k][at : at + rank], v, rtol=1e-8, atol=1e-8)
            at += rank


def test_grid_errors_equal_separate_runs(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    grid = training.grid_search(spark, folder, (2, 3), (0.1, 2.0), (1, 3)).collect()
    assert [(r["rank"], r["reg"], r["iterations"]) for r in grid] == [(k, g, i) for k in (2, 3) for g in (0.1, 2.0) for i in (1, 3)]
    rows = training.with_split(read_ratings_table(spark, folder))
    for r in (grid[0], grid[5]):
        model = train_als(rows.where("split = 'train'"), r["rank"], r["reg"], r["iterations"])
        alone = training.training_error_on(model, rows.where("split = 'validation'")).first()
        assert r["n_scored"] == alone["n_scored"] and r["mse"] == pytest.approx(alone["mse"], rel=1e-9)
    assert [r["is_best"] for r in grid].index(True) == int(np.argmin([r["mse"] for r in grid]))


def test_grid_solves_users_apart_only_where_models_are_scored(spark, monkeypatch):
    rows = spark.createDataFrame([(u, p, float(1 + (u * p) % 5)) for u in range(12) for p in range(3)], "user_id long, item_id long, rating double")
    solved, half_step = [], RatingLayout.half_step
    monkeypatch.setattr(RatingLayout, "half_step", lambda self, side, *rest: solved.append(side) or half_step(self, side, *rest))
    results, vectors = training.grid_errors(rows, rows, (2,), (0.1,), (2, 4))
    assert solved == ["user", "user"]
    assert [r[2:4] for r in results] == [(2, 36), (4, 36)] and sorted(vectors) == [2, 4]


def test_costs_counted_while_training_equal_plain_counts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    ratings = read_ratings_table(spark, folder).toPandas()
    costs = training.training_cost_by_side(spark, folder).collect()
    assert [(r["iteration"], r["side"]) for r in costs] == [(i, s) for i in range(1, 11) for s in ("user", "item")]
    for r in costs:
        sizes = ratings.groupby(f"{r['side']}_id").size()
        assert (r["n_rows"], r["n_entities"], r["max_entity_rows"]) == (len(ratings), len(sizes), sizes.max())
        assert r["n_entities"] <= r["n_partials"] <= r["n_rows"]


def test_warm_start_and_objective_jobs(spark, data_dir, monkeypatch):
    folder = os.path.join(data_dir, "sf0.001")
    monkeypatch.setattr(training, "ITERATIONS", 1)
    ratings = read_ratings_table(spark, folder).toPandas()
    saved = _as_dict(saved_model.load_saved_model(spark, folder).items)
    items = {i: np.array(saved.get(i) or [_hashed("item", i, d) for d in range(10)]) for i in set(ratings.item_id)}
    got = {r["id"]: r["features"] for r in training.warm_start_training(spark, folder).where("side = 'user'").collect()}
    assert set(got) == set(ratings.user_id)
    for user, own in ratings.groupby("user_id"):
        y = np.array([items[i] for i in own.item_id])
        np.testing.assert_allclose(got[user], np.linalg.solve(y.T @ y + 0.01 * np.eye(10), y.T @ own.rating.to_numpy()), rtol=1e-6, atol=1e-6)

    _, item_step = training.objective_by_half_step(spark, folder).collect()
    model = train_als(read_ratings_table(spark, folder), 10, 0.01, 1)
    u, p = ({k: np.array(v) for k, v in _as_dict(f).items()} for f in (model.user_factors, model.item_factors))
    loss = sum((r.rating - u[r.user_id] @ p[r.item_id]) ** 2 for r in ratings.itertuples())
    assert item_step["side"] == "item"
    assert item_step["objective"] == pytest.approx(loss + 0.01 * sum(v @ v for t in (u, p) for v in t.values()), rel=1e-6)
