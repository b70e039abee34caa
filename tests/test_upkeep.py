"""Jobs that keep a saved model and the ratings right as ratings come and go, against plain NumPy versions."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest

from latentrec.operators.newcomers import error_by_earlier_ratings
from latentrec.plans import line_ingest, saved_model, upkeep
from latentrec.sources.tables import read_factors, read_ratings_table, valid_ratings
from latentrec.streaming import jobs as S


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(data_dir, request):
    return os.path.join(data_dir, request.param)


def solved(rows, fixed, key, other, reg=0.01):
    """A vector for each id of ``key`` with a row whose other side has one in ``fixed``."""
    y, r = defaultdict(list), defaultdict(list)
    for row in rows:
        if row[other] in fixed:
            y[row[key]].append(fixed[row[other]])
            r[row[key]].append(row["rating"])
    return {k: np.linalg.solve(np.array(v).T @ v + reg * np.eye(len(v[0])), np.array(v).T @ r[k]) for k, v in y.items()}


def vectors(table, key="id"):
    return {r[key]: np.array(r["features"]) for r in table.collect()}


def assert_vectors(got, want):
    assert set(got) == set(want)
    for k in want:
        np.testing.assert_allclose(got[k], want[k], rtol=1e-7, atol=1e-7)


def test_uploads_move_only_what_they_touch(spark, folder, scratch_dir):
    got = upkeep.update_model_from_uploads(spark, folder, os.path.join(scratch_dir, "m"), os.path.join(scratch_dir, "q")).collect()
    uploads = line_ingest.read_ratings(spark, folder).collect()
    rows = read_ratings_table(spark, folder).collect() + uploads
    users, items = vectors(read_factors(spark, folder, "user")), vectors(read_factors(spark, folder, "item"))
    for side, other, fixed in (("user", "item", items), ("item", "user", users)):
        key, saved = f"{side}_id", users if side == "user" else items
        touched = {r[key] for r in uploads}
        fresh = solved([r for r in rows if r[key] in touched], fixed, key, f"{other}_id")
        saved |= fresh  # the items are solved against the users' new vectors
        assert_vectors({r["id"]: r["features"] for r in got if r["side"] == side}, saved)
        assert {r["id"] for r in got if r["side"] == side and r["source"] == "new"} == set(fresh)


def curve_of(rows, items, reg=0.01):
    """The error by number of earlier ratings, one user and rating after the other."""
    own = defaultdict(list)
    for r in rows:
        if r[1] in items:
            own[r[0]].append((r[3], r[1], r[2]))
    errors = defaultdict(list)
    for seen in own.values():
        gram, side = reg * np.eye(len(next(iter(items.values())))), 0
        for n, (_, item, rating) in enumerate(sorted(seen)):
            u = np.linalg.solve(gram, side) if n else np.zeros(len(gram))
            errors[n].append((rating - u @ items[item]) ** 2)
            gram, side = gram + np.outer(items[item], items[item]), side + rating * items[item]
    return {n: (len(e), np.mean(e)) for n, e in errors.items()}


def test_cold_start_curve_equals_one_solve_per_rating(spark, folder):
    got = {r["n_before"]: (r["n_users"], r["mse"]) for r in saved_model.cold_start_curve(spark, folder).collect()}
    want = curve_of(read_ratings_table(spark, folder).collect(), vectors(read_factors(spark, folder, "item")))
    assert set(got) == set(want)
    for n in want:
        assert got[n][0] == want[n][0] and got[n][1] == pytest.approx(want[n][1], rel=1e-6)


@pytest.mark.parametrize("partitions", [1, 7])
def test_a_user_cut_into_stretches_keeps_their_history(spark, partitions):
    pick = np.random.default_rng(3)
    # Made up: user 5 holds most rows, times repeat, and item 9 has no vector.
    users = [5] * 400 + pick.integers(0, 12, 200).tolist()
    rows = [(u, int(pick.integers(10)), float(pick.integers(1, 6)), int(pick.integers(50))) for u in users]
    items = {i: pick.normal(size=3) for i in range(9)}
    got = error_by_earlier_ratings(
        spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double, ts bigint"),
        spark.createDataFrame([(i, v.tolist()) for i, v in items.items()], "id bigint, features array<double>"), 0.01, partitions)
    got, want = {r["n_before"]: (r["n_users"], r["mse"]) for r in got.collect()}, curve_of(rows, items)
    assert len(want) > 300 and set(got) == set(want)
    for n in want:
        assert got[n][0] == want[n][0] and got[n][1] == pytest.approx(want[n][1], rel=1e-6)


def test_no_ratings_give_no_curve(spark):
    none = spark.createDataFrame([], "user_id bigint, item_id bigint, rating double, ts bigint")
    items = spark.createDataFrame([(1, [1.0])], "id bigint, features array<double>")
    assert error_by_earlier_ratings(none, items).collect() == []


def test_merged_uploads_keep_the_current_rating_also_after_a_stop(spark, folder, scratch_dir, monkeypatch):
    staged, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    lines = spark.read.parquet(os.path.join(folder, "rating_lines.parquet"))
    lines.repartition(4).write.parquet(os.path.join(staged, "rating_lines.parquet"))
    os.symlink(os.path.join(folder, "ratings.parquet"), os.path.join(staged, "ratings.parquet"))
    write = S.RankedTable.write

    def dies(self, rows, batch_id):
        write(self, rows, batch_id)
        if batch_id == 2:
            raise RuntimeError("made up for this test: the job is killed")

    with monkeypatch.context() as m:
        m.setattr(S.RankedTable, "write", dies)
        with pytest.raises(Exception, match="killed"):
            S.stream_merge_uploads(spark, staged, out, max_files=1)
    got = S.stream_merge_uploads(spark, staged, out, max_files=1).collect()
    want = {}
    for r in read_ratings_table(spark, folder).collect() + line_ingest.read_ratings(spark, folder).collect():
        key, value = (r["user_id"], r["item_id"]), (r["ts"], r["rating"])
        want[key] = max(value, want.get(key, value))
    assert len(got) == len(want) and {(r["user_id"], r["item_id"]): (r["ts"], r["rating"]) for r in got} == want
    bad = line_ingest.quarantine_invalid_lines(spark, folder, os.path.join(scratch_dir, "q"))
    kept = spark.read.parquet(os.path.join(out, "quarantine"))
    assert sorted(r["line_id"] for r in kept.collect()) == sorted(r["line_id"] for r in bad.collect())
