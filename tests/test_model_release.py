"""Jobs that train from text files, keep a record of runs and publish models."""

from __future__ import annotations

import os

import numpy as np
import pytest

from latentrec.operators import scoring
from latentrec.plans import als, line_ingest, training
from latentrec.plans.als import train_als
from latentrec.sources.tables import read_ratings_table

HEADER = "userId,movieId,rating,timestamp"


@pytest.fixture(scope="module")
def ratings_files(tmp_path_factory):
    """Two made-up ratings files that share ids, with headers, CRLF line ends and broken lines."""
    folder, pick = tmp_path_factory.mktemp("files"), np.random.default_rng(6)
    rows = {}
    for name, end in (("a.csv", "\r\n"), ("b.dat", "\n")):
        rows[name] = [(int(pick.integers(30)), int(pick.integers(20)), float(pick.integers(1, 11)) / 2, int(pick.integers(10**9))) for _ in range(300)]
        lines = [HEADER, "broken line", *(",".join(map(str, r)) for r in rows[name]), "1,2,NaN,3", ""]
        (folder / name).write_bytes(end.join(lines).encode())
    return str(folder), rows


def frame(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double, ts bigint")


def test_fit_and_slices_from_a_path(spark, ratings_files, scratch_dir):
    folder, rows = ratings_files
    every = rows["a.csv"] + rows["b.dat"]
    quarantine = os.path.join(scratch_dir, "q")
    got = line_ingest.fit_and_evaluate(spark, None, quarantine, 2, 0.5, 3, text=folder).first()
    want = training.fit_and_evaluate_frame(frame(spark, every), 2, 0.5, 3).first()
    assert got["n_scored"] == len(every) and got["mse"] == pytest.approx(want["mse"], rel=1e-9)
    bad = [r["value"].rstrip("\r") for r in spark.read.parquet(quarantine).collect()]
    assert sorted(v for v in bad if v) == ["1,2,NaN,3"] * 2 + ["broken line"] * 2
    slices = line_ingest.export_nested_slices(spark, None, os.path.join(scratch_dir, "s"), text=folder).collect()
    top = max(r[0] for r in every)
    assert [(r["slice"], r["n_rows"]) for r in sorted(slices)] == [(i, sum(r[0] <= top * i / 5 for r in every)) for i in range(1, 6)]


def test_tuning_equals_separate_runs_and_writes_the_best(spark, ratings_files, scratch_dir):
    folder, rows = ratings_files
    got = line_ingest.tune_from_text_files(spark, folder, (1, 2), (5.0, 0.5), (1, 3), scratch_dir).collect()
    assert len(got) == 8
    split = {n: training.with_split(frame(spark, rows["a.csv"] + rows["b.dat"])).where(f"split = '{n}'") for n in ("train", "validation", "test")}
    best = min(got, key=lambda r: r["mse_validation"])
    assert [r for r in got if r["is_best"]] == [best] and [r for r in got if r["mse_test"] is not None] == [best]
    for r in {got[0], got[-2], best}:
        model = train_als(split["train"], r["rank"], r["reg"], r["iterations"])
        assert r["mse_validation"] == pytest.approx(training.training_error_on(model, split["validation"]).first()["mse"], rel=1e-9)
    written = [spark.read.parquet(os.path.join(scratch_dir, side)) for side in ("users", "items")]
    assert best["mse_test"] == pytest.approx(scoring.error_summary(scoring.predict(split["test"], *written)).first()["mse"], rel=1e-9)


def test_each_file_is_trained_alone_and_recorded(spark, ratings_files, scratch_dir):
    folder, rows = ratings_files
    record = os.path.join(scratch_dir, "log")
    for _ in range(2):
        got = {os.path.basename(r["file"]): r for r in line_ingest.fit_each_uploaded_file(spark, None, record, None, 2, 0.5, 3, text=folder).collect()}
    assert set(got) == set(rows)
    for name, own in rows.items():
        want = training.fit_and_evaluate_frame(frame(spark, own), 2, 0.5, 3).first()
        assert got[name]["n_rows"] == len(own) and got[name]["mse"] == pytest.approx(want["mse"], rel=1e-9) and got[name]["seconds"] > 0
    assert spark.read.parquet(record).count() == 4


def test_pairwise_error_from_files_equals_a_pair_join(spark, ratings_files, scratch_dir):
    folder, rows = ratings_files
    every = rows["a.csv"] + rows["b.dat"]
    got = line_ingest.fit_and_evaluate_pairwise(spark, None, os.path.join(scratch_dir, "q"), text=folder).first()
    scored = training.model_predictions(train_als(frame(spark, every)), frame(spark, every)).toPandas()
    joined = scored[["user_id", "item_id", "rating"]].merge(scored[["user_id", "item_id", "prediction"]], on=["user_id", "item_id"])
    assert (got["n_lines"], got["n_joined"]) == (len(every) + 6, len(joined))
    assert got["mse"] == pytest.approx(((joined.rating - joined.prediction) ** 2).mean(), rel=1e-6)


def test_exported_predictions_and_slices_have_the_training_error(spark, data_dir, scratch_dir):
    folder = os.path.join(data_dir, "sf0.001")
    whole = training.fit_and_evaluate_ratings(spark, folder).first()
    rows = training.export_predictions(spark, folder, os.path.join(scratch_dir, "p")).toPandas()
    assert len(rows) == whole["n_scored"] and ((rows.rating - rows.prediction) ** 2).mean() == pytest.approx(whole["mse"], rel=1e-6)
    slices = {r["slice"]: r for r in training.slice_scaling_fit(spark, folder, 2).collect()}
    ratings = read_ratings_table(spark, folder)
    half = ratings.where(ratings.user_id <= ratings.agg({"user_id": "max"}).first()[0] / 2)
    assert slices[2]["mse"] == pytest.approx(whole["mse"], rel=1e-6) and slices[2]["n_rows"] == len(rows)
    assert slices[1]["n_rows"] == half.count() and slices[1]["mse"] == pytest.approx(training.fit_and_evaluate_frame(half).first()["mse"], rel=1e-6)


def test_all_user_range_slices_are_trained_in_one_run(spark, data_dir, monkeypatch):
    runs, train = [], als.train_together
    monkeypatch.setattr(als, "train_together", lambda *args, **more: runs.append(1) or train(*args, **more))
    slices = training.slice_scaling_fit(spark, os.path.join(data_dir, "sf0.001"), 3).collect()
    assert [r["slice"] for r in slices] == [1, 2, 3] and len(runs) == 1


def test_written_slices_are_trained_alone(spark, ratings_files, scratch_dir):
    folder, rows = ratings_files
    every, out = rows["a.csv"] + rows["b.dat"], os.path.join(scratch_dir, "s")
    got = {r["slice"]: r for r in line_ingest.slice_text_files_and_fit(spark, folder, 2, 0.5, 3, out, os.path.join(scratch_dir, "q"), n_slices=3).collect()}
    assert set(got) == {1, 2, 3} and spark.read.parquet(os.path.join(scratch_dir, "q")).count() > 0
    for i, r in got.items():
        own = [x for x in every if x[0] <= max(y[0] for y in every) * i / 3]
        want = training.fit_and_evaluate_frame(frame(spark, own), 2, 0.5, 3).first()
        assert r["n_rows"] == len(own) and r["mse"] == pytest.approx(want["mse"], rel=1e-9)
        lines = spark.read.option("lineSep", "\r\n").text(os.path.join(out, f"slice={i}"))
        assert sorted(x["value"] for x in lines.collect()) == sorted(",".join(map(str, x)) for x in own)


def test_files_without_valid_lines_make_no_slices(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "a.csv"), "w") as f:
        f.write(f"{HEADER}\nbroken line\n")
    assert line_ingest.slice_text_files_and_fit(spark, scratch_dir, 2, 0.5, 3).collect() == []


def test_slices_are_scored_on_their_own_held_out_ratings(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = {(r["slice"], r["split"]): r for r in training.slice_holdout_scaling(spark, folder, 2).collect()}
    assert len(got) == 4
    rows = training.with_split(read_ratings_table(spark, folder))
    for i in (1, 2):
        own = rows.where(rows.user_id <= rows.agg({"user_id": "max"}).first()[0] * i / 2)
        train = own.where("split = 'train'")
        model = train_als(train)
        for split in ("validation", "test"):
            want, r = training.training_error_on(model, own.where(f"split = '{split}'")).first(), got[i, split]
            assert (r["n_train"], r["n_scored"], r["n_dropped"]) == (train.count(), want["n_scored"], want["n_dropped"])
            assert r["mse"] == pytest.approx(want["mse"], rel=1e-6)


def test_published_lists_hold_the_best_unrated_movies(spark, data_dir, scratch_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = {(r["user_id"], r["position"]): r for r in training.publish_recommendations(spark, folder, scratch_dir, 3).collect()}
    model = train_als(read_ratings_table(spark, folder))
    titles = {r["item_id"]: r["title"] for r in spark.read.parquet(os.path.join(folder, "movies.parquet")).collect()}
    seen = {(r["user_id"], r["item_id"]) for r in spark.read.parquet(os.path.join(folder, "ratings.parquet")).collect()}
    items = {r["id"]: np.array(r["features"]) for r in model.item_factors.collect() if r["id"] in titles}
    want = {}
    for r in model.user_factors.collect():
        scores = {i: float(np.array(r["features"]) @ v) for i, v in items.items() if (r["id"], i) not in seen}
        want |= {(r["id"], n): (i, scores[i]) for n, i in enumerate(sorted(scores, key=lambda i: (-round(scores[i], 6), i))[:3], 1)}
    assert want and {k: (r["item_id"], r["title"]) for k, r in got.items()} == {k: (i, titles[i]) for k, (i, _) in want.items()}
    assert all(r["score"] == pytest.approx(want[k][1], abs=1e-6) for k, r in got.items())
