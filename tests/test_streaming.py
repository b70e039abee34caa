"""Streaming jobs agree with their batch equivalents, and restarts neither lose nor
repeat rows."""

from __future__ import annotations

import os

import numpy as np
import pytest

from latentrec.operators import joins, scoring
from latentrec.plans import line_ingest, ratings_reports, saved_model
from latentrec.streaming import jobs as S
from latentrec.sources.tables import read_factors, read_ratings_table, read_target_users, valid_ratings
from latentrec.streaming.upserts import UpsertTable


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "odd")


def test_dedup_equals_distinct(spark, folder, scratch_dir):
    got = S.stream_dedup_ratings(spark, folder, os.path.join(scratch_dir, "d"))
    assert _rows(got) == _rows(read_ratings_table(spark, folder).distinct())


def test_split_router_equals_batch_split(spark, folder, scratch_dir):
    got = S.stream_split_router(spark, folder, os.path.join(scratch_dir, "s"))
    assert _rows(got) == _rows(ratings_reports.split_ratings(spark, folder))


def test_running_bounds_equal_batch(spark, folder, scratch_dir):
    got = S.stream_running_id_bounds(spark, folder, os.path.join(scratch_dir, "b"))
    assert _rows(got) == _rows(ratings_reports.id_bounds(spark, folder))


def test_item_stats_equal_batch(spark, folder, scratch_dir):
    got = {r["item_id"]: r for r in S.stream_item_running_stats(spark, folder, os.path.join(scratch_dir, "i")).collect()}
    want = read_ratings_table(spark, folder).groupBy("item_id").agg({"rating": "sum", "*": "count", "ts": "max"}).collect()
    assert len(got) == len(want)
    for w in want:
        g = got[w["item_id"]]
        assert g["n_rows"] == w["count(1)"] and g["last_ts"] == w["max(ts)"]
        assert g["sum_rating"] == pytest.approx(w["sum(rating)"])


def test_fold_in_equals_batch_user_solve(spark, folder, scratch_dir):
    got = {r["user_id"]: r["features"] for r in S.stream_fold_in_users(spark, folder, os.path.join(scratch_dir, "f")).collect()}
    want = {r["user_id"]: r["features"] for r in saved_model.solve_user_factors(spark, folder).collect()}
    assert set(got) == set(want)
    for k in want:
        np.testing.assert_allclose(got[k], want[k], rtol=1e-8, atol=1e-8)


def test_score_equals_batch_error(spark, folder, scratch_dir):
    got = S.stream_score_arriving_ratings(spark, folder, os.path.join(scratch_dir, "e")).first()
    want = saved_model.mean_squared_error(spark, folder).first()
    assert (got["n_scored"], got["n_dropped"]) == (want["n_scored"], want["n_dropped"])
    assert got["mse"] == pytest.approx(want["mse"], rel=1e-9)


def test_running_error_with_large_vector_tables(spark, folder, scratch_dir, monkeypatch):
    # Several batches, and vector tables that are too large to broadcast.
    staged = os.path.join(scratch_dir, "in")
    for table in ("ratings", "user_factors", "item_factors"):
        spark.read.parquet(os.path.join(folder, f"{table}.parquet")).repartition(3).write.parquet(os.path.join(staged, f"{table}.parquet"))
    want = saved_model.mean_squared_error(spark, folder).first()
    monkeypatch.setattr(joins, "DEFAULT_BROADCAST_BYTES", 0)
    shipped = []
    in_blocks = scoring._scored_in_blocks
    monkeypatch.setattr(scoring, "_scored_in_blocks", lambda *given: shipped.append(1) or in_blocks(*given))
    out = os.path.join(scratch_dir, "e")
    for _ in range(2):  # a rerun finds nothing new and counts nothing twice
        got = S.stream_score_arriving_ratings(spark, staged, out, max_files=1).first()
        assert (got["n_scored"], got["n_dropped"]) == (want["n_scored"], want["n_dropped"])
        assert got["mse"] == pytest.approx(want["mse"], rel=1e-9)
    # Each batch ships a vector once to a block, and never next to every row or in spare copies.
    assert len(shipped) == 3


def test_ingest_restart_neither_loses_nor_repeats(spark, folder, scratch_dir):
    # Re-stage the raw lines as several files so the stream sees several batches.
    staged = os.path.join(scratch_dir, "in")
    lines = spark.read.parquet(os.path.join(folder, "rating_lines.parquet"))
    lines.repartition(3).write.parquet(os.path.join(staged, "rating_lines.parquet"))
    out = os.path.join(scratch_dir, "ingest")
    S.stream_ingest_rating_lines(spark, staged, out, max_files=1)
    again = S.stream_ingest_rating_lines(spark, staged, out, max_files=1)
    assert _rows(again) == _rows(line_ingest.read_ratings(spark, folder))
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    assert quarantine.count() == line_ingest.quarantine_invalid_lines(spark, folder, os.path.join(scratch_dir, "q")).count()


def test_daily_counts_cover_valid_rows(spark, folder, scratch_dir):
    got = S.stream_daily_rating_counts(spark, folder, os.path.join(scratch_dir, "day"))
    r = read_ratings_table(spark, folder)
    n_in_range = r.where("ts >= 0 and ts < 4102444800").count()
    assert sum(x["n_rows"] for x in got.collect()) == n_in_range


def test_watermark_drops_late_rows_and_emits_closed_windows(spark, scratch_dir):
    import time

    day = 86400
    src = os.path.join(scratch_dir, "src", "ratings.parquet")
    schema = "user_id bigint, item_id bigint, rating double, ts bigint"
    # Made-up arrivals, one file per micro-batch: rows on day 10, then a row on day 12, then
    # a row from day 8. A row is judged late against the watermark of the batch before, so
    # the day-8 row in the third batch falls behind it and is dropped.
    batches = [
        [(1, 1, 4.0, 10 * day + 60), (2, 1, 3.0, 10 * day + 120), (3, 2, 5.0, 10 * day + 3700)],
        [(4, 2, 2.0, 12 * day + 60)],
        [(5, 3, 1.0, 8 * day + 60)],
    ]
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
        time.sleep(1.5)
    out = S.stream_windowed_counts_with_watermark(spark, os.path.dirname(src), os.path.join(scratch_dir, "w"),
                                                  max_files=1)
    got = {r["window_start"]: r["n_rows"] for r in out.collect()}
    assert 8 * day not in got
    assert 12 * day not in got
    assert got.get(10 * day) == 2
    assert got.get(10 * day + 3600) == 1


def test_only_a_missing_output_reads_as_empty(spark, scratch_dir):
    table = UpsertTable(os.path.join(scratch_dir, "never-written"), ["user_id"], "user_id bigint, n bigint")
    assert table.read(spark).count() == 0 and table.compact(spark).count() == 0
    broken = UpsertTable(scratch_dir, ["user_id"], "user_id bigint, n bigint")
    os.makedirs(os.path.join(scratch_dir, "log", "batch=0"))
    with open(os.path.join(scratch_dir, "log", "batch=0", "part-0.parquet"), "w") as f:
        f.write("made up for this test: not a Parquet file")
    with pytest.raises(Exception, match="(?i)parquet"):
        broken.read(spark).count()


def test_upserts_keep_one_row_per_key(spark, scratch_dir):
    frame = lambda rows: spark.createDataFrame(rows, "user_id bigint, n bigint")
    new = lambda: UpsertTable(os.path.join(scratch_dir, "t"), ["user_id"], "user_id bigint, n bigint")
    table = new()
    table.write(frame([(1, 1), (2, 1)]), 0)
    table.write(frame([(1, 2)]), 1)
    table.write(frame([(1, 3)]), 1)  # the batch is replayed
    assert _rows(table.read(spark)) == _rows(table.compact(spark)) == [(1, 3), (2, 1)]
    assert os.listdir(os.path.join(scratch_dir, "t", "log")) == []
    later = new()
    later.write(frame([(2, 5), (3, 1)]), 2)
    assert _rows(new().read(spark)) == [(1, 3), (2, 5), (3, 1)]  # another reader, before merging
    assert _rows(later.compact(spark)) == _rows(new().compact(spark)) == [(1, 3), (2, 5), (3, 1)]


def staged_ratings(spark, folder, scratch_dir, files=4):
    """The tables of ``folder`` with its ratings as several files, which arrive as several batches."""
    staged = os.path.join(scratch_dir, "staged")
    spark.read.parquet(os.path.join(folder, "ratings.parquet")).repartition(files).write.parquet(os.path.join(staged, "ratings.parquet"))
    for name in ("item_factors", "target_users"):
        os.symlink(os.path.join(folder, f"{name}.parquet"), os.path.join(staged, f"{name}.parquet"))
    return staged


def test_refreshed_lists_equal_a_batch_run_also_after_a_stop(spark, data_dir, scratch_dir, monkeypatch):
    folder = os.path.join(data_dir, "sf0.01")
    staged, out = staged_ratings(spark, folder, scratch_dir), os.path.join(scratch_dir, "out")
    # The first run dies in its third batch, after writing that batch's lists but before Spark notes it as done.
    write = UpsertTable.write

    def dies(self, rows, batch_id):
        write(self, rows, batch_id)
        if batch_id == 2:
            raise RuntimeError("made up for this test: the job is killed")

    with monkeypatch.context() as m:
        m.setattr(UpsertTable, "write", dies)
        with pytest.raises(Exception, match="killed"):
            S.stream_refresh_recommendations(spark, staged, out, max_files=1)
    got = S.stream_refresh_recommendations(spark, staged, out, max_files=1).collect()

    raw = spark.read.parquet(os.path.join(folder, "ratings.parquet")).join(read_target_users(spark, folder), "user_id")
    items = read_factors(spark, folder, "item")
    vectors = {r["id"]: np.array(r["features"]) for r in items.collect()}
    rows = valid_ratings(raw).toPandas()
    seen = {(r["user_id"], r["item_id"]) for r in raw.collect()}
    want = {}
    for user, own in rows[rows.item_id.isin(vectors.keys())].groupby("user_id"):
        y = np.array([vectors[i] for i in own.item_id])
        u = np.linalg.solve(y.T @ y + 0.01 * np.eye(10), y.T @ own.rating.to_numpy())
        scores = {i: float(u @ v) for i, v in vectors.items() if (user, i) not in seen}
        want |= {(user, n): (i, scores[i]) for n, i in enumerate(sorted(scores, key=lambda i: (-round(scores[i], 6), i))[:10], 1)}
    assert {(r["user_id"], r["position"]): r["item_id"] for r in got} == {k: v[0] for k, v in want.items()} and want
    for r in got:
        assert r["score"] == pytest.approx(want[r["user_id"], r["position"]][1], abs=1e-8)
