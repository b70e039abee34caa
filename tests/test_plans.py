"""Physical plans: scans prune columns and take filters, the hot paths stay on the JVM
except for the Arrow-batched solve, half-steps neither shuffle nor sort the ratings, and the
training plan does not grow with the iteration count."""

from __future__ import annotations

import gc
import os
import time

from pyspark.sql import functions as F

from latentrec.operators import profile
from latentrec.operators.factors import init_factors
from latentrec.plans import als, saved_model
from latentrec.plans.als import RatingLayout, train_als
from latentrec.plans.lineage import Materializer
from latentrec.sources.tables import read_ratings_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_plan_prunes_and_pushes_down(spark, data_dir):
    df = saved_model.mean_squared_error(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    physical = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(user_id)" in physical
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint,rating:double,ts:bigint>" in physical


def test_half_steps_move_and_sort_no_ratings(spark, data_dir):
    ratings = read_ratings_table(spark, os.path.join(data_dir, "sf0.001"))
    layout = RatingLayout(ratings, Materializer(spark), partitions=16)
    assert layout.blocks["item"].has_spread
    for side, other in (("user", "item"), ("item", "user")):
        fixed = init_factors(layout.blocks[other].ids, 4, 42, other)
        layout.half_step(side, fixed, [(4, 0.1)]).count()  # fills the caches, whose plans are then left out
        plan = _plan(layout.half_step(side, fixed, [(4, 0.1)]))
        assert "BatchEvalPython" not in plan
        # The ratings' side of the join is the cached table itself.
        below = plan[plan.index("FlatMapCoGroupsInArrow"):].split("\n")[1]
        assert "InMemoryTableScan [part" in below and "rating" in below
        blocks = layout.blocks[side].rows.groupBy(F.spark_partition_id().alias("p")).agg(F.count_distinct("part").alias("n")).collect()
        assert len(blocks) == 16 and {r["n"] for r in blocks} == {1}


def test_plan_size_does_not_grow_with_iterations(spark, data_dir):
    ratings = read_ratings_table(spark, os.path.join(data_dir, "sf0.001"))
    sizes = []
    for iterations in (2, 6):
        model = train_als(ratings, 3, 0.1, iterations)
        sizes.append(len(model.item_factors._jdf.queryExecution().analyzed().toString()))
    assert sizes[1] <= sizes[0] * 1.1


def test_profile_counts_repeats_in_partitions_of_bounded_size(spark, monkeypatch):
    rows = [(k % 90, k % 41, float(k % 2), k % 7) for k in range(9000)] * 2
    ratings = spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long")
    monkeypatch.setattr(profile, "PROFILE_ROWS", 1000, raising=False)
    found = profile.ratings_profile(ratings)
    assert "hashpartitioning(user_id" in _plan(found) and ", 18), REPARTITION_BY_NUM" in _plan(found)
    got = found.first()
    assert (got["n_users"], got["n_items"]) == (90, 41)
    assert (got["n_pairs"], got["n_repeats"]) == (len({r[:2] for r in rows}), len(rows) - len(set(rows)))


def test_shuffle_files_do_not_pile_up_over_iterations(spark, data_dir, monkeypatch):
    monkeypatch.setattr(als, "SWEEP_ROWS", 1, raising=False)
    ratings = read_ratings_table(spark, os.path.join(data_dir, "sf0.001"))
    files, seen = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager(), []

    def shuffles() -> set[str]:
        names = files.getAllFiles().mkString("\n").split("\n")
        return {n for n in names if os.path.basename(n).startswith("shuffle_") and n.endswith(".data")}

    def after(it, side, users, items):
        if side == "item":
            time.sleep(0.5)  # files are deleted in the background
            seen.append(shuffles())

    # Without Python's own collection, which may come at any time, plans stay until training drops them.
    gc.disable()
    try:
        train_als(ratings, 3, 0.1, 5, on_half_step=after)
    finally:
        gc.enable()
    # The files of each iteration are gone when the next but one ends.
    for before, own, later in zip(seen, seen[1:], seen[3:]):
        assert own - before and not (own - before) & later
