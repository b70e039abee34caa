"""Keeping a saved model right as ratings come and go, without training it anew.

A change touches some users and movies. Only their vectors are solved again, from all of their
ratings and the current vectors of the other side; the others stay as they are. The cost follows
the ratings of what was touched, not the size of the model.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latentrec.operators.blocks import ridge_solution
from latentrec.operators.factors import merge_factors
from latentrec.operators.joins import join_small
from latentrec.plans.lineage import Materializer
from latentrec.plans.line_ingest import parsed_once
from latentrec.plans.saved_model import DEFAULT_REG, load_saved_model, solve_side
from latentrec.sources.sinks import fresh_output_path
from latentrec.sources.tables import read_ratings_table, read_table, read_target_users, valid_ratings
from latentrec.sources.versions import publish, read_published

log = logging.getLogger(__name__)


def solve_touched(ratings: DataFrame, touched: DataFrame, fixed: DataFrame, key: str, other: str, rank: int, reg: float) -> DataFrame:
    """``key, features``: new vectors for the distinct ids of ``touched(key)`` that have ratings whose other
    side has a vector in ``fixed(id, features)``."""
    own = join_small(ratings, touched, key, "left_semi", row_bytes=16)
    return solve_side(own, fixed, rank, key, other, ridge_solution([(rank, reg)])).select(key, F.col("result").alias("features"))


def forget_users(spark: SparkSession, folder: str, output: str | None = None, reg: float = DEFAULT_REG) -> DataFrame:
    """Erase the users listed in ``target_users`` from the ratings and the saved model.

    The movies they rated are solved again from the ratings of everyone else; one that nobody else with a
    vector rated loses its vector. The tables ``ratings``, ``users`` and ``items`` under ``output`` come
    into force in one step. Folders of versions published there before still hold the erased users,
    so remove those once nobody reads them. Returns item_id, features and source ('new' or 'saved')."""
    out, keep = output or fresh_output_path(spark, "without_users"), Materializer(spark)
    model = load_saved_model(spark, folder)
    listed = keep.persist(read_target_users(spark, folder))
    ratings = read_table(spark, folder, "ratings")
    remaining = join_small(ratings, listed, "user_id", "left_anti", row_bytes=16)
    users = join_small(read_table(spark, folder, "user_factors"), listed, "user_id", "left_anti", row_bytes=16)

    theirs = valid_ratings(join_small(ratings, listed, "user_id", "left_semi", row_bytes=16)).select("item_id").distinct()
    items = model.items.withColumnRenamed("id", "item_id")
    affected = keep.persist(items.select("item_id").join(theirs, "item_id"))
    fixed = users.select(F.col("user_id").alias("id"), "features")
    solved = solve_touched(valid_ratings(remaining), affected, fixed, "item_id", "user_id", model.rank, reg)
    untouched = items.join(affected, "item_id", "left_anti")
    vectors = untouched.withColumn("source", F.lit("saved")).unionByName(solved.withColumn("source", F.lit("new")))
    publish({"ratings": remaining, "users": users, "items": vectors}, out)
    keep.release()
    log.warning("the ratings and the model without the listed users are in %s", out)
    return read_published(spark, out, "items").select("item_id", "features", "source")


def update_model_from_uploads(spark: SparkSession, folder: str, output: str | None = None, quarantine: str | None = None,
                              reg: float = DEFAULT_REG, text: str | None = None) -> DataFrame:
    """Bring the saved model up to date with uploaded ratings: the raw lines of ``rating_lines``, or the text
    files at ``text``.

    Users in the uploads are solved first, from all their ratings, old and new; then the movies in the
    uploads, against the users' new vectors. The tables ``users`` and ``items`` under ``output`` come into
    force in one step. Returns side, id, features and source ('new' if solved here, else 'saved')."""
    out = output or fresh_output_path(spark, "updated_model")
    model = load_saved_model(spark, folder)
    with parsed_once(spark, folder, text, quarantine or fresh_output_path(spark, "update_quarantine")) as uploads:
        every = read_ratings_table(spark, folder).unionByName(uploads.drop("file"))

        def updated(key: str, other: str, saved: DataFrame, fixed: DataFrame) -> DataFrame:
            solved = solve_touched(every, uploads.select(key).distinct(), fixed, key, other, model.rank, reg)
            return merge_factors(saved.withColumnRenamed("id", key), solved, key).withColumnRenamed(key, "id")

        users = updated("user_id", "item_id", model.users, model.items)
        items = updated("item_id", "user_id", model.items, users)
        publish({"users": users, "items": items}, out)
    log.warning("the updated model is in %s", out)
    sides = [read_published(spark, out, f"{side}s").select(F.lit(side).alias("side"), "id", "features", "source") for side in ("user", "item")]
    return sides[0].unionByName(sides[1])
