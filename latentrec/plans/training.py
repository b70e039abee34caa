"""Training jobs: fit a factor model by alternating least squares and measure it.

Defaults: rank 10, reg 0.01, 10 iterations, hashed
starting item vectors with seed 42. Every job reads the whole ratings table (valid rows
only) and trains on all of the rows it selects.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latentrec.functions.columns import SPLIT_NAMES, split_col, time_bucket_col, valid_rating_row
from latentrec.operators import scoring
from latentrec.operators.catalog import top_k_items
from latentrec.operators.prepare import nested_slices
from latentrec.plans.als import ALSModel, RatingLayout, own_entities, train_als, train_each, train_together, training_objective
from latentrec.plans.lineage import Materializer
from latentrec.sources.sinks import fresh_output_path, write_table
from latentrec.sources.tables import read_factors, read_movies, read_ratings_table, read_table
from latentrec.sources.versions import publish, read_published

log = logging.getLogger(__name__)

RANK, REG, ITERATIONS, SEED = 10, 0.01, 10, 42


def model_predictions(model: ALSModel, rows: DataFrame, how: str = "left") -> DataFrame:
    """Rows with the trained model's prediction (null or dropped without both vectors)."""
    return scoring.predict(rows, model.user_factors, model.item_factors, how, model.n_users, model.n_items, model.rank)


def fit_and_evaluate_frame(ratings: DataFrame, rank: int = RANK, reg: float = REG, iterations: int = ITERATIONS,
                           seed: int = SEED) -> DataFrame:
    """Train on ``ratings(user_id, item_id, rating)`` and report the training error
    (n_scored, n_dropped, mse, rmse), every row counted once."""
    model = train_als(ratings, rank, reg, iterations, seed)
    return scoring.error_summary(model_predictions(model, ratings))


def log_skipped_rows(raw: DataFrame) -> None:
    """Report how many rows of the ratings table take no part in training."""
    n_skipped = raw.where(~F.coalesce(valid_rating_row(), F.lit(False))).count()
    log.warning("skipped %d invalid ratings rows", n_skipped)


def fit_and_evaluate_ratings(spark: SparkSession, folder: str, rank: int = RANK, reg: float = REG,
                             iterations: int = ITERATIONS) -> DataFrame:
    """The flagship job: train a model on every valid rating and report its training error.
    The number of skipped invalid rows is logged."""
    log_skipped_rows(read_table(spark, folder, "ratings"))
    return fit_and_evaluate_frame(read_ratings_table(spark, folder), rank, reg, iterations)


def train_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Both trained factor tables as (side, id, features)."""
    return train_als(read_ratings_table(spark, folder), RANK, REG, ITERATIONS, SEED).factors()


def warm_start_training(spark: SparkSession, folder: str) -> DataFrame:
    """Training started from the saved item vectors where they exist."""
    saved = read_factors(spark, folder, "item")
    return train_als(read_ratings_table(spark, folder), RANK, REG, ITERATIONS, SEED, initial_items=saved).factors()


def learning_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Training error after each iteration of the default run."""
    ratings = read_ratings_table(spark, folder)
    rows = []

    def after(it, side, users, items):
        if side != "item":
            return
        p = scoring.predict(ratings, users, items, "left", None, None, RANK)
        mse = scoring.error_summary(p).first()["mse"]
        rows.append((it, mse))

    train_als(ratings, RANK, REG, ITERATIONS, SEED, on_half_step=after)
    return spark.createDataFrame(rows, "iteration int, mse double").withColumn("rmse", F.sqrt("mse"))


def objective_by_half_step(spark: SparkSession, folder: str) -> DataFrame:
    """The regularised objective after every half-step; it never increases."""
    ratings = read_ratings_table(spark, folder)
    rows = []
    n = {}

    def after(it, side, users, items):
        if "users" not in n:
            n["users"] = users.count()
            n["items"] = items.count()
        rows.append((it, side, training_objective(ratings, users, items, REG, RANK, n["users"], n["items"])))

    train_als(ratings, RANK, REG, ITERATIONS, SEED, on_half_step=after)
    return spark.createDataFrame(rows, "iteration int, side string, objective double")


def with_split(ratings: DataFrame) -> DataFrame:
    """Add the hold-out split of each rating."""
    return ratings.withColumn("split", split_col(time_bucket_col("ts")))


def holdout_fit_and_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the train split; report each split's error (rows without both vectors are
    dropped and counted)."""
    rows = with_split(read_ratings_table(spark, folder))
    model = train_als(rows.where(F.col("split") == "train"), RANK, REG, ITERATIONS, SEED)
    return split_errors(model_predictions(model, rows))


def split_errors(predicted: DataFrame) -> DataFrame:
    """n_scored, n_dropped, mse and rmse per hold-out split, all three present."""
    spark = predicted.sparkSession
    per = predicted.groupBy("split").agg(*scoring.error_aggregates())
    names = spark.createDataFrame([(s,) for s in SPLIT_NAMES], "split string")
    return F.broadcast(names).join(per, "split", "left").select(
        "split",
        F.coalesce("n_scored", F.lit(0)).cast("bigint").alias("n_scored"),
        (F.coalesce("n_rows", F.lit(0)) - F.coalesce("n_scored", F.lit(0))).cast("bigint").alias("n_dropped"),
        "mse",
        F.sqrt("mse").alias("rmse"),
    )


# The default search grid: ranks, regularisations and iteration counts.
GRID_RANKS = (8, 10)
GRID_REGS = (0.1, 0.01)
GRID_ITERATIONS = (7, 10)


def errors_side_by_side(rows: DataFrame, users: DataFrame, items: DataFrame, ranks: list[int], n_users: int, n_items: int) -> list[tuple[int, float | None]]:
    """Scored rows and mean squared error of each of the models whose vectors lie in a row in
    ``users`` and ``items``, from one pass over ``rows``."""
    both = scoring.score_models(rows, users, items, ranks, "inner", n_users, n_items)
    errors = [F.avg(F.pow(F.col("rating") - F.col(f"_score{i}"), 2)) for i in range(len(ranks))]
    n, *mse = both.agg(F.count(F.lit(1)), *errors).first()
    return [(n, e) for e in mse]


def grid_errors(train: DataFrame, held_out: DataFrame, ranks: tuple[int, ...], regs: tuple[float, ...],
                iteration_counts: tuple[int, ...]) -> tuple[list[tuple], dict[int, tuple[DataFrame, DataFrame]]]:
    """(rank, reg, iterations, n_scored, mse) on ``held_out`` for every setting, in grid order, and the
    vectors at each iteration count, with the models of all (rank, reg) in a row.

    All models are trained together, and a shorter run is the beginning of a longer one, so the whole
    grid costs one run to the largest iteration count.
    """
    settings = [(rank, float(reg)) for rank in ranks for reg in regs]
    keep = Materializer(train.sparkSession)
    layout = RatingLayout(train, keep)
    scores, vectors = {}, {}

    def after(it, side, users, items):
        if side == "item":
            n = layout.n_entities
            # Read again once the run has gone on, so written out; the last ones are already.
            vectors[it] = tuple(v if it == max(iteration_counts) else v.checkpoint() if keep.reliable else keep.persist(v) for v in (users, items))
            scores[it] = errors_side_by_side(held_out, *vectors[it], [r for r, _ in settings], n["user"], n["item"])

    train_together(train, settings, max(iteration_counts), SEED, on_half_step=after, layout=layout, hook_iterations=iteration_counts)
    keep.release(keep=tuple(v for pair in vectors.values() for v in pair))
    return [(*s, it, *scores[it][i]) for i, s in enumerate(settings) for it in iteration_counts], vectors


def grid_search(spark: SparkSession, folder: str, ranks: tuple[int, ...] = GRID_RANKS, regs: tuple[float, ...] = GRID_REGS,
                iteration_counts: tuple[int, ...] = GRID_ITERATIONS) -> DataFrame:
    """Train every (rank, reg, iterations) setting of the grid on the train split and score
    it on validation; the lowest mse is best, ties to the earliest setting."""
    rows = with_split(read_ratings_table(spark, folder))
    results, _ = grid_errors(rows.where(F.col("split") == "train"), rows.where(F.col("split") == "validation"), ranks, regs, iteration_counts)
    best = best_setting([r[4] for r in results])
    out = [(*r, i == best) for i, r in enumerate(results)]
    return spark.createDataFrame(out, "rank int, reg double, iterations int, n_scored bigint, mse double, is_best boolean")


def training_cost_by_side(spark: SparkSession, folder: str) -> DataFrame:
    """What each half-step of the default run joins, merges and solves: rows, entities, the rows of the
    largest entity, and the partial sums merged. Counted while the run does the work, so the report
    needs no pass of its own; it shows how the cost of the hot items grows with the data."""
    costs: list[dict] = []
    train_als(read_ratings_table(spark, folder), RANK, REG, ITERATIONS, SEED, costs=costs)
    columns = ("iteration", "side", "n_rows", "n_entities", "max_entity_rows", "n_partials")
    return spark.createDataFrame(
        [tuple(c[k] for k in columns) for c in costs],
        "iteration int, side string, n_rows bigint, n_entities bigint, max_entity_rows bigint, n_partials bigint",
    )


def best_setting(errors: list) -> int | None:
    """Position of the lowest error among settings listed in grid order; ties go to the
    earliest setting, and settings without an error never win."""
    best = None
    for i, e in enumerate(errors):
        if e is not None and (best is None or e < errors[best]):
            best = i
    return best


def top_list_quality(ratings: DataFrame, rank: int = RANK, reg: float = REG, iterations: int = ITERATIONS, n: int = 10,
                     liked_from: float = 4.0) -> DataFrame:
    """How many held-out liked items the top-``n`` lists of a trained model find, against lists of the
    most rated items.

    The model learns from the train split of ``ratings(user_id, item_id, rating, ts)``. A user can be
    shown the items that have train rows but none of the user's own. Items among these that the user
    rated ``liked_from`` or more on the test split are the liked ones, and users with any are
    evaluated. Per method: method, n_users, n_liked, n_found and recall, the mean over users of
    the share found.
    """
    rows = with_split(ratings)
    train = rows.where(F.col("split") == "train").select("user_id", "item_id", "rating")
    model = train_als(train, rank, reg, iterations, SEED)
    popularity = train.groupBy("item_id").agg(F.count(F.lit(1)).cast("double").alias("n"))
    shown = train.select("user_id", "item_id").distinct()

    keep = Materializer(ratings.sparkSession)
    liked = rows.where((F.col("split") == "test") & (F.col("rating") >= liked_from)).select("user_id", "item_id").distinct()
    liked = liked.join(popularity.select("item_id"), "item_id").join(shown, ["user_id", "item_id"], "left_anti")
    liked = keep.persist(liked.join(shown.select("user_id").distinct(), "user_id", "left_semi").select("user_id", "item_id"))
    evaluated = liked.select("user_id").distinct()
    seen = keep.persist(shown.join(evaluated, "user_id", "left_semi"))

    users = model.user_factors.withColumnRenamed("id", "user_id").join(evaluated, "user_id")
    by_model = top_k_items(users, model.item_factors.withColumnRenamed("id", "item_id"), n, seen, digits=6)
    # Popularity is the score of a vector with one entry.
    alike = evaluated.withColumn("features", F.array(F.lit(1.0)))
    by_popularity = top_k_items(alike, popularity.select("item_id", F.array("n").alias("features")), n, seen)

    def quality(method: str, lists: DataFrame) -> DataFrame:
        hits = liked.join(lists.select("user_id", "item_id", F.lit(1).alias("hit")), ["user_id", "item_id"], "left")
        per_user = hits.groupBy("user_id").agg(F.count(F.lit(1)).alias("liked"), F.count("hit").alias("found"))
        return per_user.agg(
            F.count(F.lit(1)).alias("n_users"), F.coalesce(F.sum("liked"), F.lit(0)).alias("n_liked"),
            F.coalesce(F.sum("found"), F.lit(0)).alias("n_found"), F.avg(F.col("found") / F.col("liked")).alias("recall"),
        ).select(F.lit(method).alias("method"), "n_users", "n_liked", "n_found", "recall")

    report = keep(quality("model", by_model).unionByName(quality("popularity", by_popularity)), final=True)
    keep.release(keep=(report,))
    return report


def ranking_quality_vs_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """How many held-out liked movies the default model's top-ten lists find, against lists of the
    most rated movies."""
    return top_list_quality(read_ratings_table(spark, folder))


def retrain_and_promote(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Train the default model on the train split, compare it with the saved one on test ratings that both
    can predict, and publish the better one (the saved one on a tie) under ``output``.

    Both its tables, ``users`` and ``items``, come into force in one step, and
    :func:`latentrec.sources.versions.read_published` reads them. Returns model, n_eval, mse, published."""
    out = output or fresh_output_path(spark, "published_model")
    rows = with_split(read_ratings_table(spark, folder))
    model = train_als(rows.where(F.col("split") == "train"), RANK, REG, ITERATIONS, SEED)
    trained = {"users": model.user_factors, "items": model.item_factors}
    saved = {f"{side}s": read_factors(spark, folder, side) for side in ("user", "item")}
    first = saved["items"].select(F.size("features")).first()
    saved_rank = first[0] if first else 1

    # Ids with a vector in both models, and both vectors in a row.
    both = {
        name: saved[name].join(trained[name].select("id", F.col("features").alias("_new")), "id").select("id", F.concat("features", "_new").alias("features"))
        for name in saved
    }
    test = rows.where(F.col("split") == "test").select("user_id", "item_id", "rating")
    (n, old), (_, new) = errors_side_by_side(test, both["users"], both["items"], [saved_rank, RANK], model.n_users, model.n_items)
    promoted = n > 0 and new < old
    publish(trained if promoted else saved, out)
    log.warning("published the %s model under %s", "retrained" if promoted else "saved", out)
    return spark.createDataFrame(
        [("retrained", n, new, promoted), ("saved", n, old, not promoted)], "model string, n_eval bigint, mse double, published boolean"
    )


def publish_recommendations(spark: SparkSession, folder: str, output: str | None = None, n: int = 10) -> DataFrame:
    """Train the default model on all ratings and publish, for everyone who rated, the ``n`` catalogue
    movies they have no ratings row for that score highest: user_id, position, item_id, title, score.

    The table ``recommendations`` under ``output`` is replaced in one step, so that readers never see
    half of it (:func:`latentrec.sources.versions.read_published` reads it)."""
    out = output or fresh_output_path(spark, "recommendations")
    raw = read_table(spark, folder, "ratings")
    log_skipped_rows(raw)
    model = train_als(read_ratings_table(spark, folder), RANK, REG, ITERATIONS, SEED)
    movies = read_movies(spark, folder).select("item_id", "title")
    items = model.item_factors.withColumnRenamed("id", "item_id").join(movies, "item_id", "left_semi")
    # Also rows that lack a rating or a time say that the user knows the movie.
    rated = raw.select("user_id", "item_id").where(F.col("item_id").isNotNull()).distinct()
    top = top_k_items(model.user_factors.withColumnRenamed("id", "user_id"), items, n, rated, digits=6)
    publish({"recommendations": top.join(movies, "item_id").select("user_id", "position", "item_id", "title", "score")}, out)
    log.warning("published the recommendations under %s", out)
    return read_published(spark, out, "recommendations")


def export_predictions(spark: SparkSession, folder: str, output: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Train on all ratings and write every rating next to its prediction."""
    ratings = read_ratings_table(spark, folder)
    model = train_als(ratings, RANK, REG, ITERATIONS, SEED)
    out = output or fresh_output_path(spark, "export_predictions")
    p = model_predictions(model, ratings).select("user_id", "item_id", "rating", "prediction")
    write_table(p, out, mode)
    return spark.read.parquet(out)


def _iteration_dir(state: str, it: int) -> str:
    return os.path.join(state, f"iteration={it:04d}")


def _last_complete_iteration(spark: SparkSession, state: str, iterations: int) -> int:
    """Largest iteration whose item table was fully written (its success marker exists)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    done = 0
    for it in range(1, iterations + 1):
        marker = jvm.org.apache.hadoop.fs.Path(os.path.join(_iteration_dir(state, it), "items", "_SUCCESS"))
        if marker.getFileSystem(conf).exists(marker):
            done = it
    return done


def train_als_restartable(spark: SparkSession, folder: str, state: str | None = None,
                          iterations: int = ITERATIONS, stop_after: int | None = None) -> DataFrame:
    """Train the default model, writing both factor tables after every completed iteration
    under ``state``; a rerun with the same ``state`` resumes after the last complete
    iteration and ends with the same factors. ``stop_after`` ends the run early (as a stop
    would). Returns the final (side, id, features)."""
    state = state or fresh_output_path(spark, "als_state")
    ratings = read_ratings_table(spark, folder)
    done = _last_complete_iteration(spark, state, iterations)
    initial = None
    if done:
        initial = spark.read.parquet(os.path.join(_iteration_dir(state, done), "items"))

    def persist(it, side, users, items):
        if side == "item":
            d = _iteration_dir(state, it)
            users.write.mode("overwrite").parquet(os.path.join(d, "users"))
            items.write.mode("overwrite").parquet(os.path.join(d, "items"))

    last = iterations if stop_after is None else min(iterations, stop_after)
    if done < last:
        train_als(ratings, RANK, REG, last, SEED, initial_items=initial, on_half_step=persist,
                  start_iteration=done + 1)
    final = _iteration_dir(state, last)
    users = spark.read.parquet(os.path.join(final, "users"))
    items = spark.read.parquet(os.path.join(final, "items"))
    return users.select(F.lit("user").alias("side"), "id", "features").unionByName(
        items.select(F.lit("item").alias("side"), "id", "features")
    )


def slice_scaling_fit(spark: SparkSession, folder: str, n_slices: int = 5) -> DataFrame:
    """Train the default model on each cumulative user-range slice; report its size and
    training error. All slices are trained in one run."""
    rows = own_entities(nested_slices(read_ratings_table(spark, folder), n_slices), "slice")
    errors = {}
    if not rows.isEmpty():
        scored = model_predictions(train_each(rows, RANK, REG, ITERATIONS, SEED), rows)
        errors = {r["slice"]: r for r in scoring.error_by(scored, "slice").collect()}
    report = [(i, errors[i]["n_rows"], errors[i]["mse"]) if i in errors else (i, 0, None) for i in range(1, n_slices + 1)]
    return spark.createDataFrame(report, "slice int, n_rows bigint, mse double")


def slice_holdout_scaling(spark: SparkSession, folder: str, n_slices: int = 5) -> DataFrame:
    """Do more users help? Train the default model on the train split of each cumulative user-range slice
    and report its error on the slice's held-out ratings.

    All slices are trained in one run. Returns slice, split, n_train, n_scored, n_dropped (rows without
    both vectors) and mse, for every slice and both held-out splits."""
    ratings = with_split(read_ratings_table(spark, folder))
    rows = own_entities(nested_slices(ratings, n_slices), "slice")
    train, held_out = rows.where(F.col("split") == "train"), rows.where(F.col("split") != "train")
    n_train = {r["slice"]: r["n"] for r in train.groupBy("slice").agg(F.count(F.lit(1)).alias("n")).collect()}
    scored = model_predictions(train_each(train, RANK, REG, ITERATIONS, SEED), held_out) if n_train else held_out.withColumn("prediction", F.lit(None).cast("double"))
    errors = {(r["slice"], r["split"]): r for r in scored.groupBy("slice", "split").agg(*scoring.error_aggregates()).collect()}
    report = []
    for i in range(1, n_slices + 1):
        for split in SPLIT_NAMES[1:]:
            n_rows, n_scored, mse = errors[i, split][2:] if (i, split) in errors else (0, 0, None)
            report.append((i, split, n_train.get(i, 0), n_scored, n_rows - n_scored, mse))
    return spark.createDataFrame(report, "slice int, split string, n_train bigint, n_scored bigint, n_dropped bigint, mse double")


def training_error_on(model: ALSModel, rows: DataFrame) -> DataFrame:
    """The trained model's error summary on ``rows``."""
    return scoring.error_summary(model_predictions(model, rows))


def _bias_residuals(train: DataFrame, user_shrink: float, item_shrink: float):
    """Global mean, shrunk item offsets and shrunk user offsets fitted on ``train``."""
    g = train.agg(F.avg("rating").alias("g")).first()["g"]
    items = train.groupBy("item_id").agg(
        (F.sum(F.col("rating") - F.lit(g)) / (F.count(F.lit(1)) + F.lit(item_shrink))).alias("bi")
    )
    with_bi = train.join(items, "item_id")
    users = with_bi.groupBy("user_id").agg(
        (F.sum(F.col("rating") - F.lit(g) - F.col("bi")) / (F.count(F.lit(1)) + F.lit(user_shrink))).alias("bu")
    )
    return g, items, users


def model_quality_vs_baseline(spark: SparkSession, folder: str, rank: int = 5, reg: float = 25.0,
                              iterations: int = 10) -> DataFrame:
    """Train a biased factor model on the train split (global mean + shrunk item and user
    offsets + low-rank factors of the residual, strongly regularised) and compare it on
    test rows with the per-item train mean. Evaluated rows: test rows whose user and item
    both have train rows."""
    rows = with_split(read_ratings_table(spark, folder))
    train = rows.where(F.col("split") == "train").select("user_id", "item_id", "rating")
    test = rows.where(F.col("split") == "test").select("user_id", "item_id", "rating")
    g, bi, bu = _bias_residuals(train, user_shrink=5.0, item_shrink=5.0)
    resid = train.join(bi, "item_id").join(bu, "user_id").select(
        "user_id", "item_id", (F.col("rating") - F.lit(g) - F.col("bi") - F.col("bu")).alias("rating")
    )
    model = train_als(resid, rank, reg, iterations, SEED)
    item_mean = train.groupBy("item_id").agg(F.avg("rating").alias("item_mean"))
    train_users = train.select("user_id").distinct()
    evaluated = test.join(item_mean, "item_id").join(train_users, "user_id", "left_semi")
    scored = (
        evaluated.join(bi, "item_id").join(bu, "user_id")
        .transform(lambda d: model_predictions(model, d))
        .withColumn("pred", F.lit(g) + F.col("bi") + F.col("bu") + F.coalesce("prediction", F.lit(0.0)))
    )
    return scored.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_eval"),
        F.avg(F.pow(F.col("rating") - F.col("item_mean"), 2)).alias("mse_baseline"),
        F.avg(F.pow(F.col("rating") - F.col("pred"), 2)).alias("mse_model"),
    )


def planted_recovery_frame(planted: DataFrame, rank: int = 3, reg: float = 0.01, iterations: int = 10,
                           min_train_rows: int = 5) -> DataFrame:
    """Train a rank-``rank`` model on the train split of ``planted(user_id, item_id,
    rating, ts)`` and score test rows whose user and item each have at least
    ``min_train_rows`` train rows: n_eval, population variance of their ratings, and the
    model's mse on them."""
    rows = with_split(planted)
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    model = train_als(train, rank, reg, iterations, SEED)
    uc = train.groupBy("user_id").agg(F.count(F.lit(1)).alias("_nu")).where(F.col("_nu") >= min_train_rows)
    ic = train.groupBy("item_id").agg(F.count(F.lit(1)).alias("_ni")).where(F.col("_ni") >= min_train_rows)
    evaluated = test.join(uc, "user_id", "left_semi").join(ic, "item_id", "left_semi")
    p = model_predictions(model, evaluated, "left")
    return p.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_eval"),
        F.var_pop("rating").alias("variance"),
        F.avg(scoring.squared_error()).alias("mse"),
    )
