"""Jobs over a saved factor model: predictions, error reports, catalogue scoring, single
half-steps against saved vectors, and maintenance of the saved factor tables.

Each job takes a SparkSession and the folder holding the tables (``ratings``,
``user_factors``, ``item_factors``, ``target_users``, ``movies`` as Parquet) and returns a
DataFrame; nothing is computed until the caller acts on it, except the row counts that
size broadcast decisions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latentrec.functions.columns import hashed_vector, squared_norm, time_bucket_col
from latentrec.operators import scoring
from latentrec.operators.blocks import RatingBlocks, ridge_equations, ridge_solution
from latentrec.operators.catalog import approximate_top_k_items, top_k_items
from latentrec.operators.factors import merge_factors
from latentrec.operators.joins import fits_broadcast, join_small
from latentrec.operators.newcomers import error_by_earlier_ratings
from latentrec.plans.lineage import Materializer
from latentrec.sources.sinks import fresh_output_path, write_table
from latentrec.sources.tables import (
    read_factors,
    read_movies,
    read_ratings_table,
    read_table,
    read_target_users,
)

DEFAULT_REG = 0.01


@dataclass
class SavedModel:
    users: DataFrame  # (id, features)
    items: DataFrame  # (id, features)
    n_users: int
    n_items: int
    rank: int


def load_saved_model(spark: SparkSession, folder: str) -> SavedModel:
    """The saved user and item vectors with their row counts and rank."""
    users = read_factors(spark, folder, "user")
    items = read_factors(spark, folder, "item")
    first = items.select(F.size("features").alias("k")).limit(1).collect()
    rank = int(first[0]["k"]) if first else 10
    return SavedModel(users, items, users.count(), items.count(), rank)


def _predicted(spark: SparkSession, folder: str, how: str = "left") -> DataFrame:
    m = load_saved_model(spark, folder)
    r = read_ratings_table(spark, folder)
    return scoring.predict(r, m.users, m.items, how, m.n_users, m.n_items, m.rank)


def predict(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid rating with prediction u.p, null when a vector is missing."""
    return _predicted(spark, folder).select("user_id", "item_id", "rating", "prediction")


def mean_squared_error(spark: SparkSession, folder: str) -> DataFrame:
    """n_scored, n_dropped, mse and rmse of the saved model, each rating counted once."""
    return scoring.error_summary(_predicted(spark, folder))


def mean_squared_error_pairwise(spark: SparkSession, folder: str) -> DataFrame:
    """The error as a join on (user, item) counts it: a pair on m rows weighs m^2."""
    return scoring.pairwise_error(_predicted(spark, folder, "inner"))


def join_actual_predicted(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings joined many-to-many to per-row predictions on (user, item)."""
    return scoring.join_actual_predicted(_predicted(spark, folder, "inner"))


def per_user_error(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, scored rows and error of the saved model per user."""
    return scoring.error_by(_predicted(spark, folder), "user_id")


def per_item_error(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, scored rows and error of the saved model per item."""
    return scoring.error_by(_predicted(spark, folder), "item_id")


def error_by_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Error per timestamp bucket, the unit the hold-out split is made of."""
    p = _predicted(spark, folder).withColumn("bucket", time_bucket_col("ts"))
    return scoring.error_by(p, "bucket")


def error_by_rating_value(spark: SparkSession, folder: str) -> DataFrame:
    """Mean prediction and error per true rating value, over scored rows."""
    p = _predicted(spark, folder, "inner")
    return p.groupBy("rating").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_scored"),
        F.avg("prediction").alias("mean_prediction"),
        F.avg(scoring.squared_error()).alias("mse"),
    )


def preview_predictions(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The first ``n`` scored rows by user, item and rating (a top-n, not a full sort)."""
    p = _predicted(spark, folder, "inner").select("user_id", "item_id", "rating", "prediction")
    return p.orderBy("user_id", "item_id", "rating").limit(n)


def write_predictions(spark: SparkSession, folder: str, output: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Write every scored rating with its prediction as Parquet and return what was written."""
    out = output or fresh_output_path(spark, "predictions")
    p = _predicted(spark, folder, "inner").select("user_id", "item_id", "rating", "prediction")
    write_table(p, out, mode)
    return spark.read.parquet(out)


def sampled_mse_estimate(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Estimate the saved model's error from a Bernoulli sample of the ratings (the sample is
    the feature): n_sampled, n_scored, mse_estimate and a normal-approximation 95% interval."""
    m = load_saved_model(spark, folder)
    r = read_ratings_table(spark, folder).sample(withReplacement=False, fraction=fraction, seed=seed)
    p = scoring.predict(r, m.users, m.items, "left", m.n_users, m.n_items, m.rank)
    se = F.when(F.col("prediction").isNotNull(), scoring.squared_error())
    agg = p.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_sampled"),
        F.count("prediction").cast("bigint").alias("n_scored"),
        F.avg(se).alias("mse_estimate"),
        F.stddev_samp(se).alias("_sd"),
    )
    half = F.lit(1.96) * F.col("_sd") / F.sqrt(F.col("n_scored"))
    return agg.select(
        "n_sampled", "n_scored", "mse_estimate",
        (F.col("mse_estimate") - half).alias("ci_low"),
        (F.col("mse_estimate") + half).alias("ci_high"),
    )


def _requesting_users(spark: SparkSession, folder: str, m: SavedModel) -> DataFrame:
    """Distinct requested users that have a saved vector, with that vector."""
    t = read_target_users(spark, folder)
    vecs = m.users.select(F.col("id").alias("user_id"), "features")
    return t.join(vecs, "user_id")


def _item_vectors(m: SavedModel) -> DataFrame:
    return m.items.select(F.col("id").alias("item_id"), "features")


def top_n_recommendations(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Per requesting user, the n best-scoring saved items (ties by smaller item id)."""
    m = load_saved_model(spark, folder)
    top = top_k_items(_requesting_users(spark, folder, m), _item_vectors(m), n)
    return top.select("user_id", "position", "item_id", "score")


def approx_top_n_recommendations(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Per requesting user, n high-scoring items from a cluster-pruned search that scores
    only the most promising part of the catalogue; scores are exact u.p."""
    m = load_saved_model(spark, folder)
    top = approximate_top_k_items(_requesting_users(spark, folder, m), _item_vectors(m), n)
    return top.select("user_id", "item_id", "score")


def approx_top_n_recall_report(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Per requesting user, how many of the n items the cluster-pruned search returns are in
    the exact top n: user_id, n_returned, n_found, recall. Watches search quality as the
    catalogue grows."""
    m = load_saved_model(spark, folder)
    users = _requesting_users(spark, folder, m)
    items = _item_vectors(m)
    approx = approximate_top_k_items(users, items, n).select("user_id", "item_id")
    exact = top_k_items(users, items, n).select(
        "user_id", "item_id", F.lit(1).alias("_hit")
    )
    per_user = approx.join(exact, ["user_id", "item_id"], "left").groupBy("user_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_returned"),
        F.count("_hit").cast("bigint").alias("n_found"),
    )
    return per_user.withColumn("recall", F.col("n_found") / F.lit(float(n)))


def top_n_unrated_with_titles(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Per requesting user, the n best catalogue movies with a vector that the user has no
    ratings row for, with titles."""
    m = load_saved_model(spark, folder)
    movies = read_movies(spark, folder).select("item_id", "title")
    candidates = _item_vectors(m).join(movies.select("item_id"), "item_id")
    users = _requesting_users(spark, folder, m)
    top = top_k_items(users, candidates, n, without=rated_pairs(spark, folder, users))
    return top.join(movies, "item_id", "left").select("user_id", "position", "item_id", "title", "score")


def rated_pairs(spark: SparkSession, folder: str, users: DataFrame) -> DataFrame:
    """``user_id, item_id`` of every ratings row of ``users``, whatever else the row lacks."""
    raw = read_table(spark, folder, "ratings").select("user_id", "item_id").where(F.col("item_id").isNotNull())
    return join_small(raw, users.select("user_id"), "user_id", "left_semi", row_bytes=16).distinct()


def similar_movies(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Per catalogue movie with a vector, the n others whose vectors point most nearly the same way:
    item_id, position, similar_item_id, similar_title, similarity (the cosine). Vectors of
    length zero point nowhere and take no part."""
    movies = read_movies(spark, folder).select("item_id", "title")
    vectors = read_factors(spark, folder, "item").withColumnRenamed("id", "item_id").join(movies.select("item_id"), "item_id")
    # Scaled by the largest entry first, so that squares neither overflow nor vanish.
    largest = F.array_max(F.transform("features", F.abs))
    scaled = vectors.where(largest > 0).withColumn("features", F.transform("features", lambda x: x / largest))
    pointing = scaled.select("item_id", F.transform("features", lambda x: x / F.sqrt(squared_norm("features"))).alias("features"))
    itself = pointing.select(F.col("item_id").alias("user_id"), "item_id")
    top = top_k_items(pointing.withColumnRenamed("item_id", "user_id"), pointing, n, without=itself, digits=9)
    titles = movies.select("item_id", F.col("title").alias("similar_title"))
    return top.join(titles, "item_id").select(
        F.col("user_id").alias("item_id"), "position", F.col("item_id").alias("similar_item_id"), "similar_title", F.col("score").alias("similarity")
    )


def solve_side(rows: DataFrame, fixed: DataFrame, rank: int, key: str, other: str, finish: Callable) -> DataFrame:
    """``key, n, result``: what ``finish`` makes of the sums of every ``key`` of ``rows`` against the
    ``fixed(id, features)`` vectors of ``other``. Computed at once, so that the dealt ratings need not
    stay cached."""
    keep = Materializer(rows.sparkSession)
    solved = keep(RatingBlocks(rows, key, other, keep).solve(fixed, [rank], finish), final=True)
    keep.release(keep=(solved,))
    return solved.withColumnRenamed("id", key)


def _solved_vectors(rows: DataFrame, fixed: DataFrame, rank: int, key: str, other: str, reg: float) -> DataFrame:
    return solve_side(rows, fixed, rank, key, other, ridge_solution([(rank, reg)])).select(key, F.col("result").alias("features"))


def normal_equations(spark: SparkSession, folder: str, reg: float = DEFAULT_REG) -> DataFrame:
    """Per user: n rows used, gram = sum p p^T + reg I (upper triangle, row-major) and
    rhs = sum rating * p, over rows whose item has a saved vector."""
    m = load_saved_model(spark, folder)
    r = read_ratings_table(spark, folder)
    both, split = solve_side(r, m.items, m.rank, "user_id", "item_id", ridge_equations(m.rank, reg)), m.rank * (m.rank + 1) // 2
    return both.select("user_id", "n", F.slice("result", 1, split).alias("gram"), F.slice("result", split + 1, m.rank).alias("rhs"))


def solve_user_factors(spark: SparkSession, folder: str, reg: float = DEFAULT_REG) -> DataFrame:
    """The user half-step against the saved item vectors."""
    m = load_saved_model(spark, folder)
    r = read_ratings_table(spark, folder)
    return _solved_vectors(r, m.items, m.rank, "user_id", "item_id", reg)


def solve_item_factors(spark: SparkSession, folder: str, reg: float = DEFAULT_REG) -> DataFrame:
    """The item half-step against the saved user vectors. The hot item is spread over several
    blocks, whose sums meet in the end."""
    m = load_saved_model(spark, folder)
    r = read_ratings_table(spark, folder)
    return _solved_vectors(r, m.users, m.rank, "item_id", "user_id", reg)


def merge_user_factors(spark: SparkSession, folder: str, reg: float = DEFAULT_REG) -> DataFrame:
    """Saved user vectors with freshly solved ones replacing those of solved users."""
    m = load_saved_model(spark, folder)
    fresh = solve_user_factors(spark, folder, reg)
    saved = m.users.select(F.col("id").alias("user_id"), "features")
    return merge_factors(saved, fresh, "user_id")


def fold_in_missing_users(spark: SparkSession, folder: str, reg: float = DEFAULT_REG) -> DataFrame:
    """Vectors for raters without a saved vector, solved against the saved item vectors;
    saved users are left out and untouched."""
    m = load_saved_model(spark, folder)
    r = read_ratings_table(spark, folder)
    saved_ids = m.users.select(F.col("id").alias("user_id"))
    missing = r.join(saved_ids, "user_id", "left_anti")
    return _solved_vectors(missing, m.items, m.rank, "user_id", "item_id", reg)


def cold_start_curve(spark: SparkSession, folder: str, reg: float = DEFAULT_REG) -> DataFrame:
    """How the error of predicting a new user's next rating falls with each rating they give, against the
    saved item vectors: n_before, n_users, mse. Shows how many ratings to ask a new user for."""
    return error_by_earlier_ratings(read_ratings_table(spark, folder), read_factors(spark, folder, "item"), reg)


def dense_item_factors(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """One row per id 0..max rated item id: the saved vector, or the hashed start."""
    m = load_saved_model(spark, folder)
    r = read_ratings_table(spark, folder)
    max_item = r.agg(F.max("item_id").alias("m")).first()["m"]
    if max_item is None or max_item < 0:
        return spark.createDataFrame([], "id bigint, features array<double>, source string")
    ids = spark.range(0, int(max_item) + 1)
    saved = m.items.where((F.col("id") >= 0) & (F.col("id") <= F.lit(max_item))).select(
        "id", F.col("features").alias("_saved")
    )
    joined = ids.join(F.broadcast(saved) if fits_broadcast(m.n_items, m.rank) else saved, "id", "left")
    return joined.select(
        "id",
        F.coalesce("_saved", hashed_vector(seed, "item", "id", m.rank)).alias("features"),
        F.when(F.col("_saved").isNotNull(), F.lit("saved")).otherwise(F.lit("initial")).alias("source"),
    )
