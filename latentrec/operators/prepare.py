"""Preparing ratings for training: buckets, hold-out splits, user-range slices, id bounds
and per-entity rating lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latentrec.functions.columns import DEFAULT_SPLIT_CUTS, split_col, time_bucket_col


def time_bucket(ratings: DataFrame, modulus: int = 10) -> DataFrame:
    """Add ``bucket`` = ts % modulus, a truncated remainder keeping the sign of ts."""
    return ratings.withColumn("bucket", time_bucket_col("ts", modulus))


def split_ratings(ratings: DataFrame, cuts: tuple[int, int] = DEFAULT_SPLIT_CUTS) -> DataFrame:
    """Add ``split``: train (bucket < 6), validation (6, 7) or test (8, 9). The split is
    pseudo-random 60/20/20 by the timestamp's last digit, not chronological."""
    return ratings.withColumn("split", split_col(time_bucket_col("ts"), cuts))


def id_bounds(ratings: DataFrame) -> DataFrame:
    """One row: max_user, max_item and the matrix dimensions max + 1 (null when empty).
    A single partial-then-final aggregate."""
    return ratings.agg(F.max("user_id").alias("max_user"), F.max("item_id").alias("max_item")).select(
        "max_user",
        "max_item",
        (F.col("max_user") + 1).alias("user_dim"),
        (F.col("max_item") + 1).alias("item_dim"),
    )


def max_user_id(ratings: DataFrame) -> int | None:
    """The largest user id, fetched as one number."""
    return ratings.agg(F.max("user_id").alias("m")).first()["m"]


def user_fraction(ratings: DataFrame, fraction: float, max_user: int | None = None) -> DataFrame:
    """Rows whose user id is at most ``max_user * fraction``: a cut by id range, not by row
    or user counts."""
    if max_user is None:
        max_user = max_user_id(ratings)
    if max_user is None:
        return ratings.limit(0)
    bound = F.lit(float(max_user)) * F.lit(float(fraction))
    return ratings.where(F.col("user_id").cast("double") <= bound)


def nested_slices(ratings: DataFrame, n: int = 5, max_user: int | None = None) -> DataFrame:
    """Each row once for every cumulative slice i (1..n) with user_id <= max_user * i / n,
    in one pass over the input; adds ``slice``."""
    if max_user is None:
        max_user = max_user_id(ratings)
    if max_user is None:
        return ratings.withColumn("slice", F.lit(None).cast("int")).limit(0)
    m = float(max_user)
    slices = F.filter(
        F.sequence(F.lit(1), F.lit(n)),
        lambda i: F.col("user_id").cast("double") <= F.lit(m) * i.cast("double") / F.lit(float(n)),
    )
    return ratings.withColumn("slice", F.explode(slices))


def ratings_by(ratings: DataFrame, key: str, other: str) -> DataFrame:
    """Per ``key``: n rows and the list of (other, rating) structs, repeats kept, sorted by
    ``other`` then rating. A list is one value, so each key's list is built in one task."""
    return ratings.groupBy(key).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.sort_array(F.collect_list(F.struct(F.col(other), F.col("rating")))).alias("ratings"),
    )


def ratings_by_user(ratings: DataFrame) -> DataFrame:
    """Each user's sorted (item_id, rating) list."""
    return ratings_by(ratings, "user_id", "item_id")
