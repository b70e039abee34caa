"""Jobs that prepare and profile the typed ratings table: buckets, splits, slices, bounds,
per-entity lists, starting vectors and the statistics that predict training cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latentrec.operators import prepare, profile
from latentrec.operators.factors import init_factors as hashed_factors
from latentrec.plans.training import with_split
from latentrec.sources.tables import read_movies, read_ratings_table, read_table


def time_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid rating with its bucket: ts % 10, keeping the sign of ts."""
    return prepare.time_bucket(read_ratings_table(spark, folder))


def split_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid rating labelled train, validation or test by its bucket."""
    return prepare.split_ratings(read_ratings_table(spark, folder))


def user_fraction(spark: SparkSession, folder: str, fraction: float = 0.4) -> DataFrame:
    """Valid ratings of users whose id is at most max_user * fraction (0.4 by default)."""
    return prepare.user_fraction(read_ratings_table(spark, folder), fraction)


def nested_slices(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Each valid rating once per cumulative user-range slice holding it (1..n)."""
    return prepare.nested_slices(read_ratings_table(spark, folder), n)


def id_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Largest user and item ids and the matrix dimensions derived from them."""
    return prepare.id_bounds(read_ratings_table(spark, folder))


def ratings_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's sorted list of (item_id, rating), repeats kept."""
    return prepare.ratings_by_user(read_ratings_table(spark, folder))


def init_factors(spark: SparkSession, folder: str, rank: int = 10, seed: int = 42) -> DataFrame:
    """Hashed starting vectors for every rated item id."""
    return hashed_factors(read_ratings_table(spark, folder).select("item_id"), rank, seed, "item", "item_id")


def ratings_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes, validity, distinct keys, repeats and ts range of the ratings table."""
    return profile.ratings_profile(read_table(spark, folder, "ratings"))


def rating_value_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct users per rating value."""
    return profile.rating_value_histogram(read_ratings_table(spark, folder))


def ratings_per_user_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many users have exactly c ratings, for every c."""
    return profile.ratings_per_user_distribution(read_ratings_table(spark, folder))


def item_popularity_top_k(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k most rated items with mean rating and title."""
    return profile.item_popularity_top_k(read_ratings_table(spark, folder), read_movies(spark, folder), k)


def catalog_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How catalogue, rated items and saved item vectors cover each other."""
    return profile.catalog_coverage(
        read_ratings_table(spark, folder), read_movies(spark, folder), read_table(spark, folder, "item_factors")
    )


def duplicate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """User and item pairs rated more than once."""
    return profile.duplicate_pairs(read_ratings_table(spark, folder))


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimates of distinct users, items and pairs in one pass."""
    return profile.approx_distinct_counts(read_ratings_table(spark, folder))


def approx_ratings_per_user_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of ratings per user."""
    return profile.approx_ratings_per_user_quantiles(read_ratings_table(spark, folder))


def approx_heavy_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items holding at least about one percent of all ratings, with their share."""
    return profile.heavy_items(read_ratings_table(spark, folder))


def split_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, users, items and pairs of each hold-out split."""
    return profile.split_summary(with_split(read_ratings_table(spark, folder)))


def unseen_ids_in_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out ratings whose user or item never occurs in the train split."""
    return profile.unseen_ids_in_holdout(with_split(read_ratings_table(spark, folder)))


def baseline_predictor_error(spark: SparkSession, folder: str) -> DataFrame:
    """Error of global, user and item mean predictors on validation and test."""
    return profile.baseline_predictor_error(with_split(read_ratings_table(spark, folder)))

