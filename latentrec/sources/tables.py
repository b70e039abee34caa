"""Reading the Parquet tables a recommender works from.

All paths come from the caller. Readers select only the columns a job needs, so the
Parquet scan prunes columns and receives pushed-down filters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latentrec.functions.columns import RATING_COLUMNS, valid_rating_row


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` (stored as ``<name>.parquet``) in ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows with all four fields present and a finite rating; repeats are kept."""
    return ratings.select(*RATING_COLUMNS).where(valid_rating_row())


def read_ratings_table(spark: SparkSession, folder: str) -> DataFrame:
    """The typed ratings table, valid rows only."""
    return valid_ratings(read_table(spark, folder, "ratings"))


def read_factors(spark: SparkSession, folder: str, side: str) -> DataFrame:
    """A saved factor table as ``(id, features)``; ``side`` is 'user' or 'item'."""
    key = f"{side}_id"
    return read_table(spark, folder, f"{side}_factors").select(F.col(key).alias("id"), "features")


def read_target_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct requesting users."""
    return read_table(spark, folder, "target_users").select("user_id").where(F.col("user_id").isNotNull()).distinct()


def read_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The movie catalogue: item_id, title, genres."""
    return read_table(spark, folder, "movies").select("item_id", "title", "genres")
