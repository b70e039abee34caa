"""Writing ratings and predictions.

Ratings files are headerless ``user_id,item_id,rating,ts`` lines ending in CR LF, so they
read back through the same line parser. Writers refuse to replace existing output unless
``mode='append'`` (or ``'overwrite'``) is asked for.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latentrec.plans.lineage import checkpoint_dir

CRLF = "\r\n"
WRITE_MODES = ("errorifexists", "append", "overwrite")


def _check_mode(mode: str) -> str:
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}")
    return mode


def rating_line(user_id="user_id", item_id="item_id", rating="rating", ts="ts") -> Column:
    """``user,item,rating,ts`` with integers in plain decimal and the rating as the shortest
    decimal that reads back to the same double (4.0, 3.5)."""
    return F.concat_ws(
        ",",
        F.col(user_id).cast("string"),
        F.col(item_id).cast("string"),
        F.col(rating).cast("string"),
        F.col(ts).cast("string"),
    )


def write_ratings(ratings: DataFrame, path: str, mode: str = "errorifexists", partition_by: str | None = None) -> None:
    """Write ratings as headerless CR LF text lines, one output folder (per partition value
    when ``partition_by`` is given)."""
    cols = [rating_line().alias("value")] + ([F.col(partition_by)] if partition_by else [])
    writer = ratings.select(*cols).write.mode(_check_mode(mode)).option("lineSep", CRLF)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.text(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", fmt: str = "parquet") -> None:
    """Write any result, e.g. actual and predicted ratings, as Parquet or CSV."""
    writer = df.write.mode(_check_mode(mode))
    if fmt == "csv":
        writer.option("header", True).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError("fmt must be 'parquet' or 'csv'")


def fresh_output_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder for a job's output: under the cluster's shared checkpoint folder,
    or, with a local master, under the warehouse folder when no checkpoint folder is configured. On a
    cluster the warehouse folder may lie on one machine alone, so it is not used there."""
    root = checkpoint_dir(spark)
    if not root and spark.sparkContext.master.startswith("local"):
        root = spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise ValueError("no output path given and spark.checkpoint.dir is not set")
    return os.path.join(root, "latentrec-outputs", f"{name}-{uuid.uuid4().hex}")
