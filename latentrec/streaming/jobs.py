"""Streaming jobs over arriving ratings and raw rating lines (Structured Streaming).

Sources are Parquet folders (or files) read as file streams. Every query keeps its progress
in a checkpoint location, so a stopped job restarts where it left off:

* append-only outputs (split routing, de-duplicated rows, closed windows) go to file
  sinks, which commit each micro-batch exactly once; raw-line ingest parses each batch
  once and writes both of its outputs under the batch id;
* running state (bounds, per-item statistics, per-user sums) lives in Spark's state
  store; changed rows replace those of their keys in a table (see
  :mod:`latentrec.streaming.upserts`).

Each job runs until the input available at start is consumed (``availableNow``) and
returns the DataFrame of its final result. Output and checkpoint folders default to fresh
folders under the cluster's checkpoint folder.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from latentrec.functions.columns import split_col, time_bucket_col, valid_rating_row
from latentrec.operators import scoring
from latentrec.operators.catalog import top_k_items
from latentrec.operators.factors import normal_equation_sums, solve_from_sums, spread_features
from latentrec.operators.joins import fits_broadcast
from latentrec.sources import lines as L
from latentrec.sources.sinks import fresh_output_path
from latentrec.sources.tables import read_factors, read_ratings_table, read_target_users, table_path
from latentrec.streaming.upserts import RankedTable, UpsertTable, read_written

log = logging.getLogger(__name__)

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
    ]
)
LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

# Copies of each vector among which a hot id's rows are dealt when a vector table must be shuffled.
HOT_COPIES = 16
# Timestamps from 2100-01-01 on are treated as out of range for calendar reports.
YEAR_2100 = 4102444800


def _file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if os.path.basename(path).endswith(".parquet") and "*" not in path:
        # A single Parquet file: stream it through a glob that names just that file.
        path = path[:-1] + "[t]"
    return reader.parquet(path)


def ratings_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Valid arriving ratings."""
    return _file_stream(spark, table_path(folder, "ratings"), RATINGS_SCHEMA, max_files).where(valid_rating_row())


def _paths(spark: SparkSession, name: str, output: str | None) -> str:
    return output or fresh_output_path(spark, name)


def _run(writer, checkpoint: str) -> list:
    """Run until the input is consumed; returns the last batches' progress reports."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q.recentProgress


def _with_vectors(rows: DataFrame, vectors: DataFrame, key: str, rank: int, how: str) -> DataFrame:
    """Join saved ``vectors`` to a stream's ``rows`` on ``key``. Too large a table to broadcast is joined
    by shuffling. Which ids are hot is not known beforehand in a stream, so every vector is then
    copied ``HOT_COPIES`` times and each id's rows are dealt to its copies."""
    if fits_broadcast(vectors.count(), rank):
        return rows.join(F.broadcast(vectors), key, how)
    spread = F.pmod(F.xxhash64(*[c for c in rows.columns if c != key]), F.lit(HOT_COPIES)).cast("int")
    copies = vectors.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(HOT_COPIES - 1))))
    return rows.withColumn("_copy", spread).join(copies, [key, "_copy"], how).drop("_copy")


def _rank_of(vectors: DataFrame, column: str) -> int:
    first = vectors.select(F.size(column)).first()
    return int(first[0]) if first else 10


def _complete_snapshot_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def stream_ingest_rating_lines(spark: SparkSession, folder: str, output: str | None = None,
                               max_files: int | None = None) -> DataFrame:
    """Parse arriving raw lines once per micro-batch into a typed ratings sink and a
    quarantine sink; returns the ratings sink.

    Each batch is written under ``batch=<id>`` in both sinks; a batch replayed after a
    restart overwrites its own folders, so lines are neither lost nor repeated."""
    out = _paths(spark, "stream_ingest", output)
    ratings_path = os.path.join(out, "ratings")
    quarantine_path = os.path.join(out, "quarantine")
    lines = _file_stream(spark, table_path(folder, "rating_lines"), LINES_SCHEMA, max_files)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = L.parse_ratings(batch).persist()
        try:
            parsed.where("is_valid").select("line_id", "user_id", "item_id", "rating", "ts").write.mode(
                "overwrite").parquet(os.path.join(ratings_path, f"batch={batch_id}"))
            parsed.where(~F.col("is_valid")).select("line_id", "value").write.mode(
                "overwrite").parquet(os.path.join(quarantine_path, f"batch={batch_id}"))
        finally:
            parsed.unpersist()

    _run(lines.writeStream.foreachBatch(write), os.path.join(out, "_checkpoint"))
    schema = "line_id bigint, user_id bigint, item_id bigint, rating double, ts bigint, batch bigint"
    return read_written(spark, ratings_path, schema, given=schema).drop("batch")


def stream_running_id_bounds(spark: SparkSession, folder: str, output: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """Largest user and item ids over all arrived valid ratings."""
    out = _paths(spark, "stream_bounds", output)
    agg = ratings_stream(spark, folder, max_files).agg(
        F.max("user_id").alias("max_user"), F.max("item_id").alias("max_item")
    )
    _run(agg.writeStream.outputMode("complete").foreachBatch(_complete_snapshot_writer(os.path.join(out, "bounds"))),
         os.path.join(out, "_checkpoint"))
    b = spark.read.parquet(os.path.join(out, "bounds"))
    return b.select(
        "max_user", "max_item", (F.col("max_user") + 1).alias("user_dim"), (F.col("max_item") + 1).alias("item_dim")
    )


def stream_score_arriving_ratings(spark: SparkSession, folder: str, output: str | None = None,
                                  max_files: int | None = None) -> DataFrame:
    """Score arriving ratings with the saved model; running n_scored, n_dropped and error.

    Each micro-batch's sums are written under ``batch=<id>``, which a replay after a restart overwrites; the
    running error adds them up."""
    out = _paths(spark, "stream_score", output)
    saved = {side: read_factors(spark, folder, side) for side in ("user", "item")}
    n_users, n_items, rank = saved["user"].count(), saved["item"].count(), _rank_of(saved["item"], "features")
    sums_path = os.path.join(out, "error")

    def write(batch: DataFrame, batch_id: int) -> None:
        users, items = (read_factors(batch.sparkSession, folder, side) for side in ("user", "item"))
        scored = scoring.predict(batch, users, items, "left", n_users, n_items, rank)
        sums = scored.agg(
            F.count(F.lit(1)).alias("n_rows"), F.count("prediction").alias("n_scored"), F.sum(scoring.squared_error()).alias("sse")
        )
        sums.write.mode("overwrite").parquet(os.path.join(sums_path, f"batch={batch_id}"))

    _run(ratings_stream(spark, folder, max_files).writeStream.foreachBatch(write), os.path.join(out, "_checkpoint"))
    schema = "n_rows bigint, n_scored bigint, sse double, batch bigint"
    e = read_written(spark, sums_path, schema, given=schema).agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"), F.coalesce(F.sum("n_scored"), F.lit(0)).alias("n_scored"), F.sum("sse").alias("sse")
    )
    mse = F.when(F.col("n_scored") > 0, F.col("sse") / F.col("n_scored"))
    return e.select(
        F.col("n_scored").cast("bigint"),
        (F.col("n_rows") - F.col("n_scored")).cast("bigint").alias("n_dropped"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
    )


def stream_daily_rating_counts(spark: SparkSession, folder: str, output: str | None = None,
                               max_files: int | None = None) -> DataFrame:
    """Ratings per UTC day of their timestamp, late arrivals included. State is kept per
    (day, user), so distinct users per day stay exact."""
    out = _paths(spark, "stream_daily", output)
    rows = ratings_stream(spark, folder, max_files).where(
        (F.col("ts") >= 0) & (F.col("ts") < F.lit(YEAR_2100))
    )
    # Calendar day in UTC from epoch seconds, independent of the session time zone.
    day = F.date_from_unix_date(F.floor(F.col("ts") / 86400).cast("int"))
    per_user_day = rows.groupBy(day.alias("day"), "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )
    table = UpsertTable(os.path.join(out, "user_days"), ["day", "user_id"], "day date, user_id bigint, n bigint, s double")
    _run(per_user_day.writeStream.outputMode("update").foreachBatch(table.write), os.path.join(out, "_checkpoint"))
    return table.compact(spark).groupBy("day").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_users"),
        (F.sum("s") / F.sum("n")).alias("mean_rating"),
    )


def stream_windowed_counts_with_watermark(spark: SparkSession, folder: str, output: str | None = None,
                                          max_files: int | None = None, window: str = "1 hour",
                                          delay: str = "1 day") -> DataFrame:
    """Ratings per event-time window; a window is emitted once the watermark (latest event
    time minus ``delay``) passes its end, and rows older than the watermark are dropped.
    As in any Spark stateful query, a row is judged late against the watermark reached
    by the end of the previous micro-batch.

    Times before 1970 or from 2100 on, such as milliseconds, are left out, as one of them would
    close every window; how many a batch holds is logged."""
    out = _paths(spark, "stream_windows", output)
    in_range = (F.col("ts") >= 0) & (F.col("ts") < F.lit(YEAR_2100))
    rows = ratings_stream(spark, folder, max_files).observe("times_out_of_range", F.count_if(~in_range).alias("n"))
    rows = rows.where(in_range).withColumn("event_time", F.timestamp_seconds("ts"))
    counts = (
        rows.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", window).alias("w"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("user_id").alias("approx_users"))
        .select(
            F.unix_seconds(F.col("w.start")).alias("window_start"),
            F.unix_seconds(F.col("w.end")).alias("window_end"),
            F.col("n_rows").cast("bigint"),
            F.col("approx_users").cast("bigint"),
        )
    )
    progress = _run(counts.writeStream.outputMode("append").format("parquet").option("path", os.path.join(out, "windows")),
                    os.path.join(out, "_checkpoint"))
    left_out = sum(p.observedMetrics["times_out_of_range"]["n"] for p in progress if "times_out_of_range" in p.observedMetrics)
    log.warning("left out %d ratings with times before 1970 or from 2100 on", left_out)
    return spark.read.schema(
        "window_start bigint, window_end bigint, n_rows bigint, approx_users bigint"
    ).parquet(os.path.join(out, "windows"))


def stream_split_router(spark: SparkSession, folder: str, output: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Route arriving ratings by timestamp bucket into train, validation and test outputs
    (``split=<name>`` folders of one exactly-once file sink)."""
    out = _paths(spark, "stream_splits", output)
    routed = ratings_stream(spark, folder, max_files).withColumn("split", split_col(time_bucket_col("ts")))
    _run(routed.writeStream.format("parquet").partitionBy("split").option("path", os.path.join(out, "splits")),
         os.path.join(out, "_checkpoint"))
    return spark.read.schema(
        "user_id bigint, item_id bigint, rating double, ts bigint, split string"
    ).parquet(os.path.join(out, "splits")).select("user_id", "item_id", "rating", "ts", "split")


def stream_dedup_ratings(spark: SparkSession, folder: str, output: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Each distinct valid rating row once, however far apart its copies arrive; the seen
    rows live in the state store, so a restart does not readmit copies."""
    out = _paths(spark, "stream_dedup", output)
    distinct = ratings_stream(spark, folder, max_files).dropDuplicates(["user_id", "item_id", "rating", "ts"])
    _run(distinct.writeStream.format("parquet").option("path", os.path.join(out, "distinct")),
         os.path.join(out, "_checkpoint"))
    return spark.read.schema(RATINGS_SCHEMA).parquet(os.path.join(out, "distinct"))


def stream_item_running_stats(spark: SparkSession, folder: str, output: str | None = None,
                              max_files: int | None = None) -> DataFrame:
    """Per-item count, sum, mean and latest timestamp, upserted as batches arrive."""
    out = _paths(spark, "stream_items", output)
    stats = ratings_stream(spark, folder, max_files).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("rating").alias("sum_rating"), F.max("ts").alias("last_ts")
    )
    table = UpsertTable(os.path.join(out, "items"), ["item_id"], "item_id bigint, n_rows bigint, sum_rating double, last_ts bigint")
    _run(stats.writeStream.outputMode("update").foreachBatch(table.write), os.path.join(out, "_checkpoint"))
    return table.compact(spark).select(
        "item_id", F.col("n_rows").cast("bigint"), "sum_rating",
        (F.col("sum_rating") / F.col("n_rows")).alias("mean_rating"), "last_ts",
    )


def stream_fold_in_users(spark: SparkSession, folder: str, output: str | None = None,
                         max_files: int | None = None, reg: float = 0.01) -> DataFrame:
    """Keep user vectors current against the saved item vectors: the state store holds each
    user's running normal-equation sums; every batch re-solves the users it touched and
    upserts their vectors."""
    out = _paths(spark, "stream_fold_in", output)
    items = read_factors(spark, folder, "item").select(F.col("id").alias("item_id"), F.col("features").alias("_p"))
    rank = _rank_of(items, "_p")
    rows = _with_vectors(ratings_stream(spark, folder, max_files), items, "item_id", rank, "inner")
    sums = rows.select("user_id", "rating", *spread_features("_p", rank)).groupBy("user_id").agg(
        *normal_equation_sums(rank)
    )
    table = UpsertTable(os.path.join(out, "users"), ["user_id"], "user_id bigint, features array<double>")

    def solve_and_upsert(batch: DataFrame, batch_id: int) -> None:
        table.write(solve_from_sums(batch, "user_id", rank, reg), batch_id)

    _run(sums.writeStream.outputMode("update").foreachBatch(solve_and_upsert), os.path.join(out, "_checkpoint"))
    return table.compact(spark)


def stream_refresh_recommendations(spark: SparkSession, folder: str, output: str | None = None,
                                   max_files: int | None = None, reg: float = 0.01, n: int = 10) -> DataFrame:
    """Keep the top lists of requesting users current as ratings arrive.

    The state holds each requesting user's running normal-equation sums against the saved item vectors
    and the items they have rated (also in rows that lack a rating or a time, which count for nothing
    else). After every batch the users it touched are solved anew, the catalogue is searched for
    them, and their whole lists are replaced. Returns user_id, position, item_id, score."""
    out = _paths(spark, "stream_recommendations", output)
    items = read_factors(spark, folder, "item").withColumnRenamed("id", "item_id")
    rank = _rank_of(items, "features")
    asking = read_target_users(spark, folder)
    asking = F.broadcast(asking) if fits_broadcast(asking.count(), 0) else asking
    rows = _file_stream(spark, table_path(folder, "ratings"), RATINGS_SCHEMA, max_files).join(asking, "user_id")
    rows = _with_vectors(rows, items, "item_id", rank, "left")
    counted = rows.withColumn("features", F.when(valid_rating_row(), F.col("features")))
    sums = counted.select("user_id", "item_id", "rating", "features", *spread_features("features", rank)).groupBy("user_id").agg(
        *normal_equation_sums(rank), F.count("features").alias("n_counted"), F.collect_set("item_id").alias("rated")
    )
    table = UpsertTable(os.path.join(out, "lists"), ["user_id"], "user_id bigint, list array<struct<position:int,item_id:bigint,score:double>>")

    def replace_lists(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            users = solve_from_sums(batch.where("n_counted > 0"), "user_id", rank, reg)
            top = top_k_items(users, items, n, batch.select("user_id", F.explode("rated").alias("item_id")), digits=6)
            lists = top.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("position", "item_id", "score"))).alias("list"))
            # A user with nothing left to recommend gets an empty list, not the old one.
            table.write(batch.select("user_id").join(lists, "user_id", "left"), batch_id)
        finally:
            batch.unpersist()

    _run(sums.writeStream.outputMode("update").foreachBatch(replace_lists), os.path.join(out, "_checkpoint"))
    return table.compact(spark).select("user_id", F.inline("list"))


def stream_merge_uploads(spark: SparkSession, folder: str, output: str | None = None, max_files: int | None = None) -> DataFrame:
    """Merge arriving raw lines into the ratings table, which keeps one current rating per user and movie:
    the one with the latest time, at equal times the highest.

    A line older than the current rating changes nothing, so late and replayed lines do no harm and no
    state is needed besides the table. Invalid lines go to ``quarantine`` under the output."""
    out = _paths(spark, "merged_ratings", output)
    table = RankedTable(os.path.join(out, "ratings"), ["user_id", "item_id"], "user_id bigint, item_id bigint, rating double, ts bigint", ["ts", "rating"])
    table.start_from(read_ratings_table(spark, folder))

    def merge(batch: DataFrame, batch_id: int) -> None:
        parsed = L.parse_ratings(batch).persist()
        try:
            parsed.where(~F.col("is_valid")).select("line_id", "value").write.mode("overwrite").parquet(
                os.path.join(out, "quarantine", f"batch={batch_id}"))
            table.write(parsed.where("is_valid").select("user_id", "item_id", "rating", "ts"), batch_id)
        finally:
            parsed.unpersist()

    lines = _file_stream(spark, table_path(folder, "rating_lines"), LINES_SCHEMA, max_files)
    _run(lines.writeStream.foreachBatch(merge), os.path.join(out, "_checkpoint"))
    log.warning("invalid lines are in %s", os.path.join(out, "quarantine"))
    return table.compact(spark).select("user_id", "item_id", "rating", "ts")
