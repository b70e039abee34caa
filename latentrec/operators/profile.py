"""Profiles of a ratings table: sizes, validity, repeats, popularity, coverage and the
exact or approximate statistics that predict training cost and skew."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from latentrec.functions.columns import SPLIT_NAMES, valid_rating_row
from latentrec.operators.joins import join_small, shuffle_partitions

# Rows of a partition in which repeated rows and pairs are counted: a task holds the distinct ones.
PROFILE_ROWS = 500_000


def one_row(*frames: DataFrame) -> DataFrame:
    """Place several one-row aggregates side by side (a join on a constant key)."""
    keyed = [f.withColumn("_one", F.lit(1)) for f in frames]
    return reduce(lambda a, b: a.join(F.broadcast(b), "_one"), keyed).drop("_one")


def ratings_profile(raw: DataFrame) -> DataFrame:
    """n_rows, n_valid, n_invalid, distinct users/items/pairs among valid rows, n_repeats
    (valid rows minus distinct valid rows) and the ts range of valid rows."""
    flagged = raw.select("user_id", "item_id", "rating", "ts", valid_rating_row().alias("_v"))
    totals = flagged.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.sum(F.col("_v").cast("long")).alias("_nv"),
        F.min(F.when(F.col("_v"), F.col("ts"))).alias("min_ts"),
        F.max(F.when(F.col("_v"), F.col("ts"))).alias("max_ts"),
    )
    # Equal rows and equal pairs meet in one partition of bounded size, and each pair is left as one row
    # before its ids are told apart.
    partitions = max(shuffle_partitions(raw), -(-raw.count() // PROFILE_ROWS))
    valid = flagged.where("_v").drop("_v").repartition(partitions, "user_id", "item_id")
    pairs = valid.distinct().groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("c"))
    keys = pairs.agg(
        F.coalesce(F.sum("c"), F.lit(0)).alias("_nd"),
        F.countDistinct("user_id").cast("bigint").alias("n_users"),
        F.countDistinct("item_id").cast("bigint").alias("n_items"),
        F.count(F.lit(1)).cast("bigint").alias("n_pairs"),
    )
    both = one_row(totals, keys)
    nv = F.coalesce(F.col("_nv"), F.lit(0)).cast("bigint")
    return both.select(
        "n_rows",
        nv.alias("n_valid"),
        (F.col("n_rows") - nv).cast("bigint").alias("n_invalid"),
        "n_users",
        "n_items",
        "n_pairs",
        (nv - F.col("_nd")).cast("bigint").alias("n_repeats"),
        "min_ts",
        "max_ts",
    )


def rating_value_histogram(ratings: DataFrame) -> DataFrame:
    """Per distinct rating value (as a double): n_rows and distinct users."""
    return ratings.groupBy("rating").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.countDistinct("user_id").cast("bigint").alias("n_users"),
    )


def ratings_per_user_distribution(ratings: DataFrame) -> DataFrame:
    """Per count c of ratings per user: users with exactly c rows and their rows."""
    per_user = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("c"))
    return per_user.groupBy("c").agg(F.count(F.lit(1)).alias("n_users")).select(
        F.col("c").cast("bigint").alias("n_ratings"),
        F.col("n_users").cast("bigint"),
        (F.col("c") * F.col("n_users")).cast("bigint").alias("n_rows"),
    )


def item_popularity_top_k(ratings: DataFrame, movies: DataFrame, k: int = 100) -> DataFrame:
    """The k most rated items (ties by smaller id) with mean rating and catalogue title."""
    per_item = ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"), F.avg("rating").alias("mean_rating")
    )
    top = per_item.orderBy(F.desc("n_rows"), F.asc("item_id")).limit(k)
    # The top list is bounded by k rows, so ranking it in one partition is cheap.
    ranked = top.withColumn(
        "position", F.row_number().over(Window.orderBy(F.desc("n_rows"), F.asc("item_id"))).cast("int")
    )
    titles = movies.select("item_id", "title")
    # The ranked list holds at most k rows, so it goes to the catalogue, and at most k titles
    # come back.
    titled = titles.join(F.broadcast(ranked.select("item_id")), "item_id", "left_semi")
    joined = ranked.join(titled, "item_id", "left")
    return joined.select("position", "item_id", "n_rows", "mean_rating", "title")


def catalog_coverage(ratings: DataFrame, movies: DataFrame, item_factors: DataFrame) -> DataFrame:
    """How catalogue, rated items and saved item vectors cover each other, in one outer join
    of the three id sets and one aggregate."""
    rated = ratings.select("item_id").distinct().withColumn("_r", F.lit(True))
    cat = movies.select("item_id").distinct().withColumn("_m", F.lit(True))
    vec = item_factors.select(F.col("item_id")).distinct().withColumn("_f", F.lit(True))
    ids = rated.join(cat, "item_id", "full").join(vec, "item_id", "full")
    r, m, f = (F.coalesce(F.col(c), F.lit(False)) for c in ("_r", "_m", "_f"))

    def n(cond):
        return F.count(F.when(cond, F.lit(1))).cast("bigint")

    return ids.agg(
        n(m).alias("n_movies"),
        n(m & r).alias("n_rated_movies"),
        n(m & ~r).alias("n_unrated_movies"),
        n(r & ~m).alias("n_rated_not_in_catalog"),
        n(r & ~f).alias("n_rated_without_vector"),
        n(f & ~r).alias("n_vectors_unrated"),
    )


def duplicate_pairs(ratings: DataFrame) -> DataFrame:
    """Pairs rated more than once, with the m^2 rows a pair join makes of them."""
    return (
        ratings.groupBy("user_id", "item_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
            F.size(F.collect_set("rating")).cast("bigint").alias("n_distinct_ratings"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .where(F.col("n_rows") >= 2)
        .withColumn("n_joined", (F.col("n_rows") * F.col("n_rows")).cast("bigint"))
    )


def approx_distinct_counts(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct users, items and pairs in one pass."""
    return ratings.agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("est_users"),
        F.approx_count_distinct("item_id", rsd).cast("double").alias("est_items"),
        F.approx_count_distinct(F.struct("user_id", "item_id"), rsd).cast("double").alias("est_pairs"),
    )


def approx_ratings_per_user_quantiles(
    ratings: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles (a Greenwald-Khanna summary) of ratings per user; each value is
    a count observed for some user."""
    per_user = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("c"))
    est = per_user.agg(F.percentile_approx("c", list(qs), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("value"))
    return est.select(F.explode(pairs).alias("p")).select(
        F.col("p.q").alias("q"), F.col("p.value").cast("bigint").alias("value")
    )


def heavy_items(ratings: DataFrame, min_share: float = 0.0095) -> DataFrame:
    """Items holding at least ``min_share`` of all rows, with their share. Counts are
    partially aggregated before the shuffle, so the hot items themselves cost little."""
    per_item = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("c"))
    total = ratings.agg(F.count(F.lit(1)).alias("t"))
    both = per_item.withColumn("_one", F.lit(1)).join(F.broadcast(total.withColumn("_one", F.lit(1))), "_one")
    return both.select("item_id", (F.col("c") / F.col("t")).alias("est_share")).where(
        F.col("est_share") >= F.lit(min_share)
    )


def split_names_frame(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(s,) for s in SPLIT_NAMES], "split string")


def split_summary(split_rows: DataFrame) -> DataFrame:
    """Per split (all three present): rows, distinct users, items and pairs."""
    spark = split_rows.sparkSession
    stats = split_rows.groupBy("split").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.countDistinct("user_id").cast("bigint").alias("n_users"),
        F.countDistinct("item_id").cast("bigint").alias("n_items"),
        F.countDistinct("user_id", "item_id").cast("bigint").alias("n_pairs"),
    )
    out = F.broadcast(split_names_frame(spark)).join(stats, "split", "left")
    return out.select("split", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                 for c in ("n_rows", "n_users", "n_items", "n_pairs")])


def unseen_ids_in_holdout(split_rows: DataFrame) -> DataFrame:
    """Validation and test rows whose user or item has no train row."""
    train = split_rows.where(F.col("split") == "train")
    held = split_rows.where(F.col("split") != "train")
    tu = train.select("user_id").distinct().withColumn("_su", F.lit(True))
    ti = train.select("item_id").distinct().withColumn("_si", F.lit(True))
    flagged = join_small(join_small(held, tu, "user_id", "left"), ti, "item_id", "left")
    return flagged.select(
        "split", "user_id", "item_id", "rating", "ts",
        F.col("_su").isNull().alias("unseen_user"),
        F.col("_si").isNull().alias("unseen_item"),
    ).where(F.col("unseen_user") | F.col("unseen_item"))


def baseline_predictor_error(split_rows: DataFrame) -> DataFrame:
    """MSE of global-, user- and item-mean predictors, fitted on train, on validation and
    test; one row per (split, baseline)."""
    spark = split_rows.sparkSession
    train = split_rows.where(F.col("split") == "train")
    held = split_rows.where(F.col("split").isin("validation", "test"))
    g = train.agg(F.avg("rating").alias("_g"))
    um = train.groupBy("user_id").agg(F.avg("rating").alias("_um"))
    im = train.groupBy("item_id").agg(F.avg("rating").alias("_im"))
    scored = (
        held.withColumn("_one", F.lit(1))
        .join(F.broadcast(g.withColumn("_one", F.lit(1))), "_one")
    )
    scored = join_small(join_small(scored, um, "user_id", "left"), im, "item_id", "left")

    def sq(pred):
        return F.pow(F.col("rating") - pred, 2)

    per_split = scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(sq(F.col("_g"))).alias("global"),
        F.avg(sq(F.coalesce("_um", "_g"))).alias("user"),
        F.avg(sq(F.coalesce("_im", "_g"))).alias("item"),
    )
    long = per_split.select(
        "split", "n_rows",
        F.explode(F.array(*[F.struct(F.lit(b).alias("baseline"), F.col(b).alias("mse"))
                            for b in ("global", "user", "item")])).alias("b"),
    ).select("split", F.col("b.baseline").alias("baseline"), "n_rows", F.col("b.mse").alias("mse"))
    grid = spark.createDataFrame(
        [(s, b) for s in ("validation", "test") for b in ("global", "user", "item")], "split string, baseline string"
    )
    return F.broadcast(grid).join(long, ["split", "baseline"], "left").select(
        "split", "baseline", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), "mse"
    )
