"""Predictions and error measures for a factor model.

A prediction is the dot product of the user's and the item's vectors. Rows whose user or
item has no vector cannot be scored; they are counted as dropped rather than silently
vanishing from the error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latentrec.functions.columns import dot
from latentrec.operators.joins import attach_vectors, expand_by_salt, fits_broadcast, hot_ids
from latentrec.plans.lineage import Materializer


# Rows that are scored together: a task holds them and the vectors they need.
BLOCK_ROWS = 2_000_000


def _dot_products(columns: list[str], ranks: list[int], keep_all: bool):
    """Build the function that scores one block's rows with the vectors shipped to it. It needs only NumPy
    and PyArrow, so Python workers can run it without this package."""
    width = sum(ranks)

    def score(rows, vectors):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        found, known = [], np.ones(len(rows), bool)
        for side in ("user_id", "item_id"):
            own = vectors.filter(vectors["of_user"] if side == "user_id" else pc.invert(vectors["of_user"]))
            ids, order = np.unique(own["id"].to_numpy(), return_index=True)
            table = pc.list_flatten(own["features"]).to_numpy().reshape(-1, width)
            wanted = rows[side].cast(pa.int64())
            at = np.searchsorted(ids, pc.fill_null(wanted, 0).to_numpy())
            known &= pc.is_valid(wanted).to_numpy() & (at < len(ids))
            known[known] = ids[at[known]] == pc.fill_null(wanted, 0).to_numpy()[known]
            found.append((table, order, at))
        (u, u_order, u_at), (p, p_order, p_at) = found
        place = np.flatnonzero(known)
        scores = np.zeros((len(rows), len(ranks)))
        for first in range(0, len(place), 100_000):
            some = place[first : first + 100_000]
            products = u[u_order[u_at[some]]] * p[p_order[p_at[some]]]
            scores[some] = np.add.reduceat(products, np.cumsum([0, *ranks[:-1]]), axis=1)
        out = rows.select(columns)
        for i in range(len(ranks)):
            out = out.append_column(f"_score{i}", pa.array(scores[:, i], mask=~known))
        return out if keep_all else out.filter(pa.array(known))

    return score


def _scored_in_blocks(rows: DataFrame, user_factors: DataFrame, item_factors: DataFrame, ranks: list[int], how: str) -> DataFrame:
    """``rows`` with a score of each model. Rows are dealt into blocks by user and moved once, without
    any vector; each vector is shipped once to every block that needs it."""
    n_rows = rows.count()
    blocks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-n_rows // BLOCK_ROWS))
    hot = hot_ids(rows, ["user_id"], blocks)["user_id"]
    # Rows of a hot user, or of none, are spread by their item.
    spread = F.pmod(F.xxhash64("item_id", *[c for c in rows.columns if c not in ("user_id", "item_id")]), F.coalesce("n_salt", F.lit(blocks)))
    salt = F.when(F.col("n_salt").isNotNull() | F.col("user_id").isNull(), spread).otherwise(F.lit(0))
    part = F.pmod(F.xxhash64(F.col("user_id").cast("long"), salt.cast("long")), F.lit(blocks)).cast("int")
    dealt = rows.join(F.broadcast(hot), "user_id", "left").withColumn("_part", part).drop("n_salt")

    salted = expand_by_salt(user_factors.select(F.col("id").cast("long").alias("user_id"), "features"), "user_id", hot)
    own_part = F.pmod(F.xxhash64("user_id", F.col("salt").cast("long")), F.lit(blocks)).cast("int")
    users = salted.select(own_part.alias("_part"), F.lit(True).alias("of_user"), F.col("user_id").alias("id"), "features")
    needed = dealt.select("_part", F.col("item_id").cast("long").alias("id")).distinct()
    needed = Materializer(rows.sparkSession)(needed, final=True)
    items = needed.join(item_factors.select("id", "features"), "id").select("_part", F.lit(False).alias("of_user"), "id", "features")

    columns = [c for c in dealt.columns if c != "_part"]
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in dealt.select(*columns).schema] + [f"_score{i} double" for i in range(len(ranks))]
    both = dealt.groupBy("_part").cogroup(users.unionByName(items).groupBy("_part"))
    return both.applyInArrow(_dot_products(columns, ranks, how == "left"), ", ".join(fields))


def score_models(rows: DataFrame, user_factors: DataFrame, item_factors: DataFrame, ranks: list[int], how: str,
                 n_users: int, n_items: int, broadcast_bytes: int | None = None) -> DataFrame:
    """Add ``_score0``, ``_score1``, ... to ``rows(user_id, item_id, ...)``: u.p of each of the models whose
    vectors, of the given ``ranks``, lie in a row in the ``features`` of both tables. ``how`` is that of ``predict``."""
    width = sum(ranks)
    large = {k: not fits_broadcast(n, width, broadcast_bytes) for k, n in (("user_id", n_users), ("item_id", n_items))}
    if all(large.values()):
        return _scored_in_blocks(rows, user_factors, item_factors, ranks, how)
    sides = [("user_id", user_factors, "_u", n_users), ("item_id", item_factors, "_p", n_items)]
    both = rows
    # A large table first, so that the rows are shuffled without vectors.
    for key, factors, name, n in sorted(sides, key=lambda side: not large[side[0]]):
        both = attach_vectors(both, factors, key, name, how, n, width, broadcast_bytes)
    starts = [1 + sum(ranks[:i]) for i in range(len(ranks))]
    one = len(ranks) == 1
    part = lambda name, start, rank: F.col(name) if one else F.slice(name, start, rank)
    scores = {f"_score{i}": dot(part("_u", s, r), part("_p", s, r)) for i, (s, r) in enumerate(zip(starts, ranks))}
    return both.withColumns(scores).drop("_u", "_p")


def predict(
    rows: DataFrame,
    user_factors: DataFrame,
    item_factors: DataFrame,
    how: str = "left",
    n_users: int | None = None,
    n_items: int | None = None,
    rank: int | None = None,
    broadcast_bytes: int | None = None,
) -> DataFrame:
    """Add ``prediction`` = u.p to ``rows(user_id, item_id, ...)``.

    With ``how='left'`` every row is kept and the prediction is null when a vector is
    missing; with ``how='inner'`` such rows are dropped. ``rows`` are read once if a vector table
    is small enough to broadcast. If neither is, they are also read before, to deal them into blocks.
    """
    n_users = user_factors.count() if n_users is None else n_users
    n_items = item_factors.count() if n_items is None else n_items
    if rank is None:
        first = item_factors.select(F.size("features")).limit(1).collect()
        rank = first[0][0] if first else 1
    return score_models(rows, user_factors, item_factors, [rank], how, n_users, n_items, broadcast_bytes).withColumnRenamed("_score0", "prediction")


def squared_error():
    """(rating - prediction)^2."""
    return F.pow(F.col("rating") - F.col("prediction"), 2)


def error_aggregates() -> list:
    """n_rows, n_scored, mse over scored rows (null when none)."""
    return [
        F.count(F.lit(1)).alias("n_rows"),
        F.count("prediction").alias("n_scored"),
        F.avg(F.when(F.col("prediction").isNotNull(), squared_error())).alias("mse"),
    ]


def error_summary(predicted: DataFrame) -> DataFrame:
    """One row: n_scored, n_dropped, mse, rmse over ``predicted(rating, prediction)``."""
    agg = predicted.agg(*error_aggregates())
    return agg.select(
        F.col("n_scored").cast("bigint").alias("n_scored"),
        (F.col("n_rows") - F.col("n_scored")).cast("bigint").alias("n_dropped"),
        F.col("mse"),
        F.sqrt("mse").alias("rmse"),
    )


def error_by(predicted: DataFrame, key: str) -> DataFrame:
    """Per value of ``key``: n_rows, n_scored and mse over scored rows."""
    return predicted.groupBy(key).agg(*error_aggregates()).select(
        key,
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_scored").cast("bigint").alias("n_scored"),
        "mse",
    )


def pairwise_error(scored: DataFrame) -> DataFrame:
    """The error of ``scored(user_id, item_id, rating, prediction)`` as a join of every rating to every
    prediction of its (user, item) pair counts it: a pair on m rows makes m^2 joined rows.

    Nothing is joined: all predictions of a pair are equal, so each of its rows just counts m times."""
    per_pair = scored.where(F.col("prediction").isNotNull()).groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("m"), F.sum(squared_error()).alias("sse")
    )
    agg = per_pair.agg(F.sum(F.col("m") * F.col("m")).alias("n_joined"), F.sum(F.col("m") * F.col("sse")).alias("sse"))
    return agg.select(
        F.coalesce(F.col("n_joined"), F.lit(0)).cast("bigint").alias("n_joined"),
        (F.col("sse") / F.col("n_joined")).alias("mse"),
    )


def join_actual_predicted(scored: DataFrame) -> DataFrame:
    """Every rating of ``scored(user_id, item_id, rating, prediction)`` next to every prediction of its
    (user, item) pair: a pair on m rows yields m^2 rows. One grouping per pair counts its ratings by
    value, and each value is then repeated as often as the join would."""
    same = scored.where(F.col("prediction").isNotNull()).groupBy("user_id", "item_id", "rating").agg(
        F.count(F.lit(1)).alias("n"), F.first("prediction").alias("prediction")
    )
    pairs = same.groupBy("user_id", "item_id").agg(
        F.sum("n").alias("m"), F.first("prediction").alias("prediction"), F.collect_list(F.struct("rating", "n")).alias("ratings")
    )
    each = pairs.select("user_id", "item_id", "prediction", "m", F.inline("ratings"))
    return each.withColumn("_k", F.explode(F.sequence(F.lit(1), F.col("m") * F.col("n")))).select("user_id", "item_id", "rating", "prediction")
