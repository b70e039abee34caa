"""How well a user's first ratings predict their next one.

Every rating is predicted from the user's earlier ones alone, so each needs a ridge solve of its own.
The ratings are sorted by user and time over all tasks, so a user with very many is cut into stretches
that lie in several tasks. What a stretch must know of the earlier ones is only their sums.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latentrec.functions.columns import upper_triangle_pairs
from latentrec.operators.blocks import BLOCK_ROWS
from latentrec.operators.factors import gram_names, normal_equation_sums, rhs_names, spread_features
from latentrec.operators.joins import attach_vectors, join_small, shuffle_partitions
from latentrec.plans.lineage import Materializer

_ORDER = ["user_id", "ts", "item_id", "rating"]


def _errors_of_stretch(rank: int, reg: float) -> Callable:
    """Build the function that predicts each row of a sorted stretch of users. ``earlier`` has a row if the
    first user began in an earlier stretch: the number and the sums of their rows there."""
    upper, grams, sides = upper_triangle_pairs(rank), gram_names(rank), rhs_names(rank)
    # At most 8 MB of matrices at a time.
    step = max(1, (8 << 20) // (8 * rank * rank))

    def errors(rows, earlier):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        rows = rows.sort_by([(c, "ascending") for c in ("user_id", "ts", "item_id", "rating")])
        ids, rating = rows["user_id"].to_numpy(), rows["rating"].to_numpy()
        vectors = pc.list_flatten(rows["features"]).to_numpy().reshape(-1, rank)
        n_before, squared = np.empty(len(ids), np.int64), np.empty(len(ids))
        edges = np.r_[np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]]), len(ids)] if len(ids) else np.zeros(1, int)
        begun = earlier.to_pylist()
        for first, end in zip(edges[:-1], edges[1:]):
            gram, side, n = reg * np.eye(rank), np.zeros(rank), 0
            for sums in begun:
                if sums["user_id"] == ids[first]:
                    n = sums["n"]
                    side += [sums[c] for c in sides]
                    for (a, b), c in zip(upper, grams):
                        gram[a, b] += sums[c]
                        gram[b, a] = gram[a, b]
            n_before[first:end] = n + np.arange(end - first)
            for s in range(first, end, step):
                y, r = vectors[s : min(end, s + step)], rating[s : min(end, s + step)]
                # The sums before each row, and after the last.
                before = np.cumsum(np.concatenate([gram[None], y[:, :, None] * y[:, None, :]]), axis=0)
                right = np.cumsum(np.concatenate([side[None], r[:, None] * y]), axis=0)
                user = np.linalg.solve(before[:-1], right[:-1, :, None])[:, :, 0]
                squared[s : s + len(r)] = (r - (user * y).sum(axis=1)) ** 2
                gram, side = before[-1], right[-1]
        found, place = np.unique(n_before, return_inverse=True)
        return pa.table([found, np.bincount(place, minlength=len(found)), np.bincount(place, squared, len(found))], ["n_before", "n", "squared"])

    return errors


def error_by_earlier_ratings(ratings: DataFrame, items: DataFrame, reg: float = 0.01, partitions: int | None = None) -> DataFrame:
    """``n_before, n_users, mse``: the error of predicting users' ratings from their ``n_before`` earlier ones.

    ``ratings(user_id, item_id, rating, ts)`` are ordered by time, then item, then rating. Those without
    a vector in ``items(id, features)`` take no part. Without earlier ratings the prediction is 0."""
    keep = Materializer(ratings.sparkSession)
    first = items.select(F.size("features")).first()
    n_items, rank = items.count(), first[0] if first else 1
    known = join_small(ratings.select(*_ORDER), items.select(F.col("id").alias("item_id")), "item_id", "left_semi", row_bytes=16)
    stretches = partitions or max(shuffle_partitions(ratings), -(-known.count() // BLOCK_ROWS))
    # Written out, as a second computation might cut the stretches elsewhere.
    dealt = keep(known.repartitionByRange(stretches, *_ORDER).withColumn("part", F.spark_partition_id()), final=True)
    rows = attach_vectors(dealt, items, "item_id", "features", "inner", n_items, rank)

    # Only the users at a border lie in several stretches, so they are fewer than these.
    cut = dealt.groupBy("user_id").agg(F.min("part").alias("a"), F.max("part").alias("b")).where("a < b").select("user_id")
    sums = rows.join(F.broadcast(cut), "user_id").select("user_id", "part", "rating", *spread_features("features", rank))
    sums = sums.groupBy("user_id", "part").agg(*normal_equation_sums(rank))
    before = Window.partitionBy("user_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # Aliases tell these columns from those of ``rows``.
    keys = [F.col(c).alias(c) for c in ("user_id", "part")]
    earlier = sums.select(*keys, *[F.sum(c).over(before).alias(c) for c in ("n", *gram_names(rank), *rhs_names(rank))]).where("n > 0")

    errors = rows.groupBy("part").cogroup(earlier.groupBy("part")).applyInArrow(_errors_of_stretch(rank, reg), "n_before long, n long, squared double")
    curve = errors.groupBy("n_before").agg(F.sum("n").alias("n_users"), (F.sum("squared") / F.sum("n")).alias("mse"))
    curve = keep(curve, final=True)
    keep.release(keep=(curve,))
    return curve
