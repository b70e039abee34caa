"""Attaching factor vectors to rating rows without letting one hot id stall a task.

A factor table has one row per id. Its size is known exactly from its row count and the
rank, so the broadcast decision is made from that checked bound, never from Catalyst's
estimate (which grows without limit through iterative plans). Beyond the bound the join
shuffles; ids that hold more than one partition's fair share of the rows are spread over
several partitions by a deterministic salt, and their vectors are copied to each salt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Vectors up to this many bytes in total are broadcast to every task.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Per-row overhead of an UnsafeRow holding (id, array<double>).
_ROW_OVERHEAD_BYTES = 48


def factor_table_bytes(n_rows: int, rank: int) -> int:
    """Upper bound of the bytes a factor table of ``n_rows`` takes in memory."""
    return int(n_rows) * (8 * int(rank) + _ROW_OVERHEAD_BYTES)


def fits_broadcast(n_rows: int, rank: int, limit_bytes: int | None = None) -> bool:
    """True when a factor table of this size may be broadcast."""
    limit = DEFAULT_BROADCAST_BYTES if limit_bytes is None else limit_bytes
    return factor_table_bytes(n_rows, rank) <= limit


def shuffle_partitions(df: DataFrame) -> int:
    """The session's shuffle partition count, used to size hot-key salting."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hot_keys(key_counts: DataFrame, key: str, total_rows: int, partitions: int) -> DataFrame:
    """Ids holding more rows than one partition's fair share, with the number of salts
    that spreads each over partitions of fair size.

    ``key_counts`` has columns ``key`` and ``n``. At most ``partitions`` ids can exceed
    ``total_rows / partitions`` rows, so the result is bounded by the partition count and
    is safe to broadcast.
    """
    fair = max(1.0, total_rows / max(1, partitions))
    return (
        key_counts.where(F.col("n") > F.lit(fair))
        .select(key, F.least(F.ceil(F.col("n") / F.lit(fair)), F.lit(partitions)).cast("int").alias("n_salt"))
    )


def salt_column(n_salt: Column, spread_by: list[Column]) -> Column:
    """Salt 0 for ordinary ids; for hot ids a deterministic hash of other row fields, so a
    recomputed partition receives exactly the same rows."""
    return F.when(n_salt.isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(*spread_by), n_salt)).cast("int")


def expand_by_salt(factors: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """Copy the vector of every hot id once per salt; ordinary ids keep salt 0."""
    return (
        factors.join(F.broadcast(hot), key, "left")
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("n_salt"), F.lit(1)) - 1)))
        .drop("n_salt")
    )


def hot_ids(rows: DataFrame, keys: list[str], partitions: int) -> dict[str, DataFrame]:
    """``hot_keys`` of several id columns of ``rows``, from one pass over them. Each result has
    at most ``partitions`` rows, which pass through the driver."""
    ids = F.array(*[F.struct(F.lit(k).alias("key"), F.col(k).cast("bigint").alias("id")) for k in keys])
    counts = rows.select(F.explode(ids).alias("x")).groupBy("x.key", "x.id").agg(F.count(F.lit(1)).alias("n")).persist()
    total = counts.where(F.col("key") == keys[0]).agg(F.sum("n")).first()[0] or 0
    found = {}
    for k in keys:
        own = counts.where((F.col("key") == k) & F.col("id").isNotNull()).select(F.col("id").alias(k), "n")
        hot = [tuple(r) for r in hot_keys(own, k, total, partitions).collect()]
        found[k] = rows.sparkSession.createDataFrame(hot, f"{k} bigint, n_salt int")
    counts.unpersist()
    return found


def attach_vectors(
    rows: DataFrame,
    factors: DataFrame,
    key: str,
    out_col: str,
    how: str = "inner",
    n_factor_rows: int | None = None,
    rank: int | None = None,
    broadcast_bytes: int | None = None,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join ``factors(id, features)`` to ``rows`` on ``rows[key] = id``, adding ``out_col``.

    ``how`` is 'inner' or 'left'. When the factor table's checked size fits the broadcast
    limit it is broadcast; otherwise rows and vectors shuffle on (key, salt). ``hot`` is the
    key's result of ``hot_ids``; without it, ``rows`` are read once more to find the hot ids.
    """
    vecs = factors.select(F.col("id").alias(key), F.col("features").alias(out_col))
    if n_factor_rows is None:
        n_factor_rows = factors.count()
    if rank is None:
        first = factors.select(F.size("features").alias("k")).limit(1).collect()
        rank = first[0]["k"] if first else 1
    if fits_broadcast(n_factor_rows, rank, broadcast_bytes):
        return rows.join(F.broadcast(vecs), key, how)
    if hot is None:
        hot = hot_ids(rows, [key], shuffle_partitions(rows))[key]
    spread = [F.col(c) for c in rows.columns if c != key] or [F.lit(0)]
    salted = (
        rows.join(F.broadcast(hot), key, "left")
        .withColumn("salt", salt_column(F.col("n_salt"), spread))
        .drop("n_salt")
    )
    expanded = expand_by_salt(vecs, key, hot).hint("shuffle_hash")
    return salted.join(expanded, [key, "salt"], how).drop("salt")


def join_small(rows: DataFrame, small: DataFrame, on, how: str = "inner", row_bytes: int = 64,
               broadcast_bytes: int | None = None) -> DataFrame:
    """Join ``small`` to ``rows``, broadcasting it only when its exact row count times
    ``row_bytes`` fits the broadcast limit; otherwise a shuffle join, where adaptive
    execution splits skewed partitions of ``rows``."""
    limit = DEFAULT_BROADCAST_BYTES if broadcast_bytes is None else broadcast_bytes
    if small.count() * row_bytes <= limit:
        return rows.join(F.broadcast(small), on, how)
    return rows.join(small, on, how)
