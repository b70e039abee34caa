"""Factor tables: starting vectors, running normal equations and merges.

Batch jobs add up and solve each entity's ridge system in :mod:`latentrec.operators.blocks`. A stream
keeps the sums of each entity as its state instead, as ordinary Spark aggregates, one column
per matrix element; ``solve_from_sums`` solves from those.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latentrec.functions.columns import hashed_vector, upper_triangle_pairs


def init_factors(ids: DataFrame, rank: int, seed: int = 42, side: str = "item", id_col: str = "id") -> DataFrame:
    """Give each distinct id of ``ids[id_col]`` a starting vector of ``rank`` hashed
    uniform values in [0, 1). Returns ``(id, features)``."""
    if rank < 1:
        raise ValueError("rank must be at least 1")
    return (
        ids.select(F.col(id_col).alias("id"))
        .where(F.col("id").isNotNull())
        .distinct()
        .select("id", hashed_vector(seed, side, "id", rank).alias("features"))
    )


def feature_columns(rank: int, prefix: str = "f") -> list[str]:
    return [f"{prefix}{d}" for d in range(rank)]


def spread_features(vector: Column | str, rank: int, prefix: str = "f") -> list[Column]:
    """One scalar column per vector element, so the aggregates below read plain doubles."""
    if isinstance(vector, str):
        return list(_spread_named(vector, rank, prefix))
    return [vector.getItem(d).alias(name) for d, name in enumerate(feature_columns(rank, prefix))]


@lru_cache(maxsize=64)
def _spread_named(vector: str, rank: int, prefix: str) -> tuple[Column, ...]:
    v = F.col(vector)
    return tuple(v.getItem(d).alias(name) for d, name in enumerate(feature_columns(rank, prefix)))


def gram_names(rank: int) -> list[str]:
    return [f"g{i}" for i in range(len(upper_triangle_pairs(rank)))]


def rhs_names(rank: int) -> list[str]:
    return [f"r{d}" for d in range(rank)]


def normal_equation_sums(rank: int, rating: str = "rating", prefix: str = "f") -> list[Column]:
    """Aggregates over rows holding ``rating`` and scalar vector columns ``f0..f{rank-1}``:
    the row count, the upper triangle of sum y y^T (row-major) and sum rating * y.

    The expressions are unresolved, so they are built once per rank and reused by every
    half-step instead of being rebuilt column by column."""
    return list(_normal_equation_sums(rank, rating, prefix))


@lru_cache(maxsize=64)
def _normal_equation_sums(rank: int, rating: str, prefix: str) -> tuple[Column, ...]:
    f = [F.col(c) for c in feature_columns(rank, prefix)]
    r = F.col(rating)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(f[a] * f[b]).alias(name) for (a, b), name in zip(upper_triangle_pairs(rank), gram_names(rank))]
    aggs += [F.sum(r * f[d]).alias(name) for d, name in enumerate(rhs_names(rank))]
    return tuple(aggs)


def _ridge_solver(key: str, rank: int, reg: float):
    """Build the per-batch solve as a self-contained closure over NumPy and PyArrow, so
    Python workers need nothing but those two libraries to run it."""
    pairs = upper_triangle_pairs(rank)
    gcols = gram_names(rank)
    rcols = rhs_names(rank)

    def solve(batches):
        import numpy as np
        import pyarrow as pa

        rows_idx = np.array([a for a, _ in pairs])
        cols_idx = np.array([b for _, b in pairs])
        diag = np.arange(rank)
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            g = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in gcols]).astype(np.float64)
            r = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in rcols]).astype(np.float64)
            a = np.empty((n, rank, rank), dtype=np.float64)
            a[:, rows_idx, cols_idx] = g
            a[:, cols_idx, rows_idx] = g
            a[:, diag, diag] += reg
            x = np.linalg.solve(a, r[:, :, None])[:, :, 0]
            offsets = pa.array(np.arange(0, (n + 1) * rank, rank, dtype=np.int32))
            features = pa.ListArray.from_arrays(offsets, pa.array(x.reshape(-1), type=pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(key), features], names=[key, "features"])

    return solve


def solve_from_sums(sums: DataFrame, key: str, rank: int, reg: float) -> DataFrame:
    """Solve every entity's ridge system from its scalar sums; returns ``(key, features)``.

    ``reg`` must be positive so every system is positive definite, whatever its count."""
    if not reg > 0:
        raise ValueError("regularisation must be positive")
    cols = [key] + gram_names(rank) + rhs_names(rank)
    return sums.select(*cols).mapInArrow(_ridge_solver(key, rank, float(reg)), f"{key} bigint, features array<double>")


def merge_factors(saved: DataFrame, fresh: DataFrame, key: str) -> DataFrame:
    """Replace saved vectors by fresh ones for the ids that were solved; keep the rest.
    Returns ``(key, features, source)`` with source 'new' or 'saved'."""
    s = saved.select(F.col(key), F.col("features").alias("_saved"))
    n = fresh.select(F.col(key), F.col("features").alias("_new"))
    return s.join(n, key, "full").select(
        key,
        F.coalesce("_new", "_saved").alias("features"),
        F.when(F.col("_new").isNotNull(), F.lit("new")).otherwise(F.lit("saved")).alias("source"),
    )
