"""Column expressions shared by every job: rating validity, time buckets, splits and vectors.

Everything here is a plain ``pyspark.sql.Column`` so it stays inside whole-stage code
generation; nothing runs in Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RATING_COLUMNS = ("user_id", "item_id", "rating", "ts")

# Hold-out split by the last digit of the timestamp: buckets below 6 train,
# 6 and 7 validate, 8 and 9 test. Negative buckets fall into train.
TRAIN, VALIDATION, TEST = "train", "validation", "test"
SPLIT_NAMES = (TRAIN, VALIDATION, TEST)
DEFAULT_SPLIT_CUTS = (6, 8)

# Divisor that turns the first 32 bits of an md5 digest into a double in [0, 1).
TWO_POW_32 = 4294967296.0


def is_finite(c: Column) -> Column:
    """True for a non-null double that is neither NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def valid_rating_row() -> Column:
    """A ratings row takes part in any job only when all four fields are present and the
    rating is a finite number."""
    return (
        F.col("user_id").isNotNull()
        & F.col("item_id").isNotNull()
        & F.col("ts").isNotNull()
        & is_finite(F.col("rating"))
    )


def time_bucket_col(ts: Column | str = "ts", modulus: int = 10) -> Column:
    """Truncated remainder of the timestamp, keeping its sign (-13 gives -3)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    # Spark's % is a truncated remainder like Scala's, unlike pmod.
    return (ts % F.lit(modulus)).cast("int")


def split_col(bucket: Column | str = "bucket", cuts: tuple[int, int] = DEFAULT_SPLIT_CUTS) -> Column:
    """Label a bucket train, validation or test."""
    b = F.col(bucket) if isinstance(bucket, str) else bucket
    lo, hi = cuts
    return F.when(b < lo, F.lit(TRAIN)).when(b < hi, F.lit(VALIDATION)).otherwise(F.lit(TEST))


def dot(u: Column | str, p: Column | str) -> Column:
    """Dot product of two equal-length double arrays; null when either is null."""
    u = F.col(u) if isinstance(u, str) else u
    p = F.col(p) if isinstance(p, str) else p
    return F.aggregate(F.zip_with(u, p, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)


def squared_norm(v: Column | str) -> Column:
    v = F.col(v) if isinstance(v, str) else v
    return F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x * x)


def hashed_uniform(seed: int, side: str, id_col: Column | str, d: Column) -> Column:
    """Reproducible uniform value in [0, 1): the first 8 hex digits of
    md5('seed:side:id:d') read as an unsigned integer over 2^32. Independent of
    partitioning and row order, unlike rand(seed)."""
    id_col = F.col(id_col) if isinstance(id_col, str) else id_col
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(side), id_col.cast("string"), d.cast("string"))
    digits = F.substring(F.md5(text), 1, 8)
    return F.conv(digits, 16, 10).cast("bigint").cast("double") / F.lit(TWO_POW_32)


def hashed_vector(seed: int, side: str, id_col: Column | str, rank: int) -> Column:
    """Array of ``rank`` hashed uniform values for one id."""
    return F.transform(F.sequence(F.lit(0), F.lit(rank - 1)), lambda d: hashed_uniform(seed, side, id_col, d))


def upper_triangle_pairs(rank: int) -> list[tuple[int, int]]:
    """Index pairs (a, b), a <= b, of a rank x rank matrix in row-major order."""
    return [(a, b) for a in range(rank) for b in range(a, rank)]
