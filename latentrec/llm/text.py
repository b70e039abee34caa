"""Text expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
_WHITE_RUN = r"[\x20\x09-\x0D]+"
# A word: a run of anything else.
NO_SPACE = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The maximal runs of characters other than ASCII white space; null gives no words."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _WHITE_RUN), "")


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased; every other character unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often body uses it."""
    return F.transform(F.array(value), body)[0]


def hash_pair(*values: Column) -> list[Column]:
    """Two independently seeded 64-bit hashes, for keys that must not collide at scale."""
    return [F.xxhash64(*values).alias("hash_a"), F.xxhash64(F.lit(1), *values).alias("hash_b")]
