"""Half-steps over ratings that stay where they are.

The ratings of one side (say, the users) are dealt into blocks once and cached: a block holds all
rows of its users, sorted by user, and is a partition of its own. A routing table says which
blocks need which vector of the other side (the items). A half-step then ships every item
vector once to each block that needs it, and each block adds up and solves its users. However large
both sides are, no rating row is shuffled, joined or sorted again.

An id with more rows than an average block is spread over several blocks. Each of them adds up its
share, and only these sums, a small matrix each, are shuffled and merged.

Two half-steps in a row need only one side's blocks. The new user vectors are used where they are
computed, for the block's share of each item's sums, so the many users' vectors are not shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from latentrec.operators.joins import hot_keys, salt_column, shuffle_partitions
from latentrec.plans.lineage import Materializer

# Rows of a block: a task holds them (24 bytes each) and the vectors they need in memory.
BLOCK_ROWS = 1_000_000
_SOLVED = "id long, n long, result array<double>, sums array<double>"


# Rank and regularisation of a model. Several are solved in one go: a vector holds their vectors in a
# row, and a row of sums their matrices.
Settings = list[tuple[int, float]]


def ridge_solution(settings: Settings) -> Callable:
    """From a model's sums of y yᵀ and, in the last column, of rating · y: the vector that solves
    the ridge system. Models' vectors come in a row."""

    def finish(sums):
        import numpy as np

        found, at = [], 0
        for rank, reg in settings:
            own = sums[:, at : at + rank * (rank + 1)].reshape(-1, rank, rank + 1)
            found.append(np.linalg.solve(own[:, :, :rank] + reg * np.eye(rank), own[:, :, rank:])[:, :, 0])
            at += rank * (rank + 1)
        return np.hstack(found)

    return finish


def ridge_equations(rank: int, reg: float) -> Callable:
    """From one model's sums: the system itself, as the matrix's upper triangle by rows, then the right side."""

    def finish(sums):
        import numpy as np

        rows, columns = np.triu_indices(rank)
        sums = sums.reshape(-1, rank, rank + 1)
        return np.hstack([(sums[:, :, :rank] + reg * np.eye(rank))[:, rows, columns], sums[:, :, rank]])

    return finish


def _summing(ranks: list[int]) -> Callable:
    """Build the function that adds up y yᵀ and, in the last column, rating · y for entities whose rows
    lie between ``edges``. ``table[at]`` holds the rows' vectors, a model's after the other."""
    length, most_rows = sum(r * (r + 1) for r in ranks), max(1, (64 << 20) // (8 * sum(ranks)))

    def add(table, at, rating, edges):
        import numpy as np

        starts, counts = edges[:-1], np.diff(edges)
        sums = np.zeros((len(starts), length))
        # Entities with the same few rows are added up together, the others one by one.
        alike = [(c, np.flatnonzero(counts == c)) for c in range(1, 33)]
        single = np.flatnonzero(counts > 32)
        column = place = 0
        for rank in ranks:
            model = table[:, column : column + rank]
            for c, members in alike:
                for first in range(0, len(members), max(1, most_rows // c)):
                    some = members[first : first + max(1, most_rows // c)]
                    rows = starts[some][:, None] + np.arange(c)
                    y = model[at[rows]]
                    both = np.concatenate([y, rating[rows][:, :, None]], axis=2)
                    sums[some, place : place + rank * (rank + 1)] = (y.transpose(0, 2, 1) @ both).reshape(len(some), -1)
            for i in single:
                own = sums[i, place : place + rank * (rank + 1)].reshape(rank, rank + 1)
                for s in range(starts[i], edges[i + 1], most_rows):
                    e = min(edges[i + 1], s + most_rows)
                    y = model[at[s:e]]
                    own[:, :rank] += y.T @ y
                    own[:, rank] += rating[s:e] @ y
            column, place = column + rank, place + rank * (rank + 1)
        return sums

    return add


def _looking_up(key: str, other: str, width: int) -> Callable:
    """Build the function that finds the vector of each of a block's rows and sorts the rows by ``key``."""

    def look_up(rows, vectors):
        import numpy as np
        import pyarrow.compute as pc

        given = vectors["id"].to_numpy()
        order = np.argsort(given)
        given = given[order]
        table = pc.list_flatten(vectors["features"]).to_numpy().reshape(-1, width)[order]
        wanted, ids = rows[other].to_numpy(), rows[key].to_numpy()
        rating, spread = rows["rating"].to_numpy(), rows["spread"].to_numpy()
        at = np.searchsorted(given, wanted)
        known = at < len(given)
        known[known] = given[at[known]] == wanted[known]
        if not known.all():  # rows whose other side has no vector take no part
            ids, rating, spread, at = ids[known], rating[known], spread[known], at[known]
        if (ids[1:] < ids[:-1]).any():
            order = np.argsort(ids, kind="stable")
            ids, rating, spread, at = ids[order], rating[order], spread[order], at[order]
        bounds = np.r_[np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]]), len(ids)] if len(ids) else np.zeros(1, int)
        return given, table, at, ids, rating, spread, bounds

    return look_up


def _block_step(key: str, other: str, ranks: list[int], finish: Callable) -> Callable:
    """Build the function that handles one block's rows and the vectors shipped to it. It needs only
    NumPy and PyArrow, so Python workers can run it without this package."""
    most_sums = max(1, (64 << 20) // (8 * sum(r * (r + 1) for r in ranks)))  # at most 64 MB of sums at a time
    look_up, add = _looking_up(key, other, sum(ranks)), _summing(ranks)

    def solve(rows, vectors):
        import numpy as np
        import pyarrow as pa

        _, table, at, ids, rating, spread, bounds = look_up(rows, vectors)

        def lists(values):
            offsets = np.arange(len(values) + 1, dtype=np.int32) * np.int32(values.shape[1])
            return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.reshape(-1)))

        found = []
        for first in range(0, len(bounds) - 1, most_sums):
            edges = bounds[first : first + most_sums + 1]
            sums = add(table, at, rating, edges)
            starts, counts = edges[:-1], np.diff(edges)
            for shared in (False, True):
                own = np.flatnonzero(spread[starts] == shared)
                if len(own):
                    empty = pa.nulls(len(own), pa.list_(pa.float64()))
                    values = [empty, lists(sums[own])] if shared else [lists(finish(sums[own])), empty]
                    found.append(pa.table([pa.array(ids[starts[own]]), pa.array(counts[own]), *values], ["id", "n", "result", "sums"]))
        if found:
            return pa.concat_tables(found)
        none = pa.array([], pa.int64())
        return pa.table([none, none, *[pa.nulls(0, pa.list_(pa.float64()))] * 2], ["id", "n", "result", "sums"])

    return solve


def _merge_sums(finish: Callable) -> Callable:
    """Build the function that adds up the sums of ids spread over blocks, and passes on the others."""

    def merge(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            if not batch.num_rows:
                continue
            parts = batch.column(3)
            counts = np.diff(parts.offsets.to_numpy())
            shared = counts > 0
            whole = batch.column(2).flatten().to_numpy(zero_copy_only=False)
            if not shared.any():
                out = whole.reshape(len(shared), -1)
            else:
                flat = parts.flatten().flatten().to_numpy(zero_copy_only=False).reshape(counts.sum(), -1)
                merged = finish(np.add.reduceat(flat, (np.cumsum(counts) - counts)[shared], axis=0))
                out = np.empty((len(shared), merged.shape[1]))
                out[shared], out[~shared] = merged, whole.reshape(-1, merged.shape[1])
            offsets = np.arange(len(out) + 1, dtype=np.int32) * np.int32(out.shape[1])
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(out.reshape(-1)))
            yield pa.record_batch([batch.column(0), batch.column(1), lists], ["id", "n", "result"])

    return merge


def _triangle(ranks: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Positions in a row of sums: of the upper triangles with the last column, of the elements above the
    diagonals, and of their mirror images."""
    kept, above, below, place = [], [], [], 0
    for rank in ranks:
        for i in range(rank):
            kept += [place + i * (rank + 1) + j for j in range(i, rank + 1)]
            above += [place + i * (rank + 1) + j for j in range(i + 1, rank)]
            below += [place + j * (rank + 1) + i for j in range(i + 1, rank)]
        place += rank * (rank + 1)
    return kept, above, below


def _other_side_step(key: str, other: str, ranks: list[int], finish: Callable) -> Callable:
    """Build the function that solves a block's entities and, from their new vectors, returns the block's
    share of the sums of every id of the other side. A share of few rows is smaller as the rows
    themselves, each a rating and its vector, and is returned so."""
    width, (kept, _, _) = sum(ranks), _triangle(ranks)
    most_sums = max(1, (64 << 20) // (8 * sum(r * (r + 1) for r in ranks)))
    look_up, add = _looking_up(key, other, width), _summing(ranks)

    def share(rows, vectors):
        import numpy as np
        import pyarrow as pa

        given, table, at, ids, rating, _, bounds = look_up(rows, vectors)
        solved = np.empty((len(bounds) - 1, width))
        for first in range(0, len(solved), most_sums):
            edges = bounds[first : first + most_sums + 1]
            solved[first : first + most_sums] = finish(add(table, at, rating, edges))
        order = np.argsort(at, kind="stable")
        owner, rating, at = np.repeat(np.arange(len(solved)), np.diff(bounds))[order], rating[order], at[order]
        bounds = np.r_[np.flatnonzero(np.r_[True, at[1:] != at[:-1]]), len(at)] if len(at) else np.zeros(1, int)
        counts = np.diff(bounds)
        few = counts * (width + 1) < len(kept)

        def table_of(chosen, values, sizes):
            offsets = np.r_[0, np.cumsum(sizes)].astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.reshape(-1)))
            return pa.table([pa.array(given[at[bounds[:-1][chosen]]]), pa.array(counts[chosen]), lists], ["id", "n", "sums"])

        plain = np.repeat(few, counts)
        found = [table_of(few, np.column_stack([rating[plain], solved[owner[plain]]]), counts[few] * (width + 1))]
        many = np.flatnonzero(~few)
        for first in range(0, len(many), most_sums):
            chosen = many[first : first + most_sums]
            # The rows of the chosen ids, one id after the other.
            edges = np.r_[0, np.cumsum(counts[chosen])]
            own = np.repeat(bounds[chosen] - edges[:-1], counts[chosen]) + np.arange(edges[-1])
            sums = add(solved, owner[own], rating[own], edges)[:, kept]
            found.append(table_of(chosen, sums, np.full(len(chosen), len(kept))))
        return pa.concat_tables(found)

    return share


def _merge_shares(ranks: list[int], finish: Callable) -> Callable:
    """Build the function that adds up the shares of each id, all in one partition, and finishes them."""
    width, length, (kept, above, below) = sum(ranks), sum(r * (r + 1) for r in ranks), _triangle(ranks)
    most_sums = max(1, (64 << 20) // (8 * length))
    add = _summing(ranks)

    def merge(batches):
        import numpy as np
        import pyarrow as pa

        ids, counts, plain, plain_ids, summed, summed_ids = [], [], [], [], [], []
        for batch in batches:
            own, n = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            sizes = np.diff(batch.column(2).offsets.to_numpy())
            values = batch.column(2).flatten().to_numpy(zero_copy_only=False)
            few = sizes < len(kept)
            of_few = np.repeat(few, sizes)
            ids.append(own)
            counts.append(n)
            plain.append(values[of_few].reshape(-1, width + 1))
            plain_ids.append(np.repeat(own[few], n[few]))
            summed.append(values[~of_few].reshape(-1, len(kept)))
            summed_ids.append(own[~few])
        if not ids:
            return
        found, place = np.unique(np.concatenate(ids), return_inverse=True)
        n = np.bincount(place, weights=np.concatenate(counts)).astype(np.int64)
        plain, summed = np.concatenate(plain), np.concatenate(summed)

        def in_order(own):
            at = np.searchsorted(found, np.concatenate(own))
            order = np.argsort(at, kind="stable")
            return order, np.searchsorted(at[order], np.arange(len(found) + 1))

        (row, row_edges), (part, part_edges) = in_order(plain_ids), in_order(summed_ids)
        ratings = plain[row, 0]
        for first in range(0, len(found), most_sums):
            last = min(len(found), first + most_sums)
            sums = add(plain[:, 1:], row, ratings, row_edges[first : last + 1])
            edges = part_edges[first : last + 1]
            some = np.flatnonzero(np.diff(edges))
            if len(some):
                whole = np.zeros((len(some), length))
                whole[:, kept] = np.add.reduceat(summed[part[edges[0] : edges[-1]]], edges[some] - edges[0], axis=0)
                whole[:, below] = whole[:, above]
                sums[some] += whole
            out = finish(sums)
            offsets = np.arange(len(out) + 1, dtype=np.int32) * np.int32(out.shape[1])
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(out.reshape(-1)))
            yield pa.record_batch([pa.array(found[first:last]), pa.array(n[first:last]), lists], ["id", "n", "result"])

    return merge


def _partition_labels(spark, partitions: int) -> DataFrame:
    """``slot, part``: for every slot 0, 1, ... the smallest number that hashing deals to that
    partition, so that every block gets a partition of its own."""
    reach = partitions * (int(math.log(partitions)) + 20)
    return spark.range(reach).groupBy(F.pmod(F.hash("id"), F.lit(partitions)).alias("slot")).agg(F.min("id").alias("part"))


class RatingBlocks:
    """Ratings dealt into blocks by the ids of one side (see the module's text)."""

    def __init__(self, ratings: DataFrame, key: str, other: str, materialize: Materializer, partitions: int | None = None,
                 block_rows: int = BLOCK_ROWS):
        self.key, self.other = key, other
        base = ratings.select(F.col(key).cast("long"), F.col(other).cast("long"), F.col("rating").cast("double"))
        counts = materialize.persist(base.groupBy(key).agg(F.count(F.lit(1)).alias("n")))
        found = counts.agg(F.count(F.lit(1)), F.sum("n"), F.max("n")).first()
        self.n_entities, self.n_rows, largest = found[0], found[1] or 0, found[2] or 0
        self.ids = counts.select(F.col(key).alias("id"))
        self.partitions = max(partitions or shuffle_partitions(ratings), -(-self.n_rows // block_rows))
        self.has_spread = largest * self.partitions > self.n_rows

        # At most one id per block has more rows than an average block.
        hot = F.broadcast(hot_keys(counts, key, self.n_rows, self.partitions))
        salt = salt_column(F.col("n_salt"), [F.col(other), F.col("rating")])
        slot = F.when(F.col("n_salt").isNull(), F.hash(key)).otherwise(F.hash(key, salt))
        dealt = base.join(hot, key, "left").select(
            key, other, "rating", F.col("n_salt").isNotNull().alias("spread"), F.pmod(slot, F.lit(self.partitions)).alias("slot")
        )
        labels = F.broadcast(_partition_labels(ratings.sparkSession, self.partitions))
        dealt = dealt.join(labels, "slot").select("part", key, other, "rating", "spread")
        self.rows = materialize.persist(dealt.repartition(self.partitions, "part").sortWithinPartitions("part", key))
        self.routes = materialize.persist(self.rows.groupBy(F.col(other).alias("id")).agg(F.collect_set("part").alias("parts")))

    def ratings(self) -> DataFrame:
        """The dealt ratings, from the cache."""
        return self.rows.select(self.key, self.other, "rating")

    def _with_vectors(self, fixed: DataFrame):
        """Each block's rows and the vectors of ``fixed`` that they need."""
        shipped = fixed.select("id", "features").join(self.routes, "id").select(F.explode("parts").alias("part"), "id", "features")
        return self.rows.groupBy("part").cogroup(shipped.groupBy("part"))

    def solve(self, fixed: DataFrame, ranks: list[int], finish: Callable, observed: tuple[Observation, Observation] | None = None) -> DataFrame:
        """``id, n, result`` for every entity with a row whose other side has a vector in
        ``fixed(id, features)``: its number of such rows and what ``finish`` makes of its sums.
        ``features`` holds a vector of each of the ``ranks`` in a row.

        ``observed`` gathers, as the result is computed, ``n_partials`` (sums merged, one per entity
        and block) and ``n_rows``; and ``n_entities`` and ``max_entity_rows``."""
        out = self._with_vectors(fixed).applyInArrow(_block_step(self.key, self.other, ranks, finish), _SOLVED)
        if observed:
            out = out.observe(observed[0], F.count(F.lit(1)).alias("n_partials"), F.sum("n").alias("n_rows"))
        if self.has_spread:
            merged = out.groupBy("id").agg(F.sum("n").alias("n"), F.first("result", ignorenulls=True).alias("result"), F.collect_list("sums").alias("sums"))
            out = merged.mapInArrow(_merge_sums(finish), "id long, n long, result array<double>")
        if observed:
            out = out.observe(observed[1], F.count(F.lit(1)).alias("n_entities"), F.max("n").alias("max_entity_rows"))
        return out.select("id", "n", "result")

    def solve_both(self, fixed: DataFrame, ranks: list[int], finish: Callable, observed: tuple[Observation, Observation] | None = None) -> DataFrame:
        """``id, n, result`` for the other side, solved against the vectors that this side gets from
        ``fixed``. These are computed and used within their blocks and never leave them; only
        the shares of the other side's sums are shuffled. ``observed`` is that of ``solve``.

        No id of this side may be spread over blocks (``has_spread``)."""
        if self.has_spread:
            raise ValueError("ids spread over blocks have no vector before their sums are merged")
        shares = self._with_vectors(fixed).applyInArrow(_other_side_step(self.key, self.other, ranks, finish), "id long, n long, sums array<double>")
        if observed:
            shares = shares.observe(observed[0], F.count(F.lit(1)).alias("n_partials"), F.sum("n").alias("n_rows"))
        out = shares.repartition(2 * self.partitions, "id").mapInArrow(_merge_shares(ranks, finish), "id long, n long, result array<double>")
        if observed:
            out = out.observe(observed[1], F.count(F.lit(1)).alias("n_entities"), F.max("n").alias("max_entity_rows"))
        return out
