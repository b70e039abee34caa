"""Alternating least squares with plain ridge regularisation.

Each iteration solves every user against the current item vectors, then every item
against the new user vectors; ``reg`` is added once per entity, not per rating, and there
are no biases, centring or clipping. Starting item vectors are hashed from
``(seed, 'item', id, d)``, so a run is reproducible whatever the partitioning.

The ratings are dealt into blocks of users once and cached (see
:mod:`latentrec.operators.blocks`). An iteration ships each item's vector once to every block that
needs it and gets back the block's share of the item's sums; the ratings never move again.

The items' vectors are cut from their lineage by a reliable checkpoint after every iteration (see
:mod:`latentrec.plans.lineage`), keeping plans and recovery bounded across iterations. On large tables
the shuffle files of an iteration are deleted before the next one.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from latentrec.functions.columns import hashed_vector, squared_norm
from latentrec.operators.blocks import RatingBlocks, Settings, ridge_solution
from latentrec.operators.factors import init_factors
from latentrec.operators.scoring import predict, squared_error
from latentrec.plans.lineage import Materializer


# Rows of a block of users. A task holds them, the vectors of their items and its share of the items' sums.
USER_BLOCK_ROWS = 5_000_000
# Rows from which the shuffle files of an iteration are deleted before the next one.
SWEEP_ROWS = 1_000_000


@dataclass
class ALSModel:
    """Trained vectors: ``user_factors`` and ``item_factors`` are ``(id, features)``."""

    user_factors: DataFrame
    item_factors: DataFrame
    rank: int
    reg: float
    iterations: int
    seed: int
    n_users: int
    n_items: int

    def factors(self) -> DataFrame:
        """Both sides as ``(side, id, features)``."""
        return self.user_factors.select(F.lit("user").alias("side"), "id", "features").unionByName(
            self.item_factors.select(F.lit("item").alias("side"), "id", "features")
        )


def check_params(rank: int, reg: float, iterations: int) -> None:
    if rank < 1:
        raise ValueError("rank must be at least 1")
    if not reg > 0:
        raise ValueError("reg must be positive")
    if iterations < 1:
        raise ValueError("iterations must be at least 1")


class _Blocks(dict):
    """A side's blocks, dealt when first asked for."""

    def __init__(self, deal: Callable[[str], RatingBlocks]):
        super().__init__()
        self.deal = deal

    def __missing__(self, side: str) -> RatingBlocks:
        self[side] = self.deal(side)
        return self[side]


class RatingLayout:
    """One ratings table in blocks of users. The table is read twice, to count the users' rows and
    to deal them. Blocks of items are only dealt, from the users', if something needs them."""

    def __init__(self, ratings: DataFrame, materialize: Materializer, partitions: int | None = None):
        # The fewer the blocks, the fewer copies of an item's vector and sums are shuffled.
        few = partitions or ratings.sparkSession.sparkContext.defaultParallelism
        users = RatingBlocks(ratings, "user_id", "item_id", materialize, few, USER_BLOCK_ROWS)
        if not users.n_rows:
            raise ValueError("no valid ratings to train on")
        self.blocks = _Blocks(lambda side: RatingBlocks(users.ratings(), "item_id", "user_id", materialize, partitions))
        self.blocks["user"] = users
        self.item_ids = users.routes.select("id")
        self.n_entities = {"user": users.n_entities, "item": self.item_ids.count()}

    def half_step(self, side: str, fixed: DataFrame, settings: Settings, observed: tuple[Observation, Observation] | None = None) -> DataFrame:
        """Solve every entity of ``side`` against the other side's ``fixed(id, features)``."""
        solved = self.blocks[side].solve(fixed, [rank for rank, _ in settings], ridge_solution(settings), observed)
        return solved.select("id", F.col("result").alias("features"))

    def next_items(self, items: DataFrame, settings: Settings, observed: tuple[Observation, Observation] | None = None) -> DataFrame:
        """The items' vectors after a half-step of the users against ``items`` and one of the items. Not for
        users spread over blocks."""
        solved = self.blocks["user"].solve_both(items, [rank for rank, _ in settings], ridge_solution(settings), observed)
        return solved.select("id", F.col("result").alias("features"))


HalfStepHook = Callable[[int, str, DataFrame, DataFrame], None]


def train_together(
    ratings: DataFrame,
    settings: Settings,
    iterations: int = 10,
    seed: int = 42,
    initial_items: DataFrame | None = None,
    on_half_step: HalfStepHook | None = None,
    start_iteration: int = 1,
    layout: RatingLayout | None = None,
    costs: list[dict] | None = None,
    hook_iterations: Collection[int] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Train a model for each (rank, reg) of ``settings`` in the same passes over the ratings.

    Returns the users' and the items' ``(id, features)``, with the models' vectors in a row; each
    is what training the model alone gives. ``on_half_step`` is called in the ``hook_iterations``, by
    default in all. The other parameters are those of ``train_als``.
    """
    for rank, reg in settings:
        check_params(rank, reg, iterations)
    materialize = Materializer(ratings.sparkSession)
    layout = layout or RatingLayout(ratings, materialize)
    items = init_factors(layout.item_ids, max(rank for rank, _ in settings), seed, "item")
    items = items.select("id", F.concat(*[F.slice("features", 1, rank) for rank, _ in settings]).alias("features"))
    if initial_items is not None:
        given = initial_items.select(F.col("id"), F.col("features").alias("_given"))
        items = items.join(given, "id", "left").select("id", F.coalesce("_given", "features").alias("features"))
    items = materialize(items, final=True)

    def half_step(it: int, side: str, solve: Callable, fixed: DataFrame) -> DataFrame:
        observed = (Observation(), Observation()) if costs is not None else None
        solved = materialize(solve(fixed, settings, observed), final=True)
        if observed:
            costs.append({"iteration": it, "side": side} | observed[0].get | observed[1].get)
        return solved

    solve_users = partial(layout.half_step, "user")
    users = None
    for it in range(start_iteration, iterations + 1):
        hooked = on_half_step and (hook_iterations is None or it in hook_iterations)
        # The users' vectors are written out only where someone reads them.
        if it == iterations or hooked or costs is not None or layout.blocks["user"].has_spread:
            users = half_step(it, "user", solve_users, items)
        if hooked:
            on_half_step(it, "user", users, items)
        if layout.blocks["user"].has_spread:
            items = half_step(it, "item", partial(layout.half_step, "item"), users)
        else:
            items = half_step(it, "item", layout.next_items, items)
        if hooked:
            on_half_step(it, "item", users, items)
        if layout.blocks["user"].n_rows >= SWEEP_ROWS:
            materialize.sweep()
    if users is None:
        users = half_step(iterations, "user", solve_users, items)
    # Release the cached inputs and intermediate vectors; the returned tables are either
    # checkpointed or kept cached. A layout passed in belongs to the caller.
    materialize.release(keep=(users, items))
    return users, items


def train_als(
    ratings: DataFrame,
    rank: int = 10,
    reg: float = 0.01,
    iterations: int = 10,
    seed: int = 42,
    initial_items: DataFrame | None = None,
    on_half_step: HalfStepHook | None = None,
    start_iteration: int = 1,
    layout: RatingLayout | None = None,
    costs: list[dict] | None = None,
) -> ALSModel:
    """Learn user and item vectors from ``ratings(user_id, item_id, rating)``.

    ``initial_items(id, features)`` replaces the hashed start for the ids it covers (warm
    start, or resuming a stopped run at ``start_iteration``). ``on_half_step(iteration,
    side, users, items)`` is called after each materialised half-step; ``items`` is the
    previous item table after a user half-step. ``costs`` receives, per half-step, ``iteration``,
    ``side`` and the counts that :meth:`RatingBlocks.solve` gathers while it runs.
    """
    check_params(rank, reg, iterations)
    materialize = Materializer(ratings.sparkSession)
    layout_of_run = layout or RatingLayout(ratings, materialize)
    users, items = train_together(ratings, [(rank, float(reg))], iterations, seed, initial_items, on_half_step, start_iteration, layout_of_run, costs)
    materialize.release()
    return ALSModel(users, items, rank, reg, iterations, seed, layout_of_run.n_entities["user"], layout_of_run.n_entities["item"])


def own_entities(rows: DataFrame, group: str) -> DataFrame:
    """``rows`` with every group's users and items as entities of their own: ``user_id`` and ``item_id``
    become a 64-bit hash of group and id. ``start_id`` keeps the item's id."""
    entity = lambda side: F.xxhash64(F.lit(side), group, f"{side}_id")
    return rows.withColumns({"start_id": F.col("item_id"), "user_id": entity("user"), "item_id": entity("item")})


def train_each(own: DataFrame, rank: int = 10, reg: float = 0.01, iterations: int = 10, seed: int = 42) -> ALSModel:
    """Train a model for every group of ``own``, a result of ``own_entities``, in one run. Each group gets
    the vectors that its rows alone would give, as every item starts from the vector of its own id."""
    start = own.select(F.col("item_id").alias("id"), "start_id").distinct()
    start = start.select("id", hashed_vector(seed, "item", "start_id", rank).alias("features"))
    return train_als(own.select("user_id", "item_id", "rating"), rank, reg, iterations, seed, initial_items=start)


def training_objective(ratings: DataFrame, users: DataFrame, items: DataFrame, reg: float, rank: int,
                       n_users: int, n_items: int, broadcast_bytes: int | None = None) -> float:
    """J = sum over rows (repeats counted) of (rating - u.p)^2 + reg * (sum |u|^2 + sum |p|^2)
    over the entities with rows, returned as a number."""
    rows = ratings.select("user_id", "item_id", "rating")
    scored = predict(rows, users, items, "inner", n_users, n_items, rank, broadcast_bytes)
    loss = scored.agg(F.sum(squared_error()).alias("loss"))
    unorm = users.agg(F.sum(squared_norm("features")).alias("un"))
    pnorm = items.agg(F.sum(squared_norm("features")).alias("pn"))
    row = loss.first()["loss"] or 0.0
    return float(row) + reg * (float(unorm.first()["un"] or 0.0) + float(pnorm.first()["pn"] or 0.0))
