"""Mixing sources to target weights, in blocks of words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latentrec.llm.text import NO_SPACE
from latentrec.operators.joins import join_small, shuffle_partitions
from latentrec.plans.lineage import Materializer

# Documents whose places in their source's stream one task works out together, and slots that one
# row stands for before they are dealt.
_BUCKET_DOCUMENTS = 20_000
_SLOTS_A_ROW = 1 << 12
_ROUNDS = 16


def permuted(index: Column, size: Column, *key: Column) -> Column:
    """The place of ``index`` in a pseudorandom order of 0 to ``size`` - 1 that ``key`` picks.

    A swap-or-not shuffle: each round pairs every index with another one, and a hash of the pair
    says whether they change places. So it is one to one for any size, and no order is stored.
    """

    def swap(x: Column, i: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(i, *key), size) - x, size)
        return F.when(F.xxhash64(F.greatest(x, other), i, *key) % 2 == 0, x).otherwise(other)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), index.cast("long"), swap)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most_repeats: int) -> DataFrame:
    """``source, source_size, target`` and the source's number ``nr`` for a table ``source, source_size``.

    Sources in the order of their names, null last, take the ``weights`` in turn and share ``share``
    times all words. None gets more than ``most_repeats`` times its own; what it leaves is shared
    by weight. Sorted by the level at which they are full, the sources full so far leave a
    level for the rest; the highest such level is the one at which everything is shared out.
    There is one row per source, so a window over all of them is small.
    """
    turn = F.array(*[F.lit(float(w)) for w in weights])
    named = sizes.withColumn("nr", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
    named = named.withColumn("weight", F.element_at(turn, ((F.col("nr") - 1) % len(weights) + 1).cast("int"))).withColumn("most", F.col("source_size") * float(most_repeats))
    by_level = Window.orderBy(F.col("most") / F.col("weight"), "nr")
    full = F.coalesce(F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (share * F.sum("source_size").over(everything) - full) / rest
    return named.withColumn("level", level).select(
        "source", "source_size", "nr", F.least("most", F.col("weight") * F.max("level").over(everything)).alias("target")
    )


def mix_sources(
    documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most_repeats: int = 2,
    block_words: int = 64, shard_slots: int = 4096, seed: int = 7,
) -> DataFrame:
    """Where the words of every document go in a mix of all sources.

    Returns a row per row of ``documents``: ``doc_id, source, size`` (its words), ``source_size``,
    ``target`` (see ``source_targets``) and ``pieces``, an array of ``shard, slot, start, length``:
    ``length`` words from the document's word ``start`` on (from 0) go into that slot of that output
    shard. A document's words occur at most ``most_repeats`` times each.

    The words of a source form one stream, in an order that hashes of the ids give, and are cut into
    blocks of ``block_words``. A source fills as many slots of a block as come to its target. Its
    slots fall on the shards of some ``shard_slots`` slots at random, so that a shard's counts by
    source are a multinomial draw while the totals keep to the targets. A slot's number goes through
    the source's own pseudorandom permutation, once more for each repetition, to the block that
    fills it, and blocks and slots meet in a join.

    A null or empty text has no words and no pieces. A null source is a source of its own. Rows that
    share a ``doc_id`` are documents of their own; ids can be null; other columns are ignored. The
    result depends on the rows alone, not on how they are dealt.
    """
    keep = Materializer(documents.sparkSession, cut_every=1)
    size = F.coalesce(F.regexp_count("text", F.lit(NO_SPACE)), F.lit(0)).cast("long")
    sized = keep(documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("source").cast("string"), size.alias("size")), final=True)

    buckets = -(-sized.count() // _BUCKET_DOCUMENTS) or 1
    sized = sized.withColumn("order", F.xxhash64(F.lit(seed), "doc_id")).withColumn("bucket", F.pmod("order", F.lit(buckets)))
    filled = sized.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    sources = source_targets(filled.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most_repeats)
    blocks = F.ceil(F.col("source_size") / block_words)
    slots = F.when(F.col("source_size") > 0, F.round(blocks * F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    sources = sources.withColumn("blocks", blocks).withColumn("slots", slots)
    shards = F.greatest(F.round(F.sum("slots").over(Window.partitionBy()) / shard_slots), F.lit(1)).cast("long")
    sources = keep(sources.withColumn("shards", shards), final=True)

    # Slots: a row for many of them first, so that a large source is dealt to many tasks. Their number
    # is given, as Spark would take so few rows for the work of one task.
    dealt = sources.where("slots > 0").select("nr", "blocks", "slots", "shards", F.explode(F.expr(f"sequence(0L, slots - 1, {_SLOTS_A_ROW}L)")).alias("first")).repartition(shuffle_partitions(documents), "nr", "first")
    slot = dealt.select("nr", "blocks", "shards", F.explode(F.expr(f"sequence(first, least(first + {_SLOTS_A_ROW}L, slots) - 1)")).alias("slot"))
    round_of = F.expr("slot div blocks")
    slot = slot.select(
        "nr", permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), F.lit(seed), F.col("nr"), round_of).alias("block"),
        F.pmod(F.xxhash64(F.lit(seed), "nr", "slot"), F.col("shards")).alias("shard"), "slot",
    )

    # Blocks: each document's place in its source's stream tells which blocks its words are in.
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = filled.select("source", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("bucket_start"))
    names, same_source = sources.select(F.col("source").alias("name"), "nr"), F.col("source").eqNullSafe(F.col("name"))
    starts = join_small(starts, names, same_source, row_bytes=256).select("nr", "bucket", "bucket_start")
    numbered = join_small(sized, names, same_source, row_bytes=256).drop("name")
    earlier = Window.partitionBy("nr", "bucket").orderBy("order", "doc_id", "size", "row").rowsBetween(Window.unboundedPreceding, -1)
    placed = numbered.where("size > 0").select("row", "nr", "bucket", "size", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("at"))
    placed = join_small(placed, starts, ["nr", "bucket"]).withColumn("at", F.col("at") + F.col("bucket_start"))
    pieces = placed.select("row", "nr", "size", "at", F.explode(F.expr(f"sequence(at div {block_words}, (at + size - 1) div {block_words})")).alias("block"))
    start = F.greatest(F.col("block") * block_words - F.col("at"), F.lit(0))
    end = F.least((F.col("block") + 1) * block_words - F.col("at"), F.col("size"))
    pieces = pieces.select("row", "nr", "block", start.alias("start"), (end - start).alias("length"))

    piece = F.struct("shard", "slot", "start", "length")
    # Both sides grow with the corpus, whatever Spark makes of the few rows the slots start from.
    used = pieces.join(slot.hint("merge"), ["nr", "block"]).groupBy("row").agg(F.collect_list(piece).alias("pieces"))
    return (
        join_small(numbered.join(used, "row", "left"), sources.select("nr", "source_size", "target"), "nr")
        .select("doc_id", "source", "size", "source_size", "target", F.coalesce("pieces", F.array().cast("array<struct<shard:bigint,slot:bigint,start:bigint,length:bigint>>")).alias("pieces"))
    )
