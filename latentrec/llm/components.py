"""Connected components of a link table, without holding any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latentrec.plans.lineage import Materializer


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``) but the smallest of each
    component; ``component`` is that smallest node.

    Alternates two star operations: every node first hands its larger neighbours, then its
    smaller ones to the smallest neighbour it knows. Both are a minimum per node and a join, so
    a node with very many links is pre-aggregated and its rows can be split. The number of
    steps grows with the logarithm of the longest chain, and each ends in a checkpoint.
    """
    step = Materializer(links.sparkSession, cut_every=1)
    up = step(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct(), final=True)
    before = None
    while True:
        both = up.union(up.select("component", "node")).toDF("node", "next")
        least = both.groupBy("node").agg(F.least(F.min("next"), F.first("node")).alias("component"))
        large = both.where("next > node").join(least, "node").select(F.col("next").alias("node"), "component").distinct()

        least = large.groupBy("node").agg(F.min("component").alias("least"))
        small = large.join(least, "node").where("component <> least").select(F.col("component").alias("node"), F.col("least").alias("component"))
        up = step(small.union(least).distinct(), final=True)

        now = up.agg(F.count("*"), F.sum(F.col("component").cast("decimal(38,0)")), F.sum(F.col("node").cast("decimal(38,0)"))).first()
        if now == before:
            return up
        before = now
