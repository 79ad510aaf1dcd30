"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two columns ``a`` and ``b`` of one orderable type, without nulls.  Returns
    ``node, root`` for each node of a link between different nodes.  Every pass points a
    node's larger neighbours, then its smaller ones, at the smallest of them; the number of
    passes grows with the logarithm of the longest chain.  Minima are combined before they are
    shuffled, so a node with very many links needs no task of its own.
    """
    edges = links.filter("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    ).distinct()
    edges = materialize(edges)
    while True:
        before = _fingerprint(edges)
        both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low")).select(
            "node", F.least("node", "low").alias("low")
        )
        larger = (
            both.filter(F.col("root") > F.col("node")).join(lowest, "node")
            .select(F.col("root").alias("node"), F.col("low").alias("root"))
        )
        stars = materialize(larger.distinct())
        lowest = stars.groupBy("node").agg(F.min("root").alias("low"))
        smaller = stars.join(lowest, "node").filter(F.col("root") > F.col("low")).select(
            F.col("root").alias("node"), F.col("low").alias("root")
        )
        edges = materialize(
            smaller.union(lowest.withColumnRenamed("low", "root")).distinct()
        )
        if _fingerprint(edges) == before:
            return edges


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and order-free checksum of an edge table, to see whether a pass changed it."""
    return tuple(edges.agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))
    ).first())
