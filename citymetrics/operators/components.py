"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citymetrics.workspace import new_location, remove, stored


def _least_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the edges ``a``, ``b``.

    Alternates two steps until nothing changes: every node hangs its larger
    neighbours, then its smaller ones, under the smallest node it sees.  The depth of
    the resulting trees shrinks exponentially.  Minima are combined before they are
    shuffled; they are then joined back to the edges, where adaptive execution splits
    the edges of a very popular node over several tasks.  Edges without one of their
    ends, and from a node to itself, are ignored.

    Each step is stored in the shared work folder, so a lost executor costs one step,
    and removed once the next one is there.
    """
    spark, kept = edges.sparkSession, []

    def step(rows: DataFrame) -> DataFrame:
        kept.append(new_location(spark, "links"))
        table = stored(rows.distinct(), "links", kept[-1])
        if len(kept) > 2:  # the step before may still be compared with
            remove(spark, kept.pop(0))
        return table

    pointed = step(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    before = None
    while True:
        # Larger neighbours: both directions are seen, only edges to larger nodes move.
        both = pointed.union(pointed.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = _least_neighbours(both).select("a", F.least("a", "least").alias("least"))
        raised = step(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        # Smaller neighbours: each node and all it points to move under the smallest of them.
        least = _least_neighbours(raised)
        lowered = raised.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a <> b")
        pointed = step(lowered.union(least.select("a", F.col("least").alias("b"))))
        now = pointed.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            remove(spark, kept.pop(0))
            return pointed.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                pointed.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = now
