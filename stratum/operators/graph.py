"""Breadth-first reachability over edge tables, as iterated joins.

Each round joins the current frontier with the edge list, removes pairs
already known (anti-join) and materializes the new frontier: checkpointed to
the shared checkpoint folder when the session names one (the plan stays short
however many rounds the graph needs, and a lost executor recomputes at most
one round), else persisted. The number of rounds is the longest shortest
path; every round is a distributed join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.session import materialize


def shortest_hops_from(edges: DataFrame, start: str, src: str = "origem", dst: str = "destino") -> DataFrame:
    """Every node reachable from ``start`` with the fewest edges (start: 0)."""
    spark = edges.sparkSession
    e = materialize(
        edges.select(F.col(src).alias("_from"), F.col(dst).alias("_to"))
        .filter(F.col("_from").isNotNull() & F.col("_to").isNotNull())
        .distinct()
    )
    visited = spark.createDataFrame([(start, 0)], "node string, hops int")
    frontier = visited
    hops = 0
    while True:
        hops += 1
        step = frontier.join(e, frontier["node"] == e["_from"]).select(F.col("_to").alias("node")).distinct()
        new = materialize(step.join(visited, "node", "left_anti").withColumn("hops", F.lit(hops)))
        if new.isEmpty():
            return visited
        visited = visited.unionByName(new)
        frontier = new


def ancestors(edges: DataFrame, src: str = "origem", dst: str = "destino") -> DataFrame:
    """For every target, each node reachable by following edges backwards one
    or more times, with the fewest edges. A node is its own ancestor only on
    a cycle."""
    e = materialize(edges.select(F.col(src).alias("_o"), F.col(dst).alias("_d")).distinct())
    known = materialize(e.select(F.col("_d").alias("destino"), F.col("_o").alias("origem"), F.lit(1).alias("saltos")))
    frontier = known
    hops = 1
    while True:
        hops += 1
        step = (
            frontier.join(e, frontier["origem"] == e["_d"])
            .select("destino", F.col("_o").alias("origem"))
            .distinct()
        )
        new = materialize(step.join(known, ["destino", "origem"], "left_anti").withColumn("saltos", F.lit(hops)))
        if new.isEmpty():
            return known
        known = known.unionByName(new)
        frontier = new
