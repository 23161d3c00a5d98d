"""Connected components of a graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.common import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every vertex of ``links`` (a, b); component is its smallest reachable id.

    Each round maps every vertex to the smallest vertex among itself and its neighbours and
    rewrites the links between the vertices mapped to. A star around its smallest vertex is done
    after one round, a chain shrinks by a constant factor. No round gathers a vertex's
    neighbours: the minimum is aggregated partially, the rest are joins.
    """
    links = materialize(_plain(links), "links")
    labels = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = materialize(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), "component_step")
        if labels is None:
            labels = step.select(F.col("a").alias("id"), F.col("to").alias("component"))
        else:
            labels = (labels.join(step, F.col("component") == F.col("a"), "left")
                      .select("id", F.coalesce("to", "component").alias("component")))
        links = materialize(_plain(
            links.join(step.select("a", F.col("to").alias("_a")), "a")
            .join(step.select(F.col("a").alias("b"), F.col("to").alias("_b")), "b")
            .select(F.col("_a").alias("a"), F.col("_b").alias("b"))), "links")
    if labels is None:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return labels


def _plain(links: DataFrame) -> DataFrame:
    """Each link once, without loops."""
    return (links.where(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
