"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.tables import materialize


def _towards_minimum(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or else smaller) neighbours to the least node among it and all its neighbours."""
    both = links.select("u", "v")
    if larger:
        both = both.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = materialize(both.groupBy("u").agg(F.least("u", F.min("v")).alias("least")), "least")
    moved = both.join(least, "u")
    if larger:
        moved = moved.where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    else:
        moved = moved.select(F.col("v").alias("u"), F.col("least").alias("v")).unionAll(least.select("u", F.col("least").alias("v")))
    return materialize(moved.where("u > v").distinct(), "links")


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and component (its least member) for every node of links (u, v) that is not its component's least.

    Alternates two steps that pull neighbours towards the least node they know until every node hangs on its
    component's least node. The number of rounds grows with the logarithm of the longest path. Links are kept with
    u > v; a node with many links is never gathered in one place.
    """
    now = materialize(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v").distinct(), "links")
    seen = None
    while True:
        now = _towards_minimum(_towards_minimum(now, larger=True), larger=False)
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = state
