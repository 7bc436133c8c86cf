"""Connected components of an edge list, in a logarithmic number of rounds.

Alternating stars: each round every node first hooks its larger
neighbours to the smallest node it sees, then its smaller ones.  Edges
only ever move towards smaller nodes, their number does not grow, and a
path shortens by a constant factor a round, so long chains need few
rounds.  Each half round is one partial aggregation and one join over the
edges, written to shared storage so the lineage stays one round deep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourloom.plans.workspace import stored


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct ``node``, ``component`` rows for every node on an edge.

    ``component`` is the smallest node reachable.  Edges may repeat, run
    either way or join a node to itself; edges with a null end are ignored.
    """
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter(
        F.col(a).isNotNull() & F.col(b).isNotNull()
    )
    links = stored(links.distinct(), "components")
    nodes = links.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    links = links.filter("u > v")
    before = None
    while True:
        links = stored(_hook_smaller(_hook_larger(links)), "components")
        after = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    roots = links.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("_root"))
    return nodes.join(roots, "node", "left").select("node", F.coalesce("_root", "node").alias("component"))


def _hook_larger(links: DataFrame) -> DataFrame:
    """Every node points its larger neighbours at the smallest node it sees."""
    both = links.union(links.select("v", "u"))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _hook_smaller(links: DataFrame) -> DataFrame:
    """Every node points its smaller neighbours, and itself, at the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", "m")).distinct()
