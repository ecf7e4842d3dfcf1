"""Connected components of a graph, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.llm.common import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``vertex, root`` for every vertex of ``links`` (columns ``a, b``): the smallest vertex of its component.

    Each round, a vertex takes the smallest root among its neighbours and then
    that root's own root, so the distance left shrinks quickly.  Roots are written
    down between rounds, which keeps plans short and lets lost tasks restart there.
    """
    both = links.select("a", "b").union(links.select(F.col("b"), F.col("a")))
    edges = staged(both.where("a <> b").distinct(), "edges")
    roots = staged(edges.groupBy(F.col("a").alias("vertex")).agg(F.min("b").alias("n"))
                   .select("vertex", F.least("vertex", "n").alias("root")), "roots")
    while True:
        seen = edges.join(roots, edges["b"] == roots["vertex"]).groupBy("a").agg(F.min("root").alias("near"))
        own = roots.join(seen, roots["vertex"] == seen["a"]).select(
            "vertex", F.col("root").alias("old"), F.least("root", "near").alias("next")
        )
        above = roots.select(F.col("vertex").alias("next"), F.col("root").alias("further"))
        moved = staged(own.join(above, "next").select("vertex", F.least("next", "further").alias("root"), "old"), "roots")
        roots = moved.select("vertex", "root")
        if moved.where("root <> old").isEmpty():
            return roots
