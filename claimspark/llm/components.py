"""Connected components of links held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.settings import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id in ``links`` (``a``, ``b``).

    Each round gives a node the smallest label around it and then that label's own label, so labels
    travel distances that double. Links stay distributed; each round is written to the shared folder.
    """
    both = materialize(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b").distinct())
    labels = materialize(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        seen = labels.select(F.col("id").alias("b"), "component")
        lowest = both.join(seen, "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        nearer = materialize(
            labels.join(lowest, "id").select("id", F.least("component", "near").alias("now"), F.col("component").alias("was"))
        )
        roots = nearer.select(F.col("id").alias("now"), F.col("now").alias("root"))
        moved = materialize(nearer.join(roots, "now").select("id", F.least("now", "root").alias("component"), "was"))
        labels = moved.select("id", "component")
        if moved.where("component <> was").isEmpty():
            return labels
