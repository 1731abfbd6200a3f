"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _hook(links: DataFrame, to_larger: bool) -> DataFrame:
    """Point a node's larger neighbours (or its smaller ones and itself) at its smallest neighbour."""
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    edges = both if to_larger else both.where("dst < src")
    least = edges.groupBy("src").agg(F.min("dst").alias("least"))
    met = edges.join(least, "src").select("src", "dst", F.least("src", "least").alias("low"))
    if to_larger:
        moved = met.where("dst > src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    else:
        moved = met.select(F.col("dst").alias("src"), F.col("low").alias("dst")).unionByName(
            met.select("src", F.col("low").alias("dst"))
        )
    return moved.where("src <> dst").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node its links reach, for every node in ``links`` (src, dst) but the roots.

    Every pass is saved to the shared checkpoint folder, so neither lineage
    nor a lost executor makes earlier passes run again.  The number of passes
    grows with the logarithm of a component's longest path.
    """
    links = links.where("src <> dst").distinct().checkpoint()
    state = None
    while True:
        links = _hook(_hook(links, to_larger=True), to_larger=False).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("src").alias("node"), F.col("dst").alias("root"))
        state = now
