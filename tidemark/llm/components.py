"""Connected components of a graph given as a table of links, by alternating star contraction.

In a large-star step every vertex hangs its larger neighbours on its smallest
neighbour; in a small-star step it hangs itself and its smaller neighbours
there.  The links end up as stars around each component's smallest vertex
after a number of rounds that grows with the logarithm of the longest path.
Each round is written to the shared folder, so that a lost executor costs one
round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored


def _hang(links: DataFrame, large: bool) -> DataFrame:
    """``links`` holds (u, v): v hangs on the smallest vertex known around u."""
    least = stored(links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
                   .withColumnRenamed("u", "w"), "least")
    joined = links.join(least, F.col("u") == F.col("w"))
    if large:
        return joined.filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = least.select(F.col("w").alias("u"), F.col("m").alias("v"))
    return joined.filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).unionAll(own)


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``vertex`` and ``root``, the smallest vertex it reaches, for all vertices with a link.

    ``links`` has two integer columns ``u`` and ``v``; direction, repeats and
    self-links don't matter.  A vertex that is its own root has no row.
    """
    links = stored(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                   .filter("u != v").distinct(), "links")
    state = None
    while True:
        both = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = stored(_hang(both, large=True).filter("u != v").distinct(), "links")
        links = stored(_hang(large, large=False).filter("u != v").distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("v"))).first()
        if now == state or now[0] == 0:
            return links.select(F.col("u").alias("vertex"), F.col("v").alias("root"))
        state = now
