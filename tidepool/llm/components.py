"""Connected components of very large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``id`` and ``component`` (its smallest id) for every end of a link (``a``, ``b``).

    Every step links each id to the smallest id around it, which turns components into stars in
    a few steps. Only links are ever held, never a component. Links with a null end and links to
    oneself are left out; repeated links count once.
    """
    edges = staged(links.select("a", "b").filter("a <> b").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = large.filter("a <> b").distinct()
        parent = down.groupBy("a").agg(F.min("b").alias("m"))
        small = down.join(parent, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = staged(small.filter("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
