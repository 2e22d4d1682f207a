"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (long ``a``, ``b``); root is its component's smallest node.

    Links are re-hung in turns: every node passes its smallest neighbour on to its
    larger neighbours, then to its smaller ones, until each hangs on its root.
    The number of turns grows with the logarithm of the longest chain.  Minima
    are combined before they are shuffled, so a node with very many links does not
    burden one task, and each turn is stored in the shared checkpoint folder.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("k"), F.least("a", "m").alias("m"))
        # links hang on the smaller end b: its smallest neighbour takes over the larger end a
        large = links.join(least, links.b == least.k).select("a", F.col("m").alias("b")).distinct()
        top = large.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "k")
        small = (
            large.join(top, large.a == top.k)
            .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
            .select("l.*").where("a <> b").distinct()
        ).checkpoint()
        state, before = small.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first(), state
        links = small
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()
