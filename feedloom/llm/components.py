"""Connected components of a graph whose links are rows of a DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.session import shared_root


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (columns ``a``, ``b``); the root is the component's least node.

    Links are rewired towards ever smaller neighbours until each component is a star, which
    takes few rounds even for long chains.  A node with very many links is first reduced to
    its least neighbour inside each task.
    """
    shared_root(links.sparkSession)
    edges = links.select("a", "b").where("a <> b").distinct().checkpoint()
    state = None
    while True:
        for larger in (True, False):
            both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
            if not larger:
                both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
            moved = both.join(least, "a")
            if larger:
                out = moved.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
            else:
                out = moved.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(least.select("a", F.col("root").alias("b")))
            edges = out.where("a <> b").distinct()
        edges = edges.checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
