"""Connected components of a graph that is given as a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.llm.common import stored


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (``a``, ``b``); nodes share a root if links join them.

    Every round merges each node into its first neighbour, or leaves it if it
    comes first itself, and goes on with the links between merged nodes. Nodes
    come first by value and by a changing hash in turns: the former folds stars
    at once, the latter halves chains in whatever order their nodes stand.
    """
    roots, step = None, 0
    links = stored(links.where("a <> b").distinct(), "links")
    while not links.isEmpty():
        first = (lambda c: F.struct(c.alias("node"))) if step % 2 == 0 else (
            lambda c, s=step: F.struct(F.xxhash64(F.lit(s), c).alias("h"), c.alias("node")))
        both = links.select("a", "b").union(links.select("b", "a"))
        into = stored(
            both.groupBy("a").agg(F.min(first(F.col("b"))).alias("other"))
            .select(F.col("a").alias("node"), F.least("other", first(F.col("a")))["node"].alias("root")), "merged")
        if roots is None:
            roots = into
        else:
            onward = into.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = stored(roots.join(onward, "root", "left")
                           .select("node", F.coalesce("next", "root").alias("root")), "roots")
        ends = links.join(into.select(F.col("node").alias("a"), F.col("root").alias("ra")), "a").join(
            into.select(F.col("node").alias("b"), F.col("root").alias("rb")), "b")
        links = stored(ends.where("ra <> rb").select(F.col("ra").alias("a"), F.col("rb").alias("b")).distinct(), "links")
        step += 1
    return roots if roots is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))
