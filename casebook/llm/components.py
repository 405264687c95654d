"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest member of each linked node's component, as ``node`` and ``root``.

    ``links`` has long columns ``a`` and ``b``.  Each round hooks a node's neighbours to the
    smallest one and lets every node jump to its parent's parent; rounds grow with the
    logarithm of the longest path.  Roots themselves are not listed.
    """
    edges = stored(
        links.filter("a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
        "links",
    )
    while True:
        parents = edges.groupBy("a").agg(F.min("b").alias("parent"))
        above = parents.select(F.col("a").alias("parent"), F.col("parent").alias("above"))
        hooked = edges.join(parents, "a").filter("b != parent").select(F.col("b").alias("a"), "parent", F.lit(True))
        jumped = parents.join(above, "parent", "left").select(
            "a", F.coalesce("above", "parent"), F.col("above").isNotNull()
        )
        edges = stored(
            hooked.union(jumped).toDF("a", "b", "moved").groupBy("a", "b").agg(F.max("moved").alias("moved")),
            "links",
        )
        if not edges.filter("moved").head(1):
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
