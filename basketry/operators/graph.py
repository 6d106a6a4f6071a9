"""Connected components of an undirected graph held as an edge DataFrame.

Each round turns the edges into flatter trees by two steps: every vertex hands
its larger neighbours to the smallest vertex it knows, then joins its smaller
neighbours to the smallest of them.  The rounds end when no edge changes any
more, after about the logarithm of the longest path, so there is no limit on them.

Every round's edges are written to the shared checkpoint folder, and so are the
smallest neighbours that the edges are joined with: a lost executor repeats one
round at most, and Spark can split the join where one vertex has many edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import staged


def _smallest(edges: DataFrame) -> DataFrame:
    return staged(edges.groupBy("a").agg(F.min("b").alias("low")), "smallest-neighbours")


def _state(edges: DataFrame):
    return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``vertex, component`` for every vertex with an edge; component = smallest vertex id.

    Edges with a null end are ignored, repeated ones count once, and a vertex
    whose only edge leads to itself has no row.
    """
    ends = F.array_sort(F.array(src, dst))
    links = staged(
        edges.where(F.col(src) != F.col(dst)).select(ends[1].alias("a"), ends[0].alias("b")).distinct(), "links"
    )
    before, now = None, _state(links)
    while before != now:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        raised = (
            links.select(F.col("b").alias("a"), F.col("a").alias("above"))
            .join(_smallest(both), "a")
            .select(F.col("above").alias("a"), F.least("a", "low").alias("b"))
        )
        # A vertex keeps its edges to smaller neighbours only through the smallest of them.
        lowered = staged(raised.distinct(), "raised-links")
        links = staged(
            lowered.join(_smallest(lowered), "a")
            .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.*")
            .where("a != b")
            .distinct(),
            "links",
        )
        before, now = now, _state(links)
    centres = links.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("vertex"), F.col("b").alias("component")).unionByName(centres)
