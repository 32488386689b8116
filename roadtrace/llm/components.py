"""Connected components of a graph given as a table of links.

Alternates two steps until nothing changes: every node's larger neighbours
are linked to the node's smallest neighbour, then its smaller ones are.  The
links shrink to one star per component without any node's neighbours being
gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtrace.session import written_copy


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    others = down.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """From links (a, b) to (node, component), the component being its smallest node.

    Links may be repeated, go either way or lead back to their node; rows with
    a null are left out.  Nodes without a link to another one are not listed.
    """
    links = links.select("a", "b").where("a <> b").distinct()
    before = None
    while True:
        links = written_copy(_smaller_to_smallest(_larger_to_smallest(links)), "components")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
