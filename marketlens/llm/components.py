"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row ``(node, component)`` per linked node; ``component`` is the smallest node that
    its links reach, itself included.

    Alternates two steps until nothing changes (the star method of Kiveris et al., 2014):
    every node hands its larger neighbours over to its smallest one, then does the same with
    its smaller neighbours. Paths shorten by about half each time, so even long chains take
    few rounds. Each round joins and groups by node and is written out before the next one.

    Links in either direction, repeated ones and links of a node to itself are fine; links
    with a null end are left out. No links give no rows.
    """
    edges = _stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))))
    before = None
    while True:
        after = _summary(edges)
        if after == before or not after[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
        before = after
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = _stored(small.union(least))


def _stored(edges: DataFrame) -> DataFrame:
    return stored(edges.distinct(), "components")


def _summary(edges: DataFrame) -> tuple[int, int | None]:
    """Number of links and a checksum, which tell whether a round changed anything."""
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
    return row[0], row[1]
