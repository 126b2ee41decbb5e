"""Groups of things that links connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_groups(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``group`` of every linked node; the group is named by its smallest node.

    Each node starts in a group of its own. In every round it joins the smallest group among
    its neighbours', then the group which that group's own first node has joined. The second
    step doubles the distance covered, so long chains take few rounds too. Rounds are
    checkpointed: a lost executor costs one of them, and plans stay short.
    """
    both = links.select(F.col(a).alias("node"), F.col(b).alias("near")).union(links.select(b, a)).distinct().checkpoint()
    groups = both.select("node", F.col("node").alias("group")).distinct()
    changed = True
    while changed:
        heard = both.join(groups.select(F.col("node").alias("near"), F.col("group").alias("heard")), "near").groupBy("node").agg(F.min("heard").alias("heard"))
        joined = groups.join(heard, "node").select("node", F.col("group").alias("before"), F.least("group", "heard").alias("group"))
        onward = joined.select(F.col("node").alias("group"), F.col("group").alias("onward"))
        joined = joined.join(onward, "group").select("node", "before", F.col("onward").alias("group")).checkpoint()
        changed = not joined.where("group <> before").isEmpty()
        groups = joined.select("node", "group")
    return groups
