"""Joint movement of the pairs of series that someone asks for.

Work grows with the pairs asked for, not with all pairs of a universe. One series (a broad
index) may be in a large share of the pairs: its values are copied once per share of so many
pairs, and each share is joined by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import safe_div

# Pairs of one series that a task joins with its values at once.
PAIRS_PER_SHARE = 200


def common_values(pairs: DataFrame, values: DataFrame, *, key: str, time: str, value: str, pairs_per_share: int = PAIRS_PER_SHARE) -> DataFrame:
    """``a``, ``b``, ``time``, ``va`` and ``vb`` for every distinct pair and each time at which both
    of its series have a value. ``pairs`` has ``a`` and ``b``; ``values`` one row per key and time."""
    asked = pairs.select("a", "b").distinct()
    known = values.where(F.col(value).isNotNull()).select(F.col(key).alias("a"), F.col(time), F.col(value).alias("va"))
    shares = asked.groupBy("a").agg(F.ceil(F.count("*") / pairs_per_share).cast("int").alias("_shares"))
    copied = known.join(shares, "a").withColumn("_share", F.explode(F.sequence(F.lit(0), F.col("_shares") - 1))).drop("_shares")
    dealt = asked.join(shares, "a").withColumn("_share", F.pmod(F.xxhash64("b"), F.col("_shares")).cast("int")).drop("_shares")
    first = dealt.join(copied, ["a", "_share"]).drop("_share")
    # Here the times of a series spread its rows over tasks.
    return first.join(known.select(F.col("a").alias("b"), time, F.col("va").alias("vb")), ["b", time]).select("a", "b", time, "va", "vb")


def pair_returns(pairs: DataFrame, values: DataFrame, *, key: str = "ticker", time: str = "date", value: str = "close") -> DataFrame:
    """``a``, ``b``, ``time``, ``ra`` and ``rb``: the returns of each distinct pair from one common time to
    the next. The first one is null, as is one after a 0."""
    both = common_values(pairs, values, key=key, time=time, value=value)
    order = Window.partitionBy("a", "b").orderBy(time)
    return both.select("a", "b", time, *((safe_div(v, F.lag(v).over(order)) - 1).alias(r) for v, r in (("va", "ra"), ("vb", "rb"))))


def rolling_pair_correlation(pairs: DataFrame, values: DataFrame, *, window: int = 90, key: str = "ticker", time: str = "date", value: str = "close") -> DataFrame:
    """``a``, ``b``, ``time`` and ``corr``: correlation of the returns of each distinct pair over its
    latest ``window`` common times. No row where fewer exist, a return is missing (the first
    one, or after a 0) or one side's returns never vary."""
    returns = pair_returns(pairs, values, key=key, time=time, value=value)
    latest = Window.partitionBy("a", "b").orderBy(time).rowsBetween(1 - window, Window.currentRow)
    full = (F.count("ra").over(latest) == window) & (F.count("rb").over(latest) == window)
    vary = (F.min("ra").over(latest) < F.max("ra").over(latest)) & (F.min("rb").over(latest) < F.max("rb").over(latest))
    corr = safe_div(F.covar_samp("ra", "rb").over(latest), F.stddev_samp("ra").over(latest) * F.stddev_samp("rb").over(latest))
    return returns.withColumn("corr", F.when(full & vary, corr)).where("corr IS NOT NULL").select("a", "b", time, "corr")
