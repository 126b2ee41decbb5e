"""Market snapshot operators: totals and dominance per snapshot, the newest snapshot of
each quote currency, rankings, pages and watchlists.

A snapshot is one landed market list (one ``batch_id``); a coin listed twice in one
snapshot (page overlap) counts once, at its smallest ``seq``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import keep_first, safe_div

SNAPSHOT_ORDER = ("fetch_datetime", "batch_id")


def one_per_coin(snapshot: DataFrame) -> DataFrame:
    """One row per (batch, coin): the smallest ``seq``."""
    return keep_first(snapshot, ["batch_id", "coin_id"], ["seq"])


def capped(snapshot: DataFrame) -> DataFrame:
    """Rows with a market cap, one per (batch, coin)."""
    return one_per_coin(snapshot.filter(F.col("market_cap_usd").isNotNull()))


def market_totals(snapshot: DataFrame) -> DataFrame:
    """Per snapshot: coins with a cap, total cap and volume, mean 24h change and the
    number of coins up; a snapshot without capped coins gives 0 coins and NULL sums."""
    chg = F.col("price_change_24h_pct")
    agg = capped(snapshot).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_coins"),
        F.sum("market_cap_usd").alias("total_cap"),
        F.sum("total_volume_usd").alias("total_volume"),
        F.avg(chg).alias("mean_change_24h"),
        F.count_if(chg > 0).alias("n_up"),
    )
    batches = snapshot.groupBy("batch_id").agg(F.max("vs_currency").alias("vs_currency"))
    return batches.join(agg, "batch_id", "left").select(
        "batch_id",
        "vs_currency",
        F.coalesce("n_coins", F.lit(0)).cast("bigint").alias("n_coins"),
        "total_cap",
        "total_volume",
        "mean_change_24h",
        F.coalesce("n_up", F.lit(0)).cast("bigint").alias("n_up"),
    )


def market_dominance(snapshot: DataFrame) -> DataFrame:
    """Each capped coin's share of its snapshot's total cap, in percent (NULL when the
    total is 0). A snapshot is one payload, so the per-batch window stays small."""
    total = F.sum("market_cap_usd").over(Window.partitionBy("batch_id"))
    return capped(snapshot).select(
        "batch_id", "coin_id", (safe_div(F.col("market_cap_usd"), total) * F.lit(100.0)).alias("dominance_pct")
    )


def latest_batches(snapshot: DataFrame, currencies: Sequence[str] | None = None) -> DataFrame:
    """``(vs_currency, batch_id)`` of the newest snapshot of each currency."""
    rows = snapshot if currencies is None else snapshot.filter(F.col("vs_currency").isin(list(currencies)))
    newest = F.max_by(F.col("batch_id"), F.struct(*[F.col(c) for c in SNAPSHOT_ORDER]))
    return rows.groupBy("vs_currency").agg(newest.alias("batch_id"))


def latest_snapshot(snapshot: DataFrame, currencies: Sequence[str] | None = None) -> DataFrame:
    """Rows of the newest snapshot of each currency."""
    return snapshot.join(latest_batches(snapshot, currencies), ["vs_currency", "batch_id"], "left_semi")


def top_coins(snapshot: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest capped coins of each currency's newest snapshot, with position."""
    rows = capped(latest_snapshot(snapshot))
    w = Window.partitionBy("vs_currency").orderBy(F.desc("market_cap_usd"), F.asc("coin_id"))
    return (
        rows.withColumn("pos", F.row_number().over(w))
        .filter(F.col("pos") <= n)
        .select("vs_currency", "pos", "coin_id", "market_cap_usd", "current_price_usd")
    )


def market_page(
    snapshot: DataFrame, *, vs_currency: str = "usd", page: int = 2, per_page: int = 100, coin_ids: Sequence[str] | None = None
) -> DataFrame:
    """One page of the newest snapshot's coins ordered by cap (NULL last), then coin id."""
    rows = one_per_coin(latest_snapshot(snapshot, [vs_currency]))
    if coin_ids is not None:
        rows = rows.filter(F.col("coin_id").isin(list(coin_ids)))
    w = Window.partitionBy("batch_id").orderBy(F.desc_nulls_last("market_cap_usd"), F.asc("coin_id"))
    lo, hi = (page - 1) * per_page + 1, page * per_page
    return (
        rows.withColumn("pos", F.row_number().over(w))
        .filter((F.col("pos") >= lo) & (F.col("pos") <= hi))
        .select("pos", "coin_id", "market_cap_usd")
    )


def snapshot_overview(snapshot: DataFrame, *, vs_currency: str = "usd") -> DataFrame:
    """The newest snapshot in readable form, ordered by rank (NULL last), then coin id."""
    rows = one_per_coin(latest_snapshot(snapshot, [vs_currency]))
    w = Window.partitionBy("batch_id").orderBy(F.asc_nulls_last("market_cap_rank"), F.asc("coin_id"))
    return rows.select(
        F.row_number().over(w).alias("pos"),
        "coin_id",
        "name",
        F.upper("symbol").alias("symbol"),
        "current_price_usd",
        "market_cap_usd",
        "market_cap_rank",
        "price_change_24h_pct",
        "total_volume_usd",
    )


def watchlist_snapshot(snapshot: DataFrame, watchlist: DataFrame) -> DataFrame:
    """For each watched coin and currency, its row in the newest snapshot of that
    currency that lists it (smallest ``seq``); an empty watchlist gives nothing."""
    rows = snapshot.join(watchlist.select("coin_id").distinct(), "coin_id", "left_semi")
    w = Window.partitionBy("coin_id", "vs_currency").orderBy(
        F.desc("fetch_datetime"), F.desc("batch_id"), F.asc("seq")
    )
    return (
        rows.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select("coin_id", "vs_currency", "batch_id", "current_price_usd", "market_cap_usd")
    )

