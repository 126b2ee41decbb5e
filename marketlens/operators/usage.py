"""Audit of API usage against client quotas from a request log.

A client can make a very large share of all calls, so no operator here holds a client's
calls in one task. Trailing-window counts are differences of running counts: the calls
at or before a call's instant minus the calls strictly before the window's lower edge.
Both come from one pass over the calls and one probe row per call and window, cut into
(client, hour) buckets: a running count inside the bucket plus the number of calls in
the client's earlier buckets, taken from a table with one row per (client, hour). The
result is exact and a task holds one client-hour of rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Calls allowed per window length in seconds, by client.
DEFAULT_QUOTAS = {
    "crypto_free": {60: 50},
    "crypto_pro": {60: 500},
    "macro": {60: 120, 86400: 120000},
}
WINDOWS = (1, 60, 3600, 86400)
_MICROS = 1_000_000


def calls_before(
    log: DataFrame,
    edges: Mapping[str, int],
    *,
    key: str = "client",
    ts: str = "ts",
    id_col: str = "request_id",
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Per call: for every edge ``name -> offset`` (microseconds), ``name`` = the number
    of the key's calls strictly before ``ts - offset``, and ``_pos``, the call's 1-based
    position among the key's calls by time (ties by ``id_col``).

    One probe row per call and edge joins the calls; each (key, hour) bucket keeps a
    running count of calls, and a table with one row per (key, hour) adds the calls of
    all earlier hours. ``id_col`` must identify a call.
    """
    t = F.unix_micros(F.col(ts))
    calls = log.select(id_col, key, ts, t.alias("_at"))
    probe_at = F.array(
        *[F.struct(F.lit(name).alias("edge"), (F.col("_at") - F.lit(off)).alias("at")) for name, off in edges.items()]
    )
    probes = calls.select(id_col, key, F.inline(probe_at)).select(
        id_col, key, F.lit(None).cast("timestamp").alias(ts), "edge", F.col("at").alias("_at"), F.lit(0).alias("_call")
    )
    rows = calls.select(id_col, key, ts, F.lit(None).cast("string").alias("edge"), "_at", F.lit(1).alias("_call"))
    both = rows.unionByName(probes).withColumn("_bucket", F.floor(F.col("_at") / F.lit(bucket_seconds * _MICROS)))
    per_bucket = both.groupBy(key, "_bucket").agg(F.sum("_call").alias("_n"))
    # One row per (key, hour): a key's whole history is a few thousand rows here.
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(key, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(key, "_bucket").orderBy("_at", id_col)
    before = F.coalesce(F.sum("_call").over(Window.partitionBy(key, "_bucket").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    position = F.sum("_call").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    counted = both.join(offsets, [key, "_bucket"], "inner").select(
        id_col,
        key,
        ts,
        "edge",
        F.when(F.col("_call") == 1, F.col("_offset") + position).alias("_p"),
        F.when(F.col("_call") == 0, F.col("_offset") + before).alias("_b"),
    )
    return counted.groupBy(id_col, key).agg(
        F.max(ts).alias(ts),
        F.max("_p").alias("_pos"),
        *[F.max(F.when(F.col("edge") == name, F.col("_b"))).alias(name) for name in edges],
    )


def trailing_counts(
    log: DataFrame,
    *,
    key: str = "client",
    ts: str = "ts",
    windows: Sequence[int] = WINDOWS,
    id_col: str = "request_id",
    bucket_seconds: int = 3600,
) -> DataFrame:
    """``calls_<w>s``: the key's calls at instants ``t`` with ``ts - w <= t <= ts`` (both
    edges, the call itself and ties included), for every window ``w`` in seconds: the
    calls before ``ts + 1µs`` minus the calls before ``ts - w``."""
    edges = {"_upto": -1, **{f"_before_{w}": w * _MICROS for w in windows}}
    counts = calls_before(log, edges, key=key, ts=ts, id_col=id_col, bucket_seconds=bucket_seconds)
    return counts.select(
        id_col, key, ts, *[(F.col("_upto") - F.col(f"_before_{w}")).cast("bigint").alias(f"calls_{w}s") for w in windows]
    )


def quota_usage(log: DataFrame, quotas: Mapping[str, Mapping[int, int]] = DEFAULT_QUOTAS) -> DataFrame:
    """Trailing counts per call with the percentage of the minute and day quotas used;
    NULL where the client has no such quota."""
    counts = trailing_counts(log)
    pct_minute = F.lit(None).cast("double")
    pct_day = F.lit(None).cast("double")
    for client, limits in quotas.items():
        if 60 in limits:
            pct_minute = F.when(F.col("client") == client, F.col("calls_60s") / F.lit(float(limits[60])) * 100.0).otherwise(pct_minute)
        if 86400 in limits:
            pct_day = F.when(F.col("client") == client, F.col("calls_86400s") / F.lit(float(limits[86400])) * 100.0).otherwise(pct_day)
    return counts.select(
        "request_id",
        "client",
        *[F.col(f"calls_{s}s").cast("bigint").alias(f"calls_{s}s") for s in WINDOWS],
        pct_minute.alias("pct_minute"),
        pct_day.alias("pct_day"),
    )


def wait_needed(
    log: DataFrame,
    quotas: Mapping[str, Mapping[int, int]] = DEFAULT_QUOTAS,
    *,
    ts: str = "ts",
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Seconds a call would have had to wait: for every window whose quota the earlier
    calls (lower edge included) already fill, ``oldest + window - now``; the maximum over
    windows, 0 when no quota is full.

    The earlier calls of window ``s`` number ``before(ts) - before(ts - s)``, and the
    oldest of them is the call at position ``before(ts - s) + 1``; its time comes from a
    join on (client, position), a key that spreads evenly whatever the client."""
    windows = sorted({w for limits in quotas.values() for w in limits})
    edges = {"_now": 0, **{f"_before_{w}": w * _MICROS for w in windows}}
    counts = calls_before(log, edges, key="client", ts=ts, bucket_seconds=bucket_seconds)
    by_pos = counts.select("client", F.col("_pos"), F.unix_micros(F.col(ts)).alias("_t_at"))
    out = counts
    waits = []
    for w in windows:
        at = by_pos.select(
            "client", F.col("_pos").alias(f"_oldest_pos_{w}"), F.col("_t_at").alias(f"_oldest_{w}")
        )
        out = out.withColumn(f"_oldest_pos_{w}", F.col(f"_before_{w}") + F.lit(1)).join(
            at, ["client", f"_oldest_pos_{w}"], "left"
        )
        n_before = F.col("_now") - F.col(f"_before_{w}")
        limit = F.lit(None).cast("bigint")
        for client, limits in quotas.items():
            if w in limits:
                limit = F.when(F.col("client") == client, F.lit(limits[w])).otherwise(limit)
        now = F.unix_micros(F.col(ts))
        wait = F.when(n_before >= limit, (F.col(f"_oldest_{w}") + F.lit(w * _MICROS) - now) / F.lit(float(_MICROS)))
        waits.append(F.coalesce(wait, F.lit(0.0)))
    return out.select("request_id", "client", ts, F.greatest(*waits, F.lit(0.0)).alias("wait_s"))
