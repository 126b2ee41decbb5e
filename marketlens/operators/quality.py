"""Data-quality checks. Each check reports on rows and never removes them.

Series checks return one row per series they fire for; record checks return one row per
record with ``is_valid`` and a severity (info, warning, error, critical).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEVERITIES = ("info", "warning", "error", "critical")


# ---------------------------------------------------------------- series checks


def missing_rate(df: DataFrame, keys: Sequence[str], value: str, *, max_pct: float = 10.0) -> DataFrame:
    """Share of NULL values per series; silent when nothing is missing. Under ``max_pct``
    is a passing warning, otherwise a failing error."""
    agg = df.groupBy(*keys).agg(
        F.count_if(F.col(value).isNull()).alias("_nulls"), F.count(F.lit(1)).alias("_rows")
    )
    pct = F.col("_nulls") / F.col("_rows") * F.lit(100.0)
    return (
        agg.filter(F.col("_nulls") > 0)
        .withColumn("missing_pct", pct)
        .withColumn("is_valid", F.col("missing_pct") < max_pct)
        .withColumn("severity", F.when(F.col("is_valid"), "warning").otherwise("error"))
        .drop("_nulls", "_rows")
    )


def duplicate_times(df: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """Rows beyond the first for each time, per series, as a failing warning; only series
    with duplicates give a row. Counts per (series, time) combine map-side first."""
    per_time = df.groupBy(*keys, time).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_time.groupBy(*keys)
        .agg(F.sum(F.col("_n") - 1).cast("bigint").alias("n_duplicates"))
        .filter(F.col("n_duplicates") > 0)
        .withColumn("is_valid", F.lit(False))
        .withColumn("severity", F.lit("warning"))
    )


def _iqr_flags(df: DataFrame, keys: Sequence[str], value: str, quartiles: DataFrame, multiplier: float) -> DataFrame:
    iqr = F.col("_q3") - F.col("_q1")
    low = F.col("_q1") - F.lit(multiplier) * iqr
    high = F.col("_q3") + F.lit(multiplier) * iqr
    v = F.col(value)
    return df.join(quartiles, list(keys), "inner").withColumn("_outlier", v.isNotNull() & ((v < low) | (v > high)))


def iqr_outliers(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    *,
    multiplier: float = 1.5,
    max_pct: float = 5.0,
    sample: int = 10,
    approximate: bool = False,
    accuracy: int = 10_000,
) -> DataFrame:
    """Values strictly beyond ``multiplier`` interquartile ranges from the quartiles.

    Exact quartiles interpolate linearly between order statistics at ``(n - 1) * p``;
    ``approximate`` uses mergeable quantile sketches instead (rank error about
    ``1 / accuracy``), for very long series. Both are grouped aggregates that combine
    map-side, joined back to the rows on the series key. Series with outliers give one
    row: their count, their share of all rows (nulls included), a pass under ``max_pct``,
    and the first ``sample`` outliers by time.
    """
    v = F.col(value)
    if approximate:
        q = F.percentile_approx(v, [0.25, 0.75], accuracy)
    else:
        q = F.percentile(v, F.array(F.lit(0.25), F.lit(0.75)))
    quartiles = (
        df.filter(v.isNotNull())
        .groupBy(*keys)
        .agg(q.alias("_q"))
        .select(*keys, F.col("_q")[0].cast("double").alias("_q1"), F.col("_q")[1].cast("double").alias("_q3"))
    )
    rows = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    flagged = _iqr_flags(df, keys, value, quartiles, multiplier)
    counts = (
        flagged.groupBy(*keys)
        .agg(F.count_if("_outlier").alias("n_outliers"))
        .filter(F.col("n_outliers") > 0)
        .join(rows, list(keys), "inner")
        .withColumn("pct", F.col("n_outliers") / F.col("_rows") * F.lit(100.0))
        .drop("_rows")
    )
    if approximate:
        return counts
    # The first few outliers by time: a per-series top-k that Spark limits map-side.
    w = Window.partitionBy(*keys).orderBy(F.col(time).asc())
    first = (
        flagged.filter("_outlier")
        .withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") <= sample)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct(F.col("_rank"), v.alias("v")))).alias("_first"))
        .select(*keys, F.transform("_first", lambda e: e["v"]).alias("first_values"))
    )
    return (
        counts.join(first, list(keys), "left")
        .withColumn("is_valid", F.col("pct") < max_pct)
        .withColumn("severity", F.lit("warning"))
        .select(*keys, "n_outliers", "pct", "is_valid", "severity", "first_values")
    )


def arrival_order(
    df: DataFrame, keys: Sequence[str], time: str, *, batch: str = "batch_id", batch_order: Sequence[str] = ("fetch_datetime", "batch_id"), seq: str = "seq"
) -> DataFrame:
    """Whether time never decreases in arrival order, per series (info either way).

    Arrival order is batches in ``batch_order``, then ``seq`` inside a batch. The check
    runs in two levels so a series fetched very often never sits in one task: each
    (series, batch) is checked on its own and summarised by its first and last time, then
    the small table of batch summaries checks that each batch starts no earlier than every
    earlier batch ended. A NULL time fails.
    """
    w_in = Window.partitionBy(*keys, batch).orderBy(F.col(seq).asc(), F.col(time).asc())
    prev = F.lag(time).over(w_in)
    ok_row = F.col(time).isNotNull() & (prev.isNull() | (F.col(time) >= prev))
    first_row = F.row_number().over(w_in) == 1
    ok_row = F.when(first_row, F.col(time).isNotNull()).otherwise(ok_row)
    per_batch = (
        df.withColumn("_ok", ok_row)
        .groupBy(*keys, *dict.fromkeys(batch_order))
        .agg(
            F.bool_and("_ok").alias("_sorted"),
            F.min_by(F.col(time), F.struct(F.col(seq), F.col(time))).alias("_first"),
            F.max_by(F.col(time), F.struct(F.col(seq), F.col(time))).alias("_last"),
        )
    )
    w_b = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in batch_order])
    before = F.max("_last").over(w_b.rowsBetween(Window.unboundedPreceding, -1))
    chained = per_batch.withColumn("_chain", before.isNull() | (F.col("_first") >= before))
    return (
        chained.groupBy(*keys)
        .agg(F.bool_and(F.col("_sorted") & F.col("_chain")).alias("is_valid"))
        .withColumn("severity", F.lit("info"))
    )


def sorted_within(df: DataFrame, group: str, time: str, *, order: Sequence[str] = ("seq",)) -> DataFrame:
    """Whether ``time`` never decreases within each group in ``order``; a NULL fails."""
    w = Window.partitionBy(group).orderBy(*[F.col(c).asc() for c in order], F.col(time).asc())
    prev = F.lag(time).over(w)
    ok = F.col(time).isNotNull() & (prev.isNull() | (F.col(time) >= prev))
    first = F.row_number().over(w) == 1
    ok = F.when(first, F.col(time).isNotNull()).otherwise(ok)
    return (
        df.withColumn("_ok", ok)
        .groupBy(group)
        .agg(F.bool_and("_ok").alias("is_valid"))
        .withColumn("severity", F.lit("info"))
    )


def empty_input(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One failing error row when ``df`` has no rows at all, else nothing; a global count,
    so it never collects data to the driver."""
    return (
        df.agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") == 0)
        .select(
            *[F.lit(None).cast("string").alias(k) for k in keys],
            F.lit("empty").alias("rule"),
            F.lit(False).alias("is_valid"),
            F.lit("error").alias("severity"),
        )
    )


def time_series_suite(df_raw: DataFrame, df_kept: DataFrame, keys: Sequence[str], time: str, value: str) -> DataFrame:
    """Missing rate, duplicate times, outliers and arrival order per series, plus an
    error row for empty input. ``df_raw`` holds rows as landed, ``df_kept`` one row per
    (series, time)."""
    cols = [*keys, "rule", "is_valid", "severity"]
    parts = [
        missing_rate(df_kept, keys, value).withColumn("rule", F.lit("missing_rate")).select(*cols),
        duplicate_times(df_raw, keys, time).withColumn("rule", F.lit("duplicate_times")).select(*cols),
        iqr_outliers(df_kept, keys, time, value).withColumn("rule", F.lit("outliers")).select(*cols),
        arrival_order(df_raw, keys, time).withColumn("rule", F.lit("order")).select(*cols),
        empty_input(df_raw, keys).select(*cols),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- record checks


def result(is_valid: Column, severity_if_invalid: Column | str) -> Column:
    """A ``(is_valid, severity)`` struct: info when valid, else the given severity."""
    sev = F.lit(severity_if_invalid) if isinstance(severity_if_invalid, str) else severity_if_invalid
    return F.struct(is_valid.alias("is_valid"), F.when(is_valid, F.lit("info")).otherwise(sev).alias("severity"))


def validation_summary(results: DataFrame) -> DataFrame:
    """Total, passed, failed, success percentage and a count per severity; with no
    results the total is 0 and the rest NULL."""
    total = F.count(F.lit(1))
    agg = results.agg(
        total.alias("total"),
        F.count_if(F.col("is_valid")).alias("passed"),
        F.count_if(~F.col("is_valid")).alias("failed"),
        *[F.count_if(F.col("severity") == s).alias(s) for s in SEVERITIES],
    )
    empty = F.col("total") == 0
    return agg.select(
        "total",
        *[F.when(~empty, F.col(c)).alias(c) for c in ("passed", "failed")],
        F.when(~empty, F.col("passed") / F.col("total") * F.lit(100.0)).alias("success_pct"),
        *[F.when(~empty, F.col(s)).alias(s) for s in SEVERITIES],
    )


def gate(results: DataFrame) -> DataFrame:
    """One row: failed errors, criticals and whether the gate passes (both zero)."""
    return results.agg(
        F.count_if((~F.col("is_valid")) & (F.col("severity") == "error")).alias("n_failed_errors"),
        F.count_if(F.col("severity") == "critical").alias("n_critical"),
    ).withColumn("gate_passed", (F.col("n_failed_errors") == 0) & (F.col("n_critical") == 0))
