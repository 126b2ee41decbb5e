"""Window operators for series too long to sit in one task.

A plain window ``partitionBy(series).orderBy(time)`` sends every row of a series to one
task. When one series can hold a large share of all rows (a heavily traded coin sampled
every few minutes for years), that task becomes the whole job. Here a series is cut by a
time bucket (a UTC day by default) and every window runs per (series, bucket):

* a table with one row per (series, bucket) summarises each bucket (row count, peak, last
  known value, last value); windows over that table give each bucket what came before it
  (rows in earlier buckets, the earlier peak, the value known before it), and one join
  brings that context back to the rows;
* inside a bucket, positions, running peaks, forward fills and one-row lags combine the
  bucket's own running value with that context;
* frames over the previous ``n`` rows cut the series into chunks of ``chunk_rows``
  positions and copy the last ``n - 1`` rows of every chunk into the next one as context;
* a lag of more than one row joins each row to the row ``k`` positions earlier on
  ``(series, position)``, a key with no skew at all.

No task holds more than one bucket (or one chunk) of a series, whatever the skew, and
all results equal the plain windows exactly; tests compare the two on random series.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POS = "_pos"
DAY_MICROS = 86_400_000_000
YEAR_MICROS = 366 * DAY_MICROS
_CONTEXT = ("_bucket", "_offset", "_peak_before", "_known_before", "_last_before")


def time_bucket(time: str, bucket_micros: int = DAY_MICROS) -> Column:
    """Bucket number of an instant or a date: whole ``bucket_micros`` since the epoch.
    Buckets only need to cut a series into ordered pieces, so a date may be taken at
    midnight in the session time zone."""
    return F.floor(F.unix_micros(F.col(time).cast("timestamp")) / F.lit(bucket_micros))


def with_context(
    df: DataFrame, keys: Sequence[str], time: str, value: str | None = None, *, bucket: Column | None = None
) -> DataFrame:
    """Rows tagged with their ``_bucket`` and what precedes the bucket in the series:
    ``_offset`` (rows in earlier buckets) and, for ``value``, ``_peak_before`` (the
    maximum), ``_known_before`` (the last non-null value) and ``_last_before`` (the value
    of the row just before the bucket). Input must be unique on ``(keys, time)``."""
    if "_bucket" in df.columns:
        return df
    b = df.withColumn("_bucket", bucket if bucket is not None else time_bucket(time))
    aggs = [F.count(F.lit(1)).alias("_n")]
    if value is not None:
        v, t = F.col(value), F.col(time)
        aggs += [
            F.max(v).alias("_peak"),
            F.max_by(v, F.when(v.isNotNull(), t)).alias("_known"),
            F.max_by(v, t).alias("_last"),
        ]
    per_bucket = b.groupBy(*keys, "_bucket").agg(*aggs)
    # One row per (series, bucket): even the longest series has only as many rows here
    # as it spans buckets.
    order = Window.partitionBy(*keys).orderBy("_bucket")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    ctx = [F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")]
    if value is not None:
        ctx += [
            F.max("_peak").over(before).alias("_peak_before"),
            F.last("_known", ignorenulls=True).over(before).alias("_known_before"),
            F.lag("_last", 1).over(order).alias("_last_before"),
        ]
    else:
        ctx += [F.lit(None).alias(c) for c in _CONTEXT[2:]]
    # A null-safe condition adds no inferred not-null filter to either side, so both sides
    # keep the same input plan and Spark reuses its shuffle instead of computing it twice.
    right = per_bucket.select(*[F.col(k).alias(f"_r_{k}") for k in keys], F.col("_bucket").alias("_r_bucket"), *ctx)
    cond = [b[k].eqNullSafe(right[f"_r_{k}"]) for k in keys] + [b["_bucket"].eqNullSafe(right["_r_bucket"])]
    return b.join(right, cond, "inner").drop(*[f"_r_{k}" for k in keys], "_r_bucket")


def drop_context(df: DataFrame) -> DataFrame:
    return df.drop(*_CONTEXT)


def _inside(keys: Sequence[str], time: str):
    return Window.partitionBy(*keys, "_bucket").orderBy(F.col(time).asc())


def _running(keys: Sequence[str], time: str):
    return _inside(keys, time).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def position(keys: Sequence[str], time: str) -> Column:
    """1-based position of the row in its series (needs ``with_context``)."""
    return F.col("_offset") + F.row_number().over(_inside(keys, time))


def running_max(keys: Sequence[str], time: str, value: str) -> Column:
    """Maximum of ``value`` from the series' first row up to the row."""
    return F.greatest(F.col("_peak_before"), F.max(F.col(value)).over(_running(keys, time)))


def forward_fill(keys: Sequence[str], time: str, value: str) -> Column:
    """Last non-null ``value`` up to and including the row."""
    return F.coalesce(F.last(F.col(value), ignorenulls=True).over(_running(keys, time)), F.col("_known_before"))


def previous(keys: Sequence[str], time: str, of: str, *, first_in_bucket: Column) -> Column:
    """``of`` on the previous row of the series; ``first_in_bucket`` gives it for the
    first row of a bucket, whose previous row lies in an earlier bucket."""
    w = _inside(keys, time)
    return F.when(F.row_number().over(w) == 1, first_in_bucket).otherwise(F.lag(F.col(of), 1).over(w))


def positions(df: DataFrame, keys: Sequence[str], time: str, *, bucket: Column | None = None) -> DataFrame:
    """``_pos``: the 1-based position of each row in its series by ``time``."""
    if POS in df.columns:
        return df
    return drop_context(with_context(df, keys, time, bucket=bucket).withColumn(POS, position(keys, time)))


def lag(df: DataFrame, keys: Sequence[str], value: str, *, periods: int, out: str) -> DataFrame:
    """``value`` of the row ``periods`` positions earlier in the series (needs ``_pos``)."""
    earlier = df.select(*keys, (F.col(POS) + F.lit(periods)).alias(POS), F.col(value).alias(out))
    return df.join(earlier, [*keys, POS], "left")


def _chunk(chunk_rows: int) -> Column:
    return F.floor((F.col(POS) - F.lit(1)) / F.lit(chunk_rows))


def rolling(
    df: DataFrame,
    keys: Sequence[str],
    *,
    window: int,
    chunk_rows: int,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Aggregates over the last ``window`` rows of each row's series (needs ``_pos``).

    The last ``window - 1`` rows of every chunk are copied into the next chunk as context,
    so each frame is complete inside one chunk; the copies are dropped afterwards. The
    data grow by ``(window - 1) / chunk_rows``.
    """
    if window > chunk_rows:
        raise ValueError(f"window {window} is longer than a chunk of {chunk_rows} rows")
    chunk = _chunk(chunk_rows)
    own = df.withColumn("_chunk", chunk).withColumn("_own", F.lit(True))
    offset = (F.col(POS) - F.lit(1)) - chunk * F.lit(chunk_rows)
    context = (
        df.filter(offset >= F.lit(chunk_rows - (window - 1)))
        .withColumn("_chunk", chunk + F.lit(1))
        .withColumn("_own", F.lit(False))
    )
    frame = Window.partitionBy(*keys, "_chunk").orderBy(POS).rowsBetween(-(window - 1), Window.currentRow)
    both = own.unionByName(context) if window > 1 else own
    cols = [agg.over(frame).alias(name) for name, agg in aggregates.items()]
    return both.select("*", *cols).filter("_own").drop("_chunk", "_own")
