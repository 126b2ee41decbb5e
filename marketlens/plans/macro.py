"""Jobs over macroeconomic observations: revisions resolved, growth, statistics, trends,
resampling, coverage and series quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import ARRIVAL, keep_last
from marketlens.operators import quality as Q
from marketlens.operators import timeseries as T
from marketlens.sources.tables import read_table

SERIES = ["series_id"]
POINT = ["series_id", "date"]


def raw_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "macro_observations")


def latest_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One observation per series and date: the latest arrival, even if its value is NULL."""
    return keep_last(raw_observations(spark, tables_dir), POINT, ARRIVAL)


def _kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_observations(spark, tables_dir).select("series_id", "date", "value")


def growth_rate(spark: SparkSession, tables_dir: str, periods: int = 12, start: str | None = None, end: str | None = None) -> DataFrame:
    """Percent change over ``periods`` observations of every series. With inclusive date bounds,
    only observations within them are compared, so the first ``periods`` have no change."""
    rows = T.date_range(_kept(spark, tables_dir), "date", start=start, end=end)
    return T.growth_rate(rows, SERIES, "date", "value", periods=periods)


def macro_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: last, min, max, mean, deviation and percent change first to last."""
    return T.series_statistics(_kept(spark, tables_dir), SERIES, "date", "value", change="change_pct")


def linear_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares trend of each series against observation number, with fitted values."""
    return T.linear_trend(_kept(spark, tables_dir), SERIES, "date", "value").select(
        "series_id", "date", "x", "value", "slope", "intercept", "fitted"
    )


def series_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: observation count, first and last date and the last value."""
    return T.coverage(_kept(spark, tables_dir), SERIES, "date", "value")


def latest_observation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest observation of every series, with and without missing values."""
    return T.latest_observation(_kept(spark, tables_dir), SERIES, "date", "value")


def frequency_resample(spark: SparkSession, tables_dir: str, frequency: str = "m", method: str = "avg") -> DataFrame:
    """Every series downsampled to a coarser frequency."""
    return T.resample(_kept(spark, tables_dir), SERIES, "date", "value", frequency=frequency, method=method).select(
        "series_id", "period_start", "value"
    )


def series_as_map(spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Each series as one map from date text to value, latest arrival winning, within
    inclusive date bounds if given."""
    return T.as_map(T.date_range(_kept(spark, tables_dir), "date", start=start, end=end), SERIES, "date", "value")


def observation_range(
    spark: SparkSession,
    tables_dir: str,
    start: str | None = None,
    end: str | None = None,
    days: int | None = None,
    as_of: str = "2026-12-31",
) -> DataFrame:
    """Observations as landed, within inclusive date bounds or a trailing number of days."""
    rows = raw_observations(spark, tables_dir).select("series_id", "date", "value", "batch_id", "seq")
    return T.date_range(rows, "date", start=start, end=end, days=days, as_of=as_of)


def iqr_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series, values beyond 1.5 interquartile ranges from the exact quartiles."""
    return Q.iqr_outliers(_kept(spark, tables_dir), SERIES, "date", "value")


def iqr_outliers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outlier screen with approximate, mergeable quartiles for very long series."""
    return Q.iqr_outliers(_kept(spark, tables_dir), SERIES, "date", "value", approximate=True).select(
        "series_id", "n_outliers", "pct"
    )


def check_missing_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series share of missing values, when any are missing."""
    return Q.missing_rate(_kept(spark, tables_dir), SERIES, "value").select(
        "series_id", "missing_pct", "is_valid", "severity"
    )


def check_duplicate_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series, observations beyond the first for each date, as landed."""
    return Q.duplicate_times(raw_observations(spark, tables_dir), SERIES, "date").select(
        "series_id", "n_duplicates", "is_valid", "severity"
    )


def validate_time_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole-series quality suite of every macro series."""
    raw = raw_observations(spark, tables_dir)
    kept = keep_last(raw, POINT, ARRIVAL).select("series_id", "date", "value")
    return Q.time_series_suite(raw, kept, SERIES, "date", "value")


def macro_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value that each observation has had, with the time from which and until which it
    was the known one. Fetches that repeat the known value are passed over."""
    fetched = keep_last(read_table(spark, tables_dir, "macro_observations"), [*POINT, "fetch_datetime"], ("batch_id", "seq", "value"))
    arrivals = Window.partitionBy(*POINT).orderBy("fetch_datetime")
    repeats = (F.row_number().over(arrivals) > 1) & F.lag("value").over(arrivals).eqNullSafe(F.col("value"))
    versions = fetched.withColumn("_repeats", repeats).where("NOT _repeats")
    return versions.select(
        *POINT, F.row_number().over(arrivals).cast("long").alias("version"), "value",
        F.col("fetch_datetime").alias("valid_from"), F.lead("fetch_datetime").over(arrivals).alias("valid_to"),
    )
