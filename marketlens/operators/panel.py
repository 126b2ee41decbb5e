"""Cross-series operators: calendars shared by several assets, wide panels, and pairwise
correlations of returns.

Pairs are formed per date from an explicit list of assets, by pivoting the returns of a
date into one row and exploding the ``a <= b`` pairs, so no self-join or cartesian product
is planned; the pair count is fixed by the asset list.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import safe_div


def common_calendar(closes: DataFrame, assets: Sequence[str], *, key: str = "asset", time: str = "date", value: str = "close") -> DataFrame:
    """Rows of the chosen assets on dates where every one of them has a non-null value.

    Input must be unique on ``(key, time)``.
    """
    chosen = closes.filter(F.col(key).isin(list(assets)))
    n = F.count(F.col(value)).over(Window.partitionBy(time))
    return chosen.withColumn("_n", n).filter(F.col("_n") == len(set(assets))).drop("_n")


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def pair_returns(returns: DataFrame, assets: Sequence[str], *, key: str = "asset", time: str = "date", ret: str = "ret") -> DataFrame:
    """``(time, asset_a, asset_b, ra, rb)`` for every pair ``a <= b`` (as text), diagonal
    included, on every date that has a return row."""
    names = sorted(set(assets))
    wide = returns.groupBy(time).pivot(key, names).agg(F.first(F.col(ret)))
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    cells = F.array(
        *[
            F.struct(F.lit(a).alias("asset_a"), F.lit(b).alias("asset_b"), _q(a).alias("ra"), _q(b).alias("rb"))
            for a, b in pairs
        ]
    )
    return wide.select(time, F.inline(cells))


def _corr(ra: Column, rb: Column) -> Column:
    return safe_div(F.covar_samp(ra, rb), F.stddev_samp(ra) * F.stddev_samp(rb))


def mirror_pairs(df: DataFrame) -> DataFrame:
    """Add ``(b, a)`` for every ``(a, b)`` with ``a != b``."""
    swapped = df.filter(F.col("asset_a") != F.col("asset_b")).select(
        *[
            F.col("asset_b").alias("asset_a") if c == "asset_a" else F.col("asset_a").alias("asset_b") if c == "asset_b" else F.col(c)
            for c in df.columns
        ]
    )
    return df.unionByName(swapped)


def correlation_matrix(pairs: DataFrame) -> DataFrame:
    """Pearson correlation per pair over the dates where both returns are present; NULL
    (never an error) when a deviation is 0 or fewer than two dates. Symmetric output."""
    both = F.col("ra").isNotNull() & F.col("rb").isNotNull()
    ra, rb = F.when(both, F.col("ra")), F.when(both, F.col("rb"))
    out = pairs.groupBy("asset_a", "asset_b").agg(_corr(ra, rb).alias("corr"), F.count_if(both).alias("n"))
    return mirror_pairs(out)


def rolling_correlation(pairs: DataFrame, *, window: int = 90, time: str = "date") -> DataFrame:
    """Correlation over the last ``window`` rows of each pair; a row only when all
    ``window`` rows are there with both returns present and both deviations non-zero."""
    w = Window.partitionBy("asset_a", "asset_b").orderBy(time).rowsBetween(-(window - 1), Window.currentRow)
    full = (
        (F.count(F.lit(1)).over(w) == window)
        & (F.count(F.col("ra")).over(w) == window)
        & (F.count(F.col("rb")).over(w) == window)
    )
    corr = safe_div(
        F.covar_samp("ra", "rb").over(w), F.stddev_samp("ra").over(w) * F.stddev_samp("rb").over(w)
    )
    out = pairs.withColumn("corr", F.when(full, corr)).filter(F.col("corr").isNotNull())
    return mirror_pairs(out.select(time, "asset_a", "asset_b", "corr"))


def outer_align(obs: DataFrame, ids: Sequence[str], *, key: str = "series_id", time: str = "date", value: str = "value") -> DataFrame:
    """One row per date on which any chosen series has a row, one column per series (in
    the given order), NULL where a series has no row; a series with no rows at all still
    gives an all-NULL column. The pivot values are explicit, so no extra job runs."""
    chosen = obs.filter(F.col(key).isin(list(ids)))
    wide = chosen.groupBy(time).pivot(key, list(ids)).agg(F.max(F.col(value)))
    return wide.select(time, *[_q(i).alias(i) for i in ids])


def long_panel(obs: DataFrame, names: Sequence[str], *, key: str = "series_name", time: str = "date", value: str = "value") -> DataFrame:
    """The panel in long form: one row per (date, name) for every date with a row of any
    chosen name and every chosen name, NULL where absent; the column set never depends
    on the data."""
    if not names:
        # No name chosen: no cell, but the same three columns.
        return obs.select(F.col(time), F.col(key).cast("string").alias(key), F.col(value).cast("double").alias(value)).limit(0)
    wide = outer_align(obs, names, key=key, time=time, value=value)
    return wide.unpivot([time], list(names), key, value)


def registry_table(spark: SparkSession, mapping: Mapping[str, str], key: str, value: str) -> DataFrame:
    return spark.createDataFrame(list(mapping.items()), f"{key} string, {value} string")


# Lake category of each series alias; every other alias belongs to ``markets``.
MACRO_CATEGORIES = {
    "interest_rates": ["fed_funds_rate", "10y_treasury", "2y_treasury"],
    "inflation": ["cpi", "core_cpi", "pce", "core_pce"],
    "employment": ["unemployment_rate", "nonfarm_payrolls"],
    "gdp": ["gdp", "real_gdp", "gdp_growth"],
}
DEFAULT_CATEGORY = "markets"


def macro_category(alias: str | Column, *, default: str = DEFAULT_CATEGORY) -> Column:
    """The lake category of a series alias (exact, case-sensitive)."""
    a = F.col(alias) if isinstance(alias, str) else alias
    out = F.lit(default)
    for category, names in reversed(list(MACRO_CATEGORIES.items())):
        out = F.when(a.isin(names), F.lit(category)).otherwise(out)
    return out
