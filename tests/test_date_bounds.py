"""Date bounds of macro jobs apply before values are compared."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketlens.plans import macro


def test_growth_rate_and_maps_see_only_the_range(spark, data_root):
    tables = f"{data_root}/sf0.001"
    bounds = macro.growth_rate(spark, tables).agg(F.percentile_approx(F.unix_date(F.col("date").cast("date")), [0.25, 0.75])).first()[0]
    start, end = (str(spark.range(1).select(F.date_from_unix_date(F.lit(day))).first()[0]) for day in bounds)
    rows = macro.growth_rate(spark, tables, periods=1, start=start, end=end).orderBy("series_id", "date").collect()
    assert rows and all(start <= str(r["date"]) <= end for r in rows)
    first = {r["series_id"]: r for r in reversed(rows)}
    assert all(r["growth"] is None for r in first.values())
    assert any(r["growth"] is not None for r in rows)
    maps = macro.series_as_map(spark, tables, start=start, end=end).collect()
    dates = [d for r in maps for v in r.asDict().values() if isinstance(v, dict) for d in v]
    assert dates and all(start <= d <= end for d in dates)
