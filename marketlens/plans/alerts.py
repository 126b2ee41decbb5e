"""Jobs that watch prices as they land."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.alerts import price_drops
from marketlens.plans.common import work_dir
from marketlens.sources.tables import table_path
from marketlens.streaming.prices import follow_prices


def price_drop_alerts(spark: SparkSession, tables_dir: str, drop: float = 0.1, lake: str | None = None) -> DataFrame:
    """Every fall of a coin's price by ``drop`` or more below its high of 24 hours, and when the
    price recovered.

    Prices are read as a stream. The next call with the same folder ``lake`` reads only what has
    landed since. Alerts follow from all prices known by then, so a late or corrected price can
    add, move, join or remove them. By default each landing folder has a lake of its own
    below the work folder.
    """
    landing = table_path(tables_dir, "price_history")
    own = f"{work_dir(spark)}/marketlens/price_drop_alerts/{sha256(landing.encode()).hexdigest()[:16]}"
    # A glob path lets the file stream source watch a landed folder or a single file.
    points = follow_prices(spark, landing[:-1] + "[" + landing[-1] + "]", lake or own)
    return price_drops(points, ["coin_id", "vs_currency"], drop=drop)
