"""Price points read as a stream: every point that lands is appended to a table once.

Spark's file sink commits each micro-batch under the table, so a restart from the checkpoint
neither loses nor repeats points. Late and corrected prices are ordinary rows here; who reads
the table settles repeated points by their arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.columns import ARRIVAL, keep_last
from marketlens.sources.tables import SCHEMAS

POINT = ("coin_id", "vs_currency", "timestamp")


def follow_prices(spark: SparkSession, landing_path: str, out: str, *, max_files_per_trigger: int = 1000) -> DataFrame:
    """Append what has landed at ``landing_path`` since the last call to the table in ``out``, and
    return the latest known price of every point, without null prices."""
    columns = [*POINT, "price", *ARRIVAL]
    landed = spark.readStream.schema(SCHEMAS["price_history"]).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_path).select(*columns)
    writer = landed.writeStream.format("parquet").option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True)
    writer.start(f"{out}/points").awaitTermination()
    points = spark.read.schema(landed.schema).parquet(f"{out}/points")
    return keep_last(points, POINT, (*ARRIVAL, "price")).where("price IS NOT NULL")
