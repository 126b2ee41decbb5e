"""Landed API payloads to typed tables.

Each landed row holds one raw response. A payload landed twice carries the same
``batch_id``, so every reader first keeps one row per ``batch_id`` (map-side, before any
parsing). Parsing happens once per payload with ``try_parse_json``; bad payloads never
stop the rest, they are classified by ``triage`` and set aside.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import json as J
from marketlens.functions.columns import instant_of_millis, parse_instant, parse_plain_number, parse_ymd

SNAPSHOT_SOURCE = "coingecko_api"

# The array that carries the records of each kind of payload.
MAIN_ARRAY = {
    "series_observations": "observations",
    "market_chart": "prices",
    "series": "seriess",
    "category_children": "categories",
    "release_dates": "release_dates",
}


def distinct_payloads(landed: DataFrame, kinds: Sequence[str] | None = None) -> DataFrame:
    """One row per ``batch_id`` (copies landed twice collapse), optionally of some kinds.

    On a stream the copies are kept: deduplicating them would need state that grows
    without bound, and a copy only yields rows equal to the first copy's, which the
    keep-last read of the table collapses."""
    if kinds is not None:
        landed = landed.filter(F.col("kind").isin(list(kinds)))
    return landed if landed.isStreaming else landed.dropDuplicates(["batch_id"])


def with_json(payloads: DataFrame) -> DataFrame:
    return payloads.withColumn("v", J.parse("payload"))


def triage(landed: DataFrame) -> DataFrame:
    """Status of every payload: ``failed`` (an object with ``error_code``, or not JSON),
    ``empty`` (an empty array, or an object whose main array is absent or empty) or ``ok``.

    A failed object's message is its ``error_message`` or ``Unknown error``; invalid JSON
    has no message.
    """
    p = with_json(distinct_payloads(landed))
    v = F.col("v")
    invalid = v.isNull()
    errored = J.has_key(v, "$.error_code")
    top_array = J.as_array(v)
    main = F.lit(None).cast("array<variant>")
    has_main = F.lit(False)
    for kind, key in MAIN_ARRAY.items():
        main = F.when(F.col("kind") == kind, J.as_array(v, f"$.{key}")).otherwise(main)
        has_main = has_main | (F.col("kind") == kind)
    is_object = J.as_object(v).isNotNull()
    empty = (top_array.isNotNull() & (F.size(top_array) == 0)) | (
        is_object & has_main & (main.isNull() | (F.size(main) == 0))
    )
    status = F.when(invalid | errored, "failed").when(empty, "empty").otherwise("ok")
    message = F.when(invalid, F.lit(None).cast("string")).when(
        errored, F.coalesce(J.as_text(v, "$.error_message"), F.lit("Unknown error"))
    )
    return p.select(
        "batch_id",
        "fetch_datetime",
        "kind",
        "identifier",
        "vs_currency",
        status.alias("status"),
        F.when(errored, J.as_int(v, "$.error_code")).alias("error_code"),
        message.alias("message"),
    )


def market_records(landed: DataFrame) -> DataFrame:
    """``(batch_id, fetch_datetime, vs_currency, seq, r)``: one row per element of every
    market-list payload that is a JSON array, ``r`` the element as a VARIANT."""
    p = with_json(distinct_payloads(landed, ["markets"]))
    return p.select(
        "batch_id", "fetch_datetime", "vs_currency", F.posexplode(J.as_array("v")).alias("seq", "r")
    ).withColumn("seq", F.col("seq").cast("int"))


def market_snapshot(landed: DataFrame, *, source: str = SNAPSHOT_SOURCE) -> DataFrame:
    """Flat snapshot rows from market-list payloads; absent keys, JSON nulls and values
    of the wrong type become NULL, and so does an unparseable ``last_updated``."""
    r = F.col("r")
    return market_records(landed).select(
        "batch_id",
        "seq",
        F.col("fetch_datetime").alias("timestamp"),
        "vs_currency",
        J.as_string(r, "$.id").alias("coin_id"),
        J.as_string(r, "$.symbol").alias("symbol"),
        J.as_string(r, "$.name").alias("name"),
        J.as_double(r, "$.current_price").alias("current_price_usd"),
        J.as_double(r, "$.market_cap").alias("market_cap_usd"),
        J.as_int(r, "$.market_cap_rank").alias("market_cap_rank"),
        J.as_double(r, "$.total_volume").alias("total_volume_usd"),
        J.as_double(r, "$.price_change_percentage_24h").alias("price_change_24h_pct"),
        J.as_double(r, "$.price_change_percentage_7d_in_currency").alias("price_change_7d_pct"),
        parse_instant(J.as_string(r, "$.last_updated")).alias("last_updated"),
        F.lit(source).alias("data_source"),
        "fetch_datetime",
    )


# Fields of the market table and where a landed record has them, by type.
RECORD_FIELDS = {
    "string": ("symbol", "name"),
    "double": (
        "current_price", "market_cap", "total_volume", "high_24h", "low_24h", "price_change_24h", "price_change_percentage_24h",
        "price_change_percentage_7d_in_currency", "market_cap_change_24h", "market_cap_change_percentage_24h", "circulating_supply",
        "total_supply", "max_supply", "ath", "ath_change_percentage", "atl", "atl_change_percentage",
    ),
    "int": ("market_cap_rank",),
    "timestamp": ("ath_date", "atl_date", "last_updated"),
}
RENAMED = {
    "current_price": "current_price_usd",
    "market_cap": "market_cap_usd",
    "total_volume": "total_volume_usd",
    "price_change_percentage_24h": "price_change_24h_pct",
    "price_change_percentage_7d_in_currency": "price_change_7d_pct",
    "market_cap_change_percentage_24h": "market_cap_change_24h_pct",
    "ath_change_percentage": "ath_change_pct",
    "atl_change_percentage": "atl_change_pct",
}


def record_fields(r: str | Column = "r") -> dict[str, Column]:
    """Every field of a landed market record under the name it has in the market table. An
    absent key, a JSON null and a value of the wrong type give NULL."""
    read = {"string": J.as_string, "double": J.as_double, "int": J.as_int, "timestamp": lambda v, path: parse_instant(J.as_string(v, path))}
    return {RENAMED.get(name, name): read[kind](r, f"$.{name}") for kind, names in RECORD_FIELDS.items() for name in names}


def market_table_rows(landed: DataFrame, *, source: str = SNAPSHOT_SOURCE) -> DataFrame:
    """The records of all market lists with all fields, as the market table stores them."""
    return market_records(landed).select(
        "batch_id", "fetch_datetime", "vs_currency", "seq", F.col("fetch_datetime").alias("timestamp"), J.as_string("r", "$.id").alias("coin_id"),
        *(value.alias(name) for name, value in record_fields().items()), F.lit(source).alias("data_source"),
    )


def chart_payloads(landed: DataFrame) -> DataFrame:
    """Price-chart payloads with their three arrays and whether they line up."""
    p = with_json(distinct_payloads(landed, ["market_chart"]))
    v = F.col("v")
    prices, caps, vols = J.as_array(v, "$.prices"), J.as_array(v, "$.market_caps"), J.as_array(v, "$.total_volumes")
    aligned = (
        prices.isNotNull()
        & caps.isNotNull()
        & vols.isNotNull()
        & (F.size(prices) == F.size(caps))
        & (F.size(prices) == F.size(vols))
    )
    return p.select(
        "batch_id",
        "fetch_datetime",
        F.col("identifier").alias("coin_id"),
        "vs_currency",
        prices.alias("prices"),
        caps.alias("caps"),
        vols.alias("vols"),
        F.coalesce(aligned, F.lit(False)).alias("aligned"),
    )


def chart_rejects(charts: DataFrame) -> DataFrame:
    return charts.filter(~F.col("aligned")).select(
        "batch_id", "fetch_datetime", "coin_id", "vs_currency", F.lit("length mismatch").alias("reason")
    )


def chart_points(charts: DataFrame) -> DataFrame:
    """One row per position of every aligned chart: time from ``prices`` alone (epoch
    milliseconds, UTC), values zipped by position; JSON nulls stay NULL."""
    pts = charts.filter("aligned").select(
        "batch_id", "fetch_datetime", "coin_id", "vs_currency", "caps", "vols", F.posexplode("prices").alias("seq", "p")
    )
    i = F.col("seq")
    return pts.select(
        "batch_id",
        i.cast("int").alias("seq"),
        "coin_id",
        "vs_currency",
        instant_of_millis(J.as_double("p", "$[0]")).alias("timestamp"),
        J.as_double("p", "$[1]").alias("price"),
        J.as_double(F.get("caps", i), "$[1]").alias("market_cap"),
        J.as_double(F.get("vols", i), "$[1]").alias("total_volume"),
        "fetch_datetime",
    )


def price_history(landed: DataFrame) -> DataFrame:
    return chart_points(chart_payloads(landed))


def coin_detail(landed: DataFrame) -> DataFrame:
    """One row per coin document and quote currency found in any of its price, market cap
    or volume maps; documents without ``market_data`` give nothing."""
    p = with_json(distinct_payloads(landed, ["coin"]))
    v = F.col("v")
    cp = J.as_object(v, "$.market_data.current_price")
    mc = J.as_object(v, "$.market_data.market_cap")
    tv = J.as_object(v, "$.market_data.total_volume")

    def keys(m: Column) -> Column:
        return F.coalesce(F.map_keys(m), F.array().cast("array<string>"))

    currencies = F.array_distinct(F.concat(keys(cp), keys(mc), keys(tv)))
    docs = p.filter(J.has_key(v, "$.market_data")).select(
        "batch_id",
        J.as_string(v, "$.id").alias("coin_id"),
        cp.alias("cp"),
        mc.alias("mc"),
        tv.alias("tv"),
        J.as_double(v, "$.market_data.price_change_percentage_24h").alias("change_24h_pct"),
        F.explode(currencies).alias("currency"),
    )
    cur = F.col("currency")
    return docs.select(
        "batch_id",
        "coin_id",
        "currency",
        J.as_double(F.element_at("cp", cur)).alias("price"),
        J.as_double(F.element_at("mc", cur)).alias("market_cap"),
        J.as_double(F.element_at("tv", cur)).alias("total_volume"),
        "change_24h_pct",
    )


def observation_elements(landed: DataFrame) -> DataFrame:
    """``(batch_id, fetch_datetime, series_id, seq, o)`` for every element of every
    observation payload without ``error_code``."""
    p = with_json(distinct_payloads(landed, ["series_observations"]))
    v = F.col("v")
    return (
        p.filter(~J.has_key(v, "$.error_code"))
        .select(
            "batch_id",
            "fetch_datetime",
            F.col("identifier").alias("series_id"),
            F.posexplode(J.as_array(v, "$.observations")).alias("seq", "o"),
        )
        .withColumn("seq", F.col("seq").cast("int"))
    )


def macro_observations(landed: DataFrame) -> DataFrame:
    """Typed ``(series_id, date, value)`` rows; a value of '.', '' or not a plain decimal
    number is NULL and an impossible date is NULL, and such rows stay."""
    o = F.col("o")
    return observation_elements(landed).select(
        "batch_id",
        "seq",
        "series_id",
        parse_ymd(J.as_string(o, "$.date")).alias("date"),
        parse_plain_number(J.as_text(o, "$.value")).alias("value"),
        "fetch_datetime",
    )


def category_children(landed: DataFrame, parent: int = 0) -> DataFrame:
    """Direct children of ``parent`` (0 is the root) over all category payloads; when a
    child appears in several payloads the latest fetch names it. Not recursive."""
    p = with_json(distinct_payloads(landed, ["category_children"]))
    cats = p.select("batch_id", "fetch_datetime", F.explode(J.as_array("v", "$.categories")).alias("c"))
    c = F.col("c")
    rows = cats.select(
        J.as_long(c, "$.id").alias("id"),
        J.as_string(c, "$.name").alias("name"),
        J.as_long(c, "$.parent_id").alias("parent_id"),
        "fetch_datetime",
        "batch_id",
    ).filter((F.col("parent_id") == parent) & F.col("id").isNotNull())
    latest = F.max_by(F.struct("name", "parent_id"), F.struct("fetch_datetime", "batch_id"))
    return rows.groupBy("id").agg(latest.alias("l")).select("id", "l.name", "l.parent_id")


def release_dates(landed: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Distinct ``(release_id, date)`` of release-date payloads within inclusive bounds;
    elements with an unparseable date are dropped."""
    p = with_json(distinct_payloads(landed, ["release_dates"]))
    rd = p.select(F.explode(J.as_array("v", "$.release_dates")).alias("e"))
    e = F.col("e")
    rows = rd.select(
        J.as_long(e, "$.release_id").alias("release_id"), parse_ymd(J.as_string(e, "$.date")).alias("date")
    ).filter(F.col("date").isNotNull())
    if start is not None:
        rows = rows.filter(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        rows = rows.filter(F.col("date") <= F.lit(end).cast("date"))
    return rows.distinct()


def series_catalog(landed: DataFrame) -> DataFrame:
    """Catalog records from series payloads (key ``seriess``), latest fetch per id."""
    p = with_json(distinct_payloads(landed, ["series"]))
    s = p.select("fetch_datetime", "batch_id", F.explode(J.as_array("v", "$.seriess")).alias("s"))
    c = F.col("s")
    rows = s.select(
        J.as_string(c, "$.id").alias("series_id"),
        J.as_string(c, "$.title").alias("title"),
        J.as_string(c, "$.units").alias("units"),
        J.as_string(c, "$.frequency").alias("frequency"),
        J.as_string(c, "$.last_updated").alias("last_updated"),
        J.as_int(c, "$.popularity").alias("popularity"),
        "fetch_datetime",
        "batch_id",
    ).filter(F.col("series_id").isNotNull())
    latest = F.max_by(
        F.struct("title", "units", "frequency", "last_updated", "popularity"), F.struct("fetch_datetime", "batch_id")
    )
    return rows.groupBy("series_id").agg(latest.alias("l")).select("series_id", "l.*")
