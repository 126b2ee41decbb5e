"""Validation jobs over landed market records, landed observations and price batches.

Record checks run as one projection over the parsed payloads: each record yields an array
of check results that is filtered to the checks that apply and inlined, so the suites add
no shuffle beyond the payload dedupe.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import json as J
from marketlens.functions.columns import broadcast_if_small, instant_of_millis, parse_instant, parse_plain_number, parse_ymd
from marketlens.operators import quality as Q
from marketlens.plans.common import run_dir
from marketlens.sources import payloads as S
from marketlens.sources.tables import read_table

REQUIRED_CRYPTO = ("id", "symbol", "name", "current_price", "market_cap", "total_volume")
REQUIRED_MACRO = ("date", "value")
# Inclusive bounds of the numeric fields of a market record.
CRYPTO_RANGES = (
    ("current_price", 0.0, 1e6),
    ("market_cap", 0.0, 1e13),
    ("total_volume", 0.0, 1e12),
    ("price_change_percentage_24h", -100.0, 1000.0),
)
SEVEN_DAY_KEYS = ("price_change_percentage_7d", "price_change_percentage_7d_in_currency")
SEVEN_DAY_RANGE = (-100.0, 1000.0)
# Value bounds and the severity of a miss, by indicator type of a macro series.
MACRO_RANGES = {
    "inflation": (-20.0, 50.0, "warning"),
    "interest_rate": (-5.0, 25.0, "error"),
    "unemployment": (0.0, 30.0, "error"),
}
EARLIEST_TIMESTAMP = datetime(2009, 1, 1, tzinfo=timezone.utc)
DEFAULT_AS_OF = datetime(2027, 1, 1, tzinfo=timezone.utc)


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = S.market_records(read_table(spark, tables_dir, "landed_payloads"))
    return recs.withColumn("record_key", F.concat_ws(":", F.col("batch_id").cast("string"), F.col("seq").cast("string")))


def _elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    els = S.observation_elements(read_table(spark, tables_dir, "landed_payloads"))
    return els.withColumn("record_key", F.concat_ws(":", F.col("batch_id").cast("string"), F.col("seq").cast("string")))


# ------------------------------------------------------------ check expressions


def missing_keys(r: str | Column, required) -> Column:
    keys = F.coalesce(F.map_keys(J.as_object(r)), F.array().cast("array<string>"))
    return F.array_sort(F.array_except(F.array(*[F.lit(k) for k in required]), keys))


def required_result(r: str | Column, required) -> Column:
    ok = F.size(missing_keys(r, required)) == 0
    return Q.result(ok, "error")


def json_range_result(r: str | Column, path: str, low: float, high: float, severity: str = "error") -> Column:
    t = J.json_type(r, path)
    is_num = F.coalesce(J.is_number(r, path), F.lit(False))
    value = J.as_double(r, path)
    ok = is_num & (value >= low) & (value <= high)
    sev = F.when(is_num | (t == "VOID"), F.lit(severity)).otherwise(F.lit("error"))
    return Q.result(F.coalesce(ok, F.lit(False)), sev)


def instant_of(r: str | Column, path: str) -> Column:
    """A JSON number as epoch milliseconds, JSON text as an ISO-8601 instant (UTC when no
    offset), anything else NULL."""
    as_ms = instant_of_millis(J.as_double(r, path))
    return F.when(J.is_number(r, path), as_ms).otherwise(parse_instant(J.as_string(r, path)))


def timestamp_result(r: str | Column, path: str, as_of: datetime = DEFAULT_AS_OF) -> Column:
    ts = instant_of(r, path)
    # A number beyond all timestamps is still a number, and after or before the bounds.
    beyond = J.is_number(r, path) & ts.isNull()
    lo, hi = F.lit(EARLIEST_TIMESTAMP).cast("timestamp"), F.lit(as_of).cast("timestamp")
    return (
        F.when(beyond, Q.result(F.lit(False), "warning"))
        .when(ts.isNull(), Q.result(F.lit(False), "error"))
        .when((ts > hi) | (ts < lo), Q.result(F.lit(False), "warning"))
        .otherwise(Q.result(F.lit(True), "error"))
    )


def not_null_result(r: str | Column, path: str) -> Column:
    t = J.json_type(r, path)
    empty_text = (t == "STRING") & (J.as_string(r, path) == "")
    bad = t.isNull() | (t == "VOID") | F.coalesce(empty_text, F.lit(False))
    return Q.result(~bad, "error")


def date_result(o: str | Column, path: str = "$.date") -> Column:
    ok = parse_ymd(J.as_string(o, path)).isNotNull()
    return Q.result(F.coalesce(ok, F.lit(False)), "error")


def _flat(df: DataFrame, res: str = "res") -> DataFrame:
    return df.select("record_key", F.col(f"{res}.is_valid").alias("is_valid"), F.col(f"{res}.severity").alias("severity"))


# ------------------------------------------------------------ jobs


def check_required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each landed market record has the six required keys; a key holding null
    counts as present."""
    recs = _records(spark, tables_dir)
    missing = missing_keys("r", REQUIRED_CRYPTO)
    return recs.select(
        "record_key",
        (F.size(missing) == 0).alias("is_valid"),
        F.when(F.size(missing) == 0, "info").otherwise("error").alias("severity"),
        missing.alias("missing"),
    )


def check_numeric_range(
    spark: SparkSession,
    tables_dir: str,
    field: str = "current_price",
    low: float = 0.0,
    high: float = 1e6,
    severity: str = "error",
) -> DataFrame:
    """Inclusive range check of one numeric field of every market record that has it."""
    path = f"$.{field}"
    recs = _records(spark, tables_dir).filter(J.has_key("r", path))
    return _flat(recs.withColumn("res", json_range_result("r", path, low, high, severity)))


def check_timestamp(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Last-updated time of every market record: unparseable is an error, after ``as_of``
    or before 2009 a warning."""
    recs = _records(spark, tables_dir).filter(J.has_key("r", "$.last_updated"))
    return _flat(recs.withColumn("res", timestamp_result("r", "$.last_updated", as_of)))


def check_not_null(spark: SparkSession, tables_dir: str, field: str = "name") -> DataFrame:
    """Null or empty-string check of one field of every market record; spaces pass."""
    return _flat(_records(spark, tables_dir).withColumn("res", not_null_result("r", f"$.{field}")))


def check_date_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed observation's date text: a real YYYY-MM-DD date or an error."""
    els = _elements(spark, tables_dir).filter(J.has_key("o", "$.date"))
    return _flat(els.withColumn("res", date_result("o")))


def _check(rule: str, field: str | None, applies: Column, res: Column) -> Column:
    return F.struct(
        F.lit(rule).alias("rule"),
        F.lit(field).cast("string").alias("field_name"),
        applies.alias("applies"),
        res.getField("is_valid").alias("is_valid"),
        res.getField("severity").alias("severity"),
    )


def _inline_checks(df: DataFrame, checks: list[Column]) -> DataFrame:
    arr = F.filter(F.array(*checks), lambda c: c["applies"])
    return df.select("record_key", F.inline(arr)).select("record_key", "rule", "field_name", "is_valid", "severity")


def crypto_results(spark: SparkSession, tables_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The full crypto record suite, one row per check that applies."""
    r = F.col("r")
    checks = [_check("required_fields", None, F.lit(True), required_result(r, REQUIRED_CRYPTO))]
    for name, low, high in CRYPTO_RANGES:
        path = f"$.{name}"
        checks.append(_check("numeric_range", name, J.has_key(r, path), json_range_result(r, path, low, high)))
    first, second = (f"$.{k}" for k in SEVEN_DAY_KEYS)
    seven = F.when(J.has_key(r, first), json_range_result(r, first, *SEVEN_DAY_RANGE)).otherwise(
        json_range_result(r, second, *SEVEN_DAY_RANGE)
    )
    checks.append(_check("numeric_range", "price_change_percentage_7d", J.has_key(r, first) | J.has_key(r, second), seven))
    checks.append(_check("timestamp", "last_updated", J.has_key(r, "$.last_updated"), timestamp_result(r, "$.last_updated", as_of)))
    return _inline_checks(_records(spark, tables_dir), checks)


def _failures(r: Column, as_of: datetime) -> Column:
    """What rejects a market record: reason, message and offending value of every check that
    fails as an error, by reason."""

    def failure(fails: Column, reason: Column, message: Column, value: Column) -> Column:
        return F.when(fails, F.struct(reason.alias("reason"), message.alias("message"), value.alias("value")))

    def is_error(result: Column) -> Column:
        return ~result["is_valid"] & (result["severity"] == "error")

    def ranged(name: str, path: str, low: float, high: float) -> Column:
        message = f"{name} must be a number from {low:,.0f} to {high:,.0f}"
        return failure(J.has_key(r, path) & is_error(json_range_result(r, path, low, high)), F.lit(f"invalid:{name}"), F.lit(message), F.variant_get(r, path, "string"))

    checks = [ranged(name, f"$.{name}", low, high) for name, low, high in CRYPTO_RANGES]
    first, second = (ranged(SEVEN_DAY_KEYS[0], f"$.{key}", *SEVEN_DAY_RANGE) for key in SEVEN_DAY_KEYS)
    checks.append(F.when(J.has_key(r, f"$.{SEVEN_DAY_KEYS[0]}"), first).otherwise(second))
    path = "$.last_updated"
    unreadable = J.has_key(r, path) & is_error(timestamp_result(r, path, as_of))
    checks.append(failure(unreadable, F.lit("invalid:last_updated"), F.lit("last_updated must be an ISO-8601 time"), F.variant_get(r, path, "string")))
    absent = F.transform(missing_keys(r, REQUIRED_CRYPTO), lambda key: F.struct(
        F.concat(F.lit("missing:"), key).alias("reason"), F.concat(F.lit("the record has no "), key).alias("message"), F.lit(None).cast("string").alias("value")))
    return F.array_sort(F.concat(F.array_compact(F.array(*checks)), absent))


def split_records(spark: SparkSession, tables_dir: str, out: str, as_of: datetime = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """Write landed market records as two tables below ``out``, ``rejected=false`` and
    ``rejected=true``, and return both. Each record is checked once and is in exactly one.
    Both keep the record as it landed; rejected ones have their ``failures``."""
    judged = _records(spark, tables_dir).withColumn("failures", _failures(F.col("r"), as_of))
    rows = judged.select("batch_id", "fetch_datetime", "vs_currency", "seq", F.to_json("r").alias("record"), "failures", (F.size("failures") > 0).alias("rejected"))
    rows.write.mode("errorifexists").partitionBy("rejected").parquet(out)
    back = spark.read.schema(rows.schema).parquet(out)
    return back.where("NOT rejected").drop("failures", "rejected"), back.where("rejected").drop("rejected")


def record_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed market records that fail a check as an error, with the fields that failed, a
    message about each and the offending values; the others go to a clean table."""
    _, rejected = split_records(spark, tables_dir, run_dir(spark, "record_quarantine"))
    parts = {"reasons": "reason", "messages": "message", "invalid_values": "value"}
    return rejected.select("batch_id", "seq", *(F.col(f"failures.{part}").alias(name) for name, part in parts.items()))


def validate_crypto(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required keys, numeric ranges and last-updated time of every market record."""
    return crypto_results(spark, tables_dir)


def validate_macro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required keys, date format and a value range chosen by the series' indicator type."""
    reg = read_table(spark, tables_dir, "series_registry").select("series_id", "indicator_type")
    els = _elements(spark, tables_dir).join(broadcast_if_small(reg), "series_id", "left")
    o, itype = F.col("o"), F.col("indicator_type")
    has_value = J.has_key(o, "$.value")
    number = parse_plain_number(J.as_text(o, "$.value"))
    is_null = J.json_type(o, "$.value") == "VOID"
    checks = [
        _check("required_fields", None, F.lit(True), required_result(o, REQUIRED_MACRO)),
        _check("date_format", "date", J.has_key(o, "$.date"), date_result(o)),
    ]
    typed = F.lit(False)
    for kind, (low, high, sev) in MACRO_RANGES.items():
        ok = number.isNotNull() & (number >= low) & (number <= high)
        bad_sev = F.when(is_null | number.isNotNull(), F.lit(sev)).otherwise(F.lit("error"))
        checks.append(_check("numeric_range", "value", has_value & (itype == kind), Q.result(F.coalesce(ok, F.lit(False)), bad_sev)))
        typed = typed | F.coalesce(itype == kind, F.lit(False))
    checks.append(_check("not_null", "value", has_value & ~typed, not_null_result(o, "$.value")))
    return _inline_checks(els, checks)


def validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of the crypto validation results."""
    return Q.validation_summary(crypto_results(spark, tables_dir))


def strict_gate(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Store the crypto validation results, then decide whether the load may publish.

    With ``strict`` the job raises when any error fails or any critical appears, after
    the results are stored.
    """
    out = run_dir(spark, "strict_gate")
    results = crypto_results(spark, tables_dir)
    results.write.mode("errorifexists").parquet(f"{out}/validation_results")
    stored = spark.read.schema(results.schema).parquet(f"{out}/validation_results")
    verdict = Q.gate(stored)
    if strict:
        row = verdict.first()
        if not row["gate_passed"]:
            raise RuntimeError(
                f"validation gate failed: {row['n_failed_errors']} failed errors, {row['n_critical']} critical"
            )
    return verdict


def check_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each landed price batch's timestamps never decrease in arrival order."""
    ph = read_table(spark, tables_dir, "price_history").select("batch_id", "seq", "timestamp")
    return Q.sorted_within(ph, "batch_id", "timestamp", order=("seq",)).select("batch_id", "is_valid", "severity")
