"""Column expressions shared by the operators."""

from marketlens.functions.columns import (
    ARRIVAL,
    PRICE_ARRIVAL,
    broadcast_if_small,
    drop_missing,
    keep_first,
    keep_last,
    nan_to_null,
    parse_instant,
    parse_plain_number,
    parse_ymd,
    safe_div,
    utc_date,
)

__all__ = [
    "ARRIVAL",
    "PRICE_ARRIVAL",
    "broadcast_if_small",
    "drop_missing",
    "keep_first",
    "keep_last",
    "nan_to_null",
    "parse_instant",
    "parse_plain_number",
    "parse_ymd",
    "safe_div",
    "utc_date",
]
