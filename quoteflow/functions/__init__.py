"""Column-level building blocks shared by every transform."""

from quoteflow.functions.expressions import (
    epoch_seconds_to_ts,
    finite,
    fixed_decimals_text,
    floor_at_zero,
    is_plain_decimal,
    round_half_away,
    round_to_bigint,
    safe_div,
    strict_greatest,
    utc_date,
)

__all__ = [
    "epoch_seconds_to_ts",
    "finite",
    "fixed_decimals_text",
    "floor_at_zero",
    "is_plain_decimal",
    "round_half_away",
    "round_to_bigint",
    "safe_div",
    "strict_greatest",
    "utc_date",
]
