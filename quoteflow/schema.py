"""Column names and types of the raw, cleaned and indicator layers."""

from __future__ import annotations

# The 15 quote fields the cleaned layer reads from a raw snapshot, with their raw types.
QUOTE_FIELDS: list[tuple[str, str]] = [
    ("symbol", "string"),
    ("regularMarketTime", "bigint"),
    ("regularMarketPrice", "double"),
    ("regularMarketOpen", "double"),
    ("regularMarketDayHigh", "double"),
    ("regularMarketDayLow", "double"),
    ("regularMarketChangePercent", "double"),
    ("fiftyTwoWeekHigh", "double"),
    ("fiftyTwoWeekLow", "double"),
    ("fiftyDayAverage", "double"),
    ("twoHundredDayAverage", "double"),
    ("regularMarketVolume", "double"),
    ("averageDailyVolume10Day", "double"),
    ("marketCap", "double"),
    ("circulatingSupply", "double"),
]
QUOTE_FIELD_NAMES = [n for n, _ in QUOTE_FIELDS]

# Every payload key the loader types, beyond the 15 quote fields, with its raw-table type.
# tags and venue hold nested JSON and are stored as JSON text.
PAYLOAD_EXTRA_FIELDS: list[tuple[str, str]] = [
    ("currency", "string"),
    ("quoteType", "string"),
    ("shortName", "string"),
    ("description", "string"),
    ("priceHint", "double"),
    ("maxSupply", "double"),
    ("tags", "json"),
    ("venue", "json"),
    ("tradeable", "boolean"),
]

# Cleaned-layer columns: (raw field, cleaned name, cleaned type).
SILVER_COLUMNS: list[tuple[str, str, str]] = [
    ("symbol", "symbol", "string"),
    ("regularMarketPrice", "close", "double"),
    ("regularMarketOpen", "open", "double"),
    ("regularMarketDayHigh", "high", "double"),
    ("regularMarketDayLow", "low", "double"),
    ("regularMarketChangePercent", "change_pct", "double"),
    ("fiftyTwoWeekHigh", "high_52w", "double"),
    ("fiftyTwoWeekLow", "low_52w", "double"),
    ("fiftyDayAverage", "avg_50d", "double"),
    ("twoHundredDayAverage", "avg_200d", "double"),
    ("regularMarketVolume", "volume", "bigint"),
    ("averageDailyVolume10Day", "avg_volume_10d", "bigint"),
    ("marketCap", "market_cap", "bigint"),
    ("circulatingSupply", "circulating_supply", "double"),
    ("regularMarketTime", "event_ts", "timestamp"),
]
SILVER_COLUMN_NAMES = [c for _, c, _ in SILVER_COLUMNS]

SILVER_DESCRIPTION = (
    "Cleaned market quotes, one row per symbol and quote time. Units: close, open, high, low, "
    "high_52w, low_52w, avg_50d and avg_200d in the quote currency; change_pct in percent; "
    "volume, avg_volume_10d and market_cap in currency units, whole; circulating_supply in units "
    "of the asset; event_ts in UTC."
)

# Indicator-layer measures and the decimals each is rounded to on output.
GOLD_MEASURES: list[tuple[str, int]] = [
    ("price_close", 2),
    ("price_vwap", 2),
    ("dist_ma200_pct", 2),
    ("alpha_rsi", 1),
    ("alpha_macd", 4),
    ("alpha_macd_signal", 4),
    ("alpha_macd_hist", 4),
    ("alpha_trend_slope", 4),
    ("alpha_trend_strength", 4),
    ("risk_atr", 2),
    ("risk_z_score", 2),
    ("risk_volatility_compression", 4),
    ("risk_stop_loss_long", 2),
    ("risk_stop_loss_short", 2),
    ("ml_log_return", 5),
    ("ml_relative_volume", 2),
    ("ml_proj_linear_t1", 2),
]
GOLD_COLUMN_NAMES = (
    ["event_ts", "symbol"] + [m for m, _ in GOLD_MEASURES] + ["decision_signal", "llm_summary"]
)

GOLD_DESCRIPTION = (
    "Per-symbol technical indicators on the cleaned quotes: VWAP, RSI, MACD, Bollinger bands, "
    "ATR, rolling regression, model features, a trading label and a text summary per tick."
)
