"""Reference SQL (DuckDB dialect) for the raw-row queries and the raw-table schema report."""

from __future__ import annotations

from quoteflow.plans.indicator_sql import SILVER_CTE


def _bigint(expr: str) -> str:
    return (
        f"CASE WHEN isfinite({expr}) AND round({expr}) >= -9.223372036854775808e18 "
        f"AND round({expr}) < 9.223372036854775807e18 THEN CAST(round({expr}) AS BIGINT) END"
    )


def _ts(expr: str) -> str:
    return (
        f"CASE WHEN {expr} BETWEEN -62135596800 AND 253402300799 "
        f"THEN make_timestamp({expr} * 1000000) END"
    )


# Every raw row typed and renamed, no filter.
SAFE_CAST_PROJECT_SQL = f"""
SELECT symbol,
    CASE WHEN regularMarketPrice < 0 THEN 0.0 ELSE regularMarketPrice END AS close,
    regularMarketOpen AS open, regularMarketDayHigh AS high, regularMarketDayLow AS low,
    regularMarketChangePercent AS change_pct, fiftyTwoWeekHigh AS high_52w,
    fiftyTwoWeekLow AS low_52w, fiftyDayAverage AS avg_50d, twoHundredDayAverage AS avg_200d,
    {_bigint('regularMarketVolume')} AS volume,
    {_bigint('averageDailyVolume10Day')} AS avg_volume_10d,
    {_bigint('marketCap')} AS market_cap,
    circulatingSupply AS circulating_supply,
    {_ts('regularMarketTime')} AS event_ts
FROM quote_snapshots"""

EPOCH_TO_TIMESTAMP_SQL = f"""
SELECT regularMarketTime, {_ts('regularMarketTime')} AS event_ts FROM quote_snapshots"""

_VALID = """symbol IS NOT NULL AND regularMarketTime IS NOT NULL
    AND regularMarketPrice > 0 AND NOT isnan(regularMarketPrice)"""

VALID_QUOTES_SQL = f"SELECT * FROM quote_snapshots WHERE {_VALID}"

DEDUP_MAX_VOLUME_SQL = f"""
SELECT symbol, regularMarketTime, regularMarketPrice, regularMarketOpen, regularMarketDayHigh,
    regularMarketDayLow, regularMarketChangePercent, fiftyTwoWeekHigh, fiftyTwoWeekLow,
    fiftyDayAverage, twoHundredDayAverage, regularMarketVolume, averageDailyVolume10Day,
    marketCap, circulatingSupply
FROM quote_snapshots
WHERE {_VALID}
QUALIFY row_number() OVER (
    PARTITION BY symbol, regularMarketTime
    ORDER BY {_bigint('regularMarketVolume')} DESC NULLS LAST,
        regularMarketPrice DESC NULLS LAST, regularMarketOpen DESC NULLS LAST,
        regularMarketDayHigh DESC NULLS LAST, regularMarketDayLow DESC NULLS LAST,
        regularMarketChangePercent DESC NULLS LAST, fiftyTwoWeekHigh DESC NULLS LAST,
        fiftyTwoWeekLow DESC NULLS LAST, fiftyDayAverage DESC NULLS LAST,
        twoHundredDayAverage DESC NULLS LAST, averageDailyVolume10Day DESC NULLS LAST,
        marketCap DESC NULLS LAST, circulatingSupply DESC NULLS LAST,
        regularMarketVolume DESC NULLS LAST) = 1"""

SERIES_BASE_SQL = "WITH " + SILVER_CTE + """
SELECT symbol, event_ts, CAST(event_ts AS DATE) AS event_date, close, high, low,
    CAST(volume AS DOUBLE) AS volume
FROM silver WHERE event_ts IS NOT NULL"""

SILVER_DROP_REPORT_SQL = "WITH " + SILVER_CTE + f""",
raw AS (
    SELECT symbol, count(*) AS raw_rows,
        count(*) FILTER (WHERE NOT coalesce({_VALID}, false)) AS invalid_rows
    FROM quote_snapshots GROUP BY symbol
),
kept AS (
    SELECT symbol, count(*) AS silver_rows,
        count(*) FILTER (WHERE event_ts IS NULL) AS untimed_rows
    FROM silver GROUP BY symbol
)
SELECT raw.symbol, raw_rows, invalid_rows,
    raw_rows - invalid_rows - coalesce(silver_rows, 0) AS superseded_rows,
    coalesce(silver_rows, 0) AS silver_rows, coalesce(untimed_rows, 0) AS untimed_rows
FROM raw LEFT JOIN kept ON raw.symbol IS NOT DISTINCT FROM kept.symbol"""

# Load type of every raw-table column, in table order.
SCHEMA_CONFORM_SQL = """
SELECT CAST(row_number() OVER () AS INTEGER) AS position, column_name,
    CASE
        WHEN column_type = 'VARCHAR' THEN 'STRING'
        WHEN column_type IN ('DOUBLE', 'FLOAT') THEN 'FLOAT'
        WHEN column_type IN ('BIGINT', 'INTEGER', 'SMALLINT', 'TINYINT', 'HUGEINT') THEN 'INTEGER'
        WHEN column_type = 'BOOLEAN' THEN 'BOOLEAN'
        WHEN column_type LIKE 'TIMESTAMP%' THEN 'TIMESTAMP'
        ELSE 'STRING'
    END AS load_type,
    'NULLABLE' AS mode
FROM (DESCRIBE quote_snapshots)"""
