"""Reference SQL (DuckDB dialect) for the monitoring and alerting reports."""

from __future__ import annotations

from quoteflow.plans.indicator_sql import GOLD_CTE, SILVER_CTE

LATEST_INDICATORS_SQL = "WITH " + GOLD_CTE + """
SELECT * FROM gold QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY event_ts DESC) = 1"""

SIGNAL_CHANGES_SQL = "WITH " + GOLD_CTE + """
SELECT symbol, event_ts, previous_signal, decision_signal, price_close FROM (
    SELECT symbol, event_ts, decision_signal, price_close,
        lag(decision_signal) OVER (PARTITION BY symbol ORDER BY event_ts) AS previous_signal
    FROM gold
) WHERE previous_signal IS DISTINCT FROM decision_signal"""

SIGNAL_COUNTS_SQL = "WITH " + GOLD_CTE + """
SELECT symbol, CAST(event_ts AS DATE) AS event_date, decision_signal, count(*) AS ticks
FROM gold GROUP BY ALL"""

ACTIVE_SIGNAL_BOARD_SQL = "WITH " + GOLD_CTE + """,
latest AS (
    SELECT * FROM gold
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY event_ts DESC) = 1
)
SELECT w.symbol, w.display_name, l.event_ts, l.price_close, l.alpha_rsi, l.decision_signal,
    l.llm_summary
FROM watchlist w JOIN latest l ON w.symbol = l.symbol
WHERE w.active"""

GOLDEN_DEATH_CROSS_SQL = "WITH " + SILVER_CTE + """,
rows AS (
    SELECT symbol, event_ts, avg_50d, avg_200d, avg_50d - avg_200d AS diff,
        lag(avg_50d - avg_200d) OVER (PARTITION BY symbol ORDER BY event_ts) AS prev_diff
    FROM silver
    WHERE event_ts IS NOT NULL AND avg_50d IS NOT NULL AND avg_200d IS NOT NULL
)
SELECT symbol, event_ts,
    CASE WHEN prev_diff <= 0 AND diff > 0 THEN 'GOLDEN'
         WHEN prev_diff >= 0 AND diff < 0 THEN 'DEATH' END AS "cross",
    avg_50d, avg_200d
FROM rows
WHERE (prev_diff <= 0 AND diff > 0) OR (prev_diff >= 0 AND diff < 0)"""

INGEST_COVERAGE_SQL = "WITH " + SILVER_CTE + """,
raw AS (SELECT symbol, count(*) AS raw_rows FROM quote_snapshots GROUP BY symbol),
ticks AS (
    SELECT s.symbol, s.event_ts, w.poll_seconds,
        lag(s.event_ts) OVER (PARTITION BY s.symbol ORDER BY s.event_ts) AS prev_ts
    FROM silver s JOIN watchlist w ON s.symbol = w.symbol
    WHERE s.event_ts IS NOT NULL
),
per_symbol AS (
    SELECT symbol, count(*) AS ticks, min(event_ts) AS first_event_ts,
        max(event_ts) AS last_event_ts,
        count(*) FILTER (WHERE epoch(event_ts) - epoch(prev_ts) > 2 * poll_seconds) AS long_gaps
    FROM ticks GROUP BY symbol
)
SELECT w.symbol, w.active, coalesce(r.raw_rows, 0) AS raw_rows, coalesce(p.ticks, 0) AS ticks,
    p.first_event_ts, p.last_event_ts, coalesce(p.long_gaps, 0) AS long_gaps
FROM watchlist w
LEFT JOIN raw r ON r.symbol = w.symbol
LEFT JOIN per_symbol p ON p.symbol = w.symbol"""

SYMBOL_ALIAS_REPORT_SQL = """
WITH per_symbol AS (
    SELECT symbol, count(*) AS raw_rows,
        count(*) FILTER (WHERE regularMarketTime IS NOT NULL AND regularMarketPrice > 0
                         AND NOT isnan(regularMarketPrice)) AS valid_rows
    FROM quote_snapshots WHERE symbol IS NOT NULL GROUP BY symbol
)
SELECT p.symbol AS raw_symbol, w.symbol AS watched_symbol, p.raw_rows, p.valid_rows
FROM per_symbol p
JOIN watchlist w ON replace(upper(trim(p.symbol)), '/', '-') = w.symbol
WHERE p.symbol <> w.symbol"""

LATE_ARRIVAL_PROFILE_SQL = """
WITH timed AS (
    SELECT symbol, CAST(make_timestamp(regularMarketTime * 1000000) AS DATE) AS event_date,
        epoch_us(ingest_ts) - regularMarketTime * 1000000 AS late_us
    FROM quote_snapshots
    WHERE symbol IS NOT NULL AND regularMarketTime IS NOT NULL AND regularMarketPrice > 0
      AND NOT isnan(regularMarketPrice)
      AND regularMarketTime BETWEEN -62135596800 AND 253402300799
)
SELECT symbol, event_date, count(*) AS rows,
    count(*) FILTER (WHERE late_us > 3600000000) AS late_rows,
    max(late_us) / 1e6 AS max_lateness_seconds, avg(late_us) / 1e6 AS avg_lateness_seconds
FROM timed GROUP BY symbol, event_date"""

PRICE_BARS_SQL = "WITH " + SILVER_CTE + """,
ticks AS (
    SELECT symbol, event_ts, date_trunc('hour', event_ts) AS bar_start, volume,
        CASE WHEN isfinite(close) THEN close END AS price
    FROM silver WHERE event_ts IS NOT NULL
),
reached AS (
    SELECT a.symbol, a.bar_start,
        max(b.volume) AS so_far,
        max(b.volume) FILTER (WHERE b.event_ts < a.bar_start) AS before
    FROM (SELECT DISTINCT symbol, bar_start FROM ticks) a
    JOIN ticks b ON a.symbol = b.symbol AND CAST(a.bar_start AS DATE) = CAST(b.event_ts AS DATE)
        AND b.bar_start <= a.bar_start
    GROUP BY ALL
),
prices AS (
    SELECT symbol, bar_start,
        first(price ORDER BY event_ts) FILTER (WHERE price IS NOT NULL) AS open,
        max(price) AS high, min(price) AS low,
        last(price ORDER BY event_ts) FILTER (WHERE price IS NOT NULL) AS close,
        count(*) AS ticks
    FROM ticks GROUP BY ALL
)
SELECT symbol, bar_start, open, high, low, close, so_far - coalesce(before, 0) AS volume, ticks
FROM prices JOIN reached USING (symbol, bar_start)"""

RISK_REPORT_SQL = "WITH " + SILVER_CTE + """,
ticks AS (
    SELECT symbol, event_ts, close FROM silver WHERE event_ts IS NOT NULL AND isfinite(close)
),
coin AS (SELECT event_ts AS coin_ts, close AS price FROM ticks WHERE symbol = 'KVRX0-USD'),
priced AS (SELECT * FROM ticks ASOF LEFT JOIN coin ON event_ts >= coin_ts),
moves AS (
    SELECT symbol, event_ts, close / max(close) OVER w - 1 AS fall,
        ln(close / lag(close) OVER w) AS r, ln(price / lag(price) OVER w) AS b
    FROM priced WINDOW w AS (PARTITION BY symbol ORDER BY event_ts)
),
paired AS (
    SELECT *, CASE WHEN b IS NOT NULL THEN r END AS own, CASE WHEN r IS NOT NULL THEN b END AS market
    FROM moves
)
SELECT symbol, count(*) AS ticks, stddev_samp(r) AS volatility, min(fall) AS max_drawdown,
    CASE WHEN min(fall) < 0 THEN min({'fall': fall, 'ts': event_ts}).ts END AS trough_ts,
    CASE WHEN min(market) < max(market) THEN covar_samp(own, market) / var_samp(market) END AS beta,
    CASE WHEN min(market) < max(market) AND min(own) < max(own) THEN corr(own, market) END
        AS correlation
FROM paired GROUP BY symbol"""
