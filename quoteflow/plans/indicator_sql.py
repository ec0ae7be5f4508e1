"""Reference SQL (DuckDB dialect) for the cleaned table, the indicators and the labels.

Each constant is a complete query over tables registered as views under their own names
(``quote_snapshots``, ``watchlist``). The tests run it in DuckDB and compare the result with
the Spark jobs; the SQL states what a job returns in the most direct form, one symbol-wide
window per indicator, with no blocking or other execution concern.
"""

from __future__ import annotations

# Cleaned rows: valid raw rows, typed, the best row per raw (symbol, quote time).
SILVER_CTE = """
typed AS (
    SELECT
        symbol,
        regularMarketTime AS raw_time,
        CASE WHEN regularMarketPrice < 0 THEN 0.0 ELSE regularMarketPrice END AS close,
        regularMarketOpen AS open,
        regularMarketDayHigh AS high,
        regularMarketDayLow AS low,
        regularMarketChangePercent AS change_pct,
        fiftyTwoWeekHigh AS high_52w,
        fiftyTwoWeekLow AS low_52w,
        fiftyDayAverage AS avg_50d,
        twoHundredDayAverage AS avg_200d,
        CASE WHEN isfinite(regularMarketVolume)
              AND round(regularMarketVolume) >= -9.223372036854775808e18
              AND round(regularMarketVolume) < 9.223372036854775807e18
             THEN CAST(round(regularMarketVolume) AS BIGINT) END AS volume,
        CASE WHEN isfinite(averageDailyVolume10Day)
              AND round(averageDailyVolume10Day) >= -9.223372036854775808e18
              AND round(averageDailyVolume10Day) < 9.223372036854775807e18
             THEN CAST(round(averageDailyVolume10Day) AS BIGINT) END AS avg_volume_10d,
        CASE WHEN isfinite(marketCap)
              AND round(marketCap) >= -9.223372036854775808e18
              AND round(marketCap) < 9.223372036854775807e18
             THEN CAST(round(marketCap) AS BIGINT) END AS market_cap,
        circulatingSupply AS circulating_supply,
        CASE WHEN regularMarketTime BETWEEN -62135596800 AND 253402300799
             THEN make_timestamp(regularMarketTime * 1000000) END AS event_ts
    FROM quote_snapshots
    WHERE symbol IS NOT NULL
      AND regularMarketTime IS NOT NULL
      AND regularMarketPrice > 0
      AND NOT isnan(regularMarketPrice)
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY symbol, raw_time
        ORDER BY volume DESC NULLS LAST, close DESC NULLS LAST, open DESC NULLS LAST,
                 high DESC NULLS LAST, low DESC NULLS LAST, change_pct DESC NULLS LAST,
                 high_52w DESC NULLS LAST, low_52w DESC NULLS LAST, avg_50d DESC NULLS LAST,
                 avg_200d DESC NULLS LAST, avg_volume_10d DESC NULLS LAST,
                 market_cap DESC NULLS LAST, circulating_supply DESC NULLS LAST) AS rn
    FROM typed
),
silver AS (
    SELECT symbol, close, open, high, low, change_pct, high_52w, low_52w, avg_50d, avg_200d,
           volume, avg_volume_10d, market_cap, circulating_supply, event_ts
    FROM ranked WHERE rn = 1
)"""

SILVER_ROWS_SQL = "WITH " + SILVER_CTE + "\nSELECT * FROM silver"

# Unrounded indicators per timed cleaned row; a non-finite intermediate becomes NULL.
INDICATORS_CTE = SILVER_CTE + """,
series AS (
    SELECT symbol, event_ts, CAST(event_ts AS DATE) AS event_date, close, high, low,
           CAST(volume AS DOUBLE) AS volume
    FROM silver WHERE event_ts IS NOT NULL
),
l0 AS (
    SELECT *,
        lag(close) OVER (PARTITION BY symbol ORDER BY event_ts) AS prev_close,
        row_number() OVER (PARTITION BY symbol ORDER BY event_ts) AS tick_index
    FROM series
),
l0b AS (
    SELECT *,
        CASE WHEN isfinite(close - prev_close) THEN close - prev_close END AS change,
        CASE WHEN isfinite(high - low) THEN high - low END AS tr1,
        CASE WHEN isfinite(abs(high - prev_close)) THEN abs(high - prev_close) END AS tr2,
        CASE WHEN isfinite(abs(low - prev_close)) THEN abs(low - prev_close) END AS tr3,
        CASE WHEN isfinite(close * volume) THEN close * volume END AS pv
    FROM l0
),
l1 AS (
    SELECT *,
        CASE WHEN change > 0 THEN change ELSE 0.0 END AS gain,
        CASE WHEN change < 0 THEN -change ELSE 0.0 END AS loss,
        CASE WHEN tr1 IS NOT NULL AND tr2 IS NOT NULL AND tr3 IS NOT NULL
             THEN greatest(tr1, tr2, tr3) END AS true_range,
        avg(close) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS sma_12_raw,
        avg(close) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sma_20_raw,
        avg(close) OVER (w ROWS BETWEEN 25 PRECEDING AND CURRENT ROW) AS sma_26_raw,
        avg(close) OVER (w ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) AS sma_200_raw,
        sum(CASE WHEN isfinite(close) THEN 0 ELSE 1 END)
            OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS bad_20,
        stddev_samp(CASE WHEN isfinite(close) THEN close END)
            OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sd_20_fin,
        covar_pop(tick_index, CASE WHEN isfinite(close) THEN close END)
            OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS cov_xc_fin,
        var_pop(tick_index) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS var_x,
        var_pop(CASE WHEN isfinite(close) THEN close END)
            OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS var_c_fin,
        avg(tick_index) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS mean_x,
        avg(volume) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS mean_vol,
        sum(pv) OVER (PARTITION BY symbol, event_date ORDER BY event_ts
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sum_pv,
        sum(volume) OVER (PARTITION BY symbol, event_date ORDER BY event_ts
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sum_v
    FROM l0b
    WINDOW w AS (PARTITION BY symbol ORDER BY event_ts)
),
l1b AS (
    SELECT *,
        CASE WHEN isfinite(sma_12_raw) THEN sma_12_raw END AS sma_12,
        CASE WHEN isfinite(sma_20_raw) THEN sma_20_raw END AS sma_20,
        CASE WHEN isfinite(sma_26_raw) THEN sma_26_raw END AS sma_26,
        CASE WHEN isfinite(sma_200_raw) THEN sma_200_raw END AS sma_200,
        CASE WHEN bad_20 = 0 THEN sd_20_fin END AS stddev_20,
        CASE WHEN bad_20 = 0 THEN cov_xc_fin END AS cov_xc,
        CASE WHEN bad_20 = 0 THEN var_c_fin END AS var_c
    FROM l1
),
l2 AS (
    SELECT *,
        CASE WHEN isfinite(sma_12 - sma_26) THEN sma_12 - sma_26 END AS macd,
        CASE WHEN isfinite(sum_pv / NULLIF(sum_v, 0)) THEN sum_pv / NULLIF(sum_v, 0) END AS vwap,
        avg(gain) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS avg_gain,
        avg(loss) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS avg_loss,
        avg(true_range) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS atr,
        sma_20 + 2 * stddev_20 AS upper,
        sma_20 - 2 * stddev_20 AS lower,
        cov_xc / NULLIF(var_x, 0) AS slope,
        CASE WHEN isfinite(cov_xc * cov_xc / NULLIF(var_x * var_c, 0))
             THEN least(cov_xc * cov_xc / NULLIF(var_x * var_c, 0), 1.0) END AS r2,
        CASE WHEN isfinite((close - sma_20) / NULLIF(stddev_20, 0))
             THEN (close - sma_20) / NULLIF(stddev_20, 0) END AS z_score,
        CASE WHEN isfinite(volume / NULLIF(mean_vol, 0)) THEN volume / NULLIF(mean_vol, 0) END
            AS relative_volume,
        CASE WHEN isfinite((close - sma_200) / NULLIF(sma_200, 0) * 100)
             THEN (close - sma_200) / NULLIF(sma_200, 0) * 100 END AS dist_ma200_pct,
        CASE WHEN close / NULLIF(prev_close, 0) > 0
              AND isfinite(ln(close / NULLIF(prev_close, 0)))
             THEN ln(close / NULLIF(prev_close, 0)) END AS log_return
    FROM l1b
    WINDOW w AS (PARTITION BY symbol ORDER BY event_ts)
),
l3 AS (
    SELECT *,
        avg(macd) OVER (PARTITION BY symbol ORDER BY event_ts
                        ROWS BETWEEN 8 PRECEDING AND CURRENT ROW) AS macd_signal,
        100 - 100 / (1 + coalesce(avg_gain / NULLIF(avg_loss, 0), 1.0)) AS rsi,
        CASE WHEN isfinite((upper - lower) / NULLIF(sma_20, 0))
             THEN (upper - lower) / NULLIF(sma_20, 0) END AS bandwidth,
        CASE WHEN isfinite(close - 2 * atr) THEN close - 2 * atr END AS stop_long,
        CASE WHEN isfinite(close + 2 * atr) THEN close + 2 * atr END AS stop_short,
        CASE WHEN isfinite(sma_20 - slope * mean_x) THEN sma_20 - slope * mean_x END AS intercept
    FROM l2
),
ind AS (
    SELECT *,
        CASE WHEN isfinite(macd - macd_signal) THEN macd - macd_signal END AS macd_hist,
        CASE WHEN isfinite(slope * (tick_index + 1) + intercept)
             THEN slope * (tick_index + 1) + intercept END AS projection,
        CASE WHEN r2 > 0.6 AND slope > 0 THEN 'Alta Forte'
             WHEN r2 > 0.6 AND slope < 0 THEN 'Baixa Forte'
             ELSE 'Consolidação' END AS regime
    FROM l3
),
labelled AS (
    SELECT *,
        CASE WHEN bandwidth < 0.05 THEN 'ALTA'
             WHEN rsi > 70 AND z_score > 2 THEN 'SOBRECOMPRA EXTREMA'
             WHEN rsi < 30 AND z_score < -2 THEN 'SOBREVENDA EXTREMA'
             WHEN (CASE WHEN abs(macd_hist) <= 1e-9 THEN 0 ELSE macd_hist END) > 0
              AND (CASE WHEN abs(slope) <= 1e-9 THEN 0 ELSE slope END) > 0
                 THEN 'COMPRA (Tendência)'
             WHEN (CASE WHEN abs(macd_hist) <= 1e-9 THEN 0 ELSE macd_hist END) < 0
              AND (CASE WHEN abs(slope) <= 1e-9 THEN 0 ELSE slope END) < 0
                 THEN 'VENDA (Tendência)'
             ELSE 'NEUTRO' END AS decision_signal,
        'Ativo ' || symbol
            || '. $' || CAST(CAST(round(round(TRY_CAST(CAST(close AS VARCHAR) AS DECIMAL(38, 18)), 14), 2) AS DECIMAL(38, 2)) AS VARCHAR)
            || '. RSI: ' || CAST(CAST(round(round(TRY_CAST(CAST(rsi AS VARCHAR) AS DECIMAL(38, 18)), 14), 0) AS DECIMAL(38, 0)) AS VARCHAR)
            || '. MACD Hist: ' || CAST(CAST(round(round(TRY_CAST(CAST(macd_hist AS VARCHAR) AS DECIMAL(38, 18)), 14), 2) AS DECIMAL(38, 2)) AS VARCHAR)
            || '. Volatilidade (ATR): ' || CAST(CAST(round(round(TRY_CAST(CAST(atr AS VARCHAR) AS DECIMAL(38, 18)), 14), 2) AS DECIMAL(38, 2)) AS VARCHAR)
            || '. Z-Score: ' || CAST(CAST(round(round(TRY_CAST(CAST(z_score AS VARCHAR) AS DECIMAL(38, 18)), 14), 2) AS DECIMAL(38, 2)) AS VARCHAR)
            || '. Tendência (Slope): ' || CAST(CAST(round(round(TRY_CAST(CAST(slope AS VARCHAR) AS DECIMAL(38, 18)), 14), 4) AS DECIMAL(38, 4)) AS VARCHAR)
            || '. O mercado está em ' || regime || '.' AS summary
    FROM ind
)"""


def _rounded(expr: str, digits: int) -> str:
    return f"CAST(round(round(TRY_CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 18)), 14), {digits}) AS DOUBLE)"


# The indicator table, measures rounded half away from zero.
GOLD_ROWS_SQL = "WITH " + INDICATORS_CTE + f"""
SELECT event_ts, symbol,
    {_rounded('close', 2)} AS price_close,
    {_rounded('vwap', 2)} AS price_vwap,
    {_rounded('dist_ma200_pct', 2)} AS dist_ma200_pct,
    {_rounded('rsi', 1)} AS alpha_rsi,
    {_rounded('macd', 4)} AS alpha_macd,
    {_rounded('macd_signal', 4)} AS alpha_macd_signal,
    {_rounded('macd_hist', 4)} AS alpha_macd_hist,
    {_rounded('slope', 4)} AS alpha_trend_slope,
    {_rounded('r2', 4)} AS alpha_trend_strength,
    {_rounded('atr', 2)} AS risk_atr,
    {_rounded('z_score', 2)} AS risk_z_score,
    {_rounded('bandwidth', 4)} AS risk_volatility_compression,
    {_rounded('stop_long', 2)} AS risk_stop_loss_long,
    {_rounded('stop_short', 2)} AS risk_stop_loss_short,
    {_rounded('log_return', 5)} AS ml_log_return,
    {_rounded('relative_volume', 2)} AS ml_relative_volume,
    {_rounded('projection', 2)} AS ml_proj_linear_t1,
    decision_signal,
    summary AS llm_summary
FROM labelled"""


def indicator_select_sql(select_list: str) -> str:
    """Reference SQL returning ``select_list`` from the labelled indicator rows."""
    return "WITH " + INDICATORS_CTE + f"\nSELECT {select_list} FROM labelled"


# The indicator table as a named CTE (``gold``), for queries built on top of it.
GOLD_CTE = INDICATORS_CTE + ",\ngold AS (\n" + GOLD_ROWS_SQL.split(INDICATORS_CTE, 1)[1] + "\n)"

# Indicator rows of the backfill range 2026-04-01..2026-04-07, as the full table holds them.
GOLD_DATE_SLICE_SQL = (
    "WITH " + GOLD_CTE + "\nSELECT * FROM gold "
    "WHERE CAST(event_ts AS DATE) BETWEEN DATE '2026-04-01' AND DATE '2026-04-07'"
)
