"""Every job that has reference SQL returns what the SQL returns, on clean and on odd data."""

from __future__ import annotations

import pytest

from quoteflow.operators.signals import GOLD_SOURCES
from quoteflow.plans import gold, indicator_sql, ingest, raw_sql, report_sql, reports, silver
from quoteflow.schema import GOLD_MEASURES
from tests.helpers import assert_matches_sql, duck, normalise

sel = indicator_sql.indicator_select_sql

RAW_JOBS = [
    (silver.safe_cast_project, raw_sql.SAFE_CAST_PROJECT_SQL),
    (silver.epoch_to_timestamp, raw_sql.EPOCH_TO_TIMESTAMP_SQL),
    (silver.valid_quote_filter, raw_sql.VALID_QUOTES_SQL),
    (silver.dedup_max_volume, raw_sql.DEDUP_MAX_VOLUME_SQL),
    (silver.series_base, raw_sql.SERIES_BASE_SQL),
    (silver.silver_drop_report, raw_sql.SILVER_DROP_REPORT_SQL),
    (silver.silver_rebuild, indicator_sql.SILVER_ROWS_SQL),
    (ingest.schema_conform, raw_sql.SCHEMA_CONFORM_SQL),
    (reports.ingest_coverage, report_sql.INGEST_COVERAGE_SQL),
    (reports.golden_death_cross, report_sql.GOLDEN_DEATH_CROSS_SQL),
    (reports.symbol_alias_report, report_sql.SYMBOL_ALIAS_REPORT_SQL),
    (reports.late_arrival_profile, report_sql.LATE_ARRIVAL_PROFILE_SQL),
    (reports.price_bars, report_sql.PRICE_BARS_SQL),
]

INDICATOR_JOBS = [
    (gold.prev_close, sel("symbol, event_ts, close, prev_close")),
    (gold.tick_index, sel("symbol, event_ts, tick_index")),
    (gold.sma, sel("symbol, event_ts, sma_12, sma_20, sma_26, sma_200")),
    (gold.rolling_stddev, sel("symbol, event_ts, stddev_20")),
    (gold.daily_vwap, sel("symbol, event_ts, vwap")),
    (gold.gain_loss, sel("symbol, event_ts, gain, loss")),
    (gold.rsi, sel("symbol, event_ts, rsi")),
    (gold.macd_line, sel("symbol, event_ts, macd")),
    (gold.macd_signal, sel("symbol, event_ts, macd, macd_signal")),
    (gold.macd_histogram, sel("symbol, event_ts, macd_hist")),
    (gold.bollinger_bands, sel("symbol, event_ts, sma_20 AS mid, upper, lower")),
    (gold.bollinger_bandwidth, sel("symbol, event_ts, bandwidth")),
    (gold.z_score, sel("symbol, event_ts, z_score AS z")),
    (gold.true_range, sel("symbol, event_ts, true_range")),
    (gold.atr, sel("symbol, event_ts, atr")),
    (gold.atr_stops, sel("symbol, event_ts, stop_long, stop_short")),
    (gold.trend_slope, sel("symbol, event_ts, slope")),
    (gold.trend_r2, sel("symbol, event_ts, r2")),
    (gold.trend_intercept, sel("symbol, event_ts, intercept")),
    (gold.linear_projection, sel("symbol, event_ts, projection")),
    (gold.relative_volume, sel("symbol, event_ts, relative_volume AS rvol")),
    (gold.ma_distance, sel("symbol, event_ts, dist_ma200_pct AS dist_pct")),
    (gold.log_return, sel("symbol, event_ts, log_return")),
    (gold.decision_signal, sel("symbol, event_ts, decision_signal")),
    (gold.trend_regime, sel("symbol, event_ts, regime")),
    (gold.text_summary, sel("symbol, event_ts, summary")),
]

REPORT_JOBS = [
    (gold.gold_date_slice, indicator_sql.GOLD_DATE_SLICE_SQL),
    (reports.latest_indicators, report_sql.LATEST_INDICATORS_SQL),
    (reports.signal_changes, report_sql.SIGNAL_CHANGES_SQL),
    (reports.signal_counts, report_sql.SIGNAL_COUNTS_SQL),
    (reports.active_signal_board, report_sql.ACTIVE_SIGNAL_BOARD_SQL),
]


def _id(job) -> str:
    return job[0].__name__


@pytest.mark.parametrize("job", RAW_JOBS, ids=_id)
def test_raw_and_table_jobs_on_odd_data(spark, odd_dir, job):
    fn, sql = job
    assert_matches_sql(fn(spark, odd_dir), odd_dir, sql)


def test_indicator_table_on_odd_data(spark, odd_dir):
    """Equal to the SQL, but for values on a rounding tie: noise in the last bit decides those."""
    key = ["symbol", "event_ts"]
    exact = gold.source_indicators(spark, odd_dir, "exact").toPandas()
    tables = gold.gold_rebuild(spark, odd_dir).toPandas(), duck(odd_dir).execute(indicator_sql.GOLD_ROWS_SQL).df(), exact
    found, expected, exact = (normalise(t).sort_values(key).reset_index(drop=True) for t in tables)
    assert found[key].equals(expected[key]) and found[key].equals(exact[key])
    for name, digits in GOLD_MEASURES:
        units = found[name] * 10.0**digits, expected[name] * 10.0**digits
        apart = (units[0].round() - units[1].round()).abs()
        assert (found[name].isna() == expected[name].isna()).all()
        from_tie = ((exact[GOLD_SOURCES[name]].astype(float).abs() * 10.0**digits) % 1 - 0.5).abs()
        assert ((apart.fillna(0) == 0) | ((apart == 1) & (from_tie < 1e-6))).all(), name
    for name in ("decision_signal", "llm_summary"):
        assert (found[name].fillna("") == expected[name].fillna("")).all()


@pytest.mark.parametrize("job", REPORT_JOBS, ids=_id)
def test_report_jobs_on_clean_data(spark, small_dir, job):
    fn, sql = job
    assert_matches_sql(fn(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job", INDICATOR_JOBS, ids=_id)
def test_indicator_views(spark, odd_dir, job):
    fn, sql = job
    assert_matches_sql(fn(spark, odd_dir), odd_dir, sql)
