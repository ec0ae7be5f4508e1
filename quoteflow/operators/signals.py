"""Trading labels, trend regime, the text summary and the rounded indicator-table projection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.expressions import round_half_away
from quoteflow.schema import GOLD_MEASURES

# Trading labels, in rule order, as the indicator table stores them (Portuguese, Unicode NFC):
# squeeze, extremely overbought, extremely oversold, buy the trend, sell the trend, neutral.
SIGNAL_SQUEEZE = "ALTA"
SIGNAL_OVERBOUGHT = "SOBRECOMPRA EXTREMA"
SIGNAL_OVERSOLD = "SOBREVENDA EXTREMA"
SIGNAL_BUY_TREND = "COMPRA (Tendência)"
SIGNAL_SELL_TREND = "VENDA (Tendência)"
SIGNAL_NEUTRAL = "NEUTRO"

# Trend regimes: strong uptrend, strong downtrend, consolidation.
REGIME_UP = "Alta Forte"
REGIME_DOWN = "Baixa Forte"
REGIME_FLAT = "Consolidação"

SQUEEZE_BANDWIDTH = 0.05
RSI_OVERBOUGHT = 70.0
RSI_OVERSOLD = 30.0
Z_EXTREME = 2.0
TREND_R2_THRESHOLD = 0.6
# A histogram or slope this close to 0 counts as 0, so float noise never flips a label.
ZERO_TOLERANCE = 1e-9


def _snap_zero(c: Column) -> Column:
    return F.when(F.abs(c) <= ZERO_TOLERANCE, F.lit(0.0)).otherwise(c)


def decision_signal(
    bandwidth: Column,
    rsi: Column,
    z: Column,
    hist: Column,
    slope: Column,
    squeeze: Column | float = SQUEEZE_BANDWIDTH,
) -> Column:
    """Six-way label; the first rule that holds wins, a NULL makes its rule false.

    Bands narrower than ``squeeze`` are a squeeze.
    """
    h = _snap_zero(hist)
    s = _snap_zero(slope)
    return (
        F.when(bandwidth < squeeze, SIGNAL_SQUEEZE)
        .when((rsi > RSI_OVERBOUGHT) & (z > Z_EXTREME), SIGNAL_OVERBOUGHT)
        .when((rsi < RSI_OVERSOLD) & (z < -Z_EXTREME), SIGNAL_OVERSOLD)
        .when((h > 0) & (s > 0), SIGNAL_BUY_TREND)
        .when((h < 0) & (s < 0), SIGNAL_SELL_TREND)
        .otherwise(SIGNAL_NEUTRAL)
    )


def trend_regime(slope: Column, r2: Column) -> Column:
    """Strong up or down trend when the regression explains more than 60 % of the variance."""
    return (
        F.when((r2 > TREND_R2_THRESHOLD) & (slope > 0), REGIME_UP)
        .when((r2 > TREND_R2_THRESHOLD) & (slope < 0), REGIME_DOWN)
        .otherwise(REGIME_FLAT)
    )


def text_summary(
    symbol: Column,
    close: Column,
    rsi: Column,
    hist: Column,
    atr: Column,
    z: Column,
    slope: Column,
    regime: Column,
) -> Column:
    """Fixed Portuguese sentence with the tick's figures; NULL when any figure is NULL."""
    figures = [(close, 2), (rsi, 0), (hist, 2), (atr, 2), (z, 2), (slope, 4)]
    # Adding 0.0 keeps a value that rounds to zero from printing a minus sign.
    rounded = [round_half_away(c, digits) + 0.0 for c, digits in figures]
    sentence = F.format_string(
        "Ativo %s. $%.2f. RSI: %.0f. MACD Hist: %.2f. Volatilidade (ATR): %.2f. Z-Score: %.2f. "
        "Tendência (Slope): %.4f. O mercado está em %s.",
        symbol, *rounded, regime,
    )
    known = symbol.isNotNull()
    for c, _ in figures:
        known = known & (F.abs(c) < float("inf"))
    return F.when(known, sentence)


def with_labels(ind: DataFrame) -> DataFrame:
    """Add ``decision_signal``, ``regime`` and ``summary`` to an indicator frame."""
    regime = trend_regime(F.col("slope"), F.col("r2"))
    return ind.select(
        "*",
        decision_signal(
            F.col("bandwidth"), F.col("rsi"), F.col("z_score"), F.col("macd_hist"), F.col("slope")
        ).alias("decision_signal"),
        regime.alias("regime"),
        text_summary(
            F.col("symbol"),
            F.col("close"),
            F.col("rsi"),
            F.col("macd_hist"),
            F.col("atr"),
            F.col("z_score"),
            F.col("slope"),
            regime,
        ).alias("summary"),
    )


# Indicator-table column -> unrounded indicator it shows.
GOLD_SOURCES = {
    "price_close": "close",
    "price_vwap": "vwap",
    "dist_ma200_pct": "dist_ma200_pct",
    "alpha_rsi": "rsi",
    "alpha_macd": "macd",
    "alpha_macd_signal": "macd_signal",
    "alpha_macd_hist": "macd_hist",
    "alpha_trend_slope": "slope",
    "alpha_trend_strength": "r2",
    "risk_atr": "atr",
    "risk_z_score": "z_score",
    "risk_volatility_compression": "bandwidth",
    "risk_stop_loss_long": "stop_long",
    "risk_stop_loss_short": "stop_short",
    "ml_log_return": "log_return",
    "ml_relative_volume": "relative_volume",
    "ml_proj_linear_t1": "projection",
}


def gold_projection(labelled: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The 21 indicator-table columns, measures rounded half away from zero on output."""
    measures = [
        round_half_away(F.col(GOLD_SOURCES[name]), digits).alias(name)
        for name, digits in GOLD_MEASURES
    ]
    return labelled.select(
        "event_ts",
        "symbol",
        *measures,
        "decision_signal",
        F.col("summary").alias("llm_summary"),
        *(keep or []),
    )
