"""Monitoring and alerting reports on the cleaned and indicator tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.functions.expressions import epoch_seconds_to_ts, utc_date
from quoteflow.operators import cleanse
from quoteflow.operators.blocks import MAX_BROADCAST_SYMBOLS, checked_broadcast, with_previous
from quoteflow.plans.gold import gold_table
from quoteflow.plans.silver import materialized_silver, raw_snapshots
from quoteflow.schema import GOLD_COLUMN_NAMES
from quoteflow.sources.tables import source_table

WATCHLIST_TABLE = "watchlist"
GAP_POLL_MULTIPLE = 2


def latest_rows(gold: DataFrame) -> DataFrame:
    """Each symbol's row with the greatest ``event_ts`` (a partial top-1 before the shuffle)."""
    newest_first = Window.partitionBy("symbol").orderBy(F.col("event_ts").desc())
    return gold.withColumn("_rn", F.row_number().over(newest_first)).where(
        F.col("_rn") == 1
    ).drop("_rn")


def latest_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current indicator row of every symbol."""
    gold = gold_table(spark, source_dir, "latest_indicators")
    return latest_rows(gold.select(*GOLD_COLUMN_NAMES))


def signal_change_rows(gold: DataFrame) -> DataFrame:
    """Rows whose label differs from the symbol's previous row; a first row always counts."""
    with_prev = with_previous(
        gold.select("symbol", "event_ts", "decision_signal", "price_close"),
        "symbol",
        "event_ts",
        ["decision_signal"],
    )
    return with_prev.where(
        ~F.col("decision_signal").eqNullSafe(F.col("prev_decision_signal"))
    ).select(
        "symbol",
        "event_ts",
        F.col("prev_decision_signal").alias("previous_signal"),
        "decision_signal",
        "price_close",
    )


def signal_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ticks at which a symbol's trading label changes."""
    return signal_change_rows(gold_table(spark, source_dir, "signal_changes"))


def signal_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ticks per symbol, UTC day and trading label."""
    gold = gold_table(spark, source_dir, "signal_counts")
    return gold.groupBy("symbol", "event_date", "decision_signal").agg(
        F.count(F.lit(1)).alias("ticks")
    )


def active_signal_board(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest signal and summary of every active watched symbol that has indicator rows."""
    watch = source_table(spark, source_dir, WATCHLIST_TABLE).where(F.col("active"))
    latest = latest_rows(gold_table(spark, source_dir, "active_signal_board"))
    return watch.join(latest, "symbol").select(
        "symbol",
        "display_name",
        "event_ts",
        "price_close",
        "alpha_rsi",
        "decision_signal",
        "llm_summary",
    )


def golden_death_cross(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ticks where the quoted 50-day average crosses the quoted 200-day average."""
    silver = materialized_silver(spark, source_dir, "golden_death_cross")
    rows = silver.where(
        F.col("event_ts").isNotNull()
        & F.col("avg_50d").isNotNull()
        & F.col("avg_200d").isNotNull()
    ).select(
        "symbol",
        "event_ts",
        "avg_50d",
        "avg_200d",
        (F.col("avg_50d") - F.col("avg_200d")).alias("diff"),
    )
    with_prev = with_previous(rows, "symbol", "event_ts", ["diff"])
    cross = (
        F.when((F.col("prev_diff") <= 0) & (F.col("diff") > 0), F.lit("GOLDEN"))
        .when((F.col("prev_diff") >= 0) & (F.col("diff") < 0), F.lit("DEATH"))
    )
    return with_prev.select("symbol", "event_ts", cross.alias("cross"), "avg_50d", "avg_200d").where(
        F.col("cross").isNotNull()
    )


def ingest_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per watched symbol: raw rows, timed cleaned ticks, first and last tick, long gaps.

    A long gap is a pair of consecutive ticks more than twice the symbol's polling interval
    apart. Every count is a partial aggregation on the symbol; the previous tick comes from the
    block-wise lag, so a busy symbol is never gathered in one task.
    """
    watch = source_table(spark, source_dir, WATCHLIST_TABLE).select(
        "symbol", "active", "poll_seconds"
    )
    raw = raw_snapshots(spark, source_dir).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("raw_rows")
    )
    ticks = materialized_silver(spark, source_dir, "ingest_coverage").where(
        F.col("event_ts").isNotNull()
    ).select("symbol", "event_ts")
    polled = ticks.join(
        checked_broadcast(watch.select("symbol", "poll_seconds"), MAX_BROADCAST_SYMBOLS), "symbol"
    )
    gaps = with_previous(polled, "symbol", "event_ts", ["event_ts"]).select(
        "symbol",
        "event_ts",
        (
            F.unix_seconds("event_ts") - F.unix_seconds("prev_event_ts")
            > F.col("poll_seconds") * GAP_POLL_MULTIPLE
        ).alias("_long"),
    )
    per_symbol = gaps.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
        F.count(F.when(F.col("_long"), 1)).alias("long_gaps"),
    )
    return (
        watch.join(raw, "symbol", "left")
        .join(per_symbol, "symbol", "left")
        .select(
            "symbol",
            "active",
            F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows"),
            F.coalesce("ticks", F.lit(0)).cast("bigint").alias("ticks"),
            "first_event_ts",
            "last_event_ts",
            F.coalesce("long_gaps", F.lit(0)).cast("bigint").alias("long_gaps"),
        )
    )


# A raw symbol matches a watched one after trimming spaces, upper-casing and using '-' as the
# separator between asset and quote currency.
ALIAS_SEPARATORS = "/"
LATE_AFTER_SECONDS = 3600


def normalised_symbol(symbol: Column) -> Column:
    return F.translate(F.upper(F.trim(symbol)), ALIAS_SEPARATORS, "-")


def symbol_alias_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw symbols that differ from a watched symbol only in case, spaces or separator.

    Such rows are kept apart by the exact-symbol rules of the cleaned table; this report sizes
    them (raw and usable rows) so a normalisation rule can be decided on.
    """
    raw = raw_snapshots(spark, source_dir)
    per_symbol = raw.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count(F.when(cleanse.valid_quote_condition(raw), 1)).alias("valid_rows"),
    )
    watch = source_table(spark, source_dir, WATCHLIST_TABLE).select(
        F.col("symbol").alias("watched_symbol")
    )
    return (
        per_symbol.join(watch, normalised_symbol(F.col("symbol")) == F.col("watched_symbol"))
        .where(F.col("symbol") != F.col("watched_symbol"))
        .select(
            F.col("symbol").alias("raw_symbol"),
            "watched_symbol",
            F.col("raw_rows").cast("bigint"),
            F.col("valid_rows").cast("bigint"),
        )
    )


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per symbol and UTC event date: usable timed raw rows and how late they were loaded.

    Lateness is load time minus quote time, in seconds; a row is late when it exceeds an hour.
    It sizes how far back streamed merges must reach.
    """
    raw = raw_snapshots(spark, source_dir)
    ts = epoch_seconds_to_ts("regularMarketTime")
    timed = raw.where(cleanse.valid_quote_condition(raw) & ts.isNotNull()).select(
        "symbol",
        utc_date(ts).alias("event_date"),
        (F.unix_micros("ingest_ts") - F.col("regularMarketTime") * 1_000_000).alias("_late_us"),
    )
    return timed.groupBy("symbol", "event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_late_us") > LATE_AFTER_SECONDS * 1_000_000, 1)).alias("late_rows"),
        (F.max("_late_us") / 1e6).alias("max_lateness_seconds"),
        (F.avg("_late_us") / 1e6).alias("avg_lateness_seconds"),
    )


def bars(silver: DataFrame) -> DataFrame:
    """Hourly price bars of cleaned quotes; hours without a quote give none.

    Cleaned volumes count up over the UTC day, so a bar's volume is what its hour adds to the
    day's greatest volume so far. Infinite prices are left out of the prices.
    """
    finite = F.abs("close") < float("inf")
    price, at = F.when(finite, F.col("close")), F.when(finite, F.col("event_ts"))
    hours = silver.where(F.col("event_ts").isNotNull()).groupBy(
        "symbol", F.timestamp_seconds(F.floor(F.unix_seconds("event_ts") / 3600) * 3600).alias("bar_start")
    ).agg(
        F.min_by("close", at).alias("open"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.max_by("close", at).alias("close"),
        F.max("volume").alias("_reached"),
        F.count(F.lit(1)).alias("ticks"),
    )
    day = Window.partitionBy("symbol", utc_date("bar_start")).orderBy("bar_start")
    so_far = F.max("_reached").over(day)
    before = F.max("_reached").over(day.rowsBetween(Window.unboundedPreceding, -1))
    volume = (so_far - F.coalesce(before, F.lit(0))).alias("volume")
    return hours.select("symbol", "bar_start", "open", "high", "low", "close", volume, "ticks")


def price_bars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly price bars per symbol over the cleaned quotes."""
    return bars(materialized_silver(spark, source_dir, "price_bars"))
