"""Split long per-symbol series into bounded blocks that carry their own look-back.

A row-framed window partitioned by symbol sends a symbol's whole history to one task; one busy
symbol can hold a large share of all rows. Every indicator here looks back a bounded number of
rows, so a series can be cut into time blocks and each block computed on its own, as long as it
also sees the rows its frames reach into. This module does that with plain DataFrame operations:

1. Per symbol, the block width is picked from the busiest day, so a block holds at most about
   ``rows_per_block`` rows (by default sized from the data: a few blocks per core). Widths are whole multiples or divisors of a day, so blocks never
   split a day unevenly and a quiet symbol gets one long block instead of many tiny ones.
2. Per block: row count, and a running count per symbol gives each block's first tick index.
   This table has one row per block, not per quote.
3. The last ``lookback`` rows of every block (a partial top-k, cheap to shuffle) are matched to
   the later blocks that need them with an equi-join on tick-index buckets.
4. Own rows and look-back copies are unioned; callers compute windows partitioned by
   ``(symbol, _tgt)`` and keep the rows where ``_is_ctx`` is false.

Each own row also gets its exact 1-based tick index in ``_tick``, and per-day prefix sums of
caller-chosen columns (``_pre_<name>``) over the earlier blocks of the same day.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions.expressions import SECONDS_PER_DAY

# Candidate block widths in seconds, widest first: whole numbers of days, then divisors of a day.
BLOCK_WIDTHS = [SECONDS_PER_DAY * (2**k) for k in range(10, -1, -1)] + [
    43200, 21600, 10800, 3600, 1800, 600, 300, 60, 10, 1,
]

# Rows per block: chosen from the data (about four blocks per core) within these bounds, unless
# the caller fixes it.
MIN_ROWS_PER_BLOCK = 50_000
MAX_ROWS_PER_BLOCK = 250_000
BLOCKS_PER_CORE = 4
DEFAULT_ROWS_PER_BLOCK: int | None = None

# Largest per-symbol table broadcast to every task: one small row per symbol.
MAX_BROADCAST_SYMBOLS = 2_000_000


def checked_broadcast(small: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``small`` only after counting that it holds at most ``max_rows`` rows."""
    return F.broadcast(small) if small.count() <= max_rows else small


def _parallelism(df: DataFrame) -> int:
    spark = df.sparkSession
    try:
        return int(spark.sparkContext.defaultParallelism)
    except Exception:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))


def block_widths(
    series: DataFrame,
    key: str,
    ts: str,
    rows_per_block: int | None = DEFAULT_ROWS_PER_BLOCK,
    base: DataFrame | None = None,
) -> DataFrame:
    """One row per symbol: block width ``_width`` (seconds) and tick offset ``_base``.

    The width is the widest of :data:`BLOCK_WIDTHS` for which the symbol's busiest day fills
    at most ``rows_per_block`` rows. Left as None, ``rows_per_block`` is taken from the data:
    about :data:`BLOCKS_PER_CORE` blocks per core, within the min and max bounds. ``base``
    (columns ``key``, ``_base``) gives the number of the symbol's rows that precede ``series``;
    it defaults to 0, meaning ``series`` starts at the symbol's first row.

    The table is broadcast when a count proves it has at most :data:`MAX_BROADCAST_SYMBOLS`
    rows; that one small job also yields the row total used to size blocks.
    """
    day = F.floor(F.unix_seconds(F.col(ts)) / SECONDS_PER_DAY)
    peak = (
        series.groupBy(key, day.alias("_d"))
        .agg(F.count(F.lit(1)).alias("_rows"))
        .groupBy(key)
        .agg(F.max("_rows").alias("_peak"), F.sum("_rows").alias("_total"))
    )
    stats = peak.agg(F.count(F.lit(1)), F.sum("_total")).first()
    symbols, total = int(stats[0]), int(stats[1] or 0)
    if rows_per_block is None:
        rows_per_block = total // (BLOCKS_PER_CORE * _parallelism(series))
        rows_per_block = max(MIN_ROWS_PER_BLOCK, min(MAX_ROWS_PER_BLOCK, rows_per_block))
    budget = F.lit(rows_per_block).cast("bigint") * SECONDS_PER_DAY
    width: Column = F.lit(BLOCK_WIDTHS[-1]).cast("bigint")
    for w in reversed(BLOCK_WIDTHS[:-1]):
        width = F.when(F.col("_peak") * w <= budget, w).otherwise(width)
    widths = peak.select(key, width.cast("bigint").alias("_width"))
    if base is None:
        widths = widths.withColumn("_base", F.lit(0).cast("bigint"))
    else:
        widths = widths.join(base, key, "left").withColumn(
            "_base", F.coalesce(F.col("_base").cast("bigint"), F.lit(0).cast("bigint"))
        )
    return F.broadcast(widths) if symbols <= MAX_BROADCAST_SYMBOLS else widths


def with_previous(
    df: DataFrame,
    key: str,
    ts: str,
    cols: list[str],
    rows_per_block: int | None = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Add ``prev_<c>``: the value of ``c`` on the previous row of the same key, by ``ts``.

    The lag runs inside blocks (see :func:`block_widths`); the first row of each block takes
    the last row of the key's previous block from a one-row-per-block table, so no task ever
    holds a whole key. ``ts`` must be unique per key and not NULL.
    """
    widths = block_widths(df, key, ts, rows_per_block)
    rows = df.join(widths.select(key, "_width"), key).withColumn(
        "_blk", F.floor(F.unix_seconds(F.col(ts)) / F.col("_width"))
    )
    in_block = Window.partitionBy(key, "_blk").orderBy(ts)
    local = rows.select(
        *df.columns,
        "_blk",
        F.row_number().over(in_block).alias("_rn"),
        *[F.lag(c).over(in_block).alias(f"_lag_{c}") for c in cols],
    )
    ends = rows.groupBy(key, "_blk").agg(F.max_by(F.struct(*cols), F.col(ts)).alias("_last"))
    carry = ends.select(
        key,
        "_blk",
        F.lag("_last").over(Window.partitionBy(key).orderBy("_blk")).alias("_carry"),
    )
    firsts = local.where(F.col("_rn") == 1).join(carry, [key, "_blk"], "left").select(
        *df.columns, *[F.col(f"_carry.{c}").alias(f"prev_{c}") for c in cols]
    )
    rest = local.where(F.col("_rn") > 1).select(
        *df.columns, *[F.col(f"_lag_{c}").alias(f"prev_{c}") for c in cols]
    )
    return firsts.unionByName(rest)


def with_lookback(
    series: DataFrame,
    key: str,
    ts: str,
    lookback: int,
    rows_per_block: int | None = DEFAULT_ROWS_PER_BLOCK,
    day_sums: Mapping[str, Column] | None = None,
    base: DataFrame | None = None,
) -> DataFrame:
    """Own rows of every block plus copies of the ``lookback`` rows before each block.

    Output columns: the input columns, ``_tgt`` (block the row is computed in), ``_is_ctx``
    (true for look-back copies), ``_tick`` (1-based position in the symbol's series), ``_day``
    (UTC day number, ascending with time) and ``_pre_<name>`` for each entry of ``day_sums``
    (sum over the earlier blocks of the same day, NULL when none holds a value).

    ``ts`` must be unique per symbol and not NULL.
    """
    day_sums = dict(day_sums or {})
    cols = series.columns
    widths = block_widths(series, key, ts, rows_per_block, base)
    epoch = F.unix_seconds(F.col(ts))
    rows = series.join(widths, key).select(
        *cols,
        F.floor(epoch / F.col("_width")).alias("_blk"),
        F.floor(epoch / SECONDS_PER_DAY).alias("_day"),
        "_width",
        "_base",
        *[c.alias(f"_v_{n}") for n, c in day_sums.items()],
    )

    block_aggs = [
        F.count(F.lit(1)).alias("_n"),
        F.min("_day").alias("_bday"),
        F.max("_base").alias("_base"),
    ]
    block_aggs += [F.sum(f"_v_{n}").alias(f"_s_{n}") for n in day_sums]
    blocks = rows.groupBy(key, "_blk").agg(*block_aggs)
    before = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    same_day_before = (
        Window.partitionBy(key, "_bday").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = blocks.select(
        key,
        "_blk",
        "_n",
        "_base",
        (F.col("_base") + F.coalesce(F.sum("_n").over(before), F.lit(0))).alias("_start"),
        *[
            F.sum(f"_s_{n}").over(same_day_before).alias(f"_pre_{n}")
            for n in day_sums
        ],
    )

    # The last `lookback` rows of each block, with their tick index.
    latest_first = Window.partitionBy(key, "_blk").orderBy(F.col(ts).desc())
    tails = (
        rows.withColumn("_rd", F.row_number().over(latest_first))
        .where(F.col("_rd") <= lookback)
        .join(blocks.select(key, "_blk", "_start", "_n"), [key, "_blk"])
        .withColumn("_tick", F.col("_start") + F.col("_n") - F.col("_rd") + 1)
        .withColumn("_bucket", F.floor(F.col("_tick") / lookback))
    )
    # Each later block needs ticks [_lo, _hi]: at most two buckets of `lookback` ticks.
    needs = (
        blocks.where(F.col("_start") > F.col("_base"))
        .select(
            key,
            F.col("_blk").alias("_tgt"),
            F.col("_start").alias("_hi"),
            F.greatest(F.col("_start") - lookback + 1, F.col("_base") + 1).alias("_lo"),
            *[f"_pre_{n}" for n in day_sums],
        )
        .withColumn(
            "_bucket",
            F.explode(
                F.sequence(F.floor(F.col("_lo") / lookback), F.floor(F.col("_hi") / lookback))
            ),
        )
    )
    ctx = tails.join(needs, [key, "_bucket"]).where(
        F.col("_tick").between(F.col("_lo"), F.col("_hi"))
    )

    own = rows.select(
        *cols,
        F.col("_blk").alias("_tgt"),
        F.lit(False).alias("_is_ctx"),
        F.lit(None).cast("bigint").alias("_ctx_tick"),
        "_day",
        "_base",
        *[F.lit(None).cast("double").alias(f"_pre_{n}") for n in day_sums],
    )
    copies = ctx.select(
        *cols,
        "_tgt",
        F.lit(True).alias("_is_ctx"),
        F.col("_tick").alias("_ctx_tick"),
        "_day",
        "_base",
        *[f"_pre_{n}" for n in day_sums],
    )
    # An explicit partition count: window work is CPU-bound, so adaptive execution must not
    # merge these partitions by byte size into a few tasks.
    partitions = int(series.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    unioned = own.unionByName(copies).repartition(partitions, key, "_tgt")

    whole = Window.partitionBy(key, "_tgt")
    ordered = Window.partitionBy(key, "_tgt").orderBy("_day", ts)
    n_ctx = F.sum(F.col("_is_ctx").cast("int")).over(whole)
    last_ctx = F.max("_ctx_tick").over(whole)
    own_tick = F.coalesce(last_ctx, F.col("_base")) + F.row_number().over(ordered) - n_ctx
    return unioned.select(
        *cols,
        "_tgt",
        "_is_ctx",
        "_day",
        F.when(F.col("_is_ctx"), F.col("_ctx_tick")).otherwise(own_tick).alias("_tick"),
        *[F.max(f"_pre_{n}").over(whole).alias(f"_pre_{n}") for n in day_sums],
    )
