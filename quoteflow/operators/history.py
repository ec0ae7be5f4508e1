"""Every state that each cleaned quote has been in, from the order in which raw rows arrived.

The cleaned table keeps the best raw row per (symbol, quote time), so at any instant it holds the best
row that had arrived by then. A state begins when a row arrives that beats all earlier ones.

A quote that was delivered again and again is thinned out before the shuffle: equal states keep their
first arrival only. What is left is compared with the best of earlier days first and then within its
day, so that even one quote with very many different deliveries is spread over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions.expressions import utc_date
from quoteflow.operators import cleanse
from quoteflow.schema import SILVER_COLUMN_NAMES

QUOTE = ["symbol", "regularMarketTime"]


def quote_history(raw: DataFrame) -> DataFrame:
    """One row per state of each cleaned quote: its 15 columns, ``regularMarketTime``, ``valid_from``
    and ``valid_to``.

    ``raw`` has ``ingest_ts``, the instant at which each row arrived; rows without it are left out.
    Rows of one instant arrive together. ``valid_to`` is null for the current state. The rows with
    ``valid_from <= t`` and ``valid_to`` null or later than ``t`` are the cleaned table as of ``t``.
    """
    typed = cleanse.typed_valid_rows(raw, "ingest_ts").withColumnRenamed("_raw_time", "regularMarketTime")
    # Structs compare field by field with nulls lowest, which is the order that ranks raw rows.
    state = F.struct(*cleanse.SILVER_RANK_ORDER).alias("state")
    first = typed.where(F.col("ingest_ts").isNotNull()).groupBy(*QUOTE, "event_ts", state).agg(F.min("ingest_ts").alias("valid_from"))
    arrived = first.groupBy(*QUOTE, "valid_from").agg(F.max("state").alias("state"), F.first("event_ts").alias("event_ts"))
    arrived = arrived.withColumn("_day", utc_date("valid_from"))

    earlier_days = Window.partitionBy(*QUOTE).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = arrived.groupBy(*QUOTE, "_day").agg(F.max("state").alias("_best"))
    days = days.select(*QUOTE, "_day", F.max("_best").over(earlier_days).alias("_before"))
    beats_days = F.col("_before").isNull() | (F.col("state") > F.col("_before"))
    better = arrived.join(days, [*QUOTE, "_day"]).where(beats_days)

    earlier = Window.partitionBy(*QUOTE, "_day").orderBy("valid_from").rowsBetween(Window.unboundedPreceding, -1)
    better = better.withColumn("_best", F.max("state").over(earlier))
    states = better.where(F.col("_best").isNull() | (F.col("state") > F.col("_best")))
    following = F.lead("valid_from").over(Window.partitionBy(*QUOTE).orderBy("valid_from"))
    columns = [c if c in ("symbol", "event_ts") else f"state.{c}" for c in SILVER_COLUMN_NAMES]
    return states.select(*columns, "regularMarketTime", "valid_from", following.alias("valid_to"))
