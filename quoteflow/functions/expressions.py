"""Column helpers that keep quote arithmetic NULL-safe, ANSI-safe and time-zone independent.

Every helper returns a ``Column`` built from ``pyspark.sql.functions`` only, so the expressions
stay inside the JVM and inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z: the instants a timestamp holds.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

# Long range as doubles; a rounded value outside it does not fit a bigint.
_LONG_MIN_AS_DOUBLE = -9.223372036854775808e18
_LONG_MAX_AS_DOUBLE = 9.223372036854775807e18

NOISE_DIGITS = 14

# Text that counts as a plain decimal number: optional sign, digits, optional fraction and exponent.
PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: str | Column) -> Column:
    """The value when it is a finite number, else NULL (NaN and +/-infinity become NULL)."""
    x = col_of(c)
    # NaN is greater than infinity here.
    return F.when(F.abs(x) < F.lit(float("inf")), x)


def safe_div(a: str | Column, b: str | Column) -> Column:
    """a / b, NULL when b is 0 or NULL, never an error under ANSI mode."""
    return F.try_divide(col_of(a), col_of(b))


def floor_at_zero(price: str | Column) -> Column:
    """Clamp a price at 0; NULL, NaN and +infinity pass through unchanged."""
    p = col_of(price)
    return F.when(p < 0, F.lit(0.0)).otherwise(p)


def strict_greatest(*cols: str | Column) -> Column:
    """Largest of the arguments, NULL as soon as one argument is NULL (SQL GREATEST skips NULLs)."""
    cs = [col_of(c) for c in cols]
    guard = cs[0].isNotNull()
    for c in cs[1:]:
        guard = guard & c.isNotNull()
    return F.when(guard, F.greatest(*cs))


def round_to_bigint(c: str | Column) -> Column:
    """Round half away from zero to a bigint; NULL when non-finite or outside the bigint range."""
    x = finite(c)
    r = F.round(x, 0)
    return F.when((r >= _LONG_MIN_AS_DOUBLE) & (r < _LONG_MAX_AS_DOUBLE), r.cast("bigint"))


def epoch_seconds_to_ts(c: str | Column) -> Column:
    """Epoch seconds to a timestamp; NULL when missing or outside years 1-9999."""
    s = col_of(c).cast("bigint")
    return F.when(s.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(s))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_of(ts)) / SECONDS_PER_DAY).cast("int"))


def round_half_away(c: str | Column, digits: int) -> Column:
    """Round a double half away from zero to ``digits`` decimals (8 at most); non-finite becomes NULL.

    Spark rounds the shortest decimal text of a double, not its binary expansion. Noise in the
    last bits, beyond ``NOISE_DIGITS`` decimals, doesn't decide a tie. Writing that text is slow, so
    only large values and those close to a tie are rounded by it.
    """

    def rounded(x: Column) -> Column:
        scaled = x * 10.0**digits
        whole = F.rint(scaled)
        clear = (F.abs(scaled) < 1e9) & (F.abs(scaled - whole) < 0.499999)
        # Adding 0.0 turns a negative zero into zero.
        return F.when(clear, whole / 10.0**digits + 0.0).otherwise(F.round(F.round(x, NOISE_DIGITS), digits))

    # Java doesn't compile methods above 8,000 bytes, and Spark would make one of a projection with many
    # rounded columns. What is inside ``transform`` stays out of it.
    return F.get(F.transform(F.array(finite(c)), rounded), F.lit(0))


def fixed_decimals_text(c: str | Column, digits: int) -> Column:
    """Plain decimal text with exactly ``digits`` decimals, half away from zero, no grouping.

    A value that rounds to zero prints without a minus sign.
    """
    rounded = round_half_away(c, digits) + 0.0
    return F.when(rounded.isNotNull(), F.format_string(f"%.{digits}f", rounded))


def is_plain_decimal(text: str | Column) -> Column:
    return col_of(text).rlike(PLAIN_DECIMAL_PATTERN)
