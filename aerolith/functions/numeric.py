"""Number coercion, rounding and exact money sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerolith.functions.text import strip

# Plain decimal text: optional sign, digits with an optional point and
# fraction (at least one digit), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(c: Column | str) -> Column:
    """True when the trimmed text is a plain decimal number; false for null."""
    return F.coalesce(strip(c).rlike(DECIMAL_PATTERN), F.lit(False))


def coerce_numeric(c: Column | str) -> Column:
    """Text to double; anything but plain decimal text (``inf``, ``NaN``, ``1,200``,
    hexadecimal, type suffixes) becomes null rather than failing the job."""
    return F.when(is_decimal_text(c), strip(c).try_cast("double"))


def round_half_even(c: Column | str, places: int = 2) -> Column:
    """Round the scaled double half to even, as NumPy does."""
    scale = float(10 ** places)
    return F.rint(_c(c) * scale) / scale


def fixed2(c: Column | str) -> Column:
    """Text with exactly two decimals of the half-even rounded value; ``nan`` for null."""
    x = _c(c)
    # format_string renders a null as text, so nulls are handled first.
    return F.when(x.isNull(), F.lit("nan")).otherwise(F.format_string("%.2f", round_half_even(x, 2)))


# Amounts below the limit with at most ten decimal places are summed as exact
# decimals, up to 10**12 of them without overflow. Beyond it, doubles have no units.
EXACT_BELOW = 1e16
EXACT_TYPE = "decimal(38,10)"


def money_part(c: Column | str) -> Column:
    """Aggregate ``_amount`` for sums that may be summed again: the exact total
    of ordinary amounts and, apart from it, that of amounts too large or too
    finely divided for it. Both are null without values."""
    x = _c(c)
    exact = F.when(F.abs(x) < EXACT_BELOW, x.try_cast(EXACT_TYPE))
    fits = F.coalesce(exact.cast("double") == x, F.lit(False))
    return F.struct(F.sum(F.when(fits, exact)).cast(EXACT_TYPE).alias("exact"),
                    F.sum(F.when(~fits, x)).alias("rest")).alias("_amount")


def money_parts() -> Column:
    """Aggregate ``_amount`` of parts summed before."""
    return F.struct(F.sum("_amount.exact").cast(EXACT_TYPE).alias("exact"),
                    F.sum("_amount.rest").alias("rest")).alias("_amount")


def _total(part: Column) -> Column:
    # 13 digits of a sum of doubles do not depend on the order of its terms.
    rest = F.when(part["rest"].isNotNull(), F.format_string("%.12e", part["rest"]).cast("double"))
    return F.coalesce(part["exact"].cast("double"), F.lit(0.0)) + F.coalesce(rest, F.lit(0.0))


def money_total() -> Column:
    """Total of ``_amount``; 0 when nothing was summed."""
    return _total(F.col("_amount"))


def money_sum(c: Column | str) -> Column:
    """Sum of amounts of any size; null when no values."""
    return F.when(F.count(_c(c)) > 0, _total(money_part(c)))


def money_avg(c: Column | str) -> Column:
    """Mean of amounts; null when no values."""
    return money_sum(c) / F.nullif(F.count(_c(c)), F.lit(0))
