"""Column expressions shared by the monitoring operators.

All of these are built-in Spark SQL expressions, so they run inside
whole-stage code generation and never call into Python.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from txwatch.policy import (
    ACTIONS,
    PATTERN_BASELINE,
    PATTERN_CASH,
    PATTERN_HIGH_VALUE,
    PATTERN_OFFSHORE,
    PATTERN_STRUCTURING,
    Policy,
)

# Money is summed as a decimal so totals do not depend on summation order
# (and therefore not on partitioning); 8 decimals keep fractions of a cent.
MONEY = "decimal(28,8)"


def money_sum(col: Column) -> Column:
    """Order-independent sum of a double column, 0.0 when there is nothing to add."""
    return F.coalesce(F.sum(col.cast(MONEY)), F.lit(0).cast(MONEY)).cast("double")


def money_sum_nullable(col: Column) -> Column:
    """Order-independent sum of a double column, null when there is nothing to add."""
    return F.sum(col.cast(MONEY)).cast("double")


def exact_mean(col: Column) -> Column:
    """Mean of the non-null values from an exact sum (null when none)."""
    return F.try_divide(F.sum(col.cast(MONEY)).cast("double"), F.count(col).cast("double"))


def exact_deviation(col: Column) -> Column:
    """Sample deviation that doesn't depend on the order of summation; 0.0 below two values.

    Values count in millionths, as whole numbers, whose sum S and sum of squares are exact. With the mean rounded to a whole number m, so is
    sum((x - m)^2) = sum(x^2) - 2mS + nm^2. Where values are too large for that, plain floating-point sums are used.
    """
    unit = F.round(col.try_cast("decimal(24,6)") * 1_000_000).try_cast("decimal(18,0)")
    n, total = F.count(unit).cast("decimal(18,0)"), F.sum(unit)
    mean = F.round(F.try_divide(total, n)).try_cast("decimal(18,0)")
    cross = F.try_multiply((2 * mean).cast("decimal(19,0)"), total.cast("decimal(38,0)"))
    spread = F.try_add(F.try_subtract(F.try_sum(unit * unit), cross), F.try_multiply(n * mean, mean))
    rest = (total - n * mean).cast("double")
    variance = F.try_divide(F.greatest(spread.cast("double") - F.try_divide(rest * rest, n.cast("double")), F.lit(0.0)), F.count(unit).cast("double") - 1)
    whole = spread.isNotNull() & (F.count(unit) == F.count(col))
    return F.coalesce(F.when(whole, F.sqrt(variance) / 1e6).otherwise(F.stddev_samp(col)), F.lit(0.0))


def round_half_up(col: Column, digits: int) -> Column:
    """Round half away from zero on the exact decimal value of a double."""
    return F.round(col.cast(MONEY), digits).cast("double")


def high_risk(policy: Policy, col: str = "country_code") -> Column:
    """True for a country code in the high-risk set (exact match)."""
    return F.col(col).isin(*policy.high_risk_countries)


def in_range(col: Column, lower, upper) -> Column:
    """Inclusive range test; a null bound leaves that side open."""
    cond = col.isNotNull()
    if lower is not None:
        cond = cond & (col >= F.lit(lower))
    if upper is not None:
        cond = cond & (col <= F.lit(upper))
    return cond


def pattern_code(policy: Policy) -> Column:
    """Number of the first matching transaction pattern (1..5)."""
    amount = F.col("amount")
    ttype = F.lower(F.col("transaction_type"))
    return (
        F.when(amount.between(policy.tag_band_low, policy.tag_band_high), 1)
        .when(high_risk(policy), 2)
        .when(ttype.contains("cash") | ttype.isin("withdrawal", "deposit"), 3)
        .when(amount >= policy.high_value_amount, 4)
        .otherwise(5)
    )


def pattern_label(code: Column) -> Column:
    """The label text of a pattern number (the offshore label names the country)."""
    offshore_prefix, offshore_suffix = PATTERN_OFFSHORE.split("{code}")
    return (
        F.when(code == 1, F.lit(PATTERN_STRUCTURING))
        .when(code == 2, F.concat(F.lit(offshore_prefix), F.col("country_code"), F.lit(offshore_suffix)))
        .when(code == 3, F.lit(PATTERN_CASH))
        .when(code == 4, F.lit(PATTERN_HIGH_VALUE))
        .otherwise(F.lit(PATTERN_BASELINE))
    )


def action_for(level: Column) -> Column:
    """The recommended action of a tier."""
    out = None
    for tier, text in ACTIONS.items():
        out = F.when(level == tier, F.lit(text)) if out is None else out.when(level == tier, F.lit(text))
    return out


def money_text(col: Column) -> Column:
    """Amount with thousands separators and two decimals, e.g. ``12,345.60``."""
    return F.format_number(col, 2)


def hours_since_epoch(ts: Column) -> Column:
    """Whole hours since 1970-01-01 of a zone-free timestamp (monotone in ``ts``)."""
    return F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long") * 24 + F.hour(ts)


def ntz(value) -> Column:
    """A zone-free timestamp literal from a Python datetime or ISO text."""
    if isinstance(value, datetime.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, datetime.date):
        text = value.isoformat()
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")
