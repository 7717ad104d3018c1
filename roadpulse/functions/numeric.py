"""Exact rounding helpers.

Reports round to two decimals, halves away from zero, from the exact decimal
value. Means are therefore accumulated as decimals (exact sums) and divided
with enough scale that the rounding decision is never affected by the
division, and percentages are computed from integer counts.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Measures are carried as decimal(18, 6) inside aggregations: every double read
# from JSON text with up to six decimals converts exactly (Spark casts a double
# through its shortest decimal representation).
EXACT_TYPE = "decimal(18,6)"


# Integer quantities (counts, millisecond differences) are carried as decimal(20, 0).
EXACT_INTEGRAL_TYPE = "decimal(20,0)"


def exact(c: Column, integral: bool = False) -> Column:
    """A measure as an exact decimal; NULL, NaN, infinite or out-of-range values give NULL."""
    return c.try_cast(EXACT_INTEGRAL_TYPE if integral else EXACT_TYPE)


def r2(c: Column) -> Column:
    """Round to 2 decimals, halves away from zero, as a double."""
    return F.round(c, 2).cast("double")


def exact_sum(c: Column, integral: bool = False) -> Column:
    return F.sum(exact(c, integral))


def mean_of(total: Column, n: Column) -> Column:
    """r(total / n) for an exact decimal total and a count; NULL when n is 0."""
    return r2(F.try_divide(total.cast("decimal(28,6)"), n.cast("decimal(20,0)")))


def exact_mean(c: Column, integral: bool = False) -> Column:
    """Aggregate: r(mean of c), NULLs skipped, NULL over no values."""
    return mean_of(exact_sum(c, integral), F.count(c))


def pct(part: Column, whole: Column) -> Column:
    """r(100 * part / whole) for integer counts; NULL when whole is 0 or NULL."""
    num = (part.cast("long") * 100).cast("decimal(20,0)")
    den = whole.cast("decimal(20,0)")
    return r2(F.when(whole != 0, F.try_divide(num, den)))
