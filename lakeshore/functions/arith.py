"""Arithmetic columns that Spark does not ship: gcd and lcm folds, line totals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Euclid's algorithm needs at most 92 remainder steps for 64-bit operands
# (consecutive Fibonacci numbers are the worst case).
EUCLID_STEPS = 92


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def gcd(a, b) -> Column:
    """Greatest common divisor of two non-negative longs; gcd(0, n) = n."""
    start = F.struct(_col(a).cast("long").alias("a"), _col(b).cast("long").alias("b"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(EUCLID_STEPS)),
        start,
        lambda s, _: F.when(s["b"] == 0, s).otherwise(
            F.struct(s["b"].alias("a"), (s["a"] % s["b"]).alias("b"))
        ),
        lambda s: s["a"],
    )


def int_div(a, b) -> Column:
    """Integer division of two longs (SQL ``div``)."""
    return F.call_function("div", _col(a), _col(b))


def array_gcd(arr) -> Column:
    """gcd of an array of non-negative longs (0 for an empty array)."""
    return F.aggregate(_col(arr), F.lit(0).cast("long"), lambda acc, x: gcd(acc, x))


def lcm(a, b) -> Column:
    """Least common multiple of two positive longs; null on overflow (null stays null)."""
    a, b = _col(a), _col(b)
    return F.try_multiply(int_div(a, gcd(a, b)), b)


def array_lcm(arr) -> Column:
    """lcm of an array of positive longs (1 for an empty array); null on overflow."""
    return F.aggregate(_col(arr), F.lit(1).cast("long"), lambda acc, x: lcm(acc, x))


def line_total(price, quantity) -> Column:
    """Price times quantity, where a missing quantity counts as zero."""
    return _col(price) * F.coalesce(_col(quantity), F.lit(0))
