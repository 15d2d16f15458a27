"""Exact decimal arithmetic for gains, returns and means.

Prices are ``decimal(8,2)``. Returns are rounded once, half away from zero,
to 4 places; means of returns are rounded the same way to 8 places. Both are
computed exactly: Spark's default decimal division rounds an intermediate
quotient first, which can round a value that sits next to a tie the wrong
way, so the helpers below work on whole numbers, which leaves no intermediate
rounding.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

PRICE = DecimalType(8, 2)
GAIN = DecimalType(9, 2)
RETURN = DecimalType(14, 4)
MEAN = DecimalType(18, 8)
# Running sums of returns: wide enough that no realistic group overflows.
RETURN_SUM = DecimalType(38, 4)
_LOWER_BITS = 24


def absolute_gain(entry: Column, exit_: Column) -> Column:
    """Exit price minus entry price, exact; NULL if either is NULL."""
    return (exit_ - entry).cast(GAIN)


def whole_cents(price: Column | str) -> Column:
    """A ``decimal(8,2)`` price as a long of whole cents."""
    price = F.col(price) if isinstance(price, str) else price
    return F.rint(price.cast("double") * 100).cast("bigint")


def return_units(entry: Column, exit_: Column) -> Column:
    """``relative_return`` of two prices in whole cents, as a long of whole ten-thousandths."""
    zero = F.raise_error(F.lit("division by zero: an entry price is 0.00"))
    cents = F.when(entry == 0, zero).otherwise(entry).cast("double")
    units = (exit_.cast("double") - cents) * 10000 / cents
    return (units + F.signum(units) * 0.5).cast("bigint")


def relative_return(entry: Column, exit_: Column) -> Column:
    """(exit - entry) / entry as a fraction, rounded half away from zero to 4 places.

    Both prices are ``decimal(8,2)``. The quotient is a double formed from
    whole cents, which spares a long decimal division per row and is exact:
    below 10^8 cents, a quotient next to a rounding tie differs from it by
    far more than the last bit of a double, and a tie itself has no error.
    A zero entry price raises an error in every session mode.
    """
    whole = return_units(whole_cents(entry), whole_cents(exit_))
    return (whole.cast(DecimalType(18, 0)) * F.lit(Decimal("0.0001"))).cast(RETURN)


def exact_mean(total: Column, count: Column, scale: int = 8) -> Column:
    """Mean of values from their decimal sum and count, rounded half away from zero.

    ``total`` is a decimal sum with at most ``scale`` decimal places, ``count``
    the number of summed values. The quotient (in units of ``10 ** -scale``)
    is formed with integer arithmetic on decimals, so it stays exact for any
    group size; NULL when count is 0.
    """
    numerator = (total * F.lit(10**scale)).cast(DecimalType(38, 0))
    divisor = count.cast(DecimalType(20, 0))
    remainder = numerator % divisor
    quotient = ((numerator - remainder) / divisor).cast(DecimalType(38, 0))
    away = F.when(numerator < 0, F.lit(-1)).otherwise(F.lit(1))
    rounded = quotient + F.when(F.abs(remainder) * 2 >= divisor, away).otherwise(F.lit(0))
    unit = F.lit(Decimal(1).scaleb(-scale))
    mean = (rounded.cast(DecimalType(18, 0)) * unit).cast(DecimalType(18, scale))
    return F.when(count > 0, mean)


def sum_and_count(value: Column, name: str, whole: bool = False) -> list[Column]:
    """The two partial aggregates that ``exact_mean`` finishes: ``name_sum``, ``name_n``.

    ``value`` is a return with 4 decimal places or, with ``whole``, one from
    ``return_units``. Its whole ten-thousandths are
    added up as two longs, the upper and the lower bits apart: that is several
    times faster than adding wide decimals, and exact for up to 10^11 rows.
    """
    units = value if whole else F.rint(value.cast("double") * 10000).cast("bigint")
    upper, lower = F.sum(F.shiftright(units, _LOWER_BITS)), F.sum(units.bitwiseAND(F.lit(2**_LOWER_BITS - 1)))
    total = upper.cast(DecimalType(19, 0)) * F.lit(2**_LOWER_BITS) + lower
    return [
        (total * F.lit(Decimal("0.0001"))).cast(RETURN_SUM).alias(f"{name}_sum"),
        F.count(value).alias(f"{name}_n"),
    ]


def mean_from(name: str) -> Column:
    """Finish a mean from the columns written by ``sum_and_count``."""
    return exact_mean(F.col(f"{name}_sum"), F.col(f"{name}_n"))
