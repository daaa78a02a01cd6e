"""Exact fixed-point money arithmetic.

Tables store prices as doubles, but floating-point sums depend on task completion order and can
round either way near a half cent. Each price is therefore converted from its shortest decimal
representation to an *amount*: an integer count of 10^-18 dollars in ``decimal(38,0)``. With scale 0,
Spark never drops fractional digits to avoid overflow, so products and sums are exact up to 10^16
dollars.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(38,0)"
MAX_DOLLARS = 1e16
_UNITS_PER_DOLLAR = Decimal(10**18)
_UNITS_PER_HALF_CENT = Decimal(5 * 10**15)
_UNITS_PER_MICRO = Decimal(10**12)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def to_amount(dollars: str | Column) -> Column:
    """Convert a dollar value from a double to an exact amount."""
    value = F.col(dollars) if isinstance(dollars, str) else dollars
    return F.coalesce(
        _to_exact_micros(value) * F.lit(_UNITS_PER_MICRO), _to_amount_via_decimal(value)
    )


def line_amount(quantity: str = "quantity", price: str = "unit_price") -> Column:
    """Return quantity times price as an exact amount, or null if either is null."""
    qty, unit_price = F.col(quantity), F.col(price)
    fast_path = F.try_multiply(qty, _to_exact_micros(unit_price)) * F.lit(
        _UNITS_PER_MICRO
    )
    return F.coalesce(fast_path, qty * _to_amount_via_decimal(unit_price))


def _to_exact_micros(dollars: Column) -> Column:
    """Convert a price to integer microdollars, or null in the rare case that this is inexact.

    Decimals of up to 15 digits map to distinct doubles, so one that round-trips to the price is
    its shortest representation. This is several times cheaper than converting through a string.
    """
    scaled = F.rint(dollars * 1e6)
    return F.when((F.abs(dollars) < 1e9) & (scaled / 1e6 == dollars), scaled).cast(
        "bigint"
    )


def _to_amount_via_decimal(dollars: Column) -> Column:
    return (dollars.cast("decimal(38,18)") * F.lit(_UNITS_PER_DOLLAR)).cast(AMOUNT_TYPE)


def to_dollars(amount: Column) -> Column:
    """Convert an amount to the nearest double in dollars, without rounding to cents."""
    return F.concat(amount.cast("string"), F.lit("E-18")).cast("double")


def round_to_cents(amount: Column, per: Column | None = None) -> Column:
    """Convert an amount to dollars, rounded half away from zero to cents.

    If ``per`` is given, the amount is first divided by that count using integer arithmetic, so
    the result is rounded only once. A count of 0 returns null.
    """
    return _to_cents(_to_half_cents(amount), per) / 100


def round_to_cents_twice(amount: Column, per: Column) -> Column:
    """Like ``round_to_cents``, but round to cents both before and after the division."""
    return _to_cents(_to_cents(_to_half_cents(amount)) * 2, per) / 100


def format_currency(amount: Column) -> Column:
    """Format an amount for display, such as ``$1,234.50`` or ``$-7.00``."""
    dollars = _to_cents(_to_half_cents(amount)).cast("decimal(20,0)") * F.lit(
        Decimal("0.01")
    )
    return F.concat(F.lit("$"), F.format_number(dollars, 2))


def _to_half_cents(amount: Column) -> Column:
    """Truncate an amount to an integer number of half cents.

    This is the only high-precision decimal division. Spark evaluates it once for all metrics
    derived from the same amount.
    """
    return F.call_function("div", amount, F.lit(_UNITS_PER_HALF_CENT))


def _to_cents(half_cents: Column, per: Column | None = None) -> Column:
    if per is not None:
        half_cents = F.call_function("div", half_cents, F.when(per != 0, per))
    return half_cents - F.call_function("div", half_cents, F.lit(2))
