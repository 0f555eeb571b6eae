"""Money parsing and rounding.

Amounts are held as DECIMAL(18,2) and summed exactly; reported figures are
rounded half away from zero on the exact decimal and only then turned into
doubles, so results never depend on row order.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.text import _col, trim_spaces

MONEY_TYPE = "decimal(18,2)"
# Sums are narrowed to this before a division: a quotient of the widest decimals keeps
# six places only, and would be rounded twice.
SUM_TYPE = "decimal(26,2)"
# Characters removed wherever they occur before an amount is read: the
# thousands separator and the pound sign.
AMOUNT_STRIP = ",£"
# A readable amount: optional minus, digits, optional point with one or two digits,
# and nothing after them, not even a line break.
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"


def amount_text(c: Column | str) -> Column:
    """The raw amount with separators and pound signs removed, trimmed."""
    return trim_spaces(F.translate(_col(c), AMOUNT_STRIP, ""))


def amount_is_readable(c: Column | str) -> Column:
    """True when the raw text is an amount that fits the money type; NULL text gives NULL."""
    return F.when(_col(c).isNotNull(), parse_amount(c).isNotNull())


def parse_amount(c: Column | str) -> Column:
    """Read a raw amount as DECIMAL(18,2); unreadable text and NULL give NULL."""
    text = amount_text(c)
    return F.when(F.regexp_like(text, F.lit(AMOUNT_PATTERN)), text.try_cast(MONEY_TYPE))


def round_half_up(c: Column | str, places: int) -> Column:
    """Round an exact decimal half away from zero, then report it as a double."""
    return F.round(_col(c), places).cast("double")


def millions(c: Column | str, places: int = 1) -> Column:
    """An exact sum in millions, rounded half away from zero."""
    return round_half_up(_col(c).cast(SUM_TYPE) / F.lit(Decimal(10**6)), places)


def billions(c: Column | str, places: int = 2) -> Column:
    """An exact sum in billions, rounded half away from zero."""
    return round_half_up(_col(c).cast(SUM_TYPE) / F.lit(Decimal(10**9)), places)


def exact_ratio(num: Column | str, den: Column | str, scale: int = 100) -> Column:
    """``scale * num / den`` in decimal arithmetic; NULL on a zero or NULL denominator.

    Both sides are narrowed to DECIMAL(22,2) first so the quotient keeps about
    sixteen decimal places instead of the six Spark falls back to for wide
    decimals.
    """
    n = (_col(num).cast("decimal(22,2)") * F.lit(Decimal(scale))).cast("decimal(24,2)")
    d = _col(den).cast("decimal(22,2)")
    return F.try_divide(n, F.nullif(d, F.lit(Decimal(0))))


def ratio_double(num: Column | str, den: Column | str, scale: int = 100) -> Column:
    """Unrounded ``scale * num / den`` as the double nearest the exact value.

    Money has two places, so both sides are whole numbers of pence; as doubles
    they are exact, and one division rounds correctly. NULL on a zero or NULL
    denominator.
    """
    n = (_col(num) * F.lit(Decimal(100 * scale))).cast("double")
    d = (_col(den) * F.lit(Decimal(100))).cast("double")
    return F.when(d != 0, n / d)


def percent(num: Column | str, den: Column | str, places: int | None = 1) -> Column:
    """Percentage share, rounded half away from zero (unrounded when places is None)."""
    if places is None:
        return ratio_double(num, den)
    return round_half_up(exact_ratio(num, den), places)


def exact_mean(total: Column | str, count: Column | str) -> Column:
    """An exact sum divided by a count, kept in decimal; NULL when the count is 0."""
    return F.try_divide(_col(total).cast("decimal(22,2)"),
                        F.nullif(_col(count), F.lit(0)).cast("decimal(20,0)"))


def mean_double(total: Column | str, count: Column | str) -> Column:
    """Unrounded mean of an exact money sum over a count, the nearest double."""
    n = (_col(total) * F.lit(Decimal(100))).cast("double")
    d = (_col(count) * F.lit(100)).cast("double")
    return F.when(d != 0, n / d)
