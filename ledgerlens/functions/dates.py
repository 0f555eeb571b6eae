"""Payment-date expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.text import _col

# Accepted spellings of a payment date: day-first with two-digit day and month,
# and ISO. Each pattern gates its parser so only the exact layout is read.
DATE_FORMATS = (
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "dd/MM/yyyy"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
)


def parse_payment_date(c: Column | str, formats=DATE_FORMATS) -> Column:
    """Read a raw date; anything that is not a real date in a known layout is NULL."""
    text = _col(c)
    out = None
    for pattern, fmt in formats:
        branch = F.regexp_like(text, F.lit(pattern))
        parsed = F.try_to_date(text, fmt)
        out = F.when(branch, parsed) if out is None else out.when(branch, parsed)
    return out


def month_start(c: Column | str) -> Column:
    """First day of the calendar month, as a DATE."""
    return F.trunc(_col(c), "month")


def fiscal_year_label(c: Column | str) -> Column:
    """UK fiscal year of a date, April to March, as 'FY2023-24'."""
    d = _col(c)
    start = F.year(d) - F.when(F.month(d) < 4, 1).otherwise(0)
    return F.concat(F.lit("FY"), start.cast("string"), F.lit("-"),
                    F.lpad(((start + 1) % 100).cast("string"), 2, "0"))
