"""Typing, validation and de-duplication of raw ledger lines."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_start, parse_payment_date
from ledgerlens.functions.money import amount_is_readable, parse_amount
from ledgerlens.functions.text import fill_blank, normalize_name, trim_spaces

# The ten columns of the typed and clean ledger, in output order.
TYPED_COLUMNS = (
    "payment_date", "payment_month", "supplier", "expense_type", "expense_area",
    "supplier_type", "supplier_post_code", "amount", "transaction_number", "description",
)


def typed_columns(raw_date: Column | str = "payment_date",
                  raw_amount: Column | str = "amount") -> list[Column]:
    """The ten typed expressions over raw ledger columns."""
    date = parse_payment_date(raw_date)
    return [
        date.alias("payment_date"),
        month_start(date).alias("payment_month"),
        normalize_name("supplier").alias("supplier"),
        trim_spaces("expense_type").alias("expense_type"),
        trim_spaces("expense_area").alias("expense_area"),
        fill_blank("supplier_type").alias("supplier_type"),
        trim_spaces("supplier_post_code").alias("supplier_post_code"),
        parse_amount(raw_amount).alias("amount"),
        F.col("transaction_number"),
        F.col("description"),
    ]


def standardize(raw: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Type raw lines into the ten ledger columns, one row out per row in.

    Dates read as day-first or ISO (real dates only), supplier names are
    upper-cased and trimmed, categories and post codes trimmed, a blank
    supplier type becomes 'Unknown', and amounts are read exactly; anything
    unreadable becomes NULL. ``keep`` passes extra raw columns through after
    the ten, for joins such as the file a line came from.
    """
    return raw.select(*typed_columns(), *[F.col(c) for c in keep])


def amount_fault(raw_amount: Column | str = "amount") -> Column:
    """True where a present amount cannot be read."""
    c = F.col(raw_amount) if isinstance(raw_amount, str) else raw_amount
    return c.isNotNull() & ~F.coalesce(amount_is_readable(c), F.lit(False))


def date_fault(raw_date: Column | str = "payment_date") -> Column:
    """True where a present payment date cannot be read."""
    c = F.col(raw_date) if isinstance(raw_date, str) else raw_date
    return c.isNotNull() & parse_payment_date(c).isNull()


def standardize_strict(raw: DataFrame) -> DataFrame:
    """As :func:`standardize`, but the job fails on any unreadable amount or date.

    The check is a filter, so it runs on every row however the result is used
    later (a projection could be pruned away; a filter cannot), and whichever
    task meets a bad row first fails the whole job with the value in the message.
    """
    bad_amount = amount_fault("amount")
    bad_date = date_fault("payment_date")
    guard = (F.when(bad_amount, F.raise_error(F.concat(
                F.lit("unreadable amount: '"), F.col("amount"), F.lit("'"))))
             .when(bad_date, F.raise_error(F.concat(
                F.lit("unreadable payment_date: '"), F.col("payment_date"), F.lit("'"))))
             .otherwise(F.lit(True)))
    return raw.where(guard).select(*typed_columns())


def with_fault_reason(raw: DataFrame) -> DataFrame:
    """Add ``reason``: 'amount', 'date', 'amount and date', or NULL for a good line."""
    a, d = amount_fault("amount"), date_fault("payment_date")
    reason = (F.when(a & d, F.lit("amount and date"))
              .when(a, F.lit("amount"))
              .when(d, F.lit("date")))
    return raw.withColumn("reason", reason)


def quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into (good typed lines, quarantined lines with reasons).

    Together the two outputs hold every input row exactly once. NULL values are
    not faults: they pass through as NULL.
    """
    tagged = with_fault_reason(raw)
    good = tagged.where(F.col("reason").isNull()).select(*typed_columns())
    bad = tagged.where(F.col("reason").isNotNull()).select(
        "source_file", "line_no",
        F.col("amount").alias("raw_amount"),
        F.col("payment_date").alias("raw_payment_date"),
        "reason")
    return good, bad


def deduplicate(typed: DataFrame, columns: Iterable[str] = TYPED_COLUMNS) -> DataFrame:
    """Keep one row of each set equal on all the given columns (NULL equals NULL).

    Lines that share a transaction number but differ in amount are different
    rows and all survive, so split payments are kept. Spark plans this as a
    partial aggregate before the shuffle, so repeated rows collapse map-side.
    """
    return typed.select(*columns).distinct()
