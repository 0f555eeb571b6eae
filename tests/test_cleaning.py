"""Typing, strict typing, quarantine and de-duplication on small hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens.functions.dates import parse_payment_date
from ledgerlens.functions.money import parse_amount
from ledgerlens.functions.text import fill_blank, normalize_name, trim_spaces
from ledgerlens.operators import audit
from ledgerlens.operators.cleaning import deduplicate, quarantine, standardize, standardize_strict

RAW_SCHEMA = ("source_file string, line_no int, payment_date string, supplier string, "
              "expense_type string, expense_area string, supplier_type string, "
              "supplier_post_code string, amount string, transaction_number string, "
              "description string")


def raw(spark, rows):
    full = [(r + (None,) * 11)[:11] for r in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)


def one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_dates(spark):
    got = one(spark, parse_payment_date("v"),
              ["13/01/2024", "2024-01-13", "31/02/2024", "TBC", "2024-13-01", "1.3.2024",
               "1/03/2024", None, " 13/01/2024"])
    d = dt.date(2024, 1, 13)
    assert got == [d, d, None, None, None, None, None, None, None]


def test_amounts(spark):
    got = one(spark, parse_amount("v"),
              ["1,234.50", "£25,000", "-£5.00", None, "n/a", "(12.50)", "", "12d", "NaN",
               "1 250.00", "£-", "#REF!", "30,000", " 7.5 ", "1.234"])
    assert got == [Decimal("1234.50"), Decimal("25000.00"), Decimal("-5.00"), None, None, None,
                   None, None, None, None, None, None, Decimal("30000.00"), Decimal("7.50"), None]


def test_names_and_blanks(spark):
    # Made-up payee names with padding and a no-break space.
    nbsp = " "
    assert one(spark, normalize_name("v"), ["acme", " ACME ", "acme" + nbsp, "A  CME", "crème"]) \
        == ["ACME", "ACME", "ACME", "A  CME", "CRÈME"]
    assert one(spark, fill_blank("v"), [None, "", "  ", " Grant "]) == \
        ["Unknown", "Unknown", "Unknown", "Grant"]
    assert one(spark, trim_spaces("v"), [None, "", "  ", "\tx\n"]) == [None, "", "", "\tx\n"]


def test_standardize_keeps_rows_and_dedup_keeps_split_payments(spark):
    # Made-up ledger lines: one payee spelled three ways, a split payment and a copy.
    rows = [
        ("f1", 1, "01/02/2024", "Acme", "Fees ", "Area", "Vendor", "PC1", "1,000", "T1", "a"),
        ("f1", 2, "01/02/2024", " ACME", "Fees", "Area", "Vendor", "PC1", "1000.00", "T1", "a"),
        ("f2", 3, "01/02/2024", "acme", "Fees", "Area", "Vendor", "PC1", "500", "T1", "a"),
        ("f2", 4, "01/02/2024", "acme", "Fees", "Area", "Vendor", "ZZ9", "500", "T1", "a"),
    ]
    typed = standardize(raw(spark, rows))
    assert typed.count() == 4
    clean = deduplicate(typed)
    assert clean.count() == 3
    assert deduplicate(clean).count() == 3
    assert audit.split_payments(typed).first()[0] == 1
    assert audit.split_payments(raw(spark, rows)).first()[0] == 1
    summary = audit.duplicate_summary(typed).first()
    assert tuple(summary) == (2, 4, 2)


def test_duplicate_summary_without_copies(spark):
    typed = standardize(raw(spark, [("f", 1, "01/02/2024", "A", None, None, None, None, "1")]))
    assert tuple(audit.duplicate_summary(typed).first()) == (0, None, None)


def test_strict_typing_fails_and_names_value(spark):
    bad = raw(spark, [("f", 1, "01/02/2024", "A", None, None, None, None, "12d")])
    with pytest.raises(Exception, match="12d"):
        standardize_strict(bad).count()
    good = raw(spark, [("f", 1, None, "A", None, None, None, None, None)])
    assert standardize_strict(good).count() == 1


def test_quarantine_splits_every_row_once(spark):
    rows = [
        ("f", 1, "01/02/2024", "A", None, None, None, None, "1"),
        ("f", 2, "31/02/2024", "A", None, None, None, None, "1"),
        ("f", 3, "01/02/2024", "A", None, None, None, None, "n/a"),
        ("f", 4, "TBC", "A", None, None, None, None, "n/a"),
        ("f", 5, None, "A", None, None, None, None, None),
    ]
    good, bad = quarantine(raw(spark, rows))
    assert good.count() == 2
    reasons = dict(bad.select("line_no", "reason").collect())
    assert reasons == {2: "date", 3: "amount", 4: "amount and date"}


def test_amount_sanity_on_empty_input(spark):
    empty = standardize(raw(spark, []))
    assert tuple(audit.amount_sanity(empty).first()) == (0, None, None, None)
    assert audit.amount_sanity(empty).schema["rows"].dataType.simpleString() == "bigint"


def test_typed_columns_order(spark):
    typed = standardize(raw(spark, []))
    assert typed.columns == ["payment_date", "payment_month", "supplier", "expense_type",
                             "expense_area", "supplier_type", "supplier_post_code", "amount",
                             "transaction_number", "description"]
    assert typed.schema["amount"].dataType.simpleString() == "decimal(18,2)"
