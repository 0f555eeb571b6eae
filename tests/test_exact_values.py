"""Expected values written out by hand for amounts, rounding and frequent suppliers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.functions.money import amount_is_readable, parse_amount
from ledgerlens.operators import profiling
from ledgerlens.operators.analysis import concentration_within, headline_kpis, monthly_trend, spend_mix
from ledgerlens.operators.estimates import heavy_hitters


def test_amounts_with_line_breaks_or_too_many_digits_are_unreadable(spark):
    texts = ["100", "100\n", "12.50\r\n", "99999999999999999", "£1,250.5", None]
    rows = spark.createDataFrame([(t,) for t in texts], "a string").select(
        parse_amount("a").alias("v"), amount_is_readable("a").alias("ok")).collect()
    assert [(r.v, r.ok) for r in rows] == [
        (Decimal("100.00"), True), (None, False), (None, False), (None, False), (Decimal("1250.50"), True), (None, None)]


def _clean(spark, rows):
    return spark.createDataFrame([(s, t, Decimal(a) if a else None, m) for s, t, a, m in rows],
                                 "supplier string, supplier_type string, amount decimal(18,2), payment_month string") \
        .withColumn("payment_month", F.col("payment_month").cast("date"))


def test_headline_total_is_rounded_once(spark):
    row = headline_kpis(_clean(spark, [("A", "Vendor", "4999999.99", None)])).first()
    assert (row.transactions, row.suppliers, row.total_spend_bn, row.avg_transaction) == (1, 1, 0.0, 5000000.0)


def test_frequent_null_supplier_is_reported_once(spark):
    rows = spark.createDataFrame([(None,)] * 60 + [("A",)] * 40, "supplier string")
    got = [(r.supplier, r.est_lines) for r in heavy_hitters(rows, "supplier").collect()]
    assert sorted(got, key=str) == [("A", 40), (None, 60)]


def test_reports_on_a_ledger_small_enough_to_add_up_by_hand(spark):
    clean = _clean(spark, [
        ("A", "Vendor", "3000000.00", "2024-01-01"), ("B", "Vendor", "1000000.00", "2024-01-01"),
        ("A", "Grant", "4000000.00", "2024-02-01"), (None, "Grant", None, None)])
    assert [(str(r.payment_month), r.spend_m, r.txns) for r in monthly_trend(clean).collect()] == [
        ("2024-01-01", 4.0, 2), ("2024-02-01", 4.0, 1), ("None", None, 1)]
    assert {r.supplier_type: r.spend_pct for r in spend_mix(clean, "supplier_type").collect()} == {"Vendor": 50.0, "Grant": 50.0}
    shares = {r.supplier_type: r for r in concentration_within(clean, "supplier_type").collect()}
    assert shares.keys() == {"Vendor", "Grant"}
    assert profiling.row_count(clean).first()[0] == 4
