"""Payments that deserve a second look, and who drove the change in spend.

All functions take distinct lines with their publisher (``publisher_id`` and the ten typed
columns) and compare exact decimals.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import fiscal_year_label
from ledgerlens.operators.ranking import group_medians


def unusual_payments(lines: DataFrame, factor: int | Decimal = 10) -> DataFrame:
    """Lines worth at least ``factor`` times the median positive amount of their supplier.

    ``usual_amount`` is that median over all publishers. NULL, zero and negative amounts
    play no part.
    """
    paid = lines.where("supplier IS NOT NULL AND amount > 0")
    usual = group_medians(paid.select("supplier", "amount"), "supplier", "amount")
    return (paid.join(usual, "supplier").where(F.col("amount") * 2 >= F.col("middle_sum") * F.lit(factor))
                .select("publisher_id", "supplier", "payment_date", "amount", "transaction_number", "description",
                        (F.col("middle_sum").cast("double") / 2).alias("usual_amount")))


def repeat_payments(lines: DataFrame) -> DataFrame:
    """Payments that follow an equal one under another transaction number.

    A payment is a distinct publisher, supplier, amount, date and transaction number, none of
    them NULL and the amount above 0. The latest equal payment before it (on the same date,
    by transaction number) is named, with the days between.
    """
    key = ["publisher_id", "supplier", "amount"]
    known = " AND ".join(f"{c} IS NOT NULL" for c in ("publisher_id", "supplier", "payment_date", "transaction_number"))
    paid = lines.where(f"{known} AND amount > 0").select(*key, "payment_date", "transaction_number").distinct()
    order = Window.partitionBy(*key).orderBy("payment_date", "transaction_number")
    before = F.struct(F.lag("payment_date").over(order).alias("date"), F.lag("transaction_number").over(order).alias("number"))
    stepped = paid.withColumn("_before", before)
    # In a run of one transaction's payments, all look back to the payment before the run.
    new_run = F.when(F.col("_before.number") != F.col("transaction_number"), F.col("_before"))
    looked = stepped.withColumn("_previous", F.last(new_run, ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return looked.where("_previous IS NOT NULL").select(
        *key, "payment_date", "transaction_number", F.col("_previous.date").alias("previous_date"),
        F.col("_previous.number").alias("previous_transaction"),
        F.datediff("payment_date", "_previous.date").alias("days_apart"))


def split_purchases(lines: DataFrame, limit: int | Decimal = 100_000, days: int = 7) -> DataFrame:
    """Days on which payments below ``limit`` reach it together with those of the days before.

    Lines of one publisher, supplier, date and transaction number are one payment. For each
    publisher, supplier and date with a payment above 0 and below ``limit``, those of the last
    ``days`` calendar days are added up; two or more worth ``limit`` together give a row.
    """
    key = ["publisher_id", "supplier"]
    known = " AND ".join(f"{c} IS NOT NULL" for c in (*key, "payment_date", "transaction_number"))
    paid = (lines.where(known).groupBy(*key, "payment_date", "transaction_number").agg(F.sum("amount").alias("value"))
                 .where((F.col("value") > 0) & (F.col("value") < F.lit(limit))))
    # One row per day keeps the window small, however many payments a supplier gets.
    daily = paid.groupBy(*key, "payment_date").agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("value"))
    recent = Window.partitionBy(*key).orderBy(F.unix_date("payment_date")).rangeBetween(1 - days, 0)
    summed = daily.select(*key, "payment_date", F.sum("n").over(recent).alias("payments"),
                          F.sum("value").over(recent).cast("decimal(28,2)").alias("total"))
    return summed.where((F.col("payments") >= 2) & (F.col("total") >= F.lit(limit)))


def supplier_year_change(lines: DataFrame) -> DataFrame:
    """Each supplier's spend in a fiscal year and the year before, gained and lost ones included.

    Only years that have lines, as has the year before, are compared.
    """
    year = F.year("payment_month") - F.when(F.month("payment_month") < 4, 1).otherwise(0)
    spent = (lines.where("supplier IS NOT NULL AND payment_month IS NOT NULL").groupBy(year.alias("year"), "supplier")
                  .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("paid")))
    years = spent.select("year").distinct()
    compared = years.join(years.select((F.col("year") + 1).alias("year")), "year")
    nothing = F.lit(0).cast(spent.schema["paid"].dataType)
    sides = spent.select("year", "supplier", F.col("paid").alias("spend"), nothing.alias("prior_spend")).unionByName(
        spent.select((F.col("year") + 1).alias("year"), "supplier", nothing.alias("spend"), F.col("paid").alias("prior_spend")))
    exact = lambda c: F.sum(c).cast("decimal(28,2)").alias(c)
    return (sides.join(compared, "year", "left_semi").groupBy("year", "supplier").agg(exact("spend"), exact("prior_spend"))
                 .select(fiscal_year_label(F.make_date("year", F.lit(4), F.lit(1))).alias("fiscal_year"), "supplier", "spend",
                         "prior_spend", (F.col("spend") - F.col("prior_spend")).cast("decimal(28,2)").alias("change")))
