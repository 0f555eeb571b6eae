"""Sketch-based estimates over the clean ledger, for very large ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import estimates
from ledgerlens.plans.ledger import clean_ledger, typed_ledger


def approx_suppliers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct suppliers paid in each month (HyperLogLog++, 1% deviation)."""
    return estimates.approx_distinct_by(typed_ledger(spark, folder), "payment_month",
                                        "supplier", "approx_suppliers", rsd=0.01)


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile line amount per supplier type."""
    return estimates.approx_quantiles(clean_ledger(spark, folder), "supplier_type", "amount")


def approx_top_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Suppliers holding at least one percent of clean lines, with estimated counts."""
    return estimates.heavy_hitters(clean_ledger(spark, folder), "supplier", 0.01, 0.001)
