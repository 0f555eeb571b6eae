"""Spend forecasts per publisher for budget smoothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.forecast import backtest, forecast
from ledgerlens.plans.ledger import current_lines


def _monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Spend per publisher and payment month, from the latest version of every file."""
    lines = current_lines(spark, folder).where(F.col("payment_month").isNotNull())
    return lines.groupBy("publisher_id", "payment_month").agg(F.sum("amount").alias("spend"))


def monthly_spend_forecast(spark: SparkSession, folder: str, horizon: int = 3,
                           method: str = "yearly_pattern",
                           window_months: int | None = None) -> DataFrame:
    """Next ``horizon`` months' spend per publisher, for budget smoothing.

    History is each publisher's clean lines by payment month. By default each
    month ahead is forecast from the whole history and its yearly pattern;
    ``method='trailing_mean'`` takes the mean of the last 12 months with spend and
    ``method='linear_trend'`` fits a least-squares line to the last 24.
    """
    return forecast(_monthly(spark, folder), "publisher_id", horizon, method, window_months)


def forecast_backtest(spark: SparkSession, folder: str, holdout: int = 3,
                      method: str = "yearly_pattern",
                      window_months: int | None = None) -> DataFrame:
    """How well the monthly forecast would have done per publisher.

    Each publisher's last ``holdout`` months with spend are held back, the
    forecast is made from the months before, and it is set against the spend
    those months actually recorded.
    """
    return backtest(_monthly(spark, folder), "publisher_id", holdout, method, window_months)
