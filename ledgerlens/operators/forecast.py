"""Monthly spend forecasts per series: a yearly pattern, a trailing mean or a trend.

Each series (for example one publisher) has one row per month, so fitting costs a
few windows over calendar-sized groups however many lines the months have. The
yearly pattern is the default: it is learned from the whole history, and spend at
the end of a fiscal year shows in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def month_index(c) -> F.Column:
    """Months since January of year 0, so consecutive months differ by one."""
    return F.year(c) * 12 + F.month(c) - 1


def linear_trend_forecast(monthly: DataFrame, key: str, horizon: int = 3,
                          window_months: int = 24) -> DataFrame:
    """Fit spend = a + b * month on each series' last ``window_months`` months and
    project it ``horizon`` months past the series' last month.

    ``monthly`` has one row per (key, payment_month) with ``spend``. A series
    with one month gets a flat forecast at that month's spend.
    """
    m = monthly.where(F.col("spend").isNotNull()).withColumn("x", month_index("payment_month"))
    last = m.groupBy(key).agg(F.max("x").alias("x_last"))
    recent = m.join(last, key).where(F.col("x") > F.col("x_last") - window_months)
    y = F.col("spend").cast("double")
    x = F.col("x").cast("double")
    fit = recent.groupBy(key, "x_last").agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * y).alias("sxy"), F.sum(x * x).alias("sxx"))
    den = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(den != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / den) \
             .otherwise(F.lit(0.0))
    fit = fit.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n"))
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon")
    out = fit.select(key, "x_last", "n", "slope", "intercept", steps)
    xf = F.col("x_last") + F.col("horizon")
    month = F.make_date(F.floor(xf / 12).cast("int"), (xf % 12 + 1).cast("int"), F.lit(1))
    return out.select(
        key, month.alias("forecast_month"), F.col("horizon").cast("int"),
        F.round(F.col("intercept") + F.col("slope") * xf, 2).alias("forecast_spend"),
        F.lit("linear_trend").alias("method"), F.col("n").alias("history_months"))


def trailing_mean_forecast(monthly: DataFrame, key: str, horizon: int = 3,
                           window_months: int = 12) -> DataFrame:
    """Forecast each of the next ``horizon`` months at the series' mean monthly
    spend over its last ``window_months`` calendar months (months with spend)."""
    m = monthly.where(F.col("spend").isNotNull()).withColumn("x", month_index("payment_month"))
    last = m.groupBy(key).agg(F.max("x").alias("x_last"))
    recent = m.join(last, key).where(F.col("x") > F.col("x_last") - window_months)
    level = recent.groupBy(key, "x_last").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("spend").cast("double")).alias("level"))
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon")
    out = level.select(key, "x_last", "n", "level", steps)
    xf = F.col("x_last") + F.col("horizon")
    month = F.make_date(F.floor(xf / 12).cast("int"), (xf % 12 + 1).cast("int"), F.lit(1))
    return out.select(
        key, month.alias("forecast_month"), F.col("horizon").cast("int"),
        F.round("level", 2).alias("forecast_spend"),
        F.lit("trailing_mean").alias("method"), F.col("n").alias("history_months"))


def yearly_pattern_forecast(monthly: DataFrame, key: str, horizon: int = 3, half_life: int = 12) -> DataFrame:
    """Forecast each of the next ``horizon`` months as the series' level plus what is usual for that calendar month.

    What is usual for a calendar month is its mean difference from the mean of the whole
    history, taken at n / (n + 1) when seen in n years, as single months are lumpy. The level
    is the mean of all months without that difference, a month counting half as much as one
    ``half_life`` months later.
    """
    m = monthly.where(F.col("spend").isNotNull()).select(
        key, month_index("payment_month").alias("x"), F.col("spend").cast("double").alias("y"))
    series, calendar_month = Window.partitionBy(key), Window.partitionBy(key, F.col("x") % 12)
    seen = F.count("y").over(calendar_month)
    usual = (F.avg("y").over(calendar_month) - F.avg("y").over(series)) * seen / (seen + 1)
    split = m.select(key, "x", "y", usual.alias("usual"), F.max("x").over(series).alias("x_last"))
    weight = F.pow(F.lit(0.5), (F.col("x_last") - F.col("x")) / half_life)
    fit = split.groupBy(key, "x_last").agg(
        F.count(F.lit(1)).alias("n"), (F.sum((F.col("y") - F.col("usual")) * weight) / F.sum(weight)).alias("level"),
        # At most twelve entries; the same month of different years has the same one.
        F.map_from_entries(F.collect_set(F.struct(F.col("x") % 12, "usual"))).alias("pattern"))
    out = fit.select(key, "x_last", "n", "level", "pattern", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    xf = F.col("x_last") + F.col("horizon")
    month = F.make_date(F.floor(xf / 12).cast("int"), (xf % 12 + 1).cast("int"), F.lit(1))
    return out.select(
        key, month.alias("forecast_month"), F.col("horizon").cast("int"),
        F.round(F.col("level") + F.coalesce(F.try_element_at("pattern", xf % 12), F.lit(0.0)), 2).alias("forecast_spend"),
        F.lit("yearly_pattern").alias("method"), F.col("n").alias("history_months"))


def forecast(monthly: DataFrame, key: str, horizon: int = 3, method: str = "yearly_pattern",
             window_months: int | None = None) -> DataFrame:
    """Forecast by ``method``: 'yearly_pattern' (all months), 'trailing_mean' (by default of
    the last 12 months) or 'linear_trend' (by default over the last 24)."""
    if method == "yearly_pattern":
        return yearly_pattern_forecast(monthly, key, horizon)
    if method == "trailing_mean":
        return trailing_mean_forecast(monthly, key, horizon, window_months or 12)
    if method == "linear_trend":
        return linear_trend_forecast(monthly, key, horizon, window_months or 24)
    raise ValueError(f"unknown forecast method {method!r}")


def backtest(monthly: DataFrame, key: str, holdout: int = 3, method: str = "yearly_pattern",
             window_months: int | None = None) -> DataFrame:
    """Score :func:`forecast` on each series' last ``holdout`` months.

    The forecast is made from the months before them and compared with the
    spend actually recorded: absolute error, and error in percent of the
    actual (NULL when the actual is zero or missing).
    """
    m = monthly.where(F.col("spend").isNotNull()).withColumn("x", month_index("payment_month"))
    last = m.groupBy(key).agg(F.max("x").alias("_x_last"))
    train = (m.join(last, key).where(F.col("x") <= F.col("_x_last") - holdout)
              .select(key, "payment_month", "spend"))
    fc = forecast(train, key, holdout, method, window_months)
    actual = monthly.select(key, F.col("payment_month").alias("forecast_month"),
                            F.col("spend").cast("double").alias("actual_spend"))
    err = F.col("forecast_spend") - F.col("actual_spend")
    return (fc.join(actual, [key, "forecast_month"], "left")
              .select(key, "forecast_month", "horizon", "method", "actual_spend",
                      "forecast_spend", F.abs(err).alias("abs_error"),
                      F.when(F.col("actual_spend") != 0,
                             100 * F.abs(err) / F.abs(F.col("actual_spend"))).alias("pct_error")))
