"""Spend reports over the clean ledger.

Every report starts from per-group exact sums, which Spark computes with a
partial aggregate on each task before the shuffle, so a supplier holding a
large share of the lines adds one row per task, not a hot partition. Rankings
never sort the whole table on one task: top-k uses Spark's bounded
take-ordered plan, per-group top-k filters a row number so Spark inserts a
group limit before the shuffle, and the full ranking uses a range-partitioned
prefix sum.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import fiscal_year_label
from ledgerlens.functions.money import (billions, exact_mean, millions,
                                        percent, ratio_double, round_half_up)
from ledgerlens.operators.ranking import part_offsets, range_parts


def group_totals(df: DataFrame, by: Sequence[str] | str, value: str = "amount",
                 count_name: str = "txns") -> DataFrame:
    """Exact sum of non-NULL values and row count per group (NULL keys are groups)."""
    keys = [by] if isinstance(by, str) else list(by)
    return df.groupBy(*keys).agg(F.sum(value).alias("spend"),
                                 F.count(F.lit(1)).alias(count_name))


def _rank_order(key: str) -> list[Column]:
    return [F.col("spend").desc_nulls_last(), F.col(key).asc_nulls_last()]


def headline_kpis(clean: DataFrame) -> DataFrame:
    """Lines, distinct suppliers, total in billions (2 places), mean line (0 places).

    Totals are first taken per supplier, so the distinct count is a plain
    count of groups and no row is duplicated for it before the shuffle.
    """
    per = clean.groupBy("supplier").agg(F.count(F.lit(1)).alias("n"),
                                        F.sum("amount").alias("s"),
                                        F.count("amount").alias("k"))
    agg = per.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("transactions"),
                  F.count("supplier").alias("suppliers"),
                  F.sum("s").alias("s"), F.coalesce(F.sum("k"), F.lit(0)).alias("k"))
    return agg.select("transactions", "suppliers",
                      billions("s", 2).alias("total_spend_bn"),
                      round_half_up(exact_mean("s", "k"), 0).alias("avg_transaction"))


def top_spenders(clean: DataFrame, by: str = "supplier", n: int | None = 10) -> DataFrame:
    """Largest groups by unrounded spend, in millions to one place, with line counts."""
    totals = group_totals(clean, by).orderBy(*_rank_order(by))
    if n is not None:
        totals = totals.limit(n)
    return totals.select(by, millions("spend").alias("spend_m"), "txns")


def concentration(clean: DataFrame, by: str = "supplier",
                  tops: Sequence[int] = (10, 50)) -> DataFrame:
    """Share of all spend held by the N largest groups, for each N in ``tops``.

    Only the largest ``max(tops)`` group sums reach the final step (a bounded
    top-k); the grand total is a separate one-row aggregate. Ties cannot
    change a sum of the N largest values. Zero or missing totals give NULL.
    """
    totals = group_totals(clean, by).select(by, "spend")
    k = max(tops)
    top = (totals.where(F.col("spend").isNotNull())
                 .orderBy(*_rank_order(by)).limit(k)
                 .withColumn("rn", F.row_number().over(Window.orderBy(*_rank_order(by)))))
    top_sums = top.agg(*[F.sum(F.when(F.col("rn") <= t, F.col("spend"))).alias(f"s{t}")
                         for t in tops])
    grand = totals.agg(F.sum("spend").alias("grand"))
    return top_sums.crossJoin(grand).select(
        *[percent(f"s{t}", "grand").alias(f"top{t}_pct") for t in tops])


def concentration_within(clean: DataFrame, within: str, by: str = "supplier",
                         tops: Sequence[int] = (10, 50)) -> DataFrame:
    """:func:`concentration` per segment (supplier type, publisher, month...).

    The row-number filter lets Spark cut each segment to its best ``max(tops)``
    rows on every task before the shuffle, so a segment holding a third of
    all suppliers never lands whole on one task.
    """
    totals = group_totals(clean, [within, by]).select(within, by, "spend")
    k = max(tops)
    w = Window.partitionBy(within).orderBy(*_rank_order(by))
    ranked = (totals.withColumn("rn", F.row_number().over(w))
                    .where(F.col("rn") <= k))
    top_sums = ranked.groupBy(within).agg(
        *[F.sum(F.when(F.col("rn") <= t, F.col("spend"))).alias(f"s{t}") for t in tops])
    seg = totals.groupBy(within).agg(F.sum("spend").alias("grand"),
                                     F.count(F.lit(1)).alias("groups"))
    joined = seg.join(top_sums, within, "left")
    return joined.select(within, "groups",
                         *[percent(f"s{t}", "grand").alias(f"top{t}_pct") for t in tops])


def monthly_trend(clean: DataFrame) -> DataFrame:
    """Spend in millions and lines per payment month, months ascending, NULL last."""
    return (group_totals(clean, "payment_month")
            .orderBy(F.col("payment_month").asc_nulls_last())
            .select("payment_month", millions("spend").alias("spend_m"), "txns"))


def spend_tiers(clean: DataFrame, by: str = "expense_type", high: float | Decimal = 100_000_000,
                medium: float | Decimal = 10_000_000, limit: int | None = 15) -> DataFrame:
    """Label each group High, Medium or Low on its unrounded sum, largest first.

    Bounds are inclusive; a NULL or negative sum is Low.
    """
    hi, med = Decimal(str(high)), Decimal(str(medium))
    tier = (F.when(F.col("spend") >= F.lit(hi), "High")
             .when(F.col("spend") >= F.lit(med), "Medium").otherwise("Low"))
    totals = group_totals(clean, by).orderBy(*_rank_order(by))
    if limit is not None:
        totals = totals.limit(limit)
    return totals.select(by, millions("spend").alias("spend_m"), tier.alias("tier"))


def spend_mix(clean: DataFrame, by: str = "supplier_type") -> DataFrame:
    """Spend in billions and share of the total per segment."""
    totals = group_totals(clean, by)
    grand = totals.agg(F.sum("spend").alias("grand"))
    return totals.crossJoin(grand).select(
        by, billions("spend", 2).alias("spend_bn"), percent("spend", "grand").alias("spend_pct"))


def area_spend(clean: DataFrame, by: str = "expense_area") -> DataFrame:
    """Spend in millions and lines per group."""
    return group_totals(clean, by).select(by, millions("spend").alias("spend_m"), "txns")


def monthly_totals(clean: DataFrame) -> DataFrame:
    """Exact spend and lines per non-NULL payment month."""
    return group_totals(clean.where(F.col("payment_month").isNotNull()), "payment_month")


def monthly_change(clean: DataFrame) -> DataFrame:
    """Each month's spend beside the calendar month before it, with the change in percent.

    The previous month is found by joining month totals to themselves one
    month apart, so a gap gives NULL rather than comparing across it.
    """
    m = monthly_totals(clean).select("payment_month", "spend")
    prev = m.select(F.add_months("payment_month", 1).alias("payment_month"),
                    F.col("spend").alias("prev_spend"))
    return (m.join(prev, "payment_month", "left")
             .select("payment_month", "spend", "prev_spend",
                     ratio_double(F.col("spend") - F.col("prev_spend"), "prev_spend")
                     .alias("change_pct")))


def top_per_group(clean: DataFrame, within: str, by: str = "supplier",
                  n: int = 3) -> DataFrame:
    """The ``n`` largest groups by spend within each segment, ranked 1..n."""
    totals = group_totals(clean.where(F.col(within).isNotNull()), [within, by])
    w = Window.partitionBy(within).orderBy(*_rank_order(by))
    return (totals.withColumn("rank", F.row_number().over(w))
                  .where(F.col("rank") <= n)
                  .select(within, "rank", by, "spend"))


def pivot_by_segment(clean: DataFrame, segment: str, values: dict[str, str],
                     other: str | None = "other_m") -> DataFrame:
    """Monthly spend in millions with one column per listed segment value.

    A single aggregate with one conditional sum per column, so the pivot costs
    one shuffle and never needs the distinct values up front.
    """
    rows = clean.where(F.col("payment_month").isNotNull())
    listed = list(values)
    aggs = [F.sum(F.when(F.col(segment) == v, F.col("amount"))).alias(name)
            for v, name in values.items()]
    if other:
        aggs.append(F.sum(F.when(~F.col(segment).isin(listed), F.col("amount"))).alias(other))
    names = list(values.values()) + ([other] if other else [])
    out = rows.groupBy("payment_month").agg(*aggs)
    return out.select("payment_month", *[millions(c).alias(c) for c in names])


def spend_peaks(clean: DataFrame, factor: float = 1.25) -> DataFrame:
    """Months with spend above ``factor`` times the median month.

    'broad' when the month's line count is also above the median line count,
    else 'lumpy'. Medians are exact, the mean of the middle two for an even
    number of months. The month table is bounded by the calendar, so its
    medians are taken over one small sorted array.
    """
    m = monthly_totals(clean)
    arrays = m.agg(F.array_sort(F.collect_list("spend")).alias("sp"),
                   F.array_sort(F.collect_list("txns")).alias("tx"))

    def median(arr: str) -> Column:
        n = F.size(arr)
        lo = F.element_at(arr, F.floor((n + 1) / 2).cast("int"))
        hi = F.element_at(arr, F.floor(n / 2).cast("int") + 1)
        return (lo + hi) / 2

    med = arrays.select(median("sp").alias("med_spend"),
                        median("tx").cast("double").alias("med_txns"))
    fac = F.lit(Decimal(str(factor)))
    return (m.crossJoin(med)
             .where(F.col("spend") > fac * F.col("med_spend"))
             .select("payment_month", millions("spend").alias("spend_m"), "txns",
                     F.when(F.col("txns") > F.col("med_txns"), "broad")
                      .otherwise("lumpy").alias("shape")))


def fiscal_year_summary(clean: DataFrame) -> DataFrame:
    """Spend per April-to-March fiscal year and the share paid in March."""
    rows = clean.where(F.col("payment_month").isNotNull())
    out = (rows.groupBy(fiscal_year_label("payment_month").alias("fiscal_year"))
               .agg(F.count(F.lit(1)).alias("lines"),
                    F.sum("amount").alias("spend"),
                    F.sum(F.when(F.month("payment_month") == 3, F.col("amount"))).alias("march")))
    return out.select("fiscal_year", "lines", "spend",
                      ratio_double(F.coalesce("march", F.lit(Decimal(0))), "spend")
                      .alias("year_end_pct"))


def supplier_profile(clean: DataFrame) -> DataFrame:
    """Per supplier: first and last payment, active months, lines, spend and types seen.

    Rows are first reduced per supplier and month, so active months are a
    count of groups; types seen per supplier are a handful of spellings.
    """
    rows = clean.where(F.col("supplier").isNotNull())
    per_month = rows.groupBy("supplier", "payment_month").agg(
        F.min("payment_date").alias("first"), F.max("payment_date").alias("last"),
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"),
        F.collect_set("supplier_type").alias("types"))
    return per_month.groupBy("supplier").agg(
        F.min("first").alias("first_payment"),
        F.max("last").alias("last_payment"),
        F.count("payment_month").alias("active_months"),
        F.sum("n").cast("bigint").alias("lines"),
        F.sum("s").alias("spend"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("types")))).alias("supplier_types"))


def new_suppliers_by_month(clean: DataFrame) -> DataFrame:
    """Active suppliers per month and those paid for the first time that month."""
    pairs = (clean.where(F.col("supplier").isNotNull() & F.col("payment_month").isNotNull())
                  .select("payment_month", "supplier").distinct())
    first = pairs.groupBy("supplier").agg(F.min("payment_month").alias("first_month"))
    return (pairs.join(first, "supplier")
                 .groupBy("payment_month")
                 .agg(F.count(F.lit(1)).alias("active_suppliers"),
                      F.count_if(F.col("payment_month") == F.col("first_month"))
                       .alias("new_suppliers")))


def ranked_cumulative(totals: DataFrame, key: str, value: str = "spend",
                      partitions: int | None = None) -> DataFrame:
    """Rank every group by ``value`` (descending, NULL last, ties by key) with the
    running share of the total.

    A global running sum without a window over one partition: each range
    partition ranks and sums its own rows, and per-partition counts and sums
    give every partition its offsets.
    """
    order = [F.col(value).desc_nulls_last(), F.col(key).asc_nulls_last()]
    parts = range_parts(totals, order, partitions)
    w = Window.partitionBy("_part").orderBy(*order)
    zero = F.lit(Decimal(0))
    local = (parts.withColumn("_rank", F.row_number().over(w))
                  .withColumn("_running", F.sum(F.coalesce(F.col(value), zero))
                              .over(w.rowsBetween(Window.unboundedPreceding, 0))))
    offsets = part_offsets(parts, {"_n": F.count(F.lit(1)),
                                   "_s": F.coalesce(F.sum(value), zero)})
    return (local.join(F.broadcast(offsets), "_part")
                 .select(key, value,
                         (F.col("_rank") + F.col("_n_before")).cast("bigint").alias("rank"),
                         ratio_double(F.col("_running") + F.col("_s_before"), "_s_total")
                         .alias("cumulative_pct")))
