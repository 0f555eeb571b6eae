"""Spend reports on small hand-built ledgers: ties, bounds, skew, gaps and empties."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlens.operators import analysis

CLEAN_SCHEMA = ("payment_date date, payment_month date, supplier string, expense_type string, "
                "expense_area string, supplier_type string, supplier_post_code string, "
                "amount decimal(18,2), transaction_number string, description string")


def clean(spark, rows):
    full = []
    for i, (month, supplier, amount, etype) in enumerate(rows):
        full.append((month, month, supplier, etype, "A", "Vendor", None,
                     None if amount is None else Decimal(str(amount)), str(i), None))
    return spark.createDataFrame(full, CLEAN_SCHEMA)


M1, M2, M4 = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 4, 1)


def test_ties_break_by_name(spark):
    rows = [(M1, f"S{i:02d}", 100, "t") for i in range(12)]
    top = analysis.top_spenders(clean(spark, rows), "supplier", 10).collect()
    assert [r.supplier for r in top] == [f"S{i:02d}" for i in range(10)]
    conc = analysis.concentration(clean(spark, rows)).first()
    assert (conc.top10_pct, conc.top50_pct) == (83.3, 100.0)


def test_tier_bounds_are_inclusive(spark):
    rows = [(M1, "a", 100_000_000.00, "High1"), (M1, "a", 99_999_999.99, "Med1"),
            (M1, "a", 10_000_000.00, "Med2"), (M1, "a", 9_999_999.99, "Low1"),
            (M1, "a", None, "Low2"), (M1, "a", -5, "Low3")]
    tiers = dict(analysis.spend_tiers(clean(spark, rows), limit=None)
                 .select("expense_type", "tier").collect())
    assert tiers == {"High1": "High", "Med1": "Medium", "Med2": "Medium", "Low1": "Low",
                     "Low2": "Low", "Low3": "Low"}


def test_zero_total_gives_null_shares(spark):
    rows = [(M1, "a", 5, "t"), (M1, "b", -5, "t")]
    conc = analysis.concentration(clean(spark, rows)).first()
    assert (conc.top10_pct, conc.top50_pct) == (None, None)
    empty = analysis.concentration(clean(spark, [])).first()
    assert (empty.top10_pct, empty.top50_pct) == (None, None)


def test_skewed_supplier_same_result_at_any_partitioning(spark):
    rows = [(M1, "HOT", 10, "t")] * 3000 + [(M1, f"S{i}", i, "t") for i in range(200)]
    base = clean(spark, rows)
    a = analysis.top_spenders(base).collect()
    b = analysis.top_spenders(base.repartition(37)).collect()
    c = analysis.concentration(base.repartition(3)).collect()
    assert a == b and a[0].supplier == "HOT" and a[0].txns == 3000
    assert c == analysis.concentration(base).collect()


def test_monthly_trend_orders_null_last_and_change_skips_gaps(spark):
    rows = [(M1, "a", 10, "t"), (M2, "a", 20, "t"), (M4, "a", 40, "t"), (None, "a", 1, "t")]
    trend = analysis.monthly_trend(clean(spark, rows)).collect()
    assert [r.payment_month for r in trend] == [M1, M2, M4, None]
    change = {r.payment_month: r.change_pct for r in
              analysis.monthly_change(clean(spark, rows)).collect()}
    assert change == {M1: None, M2: 100.0, M4: None}


def test_spend_peaks_shapes(spark):
    rows = ([(dt.date(2024, m, 1), "a", 20, "t") for m in (1, 2, 4, 6) for _ in range(5)]
            + [(dt.date(2024, 3, 1), "b", 12, "t")] * 25
            + [(dt.date(2024, 5, 1), "c", 600, "t")])
    peaks = {r.payment_month: r.shape for r in analysis.spend_peaks(clean(spark, rows)).collect()}
    assert peaks == {dt.date(2024, 3, 1): "broad", dt.date(2024, 5, 1): "lumpy"}


def test_pareto_matches_brute_force_and_concentration(spark):
    rows = [(M1, f"S{i:03d}", (i * 37) % 101 + 1, "t") for i in range(300)] + [(M1, None, 50, "t")]
    df = clean(spark, rows)
    totals = analysis.group_totals(df, "supplier").select("supplier", "spend")
    got = analysis.ranked_cumulative(totals, "supplier", "spend", partitions=5).collect()
    expected = sorted(((r.supplier, r.spend) for r in totals.collect()),
                      key=lambda x: (-x[1], (x[0] is None, x[0] or "")))
    grand = sum(s for _, s in expected)
    run = Decimal(0)
    by_name = {r.supplier: r for r in got}
    for rank, (name, spend) in enumerate(expected, 1):
        run += spend
        assert by_name[name].rank == rank
        assert abs(by_name[name].cumulative_pct - float(run * 100 / grand)) < 1e-9
    top10 = analysis.concentration(df).first().top10_pct
    assert round(by_name[expected[9][0]].cumulative_pct, 1) == top10


def test_monthly_and_category_sums_equal_total(spark):
    rows = [(dt.date(2024, 1 + i % 5, 1), f"S{i % 7}", i * 3 + 1, f"E{i % 4}") for i in range(100)]
    df = clean(spark, rows)
    total = sum(i * 3 + 1 for i in range(100))
    by_month = analysis.group_totals(df, "payment_month").agg({"spend": "sum"}).first()[0]
    by_type = analysis.group_totals(df, "expense_type").agg({"spend": "sum"}).first()[0]
    assert by_month == by_type == Decimal(total)


def test_empty_reports(spark):
    empty = clean(spark, [])
    k = analysis.headline_kpis(empty).first()
    assert tuple(k) == (0, 0, None, None)
    assert analysis.monthly_trend(empty).count() == 0
    assert analysis.top_spenders(empty).count() == 0
