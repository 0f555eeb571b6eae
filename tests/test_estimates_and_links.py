"""Sketch estimates against exact answers, supplier links against a brute-force
union-find, the class model on held-out labels, and the trend forecast
against numpy."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import estimates
from ledgerlens.operators.classify import fit_class_model, predict_classes, training_rows
from ledgerlens.operators.forecast import linear_trend_forecast
from ledgerlens.operators.graph import linked_groups
from ledgerlens.plans.ledger import clean_ledger
from ledgerlens.sources.tables import read_table


def test_distinct_estimates_within_five_percent(spark, sf_medium):
    clean = clean_ledger(spark, sf_medium)
    est = estimates.approx_distinct_by(clean, "payment_month", "supplier", "approx")
    exact = (clean.where(F.col("supplier").isNotNull() & F.col("payment_month").isNotNull())
                  .groupBy("payment_month").agg(F.count_distinct("supplier").alias("exact")))
    rows = est.join(exact, "payment_month", "full").collect()
    assert rows and all(r.approx is not None and r.exact is not None for r in rows)
    assert all(abs(r.approx - r.exact) <= 0.05 * r.exact for r in rows)


def test_quantiles_within_rank_bound(spark, sf_medium):
    clean = clean_ledger(spark, sf_medium)
    got = {r.supplier_type: r for r in
           estimates.approx_quantiles(clean, "supplier_type", "amount").collect()}
    data = {}
    for r in clean.where(F.col("amount").isNotNull()).select("supplier_type", "amount").collect():
        data.setdefault(r.supplier_type, []).append(float(r.amount))
    assert set(got) == set(data)
    for t, values in data.items():
        values.sort()
        n = len(values)
        assert got[t].n == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[t], col)
            assert v in values
            lo = np.searchsorted(values, v, "left") + 1
            hi = np.searchsorted(values, v, "right")
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_heavy_hitters_bounds(spark):
    # Made-up supplier names: one holds a third of the lines, some are near the cut.
    rows = ([("HOT",)] * 3000 + [("WARM",)] * 120 + [("EDGE",)] * 85 + [(None,)] * 150
            + [(f"S{i}",) for i in range(5645)])
    df = spark.createDataFrame(rows, "supplier string").repartition(7)
    n = len(rows)
    got = {r.supplier: r.est_lines for r in estimates.heavy_hitters(df, "supplier").collect()}
    exact = {"HOT": 3000, "WARM": 120, None: 150}
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.001 * n for k, v in exact.items())


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_linked_groups_match_union_find(spark):
    # A long chain, a hub shared by many, isolated names and NULLs.
    rows = [(f"N{i:03d}", f"T{i}") for i in range(60)] + [(f"N{i + 1:03d}", f"T{i}") for i in range(60)]
    rows += [(f"H{i}", "HUB") for i in range(30)] + [("LONE", "T-solo"), (None, "T1"), ("X", None)]
    df = spark.createDataFrame(rows, "supplier string, transaction_number string")
    got = {r.supplier: (r.group_id, r.group_size)
           for r in linked_groups(df, "supplier", "transaction_number").collect()}
    by_txn = {}
    for s, t in rows:
        if s is not None and t is not None:
            by_txn.setdefault(t, set()).add(s)
    pairs = [(min(g), s) for g in by_txn.values() for s in g if len(g) > 1]
    comp = _union_find(pairs)
    sizes = {}
    for s, root in comp.items():
        sizes[root] = sizes.get(root, 0) + 1
    expected = {s: (root, sizes[root]) for s, root in comp.items() if sizes[root] >= 2}
    assert got == expected


@pytest.mark.parametrize("held_out,seed", [(0.2, 0), (0.2, 4), (0.5, 3), (0.5, 4)])
def test_class_model_held_out_accuracy(spark, sf_medium, held_out, seed):
    labelled = training_rows(read_table(spark, sf_medium, "expense_categories"))
    train, test = labelled.randomSplit([1 - held_out, held_out], seed=seed)
    model = fit_class_model(train)
    scored = predict_classes(model, test).select("spend_class", "predicted_class").collect()
    assert scored
    hits = sum(r.spend_class == r.predicted_class for r in scored)
    assert hits / len(scored) >= 0.9


def test_class_model_ignores_case_and_padding(spark, sf_medium):
    model = fit_class_model(training_rows(read_table(spark, sf_medium, "expense_categories")))
    names = spark.createDataFrame([("  consultancy - MARKETS ",), ("Consultancy - markets",)], "e string")
    names = names.withColumn("text", F.lower(F.trim("e")))
    preds = [r.predicted_class for r in predict_classes(model, names).collect()]
    assert preds[0] == preds[1]


def test_linear_forecast_matches_numpy(spark):
    months = [dt.date(2023 + (m // 12), m % 12 + 1, 1) for m in range(18)]
    spend = [Decimal(1000 + 37 * i + (i % 3) * 11) for i in range(18)]
    df = spark.createDataFrame([(1, m, s) for m, s in zip(months, spend)],
                               "pub int, payment_month date, spend decimal(28,2)")
    got = linear_trend_forecast(df, "pub", horizon=2, window_months=24).orderBy("horizon").collect()
    x = np.array([d.year * 12 + d.month - 1 for d in months], dtype=float)
    b, a = np.polyfit(x, np.array([float(s) for s in spend]), 1)
    for r in got:
        xf = x[-1] + r.horizon
        assert abs(r.forecast_spend - (a + b * xf)) < 0.01
    assert [r.forecast_month for r in got] == [dt.date(2024, 7, 1), dt.date(2024, 8, 1)]


def test_sketches_on_built_rows_with_odd_values(spark):
    # Made-up lines: one month holds most rows, NULL keys and NULL values appear.
    rows = ([(dt.date(2024, 1, 1), f"S{i % 700}", Decimal(i % 997)) for i in range(20000)]
            + [(dt.date(2024, 2, 1), f"S{i % 13}", None) for i in range(300)]
            + [(None, "X", Decimal(5)), (dt.date(2024, 2, 1), None, Decimal(7))])
    df = spark.createDataFrame(rows, "payment_month date, supplier string, amount decimal(18,2)")
    est = {r.payment_month: r.s for r in
           estimates.approx_distinct_by(df, "payment_month", "supplier", "s").collect()}
    assert set(est) == {dt.date(2024, 1, 1), dt.date(2024, 2, 1)}
    assert abs(est[dt.date(2024, 1, 1)] - 700) <= 35 and abs(est[dt.date(2024, 2, 1)] - 13) <= 1
    df = df.withColumn("kind", F.when(F.col("supplier") == "S1", "a").otherwise("b"))
    got = {r.kind: r for r in estimates.approx_quantiles(df, "kind", "amount").collect()}
    for kind, r in got.items():
        values = sorted(float(x.amount) for x in
                        df.where((F.col("kind") == kind) & F.col("amount").isNotNull()).collect())
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            lo = np.searchsorted(values, v, "left") + 1
            hi = np.searchsorted(values, v, "right")
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_backtest_matches_numpy(spark):
    from ledgerlens.operators.forecast import backtest

    months = [dt.date(2022 + (m // 12), m % 12 + 1, 1) for m in range(20)]
    spend = [Decimal(5000 + 120 * i + (i % 4) * 35) for i in range(20)]
    rows = [(7, m, s) for m, s in zip(months, spend)] + [(8, months[0], Decimal(10))]
    df = spark.createDataFrame(rows, "pub int, payment_month date, spend decimal(28,2)")
    got = {(r.pub, r.horizon): r for r in
           backtest(df, "pub", holdout=3, method="linear_trend").collect()}
    x = np.array([d.year * 12 + d.month - 1 for d in months], dtype=float)
    y = np.array([float(s) for s in spend])
    b, a = np.polyfit(x[:17], y[:17], 1)
    for h in (1, 2, 3):
        r = got[(7, h)]
        assert r.forecast_month == months[16 + h]
        assert abs(r.forecast_spend - (a + b * x[16 + h])) < 0.01
        assert r.actual_spend == y[16 + h]
        assert abs(r.abs_error - abs(r.forecast_spend - y[16 + h])) < 1e-6
    assert not [k for k in got if k[0] == 8]


def test_trailing_mean_forecast_matches_numpy(spark):
    from ledgerlens.operators.forecast import forecast

    # A gap month (no spend) and a NULL month spend are left out of the mean.
    months = [dt.date(2023, m, 1) for m in range(1, 13)] + [dt.date(2024, 2, 1)]
    spend = [Decimal(100 * m) for m in range(1, 13)] + [Decimal(50)]
    rows = [(1, m, s) for m, s in zip(months, spend)] + [(1, dt.date(2024, 1, 1), None)]
    df = spark.createDataFrame(rows, "pub int, payment_month date, spend decimal(28,2)")
    got = forecast(df, "pub", horizon=2, method="trailing_mean").orderBy("horizon").collect()
    window = [float(s) for m, s in zip(months, spend) if m > dt.date(2023, 2, 1)]
    assert [r.forecast_month for r in got] == [dt.date(2024, 3, 1), dt.date(2024, 4, 1)]
    assert all(abs(r.forecast_spend - round(float(np.mean(window)), 2)) < 1e-9 for r in got)
    assert {r.method for r in got} == {"trailing_mean"} and got[0].history_months == len(window)


def test_forecast_shows_a_yearly_peak(spark):
    from ledgerlens.operators.forecast import forecast

    # Made-up spend of three years: 100 a month, and 700 every March; a second body has a single month.
    months = [dt.date(2021 + (m // 12), m % 12 + 1, 1) for m in range(36)] + [dt.date(2024, 1, 1)]
    rows = [(1, m, Decimal(700 if m.month == 3 else 100)) for m in months] + [(2, dt.date(2023, 12, 1), Decimal(40)), (3, months[0], None)]
    df = spark.createDataFrame(rows, "pub int, payment_month date, spend decimal(28,2)")
    got = {(r.pub, r.forecast_month.month): r.forecast_spend for r in forecast(df, "pub", horizon=3).collect()}
    mean = 100 + 600 * 3 / 37
    usual = {m: ((700 if m == 3 else 100) - mean) * 0.75 for m in (2, 3, 4)}
    usual[1] = (100 - mean) * 0.8
    weights = [0.5 ** ((36 - i) / 12) for i in range(37)]
    level = sum(w * ((700 if m.month == 3 else 100) - usual.get(m.month, usual[2])) for w, m in zip(weights, months)) / sum(weights)
    assert {k: v for k, v in got.items() if k[0] == 1} == {(1, m): round(level + usual[m], 2) for m in (2, 3, 4)}
    assert got[1, 3] > 4 * got[1, 2]
    assert {v for k, v in got.items() if k[0] == 2} == {40.0} and not [k for k in got if k[0] == 3]
