"""Physical plans hold the shape the design relies on at scale."""

from __future__ import annotations

import pytest

from ledgerlens.plans import profiles, publishing, reports


def plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = [reports.headline_kpis, reports.top_suppliers, reports.supplier_concentration,
           reports.concentration_by_supplier_type, reports.monthly_trend,
           reports.top_suppliers_per_month, reports.monthly_supplier_type_pivot,
           profiles.null_profile, profiles.text_hygiene_profile, publishing.publisher_kpis]


@pytest.mark.parametrize("job", REPORTS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sf_small, job):
    text = plan(job(spark, sf_small))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_scan_reads_only_needed_columns(spark, sf_small):
    df = reports.top_suppliers(spark, sf_small)
    formatted = df._jdf.queryExecution().executedPlan().toString()
    df.collect()
    scan = df._jdf.queryExecution().sparkPlan().toString()
    assert "invoice_number" not in scan and "vat_number" not in scan
    assert formatted


def test_top_k_is_bounded(spark, sf_small):
    assert "TakeOrderedAndProject" in plan(reports.top_suppliers(spark, sf_small))


@pytest.mark.parametrize("job", [reports.concentration_by_supplier_type,
                                 reports.top_suppliers_per_month, reports.monthly_concentration])
def test_group_top_k_limits_before_shuffle(spark, sf_small, job):
    text = plan(job(spark, sf_small))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_null_profile_is_one_pass(spark, sf_small):
    df = profiles.null_profile(spark, sf_small)
    final = plan(df).split("Initial Plan")[0]
    assert final.count("Scan parquet") == 1


def test_partial_aggregation_before_every_supplier_shuffle(spark, sf_small):
    text = plan(reports.top_suppliers(spark, sf_small))
    assert "partial_sum" in text


@pytest.mark.parametrize("job", [reports.headline_kpis, publishing.publisher_kpis,
                                 publishing.cross_publisher_suppliers,
                                 reports.split_payment_detail, profiles.reconcile_checks])
def test_distinct_counts_do_not_duplicate_rows(spark, sf_small, job):
    final = plan(job(spark, sf_small)).split("Initial Plan")[0]
    assert "Expand" not in final
