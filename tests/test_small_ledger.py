"""Jobs on a made-up ledger of nine lines, with every expected row written out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from ledgerlens.operators.analysis import concentration_within
from ledgerlens.plans import categories, ledger, outputs, profiles, publishing, reports, streams
from ledgerlens.plans.publishing import RAW_LINE_COLUMNS
from ledgerlens.sources.runs import Runs

JAN5, FEB3 = dt.date(2024, 1, 5), dt.date(2024, 2, 3)
ACME = {"source_file": "f1", "payment_date": "05/01/2024", "supplier": "Acme Ltd", "expense_type": "Rent ", "supplier_type": "Vendor",
        "supplier_post_code": "X1 1AA", "amount": "1,000.00", "transaction_number": "T1", "description": "a"}
BETA = {"source_file": "f1", "payment_date": "31/02/2024", "supplier": "Beta", "expense_type": "Grants", "supplier_type": "Grant",
        "amount": "n/a", "transaction_number": "T2"}
LINES = [
    ACME, ACME, ACME | {"supplier": " ACME LTD", "expense_type": "Rent", "amount": "1000"}, ACME | {"amount": "500"}, BETA,
    BETA | {"source_file": "f2", "payment_date": "2024-02-03", "amount": "-20"},
    {"source_file": "f2", "supplier_type": "", "supplier_post_code": "", "description": ""},
    BETA | {"source_file": "f2", "payment_date": "03/02/2024", "supplier": "Gamma", "expense_type": "Other", "amount": "480.00",
            "transaction_number": "T3", "invoice_number": "I1"},
    BETA | {"source_file": "f2", "payment_date": "TBC"},
]
NEVER_FILLED = ["expense_area", "programme_code", "programme_name", "cost_centre_code", "cost_centre_name", "nac_code", "nac_name",
                "directorate", "purchase_order_number", "vat_number"]


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="small-ledger-")
    schema = ", ".join(f"{c} {'int' if c == 'line_no' else 'string'}" for c in RAW_LINE_COLUMNS)
    rows = [tuple((line | {"line_no": i}).get(c) for c in RAW_LINE_COLUMNS) for i, line in enumerate(LINES)]
    tables = {
        "payment_lines": (rows, schema),
        "ledger_files": ([(1, 1, "f1", dt.date(2024, 1, 1), 1), (2, 1, "f2", dt.date(2024, 2, 1), 1), (3, 2, "f3", dt.date(2024, 1, 1), 1)],
                         "file_id long, publisher_id long, file_path string, period_month date, version int"),
        "publishers": ([(1,), (2,)], "publisher_id long"),
        "expense_categories": ([(" Rent", "Zeta", None), ("Rent", "Rents", "procurement"), ("Grants", None, "transfer"),
                                ("Grants", None, "transfer"), ("other", "Wrong case", "transfer")],
                               "expense_type string, readable_label string, spend_class string"),
    }
    for name, (data, columns) in tables.items():
        spark.createDataFrame(data, columns).coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return path


ONE_ROW = {
    profiles.date_coverage: (9, JAN5, FEB3),
    profiles.sparse_null_counts: (9, 8, 9, 4),
    profiles.raw_row_count: (9,),
    profiles.raw_supplier_spellings: (4,),
    profiles.clean_supplier_count: (3,),
    profiles.duplicate_summary: (2, 5, 3),
    profiles.split_payments_raw: (2,),
    profiles.split_payments_clean: (1,),
    profiles.amount_sanity_typed: (9, 3960.0, 660.0, 1),
    reports.amount_sanity_clean: (6, 1960.0, 490.0, 1),
    reports.rows_after_dedup: (6,),
}


@pytest.mark.parametrize("job", ONE_ROW, ids=lambda job: job.__name__)
def test_single_figures(spark, folder, job):
    assert [tuple(r) for r in job(spark, folder).collect()] == [ONE_ROW[job]]


def test_raw_profiles(spark, folder):
    rows = lambda job: [tuple(r) for r in job(spark, folder).collect()]
    nulls = {"payment_date": 1, "supplier": 1, "expense_type": 1, "supplier_type": 0, "supplier_post_code": 4, "amount": 1,
             "transaction_number": 1, "description": 4, "invoice_number": 8} | {c: 9 for c in NEVER_FILLED}
    share = {0: 0.0, 1: 11.1, 4: 44.4, 8: 88.9, 9: 100.0}
    assert sorted(rows(profiles.null_profile)) == sorted((c, n, share[n]) for c, n in nulls.items())
    assert sorted(rows(profiles.sparse_columns)) == sorted([("invoice_number", 8, 88.9, 1)] + [(c, 9, 100.0, 10) for c in NEVER_FILLED])
    assert rows(profiles.uncastable_amounts) == [("n/a", 2), (None, 1)]
    assert rows(profiles.rows_per_file) == [("f1", 5), ("f2", 4)]
    assert rows(profiles.raw_schema)[:3] == [(1, "source_file", "string"), (2, "line_no", "int"), (3, "payment_date", "string")]
    assert len(rows(profiles.raw_schema)) == 21


def test_copies_and_checks(spark, folder):
    rows = lambda job: [tuple(r) for r in job(spark, folder).collect()]
    assert rows(profiles.duplicate_keys_raw) == [("Acme Ltd", "05/01/2024", "1,000.00", "T1", 2)]
    assert rows(profiles.duplicate_keys_clean) == [("ACME LTD", JAN5, Decimal("1000.00"), "T1", 3), ("BETA", None, None, "T2", 2)]
    assert sorted(rows(profiles.reconcile_checks)) == [
        ("non_positive_amounts", 0, 1, False), ("rows_minus_duplicates", 6, 6, True), ("supplier_count", 3, 3, True),
        ("unreadable_amounts", 0, 2, False)]


def test_reconciliation_notices_a_wrong_clean_table(spark, folder):
    from ledgerlens.operators.audit import reconcile

    wrong = ledger.clean_ledger(spark, folder).where("supplier <> 'GAMMA'")
    got = {r.check: (r.expected, r.actual, r.passed) for r in reconcile(ledger.raw_lines(spark, folder), wrong).collect()}
    assert got["rows_minus_duplicates"] == (6, 4, False) and got["supplier_count"] == (3, 2, False)


def test_categories(spark, folder):
    labels = categories.relabel_expense_types(spark, folder).select("expense_type", "expense_label").collect()
    assert sorted(map(tuple, labels), key=repr) == sorted(
        [("Rent", "Rents")] * 2 + [("Grants", "Grants")] * 2 + [("Other", "Other"), (None, None)], key=repr)
    classes = categories.flag_transfers(spark, folder).select("expense_type", "spend_class").collect()
    assert sorted(map(tuple, classes), key=repr) == sorted(
        [("Rent", "procurement")] * 2 + [("Grants", "transfer")] * 2 + [("Other", "unclassified"), (None, "unclassified")], key=repr)


def test_concentration_within_groups_with_ties_and_nulls(spark):
    rows = [("Vendor", "A", "50"), ("Vendor", "A", "10"), ("Vendor", "B", "20"), ("Vendor", "C", "20"), ("Vendor", None, "5"),
            ("Vendor", "D", None), ("Grant", "A", "1"), ("Grant", "B", "2"), ("Unknown", "E", None), ("Zero", "F", "3"), ("Zero", "G", "-3")]
    clean = spark.createDataFrame([(t, s, a and Decimal(a)) for t, s, a in rows], "supplier_type string, supplier string, amount decimal(18,2)")
    got = {tuple(r) for r in concentration_within(clean, "supplier_type", tops=(1, 2)).collect()}
    # With the number of suppliers. Of 105 for vendors, A has 60 and the next 20; of 3 for grants, B has 2.
    assert got == {("Vendor", 5, 57.1, 76.2), ("Grant", 2, 66.7, 100.0), ("Unknown", 1, None, None), ("Zero", 2, None, None)}


def test_months_without_a_file_are_marked(spark, folder):
    got = {(r.publisher_id, r.period_month): (r.files, r.lines, r.is_missing) for r in publishing.period_completeness(spark, folder).collect()}
    assert len(got) == 2 * 36
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert (got[1, january], got[1, february], got[2, january], got[2, february]) == (
        (1, 5, False), (1, 4, False), (1, 0, False), (0, 0, True))


def test_the_clean_ledger_is_published_for_sql(spark, folder):
    outputs.deduplicate_ledger(spark, folder)
    assert spark.sql("SELECT count(*), sum(amount) FROM clean_ledger").first()[:] == (6, Decimal("1960.00"))


def test_reports_read_the_stored_clean_table(spark, folder):
    path = tempfile.mkdtemp(prefix="clean-") + "/table"
    outputs.build_clean_table(spark, folder, path)
    try:
        report = reports.monthly_trend(spark, folder)
        assert report.inputFiles() and all(path in f for f in report.inputFiles())
        stored = report.collect()
    finally:
        ledger.use_clean_table(spark, folder, None)
    assert stored == reports.monthly_trend(spark, folder).collect()
    assert all("payment_lines" in f for f in reports.monthly_trend(spark, folder).inputFiles())


@pytest.mark.parametrize("export", [outputs.export_clean_csv, outputs.export_by_month], ids=lambda job: job.__name__)
def test_a_rerun_takes_the_place_of_the_last_export(spark, folder, export, capsys):
    target = tempfile.mkdtemp(prefix="export-")
    assert export(spark, folder, target).count() == 6
    first = Runs(spark, target).last
    assert export(spark, folder, target).count() == 6
    assert Runs(spark, target).last not in (None, first)
    if export is outputs.export_clean_csv:
        assert f"6 rows written to {first}" in capsys.readouterr().out


@pytest.mark.parametrize("job", [streams.streaming_file_ingest, streams.streaming_monthly_spend, streams.streaming_supplier_totals,
                                 streams.streaming_dedup_lines, streams.streaming_quarantine], ids=lambda job: job.__name__)
def test_streams_go_on_in_the_same_target(spark, folder, job):
    target = tempfile.mkdtemp(prefix="stream-")
    first = sorted(map(repr, job(spark, folder, target).collect()))
    assert first and sorted(map(repr, job(spark, folder, target).collect())) == first
