"""Properties of cleaning and reports over generated ledgers."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlens.operators import analysis, audit
from ledgerlens.operators.cleaning import TYPED_COLUMNS, deduplicate, standardize

RAW = ("source_file string, line_no int, payment_date string, supplier string, "
       "expense_type string, expense_area string, supplier_type string, "
       "supplier_post_code string, amount string, transaction_number string, description string")

# Made-up values for generated ledgers, including blanks and untidy spellings.
text = st.sampled_from([None, "", " ", "Acme", "acme ", "ACME", "Beta Ltd", "beta  ltd"])
dates = st.sampled_from([None, "01/02/2024", "2024-02-01", "31/02/2024", "15/03/2024", "TBC"])
amounts = st.sampled_from([None, "1,000", "1000.00", "£25.50", "-5", "0", "n/a", "12d", "7"])
txns = st.sampled_from([None, "T1", "T2", "0003"])
rows = st.lists(st.tuples(st.just("f"), st.integers(1, 5), dates, text, text, text, text, text,
                          amounts, txns, text), min_size=0, max_size=40)

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows)
def test_dedup_laws(spark, data):
    typed = standardize(spark.createDataFrame(data, RAW))
    clean = deduplicate(typed)
    surplus = audit.copy_groups(typed).agg({"copies": "sum", "*": "count"}).first()
    extra = (surplus[0] or 0) - surplus[1] if surplus[0] is not None else 0
    assert clean.count() == typed.count() - extra
    assert deduplicate(clean).count() == clean.count()
    assert audit.split_payments(typed).first()[0] == audit.split_payments(clean).first()[0]
    assert typed.columns == list(TYPED_COLUMNS)


@SETTINGS
@given(rows, st.integers(1, 9))
def test_reports_do_not_depend_on_partitioning(spark, data, parts):
    clean = deduplicate(standardize(spark.createDataFrame(data, RAW)))
    again = clean.repartition(parts)
    for op in (analysis.top_spenders, analysis.concentration, analysis.headline_kpis):
        assert op(clean).collect() == op(again).collect()
    total = clean.agg({"amount": "sum"}).first()[0]
    by_month = analysis.group_totals(clean, "payment_month").agg({"spend": "sum"}).first()[0]
    assert (total or Decimal(0)) == (by_month or Decimal(0))
