"""Jobs that write tables and files: the clean table, exports, the quarantine and
the supplier summary. Each writes under a fresh folder of the session's shared
storage and returns what it wrote, read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import analysis
from ledgerlens.operators.cleaning import quarantine
from ledgerlens.plans.ledger import (CLEAN_LEDGER_SQL, clean_ledger, raw_lines, sql_amount,
                                     sql_date, use_clean_table, with_ledger)
from ledgerlens.session import new_work_dir
from ledgerlens.sources import writers
from ledgerlens.sources.runs import Runs

CLEAN_VIEW = "clean_ledger"


def build_clean_table(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Write the clean ledger to ``path``, publish it as a view, and return it.

    For the rest of the session, reports on ``folder`` read this table instead of typing
    and de-duplicating the raw lines again.
    """
    clean = writers.stage(clean_ledger(spark, folder), path)
    use_clean_table(spark, folder, path)
    return writers.publish(clean, CLEAN_VIEW)


def deduplicate_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The clean ledger, written as a table and published for SQL as ``clean_ledger``."""
    return writers.publish(writers.stage(clean_ledger(spark, folder), new_work_dir(spark, "clean-ledger")), CLEAN_VIEW)


DEDUPLICATE_LEDGER_SQL = with_ledger("SELECT * FROM clean", CLEAN_LEDGER_SQL)


def export_clean_csv(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Export the clean ledger as date-ordered CSV and return the files' contents.

    Prints the number of rows written, counted while writing, and the files' folder. A
    rerun with the same ``path`` takes the place of the export before.
    """
    clean = clean_ledger(spark, folder)
    runs = Runs(spark, path or new_work_dir(spark, "export-csv"))
    run = runs.new()
    written = writers.export_csv(clean, run)
    runs.finish(run)
    print(f"{written} rows written to {run}")
    return writers.read_export(spark, run, clean.schema)


def export_by_month(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the clean ledger partitioned by payment month and read it back.

    A rerun with the same ``path`` takes the place of the table before.
    """
    runs = Runs(spark, path or new_work_dir(spark, "clean-by-month"))
    run = runs.new()
    table = writers.write_by_month(clean_ledger(spark, folder), run)
    runs.finish(run)
    return table


EXPORT_BY_MONTH_SQL = DEDUPLICATE_LEDGER_SQL


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write good lines to a typed table and unreadable ones, with reasons, to a
    quarantine table; return the quarantine."""
    good, bad = quarantine(raw_lines(spark, folder))
    base = new_work_dir(spark, "quarantine")
    writers.stage(good, f"{base}/typed")
    return writers.stage(bad, f"{base}/quarantine")


def supplier_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Write the supplier summary table and return it."""
    profile = analysis.supplier_profile(clean_ledger(spark, folder))
    out = profile.select("supplier", "first_payment", "last_payment", "active_months", "lines",
                         profile["spend"].cast("decimal(28,2)").alias("spend"), "supplier_types")
    return writers.stage(out, new_work_dir(spark, "supplier-profile"))


SUPPLIER_PROFILE_SQL = with_ledger("""
SELECT supplier, min(payment_date) AS first_payment, max(payment_date) AS last_payment,
       count(DISTINCT payment_month) AS active_months, count(*) AS lines,
       CAST(sum(amount) AS DECIMAL(28,2)) AS spend,
       list_sort(list(DISTINCT supplier_type)) AS supplier_types
FROM clean WHERE supplier IS NOT NULL GROUP BY supplier""", CLEAN_LEDGER_SQL)

QUARANTINE_BAD_LINES_SQL = f"""
WITH t AS (SELECT source_file, line_no, amount AS raw_amount, payment_date AS raw_payment_date,
                  amount IS NOT NULL AND ({sql_amount('amount')}) IS NULL AS bad_a,
                  payment_date IS NOT NULL AND ({sql_date('payment_date')}) IS NULL AS bad_d
           FROM payment_lines)
SELECT source_file, line_no, raw_amount, raw_payment_date,
       CASE WHEN bad_a AND bad_d THEN 'amount and date' WHEN bad_a THEN 'amount' ELSE 'date' END
         AS reason
FROM t WHERE bad_a OR bad_d"""

# The export read back: CSV cannot tell an empty text from a missing one, so ''
# reads back as NULL.
EXPORT_CLEAN_CSV_SQL = with_ledger(
    "SELECT payment_date, payment_month, "
    + ", ".join(f"nullif({c}, '') AS {c}" for c in (
        "supplier", "expense_type", "expense_area", "supplier_type", "supplier_post_code"))
    + ", amount, nullif(transaction_number, '') AS transaction_number, "
      "nullif(description, '') AS description FROM clean", CLEAN_LEDGER_SQL)
