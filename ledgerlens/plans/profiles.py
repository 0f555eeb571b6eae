"""Profiling and audit jobs over the raw and typed ledger.

Raw profiles read ``payment_lines`` as delivered; audits read the typed
ledger before de-duplication. Each ``*_SQL`` constant states the same result
in SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import audit, profiling
from ledgerlens.operators.cleaning import TYPED_COLUMNS
from ledgerlens.operators.cleaning import standardize_strict as strict_typing
from ledgerlens.plans.ledger import (CLEAN_LEDGER_SQL, clean_ledger, raw_lines, sql_amount,
                                     sql_date, sql_round_mean, sql_round_ratio, sql_trim,
                                     typed_ledger, with_ledger)

# Raw columns read from the files, in table order (the file path and line
# number are added on load and are not profiled).
RAW_TEXT_COLUMNS = (
    "payment_date", "supplier", "expense_type", "expense_area", "supplier_type",
    "supplier_post_code", "amount", "transaction_number", "description", "invoice_number",
    "programme_code", "programme_name", "cost_centre_code", "cost_centre_name", "nac_code",
    "nac_name", "directorate", "purchase_order_number", "vat_number",
)


def _readable_amount_sql(expr: str) -> str:
    return f"({sql_amount(expr)}) IS NOT NULL"


def raw_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of raw ledger lines, repeats included."""
    return profiling.row_count(raw_lines(spark, folder))


RAW_ROW_COUNT_SQL = "SELECT count(*) AS rows FROM payment_lines"


def raw_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table's columns and Spark types, in table order."""
    return profiling.describe_schema(raw_lines(spark, folder))


RAW_SCHEMA_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            WHEN 'BIGINT' THEN 'bigint' WHEN 'DATE' THEN 'date' WHEN 'DOUBLE' THEN 'double'
            ELSE lower(data_type) END AS column_type
FROM information_schema.columns WHERE table_name = 'payment_lines'"""


def date_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and the earliest and latest readable payment dates."""
    return profiling.coverage(raw_lines(spark, folder))


DATE_COVERAGE_SQL = f"""
SELECT count(*) AS total_rows, min({sql_date('payment_date')}) AS earliest,
       max({sql_date('payment_date')}) AS latest FROM payment_lines"""


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL count and percentage of every column read from the files, in one pass."""
    return profiling.null_profile(raw_lines(spark, folder), RAW_TEXT_COLUMNS)


NULL_PROFILE_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"CASE WHEN count(*) = 0 THEN NULL ELSE "
    f"round_even(1000.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*), 0) / 10 END AS null_pct "
    f"FROM payment_lines" for c in RAW_TEXT_COLUMNS) + ")"


def sparse_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of the invoice number, programme code and post code columns."""
    return profiling.null_counts(raw_lines(spark, folder), {
        "invoice_number": "invoice_nulls", "programme_code": "programme_nulls",
        "supplier_post_code": "postcode_nulls"})


SPARSE_NULL_COUNTS_SQL = """
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE invoice_number IS NULL) AS invoice_nulls,
       count(*) FILTER (WHERE programme_code IS NULL) AS programme_nulls,
       count(*) FILTER (WHERE supplier_post_code IS NULL) AS postcode_nulls
FROM payment_lines"""


def sparse_columns(spark: SparkSession, folder: str, min_null_pct: float = 80.0) -> DataFrame:
    """Mostly-NULL columns and how many columns share each NULL count."""
    return profiling.sparse_columns(null_profile(spark, folder), min_null_pct)


SPARSE_COLUMNS_SQL = f"""
WITH p AS ({NULL_PROFILE_SQL})
SELECT column_name, null_count, null_pct,
       count(*) OVER (PARTITION BY null_count) AS same_count_columns
FROM p QUALIFY null_pct >= 80"""


def raw_supplier_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw supplier spellings, compared as exact text."""
    return audit.distinct_count(raw_lines(spark, folder), "supplier")


RAW_SUPPLIER_SPELLINGS_SQL = "SELECT count(DISTINCT supplier) AS distinct_suppliers FROM payment_lines"


def uncastable_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most frequent raw amounts that cannot be read, NULL included."""
    return profiling.uncastable_values(raw_lines(spark, folder), "amount", 20)


def uncastable_amounts_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw amount that cannot be read, with its row count."""
    return profiling.uncastable_values(raw_lines(spark, folder), "amount", None)


def _uncastable_sql(limit: str) -> str:
    return f"""
SELECT amount, count(*) AS n FROM payment_lines
WHERE NOT coalesce({_readable_amount_sql('amount')}, false)
GROUP BY amount ORDER BY n DESC, amount ASC NULLS LAST {limit}"""


UNCASTABLE_AMOUNTS_SQL = _uncastable_sql("LIMIT 20")
UNCASTABLE_AMOUNTS_ALL_SQL = _uncastable_sql("")


def unparseable_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Present payment dates that are not readable, with counts."""
    return profiling.unparseable_dates(raw_lines(spark, folder))


UNPARSEABLE_DATES_SQL = f"""
SELECT payment_date, count(*) AS n FROM payment_lines
WHERE payment_date IS NOT NULL AND ({sql_date('payment_date')}) IS NULL
GROUP BY payment_date ORDER BY n DESC, payment_date ASC"""


def rows_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines per source file, in file name order."""
    return profiling.rows_per_file(raw_lines(spark, folder))


ROWS_PER_FILE_SQL = """
SELECT source_file AS filename, count(*) AS rows FROM payment_lines
GROUP BY source_file ORDER BY filename"""


def amount_format_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Written forms of raw amounts, with how many of each are readable."""
    return profiling.amount_shapes(raw_lines(spark, folder))


AMOUNT_FORMAT_PROFILE_SQL = f"""
SELECT regexp_replace(amount, '[0-9]+', '9', 'g') AS shape, count(*) AS rows,
       count(*) FILTER (WHERE {_readable_amount_sql('amount')}) AS readable_rows
FROM payment_lines GROUP BY shape"""


def date_format_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Written forms of raw payment dates, with how many of each are readable."""
    return profiling.date_shapes(raw_lines(spark, folder))


DATE_FORMAT_PROFILE_SQL = f"""
SELECT regexp_replace(payment_date, '[0-9]', '9', 'g') AS shape, count(*) AS rows,
       count(*) FILTER (WHERE ({sql_date('payment_date')}) IS NOT NULL) AS readable_rows
FROM payment_lines GROUP BY shape"""


def text_hygiene_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Padding, blanks, doubled spaces, line breaks and non-ASCII text per column."""
    return profiling.text_hygiene(raw_lines(spark, folder))


TEXT_HYGIENE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} <> {sql_trim(c)}) AS padded, "
    f"count(*) FILTER (WHERE {sql_trim(c)} = '') AS blank, "
    f"count(*) FILTER (WHERE contains({c}, '  ')) AS double_space, "
    f"count(*) FILTER (WHERE regexp_matches({c}, '[\\n\\r]')) AS line_break, "
    f"count(*) FILTER (WHERE regexp_matches({c}, '[^\\x00-\\x7F]')) AS non_ascii "
    f"FROM payment_lines" for c in profiling.TEXT_PROFILE_COLUMNS)


def supplier_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised supplier names reached from two or more raw spellings."""
    return profiling.name_variants(raw_lines(spark, folder))


SUPPLIER_NAME_VARIANTS_SQL = f"""
SELECT {sql_trim('upper(supplier)')} AS supplier, count(DISTINCT supplier) AS spellings,
       count(*) AS lines
FROM payment_lines WHERE supplier IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT supplier) >= 2"""


def duplicate_keys_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw supplier, date, amount and transaction-number text repeated."""
    return audit.duplicate_keys(raw_lines(spark, folder), audit.DUPLICATE_KEY)


DUPLICATE_KEYS_RAW_SQL = """
SELECT supplier, payment_date, amount, transaction_number, count(*) AS n
FROM payment_lines GROUP BY ALL HAVING count(*) > 1
ORDER BY n DESC, supplier ASC NULLS LAST, payment_date ASC NULLS LAST, amount ASC NULLS LAST,
         transaction_number ASC NULLS LAST"""


def split_payments_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Raw transaction numbers carrying more than one distinct amount text."""
    return audit.split_payments(raw_lines(spark, folder))


SPLIT_PAYMENTS_RAW_SQL = """
SELECT count(*) AS txn_numbers_with_varied_amounts FROM
  (SELECT transaction_number FROM payment_lines GROUP BY transaction_number
   HAVING count(DISTINCT amount) > 1)"""


def standardize_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line typed into the ten ledger columns."""
    return typed_ledger(spark, folder)


STANDARDIZE_LEDGER_SQL = with_ledger("SELECT " + ", ".join(TYPED_COLUMNS) + " FROM typed")


def standardize_strict(spark: SparkSession, folder: str) -> DataFrame:
    """The typed ledger, failing the job on any unreadable amount or date."""
    return strict_typing(raw_lines(spark, folder))


def amount_sanity_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, total, mean and non-positive amounts before de-duplication."""
    return audit.amount_sanity(typed_ledger(spark, folder))


AMOUNT_SANITY_TYPED_SQL = with_ledger(f"""
SELECT count(*) AS rows,
       {sql_round_ratio('sum(amount)', '1', 1, 2)} AS total_spend,
       {sql_round_mean('sum(amount)', 'count(amount)', 2)} AS avg_amount,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE amount <= 0) END
         AS non_positive_amounts
FROM typed""")


def clean_supplier_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct suppliers after upper-casing and trimming."""
    return audit.distinct_count(typed_ledger(spark, folder), "supplier")


CLEAN_SUPPLIER_COUNT_SQL = with_ledger(
    "SELECT count(DISTINCT supplier) AS distinct_suppliers FROM typed")


def duplicate_keys_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten repeated typed keys of supplier, date, amount and transaction number."""
    return audit.duplicate_keys(typed_ledger(spark, folder), audit.DUPLICATE_KEY, limit=10)


DUPLICATE_KEYS_CLEAN_SQL = with_ledger("""
SELECT supplier, payment_date, amount, transaction_number, count(*) AS n
FROM typed GROUP BY supplier, payment_date, amount, transaction_number HAVING count(*) > 1
ORDER BY n DESC, supplier ASC NULLS LAST, payment_date ASC NULLS LAST, amount ASC NULLS LAST,
         transaction_number ASC NULLS LAST LIMIT 10""")


def duplicate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of copies on seven typed columns, their rows and the surplus."""
    return audit.duplicate_summary(typed_ledger(spark, folder))


DUPLICATE_SUMMARY_SQL = with_ledger("""
SELECT count(*) AS distinct_dupe_groups, CAST(sum(n) AS BIGINT) AS total_rows_involved,
       CAST(sum(n - 1) AS BIGINT) AS excess_rows_to_remove
FROM (SELECT count(*) AS n FROM typed
      GROUP BY supplier, payment_date, amount, transaction_number, expense_type, expense_area,
               description HAVING count(*) > 1)""")


def split_payments_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction numbers carrying more than one distinct parsed amount."""
    return audit.split_payments(typed_ledger(spark, folder))


SPLIT_PAYMENTS_CLEAN_SQL = with_ledger("""
SELECT count(*) AS txn_numbers_with_varied_amounts FROM
  (SELECT transaction_number FROM typed GROUP BY transaction_number
   HAVING count(DISTINCT amount) > 1)""")


def removed_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows that de-duplication collapses, with their number of copies."""
    return audit.copy_groups(typed_ledger(spark, folder), TYPED_COLUMNS, "copies")


REMOVED_DUPLICATES_SQL = with_ledger(
    "SELECT " + ", ".join(TYPED_COLUMNS) + ", count(*) AS copies FROM typed GROUP BY "
    + ", ".join(TYPED_COLUMNS) + " HAVING count(*) > 1")


def supplier_type_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Suppliers recorded under more than one supplier type."""
    return audit.supplier_type_conflicts(typed_ledger(spark, folder))


SUPPLIER_TYPE_CONFLICTS_SQL = with_ledger("""
SELECT supplier, list_sort(list(DISTINCT supplier_type)) AS types, count(*) AS lines
FROM typed WHERE supplier IS NOT NULL AND supplier_type <> 'Unknown'
GROUP BY supplier HAVING count(DISTINCT supplier_type) >= 2""")


def reconcile_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaning step's hand checks, each with expected and actual values."""
    return audit.reconcile(raw_lines(spark, folder), clean_ledger(spark, folder))


RECONCILE_CHECKS_SQL = with_ledger(f"""
, s AS (SELECT coalesce(sum(n - 1), 0) AS surplus FROM
          (SELECT count(*) AS n FROM typed GROUP BY {", ".join(TYPED_COLUMNS)}
           HAVING count(*) > 1)),
t AS (SELECT count(*) AS rows, count(DISTINCT supplier) AS suppliers FROM typed),
c AS (SELECT count(*) AS rows, count(DISTINCT supplier) AS suppliers,
             count(*) FILTER (WHERE amount <= 0) AS non_positive FROM clean),
u AS (SELECT count(*) FILTER (WHERE amount IS NOT NULL
                              AND NOT coalesce({_readable_amount_sql('amount')}, false)) AS bad
      FROM payment_lines),
r AS (
  SELECT 'rows_minus_duplicates' AS "check", CAST(t.rows - s.surplus AS BIGINT) AS expected,
         CAST(c.rows AS BIGINT) AS actual FROM t, s, c
  UNION ALL SELECT 'supplier_count', t.suppliers, c.suppliers FROM t, c
  UNION ALL SELECT 'unreadable_amounts', 0, u.bad FROM u
  UNION ALL SELECT 'non_positive_amounts', 0, c.non_positive FROM c)
SELECT "check", expected, actual, expected = actual AS passed FROM r""", CLEAN_LEDGER_SQL)
