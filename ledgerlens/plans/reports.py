"""Spend reports over the clean ledger, one job per report.

Each job reads the ledger from a data folder, builds the clean ledger and
returns the report lazily. Each ``*_SQL`` constant states the same report in
plain SQL over the raw tables; the tests run it in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import analysis, audit
from ledgerlens.plans.ledger import (CLEAN_LEDGER_SQL, clean_ledger, sql_billions, sql_millions,
                                     sql_ratio, sql_round_mean, sql_round_ratio, typed_ledger,
                                     with_ledger)


def headline_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, suppliers, total spend in billions and mean line amount."""
    return analysis.headline_kpis(clean_ledger(spark, folder))


HEADLINE_KPIS_SQL = with_ledger(f"""
SELECT count(*) AS transactions, count(DISTINCT supplier) AS suppliers,
       {sql_billions('sum(amount)')} AS total_spend_bn,
       {sql_round_mean('sum(amount)', 'count(amount)', 0)} AS avg_transaction
FROM clean""", CLEAN_LEDGER_SQL)


def top_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten suppliers receiving the most money."""
    return analysis.top_spenders(clean_ledger(spark, folder), "supplier", 10)


TOP_SUPPLIERS_SQL = with_ledger(f"""
SELECT supplier, {sql_millions('spend')} AS spend_m, txns
FROM (SELECT supplier, sum(amount) AS spend, count(*) AS txns FROM clean GROUP BY supplier)
ORDER BY spend DESC NULLS LAST, supplier ASC NULLS LAST LIMIT 10""", CLEAN_LEDGER_SQL)


def supplier_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Share of all spend going to the 10 and the 50 largest suppliers."""
    return analysis.concentration(clean_ledger(spark, folder), "supplier", (10, 50))


def _concentration_sql(within: str | None, source: str = "clean", tops=(10, 50)) -> str:
    part = f"PARTITION BY {within} " if within else ""
    keys = f"{within}, supplier" if within else "supplier"
    cols = ", ".join(
        f"{sql_round_ratio(f'sum(CASE WHEN rn <= {t} THEN spend END)', 'sum(spend)', 100, 1)}"
        f" AS top{t}_pct" for t in tops)
    group = f"GROUP BY {within}" if within else ""
    sel = f"{within}, " if within else ""
    return f"""
, g AS (SELECT {keys}, sum(amount) AS spend FROM {source} GROUP BY {keys}),
r AS (SELECT *, row_number() OVER ({part}ORDER BY spend DESC NULLS LAST, supplier NULLS LAST) AS rn
      FROM g)
SELECT {sel}{cols} FROM r {group}"""


SUPPLIER_CONCENTRATION_SQL = with_ledger(_concentration_sql(None), CLEAN_LEDGER_SQL)


def concentration_by_supplier_type(spark: SparkSession, folder: str) -> DataFrame:
    """Top-10 and top-50 supplier shares within each supplier type."""
    out = analysis.concentration_within(clean_ledger(spark, folder), "supplier_type")
    return out.select("supplier_type", "top10_pct", "top50_pct")


CONCENTRATION_BY_SUPPLIER_TYPE_SQL = with_ledger(
    _concentration_sql("supplier_type"), CLEAN_LEDGER_SQL)


def monthly_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Top-10 supplier share of each payment month's spend."""
    clean = clean_ledger(spark, folder).where(F.col("payment_month").isNotNull())
    out = analysis.concentration_within(clean, "payment_month", tops=(10,))
    return out.select("payment_month", F.col("groups").alias("suppliers"), "top10_pct")


MONTHLY_CONCENTRATION_SQL = with_ledger(f"""
, g AS (SELECT payment_month, supplier, sum(amount) AS spend FROM clean
        WHERE payment_month IS NOT NULL GROUP BY payment_month, supplier),
r AS (SELECT *, row_number() OVER (PARTITION BY payment_month
                                   ORDER BY spend DESC NULLS LAST, supplier NULLS LAST) AS rn
      FROM g)
SELECT payment_month, count(*) AS suppliers,
       {sql_round_ratio('sum(CASE WHEN rn <= 10 THEN spend END)', 'sum(spend)', 100, 1)}
       AS top10_pct
FROM r GROUP BY payment_month""", CLEAN_LEDGER_SQL)


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Spend in millions and lines for every payment month, in month order."""
    return analysis.monthly_trend(clean_ledger(spark, folder))


MONTHLY_TREND_SQL = with_ledger(f"""
SELECT payment_month, {sql_millions('sum(amount)')} AS spend_m, count(*) AS txns
FROM clean GROUP BY payment_month ORDER BY payment_month ASC NULLS LAST""", CLEAN_LEDGER_SQL)


def expense_type_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """The 15 largest expense categories labelled High, Medium or Low."""
    return analysis.spend_tiers(clean_ledger(spark, folder), "expense_type", limit=15)


def expense_type_tiers_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every expense category labelled High, Medium or Low."""
    return analysis.spend_tiers(clean_ledger(spark, folder), "expense_type", limit=None)


def _tiers_sql(limit: str) -> str:
    return with_ledger(f"""
SELECT expense_type, {sql_millions('spend')} AS spend_m,
       CASE WHEN spend >= 100000000 THEN 'High' WHEN spend >= 10000000 THEN 'Medium'
            ELSE 'Low' END AS tier
FROM (SELECT expense_type, sum(amount) AS spend FROM clean GROUP BY expense_type)
ORDER BY spend DESC NULLS LAST, expense_type ASC NULLS LAST {limit}""", CLEAN_LEDGER_SQL)


EXPENSE_TYPE_TIERS_SQL = _tiers_sql("LIMIT 15")
EXPENSE_TYPE_TIERS_ALL_SQL = _tiers_sql("")


def spend_mix_by_supplier_type(spark: SparkSession, folder: str) -> DataFrame:
    """Spend and share of the total per supplier type."""
    return analysis.spend_mix(clean_ledger(spark, folder), "supplier_type")


SPEND_MIX_BY_SUPPLIER_TYPE_SQL = with_ledger(f"""
, g AS (SELECT supplier_type, sum(amount) AS spend FROM clean GROUP BY supplier_type),
t AS (SELECT sum(spend) AS grand FROM g)
SELECT supplier_type, {sql_billions('spend')} AS spend_bn,
       {sql_round_ratio('spend', 'grand', 100, 1)} AS spend_pct
FROM g, t""", CLEAN_LEDGER_SQL)


def expense_area_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Spend in millions and lines per expense area."""
    return analysis.area_spend(clean_ledger(spark, folder), "expense_area")


EXPENSE_AREA_SPEND_SQL = with_ledger(f"""
SELECT expense_area, {sql_millions('sum(amount)')} AS spend_m, count(*) AS txns
FROM clean GROUP BY expense_area""", CLEAN_LEDGER_SQL)


def monthly_change(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's spend against the calendar month before, in percent."""
    return analysis.monthly_change(clean_ledger(spark, folder))


MONTHLY_CHANGE_SQL = with_ledger(f"""
, m AS (SELECT payment_month, CAST(sum(amount) AS DECIMAL(28,2)) AS spend FROM clean
        WHERE payment_month IS NOT NULL GROUP BY payment_month)
SELECT a.payment_month, a.spend, b.spend AS prev_spend,
       {sql_ratio('a.spend - b.spend', 'b.spend')} AS change_pct
FROM m a LEFT JOIN m b ON b.payment_month = CAST(a.payment_month - INTERVAL 1 MONTH AS DATE)""",
    CLEAN_LEDGER_SQL)


def top_suppliers_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """The three largest suppliers of every payment month."""
    out = analysis.top_per_group(clean_ledger(spark, folder), "payment_month", "supplier", 3)
    return out.select("payment_month", F.col("rank").cast("int"), "supplier", "spend")


TOP_SUPPLIERS_PER_MONTH_SQL = with_ledger("""
, g AS (SELECT payment_month, supplier, CAST(sum(amount) AS DECIMAL(28,2)) AS spend FROM clean
        WHERE payment_month IS NOT NULL GROUP BY payment_month, supplier),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY payment_month
                     ORDER BY spend DESC NULLS LAST, supplier NULLS LAST) AS INTEGER) AS rank
      FROM g)
SELECT payment_month, rank, supplier, spend FROM r WHERE rank <= 3""", CLEAN_LEDGER_SQL)

# Supplier types given their own pivot column, and the column names.
SUPPLIER_TYPE_COLUMNS = {"Vendor": "vendor_m", "Grant": "grant_m", "WGA Only": "wga_only_m",
                         "Unknown": "unknown_m"}


def monthly_supplier_type_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly spend with one column per supplier type."""
    return analysis.pivot_by_segment(clean_ledger(spark, folder), "supplier_type",
                                     SUPPLIER_TYPE_COLUMNS, "other_m")


def _pivot_sql() -> str:
    def spend_where(condition: str) -> str:
        return sql_millions("sum(CASE WHEN " + condition + " THEN amount END)")

    listed = ", ".join("'" + k + "'" for k in SUPPLIER_TYPE_COLUMNS)
    cols = [spend_where("supplier_type = '" + k + "'") + " AS " + v
            for k, v in SUPPLIER_TYPE_COLUMNS.items()]
    cols.append(spend_where("supplier_type NOT IN (" + listed + ")") + " AS other_m")
    return with_ledger(
        f"SELECT payment_month, {', '.join(cols)} FROM clean "
        "WHERE payment_month IS NOT NULL GROUP BY payment_month", CLEAN_LEDGER_SQL)


MONTHLY_SUPPLIER_TYPE_PIVOT_SQL = _pivot_sql()


def supplier_pareto(spark: SparkSession, folder: str) -> DataFrame:
    """Every supplier ranked by spend with its cumulative share of the total."""
    totals = analysis.group_totals(clean_ledger(spark, folder), "supplier").select(
        "supplier", F.col("spend").cast("decimal(28,2)").alias("spend"))
    return analysis.ranked_cumulative(totals, "supplier", "spend")


SUPPLIER_PARETO_SQL = with_ledger(f"""
, g AS (SELECT supplier, CAST(sum(amount) AS DECIMAL(28,2)) AS spend FROM clean GROUP BY supplier),
r AS (SELECT supplier, spend,
             row_number() OVER (ORDER BY spend DESC NULLS LAST, supplier NULLS LAST) AS rank,
             sum(coalesce(spend, 0)) OVER (ORDER BY spend DESC NULLS LAST, supplier NULLS LAST
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
             sum(spend) OVER () AS grand
      FROM g)
SELECT supplier, spend, rank, {sql_ratio('run', 'grand')} AS cumulative_pct FROM r""",
    CLEAN_LEDGER_SQL)


def spend_peaks(spark: SparkSession, folder: str, factor: float = 1.25) -> DataFrame:
    """Months well above the median month, marked broad or lumpy."""
    return analysis.spend_peaks(clean_ledger(spark, folder), factor)


SPEND_PEAKS_SQL = with_ledger(f"""
, m AS (SELECT payment_month, sum(amount) AS spend, count(*) AS txns FROM clean
        WHERE payment_month IS NOT NULL GROUP BY payment_month),
med AS (SELECT quantile_cont(spend, 0.5) AS ms, quantile_cont(txns, 0.5) AS mt FROM m)
SELECT payment_month, {sql_millions('spend')} AS spend_m, txns,
       CASE WHEN txns > mt THEN 'broad' ELSE 'lumpy' END AS shape
FROM m, med WHERE spend > 1.25 * ms""", CLEAN_LEDGER_SQL)


def fiscal_year_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Spend per April-to-March fiscal year and the share paid in March."""
    out = analysis.fiscal_year_summary(clean_ledger(spark, folder))
    return out.select("fiscal_year", "lines", F.col("spend").cast("decimal(28,2)"),
                      "year_end_pct")


FISCAL_YEAR_SUMMARY_SQL = with_ledger(f"""
, y AS (SELECT 'FY' || CAST(year(payment_month) - CASE WHEN month(payment_month) < 4 THEN 1 ELSE 0 END AS VARCHAR)
               || '-' || lpad(CAST((year(payment_month) + 1 - CASE WHEN month(payment_month) < 4 THEN 1 ELSE 0 END) % 100 AS VARCHAR), 2, '0')
               AS fiscal_year, payment_month, amount
        FROM clean WHERE payment_month IS NOT NULL)
SELECT fiscal_year, count(*) AS lines, CAST(sum(amount) AS DECIMAL(28,2)) AS spend,
       {sql_ratio('coalesce(sum(CASE WHEN month(payment_month) = 3 THEN amount END), 0)', 'sum(amount)')}
       AS year_end_pct
FROM y GROUP BY fiscal_year""", CLEAN_LEDGER_SQL)


def new_suppliers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Suppliers active each month and those paid for the first time."""
    return analysis.new_suppliers_by_month(typed_ledger(spark, folder))


NEW_SUPPLIERS_BY_MONTH_SQL = with_ledger("""
, p AS (SELECT DISTINCT payment_month, supplier FROM clean
        WHERE supplier IS NOT NULL AND payment_month IS NOT NULL),
f AS (SELECT supplier, min(payment_month) AS first_month FROM p GROUP BY supplier)
SELECT payment_month, count(*) AS active_suppliers,
       count(*) FILTER (WHERE payment_month = first_month) AS new_suppliers
FROM p JOIN f USING (supplier) GROUP BY payment_month""", CLEAN_LEDGER_SQL)


def transaction_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many transaction numbers carry each number of clean lines."""
    return audit.transaction_line_counts(clean_ledger(spark, folder))


TRANSACTION_LINE_COUNTS_SQL = with_ledger("""
SELECT lines_per_txn, count(*) AS transactions FROM
  (SELECT transaction_number, count(*) AS lines_per_txn FROM clean
   WHERE transaction_number IS NOT NULL GROUP BY transaction_number)
GROUP BY lines_per_txn""", CLEAN_LEDGER_SQL)


def split_payment_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Each split payment with its lines, distinct amounts and total."""
    out = audit.split_payment_detail(clean_ledger(spark, folder))
    return out.select("transaction_number", "lines", "distinct_amounts",
                      F.col("total").cast("decimal(28,2)"))


SPLIT_PAYMENT_DETAIL_SQL = with_ledger("""
SELECT transaction_number, count(*) AS lines, count(DISTINCT amount) AS distinct_amounts,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total
FROM clean WHERE transaction_number IS NOT NULL
GROUP BY transaction_number HAVING count(DISTINCT amount) >= 2""", CLEAN_LEDGER_SQL)


def amount_sanity_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, total, mean and non-positive amounts of the clean ledger."""
    return audit.amount_sanity(clean_ledger(spark, folder))


def _sanity_sql(source: str) -> str:
    return f"""
SELECT count(*) AS rows,
       {sql_round_ratio('sum(amount)', '1', 1, 2)} AS total_spend,
       {sql_round_mean('sum(amount)', 'count(amount)', 2)} AS avg_amount,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE amount <= 0) END
         AS non_positive_amounts
FROM {source}"""


AMOUNT_SANITY_CLEAN_SQL = with_ledger(_sanity_sql("clean"), CLEAN_LEDGER_SQL)


def rows_after_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Rows left in the clean ledger."""
    return clean_ledger(spark, folder).agg(F.count(F.lit(1)).alias("rows_after_dedup"))


ROWS_AFTER_DEDUP_SQL = with_ledger("SELECT count(*) AS rows_after_dedup FROM clean",
                                   CLEAN_LEDGER_SQL)
