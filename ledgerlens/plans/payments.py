"""Jobs over payments of the current files: oddities and yearly change, with their SQL twins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import payments
from ledgerlens.plans.ledger import CURRENT_LINES_SQL, current_lines, with_ledger


def unusual_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payments of at least ten times what their supplier usually gets."""
    return payments.unusual_payments(current_lines(spark, folder))


UNUSUAL_PAYMENTS_SQL = with_ledger("""
, paid AS (SELECT * FROM current_lines WHERE supplier IS NOT NULL AND amount > 0),
ranked AS (SELECT supplier, amount, row_number() OVER (PARTITION BY supplier ORDER BY amount) - 1 AS place,
                  count(*) OVER (PARTITION BY supplier) AS n FROM paid),
usual AS (SELECT supplier, sum(CASE WHEN place = (n - 1) // 2 THEN amount ELSE 0 END)
                         + sum(CASE WHEN place = n // 2 THEN amount ELSE 0 END) AS twice
          FROM ranked GROUP BY supplier)
SELECT publisher_id, supplier, payment_date, amount, transaction_number, description,
       CAST(twice AS DOUBLE) / 2 AS usual_amount
FROM paid JOIN usual USING (supplier) WHERE amount * 2 >= twice * 10""", CURRENT_LINES_SQL)


def repeat_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payments that follow an equal one to the same supplier under another transaction number."""
    return payments.repeat_payments(current_lines(spark, folder))


REPEAT_PAYMENTS_SQL = with_ledger("""
, paid AS (SELECT DISTINCT publisher_id, supplier, amount, payment_date, transaction_number FROM current_lines
           WHERE amount > 0 AND publisher_id IS NOT NULL AND supplier IS NOT NULL AND payment_date IS NOT NULL
             AND transaction_number IS NOT NULL),
pairs AS (SELECT p.*, max((e.payment_date, e.transaction_number)) AS earlier
          FROM paid p JOIN paid e USING (publisher_id, supplier, amount)
          WHERE e.transaction_number <> p.transaction_number
            AND (e.payment_date, e.transaction_number) < (p.payment_date, p.transaction_number)
          GROUP BY ALL)
SELECT publisher_id, supplier, amount, payment_date, transaction_number, earlier[1] AS previous_date,
       earlier[2] AS previous_transaction, CAST(payment_date - earlier[1] AS INTEGER) AS days_apart
FROM pairs""", CURRENT_LINES_SQL)


def split_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Payments below 100,000 to one supplier that reach it together within seven days."""
    return payments.split_purchases(current_lines(spark, folder))


SPLIT_PURCHASES_SQL = with_ledger("""
, paid AS (SELECT publisher_id, supplier, payment_date, transaction_number, sum(amount) AS value FROM current_lines
           WHERE publisher_id IS NOT NULL AND supplier IS NOT NULL AND payment_date IS NOT NULL
             AND transaction_number IS NOT NULL
           GROUP BY ALL HAVING sum(amount) > 0 AND sum(amount) < 100000),
days AS (SELECT DISTINCT publisher_id, supplier, payment_date FROM paid)
SELECT d.publisher_id, d.supplier, d.payment_date, count(*) AS payments, CAST(sum(p.value) AS DECIMAL(28,2)) AS total
FROM days d JOIN paid p ON p.publisher_id = d.publisher_id AND p.supplier = d.supplier
     AND p.payment_date BETWEEN d.payment_date - 6 AND d.payment_date
GROUP BY ALL HAVING count(*) >= 2 AND sum(p.value) >= 100000""", CURRENT_LINES_SQL)


def supplier_year_change(spark: SparkSession, folder: str) -> DataFrame:
    """Change in spend per supplier from one fiscal year to the next."""
    return payments.supplier_year_change(current_lines(spark, folder))


SUPPLIER_YEAR_CHANGE_SQL = with_ledger("""
, spent AS (SELECT CAST(year(payment_month - INTERVAL 3 MONTH) AS INTEGER) AS y, supplier, coalesce(sum(amount), 0) AS s
            FROM current_lines WHERE supplier IS NOT NULL AND payment_month IS NOT NULL GROUP BY ALL),
years AS (SELECT DISTINCT a.y FROM spent a JOIN spent b ON b.y = a.y - 1),
pairs AS (SELECT DISTINCT years.y, supplier FROM years JOIN spent ON spent.y IN (years.y, years.y - 1))
SELECT 'FY' || p.y || '-' || lpad(CAST((p.y + 1) % 100 AS VARCHAR), 2, '0') AS fiscal_year, p.supplier,
       CAST(coalesce(n.s, 0) AS DECIMAL(28,2)) AS spend, CAST(coalesce(o.s, 0) AS DECIMAL(28,2)) AS prior_spend,
       CAST(coalesce(n.s, 0) - coalesce(o.s, 0) AS DECIMAL(28,2)) AS change
FROM pairs p LEFT JOIN spent n ON n.y = p.y AND n.supplier = p.supplier
             LEFT JOIN spent o ON o.y = p.y - 1 AND o.supplier = p.supplier""", CURRENT_LINES_SQL)
