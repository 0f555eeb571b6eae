"""Jobs that bring in the hand-kept expense-category mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import analysis, categories, classify
from ledgerlens.operators.cleaning import TYPED_COLUMNS
from ledgerlens.plans.ledger import (CLEAN_LEDGER_SQL, clean_ledger, sql_trim, typed_ledger,
                                     with_ledger)
from ledgerlens.plans.reports import _concentration_sql
from ledgerlens.sources.tables import read_table


def _categories(spark, folder):
    return read_table(spark, folder, "expense_categories")


def relabel_expense_types(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines with a readable label for their expense category."""
    return categories.relabel(clean_ledger(spark, folder), _categories(spark, folder))


def _map_cte(value: str) -> str:
    return (f"m AS (SELECT {sql_trim('expense_type')} AS k, min({value}) AS v "
            f"FROM expense_categories WHERE {value} IS NOT NULL GROUP BY k)")


_CLEAN_COLS = ", ".join(f"c.{c}" for c in TYPED_COLUMNS)

RELABEL_EXPENSE_TYPES_SQL = with_ledger(f"""
SELECT {_CLEAN_COLS}, coalesce(m.v, c.expense_type) AS expense_label
FROM clean c LEFT JOIN m ON m.k = c.expense_type""", CLEAN_LEDGER_SQL, _map_cte("readable_label"))


def flag_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines labelled transfer, accounting movement or procurement."""
    return categories.flag_transfers(clean_ledger(spark, folder), _categories(spark, folder))


FLAG_TRANSFERS_SQL = with_ledger(f"""
SELECT {_CLEAN_COLS}, coalesce(m.v, 'unclassified') AS spend_class
FROM clean c LEFT JOIN m ON m.k = c.expense_type""", CLEAN_LEDGER_SQL, _map_cte("spend_class"))


def labels_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines with the label and spend class their category had on the day of payment."""
    return categories.label_by_date(clean_ledger(spark, folder), read_table(spark, folder, "category_changes"))


LABELS_OVER_TIME_SQL = with_ledger(f"""
SELECT {_CLEAN_COLS}, coalesce(e.readable_label, c.expense_type) AS expense_label,
       coalesce(e.spend_class, 'unclassified') AS spend_class
FROM clean c ASOF LEFT JOIN entries e ON e.category = c.expense_type AND c.payment_date >= e.effective_from""",
    CLEAN_LEDGER_SQL, f"""entries AS (
  SELECT {sql_trim('expense_type')} AS category, effective_from, readable_label, spend_class FROM category_changes
  QUALIFY row_number() OVER (PARTITION BY category, effective_from ORDER BY change_id DESC) = 1
)""")


def procurement_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Top-10 and top-50 supplier shares of procurement spend only."""
    flagged = flag_transfers(spark, folder).where(F.col("spend_class") == "procurement")
    return analysis.concentration(flagged, "supplier", (10, 50))


PROCUREMENT_CONCENTRATION_SQL = with_ledger(
    _concentration_sql(None, "proc"), CLEAN_LEDGER_SQL, _map_cte("spend_class"),
    "proc AS (SELECT c.* FROM clean c JOIN m ON m.k = c.expense_type WHERE m.v = 'procurement')")


def spend_class_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted spend class of every clean expense category the mapping leaves unlabelled."""
    return classify.predict_unlabelled(typed_ledger(spark, folder), _categories(spark, folder))
