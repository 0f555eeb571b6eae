"""The ledger's stored tables.

A data folder holds one Parquet table per name: ``payment_lines`` (raw lines
as text), ``ledger_files`` (one row per delivered file), ``publishers``,
``expense_categories`` and ``category_changes`` (dated entries of the mapping). Reads are lazy, so Catalyst prunes columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LEDGER_TABLES = ("payment_lines", "ledger_files", "publishers", "expense_categories", "category_changes")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named table of a data folder."""
    return spark.read.parquet(table_path(folder, name))
