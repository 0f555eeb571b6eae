"""The typed and clean ledgers every report builds on, and their SQL twins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.text import SPACE_SEPARATORS
from ledgerlens.operators.cleaning import TYPED_COLUMNS, deduplicate, standardize
from ledgerlens.operators.publishing import current_files
from ledgerlens.sources.tables import read_table


def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw lines as stored."""
    return read_table(spark, folder, "payment_lines")


def typed_ledger(spark: SparkSession, folder: str, keep=()) -> DataFrame:
    """Every raw line typed into the ten ledger columns (plus ``keep``)."""
    return standardize(raw_lines(spark, folder), keep=keep)


def _clean_table_setting(folder: str) -> str:
    return f"spark.ledgerlens.cleanTable.{folder.rstrip('/')}"


def use_clean_table(spark: SparkSession, folder: str, path: str | None) -> None:
    """Let reports on ``folder`` read the clean ledger stored at ``path`` in this session.

    ``None`` makes them build it from the raw lines again. The table isn't checked
    against the raw lines, so it has to be written anew when lines arrive.
    """
    if path is None:
        spark.conf.unset(_clean_table_setting(folder))
    else:
        spark.conf.set(_clean_table_setting(folder), path)


def clean_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The typed ledger with exact copies on all ten columns removed.

    Read from the table named by :func:`use_clean_table`, if any.
    """
    stored = spark.conf.get(_clean_table_setting(folder), None)
    if stored is not None:
        return spark.read.parquet(stored).select(*TYPED_COLUMNS)
    return deduplicate(typed_ledger(spark, folder))


def publisher_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed lines tagged with their file's publisher, one row per distinct
    publisher and ten typed values.

    The file table is joined on path; Catalyst broadcasts it only when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    files = read_table(spark, folder, "ledger_files").select(
        F.col("file_path").alias("source_file"), "publisher_id")
    typed = typed_ledger(spark, folder, keep=("source_file",))
    return (typed.join(files, "source_file")
                 .select("publisher_id", *TYPED_COLUMNS).distinct())


def current_lines(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`publisher_lines`, but only of each publisher-month's current file."""
    files = current_files(read_table(spark, folder, "ledger_files")).select(
        F.col("file_path").alias("source_file"), "publisher_id")
    return (typed_ledger(spark, folder, keep=("source_file",)).join(files, "source_file")
                 .select("publisher_id", *TYPED_COLUMNS).distinct())


# Unicode space separators, as trimmed by the typed ledger.
_SP = SPACE_SEPARATORS


def sql_trim(expr: str) -> str:
    return f"trim({expr}, '{_SP}')"


def sql_amount(expr: str) -> str:
    """SQL reading a raw amount as DECIMAL(18,2), NULL when unreadable."""
    t = sql_trim(f"replace(replace({expr}, ',', ''), '£', '')")
    return (f"CASE WHEN regexp_full_match({t}, '-?[0-9]+(\\.[0-9]{{1,2}})?') "
            f"THEN TRY_CAST({t} AS DECIMAL(18,2)) END")


def sql_date(expr: str) -> str:
    """SQL reading a raw payment date, NULL when not a real date in a known layout."""
    return (f"CASE WHEN regexp_full_match({expr}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({expr}, '%d/%m/%Y') AS DATE) "
            f"WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE) END")


def sql_round_ratio(num: str, den: str, scale: int, places: int) -> str:
    """SQL for round(scale * num / den, places) half away from zero, exactly,
    for two-place decimals, computed in whole pence."""
    a = f"CAST(({num}) * 100 AS HUGEINT)"
    b = f"CAST(({den}) * 100 AS HUGEINT)"
    m = scale * 10 ** places
    return (f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL ELSE "
            f"sign({a}) * sign({b}) * ((2 * {m} * abs({a}) + abs({b})) // (2 * abs({b}))) "
            f"/ {10 ** places} END)")


def sql_round_mean(total: str, count: str, places: int) -> str:
    """SQL for round(total / count, places) half away from zero, exactly."""
    a = f"CAST(({total}) * 100 AS HUGEINT)"
    m = 10 ** places
    return (f"(CASE WHEN ({count}) = 0 OR ({total}) IS NULL THEN NULL ELSE "
            f"sign({a}) * ((2 * {m} * abs({a}) + 100 * ({count})) // (200 * ({count}))) "
            f"/ {m} END)")


def sql_ratio(num: str, den: str, scale: int = 100) -> str:
    """SQL for the unrounded scale * num / den, from whole pence."""
    return (f"(CASE WHEN ({den}) = 0 THEN NULL ELSE "
            f"CAST(CAST(({num}) * {100 * scale} AS HUGEINT) AS DOUBLE) / "
            f"CAST(CAST(({den}) * 100 AS HUGEINT) AS DOUBLE) END)")


def sql_millions(expr: str, places: int = 1) -> str:
    return f"CAST(round({expr}, {places - 6}) AS DOUBLE) / 1000000"


def sql_billions(expr: str, places: int = 2) -> str:
    return f"CAST(round({expr}, {places - 9}) AS DOUBLE) / 1000000000"


# The typed ledger as SQL over the payment_lines view.
TYPED_LEDGER_SQL = f"""typed AS (
  SELECT {sql_date('payment_date')} AS payment_date,
         CAST(date_trunc('month', {sql_date('payment_date')}) AS DATE) AS payment_month,
         {sql_trim('upper(supplier)')} AS supplier,
         {sql_trim('expense_type')} AS expense_type,
         {sql_trim('expense_area')} AS expense_area,
         coalesce(nullif({sql_trim('supplier_type')}, ''), 'Unknown') AS supplier_type,
         {sql_trim('supplier_post_code')} AS supplier_post_code,
         {sql_amount('amount')} AS amount,
         transaction_number,
         description,
         source_file
  FROM payment_lines
)"""

# The clean ledger: distinct rows of the ten typed columns.
CLEAN_LEDGER_SQL = """clean AS (
  SELECT DISTINCT payment_date, payment_month, supplier, expense_type, expense_area,
         supplier_type, supplier_post_code, amount, transaction_number, description
  FROM typed
)"""

# Publisher lines: typed lines with their file's publisher, distinct.
PUBLISHER_LINES_SQL = """plines AS (
  SELECT DISTINCT f.publisher_id, t.payment_date, t.payment_month, t.supplier, t.expense_type,
         t.expense_area, t.supplier_type, t.supplier_post_code, t.amount,
         t.transaction_number, t.description
  FROM typed t JOIN ledger_files f ON t.source_file = f.file_path
)"""


# Publisher lines of the current files only.
CURRENT_LINES_SQL = """current_lines AS (
  SELECT DISTINCT f.publisher_id, t.payment_date, t.payment_month, t.supplier, t.expense_type,
         t.expense_area, t.supplier_type, t.supplier_post_code, t.amount,
         t.transaction_number, t.description
  FROM typed t JOIN (SELECT * FROM ledger_files QUALIFY row_number() OVER (
         PARTITION BY publisher_id, period_month ORDER BY version DESC, file_id DESC) = 1) f
    ON t.source_file = f.file_path
)"""


def with_ledger(body: str, *ctes: str, recursive: bool = False) -> str:
    """Prefix a query with the typed ledger and the given extra CTEs."""
    head = "WITH RECURSIVE " if recursive else "WITH "
    return head + ",\n".join((TYPED_LEDGER_SQL, *ctes)) + "\n" + body
