"""Jobs that keep tables up to date from run to run, as files are delivered in batches.

Each takes a ``target`` folder. Given the folder of an earlier run, it goes on from what
that run stored; by default it starts in a fresh folder of the session's shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import cube
from ledgerlens.operators.categories import flag_transfers
from ledgerlens.operators.checked import check_files
from ledgerlens.operators.cleaning import TYPED_COLUMNS
from ledgerlens.operators.current import CurrentLedger, deliveries
from ledgerlens.operators.history import LedgerHistory
from ledgerlens.operators.monthly_figures import MonthlyFigures
from ledgerlens.operators.publishing import current_files, lines_of_files
from ledgerlens.operators.star_schema import StarSchema
from ledgerlens.plans.categories import _map_cte
from ledgerlens.plans.ledger import CURRENT_LINES_SQL, current_lines, raw_lines, sql_amount, sql_date, typed_ledger, with_ledger
from ledgerlens.plans.publishing import CURRENT_LEDGER_SQL, RAW_LINE_COLUMNS
from ledgerlens.session import new_work_dir
from ledgerlens.sources.runs import Runs
from ledgerlens.sources.tables import read_table
from ledgerlens.sources.writers import stage


def _fingerprint(df: DataFrame) -> tuple:
    """Row count and sum of row hashes: equal for tables holding the same rows."""
    row = F.xxhash64(*[F.col(c) for c in sorted(df.columns)]).cast("decimal(38,0)")
    return tuple(df.agg(F.count(F.lit(1)), F.sum(row)).first())


def current_ledger_upsert(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The current ledger kept as a stored table, files applied month by month of their arrival.

    A batch replaces only the publisher-months for which it brings a newer file. In the
    end the table is held against the lines of the current files, and the job fails if
    they differ.
    """
    files = read_table(spark, folder, "ledger_files")
    lines = raw_lines(spark, folder).select(*RAW_LINE_COLUMNS)
    table = CurrentLedger(spark, target or new_work_dir(spark, "current-ledger"))
    for new_files, new_lines in deliveries(files, lines, new_work_dir(spark, "deliveries")):
        table.apply(new_files, new_lines)
    stored = table.table(lines.schema.toDDL()).select("publisher_id", "period_month", "version", *RAW_LINE_COLUMNS)
    expected = lines_of_files(current_files(files), lines)
    if _fingerprint(stored) != _fingerprint(expected):
        raise RuntimeError(f"the stored ledger differs from the current files of {folder}")
    return stored


CURRENT_LEDGER_UPSERT_SQL = CURRENT_LEDGER_SQL


def refresh_monthly_figures(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Monthly lines, suppliers and spend per publisher, stored anew after every month's deliveries."""
    figures = MonthlyFigures(spark, target or new_work_dir(spark, "monthly-figures"))
    batches = deliveries(read_table(spark, folder, "ledger_files"), raw_lines(spark, folder), new_work_dir(spark, "deliveries"))
    for new_files, new_lines in batches:
        figures.apply(new_files, new_lines)
    return figures.table()


REFRESH_MONTHLY_FIGURES_SQL = with_ledger("""
SELECT publisher_id, payment_month, count(*) AS lines, count(DISTINCT supplier) AS suppliers,
       CAST(sum(amount) AS DECIMAL(28,2)) AS spend
FROM current_lines GROUP BY publisher_id, payment_month""", CURRENT_LINES_SQL)


def dashboard_star_schema(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Payments of the current files as a fact table with dimensions, read back and joined."""
    star = StarSchema(spark, target or new_work_dir(spark, "star-schema"))
    star.write(current_lines(spark, folder), read_table(spark, folder, "publishers"), read_table(spark, folder, "expense_categories"))
    return star.joined().select("publisher_id", "publisher_name", *TYPED_COLUMNS, "fiscal_year", "expense_label", "spend_class",
                                "supplier_key")


# Suppliers of a first run are numbered in binary order.
DASHBOARD_STAR_SCHEMA_SQL = with_ledger("""
, keys AS (SELECT supplier, row_number() OVER (ORDER BY supplier) AS supplier_key
           FROM (SELECT DISTINCT supplier FROM current_lines WHERE supplier IS NOT NULL))
SELECT c.publisher_id, p.publisher_name, c.* EXCLUDE (publisher_id),
       'FY' || year(payment_month - INTERVAL 3 MONTH) || '-'
         || lpad(CAST((year(payment_month - INTERVAL 3 MONTH) + 1) % 100 AS VARCHAR), 2, '0') AS fiscal_year,
       coalesce(labels.v, c.expense_type) AS expense_label, coalesce(classes.v, 'unclassified') AS spend_class,
       coalesce(keys.supplier_key, 0) AS supplier_key
FROM current_lines c LEFT JOIN publishers p USING (publisher_id) LEFT JOIN keys ON keys.supplier = c.supplier
     LEFT JOIN labels ON labels.k = c.expense_type LEFT JOIN classes ON classes.k = c.expense_type""",
    CURRENT_LINES_SQL, _map_cte("readable_label").replace("m AS", "labels AS", 1), _map_cte("spend_class").replace("m AS", "classes AS", 1))


def ledger_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """From when until when each line of each publisher-month stood.

    Given the ``target`` of an earlier run, its history is extended by the files that are new.
    """
    history = LedgerHistory(spark, target or new_work_dir(spark, "ledger-history"))
    history.apply(read_table(spark, folder, "ledger_files"), typed_ledger(spark, folder, keep=("source_file",)))
    return history.history()


_TYPED = ", ".join(TYPED_COLUMNS)
LEDGER_HISTORY_SQL = with_ledger(f"""
, risen AS (SELECT *, lead(received_at) OVER pm AS until, row_number() OVER pm AS nth FROM (
    SELECT * FROM ledger_files f WHERE NOT EXISTS (
      SELECT 1 FROM ledger_files o WHERE o.publisher_id = f.publisher_id AND o.period_month = f.period_month
        AND o.received_at <= f.received_at AND (o.version, o.file_id) > (f.version, f.file_id)))
    WINDOW pm AS (PARTITION BY publisher_id, period_month ORDER BY received_at)),
held AS (SELECT DISTINCT publisher_id, period_month, {_TYPED}, nth, received_at, until
         FROM typed JOIN risen ON source_file = file_path),
runs AS (SELECT *, nth - row_number() OVER (PARTITION BY publisher_id, period_month, {_TYPED} ORDER BY nth) AS run FROM held)
SELECT publisher_id, period_month, {_TYPED}, min(received_at) AS valid_from,
       CASE WHEN count(until) = count(*) THEN max(until) END AS valid_to
FROM runs GROUP BY publisher_id, period_month, {_TYPED}, run""")


def publish_checked_files(spark: SparkSession, folder: str, target: str | None = None,
                          max_unreadable_pct: float | str = 1) -> DataFrame:
    """Publish the lines of the newest sound file of each publisher-month, and report on every file.

    ``lines`` and ``files`` of the run's folder hold the published ledger and the report.
    """
    lines = raw_lines(spark, folder)
    runs = Runs(spark, target or new_work_dir(spark, "checked-files"))
    run = runs.new()
    files = stage(check_files(read_table(spark, folder, "ledger_files"), lines, max_unreadable_pct), f"{run}/files")
    current = files.where("status = 'current'").select(F.col("file_path").alias("source_file"))
    stage(lines.join(current, "source_file", "left_semi").select(*lines.columns), f"{run}/lines")
    runs.finish(run)
    return files.select("file_id", "publisher_id", "period_month", "version", "lines", "unreadable", "status")


PUBLISH_CHECKED_FILES_SQL = f"""
WITH counts AS (
  SELECT source_file, count(*) AS n, count(*) FILTER ((amount IS NOT NULL AND {sql_amount('amount')} IS NULL)
         OR (payment_date IS NOT NULL AND {sql_date('payment_date')} IS NULL)) AS bad
  FROM payment_lines GROUP BY source_file),
checked AS (SELECT f.*, coalesce(n, 0) AS lines, coalesce(bad, 0) AS unreadable,
                   coalesce(n, 0) = 0 OR bad * 100 > n AS held FROM ledger_files f LEFT JOIN counts ON source_file = file_path)
SELECT file_id, publisher_id, period_month, version, lines, unreadable,
       CASE WHEN held THEN 'held back' WHEN row_number() OVER (
         PARTITION BY publisher_id, period_month, held ORDER BY version DESC, file_id DESC) = 1 THEN 'current'
       ELSE 'replaced' END AS status
FROM checked"""


def spend_cube(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Figures of the current files for every combination of month, publisher, supplier type and spend class, stored."""
    runs = Runs(spark, target or new_work_dir(spark, "spend-cube"))
    run = runs.new()
    classed = flag_transfers(current_lines(spark, folder), read_table(spark, folder, "expense_categories"))
    figures = stage(cube.spend_cube(classed), run)
    runs.finish(run)
    return figures.select("level", *cube.DIMENSIONS, "lines", "suppliers", "spend")


SPEND_CUBE_SQL = with_ledger("""
, classed AS (SELECT c.*, coalesce(m.v, 'unclassified') AS spend_class FROM current_lines c LEFT JOIN m ON m.k = c.expense_type)
SELECT concat_ws('+', CASE WHEN grouping(payment_month) = 0 THEN 'payment_month' END,
                 CASE WHEN grouping(publisher_id) = 0 THEN 'publisher_id' END,
                 CASE WHEN grouping(supplier_type) = 0 THEN 'supplier_type' END,
                 CASE WHEN grouping(spend_class) = 0 THEN 'spend_class' END) AS level,
       payment_month, publisher_id, supplier_type, spend_class, count(*) AS lines, count(DISTINCT supplier) AS suppliers,
       CAST(sum(amount) AS DECIMAL(28,2)) AS spend
FROM classed GROUP BY CUBE (payment_month, publisher_id, supplier_type, spend_class)""", CURRENT_LINES_SQL, _map_cte("spend_class"))
