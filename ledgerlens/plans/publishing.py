"""Jobs over publishers, delivered files and revisions, with their SQL twins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.money import mean_double, parse_amount, percent
from ledgerlens.operators import analysis, publishing
from ledgerlens.operators.current import CurrentLedger
from ledgerlens.plans.ledger import (PUBLISHER_LINES_SQL, publisher_lines, raw_lines, sql_amount,
                                     sql_date, sql_round_ratio, with_ledger)
from ledgerlens.session import new_work_dir
from ledgerlens.sources.tables import read_table

RAW_LINE_COLUMNS = (
    "source_file", "line_no", "payment_date", "supplier", "expense_type", "expense_area",
    "supplier_type", "supplier_post_code", "amount", "transaction_number", "description",
    "invoice_number", "programme_code", "programme_name", "cost_centre_code",
    "cost_centre_name", "nac_code", "nac_name", "directorate", "purchase_order_number",
    "vat_number",
)

# Span of payment months the completeness grid covers, and the moment the
# point-in-time ledger is rebuilt for, by default.
DEFAULT_SPAN = (dt.date(2022, 1, 1), dt.date(2024, 12, 1))
DEFAULT_AS_OF = dt.datetime(2024, 6, 30, 23, 59, 59, tzinfo=dt.timezone.utc)


def _files(spark, folder):
    return read_table(spark, folder, "ledger_files")


def publisher_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, suppliers, total and mean amount per publishing body."""
    per_supplier = publisher_lines(spark, folder).groupBy("publisher_id", "supplier").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"), F.count("amount").alias("k"))
    agg = per_supplier.groupBy("publisher_id").agg(
        F.sum("n").cast("bigint").alias("lines"), F.count("supplier").alias("suppliers"),
        F.sum("s").cast("decimal(28,2)").alias("total_spend"),
        F.sum("k").alias("k"))
    return agg.select("publisher_id", "lines", "suppliers", "total_spend",
                      mean_double("total_spend", "k").alias("avg_amount"))


PUBLISHER_KPIS_SQL = with_ledger("""
SELECT publisher_id, count(*) AS lines, count(DISTINCT supplier) AS suppliers,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_spend,
       CAST(CAST(sum(amount) * 100 AS HUGEINT) AS DOUBLE) / (100.0 * count(amount)) AS avg_amount
FROM plines GROUP BY publisher_id""", PUBLISHER_LINES_SQL)


def concentration_by_publisher(spark: SparkSession, folder: str) -> DataFrame:
    """Top-10 supplier share of spend within each publisher."""
    out = analysis.concentration_within(publisher_lines(spark, folder), "publisher_id",
                                        tops=(10,))
    return out.select("publisher_id", "top10_pct")


CONCENTRATION_BY_PUBLISHER_SQL = with_ledger(f"""
, g AS (SELECT publisher_id, supplier, sum(amount) AS spend FROM plines
        GROUP BY publisher_id, supplier),
r AS (SELECT *, row_number() OVER (PARTITION BY publisher_id
                                   ORDER BY spend DESC NULLS LAST, supplier NULLS LAST) AS rn
      FROM g)
SELECT publisher_id,
       {sql_round_ratio('sum(CASE WHEN rn <= 10 THEN spend END)', 'sum(spend)', 100, 1)}
       AS top10_pct
FROM r GROUP BY publisher_id""", PUBLISHER_LINES_SQL)


def cross_publisher_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Suppliers paid by two or more publishers, with lines and spend."""
    pl = publisher_lines(spark, folder).where(F.col("supplier").isNotNull())
    per_pair = pl.groupBy("supplier", "publisher_id").agg(F.count(F.lit(1)).alias("n"),
                                                         F.sum("amount").alias("s"))
    return (per_pair.groupBy("supplier")
                    .agg(F.count(F.lit(1)).alias("publishers"),
                         F.sum("n").cast("bigint").alias("lines"),
                         F.sum("s").cast("decimal(28,2)").alias("spend"))
                    .where(F.col("publishers") >= 2))


CROSS_PUBLISHER_SUPPLIERS_SQL = with_ledger("""
SELECT supplier, count(DISTINCT publisher_id) AS publishers, count(*) AS lines,
       CAST(sum(amount) AS DECIMAL(28,2)) AS spend
FROM plines WHERE supplier IS NOT NULL GROUP BY supplier
HAVING count(DISTINCT publisher_id) >= 2""", PUBLISHER_LINES_SQL)


def below_threshold_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines under each publisher's publication threshold, negatives and unreadables."""
    files = _files(spark, folder).select(F.col("file_path").alias("source_file"), "publisher_id")
    pubs = read_table(spark, folder, "publishers").select("publisher_id", "publication_threshold")
    amount = parse_amount("amount").alias("amount")
    lines = raw_lines(spark, folder).select("source_file", amount)
    joined = lines.join(files, "source_file").join(pubs, "publisher_id")
    return joined.groupBy("publisher_id", "publication_threshold").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if((F.col("amount") >= 0) & (F.col("amount") < F.col("publication_threshold")))
         .alias("below"),
        F.count_if(F.col("amount") < 0).alias("negative"),
        F.count_if(F.col("amount").isNull()).alias("unreadable"))


BELOW_THRESHOLD_LINES_SQL = f"""
WITH l AS (SELECT f.publisher_id, {sql_amount('p.amount')} AS amount
           FROM payment_lines p JOIN ledger_files f ON p.source_file = f.file_path)
SELECT l.publisher_id, b.publication_threshold, count(*) AS lines,
       count(*) FILTER (WHERE amount >= 0 AND amount < b.publication_threshold) AS below,
       count(*) FILTER (WHERE amount < 0) AS negative,
       count(*) FILTER (WHERE amount IS NULL) AS unreadable
FROM l JOIN publishers b USING (publisher_id)
GROUP BY l.publisher_id, b.publication_threshold"""


def period_completeness(spark: SparkSession, folder: str,
                        start: dt.date = DEFAULT_SPAN[0],
                        end: dt.date = DEFAULT_SPAN[1]) -> DataFrame:
    """Files and lines for every publisher and month of the span, flagging gaps."""
    return publishing.period_completeness(read_table(spark, folder, "publishers"),
                                          _files(spark, folder), raw_lines(spark, folder),
                                          start, end)


PERIOD_COMPLETENESS_SQL = """
WITH grid AS (SELECT publisher_id, CAST(m AS DATE) AS period_month FROM publishers,
              unnest(generate_series(DATE '2022-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) t(m)),
lc AS (SELECT source_file, count(*) AS n FROM payment_lines GROUP BY source_file),
pm AS (SELECT publisher_id, period_month, count(*) AS files, coalesce(sum(n), 0) AS lines
       FROM ledger_files LEFT JOIN lc ON lc.source_file = file_path
       GROUP BY publisher_id, period_month)
SELECT g.publisher_id, g.period_month, CAST(coalesce(files, 0) AS BIGINT) AS files,
       CAST(coalesce(lines, 0) AS BIGINT) AS lines, coalesce(files, 0) = 0 AS is_missing
FROM grid g LEFT JOIN pm USING (publisher_id, period_month)"""


def file_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Days each file arrived after its reported month, with its line count."""
    return publishing.file_lateness(_files(spark, folder), raw_lines(spark, folder))


FILE_LATENESS_SQL = """
WITH lc AS (SELECT source_file, count(*) AS n FROM payment_lines GROUP BY source_file)
SELECT file_id, publisher_id, period_month, version,
       CAST(date_diff('day', CAST(period_month + INTERVAL 1 MONTH AS DATE),
                      CAST(timezone('UTC', received_at) AS DATE)) AS INTEGER) AS days_after_period,
       CAST(coalesce(n, 0) AS BIGINT) AS lines
FROM ledger_files LEFT JOIN lc ON lc.source_file = file_path"""


def late_posted_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines reported in a later month's file than the month they were paid."""
    return publishing.late_posted_lines(_files(spark, folder), raw_lines(spark, folder))


LATE_POSTED_LINES_SQL = f"""
WITH l AS (SELECT f.publisher_id, f.period_month,
                  CAST(date_trunc('month', {sql_date('p.payment_date')}) AS DATE) AS paid
           FROM payment_lines p JOIN ledger_files f ON p.source_file = f.file_path)
SELECT publisher_id, period_month,
       CAST((year(period_month) - year(paid)) * 12 + month(period_month) - month(paid) AS INTEGER)
         AS months_late,
       count(*) AS lines
FROM l WHERE paid < period_month GROUP BY ALL"""


def header_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct column layouts of delivered files."""
    return publishing.header_layouts(_files(spark, folder))


HEADER_LAYOUTS_SQL = """
SELECT header, count(*) AS files, min(period_month) AS first_period,
       max(period_month) AS last_period, list_sort(list(DISTINCT encoding)) AS encodings
FROM ledger_files GROUP BY header"""


def current_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the latest version of every publisher-month file.

    All files delivered so far are taken into a fresh current-ledger table in one batch
    (see :class:`~ledgerlens.operators.current.CurrentLedger`).
    """
    lines = raw_lines(spark, folder).select(*RAW_LINE_COLUMNS)
    table = CurrentLedger(spark, new_work_dir(spark, "current-ledger"))
    table.apply(_files(spark, folder), lines)
    return table.table(lines.schema.toDDL()).select("publisher_id", "period_month", "version", *RAW_LINE_COLUMNS)


def _current_sql(where: str) -> str:
    cols = ", ".join(f"p.{c}" for c in RAW_LINE_COLUMNS)
    return f"""
WITH f AS (SELECT * FROM ledger_files {where}),
c AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY publisher_id, period_month
                                                 ORDER BY version DESC, file_id DESC) = 1)
SELECT c.publisher_id, c.period_month, c.version, {cols}
FROM c JOIN payment_lines p ON p.source_file = c.file_path"""


CURRENT_LEDGER_SQL = _current_sql("")


def ledger_as_of(spark: SparkSession, folder: str,
                 as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The ledger as it stood at ``as_of``: latest versions among files received by then."""
    cur = publishing.current_files(_files(spark, folder), as_of)
    return publishing.lines_of_files(cur, raw_lines(spark, folder).select(*RAW_LINE_COLUMNS))


LEDGER_AS_OF_SQL = _current_sql("WHERE received_at <= TIMESTAMPTZ '2024-06-30 23:59:59+00'")


def period_total_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Each file's line count and total, and the change from the previous version."""
    return publishing.file_totals(_files(spark, folder), raw_lines(spark, folder))


PERIOD_TOTAL_REVISIONS_SQL = f"""
WITH t AS (SELECT source_file, count(*) AS n, sum({sql_amount('amount')}) AS total
           FROM payment_lines GROUP BY source_file),
b AS (SELECT file_id, publisher_id, period_month, version,
             timezone('UTC', received_at) AS received_at,
             CAST(coalesce(n, 0) AS BIGINT) AS lines, CAST(total AS DECIMAL(28,2)) AS total
      FROM ledger_files LEFT JOIN t ON t.source_file = file_path)
SELECT b.file_id, b.publisher_id, b.period_month, b.version, b.received_at, b.lines, b.total,
       CAST(b.total - p.total AS DECIMAL(28,2)) AS change_from_prior
FROM b LEFT JOIN b p ON p.publisher_id = b.publisher_id AND p.period_month = b.period_month
                     AND p.version = b.version - 1"""


def revision_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Lines kept, added and removed by each revised file against its prior version."""
    return publishing.revision_diff(_files(spark, folder), raw_lines(spark, folder))


REVISION_DIFF_SQL = with_ledger("""
, pairs AS (SELECT n.file_id, p.file_id AS prior_file_id, n.file_path AS new_path,
                   p.file_path AS prior_path
            FROM ledger_files n JOIN ledger_files p
              ON n.publisher_id = p.publisher_id AND n.period_month = p.period_month
             AND p.version = n.version - 1
            WHERE n.version > 1),
sides AS (
  SELECT pairs.file_id, pairs.prior_file_id, 1 AS a, 0 AS b, t.* EXCLUDE (source_file)
  FROM pairs JOIN typed t ON t.source_file = pairs.new_path
  UNION ALL
  SELECT pairs.file_id, pairs.prior_file_id, 0, 1, t.* EXCLUDE (source_file)
  FROM pairs JOIN typed t ON t.source_file = pairs.prior_path),
g AS (SELECT file_id, prior_file_id, sum(a) AS a, sum(b) AS b FROM sides
      GROUP BY file_id, prior_file_id, payment_date, payment_month, supplier, expense_type,
               expense_area, supplier_type, supplier_post_code, amount, transaction_number,
               description),
s AS (SELECT file_id, prior_file_id, sum(least(a, b)) AS kept, sum(a - least(a, b)) AS added,
             sum(b - least(a, b)) AS removed FROM g GROUP BY file_id, prior_file_id)
SELECT pairs.file_id, pairs.prior_file_id, CAST(coalesce(kept, 0) AS BIGINT) AS kept,
       CAST(coalesce(added, 0) AS BIGINT) AS added, CAST(coalesce(removed, 0) AS BIGINT) AS removed
FROM pairs LEFT JOIN s USING (file_id, prior_file_id)""")


def publisher_kind_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Spend by kind of publishing body (department, agency, public body, corporation).

    Publisher lines joined to the publisher table: per kind, the publishers
    with lines, lines, distinct suppliers, exact spend and share of all spend.
    """
    pl = publisher_lines(spark, folder)
    kinds = read_table(spark, folder, "publishers").select("publisher_id", "publisher_kind")
    per_pair = (pl.groupBy("publisher_id", "supplier")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"))
                  .join(kinds, "publisher_id"))
    per_kind = (per_pair.groupBy("publisher_kind")
                        .agg(F.count_distinct("publisher_id").alias("publishers"),
                             F.sum("n").cast("bigint").alias("lines"),
                             F.count_distinct("supplier").alias("suppliers"),
                             F.sum("s").cast("decimal(28,2)").alias("spend")))
    grand = per_kind.agg(F.sum("spend").alias("grand"))
    return per_kind.crossJoin(grand).select(
        "publisher_kind", "publishers", "lines", "suppliers", "spend",
        percent("spend", "grand").alias("spend_pct"))


PUBLISHER_KIND_SPEND_SQL = with_ledger(f"""
, k AS (SELECT b.publisher_kind, count(DISTINCT l.publisher_id) AS publishers, count(*) AS lines,
               count(DISTINCT l.supplier) AS suppliers, CAST(sum(l.amount) AS DECIMAL(28,2)) AS spend
        FROM plines l JOIN publishers b USING (publisher_id) GROUP BY b.publisher_kind),
t AS (SELECT sum(spend) AS grand FROM k)
SELECT publisher_kind, publishers, lines, suppliers, spend,
       {sql_round_ratio('spend', 'grand', 100, 1)} AS spend_pct
FROM k, t""", PUBLISHER_LINES_SQL)
