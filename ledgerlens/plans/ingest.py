"""Incremental ingest of delivered files, and the whole refresh run in one call."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import analysis, audit, profiling
from ledgerlens.operators.cleaning import deduplicate, standardize
from ledgerlens.operators.ranking import global_row_number
from ledgerlens.plans.ledger import CLEAN_LEDGER_SQL, raw_lines, sql_amount, with_ledger
from ledgerlens.plans.publishing import RAW_LINE_COLUMNS
from ledgerlens.plans.profiles import RAW_TEXT_COLUMNS
from ledgerlens.session import new_work_dir
from ledgerlens.sources import writers
from ledgerlens.sources.tables import read_table

FILE_COLUMNS = ("file_id", "publisher_id", "version")
LOG_SCHEMA = "file_id bigint, batch_id bigint, attempt string"
PLAN_SCHEMA = ("file_id bigint, publisher_id bigint, version int, file_path string, "
               "received_at timestamp, batch_id bigint")


class FileIngest:
    """Append each delivered file's lines to a table exactly once, in arrival order.

    The table lives at ``<target>/lines``, one new folder per batch attempt;
    the log of finished files, with the attempt that holds their lines, at
    ``<target>/files_done``. Each run finds the files not yet logged in one
    pass, numbers them in arrival order (received_at, then file_id) and
    writes that plan partitioned by batch, so a batch reads only its own
    partition of the plan. A batch's lines are written to a fresh attempt
    folder first, and its files are logged only after that write commits.
    A stop between the two leaves an attempt nobody reads; the restart plans
    those files again and writes a new attempt. Nothing is ever overwritten or
    deleted, and no file is lost or doubled. Only counts reach the driver.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = target.rstrip("/")
        self.lines_path = f"{self.target}/lines"
        self.log_path = f"{self.target}/files_done"

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return None
            raise

    def _plan(self, files: DataFrame, batch_files: int) -> tuple[str, int, int]:
        """Write this run's pending files, numbered into batches; returns
        (plan path, first batch id, number of batches)."""
        log = self._log()
        pending = files.select(*FILE_COLUMNS, "file_path", "received_at")
        first = 0
        if log is not None:
            pending = pending.join(log.select("file_id"), "file_id", "left_anti")
            last = log.agg(F.max("batch_id")).first()[0]
            first = 0 if last is None else last + 1
        numbered = global_row_number(pending, [F.col("received_at"), F.col("file_id")], "_rn")
        plan = numbered.withColumn(
            "batch_id", (F.lit(first) + F.floor((F.col("_rn") - 1) / batch_files)).cast("bigint"))
        path = f"{self.target}/plans/run-{uuid.uuid4().hex[:12]}"
        plan.drop("_rn").write.partitionBy("batch_id").parquet(path)
        total = self.spark.read.schema(PLAN_SCHEMA).parquet(path).count()
        return path, first, -(-total // batch_files)

    def run(self, files: DataFrame, lines: DataFrame, batch_files: int = 500,
            max_batches: int | None = None) -> int:
        """Ingest pending files in batches of ``batch_files``; returns batches written."""
        path, first, batches = self._plan(files, batch_files)
        if max_batches is not None:
            batches = min(batches, max_batches)
        for batch_id in range(first, first + batches):
            chosen = (self.spark.read.schema(PLAN_SCHEMA).parquet(path)
                          .where(F.col("batch_id") == batch_id)
                          .select(*FILE_COLUMNS, "file_path"))
            # A batch holds at most batch_files files, so broadcasting it is bounded.
            out = (lines.join(F.broadcast(chosen), lines["source_file"] == chosen["file_path"])
                        .select(*FILE_COLUMNS, *[lines[c] for c in RAW_LINE_COLUMNS]))
            attempt = uuid.uuid4().hex
            out.write.mode("errorifexists").parquet(f"{self.lines_path}/attempt={attempt}")
            (chosen.select("file_id", F.lit(batch_id).cast("bigint").alias("batch_id"),
                           F.lit(attempt).alias("attempt"))
                   # One file, which appears whole or not at all, so a batch is never half logged.
                   .repartition(1).write.mode("append").parquet(self.log_path))
        return batches

    def table(self, schema: str) -> DataFrame:
        """The ingested lines of logged attempts."""
        log = self._log()
        if log is None:
            return self.spark.createDataFrame([], schema)
        done = log.select("attempt").distinct()
        return (self.spark.read.schema(schema + ", attempt string").parquet(self.lines_path)
                    .join(done, "attempt", "left_semi")
                    .drop("attempt"))


def ingested_schema(lines: DataFrame) -> str:
    fields = ["file_id bigint", "publisher_id bigint", "version int"]
    fields += [f"{c} {lines.schema[c].dataType.simpleString()}" for c in RAW_LINE_COLUMNS]
    return ", ".join(fields)


def incremental_file_ingest(spark: SparkSession, folder: str, batch_files: int = 500,
                            target: str | None = None) -> DataFrame:
    """Ingest every delivered file once, in received order, and return the table.

    Given the ``target`` folder of an earlier run, it goes on where that run stopped.
    """
    files = read_table(spark, folder, "ledger_files")
    lines = raw_lines(spark, folder)
    job = FileIngest(spark, target or new_work_dir(spark, "file-ingest"))
    job.run(files, lines, batch_files)
    return job.table(ingested_schema(lines))


INCREMENTAL_FILE_INGEST_SQL = (
    "SELECT f.file_id, f.publisher_id, f.version, "
    + ", ".join(f"p.{c}" for c in RAW_LINE_COLUMNS)
    + " FROM payment_lines p JOIN ledger_files f ON p.source_file = f.file_path")


def spend_refresh_run(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load, profile, clean, audit, report and export in one call.

    Writes under ``out_dir`` (a fresh shared folder by default; a given folder
    must not hold an earlier run's outputs, which are never replaced): the
    staged raw table, the profiling and audit reports, the clean table (also
    published as the ``clean_ledger`` view), the five KPI reports and the CSV
    export. Returns a one-row summary of the run.
    """
    base = (out_dir or new_work_dir(spark, "refresh-run")).rstrip("/")
    raw = writers.stage(raw_lines(spark, folder), f"{base}/raw")

    def save(name: str, df: DataFrame) -> DataFrame:
        return writers.stage(df, f"{base}/reports/{name}")

    save("null_profile", profiling.null_profile(raw, RAW_TEXT_COLUMNS))
    save("rows_per_file", profiling.rows_per_file(raw))
    unreadable = save("uncastable_amounts", profiling.uncastable_values(raw, "amount", None))
    typed = standardize(raw)
    save("duplicate_keys", audit.duplicate_keys(typed, audit.DUPLICATE_KEY, limit=10))
    save("duplicate_summary", audit.duplicate_summary(typed))
    save("split_payments", audit.split_payments(typed))
    clean = writers.publish(writers.stage(deduplicate(typed), f"{base}/clean"), "clean_ledger")
    save("headline_kpis", analysis.headline_kpis(clean))
    save("top_suppliers", analysis.top_spenders(clean))
    save("supplier_concentration", analysis.concentration(clean))
    save("monthly_trend", analysis.monthly_trend(clean))
    save("expense_type_tiers", analysis.spend_tiers(clean))
    exported = writers.export_csv(clean, f"{base}/export")

    raw_stats = raw.agg(F.count(F.lit(1)).alias("raw_rows"),
                        F.count_distinct("supplier").alias("raw_supplier_spellings"))
    clean_stats = clean.agg(F.count(F.lit(1)).alias("clean_rows"),
                            F.count_distinct("supplier").alias("clean_suppliers"),
                            F.sum("amount").cast("decimal(28,2)").alias("total_spend"))
    bad = unreadable.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("unreadable_amounts"))
    return (raw_stats.crossJoin(clean_stats).crossJoin(bad)
            .select("raw_rows", F.col("raw_rows").alias("typed_rows"), "clean_rows",
                    (F.col("raw_rows") - F.col("clean_rows")).alias("removed_rows"),
                    "raw_supplier_spellings", "clean_suppliers", "unreadable_amounts",
                    "total_spend", F.lit(exported).cast("bigint").alias("exported_rows")))


SPEND_REFRESH_RUN_SQL = with_ledger(f"""
, r AS (SELECT count(*) AS raw_rows, count(DISTINCT supplier) AS sp,
               count(*) FILTER (WHERE ({sql_amount('amount')}) IS NULL) AS bad FROM payment_lines),
c AS (SELECT count(*) AS clean_rows, count(DISTINCT supplier) AS cs,
             CAST(sum(amount) AS DECIMAL(28,2)) AS total FROM clean)
SELECT raw_rows, raw_rows AS typed_rows, clean_rows, raw_rows - clean_rows AS removed_rows,
       sp AS raw_supplier_spellings, cs AS clean_suppliers, bad AS unreadable_amounts,
       total AS total_spend, clean_rows AS exported_rows
FROM r, c""", CLEAN_LEDGER_SQL)
