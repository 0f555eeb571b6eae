"""Streaming jobs run over a data folder's lines until every landed file is processed.

Each job streams the ``payment_lines`` Parquet data with an available-now
trigger (process what has landed, then stop) and returns the sink's contents.
Checkpoint and sinks are kept in ``target``: given the folder of an earlier run,
the job goes on where that run ended or was stopped. By default it starts in a
fresh shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.cleaning import typed_columns
from ledgerlens.plans.ledger import with_ledger
from ledgerlens.plans.outputs import DEDUPLICATE_LEDGER_SQL, QUARANTINE_BAD_LINES_SQL
from ledgerlens.session import new_work_dir
from ledgerlens.sources.tables import table_path
from ledgerlens.streaming import ledger_stream as ls


def _lines(spark: SparkSession, folder: str):
    """The stream of raw lines and their schema."""
    path = table_path(folder, "payment_lines")
    schema = spark.read.parquet(path).schema
    where, glob = ls.stream_location(spark, path)
    return ls.line_stream(spark, where, schema, file_glob=glob), schema


def streaming_file_ingest(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stream raw lines into a durable Parquet table, each line exactly once."""
    stream, schema = _lines(spark, folder)
    base = target or new_work_dir(spark, "stream-ingest")
    ls.finish(ls.ingest_lines(stream, f"{base}/sink",
                              f"{base}/checkpoint"))
    return spark.read.schema(schema).parquet(f"{base}/sink")


def _typed_schema(spark, schema, key):
    probe = spark.createDataFrame([], schema).select(*typed_columns())
    return f"{key} {probe.schema[key].dataType.simpleString()}, lines bigint, spend decimal(28,2)"


def streaming_monthly_spend(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Monthly lines and spend kept up to date as typed lines stream in."""
    stream, schema = _lines(spark, folder)
    base = target or new_work_dir(spark, "stream-monthly")
    ls.finish(ls.running_totals(stream, "payment_month",
                                f"{base}/updates", f"{base}/checkpoint"))
    return ls.latest_totals(spark, f"{base}/updates", "payment_month",
                            _typed_schema(spark, schema, "payment_month"))


def streaming_supplier_totals(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Running lines and spend per normalised supplier over the stream."""
    stream, schema = _lines(spark, folder)
    base = target or new_work_dir(spark, "stream-suppliers")
    ls.finish(ls.running_totals(stream, "supplier",
                                f"{base}/updates", f"{base}/checkpoint"))
    return ls.latest_totals(spark, f"{base}/updates", "supplier",
                            _typed_schema(spark, schema, "supplier"))


def streaming_dedup_lines(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Each distinct typed line, emitted once as lines stream in."""
    stream, schema = _lines(spark, folder)
    base = target or new_work_dir(spark, "stream-dedup")
    ls.finish(ls.distinct_lines(stream, f"{base}/sink",
                                f"{base}/checkpoint"))
    probe = spark.createDataFrame([], schema).select(*typed_columns())
    return spark.read.schema(probe.schema).parquet(f"{base}/sink")


def streaming_quarantine(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Streamed lines split into a typed sink and a quarantine; returns the quarantine."""
    stream, schema = _lines(spark, folder)
    base = target or new_work_dir(spark, "stream-quarantine")
    ls.finish(ls.quarantine_stream(stream, f"{base}/typed",
                                   f"{base}/quarantine", f"{base}/checkpoint"))
    return ls.committed_batches(
        spark, f"{base}/quarantine",
        "source_file string, line_no int, raw_amount string, raw_payment_date string, "
        "reason string").drop("batch_id")


# What each stream holds once every landed line is processed.
STREAMING_FILE_INGEST_SQL = "SELECT * FROM payment_lines"
STREAMING_MONTHLY_SPEND_SQL = with_ledger("""
SELECT payment_month, count(*) AS lines, CAST(sum(amount) AS DECIMAL(28,2)) AS spend
FROM typed GROUP BY payment_month""")
STREAMING_SUPPLIER_TOTALS_SQL = with_ledger("""
SELECT supplier, count(*) AS lines, CAST(sum(amount) AS DECIMAL(28,2)) AS spend
FROM typed GROUP BY supplier""")
STREAMING_DEDUP_LINES_SQL = DEDUPLICATE_LEDGER_SQL
STREAMING_QUARANTINE_SQL = QUARANTINE_BAD_LINES_SQL
