"""Sinks: staged Parquet tables, a month-partitioned table and the CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F



def stage(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` once as Parquet and read it back.

    Later queries read the fixed, columnar copy instead of recomputing the
    input, and the copy's lineage starts at the files. An existing ``path``
    is an error unless the caller passes ``mode="overwrite"``.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish(df: DataFrame, name: str) -> DataFrame:
    """Make ``df`` queryable from SQL under ``name``."""
    df.createOrReplaceTempView(name)
    return df


def write_by_month(clean: DataFrame, path: str, month_col: str = "payment_month",
                   mode: str = "errorifexists") -> DataFrame:
    """Write a table partitioned by month and read it back.

    Each month's rows land in their own folder (NULL months in Spark's
    default-partition folder), so a report on some months reads only those.
    Rows are clustered by month before the write, so each task writes few
    files, and a month too large for one task is split over several. ``mode="overwrite"`` replaces an earlier run's table at ``path``
    rather than adding to it; by default an existing ``path`` is an error.
    """
    (clean.hint("rebalance", month_col).write.mode(mode)
          .partitionBy(month_col).parquet(path))
    back = clean.sparkSession.read.schema(clean.schema).parquet(path)
    return back.select(*clean.columns)


# Reader and writer options that keep text intact through a CSV round trip.
CSV_OPTIONS = {
    "header": "true", "sep": ",", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd", "multiLine": "true", "encoding": "UTF-8",
}


def export_csv(df: DataFrame, path: str, order_by: str = "payment_date",
               single_file: bool = False, mode: str = "errorifexists") -> int:
    """Write ``df`` as CSV with a header, sorted by ``order_by`` (NULL last).

    Spark range-partitions the sort, so the part files, read in name order,
    are in order; ``single_file`` gathers them into one file for tools that
    need one. Amounts are written as plain decimals. Returns the number of
    rows written, counted while writing. An existing ``path`` is an error
    unless the caller passes ``mode="overwrite"``.
    """
    obs = Observation("export")
    # Order within a date is free, and further columns let a busy date spread over tasks.
    others = [F.col(c) for c in df.columns if c != order_by]
    out = df.orderBy(F.col(order_by).asc_nulls_last(), *others)
    if single_file:
        out = out.coalesce(1)
    out = out.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = out.write.mode(mode)
    for k, v in CSV_OPTIONS.items():
        if k != "multiLine":
            writer = writer.option(k, v)
    writer.csv(path)
    return int(obs.get["rows"])


def read_export(spark, path: str, schema) -> DataFrame:
    """Read an export back with the options it was written with."""
    reader = spark.read.schema(schema)
    for k, v in CSV_OPTIONS.items():
        reader = reader.option(k, v)
    return reader.csv(path)
