"""Operators over the file manifest: publishers, deliveries and revisions.

The manifest has one row per delivered file; lines point at their file by
path. Joins between lines and files are plain equi-joins: Catalyst
broadcasts the file table only when its measured size is under the
broadcast threshold and shuffles both sides otherwise, so nothing assumes
the manifest stays small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_start, parse_payment_date
from ledgerlens.functions.money import parse_amount
from ledgerlens.operators.cleaning import TYPED_COLUMNS, typed_columns


def lines_per_file(lines: DataFrame) -> DataFrame:
    """Row count per source file (files without lines are absent)."""
    return lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"))


def utc_date(ts: str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    return F.to_date(F.to_utc_timestamp(F.col(ts), F.current_timezone()))


def file_lateness(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Days from the end of each file's period to its arrival, with its line count."""
    counts = lines_per_file(lines).withColumnRenamed("source_file", "file_path")
    days = F.datediff(utc_date("received_at"), F.add_months("period_month", 1))
    return (files.join(counts, "file_path", "left")
                 .select("file_id", "publisher_id", "period_month", "version",
                         days.cast("int").alias("days_after_period"),
                         F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")))


def header_layouts(files: DataFrame) -> DataFrame:
    """Distinct header lists of delivered files, with their span and encodings.

    Encodings per layout are a handful of names, so the sorted set is bounded.
    """
    return files.groupBy("header").agg(
        F.count(F.lit(1)).alias("files"),
        F.min("period_month").alias("first_period"),
        F.max("period_month").alias("last_period"),
        F.array_sort(F.collect_set("encoding")).alias("encodings"))


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (both any day of month)."""
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def late_posted_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines paid in a month before their file's period, by publisher, period and delay."""
    f = files.select(F.col("file_path").alias("source_file"), "publisher_id", "period_month")
    paid = month_start(parse_payment_date("payment_date"))
    late = (lines.select("source_file", paid.alias("paid_month"))
                 .join(f, "source_file")
                 .where(F.col("paid_month") < F.col("period_month")))
    return (late.groupBy("publisher_id", "period_month",
                         months_between_starts(F.col("period_month"), F.col("paid_month"))
                         .alias("months_late"))
                .agg(F.count(F.lit(1)).alias("lines")))


def month_grid(spark, start: dt.date, end: dt.date) -> DataFrame:
    """One row per month start from ``start`` to ``end`` inclusive (a calendar-sized table)."""
    return spark.range(1).select(F.explode(F.sequence(
        F.lit(start), F.lit(end), F.expr("INTERVAL 1 MONTH"))).alias("period_month"))


def period_completeness(publishers: DataFrame, files: DataFrame, lines: DataFrame,
                        start: dt.date, end: dt.date) -> DataFrame:
    """Files and lines per publisher and month of the span, flagging months with no file."""
    grid = publishers.select("publisher_id").crossJoin(
        F.broadcast(month_grid(publishers.sparkSession, start, end)))
    counts = lines_per_file(lines).withColumnRenamed("source_file", "file_path")
    per_month = (files.join(counts, "file_path", "left")
                      .groupBy("publisher_id", "period_month")
                      .agg(F.count(F.lit(1)).alias("files"),
                           F.coalesce(F.sum("lines"), F.lit(0)).alias("lines")))
    return (grid.join(per_month, ["publisher_id", "period_month"], "left")
                .select("publisher_id", "period_month",
                        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
                        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                        (F.coalesce("files", F.lit(0)) == 0).alias("is_missing")))


def current_files(files: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """The highest-version file of each publisher and month (received by ``as_of``);
    of equal versions, the one with the greatest file_id.

    Versions of one publisher-month are a handful of rows, so the window per
    group is small however many files there are.
    """
    if as_of is not None:
        files = files.where(F.col("received_at") <= F.lit(as_of))
    w = Window.partitionBy("publisher_id", "period_month").orderBy(F.col("version").desc(),
                                                                   F.col("file_id").desc())
    return (files.withColumn("_rn", F.row_number().over(w))
                 .where(F.col("_rn") == 1).drop("_rn"))


def lines_of_files(files: DataFrame, lines: DataFrame,
                   file_cols=("publisher_id", "period_month", "version")) -> DataFrame:
    """Lines of the given files, with chosen file columns in front."""
    f = files.select(F.col("file_path").alias("source_file"), *file_cols)
    return f.join(lines, "source_file").select(*file_cols, *lines.columns)


def file_totals(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per file: line count and exact total of readable amounts, with the change
    from the previous version of the same publisher-month."""
    typed = lines.select("source_file", parse_amount("amount").alias("amount"))
    per_file = typed.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"),
                                                F.sum("amount").alias("total"))
    base = (files.join(per_file.withColumnRenamed("source_file", "file_path"), "file_path", "left")
                 .select("file_id", "publisher_id", "period_month", "version", "received_at",
                         F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                         F.col("total").cast("decimal(28,2)").alias("total")))
    prior = base.select("publisher_id", "period_month",
                        (F.col("version") + 1).alias("version"),
                        F.col("total").alias("prior_total"))
    return (base.join(prior, ["publisher_id", "period_month", "version"], "left")
                .select("file_id", "publisher_id", "period_month", "version", "received_at",
                        "lines", "total",
                        (F.col("total") - F.col("prior_total")).cast("decimal(28,2)")
                        .alias("change_from_prior")))


def revision_diff(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines kept, added and removed by each revised file against its prior version.

    Lines are compared as multisets of their ten typed values. Both files'
    lines are tagged with the revised file's id and counted in one grouped
    aggregate (NULL equals NULL in grouping), so no null-safe join is needed.
    """
    pairs = (files.alias("n").join(
        files.alias("p"),
        (F.col("n.publisher_id") == F.col("p.publisher_id"))
        & (F.col("n.period_month") == F.col("p.period_month"))
        & (F.col("p.version") == F.col("n.version") - 1))
        .where(F.col("n.version") > 1)
        .select(F.col("n.file_id").alias("file_id"), F.col("p.file_id").alias("prior_file_id"),
                F.col("n.file_path").alias("new_path"), F.col("p.file_path").alias("prior_path")))
    typed = lines.select("source_file", *typed_columns())
    new_side = (pairs.select("file_id", "prior_file_id", F.col("new_path").alias("source_file"))
                     .join(typed, "source_file")
                     .withColumn("_new", F.lit(1)).withColumn("_old", F.lit(0)))
    old_side = (pairs.select("file_id", "prior_file_id", F.col("prior_path").alias("source_file"))
                     .join(typed, "source_file")
                     .withColumn("_new", F.lit(0)).withColumn("_old", F.lit(1)))
    counted = (new_side.unionByName(old_side)
               .groupBy("file_id", "prior_file_id", *TYPED_COLUMNS)
               .agg(F.sum("_new").alias("a"), F.sum("_old").alias("b")))
    per_file = counted.groupBy("file_id", "prior_file_id").agg(
        F.sum(F.least("a", "b")).alias("kept"),
        F.sum(F.col("a") - F.least("a", "b")).alias("added"),
        F.sum(F.col("b") - F.least("a", "b")).alias("removed"))
    return (pairs.select("file_id", "prior_file_id")
                 .join(per_file, ["file_id", "prior_file_id"], "left")
                 .select("file_id", "prior_file_id",
                         *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                           for c in ("kept", "added", "removed")]))
