"""Checks that a delivered file has to pass before its lines are published."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.cleaning import with_fault_reason
from ledgerlens.operators.publishing import current_files


def check_files(files: DataFrame, lines: DataFrame, max_unreadable_pct: float | str = 1) -> DataFrame:
    """Each file with its ``lines``, those ``unreadable`` and its ``status``.

    A file without lines, or with more than the given percentage of lines whose amount or
    date cannot be read, is 'held back'. Of the others of a publisher-month, the newest
    version is 'current' and the rest are 'replaced'.
    """
    counts = with_fault_reason(lines).groupBy(F.col("source_file").alias("file_path")).agg(
        F.count(F.lit(1)).alias("lines"), F.count("reason").alias("unreadable"))
    counted = files.join(counts, "file_path", "left").fillna(0, ["lines", "unreadable"])
    # Whole numbers on both sides, so that nothing is rounded.
    most, per = Decimal(str(max_unreadable_pct)).as_integer_ratio()
    sound = (F.col("lines") > 0) & (F.col("unreadable") * (100 * per) <= F.col("lines") * most)
    current = current_files(counted.where(sound)).select("file_id", F.lit(True).alias("is_current"))
    status = F.when(~sound, "held back").when(F.col("is_current"), "current").otherwise("replaced")
    return counted.join(current, "file_id", "left").withColumn("status", status).drop("is_current")
