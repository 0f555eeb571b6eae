"""Global ranks and running totals without a one-partition window.

Rows are range-partitioned on the order and materialised, so every later read
sees each row in the same partition. Each partition ranks its own rows; a
table with one row per partition (its count and sums) gives every partition
its offsets. Only that small table is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import checkpointed


def range_parts(df: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned on ``order``, with its partition number in ``_part``."""
    if partitions is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return checkpointed(df.repartitionByRange(partitions, *order)
                          .withColumn("_part", F.spark_partition_id()))


def part_offsets(parts: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Per partition: each measure summed over all earlier partitions
    (``<name>_before``) and over every partition (``<name>_total``)."""
    per_part = parts.groupBy("_part").agg(*[m.alias(n) for n, m in measures.items()])
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    return per_part.select(
        "_part",
        *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"{n}_before") for n in measures],
        *[F.sum(n).over(everything).alias(f"{n}_total") for n in measures])


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """``df`` with ``name`` = 1, 2, ... in ``order`` (which must be a total order)."""
    parts = range_parts(df, order, partitions)
    local = parts.withColumn("_local", F.row_number().over(
        Window.partitionBy("_part").orderBy(*order)))
    offsets = part_offsets(parts, {"_n": F.count(F.lit(1))})
    return (local.join(F.broadcast(offsets), "_part")
                 .withColumn(name, (F.col("_local") + F.col("_n_before")).cast("bigint"))
                 .drop("_part", "_local", "_n_before", "_n_total"))


def group_medians(df: DataFrame, group: str, value: str, partitions: int | None = None) -> DataFrame:
    """(group, middle_sum): the two middle values of each group added up, so twice its median.

    With an odd number of values the middle one counts twice. NULL values are left out.
    A group is spread over as many range partitions as its values fill; each partition
    counts its own values and learns how many stand before them, so even a group that
    holds most rows is never sorted in one task.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    parts = range_parts(counted, [F.col(group), F.col(value)], partitions)
    up_to = Window.partitionBy("_part", group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    local = parts.withColumn("_up_to", F.sum("_n").over(up_to))
    # One row per group and partition it lies in.
    sizes = parts.groupBy(group, "_part").agg(F.sum("_n").alias("_size"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(F.col(group).alias("_group"), F.col("_part").alias("_in"),
                           F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"),
                           F.sum("_size").over(Window.partitionBy(group)).alias("_total"))
    placed = local.join(offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_in")))
    end = F.col("_before") + F.col("_up_to")
    holds = lambda place: ((place >= end - F.col("_n")) & (place < end)).cast("int")
    times = holds(F.floor((F.col("_total") - 1) / 2)) + holds(F.floor(F.col("_total") / 2))
    return placed.where(times > 0).groupBy(group).agg(F.sum(F.col(value) * times).alias("middle_sum"))
