"""Figures for every combination of a ledger's dimensions, totals included."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = ("payment_month", "publisher_id", "supplier_type", "spend_class")


def spend_cube(lines: DataFrame, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Lines, distinct suppliers and spend per subset of ``dimensions`` and combination of values.

    ``level`` names the subset, as a NULL may be a value or a dimension left out. Lines are
    first summed per supplier and finest combination, and only these sums are spread over
    the subsets. Suppliers are then counted as rows, so no task holds a set of them.
    """
    finest = lines.groupBy(*dimensions, "supplier").agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("spend"))
    subsets = [s for n in range(len(dimensions) + 1) for s in combinations(dimensions, n)]
    level = F.concat_ws("+", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in dimensions])
    per_supplier = finest.groupingSets([[*map(F.col, s), F.col("supplier")] for s in subsets], *dimensions, "supplier").agg(
        level.alias("level"), F.sum("lines").alias("lines"), F.sum("spend").alias("spend"))
    return per_supplier.groupBy("level", *dimensions).agg(
        F.sum("lines").alias("lines"), F.count("supplier").alias("suppliers"), F.sum("spend").cast("decimal(28,2)").alias("spend"))
