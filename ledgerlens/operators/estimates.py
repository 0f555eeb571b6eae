"""Approximate aggregates for very large ledgers, each with a stated error bound.

All three are mergeable sketches: every task builds a small sketch of its
rows and only sketches are shuffled and merged, so memory per task is
bounded whatever the size of a group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, by: str, col: str, name: str,
                       rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL ``col`` values per ``by`` group.

    ``rsd`` is the relative standard deviation of the estimate.
    """
    rows = df.where(F.col(by).isNotNull() & F.col(col).isNotNull())
    return rows.groupBy(by).agg(F.approx_count_distinct(col, rsd).alias(name))


def approx_quantiles(df: DataFrame, by: str, col: str,
                     quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                     accuracy: int = 10_000, names: Sequence[str] | None = None) -> DataFrame:
    """Approximate quantiles of non-NULL ``col`` per group, with the group's count.

    Each value returned is one of the group's own values, and its rank is
    within ``n / accuracy`` of the target rank.
    """
    names = list(names) if names else [f"p{int(round(q * 100))}" for q in quantiles]
    rows = df.where(F.col(col).isNotNull())
    agg = rows.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(col, list(quantiles), accuracy).alias("_q"))
    return agg.select(by, "n", *[F.col("_q")[i].cast("double").alias(nm)
                                 for i, nm in enumerate(names)])


def heavy_hitters(df: DataFrame, col: str, min_share: float = 0.01,
                  tolerance: float = 0.001, max_items_tracked: int = 10_000,
                  name: str = "est_lines") -> DataFrame:
    """Values holding at least ``min_share`` of all rows, with estimated counts.

    A frequent-items sketch (``approx_top_k``) tracks at most
    ``max_items_tracked`` values per task; its count error is about
    3.5 / max_items_tracked of all rows, well inside ``tolerance``. A value is
    reported when its estimate reaches ``min_share - tolerance / 2`` of the
    rows. NULL is counted exactly beside the sketch and reported as a group.
    """
    k = int(math.ceil(1.0 / (min_share - tolerance))) + 1
    threshold = min_share - tolerance / 2
    sketch = df.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col(col).isNull()).alias("_nulls"),
        F.expr(f"approx_top_k({col}, {k}, {max_items_tracked})").alias("_top"))
    items = (sketch.select("_n", F.explode("_top").alias("_it"))
                   .where(F.col("_it.item").isNotNull())
                   .select("_n", F.col("_it.item").alias(col), F.col("_it.count").cast("bigint").alias(name)))
    nulls = sketch.select("_n", F.lit(None).cast(df.schema[col].dataType).alias(col),
                          F.col("_nulls").cast("bigint").alias(name))
    both = items.unionByName(nulls)
    return (both.where(F.col(name) >= F.lit(threshold) * F.col("_n"))
                .where(F.col(name) > 0)
                .select(col, name))
