"""Profiles of the raw ledger: counts, NULLs, written forms and text defects.

Each profile is one aggregate over the table (a single scan, partial
aggregation on every task); wide profiles are computed as one row and then
unpivoted, never as a loop of separate jobs.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import parse_payment_date
from ledgerlens.functions.money import amount_is_readable
from ledgerlens.functions.text import is_blank, normalize_name, trim_spaces

TEXT_PROFILE_COLUMNS = ("supplier", "expense_type", "expense_area", "supplier_type",
                        "supplier_post_code", "description")


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def describe_schema(df: DataFrame) -> DataFrame:
    """Columns of ``df`` with 1-based position and Spark type name, in table order."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(
        rows, "position int, column_name string, column_type string")


def coverage(raw: DataFrame, date_col: str = "payment_date") -> DataFrame:
    """Row count and earliest and latest readable date."""
    d = parse_payment_date(date_col)
    return raw.agg(F.count(F.lit(1)).alias("total_rows"),
                   F.min(d).alias("earliest"), F.max(d).alias("latest"))


def _unpivot(wide: DataFrame, groups: dict[str, list[tuple[str, str]]],
             label: str = "column_name") -> DataFrame:
    """Turn one wide row into one row per group: ``groups[name] = [(out, wide_col)]``."""
    outs = [o for o, _ in next(iter(groups.values()))]
    structs = [F.struct(F.lit(name).alias(label),
                        *[F.col(w).alias(o) for o, w in pairs])
               for name, pairs in groups.items()]
    return wide.select(F.inline(F.array(*structs))).select(label, *outs)


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """NULL count and percentage (one place, halves to even) per column, one pass."""
    cols = list(columns) if columns is not None else df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    long = _unpivot(wide, {c: [("null_count", f"_n{i}"), ("_rows", "_rows")]
                           for i, c in enumerate(cols)})
    pct = F.try_divide(F.col("null_count").cast("decimal(20,0)") * F.lit(Decimal(100)),
                       F.nullif(F.col("_rows"), F.lit(0)).cast("decimal(20,0)"))
    return long.select("column_name", F.col("null_count").cast("bigint"),
                       F.bround(pct, 1).cast("double").alias("null_pct"))


def null_counts(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One row: total rows and the NULL count of each column, named by ``columns``."""
    return df.agg(F.count(F.lit(1)).alias("total_rows"),
                  *[F.count_if(F.col(c).isNull()).alias(name) for c, name in columns.items()])


def sparse_columns(profile: DataFrame, min_null_pct: float = 80.0) -> DataFrame:
    """Mostly-NULL columns of a NULL profile, with how many columns share each count.

    The profile has one row per column, so its window is bounded by the
    table's width.
    """
    same = F.count(F.lit(1)).over(Window.partitionBy("null_count"))
    return (profile.withColumn("same_count_columns", same)
                   .where(F.col("null_pct") >= min_null_pct))


def uncastable_values(raw: DataFrame, column: str = "amount",
                      limit: int | None = 20) -> DataFrame:
    """Raw values that are not readable amounts (NULL included), most frequent first."""
    bad = raw.where(~F.coalesce(amount_is_readable(column), F.lit(False)))
    out = (bad.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
              .orderBy(F.col("n").desc(), F.col(column).asc_nulls_last()))
    return out.limit(limit) if limit is not None else out


def unparseable_dates(raw: DataFrame, column: str = "payment_date") -> DataFrame:
    """Present date texts that are not readable dates, most frequent first."""
    bad = raw.where(F.col(column).isNotNull() & parse_payment_date(column).isNull())
    return (bad.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
               .orderBy(F.col("n").desc(), F.col(column).asc()))


def rows_per_file(raw: DataFrame, source_col: str = "source_file") -> DataFrame:
    """Row count per source file, in binary name order."""
    return (raw.groupBy(F.col(source_col).alias("filename"))
               .agg(F.count(F.lit(1)).alias("rows")).orderBy("filename"))


def amount_shapes(raw: DataFrame, column: str = "amount") -> DataFrame:
    """Written forms of amounts (each run of digits shown as one '9') with counts."""
    return (raw.groupBy(F.regexp_replace(column, "[0-9]+", "9").alias("shape"))
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.count_if(F.coalesce(amount_is_readable(column), F.lit(False)))
                     .alias("readable_rows")))


def date_shapes(raw: DataFrame, column: str = "payment_date") -> DataFrame:
    """Written forms of dates (each digit shown as '9') with counts."""
    return (raw.groupBy(F.regexp_replace(column, "[0-9]", "9").alias("shape"))
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.count_if(parse_payment_date(column).isNotNull()).alias("readable_rows")))


def text_hygiene(raw: DataFrame, columns: Sequence[str] = TEXT_PROFILE_COLUMNS) -> DataFrame:
    """Per text column: padded, blank, doubled-space, line-break and non-ASCII counts."""
    checks = {
        "padded": lambda c: F.col(c) != trim_spaces(c),
        "blank": lambda c: is_blank(c),
        "double_space": lambda c: F.col(c).contains("  "),
        "line_break": lambda c: F.col(c).rlike("[\\n\\r]"),
        "non_ascii": lambda c: F.col(c).rlike("[^\\x00-\\x7F]"),
    }
    aggs = [F.count_if(fn(c)).alias(f"{k}__{i}")
            for i, c in enumerate(columns) for k, fn in checks.items()]
    wide = raw.agg(*aggs)
    return _unpivot(wide, {c: [(k, f"{k}__{i}") for k in checks] for i, c in enumerate(columns)})


def name_variants(raw: DataFrame, column: str = "supplier") -> DataFrame:
    """Normalised names reached from two or more distinct raw spellings.

    Lines are first counted per raw spelling, then spellings per name.
    """
    per_spelling = (raw.where(F.col(column).isNotNull())
                       .groupBy(column).agg(F.count(F.lit(1)).alias("n")))
    return (per_spelling.groupBy(normalize_name(column).alias(column))
                        .agg(F.count(F.lit(1)).alias("spellings"),
                             F.sum("n").cast("bigint").alias("lines"))
                        .where(F.col("spellings") >= 2))


