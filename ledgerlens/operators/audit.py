"""Duplicate and split-payment audits, sanity totals and reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.money import exact_mean, round_half_up
from ledgerlens.operators.cleaning import TYPED_COLUMNS, amount_fault, typed_columns

DUPLICATE_KEY = ("supplier", "payment_date", "amount", "transaction_number")
SEVEN_COLUMN_KEY = DUPLICATE_KEY + ("expense_type", "expense_area", "description")


def duplicate_keys(df: DataFrame, keys: Sequence[str] = DUPLICATE_KEY,
                   limit: int | None = None) -> DataFrame:
    """Every key repeated on more than one row, largest count first.

    Ties are broken by the keys ascending with NULL last, so the top-k is
    deterministic. With ``limit`` Spark keeps only the best rows per task
    before merging (a bounded top-k, not a global sort).
    """
    out = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") > 1)
             .orderBy(F.col("n").desc(), *[F.col(k).asc_nulls_last() for k in keys]))
    return out.limit(limit) if limit is not None else out


def copy_groups(df: DataFrame, columns: Sequence[str] = TYPED_COLUMNS,
                count_name: str = "copies") -> DataFrame:
    """One row per set of rows equal on ``columns`` that holds more than one row."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_name))
              .where(F.col(count_name) > 1))


def duplicate_summary(df: DataFrame, columns: Sequence[str] = SEVEN_COLUMN_KEY) -> DataFrame:
    """Groups with copies, the rows in them, and the surplus rows over one each."""
    groups = copy_groups(df, columns, "n")
    return groups.agg(
        F.count(F.lit(1)).alias("distinct_dupe_groups"),
        F.sum("n").cast("bigint").alias("total_rows_involved"),
        F.sum(F.col("n") - 1).cast("bigint").alias("excess_rows_to_remove"))


def split_payment_numbers(df: DataFrame, id_col: str = "transaction_number",
                          value_col: str = "amount") -> DataFrame:
    """Transaction numbers (NULL is a group) with two or more distinct values.

    Rows are first reduced to distinct (number, value) pairs, so a number
    repeated on many lines is combined on every task before the shuffle.
    """
    pairs = df.select(id_col, value_col).distinct()
    return (pairs.groupBy(id_col)
                 .agg(F.count(value_col).alias("distinct_amounts"))
                 .where(F.col("distinct_amounts") > 1))


def split_payments(df: DataFrame, id_col: str = "transaction_number",
                   value_col: str = "amount") -> DataFrame:
    """Count of transaction numbers carrying more than one distinct value."""
    return split_payment_numbers(df, id_col, value_col).agg(
        F.count(F.lit(1)).alias("txn_numbers_with_varied_amounts"))


def split_payment_detail(clean: DataFrame) -> DataFrame:
    """Each split payment with its lines, distinct amounts and exact total.

    Lines are first counted per (number, amount), then per number.
    """
    per_amount = (clean.where(F.col("transaction_number").isNotNull())
                       .groupBy("transaction_number", "amount")
                       .agg(F.count(F.lit(1)).alias("n")))
    return (per_amount.groupBy("transaction_number")
                      .agg(F.sum("n").cast("bigint").alias("lines"),
                           F.count("amount").alias("distinct_amounts"),
                           F.sum(F.col("amount") * F.col("n")).alias("total"))
                      .where(F.col("distinct_amounts") >= 2))


def amount_sanity(df: DataFrame) -> DataFrame:
    """Rows, exact total and mean (2 places) and rows with amount <= 0."""
    agg = df.agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("amount").alias("s"),
                 F.count("amount").alias("k"),
                 F.count_if(F.col("amount") <= 0).alias("non_positive_amounts"))
    return agg.select(
        "rows",
        round_half_up("s", 2).alias("total_spend"),
        round_half_up(exact_mean("s", "k"), 2).alias("avg_amount"),
        F.when(F.col("rows") > 0, F.col("non_positive_amounts")).cast("bigint")
         .alias("non_positive_amounts"))


def distinct_count(df: DataFrame, column: str, name: str = "distinct_suppliers") -> DataFrame:
    """Exact number of distinct non-NULL values of one column."""
    return df.agg(F.count_distinct(column).alias(name))


def transaction_line_counts(clean: DataFrame) -> DataFrame:
    """How many transaction numbers carry 1, 2, 3... lines."""
    per_txn = (clean.where(F.col("transaction_number").isNotNull())
                    .groupBy("transaction_number").agg(F.count(F.lit(1)).alias("lines_per_txn")))
    return per_txn.groupBy("lines_per_txn").agg(F.count(F.lit(1)).alias("transactions"))


def supplier_type_conflicts(typed: DataFrame) -> DataFrame:
    """Suppliers recorded under two or more supplier types ('Unknown' ignored).

    The distinct types of one supplier are few (a handful of spellings), so
    gathering them into a sorted array is bounded whatever the supplier's size.
    """
    rows = typed.where(F.col("supplier").isNotNull() & (F.col("supplier_type") != "Unknown"))
    return (rows.groupBy("supplier")
                .agg(F.array_sort(F.collect_set("supplier_type")).alias("types"),
                     F.count(F.lit(1)).alias("lines"))
                .where(F.size("types") >= 2))


def reconcile(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """The cleaning step's hand checks as rows of (check, expected, actual, passed).

    One pass over the raw lines counts what cleaning should give, one over the clean ones what it gave.
    """
    copies = (raw.select(*typed_columns(), amount_fault("amount").cast("int").alias("bad")).groupBy(*TYPED_COLUMNS)
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("bad").alias("bad")))
    none = lambda c: F.coalesce(F.sum(c), F.lit(0))
    should = (copies.groupBy("supplier").agg(F.sum("n").alias("n"), F.sum(F.col("n") - 1).alias("surplus"), F.sum("bad").alias("bad"))
                    .agg(none("n").alias("typed_rows"), none("surplus").alias("surplus"), none("bad").alias("unreadable"),
                         F.count("supplier").alias("typed_suppliers")))
    gave = (clean.groupBy("supplier").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("amount") <= 0).alias("np"))
                 .agg(none("n").alias("rows"), F.count("supplier").alias("suppliers"), none("np").alias("non_positive")))
    one = should.crossJoin(gave)
    checks = F.array(
        F.struct(F.lit("rows_minus_duplicates").alias("check"),
                 (F.col("typed_rows") - F.col("surplus")).alias("expected"),
                 F.col("rows").alias("actual")),
        F.struct(F.lit("supplier_count").alias("check"),
                 F.col("typed_suppliers").alias("expected"),
                 F.col("suppliers").alias("actual")),
        F.struct(F.lit("unreadable_amounts").alias("check"),
                 F.lit(0).cast("bigint").alias("expected"),
                 F.col("unreadable").alias("actual")),
        F.struct(F.lit("non_positive_amounts").alias("check"),
                 F.lit(0).cast("bigint").alias("expected"),
                 F.col("non_positive").alias("actual")),
    )
    return (one.select(F.inline(checks))
               .select(F.col("check"), F.col("expected").cast("bigint"),
                       F.col("actual").cast("bigint"),
                       (F.col("expected") == F.col("actual")).alias("passed")))
