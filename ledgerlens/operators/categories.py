"""Expense-category mappings: readable labels, spend classes and a class model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import trim_spaces


def category_map(categories: DataFrame, value_col: str) -> DataFrame:
    """One value per trimmed category name: rows with a NULL value are ignored and
    the least value in binary order wins when a name has several."""
    return (categories.where(F.col(value_col).isNotNull())
                      .groupBy(trim_spaces("expense_type").alias("_key"))
                      .agg(F.min(value_col).alias(value_col)))


def attach_category_value(clean: DataFrame, categories: DataFrame, value_col: str,
                          out_col: str, default) -> DataFrame:
    """Add ``out_col``: the mapped value for the row's exact expense type, else ``default``.

    The map has one row per name, so the join never multiplies lines. It is a
    plain join: adaptive execution broadcasts the map once its real size is
    known to be small and keeps a shuffle join otherwise.
    """
    mapping = category_map(categories, value_col)
    joined = clean.join(mapping, clean["expense_type"] == mapping["_key"], "left")
    return joined.select(*[clean[c] for c in clean.columns],
                         F.coalesce(mapping[value_col], default).alias(out_col))


def relabel(clean: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``expense_label``: the readable label, or the expense type itself when unmapped."""
    return attach_category_value(clean, categories, "readable_label", "expense_label",
                                 F.col("expense_type"))


def flag_transfers(clean: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``spend_class`` (transfer, accounting movement, procurement or 'unclassified')."""
    return attach_category_value(clean, categories, "spend_class", "spend_class",
                                 F.lit("unclassified"))


def label_by_date(clean: DataFrame, changes: DataFrame) -> DataFrame:
    """Add the ``expense_label`` and ``spend_class`` in force for each line's category on its payment date.

    ``changes`` is a log of entries (change_id, effective_from, expense_type, readable_label,
    spend_class). An entry holds from its date until the next one of its category; of
    several on one date, the one entered last counts. Where no entry is in force or its
    value is NULL, the label is the expense type itself and the class 'unclassified'.
    """
    category = trim_spaces("expense_type").alias("_category")
    last = changes.groupBy(category, "effective_from").agg(
        F.max_by(F.struct("readable_label", "spend_class"), "change_id").alias("_entry"))
    until = F.lead("effective_from").over(Window.partitionBy("_category").orderBy("effective_from"))
    spans = last.select("_category", "effective_from", until.alias("_until"), "_entry")
    # Spans of one category don't overlap, so a line meets one at most.
    in_force = ((clean["expense_type"] == spans["_category"]) & (clean["payment_date"] >= spans["effective_from"])
                & (F.col("_until").isNull() | (clean["payment_date"] < F.col("_until"))))
    return clean.join(spans, in_force, "left").select(
        *[clean[c] for c in clean.columns], F.coalesce("_entry.readable_label", clean["expense_type"]).alias("expense_label"),
        F.coalesce("_entry.spend_class", F.lit("unclassified")).alias("spend_class"))
