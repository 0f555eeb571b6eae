"""One name, type and post code per payee, whatever spellings its lines carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.aliases import plain_post_code


def payee_key(supplier: Column) -> Column:
    """Letters and digits of a supplier name, a closing LIMITED read as LTD.

    A name without letters and digits stands for itself.
    """
    letters = F.regexp_replace(supplier, r"[^\p{L}\p{Nd}]+", "")
    return F.when(letters == "", supplier).otherwise(F.regexp_replace(letters, r"LIMITED\z", "LTD"))


def resolve_payees(clean: DataFrame) -> DataFrame:
    """Add ``payee``, ``payee_type`` and ``payee_post_code``: the most frequent ones of the payee's lines.

    'Unknown' types and missing post codes don't count; a payee without others has the type
    'Unknown' and no post code. Of equally frequent values the least in binary order is taken.
    """
    key = payee_key(F.col("supplier"))
    seen = [("payee", F.col("supplier")), ("payee_type", F.nullif("supplier_type", F.lit("Unknown"))),
            ("payee_post_code", plain_post_code(F.col("supplier_post_code")))]
    traits = F.array(*[F.struct(F.lit(name).alias("trait"), value.alias("value")) for name, value in seen])
    counts = (clean.where("supplier IS NOT NULL").select(key.alias("_key"), F.inline(traits)).where("value IS NOT NULL")
                   .groupBy("_key", "trait", "value").agg(F.count(F.lit(1)).alias("n")))
    first = lambda name: F.min(F.when(F.col("trait") == name, F.struct((-F.col("n")).alias("rank"), "value")))["value"].alias(name)
    payees = counts.groupBy("_key").agg(*[first(name) for name, _ in seen])
    return clean.join(payees, key == payees["_key"], "left").select(
        *[clean[c] for c in clean.columns], "payee", F.coalesce("payee_type", F.lit("Unknown")).alias("payee_type"), "payee_post_code")
