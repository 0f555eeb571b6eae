"""Supplier names that may mean the same payee: near spellings at one address.

Comparing all names of a post code with each other would not end for a busy one, so pairs
are found through equal pieces. A name cut into one piece more than the edits allowed has at
least one piece left whole by any of them, and a piece can only have moved as far as edits
before and after it push it. Names are therefore joined on post code, length and piece, and
only names that meet there are measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\s\p{Z}]+"


def plain_post_code(c: Column) -> Column:
    """Upper case without white space; NULL if nothing is left."""
    return F.nullif(F.upper(F.regexp_replace(c, WHITE_SPACE, "")), F.lit(""))


def _shifts(max_distance: int) -> list[tuple[int, int, int]]:
    """(how much longer, piece, shift): where a piece of a name can stand in a longer near one."""
    return [(longer, piece, shift)
            for longer in range(max_distance + 1) for piece in range(max_distance + 1)
            for shift in range(-piece, piece + 1) if abs(shift - longer) <= max_distance - piece]


def alias_candidates(typed: DataFrame, max_distance: int = 4) -> DataFrame:
    """Pairs of supplier names within ``max_distance`` edits that share a post code.

    Returns ``supplier_a`` (the lesser in binary order), ``supplier_b``, their ``distance``
    in inserted, deleted and replaced characters, and ``shared_post_codes``. Post codes are
    compared in upper case without white space. NULL and empty names and post codes match
    nothing. Every pair is found, however many suppliers a post code has.
    """
    pieces = max_distance + 1
    named = (typed.select("supplier", plain_post_code(F.col("supplier_post_code")).alias("post_code"))
                  .where("supplier <> '' AND post_code IS NOT NULL").distinct())
    # A cut name has pieces of equal length, the last ones longer by one where that doesn't come out even.
    piece, size = F.col("piece"), F.col("size")
    short, longer = F.floor(size / pieces), size % pieces
    start = piece * short + F.greatest(F.lit(0), piece - (pieces - longer))
    length = short + F.when(piece >= pieces - longer, 1).otherwise(0)

    def key(name: str, at: Column) -> Column:
        return F.xxhash64("post_code", size, piece, F.substring(name, (at + 1).cast("int"), length.cast("int")))

    cut = (named.withColumn("size", F.length("supplier"))
                .select("supplier", "post_code", "size", F.explode(F.array(*[F.lit(p) for p in range(pieces)])).alias("piece"))
                .select("supplier", "post_code", key("supplier", start).alias("key")))
    places = F.array(*[F.struct(F.lit(n).alias("extra"), F.lit(p).alias("piece"), F.lit(s).alias("shift"))
                       for n, p, s in _shifts(max_distance)])
    tried = (named.select(F.col("supplier").alias("other"), "post_code", F.inline(places))
                  .withColumn("size", F.length("other") - F.col("extra"))
                  .where((size > 0) & (start + F.col("shift") >= 0) & (start + F.col("shift") + length <= F.length("other")))
                  .select("other", F.col("post_code").alias("other_post_code"), key("other", start + F.col("shift")).alias("other_key")))
    # Names of equal length meet in both roles, so one of the two meetings is enough.
    once = (F.length("supplier") < F.length("other")) | (F.col("supplier") < F.col("other"))
    near = F.levenshtein("supplier", "other", max_distance)
    pairs = (cut.join(tried, (F.col("key") == F.col("other_key")) & (F.col("post_code") == F.col("other_post_code")) & once & (near >= 0))
                .select(F.least("supplier", "other").alias("supplier_a"), F.greatest("supplier", "other").alias("supplier_b"), "post_code")
                .distinct())
    return (pairs.groupBy("supplier_a", "supplier_b").agg(F.count(F.lit(1)).alias("shared_post_codes"))
                 .select("supplier_a", "supplier_b", F.levenshtein("supplier_a", "supplier_b").alias("distance"), "shared_post_codes"))
