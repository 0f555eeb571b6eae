"""Drop lines that many documents share, such as menus, licences and disclaimers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """The line without blanks around it, A-Z taken as a-z."""
    bare = F.btrim(line, F.lit(BLANKS))
    # lower() would also change letters beyond A-Z, so it serves only plain ASCII lines.
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(F.translate(bare, _UPPER, _LOWER))


def drop_shared_lines(docs: DataFrame, min_documents: int = 3, min_length: int = 20, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Remove lines whose key has ``min_length`` characters and occurs in ``min_documents`` rows.

    The document with the largest id holding such a key keeps its lines. Returns the
    columns of ``docs`` with the remaining text, plus ``n_lines`` (before) and
    ``n_dropped``; columns of these names are replaced. A null text stays null and counts
    as one empty line. Rows with a null id lose nothing and do not count. Each row counts
    as a document, so rows with a repeated id count twice and keep their lines together.
    Keys are compared by a 64-bit hash.
    """
    kept = [c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    rows = docs.select(F.col(id_col).alias("id"), F.struct(*[F.col(f"`{c}`") for c in kept]).alias("record"),
                       F.col(text_col).alias("text"))

    def marks(line: Column) -> Column:
        key = line_key(line)
        return F.when(F.length(key) >= min_length, F.xxhash64(key))

    keys = (rows.where(F.col("id").isNotNull())
                .select("id", F.explode(F.array_distinct(F.transform(F.split("text", "\n"), marks))).alias("key"))
                .where(F.col("key").isNotNull()))
    shared = (keys.groupBy("key").agg(F.count(F.lit(1)).alias("documents"), F.max("id").alias("keeper"))
                  .where(F.col("documents") >= min_documents))
    drops = (keys.join(shared.select("key", "keeper"), "key").where(F.col("id") != F.col("keeper"))
                 .groupBy("id").agg(F.collect_set("key").alias("drops")))
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    remaining = F.filter(lines, lambda line: ~F.coalesce(F.array_contains("drops", marks(line)), F.lit(False)))
    cut = (rows.join(drops.hint("shuffle_hash"), "id", "left")
               .select("record", "text", F.size(lines).cast("long").alias("n_lines"),
                       F.when(F.col("drops").isNotNull(), remaining).alias("remaining")))
    return cut.select(
        *[F.coalesce(F.array_join("remaining", "\n"), "text").alias(c) if c == text_col else F.col(f"record.`{c}`")
          for c in kept],
        "n_lines", F.coalesce(F.col("n_lines") - F.size("remaining"), F.lit(0)).cast("long").alias("n_dropped"))
