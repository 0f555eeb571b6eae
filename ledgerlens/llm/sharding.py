"""Shuffle a corpus of any size into training shards of equal row counts.

Two passes, neither holding more than a bucket in memory. The first scatters rows by a
seeded hash into buckets of a fixed size in bytes. The second shuffles each bucket
(Spark's ``shuffle`` is a Fisher-Yates shuffle) and writes it. The buckets in turn form
one random order of all rows, which is cut into shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def text_bytes(text_col: str = "text") -> Column:
    """UTF-8 bytes of the text, none for null."""
    return F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")


def write_shuffled_shards(docs: DataFrame, path: str, shards: int, seed: int = 17, id_col: str = "doc_id",
                          text_col: str = "text", bucket_bytes: int = 48 << 20) -> DataFrame:
    """Write all rows to ``path`` in a random order, one folder per shard; return what was written.

    Adds ``shard`` (from 0) and ``slot`` (the row's place in its shard, gapless from 0);
    columns of these names in ``docs`` are replaced. Shards differ by one row at most, so
    with fewer rows than shards the last ones stay empty. Repeated rows and nulls are kept
    like any others; rows are scattered by id and text, so only full copies share a bucket.
    An empty table gives no rows.
    """
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("record"),
                       text_bytes(text_col).alias("bytes"), F.xxhash64(F.lit(seed), id_col, text_col).alias("key"))
    total = rows.agg(F.sum("bytes"), F.count(F.lit(1))).first()
    buckets = 1 + (total[0] or 0) // bucket_bytes
    dealt = rows.select("record", F.pmod("key", F.lit(buckets)).alias("bucket"))
    # One small row per bucket: where its rows start in the order of all rows.
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows"))
                   .select("bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first")))
    shuffled = (dealt.repartition(buckets, "bucket").groupBy("bucket")
                     .agg(F.collect_list("record").alias("records"))
                     .select("bucket", F.posexplode(F.shuffle("records", seed)).alias("place", "record")))
    small, longer = divmod(total[1], shards)
    place, limit = F.col("first") + F.col("place"), longer * (small + 1)
    in_longer, in_rest = F.lit(small + 1), F.lit(max(small, 1))
    placed = shuffled.join(starts, "bucket").select(
        "record.*",
        F.when(place < limit, F.floor(place / in_longer)).otherwise(longer + F.floor((place - limit) / in_rest))
         .cast("int").alias("shard"),
        F.when(place < limit, place % in_longer).otherwise((place - limit) % in_rest).cast("long").alias("slot"))
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(placed.schema).parquet(path)
