"""Corpus and vector jobs over a data folder, each returning one row per item.

Every job runs its operator over the whole table and reduces the operator's output to
ids, counts and digests, so results stay small enough to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.byte_bpe import decode_ids, encode_texts, read_ranks
from ledgerlens.llm.decontaminate import remove_benchmark_text
from ledgerlens.llm.language_id import identify_language, train_language_model
from ledgerlens.llm.line_dedup import drop_shared_lines
from ledgerlens.llm.nearest_neighbours import nearest_neighbours
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.passage_dedup import drop_repeated_passages
from ledgerlens.llm.quality_rules import judge_quality
from ledgerlens.llm.secret_scan import scan_secrets
from ledgerlens.llm.sharding import text_bytes, write_shuffled_shards
from ledgerlens.llm.shingle_join import link_similar
from ledgerlens.llm.tables import documents
from ledgerlens.session import new_work_dir
from ledgerlens.sources.tables import table_path


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by 85% overlap of their four-word shingles."""
    return link_similar(documents(spark, folder), width=4, threshold="0.85")


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents shuffled into 24 shards of equal row counts."""
    docs = documents(spark, folder).select("doc_id", "text")
    written = write_shuffled_shards(docs, new_work_dir(spark, "shards"), shards=24)
    return written.select("doc_id", (text_bytes() + 8).alias("size"),
                          F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("rows").alias("law"),
                          "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials found in each document, counted by kind, with their places."""
    found = scan_secrets(documents(spark, folder).select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    place = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    base = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(F.array_join(F.transform(base, place), ","), 256).alias("base_sha256"),
                        F.array_join(F.transform("secrets", place), ",").alias("spans"))


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without the lines that three or more documents share."""
    cut = drop_shared_lines(documents(spark, folder).select("doc_id", "text"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether it passes the quality rules."""
    judged = judge_quality(documents(spark, folder).select("doc_id", "text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & F.col("passes")).alias("kept"))


def tokens_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of each document under the multilingual vocabulary, and the bytes they decode to."""
    pieces = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    coded = decode_ids(encode_texts(documents(spark, folder).select("doc_id", "text"), pieces), pieces)
    return coded.select("doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    return pack_documents(documents(spark, folder).select("doc_id", "text"), keep_ids=False) \
        .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = documents(spark, folder)
    model = train_language_model(docs.where(~held_out))
    return identify_language(docs.select("doc_id", "text"), model) \
        .select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without 100-byte passages that occur earlier."""
    cut = drop_repeated_passages(documents(spark, folder).select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth embedding."""
    vectors = spark.read.parquet(table_path(folder, "embeddings")).select("vec_id", "embedding")
    return nearest_neighbours(vectors, "vec_id % 20 = 0", k=20)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat a benchmark item, and the items they come from."""
    items = spark.read.parquet(table_path(folder, "benchmark"))
    found = remove_benchmark_text(documents(spark, folder).select("doc_id", "text"), items)
    return found.select("doc_id", "n_words", "n_hit", F.size("leaked_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("leaked_items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
