"""Turn the documents of a data folder into packed training sequences.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with the same
columns; the last one returns the packed pieces. ``run`` writes every stage's result to
the shared folder and hands it on, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.language_id import identify_language, train_language_model
from ledgerlens.llm.line_dedup import drop_shared_lines
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.secret_scan import redact, scan_secrets
from ledgerlens.llm.shingle_join import link_similar
from ledgerlens.llm.tables import documents, saved


def _like(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the character count brought up to date."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts in which no span of any language is found, which are those without letters.

    Mixed texts stay, whatever the share of their main language, and so do all texts with
    letters when no document has a language to learn from.
    """
    found = identify_language(docs, train_language_model(docs))
    return found.where(F.size("lang_spans") > 0).select(docs.columns)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that three or more documents share, and documents of which nothing else is left.

    One document keeps the lines, so of copies without lines of their own a whole one stays.
    """
    cut = drop_shared_lines(docs)
    emptied = (F.col("n_dropped") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return _like(docs, cut.where(~F.coalesce(emptied, F.lit(False))))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document of least id of every group of near copies."""
    copies = link_similar(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    found = scan_secrets(docs)
    return _like(docs, found.withColumn("text", redact(F.col("text"), F.col("secrets"))))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1024 tokens."""
    return pack_documents(docs.select("doc_id", "text"))


STAGES = [
    ("language", keep_known_languages),
    ("shared lines", remove_shared_lines),
    ("near copies", keep_one_of_near_copies),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
