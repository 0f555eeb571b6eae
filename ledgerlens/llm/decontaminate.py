"""Find and remove benchmark passages that leaked into training text.

Every run of ``width`` consecutive words of a benchmark item is a window. The windows'
hashes are broadcast and each document's own windows are looked up among them, so texts
are never shuffled to be searched. A hit counts only if the words themselves agree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import let, saved
from ledgerlens.llm.words import lower_ascii

# Said as what it holds: Java takes over twenty times as long for the same class said as what it leaves out.
_LETTER = r"a-zA-Z0-9\x80-\x{10FFFF}"
WORD = f"[{_LETTER}]+"
# Each word with what stands before it; what follows the last word is a piece of its own.
_BREAK = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_PIECE = f"[{_BREAK}]*+[{_LETTER}]++|[{_BREAK}]++"
# A broadcast hash entry with its words takes about 200 bytes, so one block stays near 100 MB.
BLOCK_WINDOWS = 500_000


def words_of(text: Column) -> Column:
    """Words of letters, digits and characters beyond ASCII, with A-Z taken as a-z."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lower_ascii)


def _windows(words: Column, length: Column | int) -> Column:
    """Hashes of all runs of ``length`` words, by their first word's place."""
    starts = F.sequence(F.lit(0), F.size(words) - length)
    return F.when(F.size(words) >= length,
                  F.transform(starts, lambda i: F.xxhash64(F.slice(words, i + 1, length))))


def item_windows(items: DataFrame, width: int = 10, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(item, length, window_hash, window) of every benchmark window, each once per item.

    An item of fewer than ``width`` words is one window; one without words has none.
    """
    worded = items.select(F.col(item_col).alias("item"), words_of(F.col(text_col)).alias("words")).where("size(words) > 0")
    sized = worded.withColumn("length", F.least(F.size("words"), F.lit(width)))
    placed = sized.select("item", "words", "length", F.posexplode_outer(_windows(F.col("words"), F.col("length")))
                          .alias("place", "window_hash"))
    window = F.array_join(F.slice("words", F.col("place") + 1, F.col("length")), " ")
    return placed.select("item", "length", "window_hash", window.alias("window")).distinct()


def _leaks(texts: DataFrame, windows: DataFrame, lengths: list[int], blocks: int) -> DataFrame:
    """(doc, digest, place, length, window) of every benchmark window found in ``texts``."""
    words = F.col("words")
    hashed = texts.select("doc", "digest", "words",
                          F.array(*[F.struct(F.lit(n).alias("length"), _windows(words, n).alias("hashes"))
                                    for n in lengths]).alias("runs"))
    # The outer forms keep Spark from adding a filter that would split the text again for every word.
    runs = hashed.select("doc", "digest", "words", F.explode_outer("runs").alias("run"))
    places = runs.select("doc", "digest", "words", F.col("run.length").alias("run_length"),
                         F.posexplode_outer("run.hashes").alias("place", "text_hash"))
    same_words = F.array_join(F.slice("words", F.col("place") + 1, F.col("length")), " ") == F.col("window")

    def search(block: int) -> DataFrame:
        part = windows if blocks == 1 else windows.where(F.pmod("window_hash", F.lit(blocks)) == block)
        return places.join(F.broadcast(part), (F.col("text_hash") == F.col("window_hash")) & same_words)

    found = reduce(DataFrame.unionByName, [search(b) for b in range(blocks)])
    return found.select("doc", "digest", "place", "length", "window")


def remove_benchmark_text(docs: DataFrame, items: DataFrame, width: int = 10, id_col: str = "doc_id",
                          text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                          block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """Cut every word that lies in a benchmark window out of the documents.

    Returns all rows and columns of ``docs`` with the remaining text, plus ``n_words``
    (before), ``n_hit`` (words in any occurrence of a window), ``hit_words`` (their places,
    from 0, ascending) and ``leaked_items`` (items with a window in the text, as sorted
    strings); columns of these names are replaced. To drop whole documents instead, filter
    on ``n_hit``. A word goes with the spaces and punctuation before it.

    A null text stays null and has no words. Items of null or wordless text match nothing;
    items with a null id mark words but are not listed; rows with the same item id are one
    item. Repeated documents, also under one id, are judged alike, each by its own text.
    Only the benchmark's windows are broadcast, at most ``block_windows`` at a time; a
    larger benchmark is searched in several passes over the documents.
    """
    windows = saved(item_windows(items, width, item_col, item_text_col), "benchmark-windows")
    keys = windows.select("length", "window_hash", "window").distinct()
    sizes = keys.groupBy("length").count().collect()  # at most ``width`` rows
    added = ("n_words", "n_hit", "hit_words", "leaked_items")
    kept = [c for c in docs.columns if c.lower() not in added]
    text = F.col(f"`{text_col}`")
    digest = F.xxhash64(text)
    count_words = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    texts = docs.select(F.col(f"`{id_col}`").alias("doc"), digest.alias("digest"), words_of(text).alias("words"))
    blocks = max(1, -(-sum(r["count"] for r in sizes) // block_windows))
    lengths = sorted(r["length"] for r in sizes) or [width]
    found = saved(_leaks(texts, keys, lengths, blocks), "benchmark-leaks")

    covered = F.array_distinct(F.flatten(F.transform(
        F.collect_set(F.struct("place", "length")),
        lambda s: F.sequence(s["place"], s["place"] + s["length"] - 1))))
    spans = found.groupBy("doc", "digest").agg(F.array_sort(covered).alias("hits"))
    named = windows.where("item IS NOT NULL").select("window", F.col("item").cast("string").alias("item"))
    leaked = (found.select("doc", "digest", "window").distinct().join(named, "window")
                   .groupBy("doc", "digest").agg(F.array_sort(F.collect_set("item")).alias("leaked")))
    same = lambda a, b: a["doc"].eqNullSafe(b["doc"]) & (a["digest"] == b["digest"])
    marks = spans.join(leaked, same(spans, leaked), "left").select(spans["doc"], spans["digest"], "hits", "leaked")
    marks = saved(marks, "leak-marks")

    # Under neutral names, so that columns of any name pass and unused ones are pruned.
    rows = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept)], F.col(f"`{id_col}`").alias("doc"),
                       digest.alias("digest"), count_words.alias("n_words"))
    judged = rows.join(marks.withColumnsRenamed({"doc": "hit_doc", "digest": "hit_digest"}),
                       F.col("doc").eqNullSafe(F.col("hit_doc")) & (F.col("digest") == F.col("hit_digest")), "left")

    def column(i: int, name: str) -> Column:
        if name != text_col:
            return F.col(f"c{i}").alias(name)
        pieces = F.regexp_extract_all(f"c{i}", F.lit(_PIECE), F.lit(0))
        staying = F.array_except(F.sequence(F.lit(0), F.size(pieces) - 1), "hits")
        cut = let(pieces, lambda p: F.array_join(F.transform(staying, lambda k: p[k]), ""))
        return F.when(F.col("hits").isNull(), F.col(f"c{i}")).otherwise(cut).alias(name)

    none = lambda kind: F.array().cast(f"array<{kind}>")
    return judged.select(*[column(i, c) for i, c in enumerate(kept)], "n_words",
                         F.coalesce(F.size("hits"), F.lit(0)).cast("long").alias("n_hit"),
                         F.coalesce("hits", none("int")).alias("hit_words"),
                         F.coalesce("leaked", none("string")).alias("leaked_items"))
