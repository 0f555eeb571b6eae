"""Group spellings that are one letter apart under the most frequent of them.

A word's letters are taken as a binary vector: one place for each letter and count. One
inserted, deleted or replaced letter changes at most two places, so if the alphabet is
dealt into three parts, the two words agree on at least one part. Each word gives one exact
signature per part. As many words are rearrangements of the same syllables, a signature
also holds what stands before and after one third of the word, tried for each third.
Equal signatures make candidates, which the edit distance confirms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import saved
from ledgerlens.llm.words import lower_ascii

PARTS = 3
THIRDS = 3


def word_counts(docs: DataFrame, min_length: int = 7, min_count: int = 2, text_col: str = "text") -> DataFrame:
    """(word, n) of all runs of letters of the texts with A-Z taken as a-z."""
    run = rf"[A-Za-zÀ-ÿ]{{{min_length},}}+"
    words = docs.select(F.explode_outer(F.regexp_extract_all(text_col, F.lit(run), F.lit(0))).alias("word"))
    return (words.where("word IS NOT NULL").groupBy(lower_ascii(F.col("word")).alias("word"))
                 .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))


def _signatures(counts: DataFrame) -> DataFrame:
    """(signature, longer, word, n): equal for any two words one edit apart, at least once.

    Signatures are made for the length of the shorter word of a pair, so each word gives
    some as the shorter (or one of equal length) and some as the longer one.
    """
    word, size = F.col("word"), F.col("size")

    def letters(part: int) -> Column:
        chars = F.filter(F.split(word, ""), lambda c: F.ascii(c) % PARTS == part)
        return F.array_join(F.array_sort(chars), "")

    def signature(part: int, third: int, longer: int) -> Column:
        short = size - longer
        start, end = F.floor(short * third / THIRDS).cast("int"), F.floor(short * (third + 1) / THIRDS).cast("int")
        after = F.substring(word, size - (short - end) + 1, short - end)
        return F.xxhash64(F.lit(part), F.lit(third), short, F.substring(word, F.lit(1), start), after,
                          F.col("letters")[part])

    sized = counts.select("word", "n", F.length("word").alias("size"),
                          F.array(*[letters(p) for p in range(PARTS)]).alias("letters"))
    each = [F.struct(signature(p, t, longer).alias("signature"), F.lit(bool(longer)).alias("longer"))
            for p in range(PARTS) for t in range(THIRDS) for longer in (0, 1)]
    return sized.select("word", "n", F.inline_outer(F.array(*each)))


def near_words(counts: DataFrame) -> DataFrame:
    """(word, near, near_n): every ordered pair of words exactly one edit apart."""
    signed = _signatures(counts)
    other = signed.toDF(*[f"other_{c}" for c in signed.columns])
    # Of two words of equal length the lesser one comes first; else the shorter one does.
    order = F.when(F.col("other_longer"), True).otherwise(F.col("word") < F.col("other_word"))
    one_edit = F.levenshtein("word", "other_word", 1) == 1
    pairs = (signed.where("NOT longer").join(other, (F.col("signature") == F.col("other_signature")) & order & one_edit)
                   .select("word", "n", "other_word", "other_n").distinct())
    both = F.array(F.struct("word", F.col("other_word").alias("near"), F.col("other_n").alias("near_n")),
                   F.struct(F.col("other_word").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): forms followed to the last one, by jumps that double in length.

    A form is more frequent than its word by a fixed factor, so chains are short.
    """
    jumps = saved(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = jumps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(jumps.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                               F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if moved.where("moved").isEmpty():
            return moved.select("word", "root")
        jumps = moved.select("word", "root")


def group_spellings(docs: DataFrame, min_length: int = 7, min_count: int = 2, factor: int = 10,
                    text_col: str = "text") -> DataFrame:
    """Lead each word of the texts to the spelling it probably stands for.

    Returns one row per word of at least ``min_length`` letters and ``min_count``
    occurrences: ``word``, its count ``n``, ``n_near`` (words exactly one inserted, deleted
    or replaced letter away), ``form`` and ``form_n`` (the most frequent of these and its
    count, if at least ``factor`` times ``n``, else null; of equals the least in code-point
    order) and ``root`` (where following forms ends; the word itself if it has none).

    Null and empty texts have no words, repeated rows count again, and other columns are
    not read. An empty table gives no rows. ``factor`` has to be above 1.
    """
    if factor <= 1:
        raise ValueError("factor must be above 1, or forms could lead in circles")
    counts = saved(word_counts(docs, min_length, min_count, text_col), "word-counts")
    # The least of (-count, word) is the most frequent word, and of equals the first.
    best = near_words(counts).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    known = counts.join(best, "word", "left")
    led = F.coalesce(-F.col("best.rank") >= factor * F.col("n"), F.lit(False))
    words = saved(known.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                               F.when(led, F.col("best.near")).alias("form"),
                               F.when(led, -F.col("best.rank")).alias("form_n")), "word-forms")
    roots = _roots(words.where("form IS NOT NULL"))
    return words.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n",
                                                    F.coalesce("root", "word").alias("root"))
