"""Judge texts by a table of thresholds on length, symbols, stop words and lines."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.line_dedup import BLANKS
from ledgerlens.llm.tables import let

#: Very common words of English, French, German, Spanish, Italian, Portuguese, Dutch, Polish,
#: Swedish, Danish, Turkish, Indonesian and Russian. A text in another language needs other rules.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "it", "for", "was", "with", "on", "be", "by", "are", "this",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "est", "que", "dans", "pour", "qui", "au", "sur",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "sich", "ist", "nicht", "ein", "eine", "im", "auf",
    "el", "los", "las", "y", "en", "por", "con", "una", "su", "para", "es", "al", "lo", "como", "se", "no",
    "di", "che", "il", "per", "non", "della", "o", "os", "da", "do", "em", "um", "uma", "não", "het", "een", "van", "dat", "niet",
    "i", "w", "z", "na", "nie", "jest", "och", "att", "det", "som", "på", "af", "og", "til", "ve", "bir", "bu", "için",
    "yang", "dan", "ini", "untuk", "и", "в", "не", "на", "что", "с")


@dataclass(frozen=True)
class Rule:
    """A text passes while ``low`` <= metric <= ``high``."""

    metric: str
    low: float | None = None
    high: float | None = None

    def passes(self) -> Column:
        value = F.col(self.metric)
        return (value >= self.low if self.low is not None else F.lit(True)) & \
               (value <= self.high if self.high is not None else F.lit(True))


#: Ratios are per word, except dup_line_ratio, which is per line with a word.
DEFAULT_RULES = (
    Rule("n_words", low=50),
    Rule("repeat_ratio", high=0.5),
    Rule("mean_word_chars", low=2, high=12),
    Rule("symbol_ratio", high=0.1),
    Rule("stop_word_ratio", low=0.02),
    Rule("dup_line_ratio", high=0.5),
)



def _repeated_words(words: Column) -> Column:
    """Words in three-word windows that occur twice or more, the first one included."""
    def covered(ordered: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(ordered, i)["h"] == x["h"], F.lit(False))
        places = F.transform(F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"])
        # Windows overlap: each adds the words from the end of the last one on.
        return F.aggregate(F.sort_array(places), F.struct(F.lit(0).alias("to"), F.lit(0).alias("n")),
                           lambda a, i: F.struct((i + 3).alias("to"), (a["n"] + i + 3 - F.greatest(a["to"], i)).alias("n")),
                           lambda a: a["n"])

    def repeats(triples: Column) -> Column:
        # Only texts with a repeated window are sorted to find where the repeats are.
        placed = F.transform(triples, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(triples)) < F.size(triples), let(F.sort_array(placed), covered)).otherwise(0)

    return let(words, lambda w: let(
        F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
                    lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))), repeats))


def text_metrics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add counts and ratios of each text, with built-in functions only.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines`` (with a word), ``n_dup_lines``
    (equal to an earlier one), ``n_repeat_words`` (in three-word windows found twice or
    more) and the ratios that ``DEFAULT_RULES`` name. A null text counts as empty, and a
    ratio without words or lines is 0. Columns of these names are replaced. Repeated rows get
    equal results; an empty table stays empty.
    """
    blank = F.lit(BLANKS)
    names = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "mean_word_chars",
             "symbol_ratio", "stop_word_ratio", "dup_line_ratio", "repeat_ratio")
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in names]
    rows = docs.select(F.struct(*kept).alias("record"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.select("*", F.filter(F.split(F.btrim("text", blank), r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("words"),
                       F.filter(F.split("text", "\n"), lambda x: F.btrim(x, blank) != "").alias("lines"))
    stops = F.size(F.filter("words", lambda w: F.lower(w).isin(*STOP_WORDS)))
    per = lambda count, base: F.coalesce(count / F.nullif(base, F.lit(0)), F.lit(0.0))
    counted = rows.select(
        "record.*", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        per(stops, F.size("words")).alias("stop_word_ratio"))
    return counted.select("*", per(F.col("word_chars"), F.col("n_words")).alias("mean_word_chars"),
                          per(F.col("n_symbols"), F.col("n_words")).alias("symbol_ratio"),
                          per(F.col("n_dup_lines"), F.col("n_lines")).alias("dup_line_ratio"),
                          per(F.col("n_repeat_words"), F.col("n_words")).alias("repeat_ratio"))


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES, text_col: str = "text") -> DataFrame:
    """Add the metrics and ``passes``: whether the text meets every rule of the table."""
    return text_metrics(docs, text_col).withColumn("passes", reduce(Column.__and__, (r.passes() for r in rules)))
