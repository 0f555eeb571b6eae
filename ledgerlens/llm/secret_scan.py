"""Find credentials in texts by known forms and by the entropy of random-looking strings.

Patterns catch assignments to secret names, access key ids and long hexadecimal runs.
Other long strings are candidates: the Shannon entropy of a window sliding over them is
kept up to date from the counts of the characters that leave and enter, and compared with
the threshold of the string's character class. Where a pattern has matched inside a candidate,
the parts around the match are candidates of their own. Strings on the allow list are passed over.
All work is done by built-in functions on each row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import let

ASSIGNMENT = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
HEX_RUN = "[0-9a-f]{24,}"
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: The least bits per character at which a window counts as random, by character class.
CLASS_BITS = (("[0-9A-Fa-f]+", 3.0), ("[A-Z0-9]+", 3.5), ("[A-Za-z0-9+/_=-]+", 3.8))
#: Candidates that are no secrets: plain or joined words, numbers, version-4 style ids and stand-ins.
ALLOWED = ("[A-Za-z]?[a-z]+([-_/][A-Za-z]?[a-z]+)*", "[A-Z]+([-_/][A-Z]+)*", "[0-9]+([-_/][0-9]+)*",
           "[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", "(?i).*(example|placeholder|0123456789|abcdefgh).*")


def match_spans(text: Column, pattern: str) -> Column:
    """[(start, end, found)] of all matches, in characters from 0, end exclusive."""
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern)
    state = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int,found:string>>)").alias("spans"))

    def step(a: Column, pair: Column) -> Column:
        start = a["at"] + F.length(pair["gap"])
        end = start + F.length(pair["found"])
        return F.struct(end.alias("at"), F.concat(a["spans"], F.array(
            F.struct(start.alias("start"), end.alias("end"), pair["found"].alias("found")))).alias("spans"))

    pairs = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda f, g: F.struct(f.alias("found"), g.alias("gap")))
    return F.when(F.regexp_like(text, F.lit(pattern)), F.aggregate(pairs, state, step, lambda a: a["spans"])) \
            .otherwise(state["spans"])


def _random_part(found: Column) -> Column:
    """(low, high) of the windows of a candidate that reach its class's entropy; low is null if none."""
    least = F.coalesce(*[F.when(F.regexp_like(found, F.lit(f"^({form})$")), F.lit(bits)) for form, bits in CLASS_BITS])
    term = lambda n: F.when(n > 0, n * F.log2(F.greatest(n, F.lit(1)).cast("double"))).otherwise(0.0)

    def windows(chars: Column) -> Column:
        def step(a: Column, i: Column) -> Column:
            inner = F.slice(chars, F.greatest(i - WINDOW + 2, F.lit(1)), F.least(i, F.lit(WINDOW - 1)))
            count = lambda x: F.size(F.filter(inner, lambda c: c == x))
            leaves, enters = F.get(chars, i - WINDOW), F.get(chars, i)
            left = F.when(i >= WINDOW, term(count(leaves)) - term(count(leaves) + 1)).otherwise(0.0)
            total = a["total"] + left + term(count(enters) + 1) - term(count(enters))
            hit = (i >= WINDOW - 1) & (math.log2(WINDOW) - total / WINDOW >= least)
            return F.struct(total.alias("total"),
                            F.when(hit, F.coalesce(a["low"], i - WINDOW + 1)).otherwise(a["low"]).alias("low"),
                            F.when(hit, i + 1).otherwise(a["high"]).alias("high"))

        start = F.struct(F.lit(0.0).alias("total"), F.lit(None).cast("int").alias("low"), F.lit(None).cast("int").alias("high"))
        return F.aggregate(F.sequence(F.lit(0), F.size(chars) - 1), start, step)

    return F.transform(F.array(F.split(found, "")), windows)[0]


def _uncovered(candidate: Column, known: Column) -> Column:
    """[(start, found, name)] of the parts of a candidate between known spans, which come sorted by start.

    Parts shorter than a window are left out. ``name`` is what the allow list judges: a part
    cut from a longer string comes without the characters that joined it to the rest.
    """
    begin, end = candidate["start"], candidate["end"]
    state = F.struct(begin.alias("at"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("gaps"))
    gap = lambda a, b: F.array(F.struct(a.alias("start"), b.alias("end")))
    touching = F.filter(known, lambda k: (k["start"] < end) & (begin < k["end"]))
    gaps = F.aggregate(touching, state,
                       lambda a, k: F.struct(F.greatest(a["at"], k["end"]).alias("at"),
                                             F.concat(a["gaps"], gap(a["at"], k["start"])).alias("gaps")),
                       lambda a: F.concat(a["gaps"], gap(a["at"], end)))

    def part(g: Column) -> Column:
        found = F.substring(candidate["found"], g["start"] - begin + 1, g["end"] - g["start"])
        cut = (g["start"] > begin) | (g["end"] < end)
        name = F.when(cut, F.regexp_replace(found, "^[-+/_=]+|[-+/_=]+$", "")).otherwise(found)
        return F.struct(g["start"].alias("start"), found.alias("found"), name.alias("name"))

    return F.transform(F.filter(gaps, lambda g: g["end"] - g["start"] >= WINDOW), part)


def scan_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``secrets``: [(kind, start, end)] in order of start, kinds assign, access, hex, entropy.

    A null or empty text has none. Spans of different kinds may overlap; an entropy span
    is added only where no other kind has found anything. A column named ``secrets`` is replaced.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "secrets"]
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.struct(*kept).alias("record"), F.col(text_col).alias("text")).select(
        "record", match_spans(text, ASSIGNMENT).alias("assign"),
        F.when(F.regexp_like(text, F.lit(ASSIGNMENT)), F.regexp_extract_all(text, F.lit(ASSIGNMENT), F.lit(2))).alias("values"),
        match_spans(text, ACCESS_KEY).alias("access"), match_spans(text, HEX_RUN).alias("hex"),
        match_spans(text, CANDIDATE).alias("candidates"))
    named = lambda spans, kind, order: F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind")))
    long_enough = let(F.col("values"), lambda v: F.filter("assign", lambda s, i: F.length(F.get(v, i)) >= 6))
    rows = rows.select("record", "candidates", F.sort_array(F.concat(
        named(long_enough, "assign", 0), named("access", "access", 1), named("hex", "hex", 2))).alias("known"))
    parts = let(F.col("known"), lambda known: F.flatten(F.transform("candidates", lambda s: _uncovered(s, known))))
    unlisted = F.filter(parts, lambda s: ~F.regexp_like(s["name"], F.lit(f"^({'|'.join(ALLOWED)})$")))
    scored = F.transform(unlisted, lambda s: F.struct(s["start"].alias("start"), _random_part(s["found"]).alias("part")))
    random = F.transform(F.filter(scored, lambda s: s["part"]["low"].isNotNull()), lambda s: F.struct(
        (s["start"] + s["part"]["low"]).alias("start"), F.lit(3).alias("order"),
        (s["start"] + s["part"]["high"]).alias("end"), F.lit("entropy").alias("kind")))
    ordered = F.sort_array(F.concat("known", random))
    return rows.select("record.*", F.transform(ordered, lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("secrets"))


def redact(text: Column, spans: Column, mark: str = "[REDACTED]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans give one mark."""
    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(a: Column, s: Column) -> Column:
        return F.when(s["start"] >= a["at"], F.struct(
            s["end"].alias("at"),
            F.concat(a["out"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit(mark)).alias("out"))) \
            .otherwise(F.struct(F.greatest(a["at"], s["end"]).alias("at"), a["out"].alias("out")))

    return F.when(F.size(spans) > 0, F.aggregate(
        spans, state, step, lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text))))).otherwise(text)
