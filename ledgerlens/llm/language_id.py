"""Identify the languages of texts, mixed ones included.

A word is scored for every language by the letter sequences it holds, learned from
labelled documents. Only languages whose training text uses the word's script are
considered. The labels of all words are then chosen together: a change of language
between two words costs a penalty, so a text falls into a few spans of one language each.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.byte_hashes import mixed
from ledgerlens.llm.tables import add_columns

WORD = regex.compile(r"\p{L}+")
BUCKETS = 1 << 16
#: First code points of scripts; each reaches to the next one.
SCRIPT_STARTS = {
    "Latin": 0x0000, "Greek": 0x0370, "Cyrillic": 0x0400, "Armenian": 0x0530, "Hebrew": 0x0590, "Arabic": 0x0600,
    "Indic": 0x0900, "Thai": 0x0E00, "Other Asian": 0x0E80, "Latin additions": 0x1E00, "Greek additions": 0x1F00,
    "Kana": 0x3040, "Han": 0x3400, "Hangul": 0xAC00, "Rest": 0xD7B0}
_STARTS = np.array(list(SCRIPT_STARTS.values()))
#: A language uses a script if this share of its training words does.
SCRIPT_SHARE = 0.01
CACHED_WORDS = 200_000
SPANS = "array<struct<start:int,end:int,lang:string>>"


def _grams(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, bucket) of every sequence of 1 to 4 letters, word ends included, and each word's script."""
    codes = np.frombuffer(f"\0{'\0'.join(words)}\0".encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    ends = codes == 0
    word = np.cumsum(ends) - 1
    owners, buckets, run = [], [], np.zeros(len(codes), np.uint64)
    for n in range(1, 5):
        size = len(codes) - n + 1
        if size <= 0:
            break
        run = mixed(run[:size] + codes[n - 1:] + np.uint64(n))
        inside = ~ends[:size] if n == 1 else np.ones(size, bool)
        for k in range(1, n - 1):
            inside &= ~ends[k:k + size]
        inside &= word[:size] < len(words)
        owners.append(word[:size][inside])
        buckets.append((run[inside] % np.uint64(BUCKETS)).astype(np.int64))
    first = codes[np.flatnonzero(ends)[:-1] + 1]
    return np.concatenate(owners), np.concatenate(buckets), np.searchsorted(_STARTS, first, "right") - 1


@dataclass
class LanguageModel:
    """Log probabilities by letter sequence and language, and the scripts in use."""

    languages: list[str]
    weights: np.ndarray
    scripts: np.ndarray
    switch_penalty: float = 30.0
    _known: dict[str, int] = field(default_factory=dict, repr=False)
    _rows: np.ndarray | None = field(default=None, repr=False)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """One row of scores per word, computed once for words seen before."""
        places = list(map(self._known.get, words))
        if self._rows is None or None in places:
            new = [w for w in dict.fromkeys(words) if w not in self._known]
            if self._rows is None or len(self._known) + len(new) > CACHED_WORDS:
                new, self._known = list(dict.fromkeys(words)), {}
                self._rows = np.empty((max(CACHED_WORDS, len(new)), len(self.languages)))
            owner, bucket, script = _grams(new)
            weights = self.weights.take(bucket, axis=0)
            scores = np.stack([np.bincount(owner, column, len(new)) for column in weights.T], axis=1)
            usable = self.scripts[script]
            scores[~usable & usable.any(axis=1)[:, None]] -= 1e6
            first = len(self._known)
            self._rows[first:first + len(new)] = scores
            self._known.update(zip(new, range(first, first + len(new))))
            places = list(map(self._known.get, words))
        return self._rows.take(places, axis=0)

    def labels(self, scores: np.ndarray) -> np.ndarray:
        """The best language of each word when every change costs the penalty (Viterbi).

        While one language leads, any other lags by a walk that never starts further back
        than the penalty, as a change from the leader is always open. Running sums give
        that walk for many words at once, up to the word where another language leads.
        """
        penalty, words = self.switch_penalty, len(scores)
        # Where the stretch of each language that reaches a word began, and who led there.
        began, leaders = np.zeros(scores.shape, np.int64), np.empty(words, np.int64)
        leader = leaders[0] = int(scores[0].argmax())
        lag, at, window = scores[0] - scores[0, leader], 1, 512
        while at < words:
            ahead = scores[at:at + window]
            sums = np.cumsum(ahead - ahead[:, [leader]], axis=0)
            before = np.vstack([np.zeros(len(lag)), sums[:-1]])
            lags = sums + np.maximum(lag, -penalty - np.minimum.accumulate(before, axis=0))
            overtaken = lags.max(axis=1) > 0
            size = int(overtaken.argmax()) + 1 if overtaken.any() else len(ahead)
            changed = np.vstack([lag, lags[:size - 1]]) < -penalty
            places = np.where(changed, np.arange(at, at + size)[:, None], began[at - 1])
            began[at:at + size] = np.maximum.accumulate(places, axis=0)
            leaders[at:at + size] = leader
            at += size
            lag = lags[size - 1]
            if overtaken.any():
                leader = leaders[at - 1] = int(lag.argmax())
                lag, window = lag - lag[leader], 64
            else:
                window = min(2 * window, 4096)
        chosen, end = np.empty(words, np.int64), words
        while end > 0:
            label = leaders[end - 1]
            start = began[end - 1, label]
            chosen[start:end], end = label, start
        return chosen

    def predict(self, text: str | None) -> tuple[str, float, list[dict]]:
        """(main language, its share of the letters, spans); ``und`` without letters or languages."""
        words = WORD.findall((text or "").lower())
        if not words:
            return "und", 0.0, []
        if not self.languages:
            return "und", 0.0, [{"start": 0, "end": len(text), "lang": "und"}]
        labels = self.labels(self.word_scores(words))
        sizes = np.bincount(labels, list(map(len, words)), len(self.languages))
        main = int(sizes.argmax())
        changes = (np.flatnonzero(labels[1:] != labels[:-1]) + 1).tolist()
        starts = [0]
        if changes:
            places = [m.start() for m in WORD.finditer(text)]
            # Lower-casing splits a word in rare cases; its parts then share the last place.
            starts += [places[min(i, len(places) - 1)] for i in changes]
        spans = [{"start": a, "end": b, "lang": self.languages[labels[i]]}
                 for a, b, i in zip(starts, [*starts[1:], len(text)], [0, *changes])]
        return self.languages[main], float(sizes[main] / sizes.sum()), spans


def train_language_model(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text",
                         max_documents: int = 20_000) -> LanguageModel:
    """Learn from the texts that have a language.

    About ``max_documents`` of them are used, chosen by a hash of the text. What reaches
    Spark's driver is a table of counts with at most 65,551 rows per language.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()) \
                   .select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    share = min(1.0, max_documents / max(1, rows.count()))
    rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))

    def count(batches):
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            texts = batch.column(1)
            for lang in set(langs):
                sums = np.zeros(BUCKETS + len(_STARTS), np.int64)
                for i in np.flatnonzero(langs == lang).tolist():
                    if words := WORD.findall(texts[i].as_py().lower()):
                        _, bucket, script = _grams(words)
                        sums += np.bincount(np.concatenate([bucket, BUCKETS + script]), minlength=len(sums))
                at = np.flatnonzero(sums)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at),
                                                  pa.array(sums[at])], ["lang", "bucket", "n"])

    counts = rows.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    found = counts.toPandas()
    languages = sorted(found["lang"].unique())
    table = np.zeros((BUCKETS + len(_STARTS), len(languages)))
    table[found["bucket"], found["lang"].map({x: i for i, x in enumerate(languages)})] = found["n"]
    grams, scripts = table[:BUCKETS] + 0.5, table[BUCKETS:]
    weights = np.log(grams / grams.sum(axis=0)) if languages else grams
    return LanguageModel(languages, weights, scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1))


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_spans``, from the text alone.

    A text that is null or has no letters is ``und`` with score 0 and no spans. If the model
    knows no languages, every other text is ``und`` with score 0 and one span. Columns of
    these names are replaced. Repeated rows get equal results; an empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> list[pa.Array]:
        found = [shared.value.predict(t.as_py()) for t in texts]
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))
        return [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64()),
                pa.array([f[2] for f in found], kind)]

    return add_columns(docs, text_col, f"lang_pred string, lang_score double, lang_spans {SPANS}", predict)
