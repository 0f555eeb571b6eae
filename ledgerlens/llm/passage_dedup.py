"""Remove byte passages that occur earlier in the corpus.

Texts are parsed into overlapping phrases: a rolling hash runs over each text, and all
windows of the passage length that have the same least hash, the trigger, form a phrase.
Equal windows have equal triggers wherever they occur, so texts that repeat parse into
repeated phrases. The corpus becomes a dictionary of distinct phrases and a parse that
says where each occurs.

The parse is sorted by trigger and phrase. A phrase that occurred before is repeated as a
whole. Only dictionary phrases that share a trigger with another one can share a part:
their suffixes are brought into order by the hash of their first window, which puts equal
windows side by side, first occurrence first. No step compares pairs, and a task reads its
sorted rows as a stream.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.byte_hashes import range_hashes, running_hash, text_chunks
from ledgerlens.llm.tables import add_columns, saved


def _windows_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max)
    padded[:len(values)] = values
    rows = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:len(values) - width + 1], ahead[width - 1:len(values)])


def _phrases(docs: DataFrame, length: int) -> DataFrame:
    """(trigger, phrase, id, start, n): n windows from start on; phrase is its text's hash."""
    gram = length // 3

    def parse(batches):
        for batch in batches:
            ids, found = batch.column(0).to_numpy(), []
            for row, data, offsets in text_chunks(batch.column(1)):
                if len(data) < length:
                    continue
                sums, at = running_hash(data), np.arange(len(data) - gram + 1)
                grams = range_hashes(sums, at, at + gram)
                least = _windows_least(grams, length - gram + 1)
                owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(least)]
                whole = np.flatnonzero(np.arange(len(least)) + length <= offsets[owner + 1])
                if not len(whole):
                    continue
                trigger, owner = least[whole], owner[whole]
                # A trigger that comes again starts a phrase, so windows of one phrase differ.
                enters = grams[whole + length - gram] == trigger
                first = np.flatnonzero(np.r_[True, (trigger[1:] != trigger[:-1]) | (owner[1:] != owner[:-1]) | enters[1:]])
                n = np.diff(np.r_[first, len(whole)])
                start = whole[first]
                phrase = range_hashes(sums, start, start + n + length - 1)
                found.append((trigger[first].view(np.int64), phrase.view(np.int64), ids[row + owner[first]],
                              start - offsets[owner[first]], n))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)],
                                                 ["trigger", "phrase", "id", "start", "n"])

    return docs.mapInArrow(parse, "trigger long, phrase long, id long, start long, n long")


def _repeats(phrases: DataFrame) -> DataFrame:
    """(id, start, n, seen) of phrases seen before, and of first ones that share their trigger."""
    def scan(batches):
        held, shares = None, False
        for batch in batches:
            rows = np.stack([c.to_numpy() for c in batch.columns])
            if not rows.shape[1]:
                continue
            if held is not None:
                rows = np.hstack([held, rows])
            same = rows[0, 1:] == rows[0, :-1]
            again = np.r_[False, same & (rows[1, 1:] == rows[1, :-1])]
            first = np.flatnonzero(~again)
            alike = rows[0, first[1:]] == rows[0, first[:-1]]
            shared = np.r_[shares, alike] | np.r_[alike, False]
            # The last new phrase waits: the next batch may go on with its trigger.
            held, shares = rows[:, first[-1:]], bool(shared[-1])
            ready = first[:-1][shared[:-1]]
            out = np.hstack([rows[2:, again], rows[2:, ready]])
            seen = np.arange(out.shape[1]) < again.sum()
            yield pa.RecordBatch.from_arrays([*map(pa.array, out), pa.array(seen)], ["id", "start", "n", "seen"])
        if shares:
            yield pa.RecordBatch.from_arrays([*map(pa.array, held[2:]), pa.array([False])], ["id", "start", "n", "seen"])

    return (phrases.repartition("trigger").sortWithinPartitions("trigger", "phrase", "id", "start")
                   .mapInArrow(scan, "id long, start long, n long, seen boolean"))


def _shared_windows(docs: DataFrame, phrases: DataFrame, length: int) -> DataFrame:
    """(id, start, n): windows of the given phrases that occurred before."""
    ranges = phrases.groupBy("id").agg(F.collect_list("start").alias("starts"), F.collect_list("n").alias("ns"))

    def windows(batches):
        for batch in batches:
            ids, starts, ns = batch.column(0).to_numpy(), batch.column(2), batch.column(3)
            for row, data, offsets in text_chunks(batch.column(1)):
                sums, out = running_hash(data), []
                for k in range(len(offsets) - 1):
                    start, n = (x[row + k].values.to_numpy() for x in (starts, ns))
                    at = np.repeat(start - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())
                    out.append((range_hashes(sums, offsets[k] + at, offsets[k] + at + length).view(np.int64),
                                np.full(len(at), ids[row + k]), at))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["window", "id", "start"])

    def later(batches):
        last = None
        for batch in batches:
            window = batch.column(0).to_numpy()
            if len(window):
                again = np.r_[window[0] == last, window[1:] == window[:-1]].astype(bool)
                last = window[-1]
                yield pa.RecordBatch.from_arrays([pa.array(c.to_numpy()[again]) for c in batch.columns[1:]], ["id", "start"])

    suffixes = docs.join(ranges, "id").select("id", "text", "starts", "ns") \
                   .mapInArrow(windows, "window long, id long, start long")
    return (suffixes.repartition("window").sortWithinPartitions("window", "id", "start")
                    .mapInArrow(later, "id long, start long").withColumn("n", F.lit(1).cast("long")))


def drop_repeated_passages(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts earlier.

    Earlier means in a document of smaller id, or before in the same one. Overlapping
    occurrences count, and strings are judged on the text as given. Adds ``kept`` (the
    remaining bytes), ``n_bytes`` (before), ``n_removed`` and ``n_spans`` (removed runs);
    columns of these names are replaced. A null text counts as empty. Rows without an id
    keep their text. Ids are unique; of full copies of a row, all are cut alike.
    Strings are compared by 64-bit hashes.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    repeats = saved(_repeats(_phrases(texts, length)), "passages")
    partly = saved(_shared_windows(texts, repeats.where("NOT seen"), length), "passage-parts")
    cuts = (repeats.where("seen").select("id", "start", "n").unionByName(partly)
                   .groupBy("id").agg(F.collect_list(F.struct("start", "n")).alias("cuts")))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("record"),
                       F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    joined = rows.join(cuts, "id", "left").select("record", F.struct("text", "cuts").alias("cut"))

    def remaining(pairs: pa.Array) -> list[pa.Array]:
        texts, cuts = pairs.field("text"), pairs.field("cuts")
        kept, counts = [], []
        for text, cut in zip(texts, cuts):
            data = (text.as_py() or "").encode()
            removed = spans = 0
            if cut.is_valid:
                start, n = (cut.values.field(k).to_numpy() for k in (0, 1))
                change = np.bincount(start, minlength=len(data) + 1) - np.bincount(start + n + length - 1, minlength=len(data) + 1)
                covered = np.cumsum(change)[:-1] > 0
                removed, spans = int(covered.sum()), int(covered[0]) + int((covered[1:] & ~covered[:-1]).sum())
                data, before = np.frombuffer(data, np.uint8)[~covered].tobytes(), len(data)
            else:
                before = len(data)
            kept.append(data)
            counts.append((before, removed, spans))
        return [pa.array(kept, pa.binary()), *(pa.array([c[k] for c in counts], pa.int64()) for k in range(3))]

    added = ("kept", "n_bytes", "n_removed", "n_spans")
    out = add_columns(joined, "cut", "kept binary, n_bytes long, n_removed long, n_spans long", remaining)
    return out.select(*[F.col(f"record.`{c}`") for c in docs.columns if c.lower() not in added], *added)
