"""Pack tokenised documents into as few training sequences as possible.

Only the number of pieces of each length matters for the packing, and there are no more
lengths than tokens in a sequence. That small table goes to Spark's driver, which plans
whole groups of equal sequences at a time: pieces above a third of a sequence are matched
in pairs, and smaller ones go where they leave the least room. Every piece then finds its
place from its rank among the pieces of its length, which Spark computes in parallel.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.byte_bpe import BYTE_LETTERS, SPLIT_PATTERN
from ledgerlens.llm.tables import add_columns, saved

#: Pieces of one length that a task numbers at once.
RANKED_TOGETHER = 200_000


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Byte strings and ids of a byte-level BPE tokenizer file, special tokens left out."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["id"] for t in content["added_tokens"]}
    byte_of = {letter: b for b, letter in BYTE_LETTERS.items()}
    return {bytes(map(byte_of.get, piece)): i for piece, i in content["model"]["vocab"].items() if i not in special}


def token_pieces(docs: DataFrame, vocabulary: dict[bytes, int], sequence: int = 1024, end_id: int = 2,
                 text_col: str = "text") -> DataFrame:
    """Tokenise each text, add ``end_id`` and cut what is longer than a sequence.

    One row per piece: the columns of ``docs`` except the text, ``piece`` (from 0),
    ``start`` (ids before it), ``length`` and ``ids`` (little-endian unsigned 32-bit).
    Only the first piece is shorter than a sequence. A null or empty text is the end id
    alone. Strings of special tokens are ordinary text. Repeated rows each get their pieces,
    and an empty table gives none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def ids(texts: pa.Array) -> list[pa.Array]:
        encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=shared.value, special_tokens={})
        end = np.array([end_id], "<u4").tobytes()
        out = [np.array(encoding.encode_ordinary(t.as_py() or ""), "<u4").tobytes() + end for t in texts]
        return [pa.array(out, pa.binary())]

    tokens = add_columns(docs, text_col, "ids binary", ids)
    size = F.floor(F.octet_length("ids") / 4)
    others = [c for c in docs.columns if c.lower() not in (text_col.lower(), "ids", "piece", "start", "length")]
    cut = tokens.select(*others, "ids", F.explode(F.sequence(F.lit(0), F.ceil(size / sequence).cast("int") - 1)).alias("piece"))
    first = (size - 1) % sequence + 1
    start = F.when(F.col("piece") == 0, 0).otherwise(first + (F.col("piece") - 1) * sequence).cast("long")
    length = F.when(F.col("piece") == 0, first).otherwise(sequence).cast("long")
    return cut.select(*others, "piece", start.alias("start"), length.alias("length"),
                      F.substring("ids", (start * 4 + 1).cast("int"), (length * 4).cast("int")).alias("ids"))


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, pieces, first sequence, offset) for all pieces of each length.

    A step puts one piece into each of as many sequences in a row, all filled alike.
    """
    left, used, steps, sequences = dict(counts), dict.fromkeys(counts, 0), [], 0
    gaps: list[tuple[int, int, int]] = []  # (room, first sequence, sequences), in order

    def place(length: int, n: int, first: int, room: int) -> None:
        steps.append((length, used[length], n, first, capacity - room))
        used[length] += n
        left[length] -= n

    large = sorted(x for x in left if 3 * x > capacity)
    while large:
        longest = large[-1]
        if not left[longest]:
            large.pop()
            continue
        at = bisect_left(large, capacity - longest + 1) - 1
        while at >= 0 and not left[large[at]]:
            large.pop(at)
            at -= 1
        partner = large[at] if at >= 0 else None
        n = left[longest] if partner is None else min(left[longest], left[partner])
        if partner == longest:
            n = left[longest] // 2
            partner = partner if n else None
            n = n or 1
        place(longest, n, sequences, capacity)
        if partner is not None:
            place(partner, n, sequences, capacity - longest)
        insort(gaps, (capacity - longest - (partner or 0), sequences, n))
        sequences += n
    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(gaps, (length,))
            if at == len(gaps):
                new = -(-left[length] // (capacity // length))
                gaps.append((capacity, sequences, new))
                sequences += new
            room, first, many = gaps.pop(at)
            # As many pieces as fit side by side go into each sequence before the next one.
            each = min(room // length, max(1, left[length] // many))
            n = min(many, left[length])
            for k in range(each):
                place(length, n, first, room - k * length)
            insort(gaps, (room - each * length, first, n))
            if n < many:
                insort(gaps, (room, first + n, many - n))
    return steps


def pack_pieces(pieces: DataFrame, sequence: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (place in the sequence) to rows with a ``length``.

    Lengths lie between 1 and ``sequence``. ``pieces`` should be a stored table, as it is
    read more than once. Repeated rows are packed like any others.
    """
    totals = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    salts = 1 + max(totals.values(), default=0) // RANKED_TOGETHER
    names = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    rows = pieces.select(F.struct(*names).alias("record"), "length", F.monotonically_increasing_id().alias("row"))
    rows = rows.withColumn("salt", F.pmod(F.xxhash64("row"), F.lit(salts)))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("length", "salt").agg(F.count(F.lit(1)).alias("n"))
                  .select("length", "salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ranked")))
    own = F.row_number().over(Window.partitionBy("length", "salt").orderBy("row")) - 1
    ranked = (rows.withColumn("own", own).join(starts, ["length", "salt"])
                  .select("record", "length", (F.col("ranked") + F.col("own")).alias("rank")))
    steps = pieces.sparkSession.createDataFrame(
        plan_sequences(totals, sequence), "length long, from long, n long, first long, offset long")
    # The plan has a few rows per length, however many pieces there are.
    placed = ranked.join(F.broadcast(steps.withColumnRenamed("length", "size")),
                         (F.col("length") == F.col("size")) & (F.col("rank") >= F.col("from"))
                         & (F.col("rank") < F.col("from") + F.col("n")))
    return placed.select("record.*", (F.col("first") + F.col("rank") - F.col("from")).alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, sequence: int = 1024, end_id: int = 2,
                   keep_ids: bool = True) -> DataFrame:
    """Tokenise documents and pack them; see ``token_pieces`` and ``pack_pieces``.

    The tokenizer defaults to ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR. Adds
    ``ids_crc32``; with ``keep_ids`` the ids themselves are returned too.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = token_pieces(docs, read_vocabulary(path), sequence, end_id).withColumn("ids_crc32", F.crc32("ids"))
    return pack_pieces(saved(pieces if keep_ids else pieces.drop("ids"), "token-pieces"), sequence)
