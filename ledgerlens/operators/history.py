"""The history of the ledger: from when until when each published line stood."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.cleaning import TYPED_COLUMNS
from ledgerlens.operators.current import KEYS, CurrentLedger

LINE = (*KEYS, *TYPED_COLUMNS)


def successive_files(files: DataFrame) -> DataFrame:
    """The files that became current on arrival, each with ``nth`` (from 1) in its publisher-month and ``until``.

    An older version that arrives after a newer one never counts. Of files received at the same
    moment, only the last one in order does. ``until`` is NULL for the file that still stands.
    """
    rank = F.struct("version", "file_id")
    arrivals = Window.partitionBy(*KEYS).orderBy("received_at")
    at_once = files.groupBy(*KEYS, "received_at").agg(F.max_by(F.struct("version", "file_id", "file_path"), rank).alias("file"))
    newest = F.max(F.struct("file.version", "file.file_id")).over(arrivals.rowsBetween(Window.unboundedPreceding, -1))
    risen = at_once.withColumn("newest", newest).where(
        F.col("newest").isNull() | (F.struct("file.version", "file.file_id") > F.col("newest")))
    return risen.select(*KEYS, "file.*", "received_at", F.row_number().over(arrivals).alias("nth"),
                        F.lead("received_at").over(arrivals).alias("until"))


def joined_spans(held: DataFrame) -> DataFrame:
    """One row per line and unbroken run of files holding it; ``held`` has a line's columns, nth, received_at and until.

    Repeated lines of a file count once. A line meets one row per version of its
    publisher-month, so groups stay small whatever the size of a file.
    """
    once = held.groupBy(*LINE, "nth").agg(F.min("received_at").alias("received_at"), F.max("until").alias("until"))
    # Files in a row keep the same distance to their place among those that hold the line.
    run = F.col("nth") - F.row_number().over(Window.partitionBy(*LINE).orderBy("nth"))
    return once.withColumn("run", run).groupBy(*LINE, "run").agg(
        F.min("received_at").alias("valid_from"), F.max_by("until", "nth").alias("valid_to")).drop("run")


class LedgerHistory(CurrentLedger):
    """A stored history at ``path``, extended as files arrive; reopening the same path resumes it.

    A batch writes anew only the publisher-months for which it brings a newer file: their
    closed spans as they are, and those still open as if they came from one file before
    the new ones. Batches come in the order of their arrival.
    """

    SPANS = ", ".join(f"{c} {'date' if c.startswith('payment_') else 'decimal(18,2)' if c == 'amount' else 'string'}"
                      for c in TYPED_COLUMNS) + ", valid_from timestamp, valid_to timestamp"

    def apply(self, files: DataFrame, lines: DataFrame) -> None:
        """Extend the history by delivered files and their typed lines (with ``source_file``)."""
        attempt, known = uuid.uuid4().hex, self.versions()
        before = known.select(*KEYS, F.struct("version", "file_id").alias("before"))
        newer = files.join(before, list(KEYS), "left").where(
            F.col("before").isNull() | (F.struct("version", "file_id") > F.col("before"))).drop("before")
        new = successive_files(newer)
        delivered = new.select(*KEYS, F.col("file_path").alias("source_file"), "nth", "received_at", "until") \
                       .join(lines, "source_file").select(*LINE, "nth", "received_at", "until")
        stored = self.history().join(new.where("nth = 1").select(*KEYS, F.col("received_at").alias("next")), list(KEYS))
        still_open = stored.where("valid_to IS NULL").select(
            *LINE, F.lit(0).alias("nth"), F.col("valid_from").alias("received_at"), F.col("next").alias("until"))
        spans = joined_spans(delivered.unionByName(still_open)).unionByName(stored.where("valid_to IS NOT NULL").drop("next"))
        self._write(spans, attempt)
        self._commit(known, new.where("until IS NULL").select(*KEYS, "version", "file_id", F.lit(attempt).alias("attempt")), attempt)

    def history(self) -> DataFrame:
        """All spans: a line's columns, ``valid_from`` (included) and ``valid_to`` (excluded, NULL while it stands)."""
        return self.table(self.SPANS).select(*LINE, "valid_from", "valid_to")
