"""The current ledger kept as an upserted table, one entry per publisher-month.

Each arriving batch of files is reduced to the highest version per
publisher-month (of equal versions, the greatest file id); a publisher-month is
replaced only when that file comes after the one the table holds, so an older
delivery arriving late never replaces a newer one. Storage is append-only: a batch writes the lines of the
publisher-months it replaces to a fresh attempt folder, in files whose number
follows the batch's size and not how many publishers it has, and then a new snapshot of the version table (one row
per publisher-month: version, file and the attempt holding its lines). Readers take
from each publisher-month only the attempt its current version names, so
superseded lines, lines of a header-only replacement's predecessor and
attempts a stopped batch left behind are never returned, and nothing is
overwritten or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.publishing import current_files, utc_date
from ledgerlens.sources.writers import stage

KEYS = ("publisher_id", "period_month")
VERSIONS_SCHEMA = "publisher_id bigint, period_month date, version int, file_id bigint, attempt string"


class CurrentLedger:
    """An upserted current ledger at ``path``; reopening the same path resumes it.

    ``partition_by`` names columns with few values by which readers pick lines.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: tuple[str, ...] = ()):
        self.spark = spark
        self.partition_by = partition_by
        self.winners_path = f"{path.rstrip('/')}/winners"
        self.lines_path = f"{path.rstrip('/')}/lines"
        self.versions_root = f"{path.rstrip('/')}/versions"
        self.snapshot = self._latest_snapshot()
        # Attempts that any snapshot names; those that stopped before theirs are not among them.
        # One id per applied batch is all that is gathered on the driver.
        self.attempts = set() if self.snapshot is None else {
            r[0] for r in spark.read.schema(VERSIONS_SCHEMA).parquet(self.versions_root).select("attempt").distinct().collect()}

    def _latest_snapshot(self) -> str | None:
        """The newest committed snapshot of versions on storage.

        Snapshot names are a zero-padded sequence number and a random suffix,
        so the newest sorts last and a folder a stopped write left half done
        (it holds no committed rows) is never taken or reused.
        """
        try:
            snaps = (self.spark.read.schema(VERSIONS_SCHEMA + ", snapshot string")
                     .parquet(self.versions_root))
            return snaps.agg(F.max("snapshot")).first()[0]
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return None
            raise

    def versions(self, snapshot: str | None = None) -> DataFrame:
        """The file applied to each publisher-month, now or as of an earlier snapshot."""
        snapshot = snapshot or self.snapshot
        if snapshot is None:
            return self.spark.createDataFrame([], VERSIONS_SCHEMA)
        return self.spark.read.schema(VERSIONS_SCHEMA).parquet(f"{self.versions_root}/snapshot={snapshot}")

    def apply(self, files: DataFrame, lines: DataFrame) -> None:
        """Upsert one batch of delivered files (manifest rows) and their lines."""
        attempt = uuid.uuid4().hex
        known = self.versions()
        held = known.select(*KEYS, F.struct("version", "file_id").alias("held"))
        winners = (current_files(files).select(*KEYS, "version", "file_id", "file_path").join(held, list(KEYS), "left")
                                       .where(F.col("held").isNull() | (F.struct("version", "file_id") > F.col("held")))
                                       .drop("held"))
        # Once stored, its size is known, so that Spark can send a small one to the lines instead of shuffling them.
        winners = stage(winners, f"{self.winners_path}/attempt={attempt}")
        new_lines = (winners.select(F.col("file_path").alias("source_file"), *KEYS, "version")
                            .join(lines, "source_file"))
        self._write(new_lines, attempt)
        self._commit(known, winners.select(*KEYS, "version", "file_id", F.lit(attempt).alias("attempt")), attempt)

    def _write(self, rows: DataFrame, attempt: str) -> None:
        rows.write.mode("errorifexists").partitionBy(*self.partition_by).parquet(f"{self.lines_path}/attempt={attempt}")

    def _commit(self, known: DataFrame, replaced: DataFrame, attempt: str) -> None:
        """Let the versions in ``replaced``, stored by ``attempt``, take the place of known ones."""
        merged = known.join(replaced.select(*KEYS), list(KEYS), "left_anti").unionByName(replaced)
        number = 1 if self.snapshot is None else int(self.snapshot.split("-")[0]) + 1
        name = f"{number:012d}-{attempt[:8]}"
        # One file, which appears whole or not at all: a stop never leaves half a snapshot.
        merged.repartition(1).write.mode("errorifexists").parquet(f"{self.versions_root}/snapshot={name}")
        self.snapshot = name
        self.attempts.add(attempt)

    def stored(self, line_schema: str) -> DataFrame:
        """All stored lines of the attempts this table has used, superseded ones included."""
        schema = f"{line_schema}, version int, publisher_id bigint, period_month date, attempt string"
        if not self.attempts:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema).option("basePath", self.lines_path)
                    .parquet(*[f"{self.lines_path}/attempt={a}" for a in sorted(self.attempts)]))

    def table(self, line_schema: str) -> DataFrame:
        """Lines of the current version of every publisher-month."""
        known = self.versions().select(*KEYS, "attempt")
        return self.stored(line_schema).join(known, [*KEYS, "attempt"], "left_semi").drop("attempt")


def deliveries(files: DataFrame, lines: DataFrame, path: str) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Replay delivered files in batches, one per calendar month (UTC) of their arrival, oldest first.

    Lines are dealt to their batches once, in a table at ``path``, so that a batch reads
    only its own. Only the months of arrival reach the driver.
    """
    spark, arrival = files.sparkSession, F.trunc(utc_date("received_at"), "month")
    dated = files.select(F.col("file_path").alias("source_file"), arrival.alias("arrival"))
    lines.join(dated, "source_file").hint("rebalance", "arrival").write.partitionBy("arrival").parquet(path)
    dealt = spark.read.schema(f"{lines.schema.toDDL()}, arrival date").parquet(path)
    for (month,) in files.select(arrival.alias("arrival")).distinct().orderBy("arrival").collect():
        yield files.where(arrival == F.lit(month)), dealt.where(F.col("arrival") == F.lit(month)).drop("arrival")
