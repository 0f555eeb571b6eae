"""Stored monthly figures per publisher, corrected as revised files arrive.

The figures rest on a stored current ledger of typed lines. After a batch, the publishers
and payment months touched by replaced or new lines are counted again from that ledger;
all other figures stay as they are. A line that a revision drops therefore leaves the
figures of its month, whichever file had brought it, and a line that also stands in
another current file of the publisher still counts once.

Figures are written as one snapshot per state of the ledger and name that state. A run
that stopped after changing the ledger is made up for by the next refresh, which compares
the two states, so no file is missed or counted twice.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.cleaning import TYPED_COLUMNS, standardize
from ledgerlens.operators.current import KEYS, CurrentLedger
from ledgerlens.sources.writers import stage

FIGURES_SCHEMA = "publisher_id bigint, payment_month date, lines bigint, suppliers bigint, spend decimal(28,2)"
MONTH = ("publisher_id", "payment_month")
TYPED_SCHEMA = ("source_file string, payment_date date, payment_month date, supplier string, expense_type string, "
                "expense_area string, supplier_type string, supplier_post_code string, amount decimal(18,2), "
                "transaction_number string, description string")


def monthly_figures(lines: DataFrame) -> DataFrame:
    """Lines, suppliers and spend per publisher and payment month (NULL is a month of its own).

    A line is a distinct combination of publisher and ten typed values.
    """
    # Dealt by supplier, so that finding repeats and counting need no further shuffle of lines.
    per_supplier = (lines.select("publisher_id", *TYPED_COLUMNS).repartition(*MONTH, "supplier").distinct()
                         .groupBy(*MONTH, "supplier").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")))
    return per_supplier.groupBy(*MONTH).agg(F.sum("n").alias("lines"), F.count("supplier").alias("suppliers"),
                                            F.sum("s").cast("decimal(28,2)").alias("spend"))


def _among(df: DataFrame, months: DataFrame, how: str) -> DataFrame:
    """Rows of ``df`` whose publisher and month are (left_semi) or aren't (left_anti) in ``months``."""
    m = months.toDF("_publisher", "_month")
    return df.join(m, (df["publisher_id"] == m["_publisher"]) & df["payment_month"].eqNullSafe(m["_month"]), how)


class MonthlyFigures:
    """Monthly figures kept at ``path``; reopening the same path resumes them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.ledger = CurrentLedger(spark, f"{path.rstrip('/')}/ledger", partition_by=("payment_month",))
        self.root = f"{path.rstrip('/')}/figures"
        self.changes = f"{path.rstrip('/')}/changes"
        self._state, self._name = self._latest()

    def _latest(self) -> tuple[str | None, str | None]:
        """The ledger snapshot that the newest stored figures describe, and the figures' name."""
        try:
            names = self.spark.read.schema(FIGURES_SCHEMA + ", state string, name string").parquet(self.root)
            return names.agg(F.max(F.struct("state", "name")).alias("last")).select("last.*").first()
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return None, None
            raise

    def table(self) -> DataFrame:
        """The stored figures."""
        if self._state is None:
            return self.spark.createDataFrame([], FIGURES_SCHEMA)
        return self.spark.read.schema(FIGURES_SCHEMA).parquet(f"{self.root}/state={self._state}/name={self._name}")

    def apply(self, files: DataFrame, lines: DataFrame) -> None:
        """Take in one batch of delivered files and their raw lines, and store the figures."""
        self.ledger.apply(files, standardize(lines, keep=("source_file",)))
        self.refresh()

    def refresh(self) -> None:
        """Bring the stored figures up to the stored ledger."""
        now = self.ledger.snapshot
        if now is None or now == self._state:
            return
        # Earlier states are named only by figures of this or an earlier run, so they are never gone.
        before = (self.ledger.versions(self._state) if self._state else self.ledger.versions().limit(0)).select(*KEYS, "attempt")
        after = self.ledger.versions().select(*KEYS, "attempt")
        states = (after.withColumn("now", F.lit(1)).unionByName(before.withColumn("now", F.lit(-1)))
                       .groupBy(*KEYS, "attempt").agg(F.max("now").alias("now"), F.count(F.lit(1)).alias("states")))
        # Small tables are stored first: their size is then known, and lines needn't be shuffled to meet them.
        name = uuid.uuid4().hex
        changed = stage(states.where("states = 1").select(*KEYS, "attempt"), f"{self.changes}/{name}/files")
        stored = self.ledger.stored(TYPED_SCHEMA)
        touched = stage(stored.join(changed, [*KEYS, "attempt"], "left_semi").select(*MONTH).distinct(), f"{self.changes}/{name}/months")
        # Only the folders of these payment months are read; a calendar's months are all that reaches the driver.
        months = [m for m, in touched.select("payment_month").distinct().collect()]
        chosen = F.col("payment_month").isin([m for m in months if m is not None])
        lines = stored.where(chosen | F.col("payment_month").isNull() if None in months else chosen)
        figures = (_among(self.table(), touched, "left_anti")
                   .unionByName(monthly_figures(_among(lines.join(after, [*KEYS, "attempt"], "left_semi"), touched, "left_semi"))))
        # One row per publisher and month fits one file, which appears whole or not at all.
        figures.repartition(1).write.parquet(f"{self.root}/state={now}/name={name}")
        self._state, self._name = now, name
