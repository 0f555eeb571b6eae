"""Outputs that a rerun replaces without touching the files of earlier runs."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


class Runs:
    """The runs of a job under ``target``, each in a folder of its own; the last finished one counts.

    A run is named in a small table once all its files are written, so readers never see
    half a run, and a stopped one is never seen. Folders of earlier runs may be deleted by
    whoever owns the target.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.spark, self.target = spark, target.rstrip("/")
        try:
            runs = spark.read.schema("number bigint, run string").parquet(f"{self.target}/runs")
            self._number, self._run = runs.agg(F.max(F.struct("number", "run")).alias("last")).select("last.*").first()
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            self._number, self._run = 0, None

    @property
    def last(self) -> str | None:
        """The folder of the last finished run."""
        return self._run and f"{self.target}/{self._run}"

    def new(self) -> str:
        """A fresh folder for the next run."""
        return f"{self.target}/{uuid.uuid4().hex}"

    def finish(self, folder: str) -> None:
        """Let the run in ``folder`` take the place of the last one."""
        number, run = (self._number or 0) + 1, folder.rsplit("/", 1)[1]
        row = self.spark.range(1).select(F.lit(number).cast("bigint").alias("number"), F.lit(run).alias("run"))
        row.coalesce(1).write.mode("append").parquet(f"{self.target}/runs")
        self._number, self._run = number, run
