"""Reading inputs and keeping intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.session import new_work_dir
from ledgerlens.sources.tables import table_path


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with the value computed once per row.

    A column used inside a function over array items would be computed again for every
    item once a later filter is pushed below the projection that names it.
    """
    return F.transform(F.array(value), body)[0]


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    Later steps read fixed rows from shared storage, so a lost executor repeats
    only its own tasks, and plans see the table's true size.
    """
    spark, path = df.sparkSession, new_work_dir(df.sparkSession, label)
    # Shuffle files are of no use once the table is written, so they leave the disk at once.
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(setting, before)
    return spark.read.schema(df.schema).parquet(path)


def bound_batches(spark: SparkSession) -> None:
    """Send texts to Python in batches of a few megabytes, unless the session sets a size.

    By default a batch holds 10,000 rows, however long; each task keeps several copies of
    a batch. The setting stays in the session, as Spark reads it when a job starts.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, "4m")


def add_columns(df: DataFrame, source: str, schema: str, values: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """Add the columns of ``schema``, computed from one column in Arrow batches.

    Columns of ``df`` with the same names are replaced.
    """
    bound_batches(df.sparkSession)
    added = T.StructType.fromDDL(schema)
    names = {f.name.lower() for f in added}
    kept = df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in names],
                     F.col(source).alias("_source"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [*batch.columns[:-1], *values(batch.column(batch.num_columns - 1))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], *added.names])

    return kept.mapInArrow(run, T.StructType([*kept.schema[:-1], *added]))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches that come sorted by ``key`` so that no key spans two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        last = keys[-1]
        if held and held[-1].column(key)[-1] != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        if keys[0] != last:
            start = batch.num_rows - 1
            low = 0
            while low < start:
                middle = (low + start) // 2
                if keys[middle] == last:
                    start = middle
                else:
                    low = middle + 1
            yield pa.Table.from_batches([*held, batch.slice(0, start)])
            held, batch = [], batch.slice(start)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)
