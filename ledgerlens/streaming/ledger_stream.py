"""Streaming versions of ingest, monthly spend, supplier totals, de-duplication
and quarantine.

Every job reads new Parquet files of raw lines as they land, keeps progress
and state in a checkpoint folder on shared storage, and writes to sinks that
make each micro-batch idempotent without overwriting anything: the file
sink's own commit log, or, for batch-wise sinks, a new attempt folder under
the batch id, of which readers take one committed attempt per batch (a
replayed batch holds the same rows). A stop at any point and a restart from
the same checkpoint therefore neither lose nor repeat a row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators.cleaning import TYPED_COLUMNS, typed_columns, with_fault_reason


def line_stream(spark: SparkSession, source: str, schema,
                max_files_per_trigger: int | None = None,
                file_glob: str | None = None) -> DataFrame:
    """Raw ledger lines from Parquet files landing in the folder ``source``.

    ``file_glob`` limits the stream to matching file names, for a folder that
    holds other tables too.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source)


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """(folder, file glob) to stream a Parquet table stored as a folder or one file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return path, None
    return str(hpath.getParent()), hpath.getName()


def finish(query: StreamingQuery) -> None:
    """Wait for a query to stop and raise its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_lines(stream: DataFrame, sink: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Append every streamed line to a Parquet table, exactly once.

    The file sink records each batch's files in its commit log, and readers of
    the sink folder see only committed batches.
    """
    q = (stream.writeStream.format("parquet").option("path", sink)
               .option("checkpointLocation", checkpoint).outputMode("append"))
    q = q.trigger(availableNow=True) if available_now else q
    return q.start()


COMMITS_SCHEMA = "batch_id bigint, attempt string"


def _write_batch(path: str):
    """A foreachBatch writer that puts each batch attempt in a new folder."""
    def write(df: DataFrame, batch_id: int) -> None:
        write_attempt(df, path, batch_id)
    return write


def write_attempt(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one attempt of a batch, then record it as complete.

    The record is a single file written last, so an attempt that a stop left half
    visible has none and is never read.
    """
    attempt = uuid.uuid4().hex
    df.write.mode("errorifexists").parquet(f"{path}/batch_id={batch_id}/attempt={attempt}")
    (df.sparkSession.createDataFrame([(batch_id, attempt)], COMMITS_SCHEMA).coalesce(1)
       .write.mode("append").parquet(f"{path.rstrip('/')}-commits"))


def committed_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of a batch-wise sink, one committed attempt per batch, with ``batch_id``.

    Only attempts recorded as complete are read, and attempts of one batch hold
    the same rows, so the least attempt of each batch is taken.
    """
    rows = spark.read.schema(schema + ", batch_id bigint, attempt string").parquet(path)
    chosen = (spark.read.schema(COMMITS_SCHEMA).parquet(f"{path.rstrip('/')}-commits")
                  .groupBy("batch_id").agg(F.min("attempt").alias("attempt")))
    return rows.join(chosen, ["batch_id", "attempt"], "left_semi").drop("attempt")


def running_totals(stream: DataFrame, key: str, sink: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Lines and exact spend per ``key`` of the typed stream, kept up to date.

    A stateful aggregate in update mode: each batch emits only the keys it
    changed, so output per batch is bounded by the batch, not by all keys.
    No watermark is set, so late lines are never dropped; state holds one row
    per key.
    """
    typed = stream.select(*typed_columns())
    agg = typed.groupBy(key).agg(F.count(F.lit(1)).alias("lines"),
                                 F.sum("amount").cast("decimal(28,2)").alias("spend"))
    q = (agg.writeStream.outputMode("update").foreachBatch(_write_batch(sink))
            .option("checkpointLocation", checkpoint))
    q = q.trigger(availableNow=True) if available_now else q
    return q.start()


def latest_totals(spark: SparkSession, sink: str, key: str, schema: str) -> DataFrame:
    """The current value of every key: its row from the latest batch that updated it."""
    updates = committed_batches(spark, sink, schema)
    w = Window.partitionBy(key).orderBy(F.col("batch_id").desc())
    return (updates.withColumn("_rn", F.row_number().over(w))
                   .where(F.col("_rn") == 1).drop("_rn", "batch_id"))


def distinct_lines(stream: DataFrame, sink: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Emit each distinct typed line the first time it is seen, never again.

    The de-duplication state keeps every emitted combination of the ten typed
    values in the checkpoint, across batches and restarts; NULL equals NULL.
    """
    typed = stream.select(*typed_columns()).dropDuplicates(list(TYPED_COLUMNS))
    q = (typed.writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    q = q.trigger(availableNow=True) if available_now else q
    return q.start()


def quarantine_stream(stream: DataFrame, good_sink: str, bad_sink: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Route lines with an unreadable amount or date to a quarantine, good lines on.

    Both outputs of a batch go to a new attempt folder under the batch id;
    read them with :func:`committed_batches`, so a replayed batch counts once.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        tagged = with_fault_reason(df)
        write_attempt(tagged.where(F.col("reason").isNull()).select(*typed_columns()), good_sink, batch_id)
        write_attempt(tagged.where(F.col("reason").isNotNull())
                            .select("source_file", "line_no", F.col("amount").alias("raw_amount"),
                                    F.col("payment_date").alias("raw_payment_date"), "reason"), bad_sink, batch_id)
    q = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if available_now else q
    return q.start()

