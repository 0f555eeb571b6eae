"""The ledger as a fact table with dimensions, for dashboards.

A rerun takes the place of the run before (see :class:`~ledgerlens.sources.runs.Runs`). Suppliers and expense types get numbers that they keep: a run starts from
the numbers of the run before and only numbers what is new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import fiscal_year_label
from ledgerlens.operators.categories import flag_transfers, relabel
from ledgerlens.operators.ranking import global_row_number
from ledgerlens.session import checkpointed
from ledgerlens.sources.runs import Runs
from ledgerlens.sources.writers import stage

TABLES = ("payments", "suppliers", "publishers", "expense_types", "payment_months")
MEASURES = ("payment_date", "expense_area", "supplier_type", "supplier_post_code", "amount", "transaction_number", "description")


def with_lasting_keys(values: DataFrame, known: DataFrame | None, value: str, key: str) -> DataFrame:
    """(key, value): a number for each distinct value, those of ``known`` as they are.

    NULL has the number 0 and others count from 1, new values going on after the known ones.
    Values that no longer occur keep their numbers too.
    """
    spark, schema = values.sparkSession, f"{key} bigint, {value} {values.schema[value].dataType.simpleString()}"
    known = spark.createDataFrame([(0, None)], schema) if known is None else known.select(key, value)
    last = known.agg(F.max(key)).first()[0]
    new = values.select(value).where(F.col(value).isNotNull()).distinct().join(known, value, "left_anti")
    numbered = global_row_number(new, [F.col(value)], "_number")
    return known.unionByName(numbered.select((F.col("_number") + last).alias(key), value))


class StarSchema:
    """Fact and dimension tables in the folder ``target``; reopening it finds the last whole run."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark, self.runs = spark, Runs(spark, target)

    def table(self, name: str) -> DataFrame:
        """One of ``TABLES`` as the last run wrote it."""
        return self.spark.read.parquet(f"{self.runs.last}/{name}")

    def write(self, lines: DataFrame, publishers: DataFrame, categories: DataFrame) -> None:
        """Write all tables anew from distinct publisher lines, keeping known suppliers' and types' keys."""
        run = self.runs.new()
        lines = checkpointed(lines)  # every table below reads them
        earlier = lambda name: self.table(name) if self.runs.last else None
        save = lambda df, name: stage(df, f"{run}/{name}")

        suppliers = save(with_lasting_keys(lines, earlier("suppliers"), "supplier", "supplier_key"), "suppliers")
        types = with_lasting_keys(lines, earlier("expense_types"), "expense_type", "expense_key")
        types = save(flag_transfers(relabel(types, categories), categories), "expense_types")
        names = publishers.select("publisher_id", "publisher_name")
        save(lines.select("publisher_id").distinct().join(names, "publisher_id", "left"), "publishers")
        month_key = F.coalesce(F.year("payment_month") * 100 + F.month("payment_month"), F.lit(0))
        save(lines.select("payment_month").distinct().select(
            month_key.alias("month_key"), "payment_month", fiscal_year_label("payment_month").alias("fiscal_year")), "payment_months")

        def keyed(df: DataFrame, dimension: DataFrame, value: str, key: str) -> DataFrame:
            # NULL is number 0, so a plain join on the value serves, which Spark can split where one value is frequent.
            d = dimension.select(F.col(value).alias("_value"), key)
            return df.join(d, F.col(value) == F.col("_value"), "left").drop("_value", value).withColumn(key, F.coalesce(key, F.lit(0)))

        fact = keyed(keyed(lines, suppliers, "supplier", "supplier_key"), types, "expense_type", "expense_key")
        save(fact.select("publisher_id", "supplier_key", "expense_key", month_key.alias("month_key"), *MEASURES), "payments")
        self.runs.finish(run)

    def joined(self) -> DataFrame:
        """The fact table with the values of all its dimensions."""
        return (self.table("payments").join(self.table("suppliers"), "supplier_key").join(self.table("expense_types"), "expense_key")
                    .join(self.table("publishers"), "publisher_id").join(self.table("payment_months"), "month_key"))
