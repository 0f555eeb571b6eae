"""File loader, exports, restartable ingest and streaming restarts on made-up files."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.operators.cleaning import TYPED_COLUMNS, deduplicate, standardize
from ledgerlens.plans.ingest import FileIngest, ingested_schema
from ledgerlens.sources.csv_ledger import RAW_COLUMNS, read_csv_folder, read_ledger_csvs
from ledgerlens.sources.tables import read_table
from ledgerlens.sources.writers import export_csv, read_export, write_by_month
from ledgerlens.streaming import ledger_stream as ls


def _write(path, text, encoding):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(text.encode(encoding))


def test_loader_aligns_headers_and_decodes(spark):
    root = tempfile.mkdtemp(prefix="ledger-files-")
    # Made-up files: reordered, extra and missing columns, three encodings.
    _write(f"{root}/a/jan 2024.csv",
           "Date of Payment,Supplier,Amount\n01/01/2024,Café Ltd,£1\n", "latin-1")
    _write(f"{root}/a/feb.csv",
           "Amount,Supplier,Date of Payment,VAT Number\n"
           "\"2,000\",\"Quote \"\"Co\"\", Ltd\",02/02/2024,GB1\n"
           "5,\"two\nlines \",03/02/2024,\n", "utf-8-sig")
    _write(f"{root}/b/mar.csv", "Supplier,Amount\n€uro Ltd,3\n", "cp1252")
    _write(f"{root}/b/empty.csv", "Supplier,Amount\n", "utf-8")
    manifest = spark.createDataFrame([
        ("a/jan 2024.csv", "latin-1", ["Date of Payment", "Supplier", "Amount"]),
        ("a/feb.csv", "utf-8-sig", ["Amount", "Supplier", "Date of Payment", "VAT Number"]),
        ("b/mar.csv", "windows-1252", ["Supplier", "Amount"]),
        ("b/empty.csv", "utf-8", ["Supplier", "Amount"]),
    ], "file_path string, encoding string, header array<string>")
    df = read_ledger_csvs(spark, root, manifest)
    assert df.columns == ["filename", *RAW_COLUMNS]
    rows = {(r.filename, r.supplier): r for r in df.collect()}
    assert set(rows) == {("a/jan 2024.csv", "Café Ltd"), ("a/feb.csv", 'Quote "Co", Ltd'),
                         ("a/feb.csv", "two\nlines "), ("b/mar.csv", "€uro Ltd")}
    jan = rows[("a/jan 2024.csv", "Café Ltd")]
    assert (jan.payment_date, jan.amount, jan.vat_number) == ("01/01/2024", "£1", None)
    feb = rows[("a/feb.csv", 'Quote "Co", Ltd')]
    assert (feb.payment_date, feb.amount, feb.vat_number) == ("02/02/2024", "2,000", "GB1")
    assert rows[("b/mar.csv", "€uro Ltd")].payment_date is None


def test_loader_keeps_columns_nobody_listed(spark):
    root = tempfile.mkdtemp(prefix="ledger-unlisted-")
    # Made-up files: a quoted comma and a line break in headers, repeated, blank and accented names.
    _write(f"{root}/a.csv", '"Checked by, date",Supplier,Amount\n7,Acme,"1,000"\n', "utf-8-sig")
    _write(f"{root}/b/b.csv", "Supplier,Batch,Batch,,Équipe\nBé,1,2,3,4\n,5,,,\n", "latin-1")
    _write(f"{root}/c.csv", '"Two\nlines", Amount \n"a\nb",5\n', "latin-1")
    _write(f"{root}/d.csv", "Équipe,Supplier\né€,x\n", "utf-8")
    # One long file, read in several splits.
    _write(f"{root}/e.csv", "Amount,Batch\n" + "1,9\n" * 40_000, "utf-8")
    _write(f"{root}/nothing.csv", "", "utf-8")
    manifest = spark.createDataFrame([("a.csv", "utf-8-sig"), ("b/b.csv", "latin-1"), ("c.csv", "latin-1"),
                                      ("d.csv", "utf-8"), ("e.csv", "utf-8")], "file_path string, encoding string")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        df = read_ledger_csvs(spark, root, manifest, line_numbers=True)
        got = df.where("filename <> 'e.csv'").collect()
        assert df.where("batch = '9' AND amount = '1'").count() == 40_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    extra = ["checked_by_date", "two_lines", "équipe", "batch", "batch_3", "unnamed"]
    assert df.columns == ["filename", "line_no", *RAW_COLUMNS, *extra]
    rows = {(r.filename, r.line_no, r.supplier, r.amount, *(r[c] for c in extra)) for r in got}
    assert rows == {
        ("a.csv", 1, "Acme", "1,000", "7", None, None, None, None, None),
        ("b/b.csv", 1, "Bé", None, None, None, "4", "1", "2", "3"),
        ("b/b.csv", 2, None, None, None, None, None, "5", None, None),
        ("c.csv", 1, None, "5", None, "a\nb", None, None, None, None),
        ("d.csv", 1, "x", None, None, None, "é€", None, None, None)}


def test_loader_places_lines_without_a_shuffle(spark):
    root = tempfile.mkdtemp(prefix="ledger-plan-")
    # Made-up files, with letters in their names that a URI writes in another way.
    names = ["a+b.csv", "c d/100% é.csv"]
    for name in names:
        _write(f"{root}/{name}", "Supplier,Amount\nAcme,1\n", "utf-8")
    manifest = spark.createDataFrame([(name, "utf-8") for name in names], "file_path string, encoding string")
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        df = read_ledger_csvs(spark, root, manifest)
        assert "hashpartitioning" not in df._jdf.queryExecution().executedPlan().toString()
        assert sorted((r.filename, r.supplier, r.amount) for r in df.collect()) == [(name, "Acme", "1") for name in names]
    finally:
        spark.conf.set(setting, before)


def test_loader_stops_at_faulty_files(spark):
    import pytest

    root = tempfile.mkdtemp(prefix="ledger-faulty-")
    # Made-up files.
    _write(f"{root}/short.csv", "Supplier,Amount\nonly one value\n", "utf-8")
    _write(f"{root}/fine.csv", "Supplier,Amount\na,1\n", "utf-8")
    for path, encoding in (("short.csv", "utf-8"), ("absent.csv", "utf-8"), ("fine.csv", "ebcdic")):
        manifest = spark.createDataFrame([(path, encoding)], "file_path string, encoding string")
        with pytest.raises(Exception):
            read_ledger_csvs(spark, root, manifest).collect()
    assert read_ledger_csvs(spark, root, manifest.limit(0)).count() == 0


def _clean_sample(spark, sf_small):
    return deduplicate(standardize(read_table(spark, sf_small, "payment_lines")))


def test_export_round_trip_and_order(spark, sf_small):
    clean = _clean_sample(spark, sf_small)
    out = tempfile.mkdtemp(prefix="export-") + "/csv"
    assert export_csv(clean, out) == clean.count()
    back = read_export(spark, out, clean.schema)
    blank = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c)
             if dict(clean.dtypes)[c] == "string" else F.col(c) for c in clean.columns]
    assert back.exceptAll(clean.select(*blank)).count() == 0
    assert clean.select(*blank).exceptAll(back).count() == 0
    dates = []
    for part in sorted(glob.glob(f"{out}/part-*")):
        dates += [r[0] for r in spark.read.option("header", True).option("multiLine", True)
                  .option("escape", '"').csv(part).select("payment_date").collect()]
    present = [d for d in dates if d is not None]
    assert present == sorted(present)
    assert dates[len(present):] == [None] * (len(dates) - len(present))
    text = open(sorted(glob.glob(f"{out}/part-*"))[0], encoding="utf-8").read()
    assert "E+" not in text and "E7" not in text


def test_month_table_replaces_on_rerun(spark, sf_small):
    clean = _clean_sample(spark, sf_small)
    path = tempfile.mkdtemp(prefix="by-month-") + "/t"
    write_by_month(clean, path)
    back = write_by_month(clean, path, mode="overwrite")
    assert back.count() == clean.count()
    assert back.exceptAll(clean).count() == 0
    assert back.columns == list(TYPED_COLUMNS)
    folders = {os.path.basename(p) for p in glob.glob(f"{path}/payment_month=*")}
    assert "payment_month=2024-01-01" in folders


def test_ingest_survives_stops(spark, sf_small):
    files = read_table(spark, sf_small, "ledger_files")
    lines = read_table(spark, sf_small, "payment_lines")
    target = tempfile.mkdtemp(prefix="ingest-")
    job = FileIngest(spark, target)
    assert job.run(files, lines, batch_files=5, max_batches=2) == 2
    # A stopped batch: its lines were written but its files were never logged.
    files.orderBy("received_at", "file_id").limit(99).join(
        lines.withColumnRenamed("source_file", "file_path"), "file_path").limit(7).select(
        "file_id", "publisher_id", "version", F.col("file_path").alias("source_file"),
        *[c for c in lines.columns if c != "source_file"]).write.parquet(
        f"{target}/lines/attempt=stopped")
    resumed = FileIngest(spark, target)
    resumed.run(files, lines, batch_files=7)
    assert FileIngest(spark, target).run(files, lines, batch_files=7) == 0
    got = resumed.table(ingested_schema(lines))
    expected = (lines.join(files.withColumnRenamed("file_path", "source_file"), "source_file")
                     .select(*got.columns))
    assert got.count() == lines.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_streams_restart_without_loss_or_repeats(spark, sf_small):
    lines = read_table(spark, sf_small, "payment_lines")
    landing = tempfile.mkdtemp(prefix="landing-")
    parts = lines.randomSplit([0.3, 0.3, 0.4], seed=3)
    base = tempfile.mkdtemp(prefix="stream-")
    for i, part in enumerate(parts):
        part.write.mode("overwrite").parquet(f"{landing}/drop={i}")
        stream = ls.line_stream(spark, landing, lines.schema, max_files_per_trigger=1)
        ls.finish(ls.ingest_lines(stream.drop("drop"), f"{base}/sink", f"{base}/ck"))
        stream = ls.line_stream(spark, landing, lines.schema, max_files_per_trigger=1)
        ls.finish(ls.running_totals(stream, "payment_month", f"{base}/m", f"{base}/mck"))
        stream = ls.line_stream(spark, landing, lines.schema, max_files_per_trigger=1)
        ls.finish(ls.distinct_lines(stream, f"{base}/d", f"{base}/dck"))
    sunk = spark.read.schema(lines.schema).parquet(f"{base}/sink")
    assert sunk.count() == lines.count() and sunk.exceptAll(lines).count() == 0
    monthly = ls.latest_totals(spark, f"{base}/m", "payment_month",
                               "payment_month date, lines bigint, spend decimal(28,2)")
    batch = (standardize(lines).groupBy("payment_month")
             .agg(F.count(F.lit(1)).alias("lines"),
                  F.sum("amount").cast("decimal(28,2)").alias("spend")))
    assert monthly.exceptAll(batch).count() == 0 and batch.exceptAll(monthly).count() == 0
    distinct = spark.read.parquet(f"{base}/d")
    clean = deduplicate(standardize(lines))
    assert distinct.count() == clean.count()
    assert distinct.select(*TYPED_COLUMNS).exceptAll(clean).count() == 0


def test_current_ledger_upsert_ignores_arrival_order(spark, sf_medium):
    from ledgerlens.operators.current import CurrentLedger
    from ledgerlens.operators.publishing import current_files, lines_of_files

    files = read_table(spark, sf_medium, "ledger_files")
    lines = read_table(spark, sf_medium, "payment_lines")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in lines.schema.fields)
    expected = lines_of_files(current_files(files), lines)
    # Newest deliveries first, so older versions arrive after newer ones.
    for order in (F.col("received_at").desc(), F.col("received_at").asc()):
        table = CurrentLedger(spark, tempfile.mkdtemp(prefix="current-"))
        ranked = files.withColumn("_b", F.ntile(3).over(Window.orderBy(order)))
        table.apply(ranked.where(F.col("_b") == 1).drop("_b"), lines)
        # Reopened from storage between batches, as after a restart.
        table = CurrentLedger(spark, table.lines_path.rsplit("/", 1)[0])
        for b in (2, 3):
            table.apply(ranked.where(F.col("_b") == b).drop("_b"), lines)
        got = table.table(schema).select(*expected.columns)
        assert got.exceptAll(expected).count() == 0
        assert expected.exceptAll(got).count() == 0


def test_folder_read_discovers_headers(spark):
    root = tempfile.mkdtemp(prefix="ledger-glob-")
    # Made-up monthly files in one encoding, with drifting headers.
    _write(f"{root}/2024/spend jan.csv",
           "Date of Payment,Supplier,Amount\r\n01/01/2024,Crème Co,\"1,5\"\r\n", "latin-1")
    _write(f"{root}/2024/spend feb.csv",
           "\"Supplier\",Amount,Expense Type\n\"B, Ltd\",2,Fees\nC,3,\n", "latin-1")
    _write(f"{root}/notes.txt", "not a ledger\n", "latin-1")
    df = read_csv_folder(spark, root)
    got = sorted((r.filename, r.supplier, r.amount, r.expense_type, r.payment_date)
                 for r in df.collect())
    assert got == [("2024/spend feb.csv", "B, Ltd", "2", "Fees", None),
                   ("2024/spend feb.csv", "C", "3", None, None),
                   ("2024/spend jan.csv", "Crème Co", "1,5", None, "01/01/2024")]


def test_single_file_export_keeps_order(spark, sf_small):
    clean = _clean_sample(spark, sf_small)
    out = tempfile.mkdtemp(prefix="export-one-") + "/csv"
    assert export_csv(clean, out, single_file=True) == clean.count()
    parts = glob.glob(f"{out}/part-*")
    assert len(parts) == 1
    dates = [r[0] for r in read_export(spark, out, clean.schema).select("payment_date").collect()]
    present = [d for d in dates if d is not None]
    assert present == sorted(present) and dates[len(present):] == [None] * (len(dates) - len(present))


def test_quarantine_stream_restarts_without_repeats(spark, sf_small):
    from ledgerlens.operators.cleaning import quarantine

    lines = read_table(spark, sf_small, "payment_lines")
    landing = tempfile.mkdtemp(prefix="landing-q-")
    base = tempfile.mkdtemp(prefix="stream-q-")
    for i, part in enumerate(lines.randomSplit([0.5, 0.5], seed=5)):
        part.write.mode("overwrite").parquet(f"{landing}/drop={i}")
        stream = ls.line_stream(spark, landing, lines.schema)
        ls.finish(ls.quarantine_stream(stream, f"{base}/good", f"{base}/bad", f"{base}/ck"))
    good, bad = quarantine(lines)
    bad_schema = ("source_file string, line_no int, raw_amount string, "
                  "raw_payment_date string, reason string")
    got_bad = ls.committed_batches(spark, f"{base}/bad", bad_schema).drop("batch_id")
    good_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in good.schema.fields)
    got_good = ls.committed_batches(spark, f"{base}/good", good_schema).drop("batch_id")
    assert got_bad.exceptAll(bad).count() == 0 and bad.exceptAll(got_bad).count() == 0
    assert got_good.count() == good.count() and got_good.exceptAll(good).count() == 0


def test_file_lateness_uses_utc_dates_in_any_session_zone(spark, sf_small):
    from ledgerlens.operators.publishing import file_lateness

    files = read_table(spark, sf_small, "ledger_files")
    lines = read_table(spark, sf_small, "payment_lines")
    utc = {r.file_id: r.days_after_period for r in file_lateness(files, lines).collect()}
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        far = {r.file_id: r.days_after_period for r in file_lateness(files, lines).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert far == utc


def test_ledger_as_of_after_every_arrival_equals_current(spark, sf_small):
    import datetime as dt

    from ledgerlens.plans.publishing import current_ledger, ledger_as_of

    late = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    a = ledger_as_of(spark, sf_small, late)
    b = current_ledger(spark, sf_small)
    assert a.columns == b.columns
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    early = ledger_as_of(spark, sf_small, dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc))
    assert 0 < early.count() < a.count()


def test_refresh_run_writes_every_report(spark, sf_small):
    from ledgerlens.plans.ingest import spend_refresh_run

    out = tempfile.mkdtemp(prefix="refresh-")
    summary = spend_refresh_run(spark, sf_small, out_dir=out).first()
    assert summary.exported_rows == summary.clean_rows
    assert summary.removed_rows == summary.raw_rows - summary.clean_rows
    reports = {os.path.basename(p) for p in glob.glob(f"{out}/reports/*")}
    assert reports == {"null_profile", "rows_per_file", "uncastable_amounts", "duplicate_keys",
                       "duplicate_summary", "split_payments", "headline_kpis", "top_suppliers",
                       "supplier_concentration", "monthly_trend", "expense_type_tiers"}
    for folder in ("raw", "clean", "export"):
        assert glob.glob(f"{out}/{folder}/part-*")


def test_replayed_and_half_written_stream_batches(spark):
    path = tempfile.mkdtemp(prefix="attempts-") + "/sink"
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    ls.write_attempt(rows, path, 0)
    ls.write_attempt(rows, path, 0)
    ls.write_attempt(rows.limit(1), path, 1)
    # A stop left part of an attempt visible, without a record of its completion.
    rows.limit(1).write.parquet(f"{path}/batch_id=0/attempt=000")
    got = ls.committed_batches(spark, path, "k string, v int")
    assert sorted((r.batch_id, r.k, r.v) for r in got.collect()) == \
        [(0, "a", 1), (0, "b", 2), (1, "a", 1)]


def test_folder_read_strips_byte_order_mark(spark):
    root = tempfile.mkdtemp(prefix="ledger-bom-")
    # Made-up file saved with a byte-order mark before its header.
    _write(f"{root}/m.csv", "Supplier,Amount\r\n\"Zoë, Ltd\",\"1,000\"\r\n", "utf-8-sig")
    df = read_csv_folder(spark, root, encoding="utf-8-sig")
    assert [(r.filename, r.supplier, r.amount) for r in df.collect()] == \
        [("m.csv", "Zoë, Ltd", "1,000")]


def test_headers_of_many_small_files_share_tasks(spark):
    from ledgerlens.sources.csv_ledger import read_headers

    root = tempfile.mkdtemp(prefix="ledger-many-")
    # Made-up files; a quoted name goes on over a line break, and line ends differ.
    for i in range(40):
        end = ("\n", "\r\n")[i % 2]
        _write(f"{root}/{i % 3}/{i}.csv", f'Supplier,"Checked by, {i}\nor for",É{end}a,b,c{end}', ("latin-1", "utf-8-sig")[i % 2])
    _write(f"{root}/plain.csv", "Supplier,Amount\r\na,1\r\n" * 500, "utf-8")
    shared = read_headers(spark, root)
    assert shared.rdd.getNumPartitions() <= 20
    got = {r.file_path: r.names for r in shared.collect()}
    assert len(got) == 41 and got["plain.csv"] == ["Supplier", "Amount"]
    assert got["1/4.csv"] == ["Supplier", "Checked by, 4\nor for", "É"]
    assert {r.file_path: r.names for r in read_headers(spark, root, small=1000).collect()} == got
