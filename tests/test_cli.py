"""The command line finds every job and runs one."""

from __future__ import annotations

import tempfile

from ledgerlens.__main__ import jobs, main


def test_registry_holds_the_jobs():
    names = jobs()
    for expected in ("top_suppliers", "null_profile", "current_ledger", "streaming_dedup_lines",
                     "spend_refresh_run", "forecast_backtest", "linked_supplier_groups"):
        assert expected in names
    assert "build_clean_table" not in names


def test_list_and_run(spark, sf_small, capsys):
    assert main(["list"]) == 0
    assert "headline_kpis" in capsys.readouterr().out
    out = tempfile.mkdtemp(prefix="cli-") + "/kpis"
    assert main(["run", "headline_kpis", sf_small, "--output", out]) == 0
    assert main(["run", "no_such_job", sf_small]) == 2


def test_load_a_csv_folder(spark):
    import os

    root = tempfile.mkdtemp(prefix="cli-csv-")
    # Made-up monthly file.
    with open(os.path.join(root, "jan.csv"), "wb") as fh:
        fh.write("Supplier,Amount\nAcme Ltd,\"1,000\"\nBeta,\"2\nx\"\n".encode("latin-1"))
    out = tempfile.mkdtemp(prefix="cli-raw-") + "/payment_lines.parquet"
    assert main(["load", root, out]) == 0
    rows = spark.read.parquet(out).orderBy("line_no").collect()
    assert [(r.source_file, r.line_no, r.supplier, r.amount) for r in rows] == \
        [("jan.csv", 1, "Acme Ltd", "1,000"), ("jan.csv", 2, "Beta", "2\nx")]
