"""Stored tables stay right after every batch of made-up deliveries, in any order."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from collections import defaultdict
from decimal import Decimal

import pytest

from ledgerlens.operators.monthly_figures import MonthlyFigures
from ledgerlens.plans.publishing import RAW_LINE_COLUMNS

JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
# file_id, publisher, period, version, lines as (payment date, supplier, amount). File 3 drops a late line of
# December, file 5 repeats a line of file 1, file 6 has only a header, file 8 ties with file 7.
FILES = [
    (1, 1, JAN, 1, [("05/01/2024", "Acme", "10.00"), ("05/01/2024", "acme ", "10.00"), ("30/12/2023", "Late", "7.00")]),
    (2, 1, FEB, 1, [("01/02/2024", None, "n/a"), (None, "Undated", "3.00")]),
    (3, 1, JAN, 2, [("05/01/2024", "Acme", "10.00"), ("06/01/2024", "Beta", "20.00")]),
    (4, 2, JAN, 1, [("05/01/2024", "Acme", "10.00")]),
    (5, 1, FEB, 2, [("05/01/2024", "Acme", "10.00"), ("02/02/2024", "Acme", "1.00")]),
    (6, 2, JAN, 2, []),
    (7, 3, JAN, 1, [("09/01/2024", "Old", "1.00")]),
    (8, 3, JAN, 1, [("09/01/2024", "New", "2.00")]),
]


def tables(spark, chosen):
    files = spark.createDataFrame([(i, p, m, v, f"f{i}.csv") for i, p, m, v, _ in chosen],
                                  "file_id long, publisher_id long, period_month date, version int, file_path string")
    blank = {c: None for c in RAW_LINE_COLUMNS}
    rows = [blank | {"source_file": f"f{i}.csv", "line_no": n, "payment_date": d, "supplier": s, "amount": a}
            for i, _, _, _, lines in chosen for n, (d, s, a) in enumerate(lines)]
    schema = ", ".join(f"{c} {'int' if c == 'line_no' else 'string'}" for c in RAW_LINE_COLUMNS)
    return files, spark.createDataFrame([tuple(r.values()) for r in rows], schema)


def counted(delivered):
    """The figures of plain Python over the current files."""
    current = {}
    for file in delivered:
        key = file[1:3]
        if key not in current or (file[3], file[0]) > (current[key][3], current[key][0]):
            current[key] = file
    months = defaultdict(set)
    for _, publisher, _, _, lines in current.values():
        for date, supplier, amount in lines:
            day = date and dt.datetime.strptime(date, "%d/%m/%Y").date()
            months[publisher, day and day.replace(day=1)].add(
                (day, supplier and supplier.strip().upper(), None if amount == "n/a" else Decimal(amount)))
    return {(*key, len(rows), len({s for _, s, _ in rows} - {None}),
             sum(known) if (known := [a for *_, a in rows if a is not None]) else None) for key, rows in months.items()}


@pytest.mark.parametrize("seed", [None, 1, 2])
def test_figures_equal_a_full_count_after_every_batch(spark, seed):
    path = tempfile.mkdtemp(prefix="figures-")
    order = FILES[:]
    if seed is not None:
        random.Random(seed).shuffle(order)
    delivered = []
    figures = MonthlyFigures(spark, path)
    assert figures.table().count() == 0
    for start in range(0, len(order), 3):
        batch = order[start:start + 3]
        delivered += batch
        figures.apply(*tables(spark, batch))
        assert {tuple(r) for r in figures.table().collect()} == counted(delivered)
    again = MonthlyFigures(spark, path)
    again.apply(*tables(spark, order[:4]))
    assert {tuple(r) for r in again.table().collect()} == counted(FILES)


def test_figures_make_up_for_a_stop_after_the_ledger_changed(spark):
    from ledgerlens.operators.cleaning import standardize

    path = tempfile.mkdtemp(prefix="figures-")
    figures = MonthlyFigures(spark, path)
    figures.apply(*tables(spark, FILES[:2]))
    for batch in (FILES[2:4], FILES[4:]):
        files, lines = tables(spark, batch)
        figures.ledger.apply(files, standardize(lines, keep=("source_file",)))
    resumed = MonthlyFigures(spark, path)
    assert {tuple(r) for r in resumed.table().collect()} == counted(FILES[:2])
    resumed.refresh()
    assert {tuple(r) for r in resumed.table().collect()} == counted(FILES)


def test_history_shows_the_current_lines_of_every_moment(spark):
    """Deliveries in one batch or several give the same spans, which cover what stood at each moment."""
    from ledgerlens.operators.cleaning import standardize
    from ledgerlens.operators.history import LedgerHistory

    day = lambda n: dt.datetime(2024, 3, n)
    a, b, c = (("05/01/2024", s, "1.00") for s in "ABC")
    # (file, arrival): b is dropped and comes back, version 2 arrives after 3, and the last one is empty.
    files = [((1, 1, JAN, 1, [a, b, b]), 1), ((2, 1, JAN, 3, [a, c]), 2), ((3, 1, JAN, 2, [b]), 3), ((4, 1, JAN, 4, [a, b]), 4),
             ((5, 2, JAN, 1, [a]), 1), ((6, 2, JAN, 2, []), 5)]
    expected = {(1, "A", day(1), None), (1, "B", day(1), day(2)), (1, "C", day(2), day(4)), (1, "B", day(4), None),
                (2, "A", day(1), day(5))}
    arrivals = spark.createDataFrame([(f[0], day(n)) for f, n in files], "file_id long, received_at timestamp")
    for cuts in ([0, 6], [0, 1, 2, 3, 4, 5, 6], [0, 3, 6]):
        history = LedgerHistory(spark, tempfile.mkdtemp(prefix="history-"))
        ordered = sorted(files, key=lambda f: f[1])
        for start, stop in zip(cuts, cuts[1:]):
            delivered, lines = tables(spark, [f for f, _ in ordered[start:stop]])
            history.apply(delivered.join(arrivals, "file_id"), standardize(lines, keep=("source_file",)))
        got = history.history().select("publisher_id", "supplier", "valid_from", "valid_to").collect()
        assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_faulty_files_are_held_back(spark):
    from ledgerlens.operators.checked import check_files

    good, bad = ("05/01/2024", "A", "1.00"), ("05/01/2024", "A", "n/a")
    files, lines = tables(spark, [(1, 1, JAN, 1, [good] * 3), (2, 1, JAN, 2, [good] * 3), (3, 1, JAN, 3, [good] * 7 + [bad]),
                                  (4, 2, JAN, 1, []), (5, 2, FEB, 1, [("99/99/2024", None, "x"), (None, None, None)])])
    status = lambda pct: {r.file_id: (r.lines, r.unreadable, r.status) for r in check_files(files, lines, pct).collect()}
    held = {1: (3, 0, "replaced"), 2: (3, 0, "current"), 3: (8, 1, "held back"), 4: (0, 0, "held back"), 5: (2, 1, "held back")}
    assert status(0) == status("12.4") == held
    assert status("12.5") == held | {2: (3, 0, "replaced"), 3: (8, 1, "current")}


def test_stored_files_follow_the_size_of_a_batch_and_not_its_publishers(spark):
    """A batch of 200 publishers' made-up files is stored in a few files."""
    import glob

    from ledgerlens.operators.current import CurrentLedger

    path = tempfile.mkdtemp(prefix="current-")
    files, lines = tables(spark, [(i, i, JAN, 1, [("05/01/2024", "Acme", "10.00")]) for i in range(200)])
    ledger = CurrentLedger(spark, path)
    ledger.apply(files, lines.coalesce(4))
    assert len(glob.glob(f"{path}/lines/**/*.parquet", recursive=True)) <= 8
    assert ledger.table(lines.schema.toDDL()).count() == 200


def test_lines_are_shuffled_once_for_their_figures(spark):
    from ledgerlens.operators.cleaning import standardize
    from ledgerlens.operators.monthly_figures import monthly_figures

    typed = standardize(tables(spark, FILES)[1], keep=("line_no",)).withColumnRenamed("line_no", "publisher_id")
    plan = monthly_figures(typed)._jdf.queryExecution().executedPlan().toString()
    # One for the lines, one for the counts of each supplier.
    assert plan.count("Exchange hashpartitioning") == 2
