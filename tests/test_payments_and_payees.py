"""Payment checks, yearly change, payees, dated labels and the star schema on made-up lines."""

from __future__ import annotations

import datetime as dt
import random
import statistics
import tempfile
from collections import defaultdict
from decimal import Decimal

import pytest

from ledgerlens.operators import payments
from ledgerlens.operators.aliases import alias_candidates
from ledgerlens.operators.categories import label_by_date
from ledgerlens.operators.cleaning import TYPED_COLUMNS
from ledgerlens.operators.payees import resolve_payees
from ledgerlens.operators.ranking import group_medians
from ledgerlens.operators.star_schema import StarSchema

TYPES = {"payment_date": "date", "payment_month": "date", "amount": "decimal(18,2)"}
DAY = dt.date(2024, 3, 30)


def lines(spark, rows, publisher=True):
    """Lines from dicts; ``day`` sets date and month, and what is not given is NULL."""
    columns = (["publisher_id"] if publisher else []) + list(TYPED_COLUMNS)
    schema = ", ".join(f"{c} {TYPES.get(c, 'long' if c == 'publisher_id' else 'string')}" for c in columns)
    made = []
    for r in rows:
        day = r.get("day")
        full = {"publisher_id": 1, "payment_date": day, "payment_month": day and day.replace(day=1), **r}
        made.append(tuple(Decimal(full[c]) if c == "amount" and full.get(c) is not None else full.get(c) for c in columns))
    return spark.createDataFrame(made, schema)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_medians_also_of_a_group_that_holds_most_rows(spark):
    rng = random.Random(5)
    groups = {"busy": [rng.randrange(1, 400) for _ in range(5001)], "even": [5, 1, 2, 9], "one": [7], "ties": [3, 3, 3, 8]}
    df = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs] + [("one", None), ("none", None)], "g string, v long")
    for partitions in (1, 7):
        got = {r.g: r.middle_sum / 2 for r in group_medians(df, "g", "v", partitions).collect()}
        assert got == {g: statistics.median(vs) for g, vs in groups.items()}


def test_unusual_payments(spark):
    usual = [{"supplier": "A", "amount": a, "day": DAY} for a in ("10", "12", "11", "-5", "0", None)]
    odd = [{"supplier": "A", "amount": "115.00", "transaction_number": "t"}, {"supplier": "A", "amount": "114.99"}]
    few = [{"supplier": "B", "amount": "1"}, {"supplier": "B", "amount": "1000"}, {"supplier": None, "amount": "9999"}]
    got = payments.unusual_payments(lines(spark, usual + odd + few))
    # The median of 10, 11, 12, 114.99 and 115 is 12.
    assert rows_of(got) == []
    got = payments.unusual_payments(lines(spark, usual + odd[:1] + few))
    assert rows_of(got) == [(1, "A", None, Decimal("115.00"), "t", None, 11.5)]


def test_repeat_payments_look_past_the_same_transaction(spark):
    day = lambda n: DAY + dt.timedelta(days=n)
    pay = lambda n, number, **more: {"supplier": "A", "amount": "5", "day": day(n), "transaction_number": number, **more}
    got = payments.repeat_payments(lines(spark, [
        pay(0, "7"), pay(0, "07"), pay(0, "07", description="another line"), pay(3, "7"), pay(4, "7"), pay(9, "8"), pay(9, "8", amount="6"),
        pay(9, "9", publisher_id=2), pay(1, None), pay(1, "5", amount="-5"), pay(2, "5", amount="-5"), {"supplier": "A", "amount": "5"}]))
    five = Decimal("5.00")
    assert rows_of(got) == sorted([
        (1, "A", five, day(0), "7", day(0), "07", 0), (1, "A", five, day(3), "7", day(0), "07", 3),
        (1, "A", five, day(4), "7", day(0), "07", 4), (1, "A", five, day(9), "8", day(4), "7", 5)], key=repr)


def test_repeat_payments_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(11)
    rows = [{"supplier": rng.choice("AB"), "amount": rng.choice(["1", "2"]), "day": DAY + dt.timedelta(days=rng.randrange(8)),
             "transaction_number": rng.choice("1234"), "publisher_id": rng.choice([1, 2])} for _ in range(150)]
    paid = {(r["publisher_id"], r["supplier"], Decimal(r["amount"]), r["day"], r["transaction_number"]) for r in rows}
    expected = []
    for p in paid:
        before = [q[3:] for q in paid if q[:3] == p[:3] and q[4] != p[4] and q[3:] < p[3:]]
        if before:
            expected.append((*p, *max(before), (p[3] - max(before)[0]).days))
    assert {tuple(r) for r in payments.repeat_payments(lines(spark, rows)).collect()} == set(expected)


def test_split_purchases(spark):
    pay = lambda n, number, amount, **more: {"supplier": "A", "day": DAY + dt.timedelta(days=n), "transaction_number": number,
                                             "amount": amount, **more}
    got = payments.split_purchases(lines(spark, [
        pay(0, "1", "30"), pay(0, "1", "29", description="same payment"), pay(6, "2", "41"), pay(7, "3", "50"), pay(7, "4", "100"),
        pay(7, "5", "-1"), pay(8, "6", None), pay(20, "7", "99.99"), pay(40, "8", "60", supplier="B"), pay(40, "9", "40", supplier="B")]),
        limit=100)
    total = lambda t: Decimal(t).quantize(Decimal("0.01"))
    assert rows_of(got) == sorted([(1, "A", DAY + dt.timedelta(days=6), 2, total("100")),
                                   (1, "B", DAY + dt.timedelta(days=40), 2, total("100"))], key=repr)


def test_supplier_year_change_adds_up(spark):
    pay = lambda supplier, amount, *day: {"supplier": supplier, "amount": amount, "day": dt.date(*day)}
    got = payments.supplier_year_change(lines(spark, [
        pay("Kept", "10", 2022, 4, 1), pay("Kept", "15", 2023, 4, 1), pay("Lost", "7", 2023, 3, 31), pay("Gained", None, 2024, 3, 31),
        pay("Later", "1", 2026, 5, 1), pay(None, "99", 2023, 5, 1), {"supplier": "Kept", "amount": "99"}]))
    money = lambda *xs: tuple(Decimal(x).quantize(Decimal("0.01")) for x in xs)
    assert rows_of(got) == [("FY2023-24", "Gained", *money(0, 0, 0)), ("FY2023-24", "Kept", *money(15, 10, 5)),
                            ("FY2023-24", "Lost", *money(0, 7, -7))]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("max_distance", [1, 4])
def test_aliases_equal_a_comparison_of_all_pairs(spark, max_distance):
    rng = random.Random(3)
    names = ["", "A", "ÉO", "ABCDE", "ACME LTD", "ACME LIMITED", "NORTH WATER SERVICES LTD"]
    for name in list(names):
        for _ in range(25):
            made = list(name)
            for _ in range(rng.randrange(1, 6)):
                at = rng.randrange(len(made) + 1)
                made[at:at + rng.randrange(2)] = rng.choice(["", "A", "É", " "])
            names.append("".join(made))
    # One busy post code in several spellings, and a few quiet ones.
    at = [(n, rng.choice(["ab1 2cd", " AB12CD", "AB1 2CD", "X1", None, " "])) for n in names + names]
    typed = spark.createDataFrame([*at, (None, "X1")], "supplier string, supplier_post_code string")
    codes = defaultdict(set)
    for name, code in at:
        if name and code and code.strip():
            codes["".join(code.upper().split())].add(name)
    shared = defaultdict(int)
    for group in codes.values():
        for a in group:
            for b in group:
                if a.encode() < b.encode():
                    shared[a, b] += 1
    expected = {(a, b, d, n) for (a, b), n in shared.items() if (d := edits(a, b)) <= max_distance}
    assert {tuple(r) for r in alias_candidates(typed, max_distance).collect()} == expected and expected


def test_payees_share_name_type_and_post_code(spark):
    line = lambda supplier, kind="Unknown", code=None, n=0: {"supplier": supplier, "supplier_type": kind, "supplier_post_code": code,
                                                            "transaction_number": str(n)}
    rows = [line("A.B. LIMITED", "Vendor", "x1 1"), line("AB LTD", "Grant", " "), line("A-B LTD", code="X11"), line("A-B LTD", "Grant", "Y2", 1),
            line("LIMITED ED"), line("--"), line("-"), line(None, "Vendor", "Z")]
    got = resolve_payees(lines(spark, rows, publisher=False))
    assert got.columns == [*TYPED_COLUMNS, "payee", "payee_type", "payee_post_code"]
    assert rows_of(got.select("supplier", "payee", "payee_type", "payee_post_code")) == sorted([
        ("A.B. LIMITED", "A-B LTD", "Grant", "X11"), ("AB LTD", "A-B LTD", "Grant", "X11"), ("A-B LTD", "A-B LTD", "Grant", "X11"),
        ("A-B LTD", "A-B LTD", "Grant", "X11"), ("LIMITED ED", "LIMITED ED", "Unknown", None), ("--", "--", "Unknown", None),
        ("-", "-", "Unknown", None), (None, None, "Unknown", None)], key=repr)


def test_labels_in_force_on_the_day_of_payment(spark):
    date = lambda n: DAY + dt.timedelta(days=n)
    changes = spark.createDataFrame([
        (1, date(0), "Rent ", "Rents", "procurement"), (2, date(10), "Rent", "Leases", None),
        # Entered last but back-dated, and two entries for one date.
        (9, date(5), " Rent", None, "transfer"), (3, date(10), "Rent", "First try", "transfer"), (4, date(10), "Rent", "Leases", None),
        (5, date(0), "rent", "Other case", "transfer")], "change_id long, effective_from date, expense_type string, readable_label string, spend_class string")
    days = (-1, 0, 4, 5, 9, 10, 400)
    got = label_by_date(lines(spark, [{"expense_type": "Rent", "day": date(n)} for n in days]
                              + [{"expense_type": "Rent"}, {"day": date(1)}], publisher=False), changes)
    labels = {r.payment_date: (r.expense_label, r.spend_class) for r in got.where("expense_type IS NOT NULL").collect()}
    none = ("Rent", "unclassified")
    assert labels == {None: none, date(-1): none, date(0): ("Rents", "procurement"), date(4): ("Rents", "procurement"),
                      date(5): ("Rent", "transfer"), date(9): ("Rent", "transfer"), date(10): ("Leases", "unclassified"),
                      date(400): ("Leases", "unclassified")}
    assert [(r.expense_label, r.spend_class) for r in got.where("expense_type IS NULL").collect()] == [(None, "unclassified")]


def test_star_schema_keeps_keys_and_takes_the_place_of_the_last_run(spark):
    publishers = spark.createDataFrame([(1, "Body")], "publisher_id long, publisher_name string")
    categories = spark.createDataFrame([("Rent", "Rents", "procurement")], "expense_type string, readable_label string, spend_class string")
    target = tempfile.mkdtemp(prefix="star-")
    first = [{"supplier": s, "expense_type": "Rent", "day": DAY, "amount": "1"} for s in ("M", "T", None)]
    StarSchema(spark, target).write(lines(spark, first), publishers, categories)
    keys = {r.supplier: r.supplier_key for r in StarSchema(spark, target).joined().collect()}
    assert keys == {None: 0, "M": 1, "T": 2}
    second = [*first[1:], {"supplier": "A", "publisher_id": 5}, {"supplier": "A", "publisher_id": 5, "amount": "2"}]
    star = StarSchema(spark, target)
    star.write(lines(spark, second), publishers, categories)
    got = star.joined().select("supplier", "supplier_key", "publisher_name", "expense_label", "fiscal_year", "payment_month")
    rent = ("Body", "Rents", "FY2023-24", DAY.replace(day=1))
    assert rows_of(got) == sorted([("T", 2, *rent), (None, 0, *rent)] + [("A", 3, None, None, None, None)] * 2, key=repr)
    assert {r.supplier: r.supplier_key for r in star.table("suppliers").collect()} == keys | {"A": 3}
