"""Every job with a SQL twin returns the same rows as the twin run in DuckDB,
on the medium folder and on the folder of odd rows (NULLs, repeats, repeated
keys)."""

from __future__ import annotations

import importlib

import pytest

from tests.oracle import assert_matches_sql

MODULES = ["reports", "profiles", "publishing", "categories", "links", "outputs", "ingest", "streams", "payments", "payees"]
SHARED = {"TYPED_LEDGER_SQL", "CLEAN_LEDGER_SQL", "PUBLISHER_LINES_SQL", "CURRENT_LINES_SQL"}


# These apply dozens of batches, so one folder has to do.
STORED = ["stored"]


def _pairs(modules):
    for m in modules:
        mod = importlib.import_module(f"ledgerlens.plans.{m}")
        for name, value in vars(mod).items():
            if name.endswith("_SQL") and not name.startswith("_") and name not in SHARED:
                job = getattr(mod, name[:-4].lower(), None)
                if job is not None and isinstance(value, str) and job.__module__ == mod.__name__:
                    yield pytest.param(job, value, id=f"{m}.{job.__name__}")


PAIRS = list(_pairs(MODULES))


@pytest.mark.parametrize("job,sql", PAIRS)
def test_matches_sql_on_medium(spark, sf_medium, job, sql):
    assert_matches_sql(job(spark, sf_medium), sf_medium, sql)


@pytest.mark.parametrize("job,sql", PAIRS + list(_pairs(STORED)))
def test_matches_sql_on_odd_rows(spark, sf_odd, job, sql):
    assert_matches_sql(job(spark, sf_odd), sf_odd, sql)
