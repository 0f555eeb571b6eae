"""Supplier names linked through shared transaction numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.graph import linked_groups
from ledgerlens.plans.ledger import CLEAN_LEDGER_SQL, typed_ledger, with_ledger


def linked_supplier_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Suppliers joined, directly or through others, by a shared transaction number.

    Such groups often are aliases of one payee; each supplier of a group of
    two or more gets the group's least name as its id and the group's size.
    """
    return linked_groups(typed_ledger(spark, folder), "supplier", "transaction_number")


# Components by transitive closure over shared transaction numbers; every
# supplier reaches itself through any neighbour, so the reach set is the component.
LINKED_SUPPLIER_GROUPS_SQL = with_ledger("""
, p AS (SELECT DISTINCT supplier, transaction_number FROM clean
        WHERE supplier IS NOT NULL AND transaction_number IS NOT NULL),
e AS (SELECT DISTINCT a.supplier AS s, b.supplier AS t FROM p a JOIN p b USING (transaction_number)
      WHERE a.supplier <> b.supplier),
r(s, t) AS (SELECT s, t FROM e UNION SELECT r.s, e.t FROM r JOIN e ON r.t = e.s)
SELECT s AS supplier, min(t) AS group_id, count(DISTINCT t) AS group_size
FROM (SELECT s, t FROM r UNION SELECT s, s FROM r) GROUP BY s""", CLEAN_LEDGER_SQL,
    recursive=True)
