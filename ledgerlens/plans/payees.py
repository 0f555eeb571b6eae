"""Jobs that find out which supplier names mean the same payee."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import aliases, payees
from ledgerlens.plans.ledger import CLEAN_LEDGER_SQL, clean_ledger, typed_ledger, with_ledger


def supplier_alias_candidates(spark: SparkSession, folder: str, max_distance: int = 4) -> DataFrame:
    """Pairs of supplier names a few characters apart that share a post code."""
    return aliases.alias_candidates(typed_ledger(spark, folder), max_distance)


def resolve_payees(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines with one name, type and post code per payee."""
    return payees.resolve_payees(clean_ledger(spark, folder))


def _most_frequent(name: str, value: str) -> str:
    return (f"{name} AS (SELECT k, v AS {name} FROM (SELECT k, {value} AS v, count(*) AS n FROM keyed GROUP BY ALL) "
            "WHERE k IS NOT NULL AND v IS NOT NULL QUALIFY row_number() OVER (PARTITION BY k ORDER BY n DESC, v) = 1)")


RESOLVE_PAYEES_SQL = with_ledger("""
SELECT keyed.* EXCLUDE (k), payee, coalesce(payee_type, 'Unknown') AS payee_type, payee_post_code
FROM keyed LEFT JOIN payee USING (k) LEFT JOIN payee_type USING (k) LEFT JOIN payee_post_code USING (k)""",
    CLEAN_LEDGER_SQL, r"""keyed AS (
  SELECT *, CASE WHEN regexp_replace(supplier, '[^\p{L}\p{Nd}]+', '', 'g') = '' THEN supplier
                 ELSE regexp_replace(regexp_replace(supplier, '[^\p{L}\p{Nd}]+', '', 'g'), 'LIMITED$', 'LTD') END AS k
  FROM clean)""", _most_frequent("payee", "supplier"), _most_frequent("payee_type", "nullif(supplier_type, 'Unknown')"),
    _most_frequent("payee_post_code", r"nullif(upper(regexp_replace(supplier_post_code, '[\s\p{Z}]+', '', 'g')), '')"))
