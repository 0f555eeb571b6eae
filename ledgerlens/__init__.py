"""Spark-native analytics for published payment ledgers.

Public bodies publish one spreadsheet of payments per month. This library
loads such files, profiles their quality, types and cleans the lines, removes
true copies while keeping split payments, and reports spend: totals, top
suppliers, concentration, monthly trends, category tiers, revisions and
publication checks. Every operator is a DataFrame-to-DataFrame function built
from Spark's own expressions, so Catalyst plans the work and it scales out.
"""

__version__ = "0.1.0"
