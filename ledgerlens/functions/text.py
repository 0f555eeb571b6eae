"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode space separators (category Zs): U+0020, U+00A0, U+1680,
# U+2000 to U+200A, U+202F, U+205F and U+3000. Tabs and line breaks are not
# among them and are never trimmed.
SPACE_SEPARATORS = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing space separators; case and inner text stay."""
    return F.btrim(_col(c), F.lit(SPACE_SEPARATORS))


def normalize_name(c: Column | str) -> Column:
    """Upper-case, then trim: the payee key used to merge spellings.

    Sharp s has no one-letter capital in Java's mapping (it becomes 'SS'), so
    it is mapped to the capital sharp s first; every other letter takes its
    Unicode capital. Inner spaces and punctuation are kept.
    """
    return trim_spaces(F.upper(F.translate(_col(c), "\u00df", "\u1e9e")))


def fill_blank(c: Column | str, default: str = "Unknown") -> Column:
    """Trim, then replace an empty or NULL value with ``default``."""
    return F.coalesce(F.nullif(trim_spaces(c), F.lit("")), F.lit(default))


def is_blank(c: Column | str) -> Column:
    """True for '' or text made only of space separators; NULL for NULL."""
    return trim_spaces(c) == F.lit("")
