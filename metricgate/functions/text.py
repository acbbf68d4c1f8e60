"""Text and calendar expressions shared by the operators."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character of Unicode category Zs (space separators: U+0020, U+00A0,
# U+2000..U+200A, U+3000, ...), taken from the Unicode database. Tabs and line
# breaks are not Zs and are kept.
SPACE_SEPARATORS = "".join(chr(c) for c in range(sys.maxunicode + 1)
                           if unicodedata.category(chr(c)) == "Zs")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing Unicode space separators; NULL stays NULL.

    ``btrim`` with the fixed set of separators works on the UTF-8 bytes
    directly, without a regular expression per value.
    """
    return F.btrim(_col(c), F.lit(SPACE_SEPARATORS))


def month_key(date_col: Column | str) -> Column:
    """The 'YYYY-MM' month of a date, NULL for a NULL date."""
    return F.date_format(_col(date_col), "yyyy-MM")


def month_close(month: Column | str) -> Column:
    """00:00 UTC on the 6th day of the month after a 'YYYY-MM' month: when it closes."""
    first = F.to_date(F.concat(_col(month), F.lit("-01")), "yyyy-MM-dd")
    following = F.add_months(first, 1)
    return F.make_timestamp(F.year(following), F.month(following), F.lit(6),
                            F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def previous_month(month: Column | str) -> Column:
    """The 'YYYY-MM' month just before a 'YYYY-MM' month (2026-01 gives 2025-12)."""
    first = F.to_date(F.concat(_col(month), F.lit("-01")), "yyyy-MM-dd")
    return F.date_format(F.add_months(first, -1), "yyyy-MM")


def next_month(month: Column | str) -> Column:
    """The 'YYYY-MM' month just after a 'YYYY-MM' month (2025-12 gives 2026-01)."""
    first = F.to_date(F.concat(_col(month), F.lit("-01")), "yyyy-MM-dd")
    return F.date_format(F.add_months(first, 1), "yyyy-MM")
