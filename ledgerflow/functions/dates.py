"""Date expressions: the ledger's day-month-year text and its output formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.text import col_

# Day and month of one or two digits, a four-digit year, separated by '.', '/' or '-'.
DMY_PATTERN = r"^(\d{1,2})[./-](\d{1,2})[./-](\d{4})$"


def parse_dmy(c: str | Column) -> Column:
    """Read day-month-year text as a date; NULL when it is not a real calendar date.

    '15.3.2025' and '01/02/2025' read; '0', '31.02.2025', '2025-04-30' and 'abc' do not.
    """
    c = col_(c)
    day = F.regexp_extract(c, DMY_PATTERN, 1)
    month = F.regexp_extract(c, DMY_PATTERN, 2)
    year = F.regexp_extract(c, DMY_PATTERN, 3)
    iso = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(c.rlike(DMY_PATTERN), F.try_to_date(iso, "yyyy-MM-dd"))


def dmy_slash(c: str | Column) -> Column:
    """Date as dd/MM/yyyy, the export's date format."""
    return F.date_format(col_(c), "dd/MM/yyyy")


def dmy_dot(c: str | Column) -> Column:
    """Date as dd.MM.yyyy, the tax document's date format."""
    return F.date_format(col_(c), "dd.MM.yyyy")
