"""Text expressions with the ledger's conventions: empty text is absent, one space is a sentinel."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_blank(c: str | Column) -> Column:
    """NULL for an empty string, the value otherwise (the ledger stores '' as NULL)."""
    c = col_(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def is_missing(c: str | Column) -> Column:
    """True for NULL, '' and a single space, the three spellings of 'no value'."""
    c = col_(c)
    return c.isNull() | c.isin("", " ")


def present(c: str | Column) -> Column:
    return ~is_missing(c)


def account_class(c: str | Column) -> Column:
    """Ledger class of an account number: its first five characters."""
    return F.substring(col_(c), 1, 5)


def account_marker(c: str | Column) -> Column:
    """Fourteenth character of an account number (a budget marker)."""
    return F.substring(col_(c), 14, 1)


def account_currency(c: str | Column) -> Column:
    """Characters 6 to 8 of an account number: its currency code."""
    return F.substring(col_(c), 6, 3)


def starts(c: str | Column, *prefixes: str) -> Column:
    """True when the text starts with any prefix; NULL text gives False."""
    c = col_(c)
    test = F.lit(False)
    for p in prefixes:
        test = test | c.startswith(p)
    return F.coalesce(test, F.lit(False))


def in_set(c: str | Column, *values: str) -> Column:
    """``isin`` with NULL folded to False, as a failed test takes the ELSE branch."""
    return F.coalesce(col_(c).isin(*values), F.lit(False))


def eq(a: str | Column, b: str | Column | object) -> Column:
    """Equality with NULL folded to False."""
    other = b if isinstance(b, Column) else F.lit(b)
    return F.coalesce(col_(a) == other, F.lit(False))


def cat(*parts: str | Column) -> Column:
    """Concatenation where NULL acts as empty text, as in PL/SQL."""
    return F.concat_ws("", *[col_(p) for p in parts])


def before_delimiter(c: str | Column, delim: str = "//") -> Column:
    """Text before the first delimiter, or the whole text when it has none."""
    c = col_(c)
    return F.when(F.instr(c, delim) > 0, F.substring_index(c, delim, 1)).otherwise(c)


def decimal_text(c: str | Column) -> Column:
    """Shortest decimal text with a dot and no exponent: 100.5, 100, .5, -.5, 0.

    This is how the ledger prints a number converted implicitly to text.
    """
    s = col_(c).cast("string")
    no_zeros = F.regexp_replace(s, r"(\.\d*?)0+$", "$1")
    no_dot = F.regexp_replace(no_zeros, r"\.$", "")
    lead = F.regexp_replace(no_dot, r"^(-?)0\.", "$1.")
    return F.when(col_(c).isNull(), F.lit(None).cast("string")).otherwise(
        F.when(lead.isin("", "-"), F.lit("0")).otherwise(lead)
    )
