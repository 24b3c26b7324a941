"""Typed intake of staged collection orders, with malformed rows quarantined.

Rows are read with the declared schema, empty strings become NULL (the message side
stores '' for an absent field; values made of spaces are kept as they are), and rows
missing one of the keys every later step relies on are set aside with a reason
instead of failing the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.sources.tables import blanks_to_null

REQUIRED = ("request_id", "event_time", "message_id")


def quarantine_reason() -> F.Column:
    reasons = [F.when(F.col(c).isNull(), F.lit(f"missing {c}")) for c in REQUIRED]
    return F.concat_ws("; ", *reasons)


def split_collection_orders(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined): accepted rows have every key; quarantined carry ``reason``."""
    typed = blanks_to_null(orders)
    ok = F.lit(True)
    for c in REQUIRED:
        ok = ok & F.col(c).isNotNull()
    accepted = typed.where(ok)
    quarantined = typed.where(~ok).select("*", quarantine_reason().alias("reason"))
    return accepted, quarantined
