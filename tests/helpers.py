"""Small tables built by the tests, in the declared schemas (missing columns are NULL)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerflow.sources.tables import SCHEMAS

OPEN = dt.date(4712, 12, 31)


def table(spark, name: str, rows: list[dict]):
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def ts(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2025, 1, day, hour, 0, 0)


def order(**kw) -> dict:
    """A payment order, cash unless told otherwise."""
    base = dict(
        id=1, num="1234567", status="0", note="n", grp="101", filial="382", fin_op_id=1, fin_op_code=1,
        created=dt.datetime(2025, 3, 4, 5, 6, 7), od=dt.date(2025, 3, 5), vltr=dt.date(2025, 3, 6), tex="Оплата",
        cash_sym="02", pyr_ls="40817810000000000001", pyr_cur="810", pyr_amount=money(100.5),
        pyr_np_fio="Иванов", pyr_np_idn="123", pyr_np_ls="40817810000000000001", rcp_ls="20202810000000000002",
        rcp_cur="810", rcp_amount=money(100.5), rcp_bik="044", rcp_name="Получатель", rcp_idn="777", rcp_bank="Банк",
    )
    base.update(kw)
    return base
