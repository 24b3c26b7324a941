"""The audit log does not depend on how steps were split into runs."""

from __future__ import annotations

import random

from helpers import ts
from pyspark.sql import functions as F
from test_collection import _inputs, table

from ledgerflow.plans import audit_log
from ledgerflow.sources.snapshots import latest_version


def _steps(spark):
    pick = random.Random(2)
    rows = []
    for request in range(80):
        for step in pick.choice([["ADD_BLOCK", "TAX_DETAILS"], ["CORRECTION"], ["RECALL"]]):
            rows.append((request, step, ts(pick.randrange(1, 20)), pick.choice([None, 1, 2]), pick.choice([None, "", "u", "v"]), pick.choice(["SUCCESS", "ERROR"])))
    return rows, spark.createDataFrame(rows, audit_log.STEPS.replace(", month date", "")).withColumn("month", F.trunc("event_date", "week").cast("date"))


def test_last_attempt_settles_earlier_runs(spark, workdir):
    rows, steps = _steps(spark)
    last = {}
    for request, step, at, contract, uid, status in rows:
        if step in ("ADD_BLOCK", "TAX_DETAILS") and uid and contract:
            last[uid, contract, step] = max(last.get((uid, contract, step), (ts(1), -1, "")), (at, request, status))
    want = set()
    for request, step, at, contract, uid, status in rows:
        _, by, decided = last.get((uid, contract, step), (None, request, status)) if step in ("ADD_BLOCK", "TAX_DETAILS") else (None, request, status)
        want.add((request, step, at, decided, by))
    for name, parts in {"once": 1, "split": 3}.items():
        for part in reversed(range(parts)):
            audit_log.add_steps(f"{workdir}/{name}", steps.where(F.col("request_id") % parts == part))
        got = [tuple(r) for r in audit_log.audit_log(spark, f"{workdir}/{name}").collect()]
        assert len(got) == len(rows) and set(got) == want
    audit_log.add_steps(f"{workdir}/split", steps.where("request_id < 50"))
    assert latest_version(spark, f"{workdir}/split") == 3
    assert audit_log.audit_log(spark, f"{workdir}/none").isEmpty()


def test_steps_have_their_own_outcome(spark):
    orders, lines, numbers, contracts, blocks = _inputs(spark)
    recalls = table(spark, "order_recalls", [{"request_id": 1, "event_time": ts(6), "doc_id": 10}, {"request_id": 2, "event_time": ts(6), "doc_id": 999}])
    steps = audit_log.audit_steps(orders, recalls, lines, numbers, contracts, blocks, table(spark, "block_movements", []))
    found = {(r.request_id, r.type_oper): r.own_status for r in steps.collect()}
    assert found[1, "RECALL"] == "SUCCESS" and found[2, "RECALL"] == "ERROR"
    assert set(found.values()) == {"SUCCESS", "ERROR"} and {step for _, step in found} >= {"ADD_BLOCK", "PAYEE_DETAILS", "TAX_DETAILS", "CORRECTION"}
