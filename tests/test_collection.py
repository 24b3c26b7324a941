"""The order log against a sequential model: one order at a time, in event order."""

from __future__ import annotations

import datetime as dt

from helpers import OPEN, money, table, ts
from pyspark.sql import functions as F

from ledgerflow.operators.blocks import lifecycle as L
from ledgerflow.plans import block_jobs
from ledgerflow.sources.ingest import split_collection_orders

TAG = "НомСчПл"


def _inputs(spark):
    contracts = table(
        spark,
        "contracts",
        [
            {"objid": 500, "s": "S1", "cur": "810"},
            {"objid": 501, "s": "S1", "cur": "840"},
            {"objid": 502, "s": "S2", "cur": None},
            {"objid": 503, "s": "S3", "cur": "978"},
        ],
    )
    numbers = table(
        spark,
        "account_numbers",
        [
            {"nns": "40817810000000000001", "s": "S1", "enddat": OPEN},
            {"nns": "40817810000000000001", "s": "S3", "enddat": dt.date(2020, 1, 1)},
            {"nns": "40817840000000000002", "s": "S2", "enddat": OPEN},
            {"nns": "40817810000000000003", "s": "S3", "enddat": dt.date(2021, 5, 1)},
        ],
    )
    lines = table(
        spark,
        "message_lines",
        [
            {"message_id": 1, "line_no": 1, "tag": TAG, "text_line": "40817810000000000001"},
            {"message_id": 1, "line_no": 1, "tag": TAG, "text_line": "40817810000000000001"},
            {"message_id": 2, "line_no": 1, "tag": TAG, "text_line": "40817840000000000002"},
            {"message_id": 3, "line_no": 1, "tag": TAG, "text_line": "40817810000000000001 "},
            {"message_id": 4, "line_no": 1, "tag": TAG, "text_line": "40817810000000000003"},
            {"message_id": 5, "line_no": 1, "tag": "Other", "text_line": "40817810000000000001"},
            {"message_id": 6, "line_no": 1, "tag": TAG, "text_line": "40817810000000000001"},
        ],
    )
    blocks = table(
        spark,
        "fund_blocks",
        [
            {"objid": 10, "dog_id": 500, "uuid": "U10", "state": "N", "sum_limit": money(100), "cur": "810", "date_b": ts(1), "priority": 7, "resolution": "R10", "reserve_number": "1"},
            {"objid": 11, "dog_id": 502, "uuid": "U11", "state": "P", "sum_limit": money(200), "cur": "840", "date_b": ts(1), "priority": 3},
            {"objid": 12, "dog_id": 500, "uuid": "U12", "state": "T", "sum_limit": money(300), "cur": "810", "date_b": ts(1), "date_e": ts(2)},
            {"objid": 13, "dog_id": 503, "uuid": "U1", "state": "S", "sum_limit": money(50), "cur": "978", "date_b": ts(1)},
        ],
    )
    base = dict(message_id=1, account_from_id=77, qty_to_pay=money(10), doc_number="D", doc_date=dt.date(2025, 1, 1), payment_condition="2")
    specs = [
        dict(request_id=1, event_time=ts(5), unique_code="U1", parent_doc_id=0),
        dict(request_id=2, event_time=ts(6), message_id=2, unique_code="U2", parent_doc_id=None, qty_to_pay=money(20)),
        dict(request_id=3, event_time=ts(7), message_id=3, unique_code="U3", parent_doc_id=0),
        dict(request_id=4, event_time=ts(8), message_id=4, unique_code="U4", parent_doc_id=0),
        dict(request_id=5, event_time=ts(9), message_id=5, unique_code="U5", parent_doc_id=0),
        dict(request_id=6, event_time=ts(10), unique_code="", parent_doc_id=0),
        dict(request_id=7, event_time=ts(11), unique_code="U7", parent_doc_id=0, qty_to_pay=None),
        dict(request_id=8, event_time=ts(12), unique_code="U10", parent_doc_id=10, qty_to_pay=money(60)),
        dict(request_id=9, event_time=ts(4), unique_code="U10", parent_doc_id=10, qty_to_pay=money(70)),
        dict(request_id=10, event_time=ts(13), unique_code="U11", parent_doc_id=11, qty_to_pay=money(0)),
        dict(request_id=11, event_time=ts(14), unique_code="U12", parent_doc_id=12, qty_to_pay=money(-1)),
        dict(request_id=12, event_time=ts(15), unique_code="U99", parent_doc_id=999),
        dict(request_id=13, event_time=ts(16), unique_code="U1", parent_doc_id=0),
        dict(request_id=14, event_time=ts(16), unique_code="U12", parent_doc_id=12, qty_to_pay=None),
        dict(request_id=15, event_time=ts(17), message_id=6, unique_code="U12", parent_doc_id=12, qty_to_pay=money(5)),
    ]
    orders = table(spark, "collection_orders", [{**base, **s} for s in specs])
    return orders, lines, numbers, contracts, blocks


def _sequential(orders, lines, numbers, contracts, blocks, base):
    """Model: apply the orders one at a time in (event_time, request_id) order."""
    acct = {}
    for r in lines:
        if r.tag == TAG:
            acct[r.message_id] = max(acct.get(r.message_id, r.text_line), r.text_line)
    keys = {}
    for n in numbers:
        if n.enddat >= OPEN:
            keys.setdefault(n.nns, set()).add(n.s)
    contract_of = {}
    for nns, ss in keys.items():
        ids = [c.objid for c in contracts if c.s in ss]
        if ids:
            contract_of[nns] = max(ids)
    table_ = {b.objid: b.asDict() for b in blocks}
    results = {}
    for o in sorted(orders, key=lambda o: (o.event_time, o.request_id)):
        uid = o.unique_code or None
        account = acct.get(o.message_id)
        contract = contract_of.get(account)
        matches = [b for b in table_.values() if b["objid"] == o.parent_doc_id]
        if len(matches) == 1:
            route = "CORRECT"
            parent = matches[0]
            if o.qty_to_pay is not None and o.qty_to_pay >= 0:
                parent["state"], parent["date_e"] = "T", o.event_time
                if o.qty_to_pay > 0:
                    nid = base + o.request_id
                    table_[nid] = {"objid": nid, "uuid": parent["uuid"], "dog_id": parent["dog_id"], "state": "N",
                                   "sum_limit": o.qty_to_pay, "priority": parent["priority"], "parent_id": parent["objid"]}
        elif contract is not None and not o.parent_doc_id:
            route = "CREATE"
            if uid is not None and o.qty_to_pay is not None:
                nid = base + o.request_id
                table_[nid] = {"objid": nid, "uuid": uid, "dog_id": contract, "state": "N", "sum_limit": o.qty_to_pay,
                               "priority": None, "parent_id": None, "cur": account[5:8]}
        else:
            route = "IGNORE"
        results[o.request_id] = (route, o.account_from_id, uid)
    live = {}
    for b in table_.values():
        if b["state"] not in (None, "T", "D"):
            live[b["uuid"]] = max(live.get(b["uuid"], b["objid"]), b["objid"])
    return {rid: (route, acc, live.get(uid)) for rid, (route, acc, uid) in results.items()}, table_


def test_routes_and_rejections(spark):
    orders, lines, numbers, contracts, blocks = _inputs(spark)
    base = L.id_base(blocks, orders)
    ctx = L.order_context(orders, lines, numbers, contracts, blocks)
    routes = {r.request_id: r.route for r in L.route_requests(ctx).collect()}
    # a trailing space, a closed number and a line with another tag find no contract
    assert routes[3] == routes[4] == routes[5] == "IGNORE"
    assert routes[12] == "IGNORE" and routes[8] == "CORRECT" and routes[1] == "CREATE"
    created = {r.request_id: r for r in L.create_blocks(ctx, base).collect()}
    assert set(created) == {1, 2, 13}
    assert created[1].dog_id == 501 and created[1].cur == "810" and created[2].cur == "840"
    corr = {r.request_id: r for r in L.correct_blocks(ctx, blocks, spark.createDataFrame([], "block_id bigint, kind string, amount decimal(18,2), posted_at timestamp_ntz, uno string"), contracts, base).collect()}
    assert corr[8].outcome == "REOPENED" and corr[8].priority == 7 and corr[8].reserve_number == "2" and corr[8].cur == "810"
    assert corr[10].outcome == "CLOSED" and corr[10].new_limit is None
    assert corr[11].outcome == "REJECTED" and corr[11].parent_date_e is None
    assert corr[14].outcome == "REJECTED"


def test_correction_carries_reserve(spark):
    orders, lines, numbers, contracts, blocks = _inputs(spark)
    base = L.id_base(blocks, orders)
    movements = table(
        spark,
        "block_movements",
        [
            {"block_id": 10, "kind": "RESERVE", "amount": money(200), "posted_at": ts(1), "uno": "a"},
            {"block_id": 10, "kind": "TRANSFER", "amount": money(30), "posted_at": ts(1), "uno": "b"},
        ],
    )
    ctx = L.order_context(orders, lines, numbers, contracts, blocks)
    corr = {r.request_id: r for r in L.correct_blocks(ctx, blocks, movements, contracts, base).collect()}
    assert corr[8].reserve == money(200) and corr[8].new_limit == money(60)


def test_tax_dates(spark):
    dates = ["15.3.2025", "01/02/2025", "1-2-2025", "31.02.2025", "0", "abc", "2025-04-30", " 0 ", "", None]
    orders = table(
        spark,
        "collection_orders",
        [{"request_id": i, "event_time": ts(1), "message_id": 1, "tax_date": d, "tax_number_doc": "  N1 "} for i, d in enumerate(dates)],
    )
    ctx = orders.withColumn("route", F.lit("CREATE"))
    got = {r.request_id: (r.doc_date, r.outcome, r.doc_number) for r in L.create_tax_details(ctx).collect()}
    assert got[0] == (dt.date(2025, 3, 15), "OK", "N1")
    assert got[1][0] == dt.date(2025, 2, 1) and got[2][0] == dt.date(2025, 2, 1)
    for i in (3, 4, 5, 6, 7):
        assert got[i][:2] == (None, "FAILED")
    assert got[8][:2] == (None, "OK") and got[9][:2] == (None, "OK")


def test_budget_codes_get_one_id_each(spark):
    orders = table(
        spark,
        "collection_orders",
        [{"request_id": i, "event_time": ts(1), "message_id": i, "kbk": k} for i, k in enumerate(["A", "B", "A", "", None, "a", "A "])],
    )
    got = {r.kbk: r.code_id for r in L.register_budget_codes(orders).collect()}
    assert set(got) == {"A", "B", "a", "A "}
    assert len(set(got.values())) == 4 and min(got.values()) > 0
    dictionary = spark.createDataFrame([(40, "96", "B"), (90, "7", "A")], "id long, ntype string, name string")
    again = {r.kbk: r.code_id for r in L.register_budget_codes(orders, dictionary).collect()}
    assert again == {"B": 40, "A": 41, "A ": 42, "a": 43}


def test_places_do_not_depend_on_ranges(spark):
    from ledgerflow.operators import running

    names = sorted(f"{i * 7919 % 1000:03}" for i in range(1000))
    placed = running.in_order(spark.createDataFrame([(n,) for n in reversed(names)], "name string").repartition(7), "name")
    assert [r.name for r in sorted(placed.collect(), key=lambda r: r.place)] == names
    assert placed.agg({"place": "min"}).first()[0] == 1 and running.in_order(placed.limit(0).select("name"), "name").isEmpty()


def test_maintained_blocks_do_not_depend_on_the_periods(spark, workdir):
    orders, lines, numbers, contracts, blocks = _inputs(spark)
    recalls = [
        {"request_id": 1, "event_time": ts(6), "doc_id": 10},  # a later correction closes it again
        {"request_id": 2, "event_time": ts(16), "doc_id": 13},
        {"request_id": 3, "event_time": ts(16), "doc_id": 999},
    ]
    tables = {
        "collection_orders": orders, "message_lines": lines, "account_numbers": numbers, "contracts": contracts, "fund_blocks": blocks,
        "order_recalls": table(spark, "order_recalls", recalls), "block_movements": table(spark, "block_movements", []),
        "lookups": table(spark, "lookups", [{"list": "banks", "id": 0, "key1": "B", "value1": "Bank"}]),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{workdir}/{name}.parquet")
    once = block_jobs.maintain_fund_blocks(spark, workdir, f"{workdir}/year", "year")
    weekly = block_jobs.maintain_fund_blocks(spark, workdir, f"{workdir}/week", "week")
    again = block_jobs.maintain_fund_blocks(spark, workdir, f"{workdir}/week", "week")
    rows = sorted(map(str, once.collect()))
    assert rows == sorted(map(str, weekly.collect())) == sorted(map(str, again.collect()))
    # Requests that arrive after their period was committed are applied by the next run.
    log, late = ("collection_orders", "order_recalls"), f"{workdir}/late"
    for name, df in tables.items():
        df = df.where("request_id % 3 <> 1") if name in log else df
        df.write.parquet(f"{late}/{name}.parquet")
    block_jobs.maintain_fund_blocks(spark, late, f"{workdir}/split", "month")
    for name in log:
        tables[name].where("request_id % 3 = 1").write.mode("append").parquet(f"{late}/{name}.parquet")
    assert rows == sorted(map(str, block_jobs.maintain_fund_blocks(spark, late, f"{workdir}/split", "month").collect()))
    given = {r.origin_id: (r.state, r.date_e) for r in once.where("origin = 'GIVEN'").collect()}
    assert given[10] == ("T", ts(12)) and given[13] == ("T", ts(16)) and given[12] == ("T", ts(17))
    added = {r.origin_id: (r.parent_id, r.sum_limit) for r in once.where("origin = 'ORDER'").collect()}
    assert added[8] == (10, money(60)) and added[1] == (None, money(10)) and 11 not in added


def test_orders_without_a_key_are_set_aside(spark):
    orders = table(
        spark,
        "collection_orders",
        [
            {"request_id": 1, "event_time": ts(1), "message_id": 1, "kbk": "", "purpose": " "},
            {"request_id": 2, "event_time": None, "message_id": None},
            {"request_id": None, "event_time": ts(1), "message_id": 3},
        ],
    )
    accepted, quarantined = split_collection_orders(orders)
    assert [(r.request_id, r.kbk, r.purpose) for r in accepted.collect()] == [(1, None, " ")]
    assert {r.request_id: r.reason for r in quarantined.collect()} == {2: "missing event_time; missing message_id", None: "missing request_id"}


def test_payee_details_take_the_bank_from_the_directory(spark):
    valid = {"event_time": ts(1), "message_id": 1, "unique_code": "u", "qty_to_pay": money(5)}
    orders = table(
        spark,
        "collection_orders",
        [
            {"request_id": 1, **valid, "payee_bank_bic": "044", "payee_name": "N", "payee_account": "A", "payee_bank_account": "C"},
            {"request_id": 2, **valid, "payee_bank_bic": "045"},
            {"request_id": 3, **valid, "unique_code": None},
            {"request_id": 4, **valid, "qty_to_pay": None},
        ],
    )
    banks = spark.createDataFrame([("044", "Банк", "Тверь"), ("044", "Банк", "Тверь")], "bic string, name string, city string")
    rows = {r.request_id: r for r in L.create_payee_details(orders.withColumn("route", F.lit("CREATE")), 100, banks).collect()}
    assert set(rows) == {1, 2} and L.create_payee_details(orders.withColumn("route", F.lit("CORRECT")), 100, banks).isEmpty()
    assert (rows[1].payee_id, rows[1].block_id, rows[1].bank_name, rows[1].bank_city) == (-101, 101, "Банк", "Тверь")
    assert (rows[1].name, rows[1].account, rows[1].corr_account, rows[1].priority) == ("N", "A", "C", 3)
    assert rows[2].bank_name is None
