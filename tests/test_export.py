"""Export: text rules, numbers, thresholds, a golden cash document and the CP866 files."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from helpers import money, order, table
from pyspark.sql import functions as F

from ledgerflow.config import ExportConfig
from ledgerflow.functions.text import decimal_text
from ledgerflow.operators.export import fx, interbank, internal, layouts, prepare
from ledgerflow.plans import export as pipeline
from ledgerflow.sources import export_files

NOW = dt.datetime(2026, 1, 1, 9, 8, 7)


def test_decimal_text(spark):
    df = spark.createDataFrame([(money(100.5),), (money(100),), (money(0.5),), (money(-0.5),), (money(0),), (None,)], "a decimal(18,2)")
    assert [r[0] for r in df.select(decimal_text(F.col("a"))).collect()] == ["100.5", "100", ".5", "-.5", "0", None]


def test_purpose_cleaning_and_chunks(spark):
    texts = {1: None, 2: "", 3: "a" * 80, 4: "b" * 81, 5: "  x\r\ny\n " + "c" * 300, 6: "\tz "}
    orders = table(spark, "payment_orders", [order(id=i, tex=t) for i, t in texts.items()])
    clean = {r.id: r.purpose for r in prepare.clean_purpose(orders).collect()}
    assert clean[1] is None and clean[2] is None and clean[6] == "\tz"
    assert clean[5].startswith("x y ") and len(clean[5]) == 254 - 2 - 1
    lines = prepare.purpose_lines(orders).collect()
    count = {i: sum(1 for r in lines if r.id == i) for i in texts}
    assert count == {1: 0, 2: 0, 3: 1, 4: 2, 5: 4, 6: 1}
    last = [r for r in lines if r.id == 5 and r.line_no == 4][0]
    assert last.tag == "ПРИМ4" and len(last.chunk) == len(clean[5]) - 240
    assert "".join(r.chunk for r in sorted((r for r in lines if r.id == 5), key=lambda r: r.line_no)) == clean[5]


def test_document_numbers(spark):
    orders = table(
        spark,
        "payment_orders",
        [
            order(id=1, fin_op_code=7, num="1234567"),
            order(id=2, fin_op_code=7, num="123"),
            order(id=3, fin_op_code=7, num="123", fin_op_id=147),
            order(id=4, fin_op_code=1, pyr_ls="20208810000000000001", rcp_ls="20202810000000000001"),
            order(id=5, fin_op_code=1, pyr_ls="20208810000000000001", rcp_ls="20202810000000000001"),
        ],
    )
    ops = table(spark, "order_ops", [{"order_id": 3, "uno": "U3"}, {"order_id": 4, "uno": "U4"}, {"order_id": 5, "uno": "A"}, {"order_id": 5, "uno": "B"}])
    got = {r.id: (r.doc_num, r.display_num, r.outcome) for r in prepare.resolve_doc_numbers(orders, ops).collect()}
    assert got == {
        1: ("1234567", "234567", "OK"),
        2: ("123", None, "OK"),
        3: ("U3", "123", "OK"),
        4: ("U4", None, "OK"),
        5: (None, None, "FAILED"),
    }


def test_new_recipient_window(spark):
    od = dt.date(2025, 6, 1)
    rows = [
        order(id=1, fin_op_code=7, rcp_ls="40702810000000000009", rcp_bik="B1", rcp_amount=money(100000), od=od),
        order(id=2, fin_op_code=1, rcp_ls="40702810000000000009", rcp_bik="B1", od=od - dt.timedelta(days=365)),
        order(id=3, fin_op_code=7, rcp_ls="40702810000000000008", rcp_bik="B1", rcp_amount=money(100000), od=od),
        order(id=4, fin_op_code=1, rcp_ls="40702810000000000008", rcp_bik="B1", od=od - dt.timedelta(days=366)),
        order(id=5, fin_op_code=1, rcp_ls="40702810000000000008", rcp_bik="B1", od=od),
        order(id=6, fin_op_code=7, rcp_ls="40702810000000000007", rcp_bik="B1", rcp_amount=money(99999.99), od=od),
        order(id=7, fin_op_code=7, rcp_ls="50702810000000000007", rcp_bik="B1", rcp_amount=money(500000), od=od),
    ]
    got = {r.id: r.new_recipient for r in interbank.flag_new_recipients(table(spark, "payment_orders", rows)).collect()}
    assert got == {1: False, 3: True, 6: False, 7: False}


def test_internal_party_threshold(spark):
    names = spark.createDataFrame([(1, "A//B//"), (2, "A//B//"), (3, "СВОЙ БАНК")], "id bigint, payer_name_norm string")
    orders = table(
        spark,
        "payment_orders",
        [
            order(id=1, fin_op_code=5, rcp_amount=money(14999.99)),
            order(id=2, fin_op_code=5, rcp_amount=money(15000), fin_op_id=148),
            order(id=3, fin_op_code=5, pyr_np_fio="ООО СВОЙ БАНК", rcp_name="СВОЙ БАНК"),
        ],
    )
    got = {r.id: r for r in internal.internal_party_fields(orders, names, ExportConfig(own_bank_name="СВОЙ БАНК")).collect()}
    assert (got[1].payer_inn, got[1].payer_name, got[1].payer_account) == (None, "A", None)
    assert (got[2].payer_inn, got[2].payer_name, got[2].payer_account) == ("123", "A//B//", "40817810000000000001")
    assert got[3].payer_name is None and got[3].recipient_name is None


def test_gain_loss_side(spark):
    rows = [(1, money(100), money(9000), "91"), (2, money(100), money(9000), "90"), (3, money(100), money(9000), None), (4, money(0), money(9000), "90")]
    df = spark.createDataFrame(rows, "id bigint, pyr_amount decimal(18,2), rcp_amount decimal(18,2), n string").select(
        "id", "pyr_amount", "rcp_amount", F.col("n").cast("decimal(18,8)").alias("nrate"),
        F.lit(None).cast("bigint").alias("margin_id"), F.lit("40817").alias("pyr_ls"), F.lit("40702").alias("rcp_ls"),
        F.lit("INC").alias("income_account"), F.lit("EXP").alias("expense_account"),
    )
    cols = fx.fx_gain_loss_columns()
    got = {r.id: (r.a, r.z) for r in df.select("id", cols["gain_loss_account"].alias("a"), cols["zero_divisor"].alias("z")).collect()}
    assert got == {1: ("INC", False), 2: ("EXP", False), 3: ("EXP", False), 4: ("EXP", True)}


def test_cp866_bytes():
    assert export_files.encode_document("ДАТА №") == bytes([0x84, 0x80, 0x92, 0x80, 0x20, 0xFC, 0x0A])
    assert export_files.encode_document("€") == b"?\n"


def _cash_inputs(spark, **kw):
    orders = table(spark, "payment_orders", [order(**kw)])
    ops = table(spark, "order_ops", [{"order_id": 1, "uno": "U1"}])
    empty_links = table(spark, "fx_links", [])
    empty_tax = table(spark, "tax_details", [])
    kinds = spark.createDataFrame([("40817", "20202", "9")], "debit_class string, credit_class string, kind string")
    return pipeline.ExportInputs(orders, ops, empty_links, empty_tax, lookups={"op_kinds": kinds})


GOLDEN_CASH = "\n".join(
    [
        "%КАССДОК",
        "НОМЕР     :1234567",
        "ДАТАВВОДА :04/03/2025",
        "ВРЕМЯ     :05:06:07",
        "ДАТА      :06/03/2025",
        "ПЛАН      :Новый план",
        "ФИЛИАЛ    :000",
        "ОБЛАСТЬ   :Баланс",
        "ПАЧКА     :101",
        "ОПЕРАЦИЯ  :9",
        "ВАЛЮТА    :810",
        "ДЕБЕТ     :40817810000000000001",
        "КРЕДИТ    :20202810000000000002",
        "СУММА     :100.5",
        "СИМКАСС   :02",
        "СУММАКАСС :100.5",
        "ПРИМ1     :Оплата",
        "%END",
    ]
)


def test_golden_cash_document_and_files(spark, workdir):
    run = pipeline.export_payment_orders(_cash_inputs(spark), NOW)
    docs = run.documents.collect()
    assert len(docs) == 1 and docs[0].text == GOLDEN_CASH
    out = run.outcomes.collect()[0]
    assert out.outcome == "EXPORTED" and out.file_name == "CFT_382_101_1234567_090807.exp" and out.directory == "382"
    st = run.statuses.collect()[0]
    assert st.status == "2" and st.note == "nЭкспортирован 01/01/26 09:08:07 в файл CFT_382_101_1234567_090807.exp"
    reg = run.registry.collect()[0]
    assert reg.order_id == 1 and reg.file_text == GOLDEN_CASH
    manifest = export_files.write_export_files(
        run.documents.select("directory", "file_name", F.col("order_id").alias("seq"), "text"), f"{workdir}/files", f"{workdir}/m"
    ).collect()
    assert len(manifest) == 1
    with open(os.path.join(workdir, "files", "382", "CFT_382_101_1234567_090807.exp"), "rb") as fh:
        assert fh.read() == (GOLDEN_CASH + "\n").encode("cp866")


def test_enriched_orders_are_not_stored_on_the_way_to_documents(spark, monkeypatch):
    inputs, stored = _cash_inputs(spark), []
    kind = type(inputs.orders)
    store = kind.checkpoint
    monkeypatch.setattr(kind, "checkpoint", lambda frame, *args: stored.append(set(frame.columns)) or store(frame, *args))
    assert [row.text for row in pipeline.export_payment_orders(inputs, NOW).documents.collect()] == [GOLDEN_CASH]
    assert any("text" in columns for columns in stored)
    assert not any({"payer_name_norm", "gain_loss_account"} & columns for columns in stored)


def test_gates(spark):
    calendar = spark.createDataFrame([(dt.date(2025, 3, 5), dt.date(4012, 12, 31))], "dcomp date, dreal date")
    daily = spark.createDataFrame([("20202810000000000002",)], "account string")
    rows = [
        order(id=1, pyr_ls="30233810000000000001"),
        order(id=2, pyr_ls="30233810000000000001", od=dt.date(2025, 3, 7)),
        order(id=3, grp="99999"),
        order(id=4, pyr_ls="30233810000000000001", grp="99999"),
        order(id=5, fin_op_code=9),
        order(id=6, status="2"),
    ]
    inp = pipeline.ExportInputs(
        table(spark, "payment_orders", rows), table(spark, "order_ops", []), table(spark, "fx_links", []),
        table(spark, "tax_details", []), lookups={"calendar": calendar, "daily_accounts": daily},
    )
    run = pipeline.export_payment_orders(inp, NOW)
    got = {r.order_id: r.outcome for r in run.outcomes.collect()}
    assert got == {1: "HELD", 2: "EXPORTED", 3: "SKIPPED", 4: "HELD", 5: "EMPTY"}
    status = {r.id: r.status for r in run.statuses.collect()}
    assert status[1] == "1" and status[2] == "2" and status[3] == "2"


def test_registry_cut_and_whole_file(spark, workdir):
    run = pipeline.export_payment_orders(_cash_inputs(spark, tex="x" * 254, cash_sym="1" * 5000), NOW)
    reg = run.registry.collect()[0]
    doc = run.documents.collect()[0]
    assert len(reg.file_text) == 4000 and len(doc.text) > 4000 and doc.text.startswith(reg.file_text)


def test_conversion_pair_is_one_document(spark):
    rows = [
        order(id=1, fin_op_code=3, pyr_cur="810", rcp_cur="840", pyr_ls="40817810000000000001", rcp_ls="40817840000000000001",
              pyr_amount=money(9000), rcp_amount=money(100), rate=None, nrate=None),
        order(id=2, fin_op_code=9, pyr_ls="40817810000000000001", pyr_cur="810", pyr_amount=money(10), rcp_amount=money(10)),
    ]
    ops = table(spark, "order_ops", [{"order_id": 1, "uno": "C"}, {"order_id": 2, "uno": "M"}])
    links = table(spark, "fx_links", [{"dt_uno": "C", "marg_uno": "M"}])
    for requested, owner in (([1], 1), ([2], 2), ([1, 2], 1)):
        orders = table(spark, "payment_orders", rows)
        inp = pipeline.ExportInputs(orders, ops, links, table(spark, "tax_details", []))
        run = pipeline.export_payment_orders(inp, NOW, requested=orders.where(F.col("id").isin(requested)))
        docs = run.documents.collect()
        assert len(docs) == 1 and docs[0].order_id == owner and docs[0].doc_id == 1
        assert "СУММА1    :9010" in docs[0].text
        status = {r.id: r.status for r in run.statuses.collect()}
        other = 2 if owner == 1 else 1
        assert status[other] == "3"


def test_only_the_linked_posting_gives_the_compensation_account(spark):
    margin = table(spark, "payment_orders", [order(id=7)])
    ops = table(spark, "order_ops", [{"order_id": 7, "uno": "linked"}, {"order_id": 7, "uno": "other"}])
    links = table(spark, "fx_links", [{"dt_uno": "conversion", "marg_uno": "linked"}])
    postings = spark.createDataFrame([("linked", "A", "B", "810"), ("other", "B", "A", "810")], "uno string, s_dt string, s_kt string, cur string")
    accounts = spark.createDataFrame([(1, "A", "810", "x", "382"), (2, "B", "810", "y", "382")], "objid bigint, s string, cur string, bs string, filial string")
    classes = spark.createDataFrame([("x", "810", "382", "013"), ("y", "810", "382", "099")], "bs string, cur string, filial string, ps string")
    rows = fx.fx_compensation_account(margin, ops, postings, accounts, classes, links).collect()
    assert [tuple(row) for row in rows] == [(7, 1, "013", "099")]


def test_unlisted_branch_gets_the_defaults(spark):
    branches = spark.createDataFrame([("382", "acc", "Head")], "filial string, corr_account string, name string")
    orders = table(spark, "payment_orders", [order(id=1), order(id=2, filial="9"), order(id=3, filial=None)])
    got = {r.id: (r.branch_corr_account, r.branch_name, r.branch_key) for r in prepare.enrich_branches(orders, branches).collect()}
    assert got == {1: ("acc", "Head", "M"), 2: (None, "000", "9"), 3: (None, "000", None)}


def _pair(spark, statuses=("0", "0"), **margin):
    """A conversion (1) with its margin order (2)."""
    rows = [
        order(id=1, status=statuses[0], fin_op_code=3, rcp_cur="840", rcp_ls="40817840000000000001", pyr_amount=money(9000), rcp_amount=money(100)),
        order(id=2, status=statuses[1], fin_op_code=9, pyr_amount=money(10), rcp_amount=money(10), **margin),
    ]
    ops = table(spark, "order_ops", [{"order_id": 1, "uno": "C"}, {"order_id": 2, "uno": "M"}])
    links = table(spark, "fx_links", [{"dt_uno": "C", "marg_uno": "M"}])
    return table(spark, "payment_orders", rows), ops, links


def test_a_held_margin_order_is_exported_with_its_conversion(spark):
    orders, ops, links = _pair(spark, pyr_ls="30233810000000000001")
    calendar = spark.createDataFrame([(dt.date(2025, 3, 5), dt.date(4012, 12, 31))], "dcomp date, dreal date")
    daily = spark.createDataFrame([("20202810000000000002",)], "account string")
    inp = pipeline.ExportInputs(orders, ops, links, table(spark, "tax_details", []), lookups={"calendar": calendar, "daily_accounts": daily})
    run = pipeline.export_payment_orders(inp, NOW)
    assert {r.order_id: r.outcome for r in run.outcomes.collect()} == {1: "EXPORTED", 2: "PAIRED"}
    assert {r.id: r.status for r in run.statuses.collect()}[2] == "3"


def test_a_margin_order_after_its_conversion_gets_the_complete_document(spark):
    """The conversion was exported alone, or rejected: either leaves status 2 and no margin amount."""
    orders, ops, links = _pair(spark, statuses=("2", "0"))
    run = pipeline.export_payment_orders(pipeline.ExportInputs(orders, ops, links, table(spark, "tax_details", [])), NOW)
    assert [(d.order_id, d.doc_id, "СУММА1    :9010" in d.text) for d in run.documents.collect()] == [(2, 1, True)]
    assert {r.id: r.status for r in run.statuses.collect()} == {1: "3", 2: "2"}


@pytest.mark.parametrize("first", [1, 2])
def test_the_legs_of_a_pair_wait_for_each_other(spark, first):
    orders, ops, links = _pair(spark)
    inp = pipeline.ExportInputs(orders.where(F.col("id") == first), ops, links, table(spark, "tax_details", []), wait_for_pairs=True)
    assert [r.outcome for r in pipeline.export_payment_orders(inp, NOW).outcomes.collect()] == ["HELD"]


def test_lookups_attach_like_left_joins(spark):
    rows = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "id long, x string")
    first = spark.createDataFrame([(1, 5, None), (4, 6, "lost")], "id long, y int, z string")
    second = spark.createDataFrame([(2, [1, 2]), (3, None)], "id long, w array<int>")
    attached = pipeline.attach_once(rows, [first, second])
    assert attached.columns == ["id", "x", "y", "z", "w"]
    assert sorted(map(tuple, attached.collect())) == [(1, "a", 5, None, None), (2, None, None, None, [1, 2]), (3, "c", None, None, None)]


def test_one_file_per_branch_and_batch(spark, workdir):
    docs = spark.createDataFrame(
        [(10, "382", "7", "b€"), (2, "382", "7", "a\nа"), (3, "382", "nogrp", "c"), (4, "OTHER", "7", "d")],
        "doc_id bigint, directory string, batch string, text string",
    )
    for attempt in range(2):  # the second run replaces the files
        files = export_files.write_branch_batches(docs, f"{workdir}/files", f"{workdir}/manifest{attempt}").collect()
        held = {(r.directory, r.batch): (r.documents, r.document_ids) for r in files}
        assert held == {("382", "7"): (2, [2, 10]), ("382", "nogrp"): (1, [3]), ("OTHER", "7"): (1, [4])}
        name = next(r.file_name for r in files if r.document_ids == [2, 10])
        with open(os.path.join(workdir, "files", "382", name), "rb") as fh:
            assert fh.read() == "a\nа\nb?\n".encode("cp866")


def test_files_are_reported_once_per_batch_of_documents(tmp_path):
    docs = pd.DataFrame({"directory": "A", "file_name": [f"f{i:02}" for i in range(50)], "text": "TAG :1"})
    reported = list(export_files._writer(f"file:{tmp_path}")(iter([docs[:20], docs[20:]])))
    assert len(reported) == 3  # the last file is complete when no document follows
    assert pd.concat(reported)["file_name"].tolist() == docs["file_name"].tolist()
    assert sorted(file.name for file in (tmp_path / "A").iterdir()) == docs["file_name"].tolist()


def test_every_character_is_written_as_the_code_page_has_it():
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x11000)]))
    assert export_files.encode_document(text) == (text + "\n").encode("cp866", errors="replace")


def test_optional_fields_are_left_out_in_place(spark):
    rows = spark.createDataFrame([(1, True, "a"), (2, False, "b"), (3, None, None)], "id int, shown boolean, value string")
    shown = layouts.fields(layouts.fld("X", F.col("value")), layouts.fld("Y", "y", F.col("shown")), layouts.fld("Z", None))
    got = {r.id: [tuple(f) for f in r.fields] for r in rows.select("id", shown.alias("fields")).collect()}
    assert got == {
        1: [("X", "a"), ("Y", "y"), ("Z", None)],
        2: [("X", "b"), ("Z", None)],
        3: [("X", None), ("Z", None)],
    }
