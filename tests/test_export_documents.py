"""Texts of every layout with its optional lines present and absent, and the reasons that reject an order."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from helpers import money, order, table

from ledgerflow.operators.export import fx, interbank, internal, prepare
from ledgerflow.plans import export as pipeline

NOW = dt.datetime(2026, 1, 1, 9, 8, 7)
PAYER = "40817810000000000001"


def text(header: str, lines: str) -> str:
    """A document's text; ``lines`` has a tag, then its value, on each line."""
    parts = [line.strip().split(" ", 1) for line in lines.strip().splitlines()]
    return "\n".join([header, *(f"{tag:<10}:{''.join(value)}" for tag, *value in parts), "%END"])


def lookups(spark) -> dict:
    frame = spark.createDataFrame
    return {
        "branches": frame([("382", "Головной", "30101")], "filial string, name string, corr_account string"),
        "dictionary": frame([(5, "96", "18210"), (5, "7", "other"), (3, "7", "57"), (2, "7", "30")], "id long, ntype string, name string"),
        "op_kinds": frame(
            [("20202", "20202", "9"), ("20202", "70601", "17"), ("40817", "47423", "1"), ("99998", "91202", "4")],
            "debit_class string, credit_class string, kind string",
        ),
        "parties": frame([(PAYER, "t1", "t2", "t3", ", Тверь", "4510 7")], "account string, tag1 string, tag2 string, tag3 string, address string, identity_doc string"),
        "party_names": frame([("Иванов", "Иванов И.//дом 1")], "raw_name string, normalised_name string"),
        "fx_settings": frame([("840", "M", "S_EXCH_INCOME", "in"), ("840", "M", "S_EXCH_OUTGO", "out"), ("840", "9", "S_EXCH_INCOME", "in")], "cur string, branch_key string, name string, s string"),
        "accounts": frame(
            [("in", "810", None, None, "70601E"), ("out", "810", None, None, "70606E"), ("A", "810", "x", "382", None), ("B", "810", "y", "382", None)],
            "s string, cur string, bs string, filial string, ext_cons_acc string",
        ),
        "ledger_classes": frame([("x", "810", "382", "013"), ("y", "810", "382", "099")], "bs string, cur string, filial string, ps string"),
    }


def conversion(**kw) -> dict:
    own = dict(fin_op_code=3, pyr_ls="20202810000000000001", rcp_ls="20202840000000000001", rcp_cur="840", pyr_amount=money(9000), rcp_amount=money(100), nrate=None)
    return order(**(own | kw))


def export(spark, orders: list[dict], postings: list[dict] = (), tax: list[dict] = (), links: list[dict] = (), blocks: list[dict] = (), ops: list[dict] | None = None):
    """Export ``orders``; the operation number of order 1 is U1, and so on."""
    ops = [{"order_id": o["id"], "uno": f"U{o['id']}"} for o in orders] if ops is None else ops
    inputs = pipeline.ExportInputs(
        table(spark, "payment_orders", orders), table(spark, "order_ops", ops), table(spark, "fx_links", list(links)), table(spark, "tax_details", list(tax)),
        table(spark, "block_docs", list(blocks)), lookups(spark) | {"postings": table(spark, "postings", list(postings))},
    )
    return pipeline.export_payment_orders(inputs, NOW)


@pytest.fixture(scope="module")
def documents(spark) -> dict[int, str]:
    orders = [
        order(id=1, fin_op_code=7, rcp_ls="40101810000000000001", pyr_np_idn=None),
        order(id=2, fin_op_code=7, rcp_ls="50101810000000000001", pyr_np_idn=None, num="12", filial="9", tex=None),
        order(id=3, fin_op_code=7, rcp_ls="03100643000000010000", rcp_cur="643"),
        order(id=4, fin_op_code=7, rcp_ls="40702810000000000001", rcp_amount=money(100000)),
        conversion(id=5, cash_sym=None, rate=money(90.5), nrate=money(0.02)),
        order(id=6, fin_op_code=5, fin_op_id=148, rcp_ls="47423810000000000001", rcp_amount=money(15000)),
        order(id=7, fin_op_code=6, fin_op_id=93, rcp_cur="840", pyr_np_fio=None, rcp_name=None),
        order(id=8, fin_op_code=8, pyr_ls="99998810000000000001", rcp_ls="91202840000000000001", rcp_cur="840", nrate=money(2)),
        order(id=9, fin_op_code=8, pyr_ls="91202810000000000001", rcp_ls="99998810000000000001"),
    ]
    postings = [
        {"uno": "U1", "k_o": "0059", "doc_group": "ZORG", "income_type_code": "1", "account": "47416"},
        {"uno": "U3", "kpp": "7701", "ocheredn": "3", "ks": "40102"},
        {"uno": "U5", "cash_sym_id": 2},
        {"uno": "V5", "cash_sym_id": 3},
        {"uno": "U6", "kpp": "7702", "ocheredn": "4"},
    ]
    tax = [
        {"uno": "U1", "status_id": "16", "kpp_pol": "K1", "kpp_pl": "K2", "kbk_id": 5, "region_code": "45", "base_id": "ТП", "period_str": "0", "doc_num": "9", "rekv_type": "C", "type_id": "Н"},
        {"uno": "U6", "supplier_bill_id": "B6"},
    ]
    ops = [{"order_id": i, "uno": f"U{i}", "uno2": "V5" if i == 5 else None} for i in (1, 3, 4, 5, 6)]
    run = export(spark, orders, postings, tax, blocks=[{"uno": "U1", "oper_type": "TRANSFER"}, {"uno": "U3", "oper_type": "CREATE"}], ops=ops)
    assert run.rejects.collect() == []
    return {row.doc_id: row.text for row in run.documents.collect()}


def test_interbank_document_with_tax_fields(documents):
    # The payer has no INN anywhere, so a space stands for it and the address follows the name.
    assert documents[1] == text("%МЕЖБНКДОК", f"""
        ПАЧКА 101
        ВАЛЮТА 810
        ОПЕРАЦИЯ 6
        НОМЕР 234567
        ПЛАН Новый план
        ФИЛИАЛ Головной
        ОБЛАСТЬ Баланс
        ДЕБЕТ 47416
        КРЕДИТ 30101
        СУММА 100.5
        ДАТАВАЛ 06/03/2025
        ДАТАПЛАТ 06/03/2025
        ДАТАПРДОК 06/03/2025
        ОЧЕРЕДНПЛ 5
        ГРУППАДОК
        ОБСЛУЖ ДБС Межбанк Банк-клиент (Основное время)
        ИМЯОТПР Иванов И., Тверь
        ИМЯПОЛУЧ Получатель
        МФООТПР
        МФОПОЛУЧ 044
        Р/СОТПР {PAYER}
        Р/СПОЛУЧ 40101810000000000001
        ИННОТПР
        ИННПОЛУЧ 777
        БАНКПОЛУЧ Банк
        ОТВЕТОИСП
        ДАТАВВОДА
        ВРЕМЯ
        ПРИМ1 Оплата
        ДАТА 05/03/2025
        СТАТУССОСТ 16
        КПППОЛ K1
        КПППЛАТ K2
        КБК 18210
        ОКТМО 45
        ОСНОВНПП ТП
        НАЛПЕР 00.00.0000
        НОМЕРНД 4510 7
        ДАТАНАЛДОК 00
        ТИПНАЛПЛАТ Н
        КОД_УИП 0
        ДОКТИП t1
        ГР t2
        ДОК t3
        НАЗНПЛКОД 1""").replace("ИННОТПР   :", "ИННОТПР   : ")


def test_interbank_document_without_optional_lines(documents):
    assert documents[2] == text("%МЕЖБНКДОК", f"""
        ПАЧКА 101
        ВАЛЮТА 810
        ОПЕРАЦИЯ 1
        НОМЕР
        ПЛАН Новый план
        ФИЛИАЛ 000
        ОБЛАСТЬ Баланс
        ДЕБЕТ {PAYER}
        КРЕДИТ
        СУММА 100.5
        ДАТАВАЛ 06/03/2025
        ДАТАПЛАТ 06/03/2025
        ДАТАПРДОК 06/03/2025
        ОЧЕРЕДНПЛ 5
        ГРУППАДОК
        ОБСЛУЖ Электронные-6
        ИМЯОТПР Иванов
        ИМЯПОЛУЧ Получатель
        МФООТПР
        МФОПОЛУЧ 044
        Р/СОТПР {PAYER}
        Р/СПОЛУЧ 50101810000000000001
        ИННПОЛУЧ 777
        БАНКПОЛУЧ Банк
        ОТВЕТОИСП
        ДАТАВВОДА
        ВРЕМЯ
        ДАТА 05/03/2025""")


def test_interbank_lines_for_treasury_and_new_recipients(documents):
    treasury, recipient = (documents[i].splitlines() for i in (3, 4))
    assert treasury[14:16] == ["ОЧЕРЕДНПЛ :3", "КПППОЛ    :7701"] and treasury[treasury.index("Р/СПОЛУЧ  :03100643000000010000") + 1] == "К/СПОЛУЧ  :40102"
    assert recipient[recipient.index("Р/СПОЛУЧ  :40702810000000000001") + 1 :][:2] == ["СДМКОНТРОЛ:1", "ИННОТПР   :123"]
    assert not [line for line in treasury if line.startswith("СДМКОНТРОЛ")] and not [line for line in recipient if line.startswith("К/СПОЛУЧ")]


def test_conversion_document(documents):
    # 100 / 9000 is below the national rate: the result goes to the income account.
    assert documents[5] == text("%КОНВЕРТАЦ", """
        ПЛАН Новый план
        ОБЛАСТЬ Баланс
        ФИЛИАЛ Головной
        ДАТА 06/03/2025
        ПАЧКА 101
        НОМЕР 1234567
        ВАЛЮТА1 810
        ВАЛЮТА2 840
        СУММА1 9000
        СУММА2 100
        КУРС 90.5
        ВИДОПЕР1 9
        НОМЕРДОК1
        СЧЕТИСТОЧ 20202810000000000001
        СЧЕТКОНВ1 77777777777777777777
        ВИДОПЕР2 9
        НОМЕРДОК2
        СЧЕТПРИЕМ 20202840000000000001
        СЧЕТКОНВ2 77777777777777777777
        СЧЕТНАЦ 20202810000000000001
        ОПЕРКОМП 17
        НОМЕРКОМП
        СЧЕТКОМП 70601E
        ВАЛЮТАКОМП
        СУММАКОМИС 0.00
        ДАТАВАЛ 06/03/2025
        ПРИМ1 Оплата
        КОМП_ИСТ ДА
        СИМКАСС 57""")


def test_internal_documents(documents):
    assert documents[6] == text("%ДОКУМЕНТ", f"""
        ДАТА 06/03/2025
        ПЛАН Новый план
        ФИЛИАЛ Головной
        ОБЛАСТЬ Баланс
        ПАЧКА 1609
        ОПЕРАЦИЯ 1
        ОЧЕРЕДНПЛ 4
        ВАЛЮТА 810
        НОМЕР 1234567
        ДЕБЕТ {PAYER}
        ВАЛЮТАКРЕ 810
        КРЕДИТ 47423810000000000001
        ИННОТПР 123
        ИМЯОТПР Иванов И.//дом 1
        ИМЯПОЛУЧ Получатель
        Р/СОТПР {PAYER}
        Р/СПОЛУЧ 47423810000000000001
        КПППОЛ 7702
        СУММА 100.5
        ПРИМ1 Оплата
        КОД_УИП B6""")
    assert documents[7] == text("%ДОКУМЕНТ", """
        ДАТА 05/03/2025
        ПЛАН Новый план
        ФИЛИАЛ Головной
        ОБЛАСТЬ Баланс
        ПАЧКА 101
        ОПЕРАЦИЯ
        ОЧЕРЕДНПЛ 5
        ВАЛЮТА 810
        НОМЕР 1234567
        ДЕБЕТ 47423840900009020012
        ВАЛЮТАКРЕ 840
        КРЕДИТ 20202810000000000002
        Р/СПОЛУЧ 20202810000000000002
        СУММА 100.5
        ПРИМ1 Оплата""")


def test_off_balance_documents(documents):
    lines = """
        ДАТА 05/03/2025
        ПЛАН Новый план
        ФИЛИАЛ Головной
        ОБЛАСТЬ Баланс
        ПАЧКА 101
        ОПЕРАЦИЯ {}
        ВАЛЮТА 810
        НОМЕР 1234567
        ДЕБЕТ {}
        ВАЛЮТАКРЕ {}
        КРЕДИТ {}
        СУММА {}
        СУММАКРЕ {}
        КУРС {}
        ТИПОПЕР {}
        ПРИМ1 Оплата"""
    assert documents[8] == text("%ЦЕНВНЕБЗЧ", lines.format("4", "99998810000000000001", "840", "91202840000000000001", "", "100.5", "2", "0"))
    assert documents[9] == text("%ЦЕНВНЕБЗЧ", lines.format("", "91202810000000000001", "810", "99998810000000000001", "100.5", "", "", "1"))


def test_each_failed_lookup_rejects_its_own_order(spark):
    one_posting = {"k_o": "0059", "doc_group": "ZORG"}
    orders = [
        order(id=1, fin_op_code=7, fin_op_id=147, num="12"),
        order(id=2, fin_op_code=7),
        order(id=3, fin_op_code=5),
        order(id=4, fin_op_code=5),
        order(id=5, fin_op_code=7),
        order(id=6, fin_op_code=7),
        conversion(id=7, filial="9"),
        conversion(id=8, pyr_amount=money(0)),
        conversion(id=9),
        order(id=10, fin_op_code=9),
        order(id=11),
    ]
    ops = [{"order_id": o["id"], "uno": f"U{o['id']}"} for o in orders] + [{"order_id": 1, "uno": "V1"}]
    tax = [{"uno": "U2"}, {"uno": "U2"}, {"uno": "U3", "supplier_bill_id": "1"}, {"uno": "U3"}]
    postings = [
        {"uno": "U4", "kpp": "1"}, {"uno": "U4", "kpp": "2"}, {"uno": "U5"}, {"uno": "U5"}, {"uno": "U6", **one_posting},
        {"uno": "U10", "s_dt": "A", "s_kt": "B", "cur": "810"}, {"uno": "U10", "s_dt": "B", "s_kt": "A", "cur": "810"},
    ]
    run = export(spark, orders, postings, tax, links=[{"dt_uno": "U9", "marg_uno": "U10"}], ops=ops)
    assert {row.order_id: row.reason for row in run.rejects.collect()} == {
        1: "operation number lookup did not find exactly one row",
        2: "several tax rows",
        3: "several tax rows",
        4: "several payment detail rows",
        5: "several postings",
        6: "remote-banking account not unique",
        7: "exchange result accounts not found exactly once",
        8: "division by zero in the exchange result test",
        9: "several compensation postings",
    }
    assert [row.order_id for row in run.documents.collect()] == [11]
    assert {row.order_id: row.outcome for row in run.outcomes.collect()}[10] == "PAIRED"


def test_priority_of_internal_documents(spark):
    orders = [order(id=1, fin_op_code=5, pyr_ls="60305810000000000001", rcp_ls=PAYER), order(id=2, fin_op_code=5), order(id=3, fin_op_code=6), order(id=4)]
    details = spark.createDataFrame([(1, "4"), (2, "4"), (3, None)], "id long, queue_rank string")
    assert {row.id: row.priority for row in internal.internal_priority(table(spark, "payment_orders", orders), details).collect()} == {1: "3", 2: "4", 3: "5"}


def test_exchange_result_accounts_by_currency_and_branch(spark):
    orders = table(spark, "payment_orders", [conversion(id=1), conversion(id=2, filial="9"), conversion(id=3, rcp_cur="156"), conversion(id=4, pyr_cur="840", rcp_cur="810")])
    own = lookups(spark)
    rows = fx.fx_result_accounts(orders, own["fx_settings"], own["accounts"], prepare.branch_key_column()).collect()
    assert {row.id: tuple(row)[1:] for row in rows} == {
        1: ("840", "70601E", "70606E", 1, 1), 2: ("840", "70601E", None, 1, 0), 3: ("810", None, None, 0, 0), 4: ("840", "70601E", "70606E", 1, 1),
    }


def test_cash_symbols_of_conversions(spark):
    orders = [conversion(id=1, cash_sym=None), conversion(id=2), conversion(id=3, cash_sym=None, pyr_ls=PAYER), conversion(id=4, cash_sym=None), order(id=5, cash_sym=None)]
    ops = [{"order_id": 1, "uno": "a", "uno2": "b"}, {"order_id": 2, "uno": "a"}, {"order_id": 3, "uno": "a"}]
    postings = table(spark, "postings", [{"uno": "a", "cash_sym_id": 2}, {"uno": "b", "cash_sym_id": 3}])
    rows = fx.fx_cash_symbols(table(spark, "payment_orders", orders), table(spark, "order_ops", ops), postings, lookups(spark)["dictionary"]).collect()
    assert {row.id: row.cash_sym for row in rows} == {1: "57", 2: "02", 3: None, 4: None}


def test_cash_symbols_are_looked_up_only_where_they_lack(spark, capsys):
    """The orders that meet the operation rows are filtered by account first, so few rows are sorted."""
    orders, ops, postings = (table(spark, name, []) for name in ("payment_orders", "order_ops", "postings"))
    fx.fx_cash_symbols(orders, ops, postings, lookups(spark)["dictionary"]).explain("extended")
    analysed = capsys.readouterr().out.split("== Optimized Logical Plan ==")[0]
    assert re.search(r"Filter needs#", analysed)


def test_purpose_by_operation(spark):
    rows = [(1, 215, "a"), (2, 119, "a"), (3, 19, "a"), (4, 80, "a"), (5, 80, None), (6, 1, "a"), (7, 19, "a")]
    orders = spark.createDataFrame(rows, "id long, fin_op_id int, purpose string")
    texts = [(1, "new", None, None, None), (3, "new", " b", money(1.5), money(9)), (4, None, None, money(9), money(0.5)), (6, "new", "b", money(1), money(1)), (7, None, None, money(0), None)]
    inputs = spark.createDataFrame(texts, "order_id long, replacement string, acquiring_text string, fee decimal(18,2), external_fee decimal(18,2)")
    fee = " Комиссия Банка {} руб. НДС не облагается."
    assert {row.id: row.purpose for row in prepare.enrich_purpose(orders, inputs).collect()} == {
        1: "new", 2: None, 3: "a b" + fee.format("1.5"), 4: "a" + fee.format(".5"), 5: None, 6: "a", 7: "a",
    }


def test_tax_defaults(spark):
    orders = table(spark, "payment_orders", [order(id=i, fin_op_code=7) for i in (1, 2, 3)])
    ops = table(spark, "order_ops", [{"order_id": 1, "uno": "a"}, {"order_id": 2, "uno": "b"}])
    tax = table(spark, "tax_details", [{"uno": "a", "rekv_type": "N", "kbk_id": 4, "period_str": "МС.01.2025"}, {"uno": "b", "doc_period_date": dt.date(2025, 2, 1), "inn_pl": "7", "supplier_bill_id": "8"}])
    rows = interbank.enrich_tax_details(orders, ops, tax, lookups(spark)["dictionary"]).select("id", "tax_rows", "tax_kbk", "tax_period", "tax_doc_date", "tax_bill_id", "tax_inn").collect()
    assert {row.id: tuple(row)[1:] for row in rows} == {1: (1, "", "МС.01.2025", "0", "0", " "), 2: (1, "", None, "01.02.2025", "8", "7"), 3: (0, None, None, None, None, None)}
