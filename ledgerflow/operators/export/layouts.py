"""The five export layouts as ordered field lists, and their rendering to document text.

A document is ``array<struct<tag, value>>`` in output order (a map would lose the
order), built from columns of the enriched order row. An optional field is an array of
one or none among those that are joined; note lines come from the purpose chunks with
``transform``. Rendering is ``transform`` + ``array_join``: all of it is
JVM-side and per row, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_EXPORT, ExportConfig
from ledgerflow.functions.dates import dmy_slash
from ledgerflow.functions.text import decimal_text

HEADERS = {
    "cash": "%КАССДОК",
    "interbank": "%МЕЖБНКДОК",
    "conversion": "%КОНВЕРТАЦ",
    "internal": "%ДОКУМЕНТ",
    "off_balance": "%ЦЕНВНЕБЗЧ",
}
END = "%END"
PLAN = "Новый план"
AREA = "Баланс"

FIELDS = "array<struct<tag:string,value:string>>"


def fld(tag: str, value: Column | str | None, show: Column | None = None) -> tuple[Column, Column | None]:
    """One field, and when it is there; a NULL value still prints its tag, ``show`` false or NULL drops the field."""
    if value is None:
        v = F.lit(None).cast("string")
    elif isinstance(value, str):
        v = F.lit(value)
    else:
        v = value.cast("string")
    return F.struct(F.lit(tag).alias("tag"), v.alias("value")), show


def fields(*items: tuple[Column, Column | None]) -> Column:
    """The fields that are there, in order.

    Each optional field is an array of one or none. Dropping fields with ``filter`` instead
    would keep the whole document's expressions out of Spark's generated code.
    """
    parts: list[Column] = []
    always: list[Column] = []
    for field, show in items:
        if show is None:
            always.append(field)
            continue
        if always:
            parts.append(F.array(*always))
        parts.append(F.when(show, F.array(field)).otherwise(F.array().cast(FIELDS)))
        always = []
    if always:
        parts.append(F.array(*always))
    return F.concat(*parts)


def note_lines(chunks: Column) -> Column:
    """ПРИМ1, ПРИМ2, ... fields from the purpose chunks."""
    return F.transform(
        chunks,
        lambda x, i: F.struct(F.concat(F.lit("ПРИМ"), (i + 1).cast("string")).alias("tag"), x.alias("value")),
    )


def amount(c: Column) -> Column:
    return decimal_text(c)


def d(c: Column) -> Column:
    return dmy_slash(c)


def cash_fields(c: dict[str, Column]) -> Column:
    head = fields(
        fld("НОМЕР", c["doc_num"]),
        fld("ДАТАВВОДА", d(F.col("created"))),
        fld("ВРЕМЯ", F.date_format(F.col("created"), "HH:mm:ss")),
        fld("ДАТА", d(c["posting_date"])),
        fld("ПЛАН", PLAN),
        fld("ФИЛИАЛ", F.col("branch_name")),
        fld("ОБЛАСТЬ", AREA),
        fld("ПАЧКА", F.col("grp")),
        fld("ОПЕРАЦИЯ", F.col("op_kind")),
        fld("ВАЛЮТА", F.col("pyr_cur")),
        fld("ДЕБЕТ", F.col("pyr_ls")),
        fld("КРЕДИТ", F.col("rcp_ls")),
        fld("СУММА", amount(F.col("pyr_amount"))),
        fld("СИМКАСС", F.col("cash_sym")),
        fld("СУММАКАСС", amount(F.col("pyr_amount"))),
    )
    return F.concat(head, note_lines(c["chunks"]))


def interbank_fields(c: dict[str, Column]) -> Column:
    has_tax = F.coalesce(F.col("tax_rows") > 0, F.lit(False))
    identity_doc = F.col("tax_status").isin("16", "24")
    head = fields(
        fld("ПАЧКА", F.col("grp")),
        fld("ВАЛЮТА", F.col("pyr_cur")),
        fld("ОПЕРАЦИЯ", F.col("operation_code")),
        fld("НОМЕР", F.col("display_num")),
        fld("ПЛАН", PLAN),
        fld("ФИЛИАЛ", F.col("branch_name")),
        fld("ОБЛАСТЬ", AREA),
        fld("ДЕБЕТ", c["interbank_debit"]),
        fld("КРЕДИТ", F.col("branch_corr_account")),
        fld("СУММА", amount(F.col("pyr_amount"))),
        fld("ДАТАВАЛ", d(F.col("vltr"))),
        fld("ДАТАПЛАТ", d(F.col("vltr"))),
        fld("ДАТАПРДОК", d(F.col("vltr"))),
        fld("ОЧЕРЕДНПЛ", F.col("queue_rank")),
        fld("КПППОЛ", F.col("rcp_kpp"), ~has_tax & F.col("rcp_kpp").isNotNull() & (F.col("rcp_kpp") != "-")),
        fld("ГРУППАДОК", ""),
        fld("ОБСЛУЖ", c["service_label"]),
        fld("ИМЯОТПР", c["interbank_payer_name"]),
        fld("ИМЯПОЛУЧ", F.col("rcp_name")),
        fld("МФООТПР", F.col("pyr_bik")),
        fld("МФОПОЛУЧ", F.col("rcp_bik")),
        fld("Р/СОТПР", F.col("pyr_np_ls")),
        fld("Р/СПОЛУЧ", F.col("rcp_ls")),
        fld("К/СПОЛУЧ", F.col("rcp_ks"), F.col("treasury")),
        fld("СДМКОНТРОЛ", "1", F.col("new_recipient")),
        fld("ИННОТПР", F.col("payer_inn"), F.col("inn_emitted")),
        fld("ИННПОЛУЧ", F.col("rcp_idn")),
        fld("БАНКПОЛУЧ", F.col("rcp_bank")),
        fld("ОТВЕТОИСП", ""),
        fld("ДАТАВВОДА", ""),
        fld("ВРЕМЯ", ""),
    )
    tail = fields(
        fld("ДАТА", d(F.col("od"))),
        fld("СТАТУССОСТ", F.col("tax_status"), has_tax),
        fld("КПППОЛ", F.col("tax_kpp_pol"), has_tax),
        fld("КПППЛАТ", F.col("tax_kpp_pl"), has_tax),
        fld("КБК", F.col("tax_kbk"), has_tax),
        fld("ОКТМО", F.col("tax_oktmo"), has_tax),
        fld("ОСНОВНПП", F.col("tax_base"), has_tax),
        fld("НАЛПЕР", F.col("tax_period"), has_tax),
        fld(
            "НОМЕРНД",
            F.when(F.coalesce(identity_doc, F.lit(False)), F.col("payer_identity_doc")).otherwise(F.col("tax_doc_num")),
            has_tax,
        ),
        fld("ДАТАНАЛДОК", F.col("tax_doc_date"), has_tax),
        fld("ТИПНАЛПЛАТ", F.col("tax_type"), has_tax),
        fld("КОД_УИП", F.col("tax_bill_id"), has_tax),
        fld("ДОКТИП", F.col("payer_tag1"), F.col("identity")),
        fld("ГР", F.col("payer_tag2"), F.col("identity")),
        fld("ДОК", F.col("payer_tag3"), F.col("identity")),
        fld("НАЗНПЛКОД", F.col("income_code"), F.col("income_code").isNotNull()),
    )
    return F.concat(head, note_lines(c["chunks"]), tail)


def conversion_fields(c: dict[str, Column], cfg: ExportConfig = DEFAULT_EXPORT) -> Column:
    ph = cfg.placeholder_account
    head = fields(
        fld("ПЛАН", PLAN),
        fld("ОБЛАСТЬ", AREA),
        fld("ФИЛИАЛ", F.col("branch_name")),
        fld("ДАТА", d(c["posting_date"])),
        fld("ПАЧКА", F.col("grp")),
        fld("НОМЕР", c["doc_num"]),
        fld("ВАЛЮТА1", F.col("pyr_cur")),
        fld("ВАЛЮТА2", F.col("rcp_cur")),
        fld("СУММА1", amount(F.col("amount1"))),
        fld("СУММА2", amount(F.col("amount2"))),
        fld("КУРС", amount(F.col("rate"))),
        fld("ВИДОПЕР1", F.col("op_kind")),
        fld("НОМЕРДОК1", ""),
        fld("СЧЕТИСТОЧ", F.col("pyr_ls")),
        fld("СЧЕТКОНВ1", ph),
        fld("ВИДОПЕР2", F.col("op_kind")),
        fld("НОМЕРДОК2", ""),
        fld("СЧЕТПРИЕМ", F.col("rcp_ls")),
        fld("СЧЕТКОНВ2", ph),
        fld("СЧЕТНАЦ", F.col("national_account")),
        fld("ОПЕРКОМП", F.col("comp_op_kind")),
        fld("НОМЕРКОМП", ""),
        fld("СЧЕТКОМП", F.coalesce(F.col("comp_final_account"), F.lit(ph))),
        fld("ВАЛЮТАКОМП", F.col("comp_final_cur")),
        fld("СУММАКОМИС", "0.00"),
        fld("ДАТАВАЛ", d(c["posting_date"])),
    )
    tail = fields(fld("КОМП_ИСТ", "ДА"), fld("СИМКАСС", F.col("fx_cash_sym")))
    return F.concat(head, note_lines(c["chunks"]), tail)


def internal_fields(c: dict[str, Column]) -> Column:
    head = fields(
        fld("ДАТА", d(c["posting_date"])),
        fld("ПЛАН", PLAN),
        fld("ФИЛИАЛ", F.col("branch_name")),
        fld("ОБЛАСТЬ", AREA),
        fld("ПАЧКА", F.col("internal_batch")),
        fld("ОПЕРАЦИЯ", F.col("op_kind")),
        fld("ОЧЕРЕДНПЛ", F.col("internal_priority")),
        fld("ВАЛЮТА", F.col("pyr_cur")),
        fld("НОМЕР", c["doc_num"]),
        fld("ДЕБЕТ", F.col("debit_account")),
        fld("ВАЛЮТАКРЕ", F.col("rcp_cur")),
        fld("КРЕДИТ", F.col("credit_account")),
        fld("ИННОТПР", F.col("int_payer_inn"), F.col("int_payer_inn").isNotNull()),
        fld("ИМЯОТПР", F.col("int_payer_name"), F.col("int_payer_name").isNotNull()),
        fld("ИМЯПОЛУЧ", F.col("int_recipient_name"), F.col("int_recipient_name").isNotNull()),
        fld("Р/СОТПР", F.col("int_payer_account"), F.col("fin_op_id") == 148),
        fld("Р/СПОЛУЧ", F.col("rcp_ls")),
        fld("КПППОЛ", F.col("rcp_kpp"), F.coalesce(F.col("rcp_kpp"), F.lit("-")) != "-"),
        fld("СУММА", amount(F.col("pyr_amount"))),
    )
    tail = fields(fld("КОД_УИП", F.coalesce(F.col("bill_value"), F.lit("0")), F.coalesce(F.col("bill_rows") > 0, F.lit(False))))
    return F.concat(head, note_lines(c["chunks"]), tail)


def off_balance_fields(c: dict[str, Column]) -> Column:
    head = fields(
        fld("ДАТА", d(F.col("od"))),
        fld("ПЛАН", PLAN),
        fld("ФИЛИАЛ", F.col("branch_name")),
        fld("ОБЛАСТЬ", AREA),
        fld("ПАЧКА", F.col("grp")),
        fld("ОПЕРАЦИЯ", F.col("op_kind")),
        fld("ВАЛЮТА", F.col("pyr_cur")),
        fld("НОМЕР", c["doc_num"]),
        fld("ДЕБЕТ", F.col("pyr_ls")),
        fld("ВАЛЮТАКРЕ", F.col("rcp_cur")),
        fld("КРЕДИТ", F.col("rcp_ls")),
        fld("СУММА", amount(F.col("ob_debit_amount"))),
        fld("СУММАКРЕ", amount(F.col("ob_credit_amount"))),
        fld("КУРС", amount(F.col("ob_rate"))),
        fld("ТИПОПЕР", F.col("ob_entry_type")),
    )
    return F.concat(head, note_lines(c["chunks"]))


def document_fields(kind: Column, c: dict[str, Column], cfg: ExportConfig = DEFAULT_EXPORT) -> Column:
    """The field list of the order's layout; NULL for an order of no layout."""
    return (
        F.when(kind == "cash", cash_fields(c))
        .when(kind == "interbank", interbank_fields(c))
        .when(kind == "conversion", conversion_fields(c, cfg))
        .when(kind == "internal", internal_fields(c))
        .when(kind == "off_balance", off_balance_fields(c))
    )


def header(kind: Column) -> Column:
    expr = None
    for k, h in HEADERS.items():
        expr = F.when(kind == k, F.lit(h)) if expr is None else expr.when(kind == k, F.lit(h))
    return expr


def render_lines(kind: Column, flds: Column, cfg: ExportConfig = DEFAULT_EXPORT) -> Column:
    """Header, one '<tag padded to 10>:<value>' line per field, then %END."""
    lines = F.transform(
        flds, lambda x: F.concat(F.rpad(x["tag"], cfg.tag_width, " "), F.lit(":"), F.coalesce(x["value"], F.lit("")))
    )
    return F.when(flds.isNotNull(), F.concat(F.array(header(kind)), lines, F.array(F.lit(END))))


def render_text(lines: Column) -> Column:
    """Document text: lines joined by LF, with no final LF."""
    return F.array_join(lines, "\n")
