"""Interbank documents: recipient classes, tax fields, payer name and INN, new-recipient flag.

Lookups keyed by the order's operation numbers (tax rows, postings, payment details)
are first reduced to one row per order together with their match count, so a
duplicated lookup row can never duplicate a payment; the count decides whether the
order fails (see ``operators.quality``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_EXPORT, ExportConfig
from ledgerflow.functions.dates import dmy_dot
from ledgerflow.functions.text import account_class, account_marker, before_delimiter, cat, eq, in_set, is_missing, starts
from ledgerflow.operators.export.prepare import INTERBANK, INTERNAL, OrderNumbers, doc_kind_column, order_numbers

BUDGET_CLASSES = ("40101", "40501", "40601", "40701", "40503", "40603", "40703")


def budget_column(acc: str = "rcp_ls") -> Column:
    cls = account_class(acc)
    m = account_marker(acc)
    return F.coalesce(
        (cls == "40101")
        | ((cls == "40501") & (m == "2"))
        | (cls.isin("40601", "40701") & m.isin("1", "3"))
        | (cls.isin("40503", "40603", "40703") & (m == "4")),
        F.lit(False),
    )


def identity_column(acc: str = "rcp_ls") -> Column:
    return in_set(account_class(acc), *BUDGET_CLASSES)


def treasury_column() -> Column:
    return eq(F.substring(F.col("rcp_ls"), 1, 1), "0") & eq("rcp_cur", "643")


def monitored_column() -> Column:
    return starts("rcp_ls", "47422", "407", "408", "423", "426", "30")


def classify_recipients(orders: DataFrame) -> DataFrame:
    return orders.select(
        "id",
        budget_column().alias("budget"),
        identity_column().alias("identity"),
        treasury_column().alias("treasury"),
        monitored_column().alias("monitored"),
    )


def order_tax_rows(orders: DataFrame, order_ops: DataFrame | OrderNumbers, tax_details: DataFrame) -> DataFrame:
    """Tax rows of each order through its operation numbers (order_id plus the tax columns)."""
    ops = order_numbers(orders, order_ops).select("order_id", "uno")
    return ops.join(tax_details, "uno")


def tax_summary(orders: DataFrame, order_ops: DataFrame | OrderNumbers, tax_details: DataFrame) -> DataFrame:
    """Per order: tax row count, real bill-id count, greatest payer INN and the row itself.

    order_id, tax_rows, bill_rows, bill_value, tax_inn, tax (struct of the greatest row).
    """
    real_bill = F.col("supplier_bill_id").isNotNull() & ~F.col("supplier_bill_id").isin("", "0")
    row = F.struct(*[F.col(c) for c in tax_details.columns if c != "uno"])
    return order_tax_rows(orders, order_ops, tax_details).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("tax_rows"),
        F.count(F.when(real_bill, F.lit(1))).alias("bill_rows"),
        F.max(F.when(real_bill, F.col("supplier_bill_id"))).alias("bill_value"),
        F.max("inn_pl").alias("tax_inn"),
        F.max(row).alias("tax"),
    )


def tax_bill_ids(orders: DataFrame, order_ops: DataFrame | OrderNumbers, tax_details: DataFrame) -> DataFrame:
    """tax_rows, bill_rows and, for internal documents with exactly one real bill id, that id."""
    s = tax_summary(orders, order_ops, tax_details)
    j = orders.select("id", doc_kind_column().alias("doc_kind")).join(s, F.col("id") == F.col("order_id"), "left")
    return j.select(
        "id",
        F.coalesce("tax_rows", F.lit(0)).cast("long").alias("tax_rows"),
        F.coalesce("bill_rows", F.lit(0)).cast("long").alias("bill_rows"),
        F.when((F.col("bill_rows") == 1) & (F.col("doc_kind") == INTERNAL), F.col("bill_value")).alias("bill_id"),
    )


def payer_inn_columns(tax_inn: Column, tax_rows: Column) -> tuple[Column, Column]:
    """(payer_inn, emitted): the tax row's INN, else the order's, else one space."""
    tax_ok = ~is_missing(tax_inn)
    own_ok = ~is_missing(F.col("pyr_np_idn"))
    inn = F.when(tax_ok, tax_inn).when(own_ok, F.col("pyr_np_idn")).otherwise(F.lit(" "))
    emitted = tax_ok | own_ok | F.coalesce(tax_rows > 0, F.lit(False))
    return inn, emitted


def interbank_payer_inn(orders: DataFrame, order_ops: DataFrame | OrderNumbers, tax_details: DataFrame) -> DataFrame:
    s = tax_summary(orders, order_ops, tax_details).select("order_id", "tax_inn", "tax_rows")
    o = orders.where(doc_kind_column() == INTERBANK).select("id", "pyr_np_idn")
    j = o.join(s, F.col("id") == F.col("order_id"), "left")
    inn, emitted = payer_inn_columns(F.col("tax_inn"), F.col("tax_rows"))
    return j.select("id", inn.alias("payer_inn"), emitted.alias("emitted"))


def enrich_tax_details(
    orders: DataFrame,
    order_ops: DataFrame | OrderNumbers,
    tax_details: DataFrame,
    dictionary: DataFrame | None = None,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Twelve tax fields of each order's tax row, or NULL when it has none.

    The budget-code text comes from the dictionary (type 96), a period '0' prints as
    00.00.0000, a missing date prints 00 for customs payments and 0 otherwise, and a
    missing bill id prints 0. ``tax_rows`` tells whether the lookup is unique.
    ``summary`` is ``tax_summary`` of the same orders, when the caller already has it.
    """
    spark = orders.sparkSession
    if dictionary is None:
        dictionary = spark.createDataFrame([], "id bigint, ntype string, name string")
    codes = dictionary.where(F.col("ntype") == "96").groupBy(F.col("id").alias("kbk_key")).agg(F.min("name").alias("kbk_text"))
    s = (summary if summary is not None else tax_summary(orders, order_ops, tax_details)).select("order_id", "tax_rows", "tax")
    j = orders.select("id").join(s, F.col("id") == F.col("order_id"), "left").join(
        codes, F.col("tax.kbk_id") == F.col("kbk_key"), "left"
    )
    t = "tax."
    has = F.coalesce(F.col("tax_rows") > 0, F.lit(False))

    def f(c: Column) -> Column:
        return F.when(has, c)

    return j.select(
        "id",
        F.coalesce("tax_rows", F.lit(0)).cast("long").alias("tax_rows"),
        f(F.col(t + "status_id")).alias("tax_status"),
        f(F.col(t + "kpp_pol")).alias("tax_kpp_pol"),
        f(F.col(t + "kpp_pl")).alias("tax_kpp_pl"),
        f(F.coalesce(F.col("kbk_text"), F.lit(""))).alias("tax_kbk"),
        f(F.col(t + "region_code")).alias("tax_oktmo"),
        f(F.col(t + "base_id")).alias("tax_base"),
        f(F.when(F.col(t + "period_str") == "0", F.lit("00.00.0000")).otherwise(F.col(t + "period_str"))).alias("tax_period"),
        f(F.col(t + "doc_num")).alias("tax_doc_num"),
        f(
            F.coalesce(
                dmy_dot(F.col(t + "doc_period_date")),
                F.when(F.col(t + "rekv_type") == "C", F.lit("00")).otherwise(F.lit("0")),
            )
        ).alias("tax_doc_date"),
        f(F.col(t + "type_id")).alias("tax_type"),
        f(F.coalesce(F.col(t + "supplier_bill_id"), F.lit("0"))).alias("tax_bill_id"),
        f(F.coalesce(F.col(t + "inn_pl"), F.lit(" "))).alias("tax_inn"),
    )


def enrich_postings(orders: DataFrame, order_ops: DataFrame | OrderNumbers, postings: DataFrame | None, posting_accounts: DataFrame | None) -> DataFrame:
    """Income type code and the remote-banking debit account of each order's posting.

    A posting with k_o '0059' and group 'ZORG' replaces the debit account with its
    account-details number and selects the remote-banking service label.
    Columns: id, income_code, zorg_count, zorg_account, zorg_accounts.
    """
    spark = orders.sparkSession
    if postings is None:
        postings = spark.createDataFrame([], "uno string, income_type_code string, k_o string, doc_group string")
    if posting_accounts is None:
        posting_accounts = spark.createDataFrame([], "uno string, nns string")
    ops = order_numbers(orders, order_ops).select("order_id", "uno")
    p = postings.select("uno", "income_type_code", "k_o", "doc_group")
    per = ops.join(p, "uno").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_postings"),
        F.max("income_type_code").alias("income_code"),
        F.count(F.when((F.col("k_o") == "0059") & (F.col("doc_group") == "ZORG"), F.lit(1))).alias("zorg_count"),
    )
    zorg_unos = ops.join(p.where((F.col("k_o") == "0059") & (F.col("doc_group") == "ZORG")).select("uno"), "uno")
    zorg_acc = zorg_unos.join(posting_accounts, "uno").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("zorg_accounts"), F.max("nns").alias("zorg_account")
    )
    j = orders.select("id").join(per, F.col("id") == F.col("order_id"), "left").drop("order_id")
    j = j.join(zorg_acc, F.col("id") == F.col("order_id"), "left").drop("order_id")
    return j.select(
        "id",
        "income_code",
        F.coalesce("n_postings", F.lit(0)).cast("long").alias("n_postings"),
        F.coalesce("zorg_count", F.lit(0)).cast("long").alias("zorg_count"),
        "zorg_account",
        F.coalesce("zorg_accounts", F.lit(0)).cast("long").alias("zorg_accounts"),
    )


def enrich_payment_details(orders: DataFrame, order_ops: DataFrame | OrderNumbers, payment_details: DataFrame | None) -> DataFrame:
    """Recipient KPP, queue rank and correspondent account per order (id, details_rows, kpp, ocheredn, ks).

    No row gives '-', '5' and NULL; NULLs inside a found row are kept here and defaulted
    by the internal layout only, as the interbank layout never defaults them.
    """
    spark = orders.sparkSession
    if payment_details is None:
        payment_details = spark.createDataFrame([], "uno string, kpp string, ocheredn string, ks string")
    ops = order_numbers(orders, order_ops).select("order_id", "uno")
    per = ops.join(payment_details, "uno").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("details_rows"),
        F.max(F.struct("kpp", "ocheredn", "ks")).alias("d"),
    )
    j = orders.select("id").join(per, F.col("id") == F.col("order_id"), "left")
    found = F.coalesce(F.col("details_rows") > 0, F.lit(False))
    return j.select(
        "id",
        F.coalesce("details_rows", F.lit(0)).cast("long").alias("details_rows"),
        found.alias("details_found"),
        F.when(found, F.col("d.kpp")).otherwise(F.lit("-")).alias("rcp_kpp"),
        F.when(found, F.col("d.ocheredn")).otherwise(F.lit("5")).alias("queue_rank"),
        F.when(found, F.col("d.ks")).alias("rcp_ks"),
    )


def enrich_payer_identity(orders: DataFrame, parties: DataFrame | None) -> DataFrame:
    """Payer identity document, address and payer tags by the payer's account (id, ...).

    Parties are one row per account; an account listed twice keeps one row.
    """
    spark = orders.sparkSession
    if parties is None:
        parties = spark.createDataFrame(
            [], "account string, address string, identity_doc string, tag1 string, tag2 string, tag3 string"
        )
    p = parties.groupBy(F.col("account").alias("p_account")).agg(
        F.max(F.struct("address", "identity_doc", "tag1", "tag2", "tag3")).alias("p")
    )
    j = orders.select("id", "pyr_np_ls").join(p, F.col("pyr_np_ls") == F.col("p_account"), "left")
    return j.select(
        "id",
        F.col("p.address").alias("payer_address"),
        F.col("p.identity_doc").alias("payer_identity_doc"),
        F.col("p.tag1").alias("payer_tag1"),
        F.col("p.tag2").alias("payer_tag2"),
        F.col("p.tag3").alias("payer_tag3"),
    )


def normalised_names(orders: DataFrame, party_names: DataFrame | None) -> DataFrame:
    """id, normalised payer name: the name table's form, or the raw name if absent."""
    spark = orders.sparkSession
    if party_names is None:
        party_names = spark.createDataFrame([], "raw_name string, normalised_name string")
    n = party_names.groupBy(F.col("raw_name").alias("n_raw")).agg(F.max("normalised_name").alias("n_norm"))
    j = orders.select("id", "pyr_np_fio").join(n, F.col("pyr_np_fio") == F.col("n_raw"), "left")
    return j.select("id", F.coalesce("n_norm", "pyr_np_fio").alias("payer_name_norm"))


def interbank_payer_name_column(budget: Column, norm: Column, has_inn: Column, address: Column) -> Column:
    """Budget payments print the normalised name before '//' (or the raw name without
    one) and append the address when no INN exists; others print the raw name."""
    raw = F.col("pyr_np_fio")
    base = F.when(F.instr(norm, "//") > 0, F.substring_index(norm, "//", 1)).otherwise(raw)
    budget_name = F.when(has_inn, base).otherwise(cat(base, address))
    return F.when(budget, budget_name).otherwise(raw)


def payment_days(orders: DataFrame) -> DataFrame:
    """The days on which each recipient account was paid (rcp_bik, rcp_ls, od); a day may repeat."""
    return orders.select("rcp_bik", "rcp_ls", "od").dropna()


def flag_new_recipients(
    orders: DataFrame, cfg: ExportConfig = DEFAULT_EXPORT, candidates: DataFrame | None = None, history: DataFrame | None = None
) -> DataFrame:
    """Large interbank payments to a monitored account that nobody paid in the past year.

    History is the order table itself, unless ``history`` gives its ``payment_days``. Per (bank, account) the distinct payment days
    are few (bounded by the calendar, however hot the account), so the latest earlier
    day is a ``lag`` over them; an order is new when that day is missing or more than
    365 days back. Same-day payments do not count. With ``candidates`` (ids of the
    orders being exported) only those orders are flagged, and only the history of
    their recipients is read.
    """
    o = orders.where(doc_kind_column() == INTERBANK).select("id", "rcp_bik", "rcp_ls", "od", "rcp_amount", "rcp_cur")
    history = payment_days(orders) if history is None else history
    if candidates is not None:
        o = o.join(candidates.select("id"), "id", "left_semi")
        history = history.join(o.select("rcp_bik", "rcp_ls").distinct(), ["rcp_bik", "rcp_ls"], "left_semi")
    days = history.select("rcp_bik", "rcp_ls", "od").distinct()
    w = Window.partitionBy("rcp_bik", "rcp_ls").orderBy("od")
    prev = days.select("rcp_bik", "rcp_ls", "od", F.lag("od").over(w).alias("prev_od"))
    j = o.join(prev, ["rcp_bik", "rcp_ls", "od"], "left")
    known = F.coalesce(F.col("prev_od") >= F.date_sub(F.col("od"), cfg.history_days), F.lit(False))
    flag = (
        monitored_column()
        & F.coalesce(F.col("rcp_amount") >= F.lit(cfg.new_recipient_threshold).cast("decimal(18,2)"), F.lit(False))
        & F.col("od").isNotNull()
        & F.col("rcp_bik").isNotNull()
        & F.col("rcp_ls").isNotNull()
        & ~known
    )
    return j.select("id", flag.alias("new_recipient"))


def block_transfer_counts(orders: DataFrame, order_ops: DataFrame | OrderNumbers, block_docs: DataFrame) -> DataFrame:
    """TRANSFER documents of funds blocks per order's posting number; interbank operation code 6 if any, else 1.

    A posting is made by a funds block when the blocks' documents carry a TRANSFER row
    with its number; rows are counted per number, then summed over the order's numbers.
    """
    per_uno = block_docs.where(F.col("oper_type") == "TRANSFER").groupBy("uno").agg(F.count(F.lit(1)).alias("n"))
    ops = order_numbers(orders, order_ops).select("order_id", "uno")
    per_order = ops.join(per_uno, "uno").groupBy("order_id").agg(F.sum("n").alias("transfers"))
    j = orders.select("id").join(per_order, F.col("id") == F.col("order_id"), "left")
    n = F.coalesce(F.col("transfers"), F.lit(0)).cast("long")
    return j.select("id", n.alias("transfers"), F.when(n > 0, F.lit("6")).otherwise(F.lit("1")).alias("operation_code"))


# Reference SQL (DuckDB).
CLASSIFY_RECIPIENTS_SQL = """
SELECT id,
  COALESCE(substring(rcp_ls, 1, 5) = '40101'
    OR (substring(rcp_ls, 1, 5) = '40501' AND substring(rcp_ls, 14, 1) = '2')
    OR (substring(rcp_ls, 1, 5) IN ('40601', '40701') AND substring(rcp_ls, 14, 1) IN ('1', '3'))
    OR (substring(rcp_ls, 1, 5) IN ('40503', '40603', '40703') AND substring(rcp_ls, 14, 1) = '4'), false) AS budget,
  COALESCE(substring(rcp_ls, 1, 5) IN ('40101', '40501', '40601', '40701', '40503', '40603', '40703'), false) AS identity,
  COALESCE(substring(rcp_ls, 1, 1) = '0' AND rcp_cur = '643', false) AS treasury,
  COALESCE(starts_with(rcp_ls, '47422') OR starts_with(rcp_ls, '407') OR starts_with(rcp_ls, '408')
    OR starts_with(rcp_ls, '423') OR starts_with(rcp_ls, '426') OR starts_with(rcp_ls, '30'), false) AS monitored
FROM payment_orders
"""

_TAX = """
ops AS (SELECT order_id, uno FROM order_ops WHERE order_id IN (SELECT id FROM payment_orders)),
tx AS (
  SELECT ops.order_id, COUNT(*) AS tax_rows,
         COUNT(*) FILTER (WHERE t.supplier_bill_id IS NOT NULL AND t.supplier_bill_id NOT IN ('', '0')) AS bill_rows,
         MAX(t.supplier_bill_id) FILTER (WHERE t.supplier_bill_id IS NOT NULL AND t.supplier_bill_id NOT IN ('', '0'))
           AS bill_value,
         MAX(t.inn_pl) AS tax_inn
  FROM ops JOIN tax_details t ON t.uno = ops.uno GROUP BY ops.order_id
)"""

TAX_BILL_IDS_SQL = "WITH" + _TAX + """
SELECT o.id, COALESCE(tx.tax_rows, 0) AS tax_rows, COALESCE(tx.bill_rows, 0) AS bill_rows,
       CASE WHEN tx.bill_rows = 1 AND o.fin_op_code IN (5, 6) THEN tx.bill_value END AS bill_id
FROM payment_orders o LEFT JOIN tx ON tx.order_id = o.id
"""

INTERBANK_PAYER_INN_SQL = "WITH" + _TAX + """
SELECT o.id,
  CASE WHEN COALESCE(tx.tax_inn, '') NOT IN ('', ' ') THEN tx.tax_inn
       WHEN COALESCE(o.pyr_np_idn, '') NOT IN ('', ' ') THEN o.pyr_np_idn
       ELSE ' ' END AS payer_inn,
  (COALESCE(tx.tax_inn, '') NOT IN ('', ' ') OR COALESCE(o.pyr_np_idn, '') NOT IN ('', ' ')
   OR COALESCE(tx.tax_rows, 0) > 0) AS emitted
FROM payment_orders o LEFT JOIN tx ON tx.order_id = o.id
WHERE o.fin_op_code = 7
"""

FLAG_NEW_RECIPIENTS_SQL = """
SELECT o.id,
  COALESCE(
    (starts_with(o.rcp_ls, '47422') OR starts_with(o.rcp_ls, '407') OR starts_with(o.rcp_ls, '408')
      OR starts_with(o.rcp_ls, '423') OR starts_with(o.rcp_ls, '426') OR starts_with(o.rcp_ls, '30'))
    AND o.rcp_amount >= 100000.00
    AND o.od IS NOT NULL AND o.rcp_bik IS NOT NULL AND o.rcp_ls IS NOT NULL
    AND NOT EXISTS (
      SELECT 1 FROM payment_orders h
      WHERE h.rcp_bik = o.rcp_bik AND h.rcp_ls = o.rcp_ls
        AND h.od BETWEEN o.od - INTERVAL 365 DAY AND o.od - INTERVAL 1 DAY),
    false) AS new_recipient
FROM payment_orders o
WHERE o.fin_op_code = 7
"""
