"""Currency conversions: margin-order links, amounts, national and result accounts.

A conversion order is followed by a margin (exchange-difference) order; the link runs
through operation numbers: order_ops -> fx_links (dt_uno -> marg_uno) -> order_ops.
Both directions are equi-joins followed by a grouped minimum, the deterministic form
of "the first row found".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_EXPORT, ExportConfig
from ledgerflow.functions.text import account_class, eq, starts
from ledgerflow.operators.export.prepare import CONVERSION, OrderNumbers, doc_kind_column, order_numbers

AMOUNT = "decimal(19,2)"
RATE = "decimal(18,8)"


def _owners(orders: DataFrame, order_ops: DataFrame | OrderNumbers, id_name: str, uno_name: str) -> DataFrame:
    return order_numbers(orders, order_ops).select(F.col("order_id").alias(id_name), F.col("uno").alias(uno_name))


def redirect_margin_orders(orders: DataFrame, order_ops: DataFrame | OrderNumbers, fx_links: DataFrame) -> DataFrame:
    """One row per margin order: the conversion order it belongs to and whether it needs no file.

    id, conversion_id (lowest owning order, NULL if none), skip (the conversion's status is '3').
    """
    owners = margin_owners(orders, order_ops, fx_links)
    return owners.select("id", "conversion_id", F.coalesce(F.col("conversion_status") == "3", F.lit(False)).alias("skip"))


def margin_owners(orders: DataFrame, order_ops: DataFrame | OrderNumbers, fx_links: DataFrame, margins: DataFrame | None = None) -> DataFrame:
    """The conversion order of each margin order (of all orders, or of ``margins``), and that order's status."""
    own = _owners(orders if margins is None else margins, order_ops, "id", "m_uno")
    margins = own.join(fx_links, F.col("m_uno") == F.col("marg_uno")).select("id", "dt_uno")
    conv_owner = _owners(orders, order_ops, "conv_id", "c_uno")
    j = margins.join(conv_owner, F.col("dt_uno") == F.col("c_uno"), "left").groupBy("id").agg(
        F.min("conv_id").alias("conversion_id")
    )
    status = orders.select(F.col("id").alias("s_id"), F.col("status").alias("s_status"))
    j = j.join(status, F.col("conversion_id") == F.col("s_id"), "left")
    return j.select("id", "conversion_id", F.col("s_status").alias("conversion_status"))


def _links_either_way(fx_links: DataFrame) -> DataFrame:
    return fx_links.select(F.col("marg_uno").alias("uno"), F.col("dt_uno").alias("other")).union(fx_links.select("dt_uno", "marg_uno"))


def with_linked_orders(ids: DataFrame, order_ops: DataFrame, fx_links: DataFrame) -> DataFrame:
    """The given order ids and those of their conversions or margin orders."""
    own = order_ops.join(ids.select(F.col("id").alias("order_id")), "order_id", "left_semi").select("uno")
    others = own.join(_links_either_way(fx_links), "uno").select(F.col("other").alias("uno"))
    return ids.select("id").union(order_ops.join(others, "uno", "left_semi").select("order_id")).distinct()


def awaiting_other_leg(requested: DataFrame, orders: DataFrame, order_ops: DataFrame, fx_links: DataFrame) -> DataFrame:
    """Ids of requested conversions and margin orders whose other leg has operation numbers but has not arrived yet."""
    own = order_ops.join(requested.select(F.col("id").alias("order_id")), "order_id", "left_semi").select(F.col("order_id").alias("id"), "uno")
    other = order_ops.select(F.col("order_id").alias("other_id"), F.col("uno").alias("other"))
    legs = own.join(_links_either_way(fx_links), "uno").join(other, "other")
    return legs.join(orders.select(F.col("id").alias("other_id")), "other_id", "left_anti").select("id").distinct()


def attach_margin_orders(
    orders: DataFrame, order_ops: DataFrame | OrderNumbers, fx_links: DataFrame, conversions: DataFrame | None = None
) -> DataFrame:
    """Per conversion order: its lowest linked margin order and the number of linked margin numbers.

    ``conversions`` limits the result to the conversions among these orders; their margin
    orders are still found among all ``orders``.
    """
    conv = (orders if conversions is None else conversions).where(doc_kind_column() == CONVERSION).select("id")
    own = _owners(conv, order_ops, "c_id", "c_uno")
    links = own.join(fx_links, F.col("c_uno") == F.col("dt_uno")).select("c_id", "marg_uno")
    margin_owner = _owners(orders, order_ops, "m_id", "m_uno")
    per = links.join(margin_owner, F.col("marg_uno") == F.col("m_uno"), "left").groupBy("c_id").agg(
        F.min("m_id").alias("margin_id"), F.countDistinct("marg_uno").alias("margin_links")
    )
    j = conv.join(per, F.col("id") == F.col("c_id"), "left")
    return j.select("id", "margin_id", F.coalesce("margin_links", F.lit(0)).cast("long").alias("margin_links"))


def with_margin(orders: DataFrame, attached: DataFrame) -> DataFrame:
    """Conversion orders with their margin order's accounts, currencies and amounts (m_*)."""
    conv = orders.where(doc_kind_column() == CONVERSION).join(attached.select("id", "margin_id"), "id", "left")
    m = orders.select(
        F.col("id").alias("m_id"),
        F.col("pyr_ls").alias("m_pyr_ls"),
        F.col("pyr_cur").alias("m_pyr_cur"),
        F.col("pyr_amount").alias("m_pyr_amount"),
        F.col("rcp_ls").alias("m_rcp_ls"),
        F.col("rcp_cur").alias("m_rcp_cur"),
        F.col("rcp_amount").alias("m_rcp_amount"),
    )
    return conv.join(m, F.col("margin_id") == F.col("m_id"), "left")


def fx_amount_columns() -> dict[str, Column]:
    has = F.col("margin_id").isNotNull()
    same_dt = eq(F.col("pyr_ls"), F.col("m_pyr_ls")) & eq(F.col("pyr_cur"), F.col("m_pyr_cur"))
    same_kt = eq(F.col("rcp_ls"), F.col("m_rcp_ls")) & eq(F.col("rcp_cur"), F.col("m_rcp_cur"))
    zero = F.lit(0).cast("decimal(18,2)")
    a1_m = F.col("pyr_amount") + F.when(same_dt, F.col("m_pyr_amount")).otherwise(zero)
    a2_m = F.col("rcp_amount") + F.when(same_kt, F.col("m_rcp_amount")).otherwise(zero)
    p706 = starts("pyr_ls", "70606")
    r706 = starts("rcp_ls", "70601")
    return {
        "amount1": F.when(has, a1_m).when(p706, F.lit(None)).otherwise(F.col("pyr_amount")).cast(AMOUNT),
        "amount2": F.when(has, a2_m).when(p706, F.col("rcp_amount")).when(r706, F.lit(None)).otherwise(F.col("rcp_amount")).cast(AMOUNT),
        "rate": F.when(has, F.lit(0)).when(p706 | r706, F.col("nrate")).cast(RATE),
    }


def fx_amounts(orders: DataFrame, order_ops: DataFrame | OrderNumbers, fx_links: DataFrame) -> DataFrame:
    j = with_margin(orders, attach_margin_orders(orders, order_ops, fx_links))
    return j.select("id", *[c.alias(n) for n, c in fx_amount_columns().items()])


def national_account_column(cfg: ExportConfig = DEFAULT_EXPORT) -> Column:
    nat = cfg.national_currency
    return (
        F.when(starts("pyr_ls", "408") & eq("rcp_cur", nat), F.lit(None))
        .when(starts("rcp_ls", "408") & eq("pyr_cur", nat), F.lit(None))
        .when(eq("pyr_cur", nat), F.col("pyr_ls"))
        .when(eq("rcp_cur", nat), F.col("rcp_ls"))
        .cast("string")
    )


def fx_national_account(orders: DataFrame, cfg: ExportConfig = DEFAULT_EXPORT) -> DataFrame:
    return orders.where(doc_kind_column() == CONVERSION).select(
        "id", national_account_column(cfg).alias("national_account")
    )


def fx_result_accounts(
    orders: DataFrame,
    fx_settings: DataFrame | None,
    accounts: DataFrame | None,
    branch_key: Column,
    cfg: ExportConfig = DEFAULT_EXPORT,
) -> DataFrame:
    """Exchange income and expense accounts of each order (id, fx_cur, income_account,
    expense_account, income_rows, expense_rows).

    The currency is the recipient's when the payer pays in roubles, else the payer's;
    a currency without settings of its own counts as roubles. Settings give an internal
    account key per (currency, branch, name), and the account's external number
    (``ext_cons_acc``) is printed. Both tables are small dimensions.
    """
    spark = orders.sparkSession
    if fx_settings is None:
        fx_settings = spark.createDataFrame([], "cur string, branch_key string, name string, s string")
    if accounts is None:
        accounts = spark.createDataFrame([], "s string, ext_cons_acc string")
    nat = cfg.national_currency
    cur = F.when(eq("pyr_cur", nat), F.col("rcp_cur")).otherwise(F.col("pyr_cur"))
    fx_cur = F.when(cur.isin(*cfg.fx_setting_currencies), cur).otherwise(F.lit(nat))
    ext = accounts.where(F.col("ext_cons_acc").isNotNull()).select(F.col("s").alias("a_s"), F.col("ext_cons_acc").alias("value"))
    resolved = (
        fx_settings.where(F.col("name").isin("S_EXCH_INCOME", "S_EXCH_OUTGO"))
        .join(ext, F.col("s") == F.col("a_s"))
        .groupBy(F.col("cur").alias("k_cur"), F.col("branch_key").alias("k_branch"))
        .agg(
            F.count(F.when(F.col("name") == "S_EXCH_INCOME", F.lit(1))).alias("income_rows"),
            F.max(F.when(F.col("name") == "S_EXCH_INCOME", F.col("value"))).alias("income_account"),
            F.count(F.when(F.col("name") == "S_EXCH_OUTGO", F.lit(1))).alias("expense_rows"),
            F.max(F.when(F.col("name") == "S_EXCH_OUTGO", F.col("value"))).alias("expense_account"),
        )
    )
    o = orders.select("id", fx_cur.alias("fx_cur"), branch_key.alias("fx_branch"))
    j = o.join(resolved, (F.col("fx_cur") == F.col("k_cur")) & F.col("fx_branch").eqNullSafe(F.col("k_branch")), "left")
    return j.select(
        "id",
        "fx_cur",
        "income_account",
        "expense_account",
        F.coalesce("income_rows", F.lit(0)).cast("long").alias("income_rows"),
        F.coalesce("expense_rows", F.lit(0)).cast("long").alias("expense_rows"),
    )


def fx_gain_loss_columns() -> dict[str, Column]:
    """For a conversion without a margin order and outside classes 70606 / 70601: the
    income account if rcp_amount / pyr_amount < nrate, else the expense account (also
    when the test is NULL). A zero payer amount fails the order."""
    plain = F.col("margin_id").isNull() & ~starts("pyr_ls", "70606") & ~starts("rcp_ls", "70601")
    ratio = F.try_divide(F.col("rcp_amount"), F.col("pyr_amount"))
    below = F.coalesce(ratio < F.col("nrate"), F.lit(False))
    return {
        "gain_loss_applies": plain,
        "gain_loss_account": F.when(plain, F.when(below, F.col("income_account")).otherwise(F.col("expense_account"))),
        "gain_loss_side": F.when(plain, F.when(below, F.lit("income")).otherwise(F.lit("expense"))),
        "zero_divisor": plain & eq("pyr_amount", F.lit(0).cast("decimal(18,2)")),
    }


def fx_compensation_account(
    orders: DataFrame,
    order_ops: DataFrame | OrderNumbers,
    postings: DataFrame | None,
    accounts: DataFrame | None,
    ledger_classes: DataFrame | None,
    fx_links: DataFrame,
) -> DataFrame:
    """Compensation account and currency of each margin-linked conversion.

    The posting is the one that a link names; a margin order's other postings don't count.
    The margin posting's debit and credit accounts are resolved to their balance
    position ``ps`` (accounts on (s, cur), ledger classes on (bs, cur, filial)); both
    sides must resolve. A debit ``ps`` of 013, 015, 025 or 030 takes the margin's payer
    account and currency; else a credit ``ps`` in that set takes its recipient's.
    Input: conversion rows with ``margin_id`` and the m_* columns of ``with_margin``.
    Output: id, comp_account, comp_cur, comp_rows.
    """
    spark = orders.sparkSession
    if postings is None:
        postings = spark.createDataFrame([], "uno string, s_dt string, s_kt string, cur string")
    if accounts is None:
        accounts = spark.createDataFrame([], "s string, cur string, bs string, filial string")
    if ledger_classes is None:
        ledger_classes = spark.createDataFrame([], "bs string, cur string, filial string, ps string")
    margin_uno = order_numbers(orders, order_ops).select(F.col("order_id").alias("mu_id"), F.col("uno").alias("mu_uno"))
    margin_uno = margin_uno.join(fx_links, F.col("mu_uno") == F.col("marg_uno"), "left_semi")
    pos = (
        accounts.join(ledger_classes, ["bs", "cur", "filial"])
        .select(F.col("s").alias("p_s"), F.col("cur").alias("p_cur"), "ps")
    )
    dt = pos.select(F.col("p_s").alias("dt_s"), F.col("p_cur").alias("dt_cur"), F.col("ps").alias("ps_dt"))
    kt = pos.select(F.col("p_s").alias("kt_s"), F.col("p_cur").alias("kt_cur"), F.col("ps").alias("ps_kt"))
    p = postings.select(F.col("uno").alias("pu"), "s_dt", "s_kt", F.col("cur").alias("pcur"))
    resolved = (
        margin_uno.join(p, F.col("mu_uno") == F.col("pu"))
        .join(dt, (F.col("s_dt") == F.col("dt_s")) & (F.col("pcur") == F.col("dt_cur")))
        .join(kt, (F.col("s_kt") == F.col("kt_s")) & (F.col("pcur") == F.col("kt_cur")))
        .groupBy("mu_id")
        .agg(F.count(F.lit(1)).alias("comp_rows"), F.max(F.struct("ps_dt", "ps_kt")).alias("ps"))
    )
    return resolved.select(
        F.col("mu_id").alias("margin_id"), "comp_rows", F.col("ps.ps_dt").alias("ps_dt"), F.col("ps.ps_kt").alias("ps_kt")
    )


def compensation_columns() -> dict[str, Column]:
    """After joining ``fx_compensation_account`` on margin_id to ``with_margin`` rows."""
    comp_ps = ("013", "015", "025", "030")
    dt_hit = F.coalesce(F.col("ps_dt").isin(*comp_ps), F.lit(False))
    kt_hit = F.coalesce(F.col("ps_kt").isin(*comp_ps), F.lit(False))
    return {
        "comp_account": F.when(dt_hit, F.col("m_pyr_ls")).when(kt_hit, F.col("m_rcp_ls")),
        "comp_cur": F.when(dt_hit, F.col("m_pyr_cur")).when(kt_hit, F.col("m_rcp_cur")),
    }


def fx_cash_symbols(
    orders: DataFrame, order_ops: DataFrame | OrderNumbers, postings: DataFrame | None, dictionary: DataFrame | None
) -> DataFrame:
    """Cash symbol of conversions that lack one and touch a 20202810 account.

    The highest cash-symbol id among the postings of both operation numbers (uno and
    uno2) names a type-7 dictionary entry; NULL if none. The disjunctive lookup
    ``uno in (uno, uno2)`` is exploded into an equi-join.
    Output: id, cash_sym (the symbol to print).
    """
    spark = orders.sparkSession
    if postings is None:
        postings = spark.createDataFrame([], "uno string, cash_sym_id bigint")
    if dictionary is None:
        dictionary = spark.createDataFrame([], "id bigint, ntype string, name string")
    needs = (starts("pyr_ls", "20202810") | starts("rcp_ls", "20202810")) & F.col("cash_sym").isNull()
    conv = orders.where(doc_kind_column() == CONVERSION).select("id", "cash_sym", needs.alias("needs"))
    # Only conversions that lack a symbol are looked up; no other order's rows are sorted for it.
    lacking = conv.where("needs").select(F.col("id").alias("order_id"))
    rows = order_ops.rows if isinstance(order_ops, OrderNumbers) else order_ops
    ops = rows.join(lacking, "order_id", "left_semi").select(
        "order_id", F.explode(F.array_compact(F.array("uno", "uno2"))).alias("any_uno")
    )
    symbols = postings.where(F.col("cash_sym_id").isNotNull()).select(F.col("uno").alias("any_uno"), "cash_sym_id")
    top = ops.join(symbols, "any_uno").groupBy("order_id").agg(
        F.max("cash_sym_id").alias("sym_id")
    )
    names = dictionary.where(F.col("ntype") == "7").groupBy(F.col("id").alias("d_id")).agg(F.min("name").alias("d_name"))
    found = top.join(names, F.col("sym_id") == F.col("d_id")).select("order_id", "d_name")
    j = conv.join(found, F.col("id") == F.col("order_id"), "left")
    return j.select("id", F.when(F.col("needs"), F.col("d_name")).otherwise(F.col("cash_sym")).alias("cash_sym"))


# Reference SQL (DuckDB).
_LINKS = """
ops AS (SELECT order_id, uno FROM order_ops WHERE order_id IN (SELECT id FROM payment_orders))"""

REDIRECT_MARGIN_ORDERS_SQL = "WITH" + _LINKS + """,
m AS (
  SELECT DISTINCT o1.order_id AS id, l.dt_uno FROM ops o1 JOIN fx_links l ON l.marg_uno = o1.uno
),
c AS (
  SELECT m.id, MIN(o2.order_id) AS conversion_id FROM m LEFT JOIN ops o2 ON o2.uno = m.dt_uno GROUP BY m.id
)
SELECT c.id, c.conversion_id, COALESCE(p.status = '3', false) AS skip
FROM c LEFT JOIN payment_orders p ON p.id = c.conversion_id
"""

ATTACH_MARGIN_ORDERS_SQL = "WITH" + _LINKS + """,
conv AS (
  SELECT id FROM payment_orders
  WHERE fin_op_code IN (3, 4) AND pyr_cur IS NOT NULL AND rcp_cur IS NOT NULL AND pyr_cur <> rcp_cur
),
links AS (SELECT o1.order_id AS c_id, l.marg_uno FROM ops o1 JOIN fx_links l ON l.dt_uno = o1.uno),
per AS (
  SELECT links.c_id, MIN(o2.order_id) AS margin_id, COUNT(DISTINCT links.marg_uno) AS margin_links
  FROM links LEFT JOIN ops o2 ON o2.uno = links.marg_uno GROUP BY links.c_id
)
SELECT conv.id, per.margin_id, COALESCE(per.margin_links, 0) AS margin_links
FROM conv LEFT JOIN per ON per.c_id = conv.id
"""

FX_AMOUNTS_SQL = "WITH a AS (" + ATTACH_MARGIN_ORDERS_SQL + """)
SELECT o.id,
  CAST(CASE WHEN a.margin_id IS NOT NULL THEN o.pyr_amount +
              CASE WHEN o.pyr_ls = m.pyr_ls AND o.pyr_cur = m.pyr_cur THEN m.pyr_amount ELSE 0 END
            WHEN starts_with(o.pyr_ls, '70606') THEN NULL
            ELSE o.pyr_amount END AS DECIMAL(19,2)) AS amount1,
  CAST(CASE WHEN a.margin_id IS NOT NULL THEN o.rcp_amount +
              CASE WHEN o.rcp_ls = m.rcp_ls AND o.rcp_cur = m.rcp_cur THEN m.rcp_amount ELSE 0 END
            WHEN starts_with(o.pyr_ls, '70606') THEN o.rcp_amount
            WHEN starts_with(o.rcp_ls, '70601') THEN NULL
            ELSE o.rcp_amount END AS DECIMAL(19,2)) AS amount2,
  CAST(CASE WHEN a.margin_id IS NOT NULL THEN 0
            WHEN starts_with(o.pyr_ls, '70606') OR starts_with(o.rcp_ls, '70601') THEN o.nrate END
       AS DECIMAL(18,8)) AS rate
FROM a JOIN payment_orders o ON o.id = a.id LEFT JOIN payment_orders m ON m.id = a.margin_id
"""

FX_NATIONAL_ACCOUNT_SQL = """
SELECT id,
  CASE WHEN COALESCE(starts_with(pyr_ls, '408') AND rcp_cur = '810', false) THEN NULL
       WHEN COALESCE(starts_with(rcp_ls, '408') AND pyr_cur = '810', false) THEN NULL
       WHEN pyr_cur = '810' THEN pyr_ls
       WHEN rcp_cur = '810' THEN rcp_ls END AS national_account
FROM payment_orders
WHERE fin_op_code IN (3, 4) AND pyr_cur IS NOT NULL AND rcp_cur IS NOT NULL AND pyr_cur <> rcp_cur
"""
