"""First stages of the payment-order export: classify, date, name, clean and number.

Every function here is a projection of the order table, or one grouped lookup joined
back on the order id, so each keeps one row per order and stays inside whole-stage
codegen.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_EXPORT, ExportConfig
from ledgerflow.functions.text import account_class, cat, decimal_text, eq

CASH = "cash"
INTERBANK = "interbank"
CONVERSION = "conversion"
INTERNAL = "internal"
OFF_BALANCE = "off_balance"

KINDS = (CASH, INTERBANK, CONVERSION, INTERNAL, OFF_BALANCE)


def doc_kind_column() -> Column:
    """Layout kind by document code: 1, 2 cash; 7 interbank; 3, 4 conversion when the two
    currencies are known and differ; 5, 6 internal; 8 off-balance; anything else NULL."""
    code = F.col("fin_op_code")
    differ = F.col("pyr_cur").isNotNull() & F.col("rcp_cur").isNotNull() & (F.col("pyr_cur") != F.col("rcp_cur"))
    return (
        F.when(code.isin(1, 2), F.lit(CASH))
        .when(code == 7, F.lit(INTERBANK))
        .when(code.isin(3, 4) & differ, F.lit(CONVERSION))
        .when(code.isin(5, 6), F.lit(INTERNAL))
        .when(code == 8, F.lit(OFF_BALANCE))
    )


def with_doc_kind(orders: DataFrame) -> DataFrame:
    return orders.withColumn("doc_kind", doc_kind_column())


def classify_documents(orders: DataFrame) -> DataFrame:
    return orders.select("id", doc_kind_column().alias("doc_kind"))


def posting_date_column() -> Column:
    """vltr for codes 1, 3, 5 and od for 2, 4, 6, 7, 8; operations 95 and 96 of
    conversion and internal documents use the day the order was created."""
    code = F.col("fin_op_code")
    kind = doc_kind_column()
    return (
        F.when(F.col("fin_op_id").isin(95, 96) & kind.isin(CONVERSION, INTERNAL), F.to_date(F.col("created")))
        .when(code.isin(1, 3, 5), F.col("vltr"))
        .when(code.isin(2, 4, 6, 7, 8), F.col("od"))
    )


def posting_dates(orders: DataFrame) -> DataFrame:
    return orders.where(doc_kind_column().isNotNull()).select("id", posting_date_column().alias("posting_date"))


def suppressed_column(cfg: ExportConfig = DEFAULT_EXPORT) -> Column:
    """Batch '99999' is exported as done with no file; a NULL batch is exported."""
    return eq("grp", cfg.suppressed_batch)


def skip_suppressed(orders: DataFrame, cfg: ExportConfig = DEFAULT_EXPORT) -> DataFrame:
    return orders.select("id", suppressed_column(cfg).alias("suppressed"))


def file_name_column(now: dt.datetime, cfg: ExportConfig = DEFAULT_EXPORT, num: Column | None = None) -> Column:
    """<prefix>_<branch or head office>_<batch or nogrp>_<num>_<HHmmss>.exp"""
    return cat(
        F.lit(cfg.file_prefix + "_"),
        F.coalesce(F.col("filial"), F.lit(cfg.head_office)),
        F.lit("_"),
        F.coalesce(F.col("grp"), F.lit("nogrp")),
        F.lit("_"),
        num if num is not None else F.col("num"),
        F.lit("_" + now.strftime("%H%M%S") + ".exp"),
    )


def directory_column(cfg: ExportConfig = DEFAULT_EXPORT) -> Column:
    """Branch directory; the aliased branch and a NULL branch go to the fallback directory."""
    f = F.col("filial")
    return F.when(f.isNull() | (f == cfg.alias_branch), F.lit(cfg.fallback_dir)).otherwise(f)


def route_files(orders: DataFrame, now: dt.datetime, cfg: ExportConfig = DEFAULT_EXPORT) -> DataFrame:
    return orders.select("id", file_name_column(now, cfg).alias("file_name"), directory_column(cfg).alias("directory"))


def one_line(c: Column) -> Column:
    """Line feeds to spaces, carriage returns dropped."""
    # Most texts have neither: replace() hands those on as they are, translate() copies every character.
    return F.replace(F.replace(c, F.lit("\n"), F.lit(" ")), F.lit("\r"), F.lit(""))


def clean_text(c: Column, cfg: ExportConfig = DEFAULT_EXPORT) -> Column:
    """First 254 characters, line feeds to spaces, carriage returns dropped, spaces trimmed."""
    trimmed = F.trim(one_line(F.substring(c, 1, cfg.purpose_max_chars)))
    return F.when(trimmed != "", trimmed)


def clean_purpose(orders: DataFrame, cfg: ExportConfig = DEFAULT_EXPORT) -> DataFrame:
    return orders.select("id", clean_text(F.col("tex"), cfg).alias("purpose"))


def purpose_chunks(c: Column, cfg: ExportConfig = DEFAULT_EXPORT) -> Column:
    """The text cut into consecutive pieces of 80 characters; an empty array for NULL."""
    pattern = "(?s).{1,%d}" % cfg.purpose_line_chars
    return F.coalesce(F.regexp_extract_all(c, F.lit(pattern), 0), F.array().cast("array<string>"))


def purpose_lines(orders: DataFrame, purpose_col: str = "purpose", cfg: ExportConfig = DEFAULT_EXPORT) -> DataFrame:
    """One row per 80-character chunk: id, line_no from 1, tag ПРИМn, chunk."""
    src = orders if purpose_col in orders.columns else clean_purpose(orders, cfg)
    exploded = src.select("id", F.posexplode(purpose_chunks(F.col(purpose_col), cfg)).alias("pos", "chunk"))
    return exploded.select(
        "id",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        F.concat(F.lit("ПРИМ"), (F.col("pos") + 1).cast("string")).alias("tag"),
        "chunk",
    )


@dataclass(frozen=True)
class OrderNumbers:
    """Operation rows already restricted to the orders at hand (order_id, uno, uno2).

    A pipeline that restricts the operation rows once passes them wrapped in this
    class, and every lookup below uses them as they are instead of semi-joining the
    whole operation table to the orders again (one shuffle of it per lookup).
    """

    rows: DataFrame


def order_numbers(orders: DataFrame, order_ops: DataFrame | OrderNumbers) -> DataFrame:
    """Operation rows of known payment orders only (order_id, uno, uno2)."""
    if isinstance(order_ops, OrderNumbers):
        return order_ops.rows
    return order_ops.join(orders.select(F.col("id").alias("order_id")), "order_id", "left_semi")


def single_uno(orders: DataFrame, order_ops: DataFrame | OrderNumbers) -> DataFrame:
    """Per order: its number of operation rows and its operation number (order_id, n_ops, uno)."""
    return order_numbers(orders, order_ops).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_ops"), F.max("uno").alias("uno")
    )


def resolve_doc_numbers(orders: DataFrame, order_ops: DataFrame | OrderNumbers) -> DataFrame:
    """Printed number and display number of cash and interbank documents.

    Operation 147 with a number under 6 characters keeps it for display and prints
    the operation number; cash from class 20208 to 20202 prints the operation number.
    Both need exactly one operation row, or the order fails. Other interbank orders
    display the last 6 characters of their number (NULL when shorter).
    """
    kind = doc_kind_column()
    o = orders.where(kind.isin(CASH, INTERBANK)).select(
        "id", "num", "fin_op_id", "pyr_ls", "rcp_ls", kind.alias("doc_kind")
    )
    ops = single_uno(orders, order_ops).withColumnRenamed("order_id", "id")
    j = o.join(ops, "id", "left")
    num = F.col("num")
    swap147 = (F.col("doc_kind") == INTERBANK) & eq("fin_op_id", 147) & F.coalesce(F.length(num) < 6, F.lit(False))
    cash_swap = (
        (F.col("doc_kind") == CASH) & eq(account_class("pyr_ls"), "20208") & eq(account_class("rcp_ls"), "20202")
    )
    swap = swap147 | cash_swap
    uno_ok = F.coalesce(F.col("n_ops") == 1, F.lit(False))
    return j.select(
        "id",
        F.when(swap, F.when(uno_ok, F.col("uno"))).otherwise(num).alias("doc_num"),
        F.when(swap147, num)
        .when((F.col("doc_kind") == INTERBANK) & (F.length(num) >= 6), F.substring(num, -6, 6))
        .alias("display_num"),
        F.when(swap & ~uno_ok, F.lit("FAILED")).otherwise(F.lit("OK")).alias("outcome"),
    )


# -- lookups with a default ------------------------------------------------------------


def enrich_branches(orders: DataFrame, branches: DataFrame | None = None, cfg: ExportConfig = DEFAULT_EXPORT) -> DataFrame:
    """Correspondent account, display name and settings key of each order's branch.

    The branch list is a small dimension; adaptive execution broadcasts it when its
    measured size is under the broadcast threshold. A branch not listed gets the
    default pair. The settings key is 'M' for the head office.
    """
    spark = orders.sparkSession
    if branches is None:
        branches = spark.createDataFrame([], "filial string, corr_account string, name string")
    b = branches.select(F.col("filial").alias("b_filial"), F.col("corr_account").alias("b_acc"), F.col("name").alias("b_name"))
    j = orders.join(b, F.col("filial") == F.col("b_filial"), "left")
    return j.select(
        *orders.columns,
        F.coalesce("b_acc", F.lit(cfg.default_branch_account)).alias("branch_corr_account"),
        F.coalesce("b_name", F.lit(cfg.default_branch_name)).alias("branch_name"),
        branch_key_column(cfg).alias("branch_key"),
    )


def branch_key_column(cfg: ExportConfig = DEFAULT_EXPORT) -> Column:
    """Settings key of an order's branch: 'M' for the head office, else the branch id."""
    return F.when(eq("filial", cfg.head_office), F.lit(cfg.head_office_key)).otherwise(F.col("filial"))


def hold_open_day(
    orders: DataFrame,
    daily_accounts: DataFrame | None,
    calendar: DataFrame | None,
    cfg: ExportConfig = DEFAULT_EXPORT,
) -> DataFrame:
    """id, held: an order to a once-a-day recipient from payer class 30233 waits while its
    operating day is open. A day missing from the calendar counts as closed.

    Both lookups are reduced to distinct keys before the join; the calendar is one row
    per day, small enough for adaptive execution to broadcast it.
    """
    spark = orders.sparkSession
    if daily_accounts is None:
        daily_accounts = spark.createDataFrame([], "account string")
    if calendar is None:
        calendar = spark.createDataFrame([], "dcomp date, dreal date")
    listed = daily_accounts.select(F.col("account").alias("d_account")).distinct()
    open_days = calendar.where(F.col("dreal") == F.lit(cfg.open_day_mark)).select(F.col("dcomp").alias("open_od")).distinct()
    j = orders.select("id", "rcp_ls", "pyr_ls", "od").join(listed, F.col("rcp_ls") == F.col("d_account"), "left").join(
        open_days, F.col("od") == F.col("open_od"), "left"
    )
    held = (
        F.col("d_account").isNotNull() & eq(account_class("pyr_ls"), cfg.payer_hold_class) & F.col("open_od").isNotNull()
    )
    return j.select("id", held.alias("held"))


def fee_sentence(fee: Column) -> Column:
    """' Комиссия Банка <fee> руб. НДС не облагается.' for a non-zero fee, else ''."""
    return F.when(
        F.coalesce(fee != 0, F.lit(False)),
        F.concat(F.lit(" Комиссия Банка "), decimal_text(fee), F.lit(" руб. НДС не облагается.")),
    ).otherwise(F.lit(""))


def enrich_purpose(orders: DataFrame, purpose_inputs: DataFrame | None, purpose_col: str = "purpose") -> DataFrame:
    """Operations 215 and 119 replace the text; 19 appends acquiring text and its fee
    sentence; 80 appends the external fee sentence. The result is not cleaned again.

    ``purpose_inputs`` holds at most one row per order (order_id, replacement,
    acquiring_text, fee, external_fee); an order without a row changes nothing but the
    replacement, which becomes empty.
    """
    spark = orders.sparkSession
    if purpose_inputs is None:
        purpose_inputs = spark.createDataFrame(
            [], "order_id bigint, replacement string, acquiring_text string, fee decimal(18,2), external_fee decimal(18,2)"
        )
    p = purpose_inputs.select(
        F.col("order_id").alias("p_id"),
        F.col("replacement").alias("p_replacement"),
        F.col("acquiring_text").alias("p_acq"),
        F.col("fee").alias("p_fee"),
        F.col("external_fee").alias("p_ext"),
    )
    j = orders.join(p, F.col("id") == F.col("p_id"), "left")
    op = F.col("fin_op_id")
    text = F.col(purpose_col)
    acquiring = cat(text, F.col("p_acq"), fee_sentence(F.col("p_fee")))
    external = cat(text, fee_sentence(F.col("p_ext")))
    new = (
        F.when(op.isin(215, 119), F.col("p_replacement"))
        .when(op == 19, F.when(acquiring != "", acquiring))
        .when(op == 80, F.when(external != "", external))
        .otherwise(text)
    )
    return j.select(*[c for c in orders.columns if c != purpose_col], new.alias(purpose_col))


def operation_kind(op_kinds: DataFrame, debit: Column, credit: Column, out: str, df: DataFrame) -> DataFrame:
    """Attach the ledger operation kind of (debit class, credit class) as column ``out``.

    The kind table is reduced to one row per pair of classes first (a pair listed
    twice keeps its smallest kind); adaptive execution broadcasts it while it stays
    under the broadcast threshold and shuffles both sides otherwise.
    """
    k = op_kinds.groupBy("debit_class", "credit_class").agg(F.min("kind").alias(out))
    j = df.withColumn("_dc", account_class(debit)).withColumn("_cc", account_class(credit))
    j = j.join(k, F.col("_dc").eqNullSafe(F.col("debit_class")) & F.col("_cc").eqNullSafe(F.col("credit_class")), "left")
    return j.drop("_dc", "_cc", "debit_class", "credit_class")


# Reference SQL (DuckDB) of the projections above.
CLASSIFY_DOCUMENTS_SQL = """
SELECT id,
  CASE WHEN fin_op_code IN (1, 2) THEN 'cash'
       WHEN fin_op_code = 7 THEN 'interbank'
       WHEN fin_op_code IN (3, 4) AND pyr_cur IS NOT NULL AND rcp_cur IS NOT NULL AND pyr_cur <> rcp_cur
         THEN 'conversion'
       WHEN fin_op_code IN (5, 6) THEN 'internal'
       WHEN fin_op_code = 8 THEN 'off_balance' END AS doc_kind
FROM payment_orders
"""

POSTING_DATES_SQL = """
WITH k AS (""" + CLASSIFY_DOCUMENTS_SQL + """)
SELECT o.id,
  CASE WHEN o.fin_op_id IN (95, 96) AND k.doc_kind IN ('conversion', 'internal') THEN CAST(o.created AS DATE)
       WHEN o.fin_op_code IN (1, 3, 5) THEN o.vltr
       WHEN o.fin_op_code IN (2, 4, 6, 7, 8) THEN o.od END AS posting_date
FROM payment_orders o JOIN k ON k.id = o.id
WHERE k.doc_kind IS NOT NULL
"""

SKIP_SUPPRESSED_SQL = """
SELECT id, COALESCE(grp = '99999', false) AS suppressed FROM payment_orders
"""

CLEAN_PURPOSE_SQL = """
SELECT id, NULLIF(trim(replace(replace(substring(tex, 1, 254), chr(10), ' '), chr(13), ''), ' '), '') AS purpose
FROM payment_orders
"""

PURPOSE_LINES_SQL = """
WITH p AS (""" + CLEAN_PURPOSE_SQL + """)
SELECT id, CAST(i + 1 AS INTEGER) AS line_no, 'ПРИМ' || CAST(i + 1 AS VARCHAR) AS tag,
       substring(purpose, i * 80 + 1, 80) AS chunk
FROM p, range(0, CAST(ceil(length(purpose) / 80.0) AS BIGINT)) AS r(i)
WHERE purpose IS NOT NULL
"""

RESOLVE_DOC_NUMBERS_SQL = """
WITH k AS (""" + CLASSIFY_DOCUMENTS_SQL + """),
ops AS (
  SELECT order_id, COUNT(*) AS n, MAX(uno) AS uno FROM order_ops
  WHERE order_id IN (SELECT id FROM payment_orders) GROUP BY order_id
),
j AS (
  SELECT o.id, o.num, k.doc_kind, ops.n, ops.uno,
    COALESCE(k.doc_kind = 'interbank' AND o.fin_op_id = 147 AND length(o.num) < 6, false) AS s147,
    COALESCE(k.doc_kind = 'cash' AND substring(o.pyr_ls, 1, 5) = '20208' AND substring(o.rcp_ls, 1, 5) = '20202', false)
      AS scash
  FROM payment_orders o JOIN k ON k.id = o.id LEFT JOIN ops ON ops.order_id = o.id
  WHERE k.doc_kind IN ('cash', 'interbank')
)
SELECT id,
  CASE WHEN s147 OR scash THEN CASE WHEN n = 1 THEN uno END ELSE num END AS doc_num,
  CASE WHEN s147 THEN num WHEN doc_kind = 'interbank' AND length(num) >= 6 THEN right(num, 6) END AS display_num,
  CASE WHEN (s147 OR scash) AND COALESCE(n, 0) <> 1 THEN 'FAILED' ELSE 'OK' END AS outcome
FROM j
"""
