"""Internal and off-balance documents: correction accounts, batch, rank and party fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_EXPORT, ExportConfig
from ledgerflow.functions.text import account_class, eq, in_set, is_missing, starts
from ledgerflow.operators.export.prepare import INTERNAL, doc_kind_column


def correction_account_column(cfg: ExportConfig = DEFAULT_EXPORT) -> Column:
    cur = F.col("rcp_cur")
    return (
        F.when(eq(cur, "810"), F.lit(cfg.correction_acc_810))
        .when(eq(cur, "840"), F.lit(cfg.correction_acc_840))
        .otherwise(F.lit(cfg.correction_acc_other))
    )


def debit_credit_columns(cfg: ExportConfig = DEFAULT_EXPORT) -> tuple[Column, Column]:
    """Operation 93 posts from, and 94 to, the correction account of the recipient currency."""
    acc = correction_account_column(cfg)
    debit = F.when(eq("fin_op_id", 93), acc).otherwise(F.col("pyr_ls"))
    credit = F.when(eq("fin_op_id", 94), acc).otherwise(F.col("rcp_ls"))
    return debit, credit


def correction_accounts(orders: DataFrame, cfg: ExportConfig = DEFAULT_EXPORT) -> DataFrame:
    debit, credit = debit_credit_columns(cfg)
    return orders.where(doc_kind_column() == INTERNAL).select(
        "id", debit.alias("debit_account"), credit.alias("credit_account")
    )


def batch_column(debit: Column, credit: Column, cfg: ExportConfig = DEFAULT_EXPORT) -> Column:
    """Head-office postings from a customer account to class 47427 or 47423 go to batch
    1609 in roubles and 1617 otherwise; everything else keeps its batch."""
    hit = (
        eq("filial", cfg.head_office)
        & in_set(account_class(debit), "40817", "40820", "42301")
        & in_set(account_class(credit), "47427", "47423")
    )
    return F.when(hit, F.when(eq("pyr_cur", "810"), F.lit("1609")).otherwise(F.lit("1617"))).otherwise(F.col("grp"))


def internal_batch(orders: DataFrame, cfg: ExportConfig = DEFAULT_EXPORT) -> DataFrame:
    debit, credit = debit_credit_columns(cfg)
    return orders.where(doc_kind_column() == INTERNAL).select("id", batch_column(debit, credit, cfg).alias("batch"))


def priority_column(debit: Column, credit: Column, details_rank: Column) -> Column:
    """Rank 3 from class 60305, 60306 or 47422 to a customer account; otherwise the
    payment details' rank, defaulting to 5."""
    hit = in_set(account_class(debit), "60305", "60306", "47422") & in_set(account_class(credit), "40817", "40820", "42301")
    return F.when(hit, F.lit("3")).otherwise(F.coalesce(details_rank, F.lit("5")))


def internal_priority(orders: DataFrame, details: DataFrame | None = None, cfg: ExportConfig = DEFAULT_EXPORT) -> DataFrame:
    """id, priority of each internal document; ``details`` is ``enrich_payment_details`` output."""
    o = orders.where(doc_kind_column() == INTERNAL)
    if details is not None:
        o = o.join(details.select("id", "queue_rank"), "id", "left")
        rank = F.col("queue_rank")
    else:
        rank = F.lit(None).cast("string")
    debit, credit = debit_credit_columns(cfg)
    return o.select("id", priority_column(debit, credit, rank).alias("priority"))


def internal_party_columns(norm: Column, cfg: ExportConfig = DEFAULT_EXPORT) -> dict[str, Column]:
    """Payer INN, payer name, recipient name and payer account of internal documents
    (NULL where the field is not printed).

    At or above 15,000 the INN (if present) and the whole normalised name print; below
    it the part before '//' of the normalised name, or the raw name without one. A name
    containing the bank's own name is not printed. The payer account prints only for
    operation 148.
    """
    big = F.coalesce(F.col("rcp_amount") >= F.lit(cfg.internal_party_threshold).cast("decimal(18,2)"), F.lit(False))

    def foreign(name: str) -> Column:
        """Whether a party is named and is not the bank itself."""
        return F.col(name).isNotNull() if cfg.own_bank_name is None else F.coalesce(~F.col(name).contains(cfg.own_bank_name), F.lit(False))

    small_name = F.when(F.instr(norm, "//") > 0, F.substring_index(norm, "//", 1)).otherwise(F.col("pyr_np_fio"))
    return {
        "payer_inn": F.when(~is_missing(F.col("pyr_np_idn")) & big, F.col("pyr_np_idn")),
        "payer_name": F.when(foreign("pyr_np_fio"), F.when(big, norm).otherwise(small_name)),
        "recipient_name": F.when(foreign("rcp_name"), F.col("rcp_name")),
        "payer_account": F.when(eq("fin_op_id", 148), F.col("pyr_np_ls")),
    }


def internal_party_fields(orders: DataFrame, names: DataFrame | None = None, cfg: ExportConfig = DEFAULT_EXPORT) -> DataFrame:
    """Party fields of internal documents; ``names`` is ``normalised_names`` output."""
    o = orders.where(doc_kind_column() == INTERNAL)
    if names is not None:
        o = o.join(names, "id", "left")
        norm = F.col("payer_name_norm")
    else:
        norm = F.col("pyr_np_fio")
    cols = internal_party_columns(norm, cfg)
    return o.select("id", *[c.alias(n) for n, c in cols.items()])


def off_balance_columns(cfg: ExportConfig = DEFAULT_EXPORT) -> dict[str, Column]:
    entry = (
        F.when(starts("pyr_ls", "99998") | starts("rcp_ls", "99999"), F.lit(0))
        .when(starts("pyr_ls", "99999") | starts("rcp_ls", "99998"), F.lit(1))
        .otherwise(F.lit(2))
    )
    credit_side = starts("pyr_ls", "999") & F.col("rcp_cur").isNotNull() & (F.col("rcp_cur") != cfg.national_currency)
    credit_side = F.coalesce(credit_side, F.lit(False))
    return {
        "entry_type": entry.cast("int"),
        "debit_amount": F.when(~credit_side, F.col("pyr_amount")).cast("decimal(18,2)"),
        "credit_amount": F.when(credit_side, F.col("rcp_amount")).cast("decimal(18,2)"),
        "rate": F.col("nrate").cast("decimal(18,8)"),
    }


def off_balance_fields(orders: DataFrame, cfg: ExportConfig = DEFAULT_EXPORT) -> DataFrame:
    return orders.where(F.col("fin_op_code") == 8).select(
        "id", *[c.alias(n) for n, c in off_balance_columns(cfg).items()]
    )


# Reference SQL (DuckDB).
CORRECTION_ACCOUNTS_SQL = """
WITH o AS (
  SELECT *, CASE WHEN rcp_cur = '810' THEN '47423810600009020012'
                 WHEN rcp_cur = '840' THEN '47423840900009020012'
                 ELSE '47423978500009020012' END AS acc
  FROM payment_orders WHERE fin_op_code IN (5, 6)
)
SELECT id, CASE WHEN fin_op_id = 93 THEN acc ELSE pyr_ls END AS debit_account,
           CASE WHEN fin_op_id = 94 THEN acc ELSE rcp_ls END AS credit_account
FROM o
"""

INTERNAL_BATCH_SQL = """
WITH a AS (""" + CORRECTION_ACCOUNTS_SQL + """)
SELECT o.id,
  CASE WHEN o.filial = '382' AND substring(a.debit_account, 1, 5) IN ('40817', '40820', '42301')
            AND substring(a.credit_account, 1, 5) IN ('47427', '47423')
       THEN CASE WHEN o.pyr_cur = '810' THEN '1609' ELSE '1617' END
       ELSE o.grp END AS batch
FROM payment_orders o JOIN a ON a.id = o.id
"""

OFF_BALANCE_FIELDS_SQL = """
SELECT id,
  CAST(CASE WHEN starts_with(pyr_ls, '99998') OR starts_with(rcp_ls, '99999') THEN 0
            WHEN starts_with(pyr_ls, '99999') OR starts_with(rcp_ls, '99998') THEN 1 ELSE 2 END AS INTEGER) AS entry_type,
  CASE WHEN COALESCE(starts_with(pyr_ls, '999') AND rcp_cur IS NOT NULL AND rcp_cur <> '810', false) THEN NULL
       ELSE pyr_amount END AS debit_amount,
  CASE WHEN COALESCE(starts_with(pyr_ls, '999') AND rcp_cur IS NOT NULL AND rcp_cur <> '810', false) THEN rcp_amount
       END AS credit_amount,
  nrate AS rate
FROM payment_orders WHERE fin_op_code = 8
"""
