"""End-to-end export of payment orders: gates, enrichment, layouts, files, registry, statuses.

The record-at-a-time export runs as one plan over all requested orders:

1. gates on the requested order: hold (once-a-day recipients on an open day), the
   suppressed batch, and the margin-order redirect (a margin order is exported as
   its conversion order, once per pair);
2. enrichment of the order that is actually rendered: one lookup per dimension. Their
   rows are stacked with the orders' and grouped by order once, so a task sorts one
   set of rows however many lookups there are;
3. the five layouts, rendered to text, then the registry, status changes, rejects
   and the CP866 files.

A failed lookup rejects only its own order, with a reason; the rest of the batch
continues.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_EXPORT, ExportConfig
from ledgerflow.functions.text import cat, eq, is_missing
from ledgerflow.operators.export import fx, interbank, internal, layouts, prepare
from ledgerflow.operators.export.prepare import CASH, CONVERSION, INTERBANK, INTERNAL
from ledgerflow.session import ensure_checkpoint_dir

HELD = "HELD"
SKIPPED = "SKIPPED"
PAIRED = "PAIRED"
EXPORTED = "EXPORTED"
EMPTY = "EMPTY"
REJECTED = "REJECTED"


@dataclass
class ExportInputs:
    orders: DataFrame
    order_ops: DataFrame
    fx_links: DataFrame
    tax_details: DataFrame
    block_docs: DataFrame | None = None
    lookups: dict[str, DataFrame] = field(default_factory=dict)
    # Orders arrive over time: a conversion and its margin order wait for each other.
    wait_for_pairs: bool = False
    # Days on which recipients were paid, if ``orders`` doesn't hold their whole history.
    payment_days: DataFrame | None = None

    def get(self, name: str) -> DataFrame | None:
        return self.lookups.get(name)


@dataclass
class ExportRun:
    outcomes: DataFrame
    documents: DataFrame
    registry: DataFrame
    statuses: DataFrame
    rejects: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "outcomes": self.outcomes,
            "documents": self.documents,
            "registry": self.registry,
            "statuses": self.statuses,
            "rejects": self.rejects,
        }


def requested_orders(orders: DataFrame) -> DataFrame:
    """Orders waiting for export: any status but 2 (exported) and 3 (exported as a pair leg)."""
    return orders.where(~F.coalesce(F.col("status").isin("2", "3"), F.lit(False)))


def _posting_columns(inp: ExportInputs, *columns: str) -> DataFrame | None:
    """``uno`` and some columns of the postings that have a value in one of them."""
    postings = inp.get("postings")
    if postings is None or not set(columns) <= set(postings.columns):
        return None
    return postings.select("uno", *columns).dropna("all", subset=list(columns))


def debit_accounts(inp: ExportInputs) -> DataFrame | None:
    """Debit account to print per posting, where the ledger names one."""
    accounts = _posting_columns(inp, "account")
    return None if accounts is None else accounts.withColumnRenamed("account", "nns")


def payment_details(inp: ExportInputs) -> DataFrame | None:
    """Recipient KPP, queue rank and correspondent account per posting that has any."""
    return _posting_columns(inp, "kpp", "ocheredn", "ks")


def purpose_inputs(inp: ExportInputs, orders: DataFrame) -> DataFrame | None:
    """Purpose text and fees of each order: the same on all of its postings, so one row is kept."""
    columns = ("replacement", "acquiring_text", "fee", "external_fee")
    texts = _posting_columns(inp, *columns)
    if texts is None:
        return None
    return prepare.order_numbers(orders, inp.order_ops).join(texts, "uno").groupBy("order_id").agg(*[F.max(c).alias(c) for c in columns])


def gate_requests(inp: ExportInputs, requested: DataFrame, cfg: ExportConfig) -> DataFrame:
    """Requested orders with their gate outcome and the id of the order to render.

    A conversion and its margin order share one document. While it is being written for the
    other leg, a leg is PAIRED, even if its own operating day is open. A margin order that an
    earlier document covers has the paired status and is not requested; one that comes after
    its conversion was exported alone, or rejected, gets the pair's complete document.
    Columns: req_id, eff_id, redirected, gate (HELD, SKIPPED, PAIRED or NULL to render).
    """
    held = prepare.hold_open_day(requested, inp.get("daily_accounts"), inp.get("calendar"), cfg)
    if inp.wait_for_pairs:
        waiting = fx.awaiting_other_leg(requested, inp.orders, inp.order_ops, inp.fx_links).withColumn("waits", F.lit(True))
        held = held.join(waiting, "id", "left").select("id", (F.col("held") | F.col("waits").isNotNull()).alias("held"))
    redirect = fx.margin_owners(inp.orders, inp.order_ops, inp.fx_links, requested).withColumnRenamed("id", "r_id")
    r = (
        requested.select("id", "grp")
        .join(held, "id")
        .join(redirect, F.col("id") == F.col("r_id"), "left")
        .select(
            F.col("id").alias("req_id"),
            "held",
            prepare.suppressed_column(cfg).alias("suppressed"),
            F.col("conversion_id").isNotNull().alias("redirected"),
            F.coalesce("conversion_id", "id").alias("eff_id"),
            "conversion_status",
        )
    )
    first_gate = (
        F.when(F.col("held"), F.lit(HELD))
        .when(F.col("suppressed") | (F.col("conversion_status") == cfg.paired_status), F.lit(SKIPPED))
    )
    r = r.withColumn("gate", first_gate)
    # One document per pair: the conversion itself if it is requested and passes, else the lowest margin.
    passing = r.where(F.col("gate").isNull())
    owner = passing.groupBy("eff_id").agg(
        F.min(F.struct((~(F.col("req_id") == F.col("eff_id"))).alias("not_self"), F.col("req_id").alias("rid"))).alias("o")
    ).select(F.col("eff_id").alias("o_eff"), F.col("o.rid").alias("owner"))
    r = r.join(owner, F.col("eff_id") == F.col("o_eff"), "left")
    shares = (F.col("req_id") != F.col("owner")) & (F.col("gate").isNull() | (F.col("gate") == HELD))
    gate = F.when(shares, F.lit(PAIRED)).otherwise(F.col("gate"))
    return r.select("req_id", "eff_id", "redirected", gate.alias("gate"))


def rendered_orders(inp: ExportInputs, gates: DataFrame, cfg: ExportConfig) -> DataFrame:
    """The orders to render (one per document) with their effective order's columns and text."""
    to_render = gates.where(F.col("gate").isNull()).select("req_id", "eff_id", "redirected")
    e = to_render.join(inp.orders, F.col("eff_id") == F.col("id"))
    cleaned = prepare.clean_text(F.col("tex"), cfg)
    e = e.withColumn("purpose", F.when(F.col("redirected"), prepare.one_line(F.col("tex"))).otherwise(cleaned))
    enriched = prepare.enrich_purpose(e.where(~F.col("redirected")), purpose_inputs(inp, e))
    return enriched.unionByName(e.where(F.col("redirected")))


def attach_once(rows: DataFrame, lookups: list[DataFrame], key: str = "id") -> DataFrame:
    """``rows`` with the columns of every lookup, as left joins on ``key`` would give them.

    The key is unique in ``rows`` and in each lookup. All rows are stacked, each table's as
    one column, and grouped by key once: one shuffle and one sort in place of two per join.
    """
    tables = [rows, *lookups]
    stacked = [t.select(key, F.struct(*[c for c in t.columns if c != key]).alias(f"_{i}")) for i, t in enumerate(tables)]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), stacked).repartition(key)
    grouped = together.groupBy(key).agg(*[F.first(f"_{i}", ignorenulls=True).alias(f"_{i}") for i in range(len(tables))])
    return grouped.where("_0 is not null").select(key, *[F.col(f"_{i}.{c}").alias(c) for i, t in enumerate(tables) for c in t.columns if c != key])


def enrich(inp: ExportInputs, e: DataFrame, cfg: ExportConfig, now: dt.datetime, links: DataFrame) -> DataFrame:
    """Every lookup the layouts need, attached to the rendered orders by id.

    ``links`` is ``attach_margin_orders`` of the rendered orders.
    """
    o = inp.orders
    spark = o.sparkSession
    # The lookups read the rendered orders as given (a materialised input), not the
    # branch-enriched rows, so the branch join runs once, for the final rows only.
    base = e
    kind = prepare.doc_kind_column()
    e = e.withColumn("doc_kind", kind).withColumn("posting_date", prepare.posting_date_column())
    e = prepare.enrich_branches(e, inp.get("branches"), cfg)

    # The rendered orders' operation rows and tax summary feed several lookups: compute
    # them once.
    ids = base.select("id")
    ops = prepare.OrderNumbers(prepare.order_numbers(ids, inp.order_ops).checkpoint())
    summary = interbank.tax_summary(ids, ops, inp.tax_details).checkpoint()
    nums = prepare.resolve_doc_numbers(base, ops).select(
        "id", "doc_num", "display_num", F.col("outcome").alias("num_outcome")
    )
    tax = interbank.enrich_tax_details(ids, ops, inp.tax_details, inp.get("dictionary"), summary=summary)
    bills = summary.select(F.col("order_id").alias("id"), "bill_rows", "bill_value")
    posts = interbank.enrich_postings(ids, ops, inp.get("postings"), debit_accounts(inp))
    details = interbank.enrich_payment_details(ids, ops, payment_details(inp))
    ident = interbank.enrich_payer_identity(base.select("id", "pyr_np_ls"), inp.get("parties"))
    names = interbank.normalised_names(base.select("id", "pyr_np_fio"), inp.get("party_names"))
    newrec = interbank.flag_new_recipients(o, cfg, candidates=ids, history=inp.payment_days).select("id", "new_recipient")
    if inp.block_docs is not None:
        transfers = interbank.block_transfer_counts(ids, ops, inp.block_docs).select("id", "operation_code")
    else:
        transfers = ids.select("id", F.lit("1").alias("operation_code"))
    # Margin orders are found among all orders, not only the rendered ones.
    attached = links.where(F.col("margin_id").isNotNull())
    results = fx.fx_result_accounts(
        base, inp.get("fx_settings"), inp.get("accounts"), prepare.branch_key_column(cfg), cfg
    )
    margins = o.join(attached.select(F.col("margin_id").alias("id")), "id", "left_semi")
    comp = fx.fx_compensation_account(margins, inp.order_ops, inp.get("postings"), inp.get("accounts"), inp.get("ledger_classes"), inp.fx_links)
    cash_syms = fx.fx_cash_symbols(base.select(*o.columns), ops, inp.get("postings"), inp.get("dictionary")).select(
        "id", F.col("cash_sym").alias("fx_cash_sym")
    )

    # Margin orders and their compensation are looked up for linked conversions only; the
    # other orders, nearly all, never meet a join on a missing margin id.
    m = o.select(
        F.col("id").alias("margin_id"),
        F.col("pyr_ls").alias("m_pyr_ls"),
        F.col("pyr_cur").alias("m_pyr_cur"),
        F.col("pyr_amount").alias("m_pyr_amount"),
        F.col("rcp_ls").alias("m_rcp_ls"),
        F.col("rcp_cur").alias("m_rcp_cur"),
        F.col("rcp_amount").alias("m_rcp_amount"),
    )
    paired = attached.select("id", "margin_id").join(m, "margin_id", "left").join(comp, "margin_id", "left")

    j = attach_once(e, [nums, tax, bills, posts, details, ident, names, newrec, transfers, paired, results, cash_syms])
    # Row-level fields of every layout.
    debit, credit = internal.debit_credit_columns(cfg)
    party = internal.internal_party_columns(F.col("payer_name_norm"), cfg)
    flags = {
        "budget": interbank.budget_column(),
        "identity": interbank.identity_column(),
        "treasury": interbank.treasury_column(),
    }
    inn, emitted = interbank.payer_inn_columns(F.col("tax_inn"), F.col("tax_rows"))
    has_inn = ~is_missing(F.col("tax_inn")) | ~is_missing(F.col("pyr_np_idn"))
    amounts = fx.fx_amount_columns()
    gl = fx.fx_gain_loss_columns()
    compcols = fx.compensation_columns()
    ob = internal.off_balance_columns(cfg)
    j = j.select(
        "*",
        *[c.alias(n) for n, c in flags.items()],
        inn.alias("payer_inn"),
        emitted.alias("inn_emitted"),
        has_inn.alias("has_inn"),
        debit.alias("debit_account"),
        credit.alias("credit_account"),
        *[c.alias("int_" + n) for n, c in party.items()],
        *[c.alias("fx_rate" if n == "rate" else n) for n, c in amounts.items()],
        fx.national_account_column(cfg).alias("national_account"),
        *[c.alias(n) for n, c in gl.items()],
        *[c.alias(n) for n, c in compcols.items()],
        *[c.alias("ob_" + n) for n, c in ob.items()],
    )
    j = j.select(
        "*",
        internal.batch_column(F.col("debit_account"), F.col("credit_account"), cfg).alias("internal_batch"),
        internal.priority_column(F.col("debit_account"), F.col("credit_account"), F.col("queue_rank")).alias(
            "internal_priority"
        ),
        F.coalesce(F.col("comp_account"), F.col("gain_loss_account")).alias("comp_final_account"),
        F.when(F.col("comp_account").isNotNull(), F.col("comp_cur")).alias("comp_final_cur"),
    )
    # Operation kinds by pairs of account classes.
    op_kinds = inp.get("op_kinds")
    if op_kinds is None:
        op_kinds = spark.createDataFrame([], "debit_class string, credit_class string, kind string")
    is_internal = F.col("doc_kind") == INTERNAL
    j = prepare.operation_kind(
        op_kinds,
        F.when(is_internal, F.col("debit_account")).otherwise(F.col("pyr_ls")),
        F.when(is_internal, F.col("credit_account")).otherwise(F.col("rcp_ls")),
        "op_kind",
        j,
    )
    j = prepare.operation_kind(op_kinds, F.col("national_account"), F.col("comp_final_account"), "comp_op_kind", j)
    # The file is named after the number as swapped for operation 147, not the cash swap.
    swap147 = (F.col("doc_kind") == INTERBANK) & eq("fin_op_id", 147) & F.coalesce(F.length("num") < 6, F.lit(False))
    file_num = F.when(swap147, F.col("doc_num")).otherwise(F.col("num"))
    return j.select(
        "*",
        prepare.file_name_column(now, cfg, file_num).alias("file_name"),
        prepare.directory_column(cfg).alias("directory"),
    )


def reject_reason(cfg: ExportConfig) -> F.Column:
    """The first failed check of an order's lookups, or NULL."""
    k = F.col("doc_kind")
    checks = [
        F.when(F.col("num_outcome") == "FAILED", F.lit("operation number lookup did not find exactly one row")),
        F.when((k == INTERBANK) & (F.col("tax_rows") > 1), F.lit("several tax rows")),
        F.when((k == INTERNAL) & (F.col("bill_rows") > 0) & (F.col("tax_rows") > 1), F.lit("several tax rows")),
        F.when(k.isin(INTERBANK, INTERNAL) & (F.col("details_rows") > 1), F.lit("several payment detail rows")),
        F.when((k == INTERBANK) & (F.col("n_postings") > 1), F.lit("several postings")),
        F.when((k == INTERBANK) & (F.col("zorg_count") > 0) & (F.col("zorg_accounts") != 1), F.lit("remote-banking account not unique")),
        F.when(
            (k == CONVERSION) & F.col("gain_loss_applies") & ((F.col("income_rows") != 1) | (F.col("expense_rows") != 1)),
            F.lit("exchange result accounts not found exactly once"),
        ),
        F.when((k == CONVERSION) & F.col("zero_divisor"), F.lit("division by zero in the exchange result test")),
        F.when((k == CONVERSION) & (F.coalesce(F.col("comp_rows"), F.lit(0)) > 1), F.lit("several compensation postings")),
    ]
    return F.try_element_at(F.array_compact(F.array(*checks)), F.lit(1))


def export_payment_orders(
    inp: ExportInputs,
    now: dt.datetime,
    cfg: ExportConfig = DEFAULT_EXPORT,
    requested: DataFrame | None = None,
) -> ExportRun:
    """Export the requested orders (default: every order not yet exported)."""
    req = requested if requested is not None else requested_orders(inp.orders)
    ensure_checkpoint_dir(inp.orders.sparkSession)
    # Checkpointing what is read more than once to the shared checkpoint folder keeps every
    # plan small, holds no memory between the steps and lets a job that lost executors
    # resume from there instead of from the inputs. The enriched rows, over a hundred columns
    # wide, are read once and not kept: they go straight into the documents.
    gates = gate_requests(inp, req, cfg).checkpoint()
    e = rendered_orders(inp, gates, cfg).checkpoint()
    # Conversion to margin links are needed by the enrichment and by the status changes.
    links = fx.attach_margin_orders(inp.orders, inp.order_ops, inp.fx_links, e).checkpoint()
    j = enrich(inp, e, cfg, now, links)
    c = {
        "doc_num": F.col("doc_num"),
        "posting_date": F.col("posting_date"),
        "chunks": prepare.purpose_chunks(F.col("purpose"), cfg),
        "interbank_debit": F.when(F.col("zorg_count") > 0, F.col("zorg_account")).otherwise(F.col("pyr_ls")),
        "service_label": F.when(
            F.col("zorg_count") == 1, F.lit("ДБС Межбанк Банк-клиент (Основное время)")
        ).otherwise(F.lit("Электронные-6")),
        "interbank_payer_name": interbank.interbank_payer_name_column(
            F.col("budget"), F.col("payer_name_norm"), F.col("has_inn"), F.col("payer_address")
        ),
    }
    # Numbers other than cash and interbank print as stored.
    c["doc_num"] = F.when(F.col("doc_kind").isin(CASH, INTERBANK), F.col("doc_num")).otherwise(F.col("num"))
    flds = layouts.document_fields(F.col("doc_kind"), c, cfg)
    docs = j.select(
        F.col("req_id").alias("order_id"),
        F.col("id").alias("doc_id"),
        "doc_kind",
        "directory",
        F.coalesce("grp", F.lit("nogrp")).alias("batch"),
        "file_name",
        reject_reason(cfg).alias("reason"),
        flds.alias("fields"),
    ).withColumn("text", layouts.render_text(layouts.render_lines(F.col("doc_kind"), F.col("fields"), cfg)))
    docs = docs.checkpoint()

    outcome = (
        F.when(F.col("gate").isNotNull(), F.col("gate"))
        .when(F.col("reason").isNotNull(), F.lit(REJECTED))
        .when(F.col("doc_kind").isNull(), F.lit(EMPTY))
        .otherwise(F.lit(EXPORTED))
    )
    outcomes = gates.join(docs, F.col("req_id") == F.col("order_id"), "left").select(
        F.col("req_id").alias("order_id"),
        F.col("eff_id").alias("doc_id"),
        outcome.alias("outcome"),
        "doc_kind",
        F.when(F.col("gate").isNull() & F.col("reason").isNull(), F.col("directory")).alias("directory"),
        F.when(F.col("gate").isNull() & F.col("reason").isNull(), F.col("file_name")).alias("file_name"),
        "reason",
    )
    outcomes = outcomes.checkpoint()
    written = docs.where(F.col("reason").isNull())
    registry = written.select(
        "order_id", "file_name", F.substring(F.col("text"), 1, cfg.registry_max_chars).alias("file_text")
    )
    statuses = export_statuses(inp, outcomes, now, cfg, links)
    rejects = outcomes.where(F.col("outcome") == REJECTED).select("order_id", "doc_id", "doc_kind", "reason")
    return ExportRun(outcomes=outcomes, documents=written.where(F.col("doc_kind").isNotNull()), registry=registry, statuses=statuses, rejects=rejects)


def export_statuses(
    inp: ExportInputs,
    outcomes: DataFrame,
    now: dt.datetime,
    cfg: ExportConfig = DEFAULT_EXPORT,
    links: DataFrame | None = None,
) -> DataFrame:
    """New status and note of every order the run touches.

    Held orders get 1, every other requested order 2; when a conversion is written
    with a margin order, the leg that was not requested gets 3 (a margin leg that
    was requested but shares its conversion's document also gets 3). The requested
    order's note is extended with the export time and file name.
    """
    o = inp.orders
    note_time = now.strftime("%d/%m/%y %H:%M:%S")
    own = outcomes.select(
        F.col("order_id").alias("id"),
        F.when(F.col("outcome") == HELD, F.lit(cfg.held_status))
        .when(F.col("outcome") == PAIRED, F.lit(cfg.paired_status))
        .otherwise(F.lit(cfg.exported_status))
        .alias("new_status"),
        F.when(F.col("outcome").isin(EXPORTED, EMPTY), F.concat(F.lit(f"Экспортирован {note_time} в файл "), F.coalesce("file_name", F.lit(""))))
        .alias("note_add"),
        F.lit(1).alias("rank"),
    )
    exported = outcomes.where(F.col("outcome") == EXPORTED)
    if links is None:
        links = fx.attach_margin_orders(o, inp.order_ops, inp.fx_links)
    attached = links.where(F.col("margin_id").isNotNull())
    # Conversion written: the leg that was not requested gets 3.
    pair_leg = (
        exported.join(attached, F.col("doc_id") == F.col("id"))
        .select(
            F.when(F.col("order_id") == F.col("doc_id"), F.col("margin_id")).otherwise(F.col("doc_id")).alias("id"),
        )
        .select("id", F.lit(cfg.paired_status).alias("new_status"), F.lit(None).cast("string").alias("note_add"), F.lit(0).alias("rank"))
    )
    changes = own.unionByName(pair_leg).groupBy("id").agg(
        F.max(F.struct("rank", "new_status", "note_add")).alias("c")
    )
    j = changes.join(o.select("id", "note"), "id", "left")
    return j.select(
        "id",
        F.col("c.new_status").alias("status"),
        F.when(F.col("c.note_add").isNotNull(), cat(F.col("note"), F.col("c.note_add"))).otherwise(F.col("note")).alias("note"),
    )
