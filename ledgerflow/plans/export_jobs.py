"""Jobs of the export side over a folder of Parquet tables: ``job(spark, root) -> DataFrame``.

The folder must hold the common lookup table and the postings: with an empty calendar,
for one, a mistyped path would release every held order.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_EXPORT, ExportConfig
from ledgerflow.functions.text import is_missing
from ledgerflow.operators import quality
from ledgerflow.operators.export import fx, interbank, internal, prepare
from ledgerflow.plans import export as pipeline
from ledgerflow.session import shared_output_dir
from ledgerflow.sources import export_files
from ledgerflow.sources.snapshots import read_version, write_version
from ledgerflow.sources.tables import LOOKUP_LISTS, Tables, lookup_list
from ledgerflow.streaming import export as export_stream

# File names carry the export time; runs of the registered jobs use this fixed time.
DEFAULT_NOW = dt.datetime(2026, 1, 1, 0, 0, 0)


def classify_documents(spark: SparkSession, root: str) -> DataFrame:
    """Layout kind of each payment order."""
    return prepare.classify_documents(Tables(spark, root).payment_orders)


def posting_dates(spark: SparkSession, root: str) -> DataFrame:
    """Posting date printed for each classified payment order."""
    return prepare.posting_dates(Tables(spark, root).payment_orders)


def skip_suppressed(spark: SparkSession, root: str) -> DataFrame:
    """Orders of the batch exported as done with no file."""
    return prepare.skip_suppressed(Tables(spark, root).payment_orders)


def route_files(
    spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW, cfg: ExportConfig = DEFAULT_EXPORT
) -> DataFrame:
    """File name and directory of each payment order."""
    return prepare.route_files(Tables(spark, root).payment_orders, now, cfg)


def classify_recipients(spark: SparkSession, root: str) -> DataFrame:
    """Budget, identity, treasury and monitored flags of each recipient account."""
    return interbank.classify_recipients(Tables(spark, root).payment_orders)


def resolve_doc_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Printed and display numbers of cash and interbank documents."""
    t = Tables(spark, root)
    return prepare.resolve_doc_numbers(t.payment_orders, t.order_ops)


def clean_purpose(spark: SparkSession, root: str) -> DataFrame:
    """Purpose text cleaned for the export line format."""
    return prepare.clean_purpose(Tables(spark, root).payment_orders)


def purpose_lines(spark: SparkSession, root: str) -> DataFrame:
    """Purpose text as numbered 80-character note lines."""
    return prepare.purpose_lines(Tables(spark, root).payment_orders)


def interbank_payer_inn(spark: SparkSession, root: str) -> DataFrame:
    """Payer INN of interbank documents and whether it prints."""
    t = Tables(spark, root)
    return interbank.interbank_payer_inn(t.payment_orders, t.order_ops, t.tax_details)


def tax_bill_ids(spark: SparkSession, root: str) -> DataFrame:
    """Tax rows and real bill ids per payment order."""
    t = Tables(spark, root)
    return interbank.tax_bill_ids(t.payment_orders, t.order_ops, t.tax_details)


def redirect_margin_orders(spark: SparkSession, root: str) -> DataFrame:
    """Conversion order of each margin order and whether it needs no file."""
    t = Tables(spark, root)
    return fx.redirect_margin_orders(t.payment_orders, t.order_ops, t.fx_links)


def attach_margin_orders(spark: SparkSession, root: str) -> DataFrame:
    """Margin order of each conversion order."""
    t = Tables(spark, root)
    return fx.attach_margin_orders(t.payment_orders, t.order_ops, t.fx_links)


def fx_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Amounts and rate printed on each conversion document."""
    t = Tables(spark, root)
    return fx.fx_amounts(t.payment_orders, t.order_ops, t.fx_links)


def fx_national_account(spark: SparkSession, root: str) -> DataFrame:
    """National-currency account of each conversion document."""
    return fx.fx_national_account(Tables(spark, root).payment_orders)


def off_balance_fields(spark: SparkSession, root: str) -> DataFrame:
    """Entry type, amounts and rate of off-balance documents."""
    return internal.off_balance_fields(Tables(spark, root).payment_orders)


def correction_accounts(spark: SparkSession, root: str, cfg: ExportConfig = DEFAULT_EXPORT) -> DataFrame:
    """Debit and credit accounts of internal documents after correction-account substitution."""
    return internal.correction_accounts(Tables(spark, root).payment_orders, cfg)


def internal_batch(spark: SparkSession, root: str, cfg: ExportConfig = DEFAULT_EXPORT) -> DataFrame:
    """Batch code printed on internal documents."""
    return internal.internal_batch(Tables(spark, root).payment_orders, cfg)


def lookup_violations(spark: SparkSession, root: str) -> DataFrame:
    """Payment orders whose single-row lookups find several rows."""
    t = Tables(spark, root)
    return quality.payment_lookup_violations(t.payment_orders, t.order_ops, t.tax_details)


def flag_new_recipients(spark: SparkSession, root: str) -> DataFrame:
    """Large interbank payments to monitored accounts not paid in the past year."""
    return interbank.flag_new_recipients(Tables(spark, root).payment_orders)


def block_transfer_counts(spark: SparkSession, root: str) -> DataFrame:
    """TRANSFER documents of funds blocks behind each order's postings and the interbank operation code."""
    t = Tables(spark, root)
    return interbank.block_transfer_counts(t.payment_orders, t.order_ops, t.block_docs)


# -- jobs that need the lookup tables ----------------------------------------------------


def export_inputs(spark: SparkSession, root: str, orders: DataFrame | None = None) -> pipeline.ExportInputs:
    """Everything the export reads from a folder of tables, around its own or the given orders."""
    t = Tables(spark, root)
    lists = {name: lookup_list(t.lookups, name) for name in LOOKUP_LISTS}
    return pipeline.ExportInputs(
        orders=t.payment_orders if orders is None else orders,
        order_ops=t.order_ops,
        fx_links=t.fx_links,
        tax_details=t.tax_details,
        block_docs=t.block_docs,
        lookups=lists | {"postings": t.postings},
    )


def _run(spark: SparkSession, root: str) -> pipeline.ExportRun:
    return pipeline.export_payment_orders(export_inputs(spark, root), DEFAULT_NOW)


def export_payment_orders(spark: SparkSession, root: str) -> DataFrame:
    """Whole export: outcomes per requested order; files, registry, statuses, rejects written."""
    run = _run(spark, root)
    out = shared_output_dir(spark, "export_payment_orders")
    export_files.write_export_files(run.documents.select("directory", "file_name", F.col("order_id").alias("seq"), "text"), f"{out}/files", f"{out}/manifest")
    write_version(spark, f"{out}/tables", 1, run.tables())
    return read_version(spark, f"{out}/tables", 1, "outcomes")


def hold_open_day(spark: SparkSession, root: str) -> DataFrame:
    """Orders that wait because their recipient is served once a day and the day is open."""
    inp = export_inputs(spark, root)
    return prepare.hold_open_day(inp.orders, inp.get("daily_accounts"), inp.get("calendar"))


def enrich_purpose(spark: SparkSession, root: str) -> DataFrame:
    """Purpose text of each order with acquiring texts and fee sentences."""
    inp = export_inputs(spark, root)
    o = inp.orders.select("id", "fin_op_id", prepare.clean_text(F.col("tex")).alias("purpose"))
    return prepare.enrich_purpose(o, pipeline.purpose_inputs(inp, o)).select("id", "fin_op_id", "purpose")


def interbank_payer_name(spark: SparkSession, root: str) -> DataFrame:
    """Payer name printed on each interbank document."""
    inp = export_inputs(spark, root)
    o = inp.orders.where(prepare.doc_kind_column() == prepare.INTERBANK)
    s = interbank.tax_summary(o, inp.order_ops, inp.tax_details).select(F.col("order_id").alias("id"), "tax_inn")
    names = interbank.normalised_names(o, inp.get("party_names"))
    ident = interbank.enrich_payer_identity(o, inp.get("parties"))
    j = o.join(s, "id", "left").join(names, "id", "left").join(ident, "id", "left")
    has_inn = ~is_missing(F.col("tax_inn")) | ~is_missing(F.col("pyr_np_idn"))
    name = interbank.interbank_payer_name_column(
        interbank.budget_column(), F.col("payer_name_norm"), has_inn, F.col("payer_address")
    )
    return j.select("id", name.alias("payer_name"))


def internal_party_fields(spark: SparkSession, root: str) -> DataFrame:
    """Payer and recipient fields printed on each internal document."""
    inp = export_inputs(spark, root)
    names = interbank.normalised_names(inp.orders, inp.get("party_names"))
    return internal.internal_party_fields(inp.orders, names)


def internal_priority(spark: SparkSession, root: str) -> DataFrame:
    """Queue rank printed on each internal document."""
    inp = export_inputs(spark, root)
    details = interbank.enrich_payment_details(inp.orders, inp.order_ops, pipeline.payment_details(inp))
    return internal.internal_priority(inp.orders, details)


def fx_result_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Exchange income and expense accounts by each order's currency and branch."""
    inp = export_inputs(spark, root)
    b = prepare.enrich_branches(inp.orders, inp.get("branches"))
    return fx.fx_result_accounts(b, inp.get("fx_settings"), inp.get("accounts"), F.col("branch_key"))


def fx_gain_loss(spark: SparkSession, root: str) -> DataFrame:
    """Exchange income or expense account of each conversion without a margin order."""
    inp = export_inputs(spark, root)
    attached = fx.attach_margin_orders(inp.orders, inp.order_ops, inp.fx_links)
    conv = fx.with_margin(inp.orders, attached)
    b = prepare.enrich_branches(conv, inp.get("branches"))
    res = fx.fx_result_accounts(b, inp.get("fx_settings"), inp.get("accounts"), F.col("branch_key"))
    j = conv.join(res, "id", "left")
    return j.select("id", *[c.alias(n) for n, c in fx.fx_gain_loss_columns().items()])


def fx_compensation_account(spark: SparkSession, root: str) -> DataFrame:
    """Compensation account of each conversion from its margin posting."""
    inp = export_inputs(spark, root)
    attached = fx.attach_margin_orders(inp.orders, inp.order_ops, inp.fx_links)
    conv = fx.with_margin(inp.orders, attached)
    comp = fx.fx_compensation_account(inp.orders, inp.order_ops, inp.get("postings"), inp.get("accounts"), inp.get("ledger_classes"), inp.fx_links)
    j = conv.join(comp, "margin_id", "left")
    return j.select("id", "margin_id", F.coalesce("comp_rows", F.lit(0)).alias("comp_rows"), *[c.alias(n) for n, c in fx.compensation_columns().items()])


def enrich_branches(spark: SparkSession, root: str) -> DataFrame:
    """Correspondent account, name and settings key of each order's branch."""
    inp = export_inputs(spark, root)
    return prepare.enrich_branches(inp.orders, inp.get("branches")).select("id", "branch_corr_account", "branch_name", "branch_key")


def enrich_postings(spark: SparkSession, root: str) -> DataFrame:
    """Income type code and remote-banking debit account of each order."""
    inp = export_inputs(spark, root)
    return interbank.enrich_postings(inp.orders, inp.order_ops, inp.get("postings"), pipeline.debit_accounts(inp))


def enrich_payment_details(spark: SparkSession, root: str) -> DataFrame:
    """Recipient KPP, queue rank and correspondent account of each order."""
    inp = export_inputs(spark, root)
    return interbank.enrich_payment_details(inp.orders, inp.order_ops, pipeline.payment_details(inp))


def enrich_payer_identity(spark: SparkSession, root: str) -> DataFrame:
    """Identity document, address and tags of each order's payer."""
    inp = export_inputs(spark, root)
    return interbank.enrich_payer_identity(inp.orders, inp.get("parties"))


def enrich_tax_details(spark: SparkSession, root: str) -> DataFrame:
    """Tax fields of each order."""
    inp = export_inputs(spark, root)
    return interbank.enrich_tax_details(inp.orders, inp.order_ops, inp.tax_details, inp.get("dictionary"))


def operation_kinds(spark: SparkSession, root: str) -> DataFrame:
    """Ledger operation kind by the classes of the two accounts."""
    inp = export_inputs(spark, root)
    o = inp.orders.select("id", "pyr_ls", "rcp_ls")
    return prepare.operation_kind(inp.get("op_kinds"), F.col("pyr_ls"), F.col("rcp_ls"), "op_kind", o).select("id", "op_kind")


def fx_cash_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Cash symbol of each conversion."""
    inp = export_inputs(spark, root)
    return fx.fx_cash_symbols(inp.orders, inp.order_ops, inp.get("postings"), inp.get("dictionary"))


def _documents(spark: SparkSession, root: str, kind: str | None = None) -> DataFrame:
    docs = _run(spark, root).documents
    if kind is not None:
        docs = docs.where(F.col("doc_kind") == kind)
    return docs.select("order_id", "doc_id", "doc_kind", F.posexplode("fields").alias("pos", "f")).select(
        "order_id", "doc_id", "doc_kind", (F.col("pos") + 1).alias("line_no"), F.col("f.tag").alias("tag"), F.col("f.value").alias("value")
    )


def cash_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fields of each cash document."""
    return _documents(spark, root, prepare.CASH)


def interbank_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fields of each interbank document."""
    return _documents(spark, root, prepare.INTERBANK)


def conversion_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fields of each conversion document."""
    return _documents(spark, root, prepare.CONVERSION)


def internal_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fields of each internal document."""
    return _documents(spark, root, prepare.INTERNAL)


def off_balance_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fields of each off-balance document."""
    return _documents(spark, root, prepare.OFF_BALANCE)


def render_documents(spark: SparkSession, root: str) -> DataFrame:
    """Text of each exported document."""
    docs = _run(spark, root).documents
    return docs.select("order_id", "doc_id", "doc_kind", "text")


def write_export_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the export files; returns their manifest."""
    docs = _run(spark, root).documents
    out = shared_output_dir(spark, "write_export_files")
    return export_files.write_export_files(
        docs.select("directory", "file_name", F.col("order_id").alias("seq"), "text"), f"{out}/files", f"{out}/manifest"
    )


def export_registry(spark: SparkSession, root: str) -> DataFrame:
    """Registry row of each exported order."""
    return _run(spark, root).registry


def export_statuses(spark: SparkSession, root: str) -> DataFrame:
    """New status and note of each order that the export touches."""
    return _run(spark, root).statuses


def export_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Orders that the export rejects, with the reason."""
    return _run(spark, root).rejects


def export_branch_batches(
    spark: SparkSession, root: str, out_dir: str | None = None, fallback_dir: str = "OTHER", cfg: ExportConfig = DEFAULT_EXPORT
) -> DataFrame:
    """Export the orders as one file per branch and batch; returns what each file holds."""
    run = pipeline.export_payment_orders(export_inputs(spark, root), DEFAULT_NOW, replace(cfg, fallback_dir=fallback_dir))
    out = out_dir or shared_output_dir(spark, "export_branch_batches")
    return export_files.write_branch_batches(run.documents, f"{out}/files", f"{out}/manifest")


def stream_export_orders(spark: SparkSession, root: str) -> DataFrame:
    """The payment orders read as a stream; the latest outcome of every order afterwards.

    Every micro-batch reads the lookup tables again, so it sees days closed since the last one.
    """
    out = shared_output_dir(spark, "stream_export_orders")
    query = export_stream.start_export_stream(
        spark, f"{root}/payment_orders.parquet", f"{out}/state", f"{out}/checkpoint",
        lambda orders: export_inputs(spark, root, orders), lambda _: DEFAULT_NOW,
    )
    query.awaitTermination()
    return export_stream.export_stream_outcomes(spark, f"{out}/state")
