"""Jobs of the funds-block side over a folder of Parquet tables: ``job(spark, root) -> DataFrame``.

Each job reads the tables it needs with their declared schemas and returns a lazy
DataFrame; jobs that change tables also write the next snapshot and side outputs
under ``out_dir`` (default: a fresh folder under the session's checkpoint folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.blocks import audit, chains, history, lifecycle, recalls, status
from ledgerflow.plans import audit_log, collection
from ledgerflow.session import ensure_checkpoint_dir, shared_output_dir
from ledgerflow.sources import ingest
from ledgerflow.streaming import collection as stream
from ledgerflow.sources.snapshots import committed_versions, latest_version, read_version, version_path, write_version
from ledgerflow.sources.tables import Tables, lookup_list


def block_totals(spark: SparkSession, root: str) -> DataFrame:
    """Reserved and transferred amount per funds block."""
    return status.block_totals(Tables(spark, root).block_movements)


def block_status(spark: SparkSession, root: str) -> DataFrame:
    """The four status fields of every status request."""
    t = Tables(spark, root)
    return status.block_status(t.status_requests, t.fund_blocks, t.block_movements)


def block_outstanding(spark: SparkSession, root: str) -> DataFrame:
    """Outstanding amount of each block a recall names."""
    t = Tables(spark, root)
    return status.block_outstanding(t.order_recalls, t.fund_blocks, t.block_movements)


def live_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Current live block per collection uid."""
    return status.live_blocks(Tables(spark, root).fund_blocks)


def contract_outstanding(spark: SparkSession, root: str) -> DataFrame:
    """Outstanding amount and open blocks per contract."""
    t = Tables(spark, root)
    return status.contract_outstanding(t.fund_blocks, t.block_movements)


def daily_block_book(spark: SparkSession, root: str) -> DataFrame:
    """Open blocks, limits and collected amounts per operating day and currency."""
    t = Tables(spark, root)
    days = lookup_list(t.lookups, "calendar").select(F.col("dcomp").alias("day"))
    return history.daily_block_book(t.fund_blocks, t.block_movements, days)


def trace_collected_payments(spark: SparkSession, root: str) -> DataFrame:
    """What became of the money collected from each block."""
    t = Tables(spark, root)
    return history.trace_collected_payments(t.block_docs, t.order_ops, t.payment_orders, t.fund_blocks)


# -- collection orders -----------------------------------------------------------------


def _ctx(t: Tables) -> DataFrame:
    return lifecycle.order_context(t.collection_orders, t.message_lines, t.account_numbers, t.contracts, t.fund_blocks)


def ingest_collection_orders(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Typed collection orders with blanks as NULL; rows missing a key go to quarantine."""
    t = Tables(spark, root)
    accepted, quarantined = ingest.split_collection_orders(t.collection_orders)
    out = out_dir or shared_output_dir(spark, "ingest_collection_orders")
    quarantined.write.mode("overwrite").parquet(f"{out}/quarantine")
    return accepted


def resolve_payer_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Payer account and currency of each collection order."""
    t = Tables(spark, root)
    return lifecycle.resolve_payer_accounts(t.collection_orders, t.message_lines)


def resolve_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Contract of each collection order's payer account."""
    t = Tables(spark, root)
    return lifecycle.resolve_contracts(t.collection_orders, t.message_lines, t.account_numbers, t.contracts).select(
        "request_id", "contract_id"
    )


def route_requests(spark: SparkSession, root: str) -> DataFrame:
    """CREATE, CORRECT or IGNORE for each collection order."""
    return lifecycle.route_requests(_ctx(Tables(spark, root)))


def create_blocks(spark: SparkSession, root: str) -> DataFrame:
    """New block rows of the orders routed CREATE."""
    t = Tables(spark, root)
    base = lifecycle.id_base(t.fund_blocks, t.collection_orders)
    return lifecycle.create_blocks(_ctx(t), base).select(
        "request_id", F.col("objid").alias("block_id"), "dog_id", "uuid", "state", "sum_limit", "cur", "date_b",
        "prc_add", "initiator", "reason", "block_type", "position", "reserve_number", "resolution", "date_r",
    )


def create_tax_details(spark: SparkSession, root: str) -> DataFrame:
    """Tax detail row of each order routed CREATE, with the parsed tax date or a failure."""
    return lifecycle.create_tax_details(_ctx(Tables(spark, root)))


def create_payee_details(spark: SparkSession, root: str) -> DataFrame:
    """Payee detail row of each new block; bank name and city come from the lookup table."""
    t = Tables(spark, root)
    base = lifecycle.id_base(t.fund_blocks, t.collection_orders)
    return lifecycle.create_payee_details(_ctx(t), base, lookup_list(t.lookups, "banks"))


def correct_blocks(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Outcome of each correction, judged alone against the given table; writes the next block table."""
    t = Tables(spark, root)
    base = lifecycle.id_base(t.fund_blocks, t.collection_orders)
    ctx = _ctx(t)
    corr = lifecycle.correct_blocks(ctx, t.fund_blocks, t.block_movements, t.contracts, base)
    closes = corr.where(F.col("outcome") != "REJECTED").select(
        F.col("parent_id").alias("block_id"), F.col("event_time").alias("close_time"), "request_id"
    )
    nxt = lifecycle.apply_closes(t.fund_blocks, closes).unionByName(
        lifecycle.successor_blocks(corr, t.fund_blocks).drop("request_id")
    )
    out = out_dir or shared_output_dir(spark, "correct_blocks")
    write_version(spark, out, 1, {"fund_blocks": nxt})
    return corr.select(
        "request_id", "parent_id", "outcome", "parent_date_e", "new_limit", "uuid", "dog_id", "priority",
        "resolution", "cur", "reserve", "reserve_number",
    )


def recall_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Next block table after all recalls."""
    t = Tables(spark, root)
    return lifecycle.recall_blocks(t.order_recalls, t.fund_blocks, t.contracts).select(
        "objid", "dog_id", "uuid", "state", "sum_limit", "date_e", "reserve_number", "parent_id"
    )


def block_details(spark: SparkSession, root: str) -> DataFrame:
    """Attributes of each recall's target block, or an unmatched row."""
    t = Tables(spark, root)
    return lifecycle.block_details(t.order_recalls, t.fund_blocks, t.contracts).drop("event_time")


def recall_collection_orders(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Apply all recalls; writes the next block table and the resolved audit rows."""
    t = Tables(spark, root)
    run = collection.recall_collection_orders(t.order_recalls, t.fund_blocks, t.contracts)
    out = out_dir or shared_output_dir(spark, "recall_collection_orders")
    write_version(spark, out, 1, {"fund_blocks": run.blocks, "audit": run.audit})
    return run.results


def gate_recalls(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """What each recall left to collect; writes the block table that the accepted ones leave."""
    t = Tables(spark, root)
    out = out_dir or shared_output_dir(spark, "gate_recalls")
    gated = recalls.gate_recalls(t.order_recalls, t.fund_blocks, t.contracts, t.block_movements)
    write_version(spark, f"{out}/gated", 1, {"recalls": gated})
    gated = read_version(spark, f"{out}/gated", 1, "recalls")
    write_version(spark, out, 1, {"fund_blocks": recalls.apply_accepted(t.order_recalls, gated, t.fund_blocks)})
    return gated


def audit_events(spark: SparkSession, root: str) -> DataFrame:
    """WAIT audit rows of every step the orders and recalls take."""
    t = Tables(spark, root)
    details = lifecycle.block_details(t.order_recalls, t.fund_blocks, t.contracts)
    return audit.audit_events(_ctx(t), t.fund_blocks, details)


def audit_parameters(spark: SparkSession, root: str) -> DataFrame:
    """Parameter audit rows of every correction."""
    return audit.audit_parameters(_ctx(Tables(spark, root)))


def request_results(spark: SparkSession, root: str) -> DataFrame:
    """Result rows of orders whose uid has a live block in the given table."""
    t = Tables(spark, root)
    return lifecycle.request_results(t.collection_orders, status.live_blocks(t.fund_blocks))


def resolve_audit(spark: SparkSession, root: str) -> DataFrame:
    """Final status and text of every audit row the order log and the recalls produce."""
    t = Tables(spark, root)
    run = collection.process_collection_orders(
        t.collection_orders, t.message_lines, t.account_numbers, t.contracts, t.fund_blocks, t.block_movements
    )
    recalls = collection.recall_collection_orders(t.order_recalls, t.fund_blocks, t.contracts)
    return run.audit.unionByName(recalls.audit)


def register_budget_codes(spark: SparkSession, root: str) -> DataFrame:
    """Dictionary id of every budget code, starting from an empty dictionary."""
    return lifecycle.register_budget_codes(Tables(spark, root).collection_orders)


def block_version_chains(spark: SparkSession, root: str) -> DataFrame:
    """First version and depth of every block."""
    return chains.block_version_chains(Tables(spark, root).fund_blocks)


def repeated_collection_messages(spark: SparkSession, root: str) -> DataFrame:
    """Collection messages received more than once."""
    return chains.repeated_collection_messages(Tables(spark, root).collection_orders)


def process_collection_orders(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Apply the whole order log; writes blocks, details, audit and results as one version."""
    t = Tables(spark, root)
    run = collection.process_collection_orders(
        t.collection_orders, t.message_lines, t.account_numbers, t.contracts, t.fund_blocks, t.block_movements,
        lookup_list(t.lookups, "banks"),
    )
    out = out_dir or shared_output_dir(spark, "process_collection_orders")
    write_version(spark, out, 1, run.tables())
    run.release()
    return read_version(spark, out, 1, "results")


def maintain_fund_blocks(spark: SparkSession, root: str, out_dir: str | None = None, period: str = "quarter") -> DataFrame:
    """Carry the block table through the log, one committed version per ``period`` (day, week, month, ...).

    A run applies all orders and recalls that no committed run has read, period by period,
    to the last committed version; each version comes with its details, audit rows and the
    requests it has read. So a run without new requests changes nothing, and requests that
    arrive later, even for a period that is committed, are applied by the next run. The final
    blocks don't depend on how the log was split.
    """
    t = Tables(spark, root)
    out = out_dir or shared_output_dir(spark, "maintain_fund_blocks")
    request = lambda kind, named: ("request_id", F.lit(kind).alias("kind"), F.date_trunc(period, "event_time").cast("date").alias("start"), F.trunc("event_time", "month").alias("month"), F.col(named).alias("named"))
    log = t.collection_orders.select(*request("ORDER", "parent_doc_id")).unionByName(t.order_recalls.select(*request("RECALL", "doc_id")))
    named = log.agg(F.max("named")).first()[0] or 0
    current = t.fund_blocks.select("*", F.lit("GIVEN").alias("origin"), F.col("objid").alias("origin_id"), F.lit(False).alias("closed_by_log"))
    version = latest_version(spark, out) or 0
    if version:
        current = read_version(spark, out, version, "fund_blocks")
        read = spark.read.parquet(*[f"{version_path(out, v)}/read" for v in committed_versions(spark, out)])
        log = log.join(read, ["month", "kind", "request_id"], "left_anti")
    ensure_checkpoint_dir(spark)
    log = log.checkpoint()
    for row in log.select("start").distinct().orderBy("start").collect():  # a row per calendar period
        version += 1
        part = log.where(F.col("start") == F.lit(row.start))
        of_kind = lambda table, kind: table.join(part.where(F.col("kind") == kind).select("request_id"), "request_id", "left_semi")
        run = collection.maintain_blocks(
            current, of_kind(t.collection_orders, "ORDER"), of_kind(t.order_recalls, "RECALL"),
            t.message_lines, t.account_numbers, t.contracts, max(lifecycle.id_base(current), int(named) + 1),
            t.block_movements, lookup_list(t.lookups, "banks"),
        )
        write_version(spark, out, version, run.tables() | {"read": part.select("request_id", "kind", "month")})
        run.release()
        current = read_version(spark, out, version, "fund_blocks")
    return current.select("origin", "origin_id", "parent_id", "uuid", "dog_id", "state", "sum_limit", "date_b", "date_e")


def maintain_audit_log(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Carry the audit log through the months; returns every step with the status of its last attempt."""
    t = Tables(spark, root)
    out = out_dir or shared_output_dir(spark, "maintain_audit_log")
    steps = audit_log.audit_steps(t.collection_orders, t.order_recalls, t.message_lines, t.account_numbers, t.contracts, t.fund_blocks, t.block_movements).checkpoint()
    for row in steps.select("month").distinct().orderBy("month").collect():  # a row per calendar month
        audit_log.add_steps(out, steps.where(F.col("month") == F.lit(row.month)))
    return audit_log.audit_log(spark, out)


def stream_collection_orders(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The order log read as a stream (all available files); writes the same tables as the batch job."""
    t = Tables(spark, root)
    out = out_dir or shared_output_dir(spark, "stream_collection_orders")
    q = stream.start_collection_stream(
        spark, f"{root}/collection_orders.parquet", f"{out}/state", f"{out}/checkpoint",
        t.fund_blocks, t.message_lines, t.account_numbers, t.contracts, t.block_movements, lookup_list(t.lookups, "banks"),
        base=lifecycle.id_base(t.fund_blocks, t.collection_orders),
    )
    q.awaitTermination()
    run = stream.collection_stream_run(
        spark, f"{out}/state", t.message_lines, t.account_numbers, t.contracts, t.block_movements, lookup_list(t.lookups, "banks")
    )
    write_version(spark, f"{out}/tables", 1, run.tables())
    run.release()
    return read_version(spark, f"{out}/tables", 1, "results")
