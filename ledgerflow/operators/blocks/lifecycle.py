"""Collection orders against funds blocks: resolve, route, create, correct and recall.

A tax authority's order either creates a block on a customer's funds, corrects an
existing block (close it and open a successor with the new limit) or is ignored; a
recall ends a block. The record-at-a-time routine is re-expressed as joins:

* the payer account comes from the message's tagged lines (one grouped lookup),
* the contract from the account number's open row (one grouped lookup),
* the route from a per-id count of blocks matching the parent id.

New block ids are ``id_base + request_id``, with ``id_base`` above every existing
block id and every parent id the log names. No order can therefore name a block
made by the same log, so each order's effect depends only on the input table and
the whole log applies as one set-based plan; arrival order only decides which
close of a block is the last one (the latest ``event_time``, ties by request id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_BLOCKS, BlockConfig
from ledgerflow.functions.dates import parse_dmy
from ledgerflow.functions.text import account_currency, null_if_blank
from ledgerflow.operators.blocks.status import reserved_totals
from ledgerflow.operators.running import in_order
from ledgerflow.sources.tables import blanks_to_null

CREATE = "CREATE"
CORRECT = "CORRECT"
IGNORE = "IGNORE"

MONEY = "decimal(18,2)"


def clean_orders(orders: DataFrame) -> DataFrame:
    """Collection orders with empty strings turned to NULL (the message side stores '' for absent)."""
    return blanks_to_null(orders)


def resolve_payer_accounts(orders: DataFrame, lines: DataFrame, cfg: BlockConfig = DEFAULT_BLOCKS) -> DataFrame:
    """Payer account (greatest tagged line of the message) and its currency, per order."""
    accounts = (
        lines.where(F.col("tag") == cfg.payer_account_tag)
        .groupBy("message_id")
        .agg(F.max("text_line").alias("payer_account"))
    )
    return orders.select("request_id", "message_id").join(accounts, "message_id", "left").select(
        "request_id", "payer_account", account_currency("payer_account").alias("payer_currency")
    )


def current_contracts(account_numbers: DataFrame, contracts: DataFrame, cfg: BlockConfig = DEFAULT_BLOCKS) -> DataFrame:
    """Greatest contract id per account number, through the number's open rows.

    A row is open when its end date is on or after the open-end sentinel.
    """
    open_rows = account_numbers.where(F.col("enddat") >= F.lit(cfg.open_end)).select("nns", "s")
    return (
        open_rows.join(contracts.select(F.col("s"), F.col("objid")), "s")
        .groupBy("nns")
        .agg(F.max("objid").alias("contract_id"))
    )


def resolve_contracts(
    orders: DataFrame,
    lines: DataFrame,
    account_numbers: DataFrame,
    contracts: DataFrame,
    cfg: BlockConfig = DEFAULT_BLOCKS,
) -> DataFrame:
    """request_id, payer_account, payer_currency, contract_id of every order."""
    payer = resolve_payer_accounts(orders, lines, cfg)
    per_number = current_contracts(account_numbers, contracts, cfg)
    return payer.join(per_number, payer["payer_account"] == per_number["nns"], "left").select(
        "request_id", "payer_account", "payer_currency", "contract_id"
    )


def _has_parent(c: Column) -> Column:
    return c.isNotNull() & (c != 0)


def route_column(parent_matches: Column, contract_id: Column, parent: Column) -> Column:
    return (
        F.when(F.coalesce(parent_matches, F.lit(0)) == 1, F.lit(CORRECT))
        .when(contract_id.isNotNull() & ~_has_parent(parent), F.lit(CREATE))
        .otherwise(F.lit(IGNORE))
    )


def parent_matches(orders: DataFrame, blocks: DataFrame) -> DataFrame:
    """Number of blocks whose id equals each order's parent id (request_id, parent_matches).

    Orders without a parent (NULL or 0, the bulk of the log) skip the join, so those
    two hot keys never land in one shuffle partition.
    """
    counts = blocks.groupBy(F.col("objid").alias("parent_doc_id")).agg(F.count(F.lit(1)).alias("parent_matches"))
    with_parent = orders.where(_has_parent(F.col("parent_doc_id"))).select("request_id", "parent_doc_id")
    matched = with_parent.join(counts, "parent_doc_id", "left").select("request_id", "parent_matches")
    without = orders.where(~_has_parent(F.col("parent_doc_id"))).select(
        "request_id", F.lit(None).cast("long").alias("parent_matches")
    )
    return matched.unionByName(without)


def order_context(
    orders: DataFrame,
    lines: DataFrame,
    account_numbers: DataFrame,
    contracts: DataFrame,
    blocks: DataFrame,
    cfg: BlockConfig = DEFAULT_BLOCKS,
) -> DataFrame:
    """Every order (blanks as NULL) with payer account, currency, contract and route."""
    o = clean_orders(orders)
    resolved = resolve_contracts(o, lines, account_numbers, contracts, cfg)
    matches = parent_matches(o, blocks)
    return (
        o.join(resolved, "request_id", "left")
        .join(matches, "request_id", "left")
        .withColumn("route", route_column(F.col("parent_matches"), F.col("contract_id"), F.col("parent_doc_id")))
    )


def route_requests(ctx: DataFrame) -> DataFrame:
    return ctx.select("request_id", "route")


def id_base(blocks: DataFrame, orders: DataFrame | None = None) -> int:
    """First free id: above every block id and every parent id named by the orders.

    One scalar aggregate per input; only the two maxima reach the driver.
    """
    top = blocks.agg(F.max("objid")).first()[0] or 0
    if orders is not None:
        top = max(top, orders.agg(F.max("parent_doc_id")).first()[0] or 0)
    return int(top) + 1


def new_block_id(base: int) -> Column:
    """Deterministic new id of the block an order makes: independent of partitioning."""
    return (F.lit(base).cast("long") + F.col("request_id")).cast("long")


def block_comment(date_r: Column, resolution: Column) -> Column:
    """Comment of a block made by a collection order (resolution date and number)."""
    return F.concat_ws(
        "",
        F.lit("По решению о взыскании от "),
        F.date_format(date_r, "dd.MM.yyyy"),
        F.lit(" № "),
        resolution,
        F.lit(" по ст.46 НК РФ"),
    )


def create_rejection(ctx: DataFrame) -> Column:
    """Reason a CREATE order makes no block: no uid or no amount (NULL when it is valid)."""
    return (
        F.when(F.col("unique_code").isNull(), F.lit("no collection uid"))
        .when(F.col("qty_to_pay").isNull(), F.lit("no amount"))
    )


def create_blocks(ctx: DataFrame, base: int, cfg: BlockConfig = DEFAULT_BLOCKS) -> DataFrame:
    """New block rows for valid CREATE orders, in the block table's layout plus request_id."""
    c = ctx.where((F.col("route") == CREATE) & F.col("unique_code").isNotNull() & F.col("qty_to_pay").isNotNull())
    return c.select(
        "request_id",
        new_block_id(base).alias("objid"),
        F.col("contract_id").alias("dog_id"),
        F.col("unique_code").alias("uuid"),
        F.lit(cfg.new_state).alias("state"),
        F.col("qty_to_pay").cast(MONEY).alias("sum_limit"),
        F.col("payer_currency").alias("cur"),
        F.col("event_time").alias("date_b"),
        F.lit(None).cast("timestamp_ntz").alias("date_e"),
        F.lit(cfg.prc_add).cast("int").alias("prc_add"),
        F.lit(cfg.initiator).alias("initiator"),
        F.lit(cfg.reason).alias("reason"),
        F.lit(cfg.block_type).alias("block_type"),
        F.col("doc_number").alias("resolution"),
        F.col("doc_date").alias("date_r"),
        block_comment(F.col("doc_date"), F.col("doc_number")).alias("comments"),
        F.lit(cfg.position).cast("int").alias("position"),
        F.lit(None).cast("long").alias("priority"),
        F.lit(cfg.reserve_number).alias("reserve_number"),
        F.lit(None).cast("long").alias("parent_id"),
        (-new_block_id(base)).cast("string").alias("rekv"),
        new_block_id(base).cast("string").alias("rekv_nal"),
    )


def create_tax_details(ctx: DataFrame) -> DataFrame:
    """Tax detail row per CREATE order; an unreadable tax date fails the step."""
    c = ctx.where(F.col("route") == CREATE)
    tax_date = null_if_blank(F.col("tax_date"))
    parsed = parse_dmy(tax_date)
    return c.select(
        "request_id",
        F.col("status_sostav_text").alias("status"),
        F.col("payee_kpp").alias("payee_kpp"),
        F.col("kbk").alias("kbk"),
        F.col("okato").alias("territory"),
        F.col("tax_base").alias("basis"),
        F.col("tax_period").alias("period"),
        null_if_blank(F.trim(F.col("tax_number_doc"))).alias("doc_number"),
        parsed.alias("doc_date"),
        F.lit("N").alias("rekv_type"),
        F.col("unique_code").alias("bill_id"),
        F.col("payer_inn").alias("payer_inn"),
        F.when(tax_date.isNull() | parsed.isNotNull(), F.lit("OK")).otherwise(F.lit("FAILED")).alias("outcome"),
    )


def create_payee_details(ctx: DataFrame, base: int, banks: DataFrame | None = None, cfg: BlockConfig = DEFAULT_BLOCKS) -> DataFrame:
    """Payee row per valid CREATE order, with the payee bank's name and city found by BIC.

    The row's id is the negative of its block's id, which links it as the block's ``rekv``.
    Banks are a bounded directory (one row per BIC); a BIC listed twice keeps one name.
    """
    c = ctx.where((F.col("route") == CREATE) & F.col("unique_code").isNotNull() & F.col("qty_to_pay").isNotNull())
    rows = c.select(
        "request_id",
        new_block_id(base).alias("block_id"),
        (-new_block_id(base)).alias("payee_id"),
        F.col("payee_bank_bic").alias("bic"),
        F.col("payee_bank_account").alias("corr_account"),
        F.col("payee_account").alias("account"),
        F.col("payee_name").alias("name"),
        F.col("payee_inn").alias("inn"),
        F.col("payee_kpp").alias("kpp"),
        F.lit(cfg.payee_priority).cast("int").alias("priority"),
    )
    if banks is None:
        return rows.select("*", F.lit(None).cast("string").alias("bank_name"), F.lit(None).cast("string").alias("bank_city"))
    directory = banks.groupBy("bic").agg(F.min("name").alias("bank_name"), F.min("city").alias("bank_city"))
    return rows.join(directory, "bic", "left").select(rows.columns + ["bank_name", "bank_city"])


def correction_outcome(qty: Column) -> Column:
    return (
        F.when(qty.isNull() | (qty < 0), F.lit("REJECTED"))
        .when(qty == 0, F.lit("CLOSED"))
        .otherwise(F.lit("REOPENED"))
    )


def correct_blocks(
    ctx: DataFrame, blocks: DataFrame, movements: DataFrame, contracts: DataFrame, base: int
) -> DataFrame:
    """One row per CORRECT order: outcome, the parent's close time and the successor it opens.

    The successor inherits uid, contract, priority and resolution, takes the contract's
    currency, carries the parent's reserved total and uses the payment condition as
    its reserve number.
    """
    c = ctx.where(F.col("route") == CORRECT)
    parent = blocks.select(
        F.col("objid").alias("parent_id"),
        F.col("uuid").alias("p_uuid"),
        F.col("dog_id").alias("p_dog_id"),
        F.col("priority").alias("p_priority"),
        F.col("resolution").alias("p_resolution"),
    )
    contract_cur = contracts.groupBy(F.col("objid").alias("p_dog_id")).agg(F.max("cur").alias("p_cur"))
    reserves = reserved_totals(movements).withColumnRenamed("block_id", "parent_id")
    j = (
        c.select("request_id", "event_time", F.col("parent_doc_id").alias("parent_id"), "qty_to_pay", "payment_condition")
        .join(parent, "parent_id", "left")
        .join(contract_cur, "p_dog_id", "left")
        .join(reserves, "parent_id", "left")
    )
    outcome = correction_outcome(F.col("qty_to_pay"))
    reopened = outcome == "REOPENED"

    def keep(c: Column) -> Column:
        return F.when(reopened, c)

    return j.select(
        "request_id",
        "parent_id",
        outcome.alias("outcome"),
        F.when(outcome != "REJECTED", F.col("event_time")).alias("parent_date_e"),
        keep(F.col("qty_to_pay")).cast(MONEY).alias("new_limit"),
        keep(F.col("p_uuid")).alias("uuid"),
        keep(F.col("p_dog_id")).alias("dog_id"),
        keep(F.col("p_priority")).alias("priority"),
        keep(F.col("p_resolution")).alias("resolution"),
        keep(F.col("p_cur")).alias("cur"),
        keep(F.coalesce(F.col("reserved"), F.lit(0))).cast("decimal(28,2)").alias("reserve"),
        keep(F.col("payment_condition")).alias("reserve_number"),
        keep(new_block_id(base)).alias("new_block_id"),
        "event_time",
    )


def successor_blocks(corrections: DataFrame, blocks: DataFrame, cfg: BlockConfig = DEFAULT_BLOCKS) -> DataFrame:
    """Block rows opened by REOPENED corrections, inheriting the parent's descriptive fields."""
    r = corrections.where(F.col("outcome") == "REOPENED")
    parent = blocks.select(
        F.col("objid").alias("parent_id"),
        F.col("date_r").alias("p_date_r"),
        F.col("comments").alias("p_comments"),
        F.col("position").alias("p_position"),
        F.col("rekv").alias("p_rekv"),
        F.col("rekv_nal").alias("p_rekv_nal"),
    )
    j = r.join(parent, "parent_id", "left")
    return j.select(
        "request_id",
        F.col("new_block_id").alias("objid"),
        "dog_id",
        "uuid",
        F.lit(cfg.new_state).alias("state"),
        F.col("new_limit").alias("sum_limit"),
        "cur",
        F.col("event_time").alias("date_b"),
        F.lit(None).cast("timestamp_ntz").alias("date_e"),
        F.lit(cfg.prc_add).cast("int").alias("prc_add"),
        F.lit(cfg.initiator).alias("initiator"),
        F.lit(cfg.reason).alias("reason"),
        F.lit(cfg.block_type).alias("block_type"),
        "resolution",
        F.col("p_date_r").alias("date_r"),
        F.col("p_comments").alias("comments"),
        F.col("p_position").alias("position"),
        "priority",
        "reserve_number",
        "parent_id",
        F.col("p_rekv").alias("rekv"),
        F.col("p_rekv_nal").alias("rekv_nal"),
    )


def latest_per_key(df: DataFrame, key: str, time_col: str, tie_col: str, value_cols: list[str]) -> DataFrame:
    """The row with the greatest (time, tie) per key, as a grouped max of a struct (no sort)."""
    packed = F.struct(F.col(time_col).alias("t"), F.col(tie_col).alias("k"), *[F.col(c) for c in value_cols])
    return df.groupBy(key).agg(F.max(packed).alias("_m")).select(key, *[F.col(f"_m.{c}").alias(c) for c in value_cols])


def apply_closes(blocks: DataFrame, closes: DataFrame, state: str = "T") -> DataFrame:
    """Blocks with state ``state`` and ``date_e`` = the latest close time of each closed block.

    ``closes`` holds (block_id, close_time, request_id); the latest close wins. If the
    blocks have a column ``closed_by_log``, it becomes true for each closed block.
    """
    last = latest_per_key(closes, "block_id", "close_time", "request_id", ["close_time"])
    j = blocks.join(last, blocks["objid"] == last["block_id"], "left")
    closed = F.col("close_time").isNotNull()
    cols = []
    for c in blocks.columns:
        if c == "state":
            cols.append(F.when(closed, F.lit(state)).otherwise(F.col("state")).alias("state"))
        elif c == "date_e":
            cols.append(F.when(closed, F.col("close_time")).otherwise(F.col("date_e")).alias("date_e"))
        elif c == "closed_by_log":
            cols.append((closed | F.coalesce(c, F.lit(False))).alias(c))
        else:
            cols.append(blocks[c])
    return j.select(*cols)


# -- recalls -------------------------------------------------------------------------


def block_details(recalls: DataFrame, blocks: DataFrame, contracts: DataFrame) -> DataFrame:
    """The block each recall targets with its contract's currency; matched only when both are unique."""
    per_block = blocks.groupBy(F.col("objid").alias("doc_id")).agg(
        F.count(F.lit(1)).alias("n_blocks"),
        F.max(
            F.struct("uuid", "dog_id", "state", "sum_limit", "priority", "reserve_number")
        ).alias("b"),
    )
    per_contract = contracts.groupBy(F.col("objid").alias("c_dog_id")).agg(
        F.count(F.lit(1)).alias("n_contracts"), F.max("cur").alias("c_cur")
    )
    j = (
        recalls.select("request_id", "doc_id", "event_time")
        .join(per_block, "doc_id", "left")
        .join(per_contract, F.col("b.dog_id") == F.col("c_dog_id"), "left")
    )
    matched = F.coalesce((F.col("n_blocks") == 1) & (F.col("n_contracts") == 1), F.lit(False))

    def when_matched(c: Column) -> Column:
        return F.when(matched, c)

    return j.select(
        "request_id",
        "doc_id",
        matched.alias("matched"),
        when_matched(F.col("b.uuid")).alias("uuid"),
        when_matched(F.col("b.dog_id")).alias("dog_id"),
        when_matched(F.col("b.state")).alias("state"),
        when_matched(F.col("b.sum_limit")).alias("sum_limit"),
        when_matched(F.col("b.priority")).alias("priority"),
        when_matched(F.col("b.reserve_number")).alias("reserve_number"),
        when_matched(F.col("c_cur")).alias("contract_cur"),
        "event_time",
    )


def recall_outcomes(details: DataFrame) -> DataFrame:
    """request_id, doc_id, outcome (RECALLED or REJECTED), new_doc_id (the same block)."""
    ok = F.col("matched")
    return details.select(
        "request_id",
        "doc_id",
        F.when(ok, F.lit("RECALLED")).otherwise(F.lit("REJECTED")).alias("outcome"),
        F.when(ok, F.col("doc_id")).alias("new_doc_id"),
    )


def recall_blocks(recalls: DataFrame, blocks: DataFrame, contracts: DataFrame) -> DataFrame:
    """Next block table: recalled blocks get state T and the latest recall time; reserves stay."""
    d = block_details(recalls, blocks, contracts).where(F.col("matched"))
    closes = d.select(F.col("doc_id").alias("block_id"), F.col("event_time").alias("close_time"), "request_id")
    return apply_closes(blocks, closes, "T")


# -- results and the budget-code dictionary -------------------------------------------


def request_results(orders: DataFrame, live: DataFrame) -> DataFrame:
    """Result row for each order whose uid has a live block."""
    return orders.join(live, orders["unique_code"] == live["uuid"], "inner").select(
        "request_id",
        F.lit(1).alias("is_external"),
        F.col("block_id").alias("doc_id"),
        F.col("account_from_id").alias("account_id"),
        F.lit(1).alias("is_main"),
    )


def register_budget_codes(orders: DataFrame, dictionary: DataFrame | None = None, ntype: str = "96") -> DataFrame:
    """Dictionary id of every budget code the orders carry; unseen codes are appended once.

    Known codes keep their id; new ones get ids after the dictionary's maximum, in code
    order.
    """
    codes = orders.select("kbk").where(F.col("kbk").isNotNull() & (F.col("kbk") != "")).distinct()
    spark = orders.sparkSession
    if dictionary is None:
        known = spark.createDataFrame([], "kbk string, code_id bigint")
        top = 0
    else:
        entries = dictionary.where(F.col("ntype") == ntype)
        known = entries.groupBy(F.col("name").alias("kbk")).agg(F.min("id").alias("code_id"))
        top = entries.agg(F.max("id")).first()[0] or 0
    old = codes.join(known, "kbk", "inner")
    new = in_order(codes.join(known, "kbk", "left_anti"), "kbk")
    return old.select("kbk", "code_id").unionByName(new.select("kbk", (F.lit(int(top)) + F.col("place")).alias("code_id")))


# -- reference SQL (DuckDB) over the tables registered as views -------------------------

_PAYER = """
  payer AS (
    SELECT message_id, MAX(text_line) AS payer_account FROM message_lines
    WHERE tag = 'НомСчПл' GROUP BY message_id
  ),
  numbers AS (
    SELECT n.nns, MAX(c.objid) AS contract_id
    FROM account_numbers n JOIN contracts c ON c.s = n.s
    WHERE n.enddat >= DATE '4712-12-31'
    GROUP BY n.nns
  ),
  resolved AS (
    SELECT o.*, p.payer_account, substring(p.payer_account, 6, 3) AS payer_currency, n.contract_id,
           (SELECT COUNT(*) FROM fund_blocks f WHERE f.objid = o.parent_doc_id) AS parent_matches
    FROM collection_orders o
    LEFT JOIN payer p ON p.message_id = o.message_id
    LEFT JOIN numbers n ON n.nns = p.payer_account
  ),
  routed AS (
    SELECT *, CASE WHEN parent_matches = 1 THEN 'CORRECT'
                   WHEN contract_id IS NOT NULL AND COALESCE(parent_doc_id, 0) = 0 THEN 'CREATE'
                   ELSE 'IGNORE' END AS route
    FROM resolved
  )"""

RESOLVE_PAYER_ACCOUNTS_SQL = "WITH" + _PAYER + """
SELECT request_id, payer_account, payer_currency FROM resolved
"""

RESOLVE_CONTRACTS_SQL = "WITH" + _PAYER + """
SELECT request_id, contract_id FROM resolved
"""

ROUTE_REQUESTS_SQL = "WITH" + _PAYER + """
SELECT request_id, route FROM routed
"""

CREATE_TAX_DETAILS_SQL = "WITH" + _PAYER + r""",
  t AS (
    SELECT *, NULLIF(tax_date, '') AS td,
      regexp_extract(tax_date, '^(\d{1,2})[./-](\d{1,2})[./-](\d{4})$', 1) AS dd,
      regexp_extract(tax_date, '^(\d{1,2})[./-](\d{1,2})[./-](\d{4})$', 2) AS mm,
      regexp_extract(tax_date, '^(\d{1,2})[./-](\d{1,2})[./-](\d{4})$', 3) AS yy
    FROM routed WHERE route = 'CREATE'
  ),
  p AS (
    SELECT *, CASE WHEN yy <> '' THEN TRY_CAST(yy || '-' || lpad(mm, 2, '0') || '-' || lpad(dd, 2, '0') AS DATE) END
      AS parsed
    FROM t
  )
SELECT request_id, NULLIF(status_sostav_text, '') AS status, NULLIF(payee_kpp, '') AS payee_kpp,
       NULLIF(kbk, '') AS kbk, NULLIF(okato, '') AS territory, NULLIF(tax_base, '') AS basis,
       NULLIF(tax_period, '') AS period, NULLIF(trim(tax_number_doc, ' '), '') AS doc_number,
       parsed AS doc_date, 'N' AS rekv_type, NULLIF(unique_code, '') AS bill_id, NULLIF(payer_inn, '') AS payer_inn,
       CASE WHEN td IS NULL OR parsed IS NOT NULL THEN 'OK' ELSE 'FAILED' END AS outcome
FROM p
"""

REQUEST_RESULTS_SQL = """
WITH live AS (
  SELECT uuid, MAX(objid) AS block_id FROM fund_blocks
  WHERE state IS NOT NULL AND state NOT IN ('T', 'D') GROUP BY uuid
)
SELECT o.request_id, 1 AS is_external, live.block_id AS doc_id, o.account_from_id AS account_id, 1 AS is_main
FROM collection_orders o JOIN live ON live.uuid = o.unique_code
"""

BLOCK_DETAILS_SQL = """
WITH bc AS (SELECT objid, COUNT(*) AS n FROM fund_blocks GROUP BY objid),
cc AS (SELECT objid, COUNT(*) AS n, MAX(cur) AS cur FROM contracts GROUP BY objid),
m AS (
  SELECT r.request_id, r.doc_id, f.uuid, f.dog_id, f.state, f.sum_limit, f.priority, f.reserve_number,
         cc.cur AS contract_cur, COALESCE(bc.n = 1 AND cc.n = 1, false) AS ok
  FROM order_recalls r
  LEFT JOIN bc ON bc.objid = r.doc_id
  LEFT JOIN fund_blocks f ON f.objid = r.doc_id AND bc.n = 1
  LEFT JOIN cc ON cc.objid = f.dog_id
)
SELECT request_id, doc_id, ok AS matched,
  CASE WHEN ok THEN uuid END AS uuid, CASE WHEN ok THEN dog_id END AS dog_id,
  CASE WHEN ok THEN state END AS state, CASE WHEN ok THEN sum_limit END AS sum_limit,
  CASE WHEN ok THEN priority END AS priority, CASE WHEN ok THEN reserve_number END AS reserve_number,
  CASE WHEN ok THEN contract_cur END AS contract_cur
FROM m
"""

RECALL_BLOCKS_SQL = """
WITH cc AS (SELECT objid, COUNT(*) AS n FROM contracts GROUP BY objid),
rc AS (
  SELECT r.doc_id, MAX(r.event_time) AS t
  FROM order_recalls r
  JOIN fund_blocks f ON f.objid = r.doc_id
  JOIN cc ON cc.objid = f.dog_id AND cc.n = 1
  GROUP BY r.doc_id
)
SELECT f.objid, f.dog_id, f.uuid,
       CASE WHEN rc.t IS NOT NULL THEN 'T' ELSE f.state END AS state,
       f.sum_limit,
       CASE WHEN rc.t IS NOT NULL THEN rc.t ELSE f.date_e END AS date_e,
       f.reserve_number, f.parent_id
FROM fund_blocks f LEFT JOIN rc ON rc.doc_id = f.objid
"""
