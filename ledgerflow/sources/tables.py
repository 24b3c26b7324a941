"""Declared schemas of the input tables and a typed reader over a folder of Parquet files.

Every table is read with an explicit ``StructType`` so a file whose columns drift
fails loudly instead of changing types silently, and so Spark never samples data
to infer a schema. Reads are lazy: column pruning and filter pushdown reach the
Parquet scan through Catalyst.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.sources.snapshots import path_exists

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(18, 8)
TS = T.TimestampNTZType()
S = T.StringType()
L = T.LongType()
INT = T.IntegerType()
D = T.DateType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "contracts": _schema(("objid", L), ("s", S), ("cur", S)),
    "account_numbers": _schema(("nns", S), ("s", S), ("enddat", D)),
    "fund_blocks": _schema(
        ("objid", L), ("dog_id", L), ("uuid", S), ("state", S), ("sum_limit", MONEY), ("cur", S),
        ("date_b", TS), ("date_e", TS), ("prc_add", INT), ("initiator", S), ("reason", S),
        ("block_type", S), ("resolution", S), ("date_r", D), ("comments", S), ("position", INT),
        ("priority", L), ("reserve_number", S), ("parent_id", L), ("rekv", S), ("rekv_nal", S),
    ),
    "block_movements": _schema(("block_id", L), ("kind", S), ("amount", MONEY), ("posted_at", TS), ("uno", S)),
    "status_requests": _schema(
        ("batch_id", L), ("doc_id", L), ("doc_rest", MONEY), ("doc_qty", MONEY),
        ("confirmed", INT), ("code_part_plat", INT),
    ),
    "collection_orders": _schema(
        ("request_id", L), ("event_time", TS), ("message_id", L), ("account_from_id", L),
        ("qty_to_pay", MONEY), ("parent_doc_id", L), ("date_oper", D), ("op_code", L),
        ("status_sostav_text", S), ("kbk", S), ("okato", S), ("doc_number", S), ("doc_date", D),
        ("comming_date", D), ("purpose", S), ("tax_base", S), ("tax_number_doc", S),
        ("tax_period", S), ("tax_date", S), ("tax_type", S), ("unique_code", S),
        ("payer_bank_bic", S), ("payer_name", S), ("payer_inn", S), ("payer_kpp", S),
        ("payee_bank_bic", S), ("payee_bank_account", S), ("payee_name", S), ("payee_inn", S),
        ("payee_kpp", S), ("payee_account", S), ("priority_for_pay", L), ("batch_id", L),
        ("payment_condition", S),
    ),
    "message_lines": _schema(("message_id", L), ("line_no", INT), ("tag", S), ("text_line", S)),
    "order_recalls": _schema(("request_id", L), ("event_time", TS), ("message_id", L), ("doc_id", L), ("qty", MONEY)),
    "payment_orders": _schema(
        ("id", L), ("num", S), ("status", S), ("note", S), ("grp", S), ("filial", S),
        ("fin_op_id", INT), ("fin_op_code", INT), ("created", TS), ("od", D), ("vltr", D), ("tex", S),
        ("cash_sym", S), ("pyr_ls", S), ("pyr_cur", S), ("pyr_amount", MONEY), ("pyr_bik", S),
        ("pyr_np_fio", S), ("pyr_np_idn", S), ("pyr_np_ls", S), ("rcp_ls", S), ("rcp_cur", S),
        ("rcp_amount", MONEY), ("rcp_bik", S), ("rcp_name", S), ("rcp_idn", S), ("rcp_bank", S),
        ("rate", RATE), ("nrate", RATE),
    ),
    "order_ops": _schema(("order_id", L), ("uno", S), ("uno2", S)),
    "fx_links": _schema(("dt_uno", S), ("marg_uno", S)),
    "tax_details": _schema(
        ("uno", S), ("status_id", S), ("kpp_pol", S), ("kpp_pl", S), ("kbk_id", L), ("region_code", S),
        ("base_id", S), ("period_str", S), ("doc_num", S), ("doc_period_date", D), ("rekv_type", S),
        ("type_id", S), ("supplier_bill_id", S), ("inn_pl", S),
    ),
    "postings": _schema(
        ("uno", S), ("income_type_code", S), ("k_o", S), ("doc_group", S), ("cash_sym_id", L),
        ("s_dt", S), ("s_kt", S), ("cur", S), ("account", S), ("kpp", S), ("ocheredn", S), ("ks", S),
        ("replacement", S), ("acquiring_text", S), ("fee", MONEY), ("external_fee", MONEY),
    ),
    "block_docs": _schema(("uno", S), ("oper_type", S), ("block_id", L)),
    "lookups": _schema(
        ("list", S), ("id", L), ("key1", S), ("key2", S), ("key3", S),
        ("value1", S), ("value2", S), ("value3", S), ("value4", S), ("value5", S),
    ),
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Typed read of ``<root>/<name>.parquet`` (a file or a folder of part files)."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


# Columns of each list in the common lookup table.
LOOKUP_LISTS: dict[str, dict[str, str]] = {
    "branches": {"filial": "key1", "name": "value1", "corr_account": "value2"},
    "calendar": {"dcomp": "try_cast(key1 AS date)", "dreal": "try_cast(value1 AS date)"},
    "dictionary": {"id": "id", "ntype": "key1", "name": "value1"},
    "op_kinds": {"debit_class": "key1", "credit_class": "key2", "kind": "value1"},
    "banks": {"bic": "key1", "name": "value1", "city": "value2"},
    "ledger_classes": {"bs": "key1", "cur": "key2", "filial": "key3", "ps": "value1"},
    "accounts": {"s": "key1", "cur": "key2", "bs": "value1", "filial": "value2", "ext_cons_acc": "value3"},
    "fx_settings": {"cur": "key1", "branch_key": "key2", "name": "key3", "s": "value1"},
    "party_names": {"raw_name": "key1", "normalised_name": "value1"},
    "parties": {
        "account": "key1", "tag1": "value1", "tag2": "value2", "tag3": "value3", "address": "value4", "identity_doc": "value5",
    },
    "daily_accounts": {"account": "key1"},
}


def lookup_list(lookups: DataFrame, name: str) -> DataFrame:
    """One list of the common lookup table under its own column names, repeated rows once."""
    columns = [f"{source} AS {column}" for column, source in LOOKUP_LISTS[name].items()]
    return lookups.where(F.col("list") == name).selectExpr(*columns).distinct()


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty DataFrame with the table's declared schema."""
    return spark.createDataFrame([], SCHEMAS[name])


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    """Whether ``<root>/<name>.parquet`` exists, asked of the cluster's Hadoop file system
    (so any scheme the cluster reads, such as hdfs:// or s3a://, works)."""
    return path_exists(spark, f"{root.rstrip('/')}/{name}.parquet")


@dataclass
class Tables:
    """Lazy access to the tables of one folder; ``optional`` gives None for a missing lookup."""

    spark: SparkSession
    root: str
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def optional(self, name: str) -> DataFrame | None:
        if name in self._cache:
            return self._cache[name]
        if not table_exists(self.spark, self.root, name):
            return None
        return getattr(self, name)

    def override(self, name: str, df: DataFrame) -> None:
        """Replace a table by a DataFrame built elsewhere (a derived lookup, a new snapshot)."""
        self._cache[name] = df


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def blanks_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn empty strings into NULL in the given (default: all) string columns, in one projection."""
    cols = set(columns if columns is not None else string_columns(df))
    return df.select(
        *[
            (F.when(F.col(c) == F.lit(""), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c) if c in cols else F.col(c))
            for c in df.columns
        ]
    )
