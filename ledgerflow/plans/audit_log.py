"""The audit log of collection steps, kept current from run to run.

A run adds its steps and updates a small table with the last attempt of every repeated
step. The log is the steps of all runs read with the last of these tables, so an attempt
also settles the rows of earlier runs, and no run reads or rewrites them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.blocks import audit as A
from ledgerflow.operators.blocks import lifecycle as L
from ledgerflow.plans.collection import correction_outcomes, create_outcomes
from ledgerflow.session import ensure_checkpoint_dir
from ledgerflow.sources.snapshots import committed_versions, latest_version, version_path, write_version

KEY = ["uuid", "dogid", "type_oper"]
STEPS = "request_id long, type_oper string, event_date timestamp_ntz, dogid long, uuid string, own_status string, month date"
DECISIONS = "uuid string, dogid long, type_oper string, decision struct<event_date: timestamp_ntz, request_id: long, status: string>"


def audit_steps(
    orders: DataFrame, recalls: DataFrame, lines: DataFrame, account_numbers: DataFrame, contracts: DataFrame, blocks: DataFrame, movements: DataFrame
) -> DataFrame:
    """Every step that the orders and recalls take, with its own outcome: SUCCESS or ERROR."""
    ensure_checkpoint_dir(orders.sparkSession)
    ctx = L.order_context(orders, lines, account_numbers, contracts, blocks).checkpoint()
    details = L.block_details(recalls, blocks, contracts)
    recalled = details.select("request_id", F.lit(A.RECALL).alias("type_oper"), F.when(F.col("matched"), "SUCCESS").otherwise("ERROR").alias("status"))
    outcomes = create_outcomes(ctx, L.create_tax_details(ctx)).unionByName(correction_outcomes(L.correct_blocks(ctx, blocks, movements, contracts, 1)))
    outcomes = outcomes.select("request_id", "type_oper", "status").unionByName(recalled).withColumnRenamed("status", "own_status")
    steps = A.audit_events(ctx, blocks, details).drop("status", "text").join(outcomes, ["request_id", "type_oper"])
    return steps.withColumn("month", F.trunc("event_date", "month"))


def _repeatable():
    """Create steps of a known uid and contract are attempts at one thing; all others stand alone."""
    return F.col("type_oper").isin(*A.CREATE_STEPS) & (F.coalesce("uuid", F.lit("")) != "") & F.col("dogid").isNotNull()


def _written(spark: SparkSession, root: str) -> DataFrame:
    """The steps of all committed runs, stored by month."""
    paths = [f"{root}/steps/run={version}" for version in committed_versions(spark, root)]
    return spark.read.schema(STEPS).option("basePath", f"{root}/steps").parquet(*paths).drop("run") if paths else spark.createDataFrame([], STEPS)


def _decisions(spark: SparkSession, root: str) -> DataFrame:
    version = latest_version(spark, root)
    return spark.createDataFrame([], DECISIONS) if version is None else spark.read.schema(DECISIONS).parquet(f"{version_path(root, version)}/decisions")


def add_steps(root: str, steps: DataFrame) -> None:
    """Commit a run with ``steps``; those that an earlier run has committed are left out.

    Any split of the steps into runs, in any order, gives the same log.
    """
    spark = steps.sparkSession
    months = [row.month for row in steps.select("month").distinct().collect()]  # a row per calendar month
    known = _written(spark, root).where(F.col("month").isin(months)).select("request_id", "type_oper")
    new = steps.join(known, ["request_id", "type_oper"], "left_anti").checkpoint()
    if new.isEmpty():
        return
    attempts = new.where(_repeatable()).select(*KEY, F.struct("event_date", "request_id", F.col("own_status").alias("status")).alias("decision"))
    decisions = _decisions(spark, root).unionByName(attempts).groupBy(*KEY).agg(F.max("decision").alias("decision"))
    version = (latest_version(spark, root) or 0) + 1
    new.write.mode("overwrite").partitionBy("month").parquet(f"{root}/steps/run={version}")
    write_version(spark, root, version, {"decisions": decisions})  # with its marker, the run's steps count too


def audit_log(spark: SparkSession, root: str) -> DataFrame:
    """Every step with the status of its last attempt so far and the request that decided it."""
    steps = _written(spark, root).withColumn("repeatable", _repeatable())
    decided = _decisions(spark, root).withColumn("repeatable", F.lit(True))
    return steps.join(decided, [*KEY, "repeatable"], "left").select(
        "request_id", "type_oper", "event_date", F.coalesce("decision.status", "own_status").alias("status"),
        F.coalesce("decision.request_id", "request_id").alias("decided_by"),
    )
