"""The streaming log equals the batch job under any split, and a replay changes nothing."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.types import BooleanType, StructField, StructType


def _norm(df, drop=()):
    return Counter(tuple(r) for r in df.drop(*drop).collect())


def _export_inputs(spark, root):
    import datetime as dt

    from ledgerflow.plans.export_jobs import export_inputs
    from ledgerflow.sources.tables import Tables

    return Tables(spark, root), lambda orders: export_inputs(spark, root, orders), dt.datetime(2026, 1, 1)


def test_committed_versions_need_their_marker(spark, workdir):
    from ledgerflow.sources import snapshots

    df = spark.range(3)
    snapshots.write_version(spark, f"{workdir}/t", 1, {"a": df})
    snapshots.write_version(spark, f"{workdir}/t", 2, {"a": df})
    # A batch that stopped before its marker stays invisible.
    df.write.parquet(f"{workdir}/t/{snapshots.version_path('', 3).lstrip('/')}/a")
    assert snapshots.committed_versions(spark, f"{workdir}/t") == [1, 2]
    assert snapshots.latest_version(spark, f"{workdir}/t") == 2
    assert snapshots.committed_versions(spark, f"{workdir}/missing") == []
