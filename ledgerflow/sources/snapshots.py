"""Versioned table snapshots: Parquet has no UPDATE, so every change writes a new version.

A batch writes all of its tables under ``<root>/v=<version>/<table>`` and then an empty
``_COMMITTED`` marker; readers only trust versions with the marker, so a batch that
dies half-way leaves nothing visible and can simply be rerun. The same layout serves
as the state of the streaming jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str) -> None:
    fs, p = file_system(spark, path)
    fs.create(p, True).close()


def committed_dirs(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Folders under ``root`` whose names match ``pattern`` and that carry the commit
    marker, sorted by name. One glob listing, not one existence check per folder, so
    it stays cheap on object stores as the folders accumulate."""
    base = root.rstrip("/")
    fs, p = file_system(spark, f"{base}/{pattern}/{MARKER}")
    found = fs.globStatus(p)
    if found is None:
        return []
    return sorted(f"{base}/{s.getPath().getParent().getName()}" for s in found)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:012d}"


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(d.rsplit("/v=", 1)[1]) for d in committed_dirs(spark, root, "v=*"))


def latest_version(spark: SparkSession, root: str) -> int | None:
    v = committed_versions(spark, root)
    return v[-1] if v else None


def write_version(spark: SparkSession, root: str, version: int, tables: dict[str, DataFrame]) -> str:
    """Write every table of one batch under a new version folder, then the commit marker.

    A version that already carries its marker is left as it is (a replayed batch).
    """
    base = version_path(root, version)
    if path_exists(spark, f"{base}/{MARKER}"):
        return base
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{base}/{name}")
    touch(spark, f"{base}/{MARKER}")
    return base


def read_version(spark: SparkSession, root: str, version: int, name: str) -> DataFrame:
    return spark.read.parquet(f"{version_path(root, version)}/{name}")


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to ``path`` and read it back: a cut in the lineage that costs one pass."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
