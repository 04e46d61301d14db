"""Result tables written by the jobs.

A job writes its result as Parquet under the output root and hands back a
DataFrame that reads the written files, which also cuts the lineage of the
plan that produced it.  Each write goes to a fresh version folder
``<root>/<name>/v<sortable stamp>``; readers take the newest complete
version.  Replacing a table therefore never overwrites files that a running
query may still be reading, and an interrupted write leaves the previous
version in place.

The output root is the session setting ``ledgerlens.output.dir`` when given,
otherwise ``ledgerlens-<library version>`` under the cluster's
``spark.checkpoint.dir`` (a shared folder every executor can reach).  Keying
the default folder by version keeps results, stream progress and the base
tables of incremental jobs from being mixed across library versions.
"""

from __future__ import annotations

import hashlib
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import __version__

OUTPUT_DIR_SETTING = "ledgerlens.output.dir"


def _setting(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = _setting(spark, "spark.checkpoint.dir") or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; set it (or "
            f"{OUTPUT_DIR_SETTING}) to a folder shared by the cluster"
        )
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder under which result tables are written."""
    explicit = _setting(spark, OUTPUT_DIR_SETTING)
    if explicit:
        return explicit.rstrip("/")
    return f"{checkpoint_root(spark)}/ledgerlens-{__version__}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def _versions(spark: SparkSession, table_dir: str) -> list[str]:
    fs, jpath = _fs(spark, table_dir)
    if not fs.exists(jpath):
        return []
    names = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v"):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                names.append(name)
    return sorted(names)


def dataset_scope(data_dir: str) -> str:
    """Folder name that keeps tables derived from different export folders apart."""
    base = re.sub(r"[^A-Za-z0-9._-]+", "_", data_dir.rstrip("/").rsplit("/", 1)[-1]) or "data"
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:10]
    return f"{base}-{digest}"


def table_dir(spark: SparkSession, name: str, scope: str | None = None) -> str:
    prefix = f"{output_root(spark)}/{dataset_scope(scope)}" if scope else output_root(spark)
    return f"{prefix}/{name}"


def latest_table_path(spark: SparkSession, name: str, scope: str | None = None) -> str | None:
    """Path of the newest complete version of table ``name``, or ``None``."""
    folder = table_dir(spark, name, scope)
    versions = _versions(spark, folder)
    return f"{folder}/{versions[-1]}" if versions else None


def latest_table(spark: SparkSession, name: str, scope: str | None = None) -> DataFrame | None:
    """The newest complete version of table ``name``, or ``None`` if never written."""
    path = latest_table_path(spark, name, scope)
    return spark.read.parquet(path) if path else None


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the shared checkpoint folder, cutting its lineage.

    Used where a result feeds several later actions, so the plan behind it
    runs once and a lost executor does not force a recomputation from the
    exports.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_table(
    df: DataFrame, name: str, *, scope: str | None = None, partition_by: list[str] | None = None
) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` and return it read back.

    ``scope`` is the export folder the table derives from, so tables built
    from different exports never mix.
    """
    spark = df.sparkSession
    path = f"{table_dir(spark, name, scope)}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def replace_table(df: DataFrame, name: str, written: list[str], *, scope: str | None = None) -> None:
    """Write a new version of table ``name`` and forget older ones of the same run.

    ``written`` lists the versions that this run wrote.  The newest two stay, as
    the last write may still be reading the one before; versions of other runs
    are never touched.
    """
    spark = df.sparkSession
    write_table(df, name, scope=scope)
    written.append(latest_table_path(spark, name, scope))
    while len(written) > 2:
        fs, path = _fs(spark, written.pop(0))
        fs.delete(path, True)
