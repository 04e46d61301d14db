"""Stream sources, checkpoints and the upserting result-table sink."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.sources.exports import export_path
from ledgerlens.sources.tables import latest_table, replace_table, table_dir

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def checkpoint_location(spark: SparkSession, data_dir: str, name: str) -> str:
    """Stream progress for result table ``name``, kept beside the table itself.

    Progress and result must stay together: a checkpoint that says a file
    was processed is only right if the table holding that file's effect is
    the one being read.
    """
    return f"{table_dir(spark, name, data_dir)}/_progress"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def read_export_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: T.StructType,
    *,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Export ``name`` as a stream of new files.

    The export may be a folder of Parquet files (each new file is new data)
    or a single file, which is then picked out of ``data_dir`` by name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = export_path(data_dir, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[-1]).parquet(data_dir)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, spilled beyond memory) unless set."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def upsert_by_keys(current: DataFrame | None, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``current`` with the rows of ``updates`` replacing those with equal keys (nulls equal)."""
    if current is None:
        return updates
    cond = None
    renamed = updates.select(*[F.col(k).alias(f"_u_{k}") for k in keys])
    for k in keys:
        part = F.col(k).eqNullSafe(F.col(f"_u_{k}"))
        cond = part if cond is None else cond & part
    kept = current.join(renamed, cond, "left_anti")
    return kept.unionByName(updates.select(*current.columns))


def upsert_sink(
    data_dir: str, table: str, keys: Sequence[str], finish: Callable[[DataFrame], DataFrame] | None = None
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function merging each batch's rows into table ``table``.

    ``finish`` turns the batch (changed aggregate rows) into result rows.
    The merge writes a new version of the table, so a batch replayed after a
    failure rewrites the same values.
    """
    written: list[str] = []

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = finish(batch) if finish else batch
        current = latest_table(spark, table, scope=data_dir)
        replace_table(upsert_by_keys(current, rows, keys), table, written, scope=data_dir)

    return sink


def run_to_completion(stream: DataFrame, sink, checkpoint: str, *, output_mode: str = "update") -> None:
    """Process everything available now, in as many micro-batches as needed, then stop.

    Each batch is kept while the sink works, so that its stateful steps run once
    however often the sink reads it.
    """

    def kept(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            sink(batch, batch_id)
        finally:
            batch.unpersist()

    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(kept)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def result_table(spark: SparkSession, data_dir: str, table: str, empty_schema: T.StructType | str) -> DataFrame:
    """The written result table, or an empty one when no batch has produced rows."""
    out = latest_table(spark, table, scope=data_dir)
    if out is None:
        return spark.createDataFrame([], empty_schema)
    return out
