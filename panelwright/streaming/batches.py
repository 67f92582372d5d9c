"""Helpers for reading file streams and starting micro-batch queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from panelwright.session import configure_session, set_defaults
from panelwright.sources.landing import landed_path
from panelwright.sources.warehouse import Warehouse

DEFAULT_FILES_PER_BATCH = 1000

# State never expires, so keep it on disk rather than on the heap, and checkpoint only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that arrive in a directory."""
    return (
        configure_session(spark)
        .readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def read_text_stream(
    spark: SparkSession, folder: str, files_per_batch: int = DEFAULT_FILES_PER_BATCH
) -> DataFrame:
    """Stream the small text files that arrive in a directory, reading each as a single row with ``line_no`` 1."""
    files = (
        configure_session(spark)
        .readStream.option("maxFilesPerTrigger", files_per_batch)
        .text(folder, wholetext=True)
    )
    path = landed_path(F.col("_metadata.file_path"))
    return files.select(
        path.alias("file_path"), F.lit(1).alias("line_no"), F.col("value").alias("line")
    )


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    checkpoint_name: str,
    process_batch: Callable[[DataFrame, int], None],
    *,
    mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query, triggered at interval ``every`` (e.g. ``"5 minutes"``) or else ``availableNow``.

    ``STATE_SETTINGS`` apply unless the session overrides them. The state store has one partition per core
    unless ``spark.sql.shuffle.partitions`` is set when the query first starts.
    """
    spark = stream_df.sparkSession
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(mode)
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    writer = writer.option(
        "checkpointLocation", warehouse.path("checkpoints", checkpoint_name)
    )
    num_cores = str(spark.sparkContext.defaultParallelism)
    temporary_conf_keys = set_defaults(
        spark, {**STATE_SETTINGS, "spark.sql.shuffle.partitions": num_cores}
    )
    try:
        return writer.start()
    finally:
        for key in temporary_conf_keys:
            spark.conf.unset(key)


def start_update_stream(
    aggregated_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    write_batch: Callable[[DataFrame, int], None],
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch's updated groups to ``write_batch``, which must write ``table`` under the batch ID."""

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        if str(batch_id) in warehouse.batches(table):
            # The batch is already committed, but Spark must recompute it to restore the state store.
            updates_df.write.format("noop").mode("append").save()
        else:
            write_batch(updates_df, batch_id)

    return start(
        aggregated_df, warehouse, table, process_batch, mode="update", every=every
    )
