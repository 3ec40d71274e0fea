"""Apply streaming micro-batches to stored tables with exactly-once semantics."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from touchline.sources.scratch import create_scratch_folder, scratch_scope
from touchline.sources.store import TableStore
from touchline.sources.versions import write_tables

# Default to the RocksDB state store so that state can exceed executor memory. Session settings take precedence.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_foreach_batch(
    stream_df: DataFrame,
    checkpoint_dir: str,
    batch_handler: Callable[[DataFrame, str], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Call `batch_handler(batch, tag)` for each micro-batch, triggered every `interval` or by `availableNow` if unset.

    After a restart, Spark may replay the last batch, with the same rows and the same tag.
    """
    spark = stream_df.sparkSession

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # Write the batch and read it back through the job's own session, so it is computed once, has a known size, and
        # is planned with adaptive query execution, which Spark disables in the session of a stateful stream.
        with scratch_scope(spark):
            batch_handler(
                write_tables(
                    spark, create_scratch_folder(spark, "batch"), {"rows": batch}
                )["rows"],
                f"batch-{batch_id}",
            )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    for key, value in _ROCKSDB_STATE_STORE_CONF.items():
        spark.conf.set(key, spark.conf.get(key, None) or value)
    return (
        stream_df.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )


def start_batch_commits(
    stream_df: DataFrame,
    store: TableStore,
    compute_changes: Callable[[TableStore, DataFrame], Mapping[str, DataFrame]],
    interval: str | None = None,
) -> StreamingQuery:
    """Commit `compute_changes(store, batch)` for each micro-batch, skipping batches that are already committed."""

    def commit_batch(batch: DataFrame, tag: str) -> None:
        if not store.has_commit(tag):
            store.commit(tag, **compute_changes(store, batch))

    return start_foreach_batch(
        stream_df, f"{store.path}/checkpoint", commit_batch, interval
    )
