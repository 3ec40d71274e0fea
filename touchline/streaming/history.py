"""Incrementally update the match history from a stream of changes."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from touchline.plans.history import StoredHistory
from touchline.streaming.runner import start_foreach_batch


def start_history_updates(
    updates_df: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch into the `StoredHistory`. The merge is idempotent, so retries are safe."""
    history = StoredHistory(updates_df.sparkSession, output_dir)
    return start_foreach_batch(
        updates_df,
        f"{output_dir}/history/checkpoint",
        lambda batch, _: history.merge(batch),
        interval,
    )
