"""Run a streaming query with foreachBatch, checkpointing under its output directory."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from candlemill.sources.folders import brief_scratch


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a file stream.

    Without an ``interval``, the query processes all available files and terminates. With one, such
    as ``"1 minute"``, it polls for new files until it is stopped.
    """

    files_per_batch: int = 10_000
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def run_stream(
    stream_df: DataFrame,
    output_dir: str,
    config: TriggerConfig,
    handler: Callable[[DataFrame, int], None],
) -> None:
    """Run the streaming query, calling ``handler`` with each micro-batch and its batch ID.

    On restart, Spark replays the uncommitted batch with the same rows and ID, so ``handler`` must
    be idempotent, even after a partial run. Its scratch tables are cleaned up after each batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with brief_scratch(batch_df.sparkSession):
            handler(batch_df, batch_id)

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    query = writer.option("checkpointLocation", f"{output_dir}/checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
