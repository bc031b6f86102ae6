"""Start streaming queries that write micro-batches to a store with ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.session import materialize, scratch_scope
from tickloom.sources.store import Store


def start_stream(
    store: Store,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    trigger_interval: str | None = None,
    output_mode: str = "append",
    condense: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> StreamingQuery:
    """Start the stream called ``name``, or resume it from its checkpoint in the store.

    With a ``trigger_interval``, such as "1 hour", the query runs until stopped; otherwise it stops
    after processing the available input. Each batch is transformed by ``condense``, materialized
    and passed to ``write_batch`` with its batch ID. ``write_batch`` must be idempotent, as the last
    batch may be replayed after a restart.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            # Use the store's session, as adaptive query execution is disabled in the stream's.
            write_batch(materialize(condense(batch), store.spark), batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", store.checkpoint_path(name))
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )
