"""Exactly-once streaming writes to stored tables.

Each job stores its checkpoint in its output directory. By default a job processes all available
data and stops; pass a trigger interval such as `"1 minute"` as `every` to keep it running.
Restarting a job with the same directory resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbside.sources.scratch import scratch_scope
from kerbside.sources.store import TableStore

COMPACT_EVERY = 16


def create_stream_writer(
    stream: DataFrame, output_dir: str, job_name: str, every: str | None
) -> DataStreamWriter:
    """Create a stream writer with the job's checkpoint location and trigger."""
    writer = stream.writeStream.option(
        "checkpointLocation", f"{output_dir}/_checkpoints/{job_name}"
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def stream_into_store(
    stream: DataFrame,
    output_dir: str,
    job_name: str,
    apply_batch: Callable[[TableStore, DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Apply each micro-batch idempotently to the store in `output_dir`.

    The batch ID is committed together with the batch's writes. When Spark replays the last batch
    after a crash, the ID shows whether it was already applied. A new checkpoint is rejected
    because its batch IDs would restart from 0.
    """
    last_batch_key = f"last_batch_of_{job_name}"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        store = TableStore(batch.sparkSession, output_dir)
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        last_query_id, last_batch_id = store.notes.get(last_batch_key, (query_id, -1))
        if query_id != last_query_id:
            raise RuntimeError(
                f"{output_dir} has lost the checkpoint of {job_name}; use a new folder"
            )
        if batch_id > last_batch_id:
            with scratch_scope(store.spark):
                apply_batch(store, batch)
            _compact_when_due(store, batch_id + 1)
            store.commit(**{last_batch_key: (query_id, batch_id)})
        else:
            # A stateful query rebuilds its state only if the replayed batch is consumed.
            batch.write.format("noop").mode("append").save()

    writer = create_stream_writer(stream, output_dir, job_name, every)
    return writer.outputMode("update").foreachBatch(process_batch).start()


def _compact_when_due(store: TableStore, n_batches: int) -> None:
    """Compact the last 16 batches every 16th batch, the last 256 every 256th, and so on.

    Tiered compaction keeps directory counts and write amplification low in long-running streams.
    """
    n_dirs = 1
    while n_batches % COMPACT_EVERY == 0:
        n_batches //= COMPACT_EVERY
        n_dirs += COMPACT_EVERY - 1
    if n_dirs > 1:
        for table_name in store.names():
            store.compact(table_name, newest=n_dirs)
