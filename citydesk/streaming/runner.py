"""Run a streaming query until all available data has been processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from citydesk.jobs.reporting import Report, reported


def process_pending_batches(
    stream_df: DataFrame,
    work_dir: str,
    process_batch: Callable[[DataFrame, int], Report],
    output_mode: str = "append",
) -> list[Report]:
    """Process pending micro-batches, resuming from ``work_dir/checkpoint``; return their reports.

    An interrupted batch is replayed on restart with the same ID and rows, so ``process_batch``
    must be idempotent. No job sets a watermark, so late rows are never dropped.
    """
    reports = []
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .foreachBatch(
            lambda batch_df, batch_id: reports.append(
                reported(process_batch(batch_df, batch_id))
            )
        )
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return reports
