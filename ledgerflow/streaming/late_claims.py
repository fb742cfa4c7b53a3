"""Continuous ingestion of late claim facts with Structured Streaming.

Late facts are read as a file stream and every micro-batch is handed to ``foreachBatch``,
which applies each booking date it contains, oldest first, exactly like the batch job.
There is deliberately no watermark: a watermark would discard the very facts that arrive
late, and those must be booked.

Exactly-once comes from two records that survive restarts: the stream's checkpoint (which
files were consumed) and the pipeline's commit log (which batches were applied). A batch
is committed only after its journals, balances and log are written; if the query dies
after a commit but before its checkpoint, the replayed micro-batch finds the batch
committed and posts nothing.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql import functions as F

from ledgerflow.operators.late import delivery_day
from ledgerflow.plans.pipeline import Pipeline
from ledgerflow.schemas import RAW_SCHEMAS


def apply_micro_batch(p: Pipeline, batch: DataFrame) -> int:
    """Applies every booking date in a micro-batch, oldest first; returns batches applied.

    The micro-batch is written once per booking date by the batch job itself (its raw
    landing), so it is not cached here. Only the distinct booking dates, one row per
    batch, come back to the driver. Facts without a delivery date go to quarantine.
    """
    booking = delivery_day()
    found = [r[0] for r in batch.select(booking.alias("d")).distinct().orderBy("d").collect()]
    dates: list[date] = [d for d in found if d is not None]
    if None in found:
        p.quarantine_undated(batch)
    applied = 0
    for d in dates:
        rows = batch.filter(booking == F.lit(d))
        applied += int(p.apply_late_batch(d, rows))
    return applied


def start_late_claim_stream(p: Pipeline, source: str, checkpoint: str | None = None,
                            available_now: bool = True):
    """Starts the stream over a landing folder of late claim facts (one subfolder per
    ``source_system``, new files arriving over time)."""
    p.ledger()
    checkpoint = checkpoint or p.store.path(f"{p.late_root}/_stream_checkpoint")
    schema = RAW_SCHEMAS["late_claim"]
    # Landed folders carry source_system as a partition column, typed here as text.
    landed = StructType([f for f in schema.fields if f.name != "source_system"]
                        + [StructField("source_system", StringType(), True)])
    # No per-trigger file limit: every file available at a trigger is one micro-batch, so a
    # booking date spread over several files is applied whole, in date order.
    stream = (p.spark.readStream.schema(landed).parquet(source)
              .select(*schema.fieldNames(), F.col("_metadata.file_path").alias("_source_file")))
    writer = (stream.writeStream.foreachBatch(lambda df, _epoch: apply_micro_batch(p, df))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="1 minute")
    return writer.start()


def run_late_claim_stream(p: Pipeline, source: str, checkpoint: str | None = None) -> None:
    """Processes everything available in ``source`` and returns when it is applied."""
    query = start_late_claim_stream(p, source, checkpoint, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
