"""Structured Streaming load of delivered files as they arrive.

A landing folder receives each delivery's lines under ``order_lines/`` and its
manifest row under ``deliveries/``, in any order.  Both are read as streams, and
every micro-batch is appended to the store of :mod:`salesmart.plans.incremental`
as one run: only what arrived is cleaned and written.  The store works out at
read time which deliveries are current, so a re-delivery replaces the lines of
its file name, and late lines change the status of a delivery already known.

Exactly once: each stream's checkpoint records which files a batch read, and the
store's commit log records the batch id, so a batch replayed after a failure is
skipped and a restart resumes after the last committed batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..plans import incremental
from ..schema import LANDED_SCHEMA


def _append(root: str, source: str):
    """``foreachBatch`` handler that appends each micro-batch of ``source`` to the store."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            rows = {"arrived" if source == "deliveries" else "order_lines": batch}
            incremental.append_run(batch.sparkSession, root, source=source, batch_id=batch_id, **rows)

    return handle


def run_delivery_stream(
    spark: SparkSession, landing_dir: str, state_root: str, checkpoint_dir: str, files_per_trigger: int = 1000
) -> None:
    """Load everything that has landed so far, then stop: lines first, so that known deliveries are complete."""
    for source, schema in (("order_lines", LANDED_SCHEMA), ("deliveries", incremental.TABLES["deliveries"])):
        arriving = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
        query = (
            arriving.parquet(os.path.join(landing_dir, source))
            .writeStream.foreachBatch(_append(state_root, source))
            .option("checkpointLocation", os.path.join(checkpoint_dir, source))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
