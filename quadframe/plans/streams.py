"""Streaming job: the feed table read as a stream into a saved store."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..operators.setops import new_quads
from ..session import checkpoint_dir
from ..streaming.ingest import accepted_arrivals, feed_stream, ingest_batches, ingest_missed
from .inputs import dump_rows
from .store_updates import live_store


def stream_ingest_batches(spark: SparkSession, data_dir: str, checkpoint_location: str | None = None) -> DataFrame:
    """Stream every feed batch into the data folder's live store, and return the
    quads that the feed adds to the dump. Running the job again resumes from the
    checkpoint and adds nothing twice."""
    name = live_store(spark, data_dir)
    progress = checkpoint_location or os.path.join(checkpoint_dir(spark), "quadframe-streams", name)
    feed = os.path.join(data_dir, "quad_batches.parquet")
    ingest_batches(spark, feed_stream(spark, feed), name, progress).awaitTermination()
    ingest_missed(spark, spark.read.parquet(feed), name, progress)
    return new_quads(dump_rows(spark, data_dir), accepted_arrivals(spark, progress))
