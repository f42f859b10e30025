"""Keeping a saved store up to date from a feed of statement batches, with
Structured Streaming.

A feed batch (all rows sharing a ``batch_id``) counts as a whole or not at all, but
its rows may arrive in several micro-batches, and an invalid one last. A micro-batch
takes all files that are there, since each one reads the store's buckets. Each
micro-batch is therefore logged first: its rows as arrivals, and the ids of batches
with an invalid row as rejections. Rows of batches that are not rejected are then
added to the store table, and logged as brought in by the feed. When a batch turns out
invalid later, the rows that only it brought in are taken out again, which rewrites
their buckets of the table and nothing else.

Every step can run again after a stop: rows already stored are not added twice, and
the logs are read as sets. Progress lives in the query's checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import tables
from ..operators.lookup import lookup_side
from ..operators.setops import present_in_store
from ..operators.validate import violations_column
from ..session import is_folder, work_path
from ..terms import QUAD_COLUMNS

QUADS_SCHEMA = ", ".join(f"{c} string" for c in QUAD_COLUMNS)
ARRIVALS_SCHEMA = f"batch_id long, {QUADS_SCHEMA}"
REJECTED_SCHEMA = "batch_id long, rules array<string>"


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over a Parquet feed: a folder that receives files,
    or a single file (streamed from its folder through a file-name filter)."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    folder, name = os.path.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


def _folders(state: str) -> tuple[str, str, str]:
    """The logs of arrivals, of rejections, and of rows that the feed added to the store."""
    return os.path.join(state, "arrivals"), os.path.join(state, "rejected"), os.path.join(state, "added")


def apply_micro_batch(batch: DataFrame, table: str, state: str, graph: str | None = None) -> None:
    """Log one micro-batch, add its accepted rows to the store ``table`` (all in
    ``graph`` when one is given), and take out what newly rejected batches brought in.
    The micro-batch is read several times, so it should be a written one."""
    spark = batch.sparkSession
    arrivals, rejected, added = _folders(state)
    bad = batch.select("batch_id", violations_column().alias("violations")).where(F.size("violations") > 0)
    rules = F.array_sort(F.array_distinct(F.flatten(F.collect_set("violations"))))
    found = lookup_side(bad.groupBy("batch_id").agg(rules.alias("rules")))
    found.write.mode("append").parquet(rejected)
    rows = (batch if graph is None else batch.withColumn("g", F.lit(graph))).select("batch_id", *QUAD_COLUMNS).distinct()
    rows.write.mode("append").parquet(arrivals)

    new = tables.missing_quads(spark, table, _accepted(rows, spark.read.schema(REJECTED_SCHEMA).parquet(rejected)))
    new.write.mode("append").parquet(added)
    tables.insert_quads(spark, table, new)
    if not found.isEmpty():
        _withdraw(spark, table, state, found)


def _accepted(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    return rows.join(rejected, rows.batch_id.eqNullSafe(rejected.batch_id), "left_anti").select(*QUAD_COLUMNS)


def _withdraw(spark: SparkSession, table: str, state: str, found: DataFrame) -> None:
    """Take out the rows of the batches ``found`` invalid that the feed added and no
    accepted batch holds."""
    arrivals, rejected, added = (spark.read.schema(s).parquet(f) for s, f in zip((ARRIVALS_SCHEMA, REJECTED_SCHEMA, QUADS_SCHEMA), _folders(state)))
    theirs = arrivals.join(found, arrivals.batch_id.eqNullSafe(found.batch_id), "left_semi").select(*QUAD_COLUMNS).distinct()
    brought = lookup_side(present_in_store(added, lookup_side(theirs)).distinct())
    if not brought.isEmpty():
        kept = present_in_store(_accepted(arrivals, rejected), brought)
        tables.take_out(spark, table, brought.subtract(kept))


def ingest_batches(spark: SparkSession, feed: DataFrame, table: str, checkpoint_location: str,
                   available_now: bool = True, graph: str | None = None) -> StreamingQuery:
    """Start the ingest of a feed stream into store ``table``. The logs are kept next
    to the stream's progress in ``checkpoint_location``.

    With ``available_now`` the query processes everything present and stops;
    otherwise it keeps running on a processing-time trigger."""
    state = os.path.join(checkpoint_location, "batches")
    for folder, schema in zip(_folders(state), (ARRIVALS_SCHEMA, REJECTED_SCHEMA, QUADS_SCHEMA)):
        spark.createDataFrame([], schema).write.mode("append").parquet(folder)

    def run(batch: DataFrame, epoch_id: int) -> None:
        # A stream plans without adaptive execution, so only the write is left to it.
        path = work_path(spark, "micro_batch")
        batch.write.parquet(path)
        apply_micro_batch(spark.read.schema(batch.schema).parquet(path), table, state, graph)

    writer = feed.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingest_missed(spark: SparkSession, feed: DataFrame, table: str, checkpoint_location: str) -> None:
    """Apply the rows of a feed, read as a table, that its stream has not seen.

    A file stream remembers names, so it never reads a file again that was replaced
    under the same name."""
    state = os.path.join(checkpoint_location, "batches")
    columns = ["batch_id", *QUAD_COLUMNS]
    missed = lookup_side(feed.select(*columns).subtract(spark.read.schema(ARRIVALS_SCHEMA).parquet(_folders(state)[0])))
    if not missed.isEmpty():
        apply_micro_batch(missed, table, state)


def accepted_arrivals(spark: SparkSession, checkpoint_location: str) -> DataFrame:
    """Distinct quads of the batches that arrived without an invalid row."""
    arrivals = spark.read.schema(ARRIVALS_SCHEMA).parquet(_folders(os.path.join(checkpoint_location, "batches"))[0])
    return _accepted(arrivals, rejected_feed_batches(spark, checkpoint_location)).distinct()


def rejected_feed_batches(spark: SparkSession, checkpoint_location: str) -> DataFrame:
    """Rejected batch ids with the rules broken."""
    rejected = _folders(os.path.join(checkpoint_location, "batches"))[1]
    return spark.read.schema(REJECTED_SCHEMA).parquet(rejected).groupBy("batch_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("rules")))).alias("rules")
    )
