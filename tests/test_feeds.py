"""Feed batches that arrive in parts or late, and outputs found by name."""

from __future__ import annotations

import datetime as dt
import glob
import itertools
import os
import shutil
import tempfile
import uuid

import pytest

from quadframe import tables
from quadframe.plans import encoded as en
from quadframe.plans import streams
from quadframe.plans import store_updates as su
from quadframe.streaming.ingest import rejected_feed_batches
from quadframe.terms import QUAD_COLUMNS, QUAD_SCHEMA

P = "http://ex.org/p"
BATCH_SCHEMA = "batch_id long, seq int, sent_at timestamp, arrived_at timestamp, " + ", ".join(f"{c} string" for c in QUAD_COLUMNS)


def quad(s: str, o: str, kind: str = "iri") -> tuple:
    return (kind, s, P, "literal", o, None, None, None)


def row(batch: int, seq: int, hour: int, q: tuple) -> tuple:
    at = dt.datetime(2024, 1, 1, hour)
    return (batch, seq, at, at, *q)


def folder(spark, dump: list[tuple]) -> str:
    d = tempfile.mkdtemp(prefix="quadframe-feed-")
    spark.createDataFrame(dump, QUAD_SCHEMA).write.parquet(os.path.join(d, "quads.parquet"))
    return d


def deliver(spark, d: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, BATCH_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(d, "quad_batches.parquet"))


# Made-up deliveries: batch 1 turns out invalid by its last row, batch 2 is good
# and shares a quad with batch 1, batch 3 only repeats the dump.
PARTS = [
    [row(1, 1, 1, quad("http://ex.org/a", "only in 1")), row(1, 2, 1, quad("http://ex.org/b", "shared"))],
    [row(1, 3, 2, quad("http://ex.org/c", "x", kind="literal")), row(2, 1, 2, quad("http://ex.org/d", "good"))],
    [row(2, 2, 3, quad("http://ex.org/b", "shared")), row(3, 1, 3, quad("http://ex.org/old", "kept"))],
]


@pytest.mark.parametrize("order", list(itertools.permutations(range(3)))[::2])
def test_split_batch_is_rejected_whole_in_any_order(spark, order):
    d = folder(spark, [quad("http://ex.org/old", "kept")])
    progress = os.path.join(d, "progress")
    for i in order:
        deliver(spark, d, PARTS[i])
        added = streams.stream_ingest_batches(spark, d, checkpoint_location=progress)
    want = {("http://ex.org/d", "good"), ("http://ex.org/b", "shared")}
    assert sorted((r.s, r.o) for r in added.collect()) == sorted(want)
    live = tables.load_quads(spark, su.live_store(spark, d))
    assert sorted((r.s, r.o) for r in live.collect()) == sorted(want | {("http://ex.org/old", "kept")})
    assert [(r.batch_id, r.rules) for r in rejected_feed_batches(spark, progress).collect()] == [(1, ["subject_kind"])]
    assert sorted((r.s, r.o) for r in su.append_validated_batches(spark, d).collect()) == sorted(want)


def test_waiting_files_are_applied_together(spark):
    d = folder(spark, [quad("http://ex.org/old", "kept")])
    progress = os.path.join(d, "progress")
    for part in PARTS:
        deliver(spark, d, part)
    added = streams.stream_ingest_batches(spark, d, checkpoint_location=progress)
    assert {(r.s, r.o) for r in added.collect()} == {("http://ex.org/d", "good"), ("http://ex.org/b", "shared")}
    assert os.listdir(os.path.join(progress, "commits")).count("0") == 1
    assert not os.path.exists(os.path.join(progress, "commits", "1"))


def test_a_rewritten_feed_file_is_read_again(spark):
    d = folder(spark, [quad("http://ex.org/old", "kept")])
    file = os.path.join(d, "quad_batches.parquet")
    for rows in (PARTS[2], PARTS[2] + [row(5, 1, 4, quad("http://ex.org/e", "in the new file"))]):
        staged = tempfile.mkdtemp(prefix="quadframe-feed-")
        spark.createDataFrame(rows, BATCH_SCHEMA).coalesce(1).write.mode("append").parquet(staged)
        shutil.copyfile(glob.glob(f"{staged}/part-*")[0], file)
        added = streams.stream_ingest_batches(spark, d, checkpoint_location=os.path.join(d, "progress"))
    assert ("http://ex.org/e", "in the new file") in {(r.s, r.o) for r in added.collect()}
    assert tables.load_quads(spark, su.live_store(spark, d)).count() == 3


def test_batches_and_removals_touch_their_own_buckets(spark):
    name = "bucket_store_" + uuid.uuid4().hex[:8]
    dump = [quad(f"http://ex.org/{i}", str(i)) for i in range(400)]
    tables.create_store_table(spark, name, spark.createDataFrame(dump, QUAD_SCHEMA), buckets=16)
    batch = spark.createDataFrame([dump[7], quad("http://ex.org/new", "x")], QUAD_SCHEMA)
    read = tables.buckets_with(spark, name, batch)
    assert "PartitionFilters: [bucket#" in read._jdf.queryExecution().toString().replace("isnotnull(", "").replace("[[", "[")
    assert 0 < read.count() < 120
    assert [r.s for r in tables.append_new(spark, name, batch).collect()] == ["http://ex.org/new"]
    tables.take_out(spark, name, batch)
    left = {(r.s, r.o) for r in tables.load_quads(spark, name).collect()}
    assert left == {(q[1], q[4]) for q in dump} - {(dump[7][1], "7")}
    tables.take_out(spark, name, spark.createDataFrame(dump, QUAD_SCHEMA))
    assert tables.load_quads(spark, name).count() == 0


def test_batches_that_arrive_later_are_encoded_with_higher_ids(spark):
    d = folder(spark, [])
    state = os.path.join(d, "state")
    deliver(spark, d, PARTS[2])
    first = {(r.dict, r.value): r.id for r in en.encode_terms_over_batches(spark, d, state).collect()}
    deliver(spark, d, [row(4, 1, 5, quad("http://ex.org/late", "shared")), row(2, 3, 6, quad("http://ex.org/b", "late part"))])
    rows = en.encode_terms_over_batches(spark, d, state).collect()
    second = {(r.dict, r.value): r.id for r in rows}
    assert len(rows) == len(second) and first.items() <= second.items()
    new = {k: v for k, v in second.items() if k not in first}
    assert set(new) == {("resource", "http://ex.org/late"), ("literal", "late part")}
    assert all(v > max(i for (name, _), i in first.items() if name == k[0]) for k, v in new.items())


def test_reports_are_found_by_name(spark):
    d = folder(spark, [quad("http://ex.org/old", "kept"), quad("http://ex.org/bad", "x", kind="literal")])
    probes = [(1, *quad("http://ex.org/old", "kept")), (2, *quad("http://ex.org/none", "x"))]
    spark.createDataFrame(probes, "probe_id long, " + ", ".join(f"{c} string" for c in QUAD_COLUMNS)).write.parquet(
        os.path.join(d, "quad_probes.parquet"))
    name = "report_" + uuid.uuid4().hex[:8]
    su.remove_quads(spark, d, name=name, absent=name + "_absent")
    assert spark.table(name).count() == 0
    assert [r.probe_id for r in spark.table(name + "_absent").collect()] == [2]
    su.compact_and_quarantine(spark, d, name=name, quarantine=name + "_bad")
    assert [r.s for r in spark.table(name).collect()] == ["http://ex.org/old"]
    assert [(r.s, r.violations) for r in spark.table(name + "_bad").collect()] == [("http://ex.org/bad", ["subject_kind"])]
