"""Large tables are shared out among tasks and files, whatever their rows look like."""

from __future__ import annotations

import glob
import os
import tempfile
import uuid

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from quadframe import tables
from quadframe.operators import encoding as enc
from quadframe.operators import setops
from quadframe.operators.lookup import lookup_side
from quadframe.operators.validate import store_of
from quadframe.session import checkpoint_dir
from quadframe.sinks.documents import read_documents, write_documents
from quadframe.terms import QUAD_SCHEMA


def quads(spark, n: int, text):
    """``n`` made-up statements, each with its own subject and a text."""
    none = F.lit(None).cast("string")
    return spark.range(n).select(
        F.lit("iri").alias("s_kind"), F.format_string("http://ex.org/%07d", "id").alias("s"), F.lit("http://ex.org/p").alias("p"),
        F.lit("literal").alias("o_kind"), text.alias("o"), none.alias("o_lang"), none.alias("o_dt"), none.alias("g"))


def long_text():
    """A kilobyte that does not compress much."""
    return F.concat(*[F.sha2(F.concat(F.col("id").cast("string"), F.lit(f"-{i}")), 256) for i in range(16)])


def test_many_new_rows_of_a_bucket_are_several_files(spark):
    name = "one_bucket_" + uuid.uuid4().hex[:8]
    tables.create_store_table(spark, name, spark.createDataFrame([], QUAD_SCHEMA), buckets=1)
    tables.insert_quads(spark, name, quads(spark, 20_000, long_text()))
    assert spark.table(name).select(F.input_file_name()).distinct().count() > 3
    assert tables.load_quads(spark, name).distinct().count() == 20_000


def test_written_tables_have_small_row_groups(spark):
    written = lookup_side(spark.range(0, 6_000_000, 1, 1).select(F.xxhash64("id").alias("v")))
    (file,) = written.inputFiles()
    assert pq.ParquetFile(file.removeprefix("file:").replace("///", "/")).metadata.num_row_groups > 1


def test_a_task_reads_a_small_piece_of_a_file(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "t")
    spark.range(0, 6_000_000, 1, 1).select(F.xxhash64("id").alias("v")).write.parquet(path)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        assert spark.read.parquet(path).rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_pieces_of_a_file_stay_below_ten_megabytes(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "t")
    spark.range(0, 6_000_000, 1, 1).select(F.xxhash64("id").alias("v")).write.parquet(path)
    size = sum(os.path.getsize(f) for f in glob.glob(f"{path}/*.parquet"))
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        assert spark.read.parquet(path).rdd.getNumPartitions() > size / 10_000_000
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_repeats_are_dropped_after_rows_are_dealt_out(spark):
    rows = quads(spark, 100, F.lit("x"))
    for once in (setops.add_quads(rows, rows), store_of(rows.union(rows), whole=True), tables.quarantine_split(rows.union(rows))[0]):
        plan = once._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")
        assert once.count() == 100


def test_rows_of_a_saved_store_are_shuffled_once(spark):
    rows = quads(spark, 100, F.lit("x"))
    saved = setops.add_to_graph(rows, rows, "http://ex.org/g").orderBy(*tables.SORT_KEY)
    assert saved._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert saved.count() == 200


def test_tasks_get_no_more_rows_as_a_store_grows(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "t")
    quads(spark, 80_000, long_text()).write.parquet(path)
    size = sum(os.path.getsize(f) for f in glob.glob(f"{path}/*.parquet"))
    once = store_of(spark.read.parquet(path), whole=True)
    per_task = once.groupBy(F.spark_partition_id()).count().collect()
    assert len(per_task) >= size // (2 << 20) > 8
    assert sum(r["count"] for r in per_task) == 80_000 and max(r["count"] for r in per_task) < 8_000


def test_a_new_store_shuffles_its_dump_once(spark):
    dump = quads(spark, 100, F.lit("x"))
    rows = tables._store_rows(dump.union(dump), 3)
    assert rows._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert rows.count() == 100


def test_removals_of_any_number_shuffle_the_store_once(spark):
    store, gone = quads(spark, 100, F.lit("x")), quads(spark, 150, F.lit("x")).where("s > 'http://ex.org/0000089'")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        marked = setops.remove_quads(store.union(store), gone, marked=True)
        assert marked._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
        assert {r["removed"]: r["count"] for r in marked.groupBy("removed").count().collect()} == {False: 90, True: 10}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_new_rows_are_written_once_before_they_are_looked_up(spark):
    name = "looked_up_" + uuid.uuid4().hex[:8]
    tables.create_store_table(spark, name, quads(spark, 10, F.lit("x")), buckets=1)
    written = os.path.join(checkpoint_dir(spark), "quadframe-work", "lookup-*")
    before = len(glob.glob(written))
    assert tables.missing_quads(spark, name, quads(spark, 15, F.lit("x"))).count() == 5
    assert len(glob.glob(written)) == before + 2  # the rows asked for, and those that the store lacks


def test_neighbouring_long_rows_are_shared_out(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "t")
    tables.save_quads(quads(spark, 80_000, F.when(F.col("id") < 10_000, long_text()).otherwise("short")), path)
    long_rows = spark.read.parquet(path).where("o <> 'short'").groupBy(F.input_file_name()).count().collect()
    assert sum(r["count"] for r in long_rows) == 10_000
    assert max(r["count"] for r in long_rows) < 5_000


def test_literals_are_not_dealt_out_by_datatype(spark):
    resources = spark.createDataFrame([(2, "http://ex.org/t"), (1, "http://ex.org/t"), (3, "http://ex.org/u")], "id long, uri string")
    literals = spark.createDataFrame(
        [(1, "a", None, "http://ex.org/t"), (2, "b", "en", None), (3, "c", None, "http://ex.org/none")], "id long, val string, language string, datatype_iri string")
    with_ids = enc.literal_table(literals, resources)
    assert sorted(map(tuple, with_ids.collect())) == [(1, "a", None, 1), (2, "b", "en", None), (3, "c", None, None)]
    assert "hashpartitioning" not in with_ids._jdf.queryExecution().executedPlan().toString()


def test_datatypes_of_literals_are_a_small_table(spark):
    resources = spark.createDataFrame([(1, "http://ex.org/t"), (3, "http://ex.org/u")], "id long, uri string")
    literals = spark.createDataFrame([(1, "a", None, 1), (2, "b", "en", None), (3, "c", None, 9)], "id long, val string, language string, datatype long")
    with_iris = enc.literal_iris(literals, resources)
    assert sorted(map(tuple, with_iris.collect())) == [(1, "a", None, "http://ex.org/t"), (2, "b", "en", None), (3, "c", None, None)]
    assert "hashpartitioning" not in with_iris._jdf.queryExecution().executedPlan().toString()


def test_documents_hold_a_bounded_number_of_statements(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "t")
    write_documents(quads(spark, 45_000, F.lit("x")), path, "turtle")
    sizes = [sum(1 for _ in open(f)) for f in glob.glob(f"{path}/part-*")]
    assert len(sizes) > 3 and max(sizes) < 12_000
    assert read_documents(spark, path, "turtle").count() == 45_000
