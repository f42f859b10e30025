"""Integer encoding laws, result formats read back by standard parsers, the
streaming ingest, file-path readers, and the shape of key physical plans."""

from __future__ import annotations

import csv
import io
import json
import os
import tempfile
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from quadframe import tables
from quadframe.operators import encoding as enc
from quadframe.plans import encoded as en
from quadframe.plans import graph_patterns as gp
from quadframe.plans import store_updates as su
from quadframe.plans.inputs import read_table, store
from quadframe.sinks import results as rs
from quadframe.sources.files import import_files
from quadframe.sources.rdfxml import parse_rdfxml
from quadframe.sources.turtle import parse_turtle
from quadframe.streaming.ingest import feed_stream, ingest_batches
from quadframe.terms import QUAD_COLUMNS, TERM_TYPE


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")


def test_number_rows_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("k")).repartition(7)
    out = enc.number_rows(df, ["k"], 100).collect()
    ids = sorted((r.k, r.id) for r in out)
    assert [i for _, i in ids] == list(range(101, 5101))


def test_encode_then_decode_gives_the_store(spark, sf0001):
    q = store(spark, sf0001)
    dictionaries = enc.extend_dictionaries(q)
    encoded = enc.encode_quads(q, dictionaries)
    for c in ("s_id", "p_id", "o_id"):
        assert encoded.where(F.col(c).isNull() | (F.col(c) <= 0)).count() == 0
    for name, d in dictionaries.items():
        assert d.count() == d.select("id").distinct().count(), name
    back = enc.decode(enc.encoded_tables(encoded, dictionaries)).select(*QUAD_COLUMNS)
    assert back.exceptAll(q).count() == 0 and q.exceptAll(back).count() == 0


def test_incremental_keeps_existing_ids(spark, sf001):
    merged = en.encode_terms_incremental(spark, sf001).cache()
    old = en._flat_dictionary(en.read_encoded(spark, sf001))
    assert old.exceptAll(merged).count() == 0
    for d in ("resource", "bnode", "literal", "context"):
        part = merged.where(F.col("dict") == d)
        assert part.count() == part.select("id").distinct().count()
        old_max = old.where(F.col("dict") == d).agg(F.max("id")).first()[0] or 0
        new = part.join(old.where(F.col("dict") == d).select("id"), "id", "left_anti")
        assert new.where(F.col("id") <= old_max).count() == 0


def test_batches_ids_follow_first_arrival_and_resume(spark, sf001):
    state = os.path.join(_scratch(), "state")
    first = en.encode_terms_over_batches(spark, sf001, state_path=state).collect()
    again = en.encode_terms_over_batches(spark, sf001, state_path=state).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    df = spark.createDataFrame(first)
    arrival = read_table(spark, sf001, "quad_batches").groupBy("batch_id").agg(F.min("arrived_at").alias("t"))
    ranked = df.join(arrival.withColumnRenamed("batch_id", "first_batch_id"), "first_batch_id")
    a, b = ranked.alias("a"), ranked.alias("b")
    wrong = a.join(b, (F.col("a.dict") == F.col("b.dict"))
                   & (F.struct("a.t", "a.first_batch_id") < F.struct("b.t", "b.first_batch_id"))
                   & (F.col("a.id") > F.col("b.id")))
    assert wrong.count() == 0


def _bindings(spark):
    # Made-up bindings with awkward text for the format tests.
    rows = [
        (("iri", "http://ex.org/a", None, None), ("literal", 'say "hi", ok\nnext\tt', "en", None), None),
        (("blank", "b1", None, None), ("literal", "", None, None), ("literal", "5", None, "http://x/int")),
    ]
    schema = f"w {TERM_TYPE.simpleString()}, title {TERM_TYPE.simpleString()}, date {TERM_TYPE.simpleString()}"
    return spark.createDataFrame(rows, schema).coalesce(1)


def _text(path: str) -> str:
    parts = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    return "".join(open(os.path.join(path, f), encoding="utf-8", newline="").read() for f in parts)


def test_result_formats_parse_back(spark):
    b = _bindings(spark)
    base = _scratch()
    for fmt in ("csv", "tsv", "json", "xml", "turtle", "rdfxml"):
        rs.write_results(b, os.path.join(base, fmt), fmt)
    rows = list(csv.reader(io.StringIO(_text(os.path.join(base, "csv")), newline="")))
    assert rows[0] == ["w", "title", "date"]
    assert rows[1] == ["http://ex.org/a", 'say "hi", ok\nnext\tt', ""]
    assert rows[2] == ["_:b1", "", "5"]
    tsv = _text(os.path.join(base, "tsv")).split("\n")
    assert tsv[0] == "?w\t?title\t?date"
    assert tsv[1] == '<http://ex.org/a>\t"say \\"hi\\", ok\\nnext\\tt"@en\t'
    doc = json.loads(_text(os.path.join(base, "json")))
    assert doc["head"]["vars"] == ["w", "title", "date"]
    first = doc["results"]["bindings"][0]
    assert first["title"] == {"type": "literal", "value": 'say "hi", ok\nnext\tt', "xml:lang": "en"}
    assert "date" not in first
    root = ET.fromstring(_text(os.path.join(base, "xml")))
    assert len(root.findall(".//{http://www.w3.org/2005/sparql-results#}result")) == 2
    turtle = parse_turtle(_text(os.path.join(base, "turtle")), "file:///r.ttl")
    assert any(o[1] == 'say "hi", ok\nnext\tt' for _, _, o in turtle)
    rdfxml = parse_rdfxml(_text(os.path.join(base, "rdfxml")), "file:///r.rdf")
    assert any(o[1] == "http://ex.org/a" for _, _, o in rdfxml)


def test_stream_ingest_equals_batch_load_and_restart_adds_nothing(spark, sf001):
    name = "stream_store_test"
    ck = os.path.join(_scratch(), "ck")
    tables.create_store_table(spark, name, read_table(spark, sf001, "quads"),
                              location=os.path.join(_scratch(), "tbl"))
    feed = feed_stream(spark, os.path.join(sf001, "quad_batches.parquet"))
    ingest_batches(spark, feed, name, ck).awaitTermination()
    after_first = tables.load_quads(spark, name).count()
    ingest_batches(spark, feed_stream(spark, os.path.join(sf001, "quad_batches.parquet")), name, ck).awaitTermination()
    assert tables.load_quads(spark, name).count() == after_first
    added = tables.load_quads(spark, name).subtract(store(spark, sf001))
    batch = su.append_validated_batches(spark, sf001)
    assert added.exceptAll(batch).count() == 0 and batch.exceptAll(added).count() == 0


def test_append_rerun_writes_nothing(spark, sf0001):
    name = "append_rerun_test"
    tables.create_store_table(spark, name, read_table(spark, sf0001, "quads"),
                              location=os.path.join(_scratch(), "tbl"))
    rows = su.accepted_batch_rows(read_table(spark, sf0001, "quad_batches"))
    tables.append_new(spark, name, rows, validate=False)
    assert tables.append_new(spark, name, rows, validate=False).count() == 0


def test_create_store_table_never_overwrites(spark, sf0001):
    name = "create_once_test"
    loc = os.path.join(_scratch(), "tbl")
    first = tables.create_store_table(spark, name, read_table(spark, sf0001, "quads"), location=loc).count()
    second = tables.create_store_table(spark, name, read_table(spark, sf0001, "quads").limit(0), location=loc).count()
    assert first == second > 0
    tables.clear_store(spark, name)
    assert spark.table(name).count() == 0


def test_import_files_from_disk(spark):
    d = _scratch()
    # Made-up files for the test.
    with open(os.path.join(d, "a.nt"), "w") as f:
        f.write('<http://ex.org/s> <http://ex.org/p> "v" .\n')
    with open(os.path.join(d, "B.NQ"), "w") as f:
        f.write('<http://ex.org/s> <http://ex.org/p> "w" .\n')
    with open(os.path.join(d, "b.ttl"), "w") as f:
        f.write("@prefix ex: <http://ex.org/> . ex:s ex:p ex:o .\n")
    with open(os.path.join(d, "c.txt"), "w") as f:
        f.write("nothing\n")
    result = import_files(spark, d, graph="http://ex.org/g")
    assert result.quads.count() == 3
    assert {r.g for r in result.quads.collect()} == {"http://ex.org/g"}
    assert [r.file.endswith("c.txt") for r in result.rejected.collect()] == [True]


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_lookup_pushes_filter_into_scan(spark, sf001):
    from quadframe.plans.store_reads import match_pattern

    plan = _plan(match_pattern(spark, sf001))
    assert "EqualTo(p,http://www.w3.org/1999/02/22-rdf-syntax-ns#type)" in plan


def test_connected_patterns_use_no_nested_loop(spark, sf001):
    for job in (gp.join_chain_pattern, gp.join_cycle_pattern, gp.join_star_pattern, gp.optional_join):
        plan = _plan(job(spark, sf001))
        assert "NestedLoop" not in plan and "CartesianProduct" not in plan, job.__name__


@pytest.mark.parametrize("limits", [False, True])
def test_validate_limits(spark, limits):
    rows = [("iri", "http://x/" + "a" * 1100, "http://x/p", "literal", "b" * 1300, "x" * 20, None, None)]
    from quadframe.operators.validate import validate_quads
    from quadframe.terms import QUAD_SCHEMA

    got = validate_quads(spark.createDataFrame(rows, QUAD_SCHEMA), limits).first().violations
    assert got == (["iri_too_long", "literal_too_long", "lang_too_long"] if limits else [])


def test_append_broadcast_equals_shuffled_join(spark, sf0001):
    rows = su.accepted_batch_rows(read_table(spark, sf0001, "quad_batches"))
    added = []
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    for name, threshold in (("append_probe_small", usual), ("append_probe_large", "-1")):
        tables.create_store_table(spark, name, read_table(spark, sf0001, "quads"),
                                  location=os.path.join(_scratch(), "tbl"), refresh_statistics=False)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        added.append(tables.append_new(spark, name, rows, validate=False))
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert added[0].count() > 0
    assert added[0].exceptAll(added[1]).count() == 0 and added[1].exceptAll(added[0]).count() == 0


def test_import_files_with_explicit_format(spark):
    d = _scratch()
    # Made-up file with a misleading extension for the test.
    with open(os.path.join(d, "data.txt"), "w") as f:
        f.write("@prefix ex: <http://ex.org/> . ex:s ex:p ex:o .\n")
    result = import_files(spark, os.path.join(d, "data.txt"), fmt="turtle")
    assert [(r.s, r.o) for r in result.quads.collect()] == [("http://ex.org/s", "http://ex.org/o")]
    assert result.rejected.count() == 0


def test_clear_store_drop_removes_table_and_views(spark, sf0001):
    from quadframe.operators import views

    name = "drop_me_test"
    table = tables.create_store_table(spark, name, read_table(spark, sf0001, "quads"),
                                      location=os.path.join(_scratch(), "tbl"), refresh_statistics=False)
    views.statements_view(table)
    views.n3_view(table)
    tables.clear_store(spark, name, drop=True, views=(views.STATEMENTS_VIEW, views.N3_VIEW, views.DETAILS_VIEW))
    assert not spark.catalog.tableExists(name)
    assert not spark.catalog.tableExists(views.STATEMENTS_VIEW)
    assert not spark.catalog.tableExists(views.N3_VIEW)


def test_store_probe_limits_scan_to_batch_predicates(spark, sf0001):
    from quadframe.operators.setops import present_in_store

    path = os.path.join(_scratch(), "store")
    tables.save_quads(store(spark, sf0001), path)
    saved = spark.read.parquet(path)
    batch = saved.where(F.col("p") == "http://data.example.net/def#name").limit(5)
    plan = _plan(present_in_store(saved, batch))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "In(p, [http://data.example.net/def#name])" in plan or "EqualTo(p,http://data.example.net/def#name)" in plan


def test_stream_resumes_after_stop_with_new_files(spark, sf001):
    """The feed arrives in three files, each with rows of every batch; the stream
    stops after the first and is restarted twice as the others arrive."""
    feed_dir = os.path.join(_scratch(), "feed")
    batches = read_table(spark, sf001, "quad_batches")
    parts = batches.withColumn("_part", F.pmod(F.col("seq"), F.lit(3)))
    staged = os.path.join(_scratch(), "staged")
    parts.write.partitionBy("_part").parquet(staged)
    name = "stream_resume_test"
    tables.create_store_table(spark, name, read_table(spark, sf001, "quads"),
                              location=os.path.join(_scratch(), "tbl"), refresh_statistics=False)
    ck = os.path.join(_scratch(), "ck")
    schema = batches.schema
    for k in range(3):
        # Copy the k-th part into the feed folder as a new file, then restart the stream.
        spark.read.parquet(os.path.join(staged, f"_part={k}")).coalesce(1).write.mode("append").parquet(feed_dir)
        feed = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(feed_dir)
        ingest_batches(spark, feed, name, ck).awaitTermination()
    added = tables.load_quads(spark, name).subtract(store(spark, sf001))
    want = su.accepted_batch_rows(batches).subtract(store(spark, sf001))
    assert added.count() > 0
    assert added.exceptAll(want).count() == 0 and want.exceptAll(added).count() == 0
