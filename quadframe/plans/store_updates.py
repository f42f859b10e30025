"""Update jobs: add, remove and drop statements, saved store tables, validated
batch loads and the compaction of a dump into a clean store.

Results that replace the store are written to a new folder in the session's
shared checkpoint folder and read back, so the returned DataFrame is the saved
table, not a recomputation. Results and reports are opened as saved views,
whose names the jobs' parameters give.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables
from ..operators import setops, views
from ..operators.lookup import lookup_side
from ..operators.validate import violations_column
from ..session import open_as, path_exists, qualified, save_as, work_path
from ..terms import QUAD_COLUMNS, QUAD_SCHEMA
from .inputs import dump_rows, read_table, store, with_store

SRC00_GRAPH = "http://data.example.net/graph/src/00"
PEOPLE_GRAPH = "http://data.example.net/graph/people"
CATALOG_GRAPH = "http://data.example.net/graph/catalog"


def default_store_name(spark: SparkSession, data_dir: str) -> str:
    """A stable table name for the store made from one data folder."""
    return "quad_store_" + hashlib.sha1(qualified(spark, data_dir).encode()).hexdigest()[:12]


def live_store(spark: SparkSession, data_dir: str) -> str:
    """The saved store that feeds and file imports append to, created from the
    dump on first use. Appends are idempotent, so rerunning a job adds nothing."""
    name = f"{default_store_name(spark, data_dir)}_live"
    tables.create_store_table(spark, name, read_table(spark, data_dir, "quads"), refresh_statistics=False)
    return name


def _fresh_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def _save_and_read(spark: SparkSession, q: DataFrame, name: str) -> DataFrame:
    path = work_path(spark, name)
    tables.save_quads(q, path)
    return open_as(spark, path, name)


def _probe_quads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quad_probes").select(*QUAD_COLUMNS)


def add_quads(spark: SparkSession, data_dir: str, name: str = "store_with_additions") -> DataFrame:
    """The store after adding the probe statements with set semantics; an invalid
    statement fails the whole call before anything is written."""
    result = setops.add_quads(dump_rows(spark, data_dir), _probe_quads(spark, data_dir))
    return _save_and_read(spark, result, name)


ADD_QUADS_SQL = with_store(
    "SELECT * FROM store UNION SELECT s_kind, s, p, o_kind, o, o_lang, o_dt, g FROM quad_probes"
)


def add_to_graph(spark: SparkSession, data_dir: str, graph: str = SRC00_GRAPH, name: str = "store_with_graph_additions") -> DataFrame:
    """The store after adding the probes' triples into one named graph."""
    result = setops.add_to_graph(dump_rows(spark, data_dir), _probe_quads(spark, data_dir), graph)
    return _save_and_read(spark, result, name)


ADD_TO_GRAPH_SQL = with_store(
    f"SELECT * FROM store UNION SELECT s_kind, s, p, o_kind, o, o_lang, o_dt, '{SRC00_GRAPH}' FROM quad_probes"
)


def remove_quads(spark: SparkSession, data_dir: str, name: str = "store_without_removals",
                 absent: str = "absent_statements") -> DataFrame:
    """The store without the exact probe statements. Probes the store lacked are
    reported in view ``absent``; nothing is ever inserted."""
    probes = read_table(spark, data_dir, "quad_probes")
    path = work_path(spark, name)
    tables.save_quads(setops.remove_quads(dump_rows(spark, data_dir), probes, marked=True), path, by=("removed",))
    removed, left = (os.path.join(path, f"removed={v}") for v in ("true", "false"))
    for folder in (removed, left):
        if not path_exists(spark, folder):
            tables.save_quads(spark.createDataFrame([], QUAD_SCHEMA), folder)
    save_as(setops.absent_statements(spark.read.parquet(removed), probes), absent)
    return open_as(spark, left, name)


_NULL_SAFE_PROBE = " AND ".join(f"q.{c} IS NOT DISTINCT FROM r.{c}" for c in QUAD_COLUMNS[:-1])

REMOVE_QUADS_SQL = with_store(
    f"SELECT * FROM store q WHERE NOT EXISTS (SELECT 1 FROM quad_probes r WHERE {_NULL_SAFE_PROBE}"
    " AND q.g IS NOT DISTINCT FROM r.g)"
)


def remove_from_graph(spark: SparkSession, data_dir: str, graph: str = PEOPLE_GRAPH, name: str = "store_without_graph_removals") -> DataFrame:
    """The store without the probes' triples in one named graph; other copies stay."""
    result = setops.remove_from_graph(store(spark, data_dir, whole=True), _probe_quads(spark, data_dir), graph)
    return _save_and_read(spark, result, name)


REMOVE_FROM_GRAPH_SQL = with_store(
    f"SELECT * FROM store q WHERE NOT (q.g IS NOT DISTINCT FROM '{PEOPLE_GRAPH}' AND EXISTS "
    f"(SELECT 1 FROM quad_probes r WHERE {_NULL_SAFE_PROBE}))"
)


def drop_graph(spark: SparkSession, data_dir: str, graph: str = CATALOG_GRAPH, name: str = "store_without_graph") -> DataFrame:
    """The store without one named graph."""
    result = setops.drop_graph(store(spark, data_dir, whole=True), graph)
    return _save_and_read(spark, result, name)


DROP_GRAPH_SQL = with_store(f"SELECT * FROM store WHERE g IS NULL OR g <> '{CATALOG_GRAPH}'")


def create_store_table(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Open the saved store, creating it from the dump only when it is missing."""
    return tables.create_store_table(spark, name or default_store_name(spark, data_dir), read_table(spark, data_dir, "quads"))


CREATE_STORE_TABLE_SQL = with_store("SELECT * FROM store")


def clear_store(spark: SparkSession, data_dir: str, drop: bool = False, name: str | None = None) -> DataFrame:
    """Save a store table with its three views, then empty it (or drop it and the
    views). Returns the table's rows after the call: none."""
    name = name or _fresh_name("quad_store")
    table = tables.create_store_table(spark, name, read_table(spark, data_dir, "quads"))
    views.statements_view(table)
    views.n3_view(table)
    tables.clear_store(spark, name, drop=drop, views=(views.STATEMENTS_VIEW, views.N3_VIEW, views.DETAILS_VIEW))
    if drop:
        return spark.createDataFrame([], table.schema)
    return tables.load_quads(spark, name)


def compact_and_quarantine(spark: SparkSession, data_dir: str, name: str = "compacted_store",
                           quarantine: str = "quarantined_rows") -> DataFrame:
    """Rewrite the dump as a clean store sorted by predicate then subject, and
    move invalid rows with their rule names to view ``quarantine``."""
    good, bad = tables.quarantine_split(read_table(spark, data_dir, "quads"))
    save_as(bad, quarantine)
    return save_as(good.orderBy(*tables.SORT_KEY), name)


COMPACT_AND_QUARANTINE_SQL = with_store("SELECT * FROM store")


# Feed batches -------------------------------------------------------------

def rejected_batches(batches: DataFrame) -> DataFrame:
    """Batches holding at least one invalid row: the number of distinct invalid
    rows (by position and content) and the sorted rule names broken.

    Only invalid rows are grouped, so a huge valid batch costs one filter."""
    bad = (
        batches.select("batch_id", "seq", *QUAD_COLUMNS, violations_column().alias("violations"))
        .where(F.size("violations") > 0)
    )
    return bad.groupBy("batch_id").agg(
        F.count_distinct(F.struct("seq", *QUAD_COLUMNS)).cast("long").alias("bad_rows"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("violations")))).alias("rules"),
    )


def accepted_batch_rows(batches: DataFrame) -> DataFrame:
    """Distinct quads of the batches that hold no invalid row. Rejected ids are
    few, so Spark broadcasts them and a large batch is not one shuffle key."""
    rejected = lookup_side(rejected_batches(batches).select("batch_id"))
    return batches.join(rejected, "batch_id", "left_anti").select(*QUAD_COLUMNS).distinct()


def rejected_batches_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed batches refused because one of their rows breaks a rule."""
    return rejected_batches(read_table(spark, data_dir, "quad_batches"))


def append_validated_batches(spark: SparkSession, data_dir: str, name: str | None = None,
                             rejected: str = "rejected_batches") -> DataFrame:
    """Apply every feed batch to a saved store all-or-nothing. Rejected batch ids
    and the rules they break are reported in view ``rejected``; accepted rows not
    yet stored are appended (a rerun appends nothing). Returns the accepted quads
    that the dump does not hold, which is what the feed adds to it."""
    name = name or live_store(spark, data_dir)
    batches = read_table(spark, data_dir, "quad_batches")
    save_as(rejected_batches(batches), rejected)
    accepted = lookup_side(accepted_batch_rows(batches))
    tables.append_new(spark, name, accepted, validate=False)
    return setops.new_quads(dump_rows(spark, data_dir), accepted)


_BATCH_RULES_SQL = """
bad AS (
  SELECT * FROM quad_batches
  WHERE (s_kind IN ('iri', 'blank') AND s IS NOT NULL AND s <> '' AND p IS NOT NULL AND p <> ''
    AND o_kind IN ('iri', 'blank', 'literal') AND o IS NOT NULL
    AND NOT (o_lang IS NOT NULL AND o_dt IS NOT NULL)
    AND (o_kind = 'literal' OR (o_lang IS NULL AND o_dt IS NULL)) AND (g IS NULL OR g <> '')) IS NOT TRUE
)"""

APPEND_VALIDATED_BATCHES_SQL = with_store(
    "," + _BATCH_RULES_SQL.strip() + """
SELECT DISTINCT s_kind, s, p, o_kind, o, o_lang, o_dt, g FROM quad_batches
WHERE batch_id NOT IN (SELECT batch_id FROM bad)
EXCEPT SELECT * FROM store"""
)


# The well-formedness rules in SQL, in report order, as a list of rule names.
_RULES_SQL = """list_filter([
  CASE WHEN s_kind IS NULL OR s_kind NOT IN ('iri', 'blank') THEN 'subject_kind' END,
  CASE WHEN s IS NULL OR s = '' THEN 'subject_missing' END,
  CASE WHEN p IS NULL OR p = '' THEN 'predicate_missing' END,
  CASE WHEN o_kind IS NULL OR o_kind NOT IN ('iri', 'blank', 'literal') THEN 'object_kind' END,
  CASE WHEN o IS NULL THEN 'object_missing' END,
  CASE WHEN o_lang IS NOT NULL AND o_dt IS NOT NULL THEN 'lang_and_datatype' END,
  CASE WHEN (o_lang IS NOT NULL OR o_dt IS NOT NULL) AND o_kind IS DISTINCT FROM 'literal'
       THEN 'lang_or_datatype_on_node' END,
  CASE WHEN g = '' THEN 'empty_graph' END], lambda x: x IS NOT NULL)"""

REJECTED_BATCHES_REPORT_SQL = f"""
WITH checked AS (SELECT batch_id, seq, s_kind, s, p, o_kind, o, o_lang, o_dt, g, {_RULES_SQL} AS rules
                 FROM quad_batches)
SELECT batch_id, count(DISTINCT (seq, s_kind, s, p, o_kind, o, o_lang, o_dt, g)) AS bad_rows,
       list_sort(list_distinct(flatten(list(rules)))) AS rules
FROM checked WHERE len(rules) > 0 GROUP BY batch_id"""
