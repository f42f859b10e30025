"""Read jobs over the store: scans, pattern lookups, views, counts and checks.

Each function takes a session and a data folder and returns a DataFrame.
Lookups are filters on the store, which Catalyst pushes below the store's
de-duplication into the Parquet scan, so they read only matching row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions import terms as tf
from ..operators import match as m
from ..operators import setops, stats, views
from ..operators.patterns import describe
from ..operators.validate import validate_quads as _validate
from ..tables import create_store_table as _create_table
from ..terms import ANY, RDF_TYPE, iri, literal, object_term
from .inputs import DEF, read_table, store, with_store

PEOPLE_GRAPH = "http://data.example.net/graph/people"


def scan_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every statement in every graph; a triple held by n graphs gives n rows."""
    return m.scan_all(store(spark, data_dir))


SCAN_ALL_SQL = with_store("SELECT * FROM store")


def scan_graph(spark: SparkSession, data_dir: str, graph: str = PEOPLE_GRAPH) -> DataFrame:
    """Every statement of one graph (``DEFAULT`` for the default graph)."""
    return m.scan_graph(store(spark, data_dir), graph)


SCAN_GRAPH_SQL = with_store(f"SELECT * FROM store WHERE g = '{PEOPLE_GRAPH}'")


def match_pattern(spark: SparkSession, data_dir: str, s=None, p=iri(RDF_TYPE), o=iri(DEF + "Person"),
                  graph: str = ANY) -> DataFrame:
    """Quads equal to a pattern at every bound position, each with its own graph."""
    return m.match(store(spark, data_dir), s, p, o, graph)


MATCH_PATTERN_SQL = with_store(
    f"SELECT * FROM store WHERE p = '{RDF_TYPE}' AND o_kind = 'iri' AND o = '{DEF}Person'"
)


def match_in_graph(spark: SparkSession, data_dir: str, s=None, p=iri(DEF + "name"), o=None,
                   graph: str = PEOPLE_GRAPH) -> DataFrame:
    """The same lookup inside one graph; copies in other graphs are not returned."""
    return m.match_in_graph(store(spark, data_dir), graph, s, p, o)


MATCH_IN_GRAPH_SQL = with_store(f"SELECT * FROM store WHERE p = '{DEF}name' AND g = '{PEOPLE_GRAPH}'")


def match_literal(spark: SparkSession, data_dir: str, text: str = "doi", lang: str | None = None,
                  datatype: str | None = None) -> DataFrame:
    """Statements whose object is exactly one literal (text, language and datatype)."""
    return m.match(store(spark, data_dir), o=literal(text, lang, datatype))


MATCH_LITERAL_SQL = with_store(
    "SELECT * FROM store WHERE o_kind = 'literal' AND o = 'doi' AND o_lang IS NULL AND o_dt IS NULL"
)


def statements_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide layout, one column per term kind, registered as view ``statements``."""
    return views.statements_view(store(spark, data_dir))


STATEMENTS_VIEW_SQL = with_store("""
SELECT CASE WHEN s_kind = 'iri' THEN s END AS s_uri, CASE WHEN s_kind = 'blank' THEN s END AS s_blank,
       p AS predicate, CASE WHEN o_kind = 'iri' THEN o END AS o_uri,
       CASE WHEN o_kind = 'blank' THEN o END AS o_blank, CASE WHEN o_kind = 'literal' THEN o END AS o_literal,
       CASE WHEN o_kind = 'literal' THEN o_lang END AS o_lit_lang,
       CASE WHEN o_kind = 'literal' THEN o_dt END AS o_lit_dt, g AS context
FROM store""")


def n3_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every term in N3 form (text placed raw), registered as view ``statements_n3``."""
    return views.n3_view(store(spark, data_dir))


N3_VIEW_SQL = with_store("""
SELECT CASE WHEN s_kind = 'iri' THEN '<' || s || '>' ELSE '_:' || s END AS subject,
       '<' || p || '>' AS predicate,
       CASE WHEN o_kind = 'iri' THEN '<' || o || '>' WHEN o_kind = 'blank' THEN '_:' || o
            WHEN o_lang IS NOT NULL THEN '"' || o || '"@' || o_lang
            WHEN o_dt IS NOT NULL THEN '"' || o || '"^^<' || o_dt || '>'
            ELSE '"' || o || '"' END AS object,
       '<' || g || '>' AS context
FROM store""")


def list_graphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named graphs holding at least one statement; never the default graph."""
    return stats.list_graphs(store(spark, data_dir))


LIST_GRAPHS_SQL = with_store("SELECT DISTINCT g FROM store WHERE g IS NOT NULL")


def store_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of statements over all graphs."""
    return stats.size(store(spark, data_dir))


STORE_SIZE_SQL = with_store("SELECT count(*) AS quads FROM store")


def size_per_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements per graph, the default graph as the row with ``g`` NULL."""
    return stats.size_per_graph(store(spark, data_dir))


SIZE_PER_GRAPH_SQL = with_store("SELECT g, count(*) AS quads FROM store GROUP BY g")


def _saved_store(spark: SparkSession, data_dir: str, name: str | None) -> DataFrame:
    from .store_updates import default_store_name

    return _create_table(spark, name or default_store_name(spark, data_dir), read_table(spark, data_dir, "quads"))


def position_stats(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Rows and exact distinct terms per indexed position, after refreshing the
    saved store table's column statistics (created from the dump if missing).
    The counts come from the dump as it is now."""
    _saved_store(spark, data_dir, table)
    return stats.position_stats(store(spark, data_dir))


POSITION_STATS_SQL = with_store("""
, entries AS (
  SELECT 's_iri' AS position, s AS term FROM store WHERE s_kind = 'iri'
  UNION ALL SELECT 's_blank', s FROM store WHERE s_kind = 'blank'
  UNION ALL SELECT 'p', p FROM store
  UNION ALL SELECT 'o_iri', o FROM store WHERE o_kind = 'iri'
  UNION ALL SELECT 'o_blank', o FROM store WHERE o_kind = 'blank'
  UNION ALL SELECT 'o_literal', CAST(to_json([o, o_lang, o_dt]) AS VARCHAR) FROM store WHERE o_kind = 'literal'
  UNION ALL SELECT 'g', g FROM store WHERE g IS NOT NULL)
SELECT position, count(*) AS rows, count(DISTINCT term) AS distinct_terms FROM entries GROUP BY position""")


def position_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-position counts with distinct terms estimated in one pass (HyperLogLog++)."""
    return stats.position_stats_approx(store(spark, data_dir))


def contains_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every probe, whether the store holds exactly that quad (a NULL graph
    addresses the default graph only)."""
    probes = read_table(spark, data_dir, "quad_probes")
    return setops.contains(store(spark, data_dir), probes)


CONTAINS_PROBES_SQL = with_store("""
SELECT p.probe_id, EXISTS (
  SELECT 1 FROM store q WHERE q.s_kind IS NOT DISTINCT FROM p.s_kind AND q.s IS NOT DISTINCT FROM p.s
    AND q.p IS NOT DISTINCT FROM p.p AND q.o_kind IS NOT DISTINCT FROM p.o_kind
    AND q.o IS NOT DISTINCT FROM p.o AND q.o_lang IS NOT DISTINCT FROM p.o_lang
    AND q.o_dt IS NOT DISTINCT FROM p.o_dt AND q.g IS NOT DISTINCT FROM p.g) AS present
FROM quad_probes p""")


def describe_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every statement whose subject is one of the probe table's subjects, in all graphs."""
    nodes = read_table(spark, data_dir, "quad_probes")
    return describe(store(spark, data_dir), nodes)


DESCRIBE_NODES_SQL = with_store(
    "SELECT * FROM store WHERE (s_kind, s) IN (SELECT DISTINCT s_kind, s FROM quad_probes)"
)


def triples_in_many_graphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triples the store holds in two or more graphs (the default graph counts as one)."""
    return stats.triples_in_many_graphs(store(spark, data_dir))


TRIPLES_IN_MANY_GRAPHS_SQL = with_store("""
SELECT s_kind, s, p, o_kind, o, o_lang, o_dt, count(DISTINCT coalesce('<' || g, '')) AS n_graphs,
       bool_or(g IS NULL) AS in_default
FROM store GROUP BY ALL HAVING count(DISTINCT coalesce('<' || g, '')) >= 2""")


def oversized_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored terms longer than the column caps of the integer-encoded layout
    (which a relational store with fixed-width columns could not hold), with
    how many quads hold each."""
    return stats.oversized_terms(store(spark, data_dir))


OVERSIZED_TERMS_SQL = with_store("""
, entries AS (
  SELECT 's' AS position, s AS value, CASE WHEN s_kind = 'iri' THEN 1024 ELSE 64 END AS cap FROM store
  UNION ALL SELECT 'p', p, 1024 FROM store
  UNION ALL SELECT 'o', o, CASE o_kind WHEN 'iri' THEN 1024 WHEN 'blank' THEN 64 ELSE 1250 END FROM store
  UNION ALL SELECT 'o_lang', o_lang, 16 FROM store WHERE o_lang IS NOT NULL
  UNION ALL SELECT 'o_dt', o_dt, 1024 FROM store WHERE o_dt IS NOT NULL
  UNION ALL SELECT 'g', g, 1024 FROM store WHERE g IS NOT NULL)
SELECT position, value, CAST(length(value) AS INTEGER) AS length, count(*) AS quads
FROM entries WHERE length(value) > cap GROUP BY position, value""")


def validate_quads(spark: SparkSession, data_dir: str, limits: bool = False) -> DataFrame:
    """Every dump row, repeats kept, with the names of the rules it breaks."""
    return _validate(read_table(spark, data_dir, "quads"), limits)


def _validate_sql() -> str:
    from .store_updates import _RULES_SQL

    return ("SELECT s_kind, s, p, o_kind, o, o_lang, o_dt, g, "
            f"{_RULES_SQL} AS violations FROM quads")


VALIDATE_QUADS_SQL = _validate_sql()


def term_functions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct object term with isIRI, isBlank, isLiteral, STR, LANG and DATATYPE."""
    objects = store(spark, data_dir).select("o_kind", "o", "o_lang", "o_dt").distinct()
    t = object_term()
    return objects.select(
        "o_kind",
        "o",
        "o_lang",
        "o_dt",
        tf.is_iri(t).alias("is_iri"),
        tf.is_blank(t).alias("is_blank"),
        tf.is_literal(t).alias("is_literal"),
        tf.str_(t).alias("str_value"),
        tf.lang(t).alias("lang"),
        tf.datatype(t).alias("datatype"),
    )


TERM_FUNCTIONS_REPORT_SQL = with_store("""
SELECT DISTINCT o_kind, o, o_lang, o_dt, o_kind = 'iri' AS is_iri, o_kind = 'blank' AS is_blank,
       o_kind = 'literal' AS is_literal, CASE WHEN o_kind <> 'blank' THEN o END AS str_value,
       CASE WHEN o_kind = 'literal' THEN coalesce(o_lang, '') END AS lang,
       CASE WHEN o_kind = 'literal' THEN coalesce(o_dt, CASE WHEN o_lang IS NOT NULL
            THEN 'http://www.w3.org/1999/02/22-rdf-syntax-ns#langString'
            ELSE 'http://www.w3.org/2001/XMLSchema#string' END) END AS datatype
FROM store""")

