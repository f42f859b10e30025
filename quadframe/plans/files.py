"""File jobs: importing RDF files into the store, reporting bad input, and
exporting the store or query results as text files.

Imports add their accepted statements to a saved store table with set
semantics (only rows the table lacks are appended), write the list of
rejected files next to it, and return the distinct accepted quads. Exports
write part files into a fresh folder under the session's shared checkpoint
folder and return what was written, read back from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables
from ..session import save_as, work_path
from ..operators import patterns as pt
from ..operators.lookup import lookup_side
from ..sinks import documents
from ..sinks import ntriples as nt
from ..sinks import results as rs
from ..sources import lines as line_reader
from ..sources.imports import FILE_GRAPH, ImportResult, RejectedFiles, import_corpus, with_extension
from .graph_patterns import join_star_pattern
from ..terms import QUAD_COLUMNS, iri, var
from .inputs import DEF, read_table, store, with_store
from .store_updates import live_store

SRC00_GRAPH = "http://data.example.net/graph/src/00"


def _lines(spark: SparkSession, data_dir: str, *extensions: str) -> DataFrame:
    df = read_table(spark, data_dir, "nquad_lines")
    return with_extension(df, "file", extensions) if extensions else df


def _documents(spark: SparkSession, data_dir: str, *extensions: str) -> DataFrame:
    df = read_table(spark, data_dir, "rdf_documents")
    return with_extension(df, "path", extensions) if extensions else df


def malformed_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the .nt and .nq files that is neither ignorable nor a statement."""
    parsed = line_reader.parse_lines(_lines(spark, data_dir, ".nt", ".nq"))
    return line_reader.malformed_lines(parsed)


def load_into_store(spark: SparkSession, data_dir: str, result: ImportResult, name: str | None = None,
                    strict: bool = False, rejected: str = "rejected_files") -> DataFrame:
    """Add an import's accepted quads to a saved store table (by default the data
    folder's live store, created from the dump on first use), report its
    rejected files in view ``rejected``, and return the accepted quads.
    With ``strict`` the call raises after loading when any file was rejected."""
    name = name or live_store(spark, data_dir)
    accepted = result.quads
    report = save_as(result.rejected, rejected)
    tables.append_new(spark, name, accepted, validate=False)
    if strict:
        bad = report.limit(5).collect()
        if bad:
            raise RejectedFiles(f"rejected files, first: {[r.asDict() for r in bad]}")
    return accepted


def import_ntriples_files(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Every .nt file of the line table into the default graph, file by file all-or-nothing."""
    return load_into_store(spark, data_dir, import_corpus(lines=_lines(spark, data_dir, ".nt")), strict=strict)


def import_nquads_files(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Every .nq file of the line table, keeping each line's graph."""
    return load_into_store(spark, data_dir, import_corpus(lines=_lines(spark, data_dir, ".nq")), strict=strict)


def import_turtle_documents(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Every .ttl document into the default graph; a document that does not parse adds nothing."""
    return load_into_store(spark, data_dir, import_corpus(documents=_documents(spark, data_dir, ".ttl")), strict=strict)


def import_rdfxml_documents(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Every .rdf and .xml document into the default graph."""
    docs = _documents(spark, data_dir, ".rdf", ".xml")
    return load_into_store(spark, data_dir, import_corpus(documents=docs), strict=strict)


def import_files_by_extension(spark: SparkSession, data_dir: str, graph: str = SRC00_GRAPH, strict: bool = False) -> DataFrame:
    """All line files and documents, syntax by extension, into one target graph.
    Files with an unknown extension are reported as rejected."""
    result = import_corpus(lines=_lines(spark, data_dir), documents=_documents(spark, data_dir), graph=graph)
    return load_into_store(spark, data_dir, result, strict=strict)


def import_into_file_graphs(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """All files, each into the graph named by its own 'file://' URI."""
    result = import_corpus(lines=_lines(spark, data_dir), documents=_documents(spark, data_dir), graph=FILE_GRAPH)
    return load_into_store(spark, data_dir, result, strict=strict)


SOURCE_GRAPHS = "http://data.example.net/graph/src/"


def refresh_source_graphs(spark: SparkSession, data_dir: str, name: str = "refreshed_store", rejected: str = "rejected_files",
                          left_alone: str = "source_graphs_left_alone") -> DataFrame:
    """Replace each source graph by what its newly delivered N-Quads files state, and
    return the quads that were 'removed' and 'added'.

    A graph in which a rejected file states something is left alone, since part of
    its new content is missing; view ``left_alone`` lists these. The new store is
    saved as view ``name``."""
    parsed = lookup_side(line_reader.parse_lines(_lines(spark, data_dir, ".nq")))
    bad = save_as(line_reader.rejected_files(parsed), rejected)
    in_source = F.col("g").startswith(SOURCE_GRAPHS)
    held = save_as(parsed.where((F.col("status") == "ok") & in_source).join(bad, "file", "left_semi").select("g").distinct(), left_alone)
    new = line_reader.accepted_quads(parsed).where(in_source).join(held, "g", "left_anti").select(*QUAD_COLUMNS)
    new = lookup_side(new.distinct())
    graphs = lookup_side(new.select("g").distinct())
    old = store(spark, data_dir)
    replaced = lookup_side(old.where(in_source).join(graphs, "g", "left_semi").select(*QUAD_COLUMNS))
    save_as(old.join(graphs, "g", "left_anti").select(*QUAD_COLUMNS).unionByName(new), name)
    return replaced.subtract(new).select(F.lit("removed").alias("change"), *QUAD_COLUMNS).unionByName(
        new.subtract(replaced).select(F.lit("added").alias("change"), *QUAD_COLUMNS))


# Exports ------------------------------------------------------------------

def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(F.col("value").alias("line"))


def export_nquads_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store as N-Quads part files; each file parses on its own."""
    path = work_path(spark, "nquads")
    nt.write_nquads(store(spark, data_dir), path)
    return _read_lines(spark, path)


def export_ntriples_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store's distinct triples as N-Triples part files."""
    path = work_path(spark, "ntriples")
    nt.write_nquads(store(spark, data_dir), path, with_graph=False)
    return _read_lines(spark, path)


def export_graph_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One folder of N-Triples files per graph, the default graph included."""
    path = work_path(spark, "graph_files")
    nt.write_graph_files(store(spark, data_dir), path)
    return nt.read_graph_files(spark, path)


def _export_results(spark: SparkSession, data_dir: str, fmt: str, line_sep: str = "\n") -> tuple[DataFrame, str]:
    b = join_star_pattern(spark, data_dir)
    path = work_path(spark, f"results_{fmt}")
    rs.write_results(b, path, fmt)
    return rs.read_records(spark, path, line_sep), ",".join(b.columns)


def export_results_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star-pattern bindings as SPARQL CSV (bare values, CRLF lines, header per file);
    returns the records without the header lines."""
    b = join_star_pattern(spark, data_dir)
    rs.write_results(b, work_path(spark, "results_csv"), "csv")
    # A quoted field may hold line ends, so lines read back would not be records.
    return rs.csv_records(b)


def export_results_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star-pattern bindings as SPARQL TSV (N-Triples terms, header per file)."""
    records, _ = _export_results(spark, data_dir, "tsv")
    return records.where(F.col("record") != F.lit("?w\t?title\t?date"))


def export_results_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star-pattern bindings as SPARQL JSON documents, one complete document per part file."""
    return _export_results(spark, data_dir, "json")[0]


def export_results_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star-pattern bindings as SPARQL XML documents, one complete document per part file."""
    return _export_results(spark, data_dir, "xml")[0]


def export_results_turtle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star-pattern bindings as a Turtle result-set graph per part file."""
    return _export_results(spark, data_dir, "turtle")[0]


def export_results_rdfxml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star-pattern bindings as an RDF/XML result-set graph per part file."""
    return _export_results(spark, data_dir, "rdfxml")[0]


def export_construct_documents(
    spark: SparkSession, data_dir: str, not_in_xml: str = "statements_not_in_xml", not_in_turtle: str = "statements_not_in_turtle"
) -> DataFrame:
    """Titles, authorship and identifiers of works, built by a query and written as
    Turtle and as RDF/XML documents. Returns what the documents say when read back;
    views ``not_in_xml`` and ``not_in_turtle`` list the statements that RDF/XML and
    Turtle cannot hold."""
    q = store(spark, data_dir)
    w, t, a, i, v = (var(n) for n in "wtaiv")
    found = pt.optional(
        pt.join_patterns(q, [(w, iri(DEF + "title"), t), (w, iri(DEF + "authoredBy"), a)]),
        pt.join_patterns(q, [(w, iri(DEF + "identifier"), i), (i, iri(DEF + "value"), v)]),
    )
    built = lookup_side(pt.construct(found, [
        (w, iri(DEF + "title"), t), (a, iri(DEF + "wrote"), w), (w, iri(DEF + "identifier"), i), (i, iri(DEF + "value"), v)]))
    read = []
    for syntax, fits, left_out in (
        ("turtle", documents.fits_turtle(), not_in_turtle), ("rdfxml", documents.fits_rdfxml(), not_in_xml)
    ):
        save_as(built.where(~fits), left_out)
        rows = built.where(fits)
        path = work_path(spark, f"documents_{syntax}")
        documents.write_documents(rows, path, syntax)
        triples = documents.read_documents(spark, path, syntax)
        read.append(triples.select(F.lit(syntax).alias("format"), *triples.columns))
    return read[0].unionByName(read[1])


def _nt_term_sql(kind: str, value: str, lang: str = "NULL", dt: str = "NULL") -> str:
    esc = (f"replace(replace(replace(replace(replace({value}, '\\', '\\\\'), '\"', '\\\"'), chr(10), '\\n'), "
           f"chr(13), '\\r'), chr(9), '\\t')")
    return (f"CASE WHEN {kind} = 'iri' THEN '<' || {value} || '>' WHEN {kind} = 'blank' THEN '_:' || {value} "
            f"ELSE '\"' || {esc} || '\"' || coalesce('@' || {lang}, '^^<' || {dt} || '>', '') END")


_TRIPLE_LINE_SQL = (f"{_nt_term_sql('s_kind', 's')} || ' <' || p || '> ' || "
                    f"{_nt_term_sql('o_kind', 'o', 'o_lang', 'o_dt')}")

EXPORT_NQUADS_DUMP_SQL = with_store(
    f"SELECT {_TRIPLE_LINE_SQL} || coalesce(' <' || g || '>', '') || ' .' AS line FROM store"
)
EXPORT_NTRIPLES_DUMP_SQL = with_store(f"SELECT DISTINCT {_TRIPLE_LINE_SQL} || ' .' AS line FROM store")
EXPORT_GRAPH_FILES_SQL = with_store(f"SELECT g AS graph, {_TRIPLE_LINE_SQL} || ' .' AS line FROM store")


def _csv_field_sql(kind: str, value: str) -> str:
    bare = f"(CASE WHEN {kind} = 'blank' THEN '_:' || {value} ELSE {value} END)"
    return (f"CASE WHEN regexp_matches({bare}, '[,\"\\r\\n]') THEN '\"' || replace({bare}, '\"', '\"\"') || '\"' "
            f"ELSE {bare} END")


_STAR_FROM_SQL = """
FROM store a JOIN store b ON b.s_kind = a.s_kind AND b.s = a.s JOIN store c ON c.s_kind = a.s_kind AND c.s = a.s
WHERE a.p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND a.o_kind = 'iri'
  AND a.o = 'http://data.example.net/def#Work' AND b.p = 'http://data.example.net/def#title'
  AND c.p = 'http://data.example.net/def#published'"""

EXPORT_RESULTS_CSV_SQL = with_store(
    f"SELECT {_csv_field_sql('a.s_kind', 'a.s')} || ',' || {_csv_field_sql('b.o_kind', 'b.o')} || ',' || "
    f"{_csv_field_sql('c.o_kind', 'c.o')} AS record {_STAR_FROM_SQL}"
)
EXPORT_RESULTS_TSV_SQL = with_store(
    f"SELECT {_nt_term_sql('a.s_kind', 'a.s')} || chr(9) || {_nt_term_sql('b.o_kind', 'b.o', 'b.o_lang', 'b.o_dt')}"
    f" || chr(9) || {_nt_term_sql('c.o_kind', 'c.o', 'c.o_lang', 'c.o_dt')} AS record {_STAR_FROM_SQL}"
)
