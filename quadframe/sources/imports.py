"""Importing a corpus of RDF files into a store.

Line files (N-Triples, N-Quads) arrive as rows of (file, line_no, line) and
are parsed line by line in parallel; whole documents (Turtle, RDF/XML) arrive
as rows of (path, content) and are parsed one per task. The syntax follows
each file's extension. A file with any malformed line, a document that does
not parse and a file with an unknown extension are rejected whole and
reported. Accepted statements are placed in the default graph (keeping an
N-Quads line's own graph), in one given graph, or in a graph named after the
file, and de-duplicated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.lookup import lookup_side
from ..terms import QUAD_COLUMNS, TRIPLE_COLUMNS
from .documents import accepted_document_quads, parse_documents, rejected_documents
from .lines import accepted_quads, parse_lines, rejected_files

# Graph choice meaning "the graph whose IRI is the file's own URI".
FILE_GRAPH = "FILE"


class RejectedFiles(RuntimeError):
    """Raised after a strict import when some files were rejected."""


@dataclass
class ImportResult:
    quads: DataFrame  # distinct accepted quads
    rejected: DataFrame  # file, reason


def file_uri(path) -> F.Column:
    """'file://' + path for a plain path; a path that is already a URI is kept."""
    return F.when(path.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), path).otherwise(F.concat(F.lit("file://"), path))


def import_corpus(lines: DataFrame | None = None, documents: DataFrame | None = None, graph: str | None = None,
                  base: str | None = None, materialize: bool = True, syntax: str | None = None) -> ImportResult:
    """Parse line files and documents, reject bad files whole, place the graph.

    ``graph``: None keeps each statement's own graph (NULL except on N-Quads
    lines that name one); ``FILE_GRAPH`` uses 'file://' + the file path; any
    other value is the IRI of the one target graph. ``syntax`` names the
    format of every file instead of their extensions. With ``materialize`` the
    parsed input is written once, so the accepted quads and the rejection
    report do not each parse it again."""
    accepted: list[DataFrame] = []
    rejected: list[DataFrame] = []
    if lines is not None:
        parsed = parse_lines(lines, syntax=syntax if syntax in ("ntriples", "nquads") else None)
        if materialize:
            parsed = lookup_side(parsed)
        accepted.append(accepted_quads(parsed))
        rejected.append(rejected_files(parsed).select(
            "file", F.concat(F.lit("malformed line "), F.col("first_bad_line").cast("string")).alias("reason")
        ))
    if documents is not None:
        parsed = parse_documents(documents, base=base, syntax=syntax if syntax in ("turtle", "rdfxml") else None)
        if materialize:
            parsed = lookup_side(parsed)
        accepted.append(accepted_document_quads(parsed))
        rejected.append(rejected_documents(parsed).select(F.col("path").alias("file"), F.col("error").alias("reason")))
    if not accepted:
        raise ValueError("nothing to import")
    quads = accepted[0]
    for more in accepted[1:]:
        quads = quads.unionByName(more)
    if graph == FILE_GRAPH:
        g = file_uri(F.col("file"))
    elif graph is not None:
        g = F.lit(graph)
    else:
        g = F.col("g")
    placed = quads.select(*TRIPLE_COLUMNS, g.alias("g")).distinct()
    report = rejected[0]
    for more in rejected[1:]:
        report = report.unionByName(more)
    return ImportResult(placed.select(*QUAD_COLUMNS), report)


def with_extension(df: DataFrame, path_col: str, extensions: tuple[str, ...]) -> DataFrame:
    """Rows whose path ends in one of the extensions, in any case."""
    low = F.lower(F.col(path_col))
    cond = None
    for e in extensions:
        c = low.endswith(e)
        cond = c if cond is None else cond | c
    return df.where(cond)
