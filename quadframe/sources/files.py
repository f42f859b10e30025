"""Readers over files on disk (or any Hadoop file system), for corpora that
are not already tables.

Line formats are read with Spark's text source, split by line across tasks;
Turtle and RDF/XML files are read whole (one file per row) with the
``wholetext`` option, since they cannot be split. Both then go through the
same parsing as tables of lines and documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .documents import parse_documents
from .imports import ImportResult, import_corpus
from .lines import parse_lines


#: File names ending in .nt or .nq in either case, and all others.
LINE_FILES = "*.[nN][tTqQ]"
OTHER_FILES = "{*[^tTqQ],*[^nN][tTqQ],*[^.][nN][tTqQ]}"


def _paths(paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_lines_table(spark: SparkSession, paths, names: str = "*") -> DataFrame:
    """Text files whose names match, as (file, line_no, line). Line numbers are not kept across
    splits of one file, so they are NULL; parsing does not need them."""
    return spark.read.option("pathGlobFilter", names).text(_paths(paths)).select(
        F.col("_metadata.file_path").alias("file"), F.lit(None).cast("long").alias("line_no"),
        F.col("value").alias("line"),
    )


def read_documents_table(spark: SparkSession, paths, names: str = "*") -> DataFrame:
    """Whole files whose names match, as (path, content), one row per file."""
    return spark.read.option("pathGlobFilter", names).text(_paths(paths), wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("content")
    )


def read_ntriples(spark: SparkSession, paths) -> DataFrame:
    """Parsed lines of .nt files (status and quad columns per line)."""
    return parse_lines(read_lines_table(spark, paths))


def read_nquads(spark: SparkSession, paths) -> DataFrame:
    """Parsed lines of .nq files, keeping each line's graph."""
    return parse_lines(read_lines_table(spark, paths))


def read_turtle(spark: SparkSession, paths, base: str | None = None) -> DataFrame:
    """Parsed Turtle files: triples, or one error row per file that does not parse."""
    return parse_documents(read_documents_table(spark, paths), base=base)


def read_rdfxml(spark: SparkSession, paths, base: str | None = None) -> DataFrame:
    """Parsed RDF/XML files: triples, or one error row per file that does not parse."""
    return parse_documents(read_documents_table(spark, paths), base=base)


def import_files(spark: SparkSession, paths, fmt: str | None = None, graph: str | None = None,
                 base: str | None = None) -> ImportResult:
    """Read a corpus and return its distinct accepted quads and rejected files.

    ``fmt`` ('ntriples', 'nquads', 'turtle' or 'rdfxml') is the syntax of every
    file; without it each file's extension decides. ``graph`` as in
    ``import_corpus``: None, an IRI, or ``FILE_GRAPH``."""
    if fmt is not None:
        if fmt in ("ntriples", "nquads"):
            return import_corpus(lines=read_lines_table(spark, paths), graph=graph, base=base, syntax=fmt)
        if fmt in ("turtle", "rdfxml"):
            return import_corpus(documents=read_documents_table(spark, paths), graph=graph, base=base, syntax=fmt)
        raise ValueError(f"unknown format {fmt!r}")
    lines = read_lines_table(spark, paths, names=LINE_FILES)
    docs = read_documents_table(spark, paths, names=OTHER_FILES)
    return import_corpus(lines=lines, documents=docs, graph=graph, base=base)
