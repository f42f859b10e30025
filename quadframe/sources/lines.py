"""N-Triples and N-Quads lines to quads, as one distributed job.

Each line is parsed by a single regular expression that follows the W3C
line grammars (absolute IRIs, blank labels, literals with escapes, an
optional language tag or datatype, an optional graph IRI for N-Quads, a
trailing comment, a final carriage return). Everything runs as built-in
Spark expressions, escape decoding included, so parsing stays in the JVM.

A file is one all-or-nothing load: a single malformed line rejects every
line of its file. Blank labels are local to their file, so each label is
rewritten to a one-to-one function of (file, label).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..terms import QUAD_COLUMNS

# Term grammars of N-Triples 1.1 / N-Quads 1.1, written as Java regular
# expressions. Possessive quantifiers keep very long literals from
# exhausting the regex engine's stack.
# Escapes name characters only: no surrogates, nothing above U+10FFFF.
_UCHAR = (
    r"\\u(?![Dd][89A-Fa-f])[0-9A-Fa-f]{4}"
    r"|\\U(?:0000(?![Dd][89A-Fa-f])|000[1-9A-Fa-f]|0010)[0-9A-Fa-f]{4}"
)
# The grammar's character classes for labels.
_LABEL_START = (
    r"A-Za-z_:\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u02FF\u0370-\u037D\u037F-\u1FFF\u200C\u200D\u2070-\u218F"
    r"\u2C00-\u2FEF\u3001-\uD7FF\uF900-\uFDCF\uFDF0-\uFFFD\x{10000}-\x{EFFFF}0-9"
)
_LABEL = _LABEL_START + r"\-\u00B7\u0300-\u036F\u203F\u2040"
IRIREF = r"<(?:[^\x00-\x20<>\"{}|^`\\]++|" + _UCHAR + r")*+>"
BLANK_LABEL = f"_:[{_LABEL_START}](?:[{_LABEL}.]*[{_LABEL}])?"
STRING = r"\"(?:[^\"\\\n\r]++|\\[tbnrf\"'\\]|" + _UCHAR + r")*+\""
LANGTAG = r"@[a-zA-Z]++(?:-[a-zA-Z0-9]++)*+"
LITERAL = STRING + r"(?:" + LANGTAG + r"|\^\^" + IRIREF + r")?"
_WS = r"[ \t]"

SUBJECT = f"(?:{IRIREF}|{BLANK_LABEL})"
OBJECT = f"(?:{IRIREF}|{BLANK_LABEL}|{LITERAL})"


def statement_pattern(with_graph: bool) -> str:
    """A whole statement line; groups 1-3 (and 4 for N-Quads) are the terms."""
    graph = f"(?:({IRIREF}){_WS}*+)?" if with_graph else ""
    return (
        f"^{_WS}*+({SUBJECT}){_WS}*+({IRIREF}){_WS}*+({OBJECT}){_WS}*+{graph}\\.{_WS}*+(?:#[^\r\n]*+)?\\z"
    )


IGNORABLE = r"^[ \t]*+(?:#[^\r\n]*+)?\z"


_ESCAPE = re.compile(r"\\(?:u([0-9A-Fa-f]{4})|U([0-9A-Fa-f]{8})|(.))", re.S)
# Single-character escapes of N-Triples strings.
_ECHAR = {"t": "\t", "b": "\b", "n": "\n", "r": "\r", "f": "\f", '"': '"', "'": "'", "\\": "\\"}


def unescape_text(text: str | None) -> str | None:
    """Decode N-Triples escapes in one pass (so an escaped backslash stays one)."""
    if text is None or "\\" not in text:
        return text

    def one(m: re.Match) -> str:
        if m.group(1) or m.group(2):
            return chr(int(m.group(1) or m.group(2), 16))
        return _ECHAR.get(m.group(3), "\\" + m.group(3))

    return _ESCAPE.sub(one, text)


# Pieces of an escaped text: an escape sequence, or a run without backslashes.
_ESCAPE_TOKENS = r"(?s)(\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\.|[^\\]++|\\)"


def _decode_piece(piece: Column) -> Column:
    code = F.substring(piece, 2, 1)
    hex_digits = F.substring(piece, 3, 8)
    char_of_code = F.decode(F.unhex(F.lpad(hex_digits, 8, "0")), "UTF-32")
    full_code = ((code == "u") & (F.length(piece) == 6)) | ((code == "U") & (F.length(piece) == 10))
    decoded = F.when(full_code, char_of_code)
    for esc, char in _ECHAR.items():
        decoded = decoded.when(code == esc, F.lit(char))
    return F.when(piece.startswith("\\"), decoded.otherwise(piece)).otherwise(piece)


def unescape(c: Column) -> Column:
    """Decode N-Triples escapes with built-in functions, in one left-to-right pass:
    the text is split into escape sequences and plain runs, each piece is
    mapped, and the pieces are joined. Only values holding a backslash pay."""
    pieces = F.regexp_extract_all(c, F.lit(_ESCAPE_TOKENS), 1)
    decoded = F.array_join(F.transform(pieces, _decode_piece), "")
    return F.when(c.contains("\\"), decoded).otherwise(c)


def file_blank_label(file: Column, label: Column) -> Column:
    """A blank label made local to its file: 'f' + hex of the UTF-8 path + '_' + label.

    The hex part has no '_', so the mapping is one-to-one and reversible."""
    return F.concat(F.lit("f"), F.hex(F.encode(file, "UTF-8")), F.lit("_"), label)


def _term_columns(term: Column, file: Column, prefix: str, with_literal: bool) -> dict[str, Column]:
    first = F.substring(term, 1, 1)
    kind = F.when(first == "<", F.lit("iri")).when(first == "_", F.lit("blank")).when(first == '"', F.lit("literal"))
    iri_value = unescape(_strip_brackets(term))
    blank_value = file_blank_label(file, F.substring(term, 3, 1 << 30)) if file is not None else F.substring(
        term, 3, 1 << 30
    )
    cols = {f"{prefix}_kind": kind}
    value = F.when(kind == "iri", iri_value).when(kind == "blank", blank_value)
    if with_literal:
        # Language tags and IRIs hold no '"', so the text ends at the last quote.
        suffix = F.substring_index(term, '"', -1)
        body = F.substring(term, F.lit(2), F.length(term) - F.length(suffix) - 2)
        lang = F.when(suffix.startswith("@"), F.substring(suffix, F.lit(2), F.length(suffix) - 1))
        dt = F.when(suffix.startswith("^^<"), F.substring(suffix, F.lit(4), F.length(suffix) - 4))
        value = value.when(kind == "literal", unescape(body))
        cols[f"{prefix}_lang"] = F.when(kind == "literal", lang)
        cols[f"{prefix}_dt"] = F.when(kind == "literal", unescape(dt))
    cols[prefix] = value
    return cols


def _strip_brackets(c: Column) -> Column:
    """'<x>' to 'x'."""
    return F.substring(c, F.lit(2), F.length(c) - 2)


def parse_lines(lines: DataFrame, file_col: str = "file", line_col: str = "line", number_col: str = "line_no",
                local_blanks: bool = True, syntax: str | None = None) -> DataFrame:
    """Parse raw lines into one row per line: the file, the line number, a
    ``status`` ('skip' for empty and comment lines, 'ok', or 'bad') and the
    eight quad columns, which are meaningful for 'ok' lines only.

    The grammar follows each file's extension, in any case: '.nt' takes
    three terms, '.nq' an optional graph IRI as a fourth. Other extensions
    are 'bad'. ``syntax`` ('ntriples' or 'nquads') overrides the extension
    for every file. IRIs must be absolute after escapes are decoded.
    """
    file = F.col(file_col)
    forced = {"ntriples": ".nt", "nquads": ".nq"}
    if syntax is not None and syntax not in forced:
        raise ValueError(f"not a line syntax: {syntax!r}")
    ext = F.lit(forced[syntax]) if syntax else F.lower(F.regexp_extract(file, r"(\.[^./]*)$", 1))
    text = F.regexp_replace(F.col(line_col), r"\r\z", "")
    nt = statement_pattern(False)
    nq = statement_pattern(True)
    staged = lines.select(
        file.alias("file"),
        F.col(number_col).cast("long").alias("line_no"),
        ext.alias("_ext"),
        text.alias("_text"),
    )
    t = F.col("_text")
    # One regular expression per syntax, chosen by extension. The pattern is
    # a constant per branch, so Spark compiles it once.
    def grp(i: int) -> Column:
        return (
            F.when(F.col("_ext") == ".nt", F.regexp_extract(t, nt, i) if i <= 3 else F.lit(""))
            .when(F.col("_ext") == ".nq", F.regexp_extract(t, nq, i))
        )

    parts = staged.select(
        "file",
        "line_no",
        t.rlike(IGNORABLE).alias("_skip"),
        grp(1).alias("_s"),
        grp(2).alias("_p"),
        grp(3).alias("_o"),
        grp(4).alias("_g"),
    )
    # Status comes from the raw matched text only, so it stays cheap and is not
    # repeated inside every decoded column. IRIs must be absolute.
    relative = r"^<(?![A-Za-z][A-Za-z0-9+.\-]*:)"
    relative_dt = r"\^\^<(?![A-Za-z][A-Za-z0-9+.\-]*:)[^>]*>$"
    absolute = (
        ~F.col("_s").rlike(relative)
        & ~F.col("_p").rlike(relative)
        & ~F.col("_o").rlike(relative)
        & ~F.col("_o").rlike(relative_dt)
        & ~F.col("_g").rlike(relative)
    )
    status = (
        F.when(F.col("_skip"), F.lit("skip"))
        .when(F.coalesce(F.col("_s") != "", F.lit(False)) & F.coalesce(absolute, F.lit(False)), F.lit("ok"))
        .otherwise(F.lit("bad"))
    )
    fcol = F.col("file") if local_blanks else None
    s = _term_columns(F.col("_s"), fcol, "s", False)
    o = _term_columns(F.col("_o"), fcol, "o", True)
    p = unescape(_strip_brackets(F.col("_p")))
    g = F.when(F.col("_g") != "", unescape(_strip_brackets(F.col("_g"))))
    return parts.select(
        "file",
        "line_no",
        status.alias("status"),
        s["s_kind"].alias("s_kind"),
        s["s"].alias("s"),
        p.alias("p"),
        o["o_kind"].alias("o_kind"),
        o["o"].alias("o"),
        o["o_lang"].alias("o_lang"),
        o["o_dt"].alias("o_dt"),
        g.alias("g"),
    )


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """Lines that are neither ignorable nor a valid statement: file, line_no."""
    return parsed.where(F.col("status") == "bad").select("file", "line_no")


def rejected_files(parsed: DataFrame) -> DataFrame:
    """One row per file holding a malformed line, with its first bad line number."""
    return (
        parsed.where(F.col("status") == "bad")
        .groupBy("file")
        .agg(F.min("line_no").alias("first_bad_line"), F.count(F.lit(1)).alias("bad_lines"))
    )


def accepted_quads(parsed: DataFrame) -> DataFrame:
    """Quads of files with no malformed line (whole-file rejection), as parsed;
    repeats are kept so callers choose where to de-duplicate."""
    bad = parsed.where(F.col("status") == "bad").select("file").distinct()
    ok = parsed.where(F.col("status") == "ok")
    return ok.join(bad, "file", "left_anti").select("file", *QUAD_COLUMNS)


def read_line_files(spark, paths, local_blanks: bool = True) -> DataFrame:
    """Read .nt / .nq text files into parsed lines (see ``parse_lines``).

    Files are split by line across tasks; the line number is not needed for
    parsing, so the file's byte offset order is not kept across splits."""
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file"), F.lit(None).cast("long").alias("line_no"), F.col("value").alias("line")
    )
    return parse_lines(raw, local_blanks=local_blanks)
