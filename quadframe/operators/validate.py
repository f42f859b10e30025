"""Well-formedness rules for quads, and the store as the set of valid quads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..terms import QUAD_COLUMNS, SORT_KEY

# Column caps of the dictionary-encoded relational layout, in characters.
IRI_CAP = 1024
LITERAL_CAP = 1250
LANG_CAP = 16
BLANK_CAP = 64

# Rule names, in the order they are reported.
STRUCTURE_RULES = [
    "subject_kind",
    "subject_missing",
    "predicate_missing",
    "object_kind",
    "object_missing",
    "lang_and_datatype",
    "lang_or_datatype_on_node",
    "empty_graph",
]
LIMIT_RULES = ["iri_too_long", "literal_too_long", "lang_too_long", "blank_too_long"]

#: Bytes of the files behind one piece of a large table, and the most pieces.
PIECE_BYTES, MOST_PIECES = 1 << 20, 10_000
#: Spark gives sizes above this to tables whose size it does not know.
UNKNOWN_BYTES = 1 << 60


def _rule_checks(prefix: str = "", limits: bool = False) -> list[tuple[str, Column]]:
    s_kind, s, p, o_kind, o, o_lang, o_dt, g = (F.col(prefix + n) for n in QUAD_COLUMNS)
    checks = [
        ("subject_kind", ~F.coalesce(s_kind.isin("iri", "blank"), F.lit(False))),
        ("subject_missing", s.isNull() | (s == "")),
        ("predicate_missing", p.isNull() | (p == "")),
        ("object_kind", ~F.coalesce(o_kind.isin("iri", "blank", "literal"), F.lit(False))),
        ("object_missing", o.isNull()),
        ("lang_and_datatype", o_lang.isNotNull() & o_dt.isNotNull()),
        (
            "lang_or_datatype_on_node",
            (o_lang.isNotNull() | o_dt.isNotNull()) & ~F.coalesce(o_kind == "literal", F.lit(False)),
        ),
        ("empty_graph", F.coalesce(g == "", F.lit(False))),
    ]
    if limits:
        long_iri = (
            ((s_kind == "iri") & (F.length(s) > IRI_CAP))
            | (F.length(p) > IRI_CAP)
            | ((o_kind == "iri") & (F.length(o) > IRI_CAP))
            | (F.length(o_dt) > IRI_CAP)
            | (F.length(g) > IRI_CAP)
        )
        checks += [
            ("iri_too_long", F.coalesce(long_iri, F.lit(False))),
            ("literal_too_long", F.coalesce((o_kind == "literal") & (F.length(o) > LITERAL_CAP), F.lit(False))),
            ("lang_too_long", F.coalesce(F.length(o_lang) > LANG_CAP, F.lit(False))),
            (
                "blank_too_long",
                F.coalesce(
                    ((s_kind == "blank") & (F.length(s) > BLANK_CAP)) | ((o_kind == "blank") & (F.length(o) > BLANK_CAP)),
                    F.lit(False),
                ),
            ),
        ]
    return checks


def violations_column(prefix: str = "", limits: bool = False) -> Column:
    """Array of the rule names a row breaks, in rule order; empty when valid."""
    parts = [F.when(cond, F.lit(name)) for name, cond in _rule_checks(prefix, limits)]
    return F.array_compact(F.array(*parts))


def is_valid(prefix: str = "", limits: bool = False) -> Column:
    """True when a row breaks no rule. Written as one conjunction so it plans as a plain filter."""
    ok = None
    for _, cond in _rule_checks(prefix, limits):
        e = ~F.coalesce(cond, F.lit(True))
        ok = e if ok is None else ok & e
    return ok


def validate_quads(q: DataFrame, limits: bool = False) -> DataFrame:
    """Every input row, repeats kept, with the array of rules it breaks."""
    return q.select(*QUAD_COLUMNS, violations_column(limits=limits).alias("violations"))


def _dealt_by_range(q: DataFrame, key: list[str]) -> DataFrame:
    """``q`` dealt out by ranges of ``key``. Pieces of a large table have a fixed size, so
    tasks get no more rows as it grows. Spark chooses them if it does not know the size
    or if they would be fewer than the tasks that run at once."""
    size = int(q._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    pieces = min(size // PIECE_BYTES, MOST_PIECES)
    if size >= UNKNOWN_BYTES or pieces <= q.sparkSession.sparkContext.defaultParallelism:
        return q.repartitionByRange(*key)
    return q.repartitionByRange(pieces, *key)


def one_each(q: DataFrame, *first: str) -> DataFrame:
    """The distinct rows of a large table of quads that has few repeats.

    Rows are dealt out before repeats are dropped. Spark would otherwise look for repeats
    in each task's input first, which holds all of it in memory. They are dealt out by
    ranges of ``first`` and ``SORT_KEY``, so sorting by these needs no further shuffle."""
    key = [*first, *SORT_KEY]
    return _dealt_by_range(q, key).distinct()


def store_of(q: DataFrame, whole: bool = False) -> DataFrame:
    """The store held by a quad dump: its distinct valid rows. ``whole`` is for jobs
    that write all of it.

    The validity filter sits below the distinct, and filters that callers put
    on top are pushed below it by the optimizer (they refer only to grouping
    columns), so a pattern lookup still reaches the Parquet scan.
    """
    valid = q.select(*QUAD_COLUMNS).where(is_valid())
    return one_each(valid) if whole else valid.distinct()


def invalid_rows(q: DataFrame, limits: bool = False) -> DataFrame:
    v = validate_quads(q, limits)
    return v.where(F.size("violations") > 0)
