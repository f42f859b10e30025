"""Graph-pattern jobs over the store: single patterns, joins, filters,
projections, ordering and aggregates, each returning a bindings table.

A bindings table holds one term struct per variable (kind, value, lang,
datatype); a NULL struct is an unbound variable and duplicates are kept.
Every pattern is a pushed-down filter on the store; joins are equi-joins on
term structs, planned by Catalyst as hash or (after AQE measures a side)
broadcast joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import strings as sf
from ..functions import terms as tf
from ..functions import values as vf
from ..operators import patterns as pt
from ..operators.triangles import directed_triangles
from ..terms import RDF_TYPE, RDFS, XSD_INTEGER, iri, literal, term_struct, var
from .inputs import DEF, store, with_store

RDFS_LABEL = RDFS + "label"


def _q(spark: SparkSession, data_dir: str) -> DataFrame:
    return store(spark, data_dir)


def bind_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """?work def:authoredBy ?author over all graphs, one row per matching quad."""
    return pt.bind_pattern(_q(spark, data_dir), var("work"), iri(DEF + "authoredBy"), var("author"))


def bind_pattern_repeated_variable(spark: SparkSession, data_dir: str) -> DataFrame:
    """?x def:knows ?x: subject and object must be the same term."""
    return pt.bind_pattern(_q(spark, data_dir), var("x"), iri(DEF + "knows"), var("x"))


def bind_graph_variable(spark: SparkSession, data_dir: str) -> DataFrame:
    """GRAPH ?g { ?s rdf:type def:Work }: the default graph never binds ?g."""
    b = pt.bind_pattern(_q(spark, data_dir), var("s"), iri(RDF_TYPE), iri(DEF + "Work"), graph=var("g"))
    return b.select("g", "s")


# ?w rdf:type def:Work
WORKS = (var("w"), iri(RDF_TYPE), iri(DEF + "Work"))


def join_star_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Works with their type, title and publication date (a star on ?w)."""
    q = _q(spark, data_dir)
    return pt.join_patterns(
        q,
        [
            WORKS,
            (var("w"), iri(DEF + "title"), var("title")),
            (var("w"), iri(DEF + "published"), var("date")),
        ],
    )


def join_chain_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work to author to organisation to place (a chain)."""
    return pt.join_patterns(
        _q(spark, data_dir),
        [
            (var("w"), iri(DEF + "authoredBy"), var("a")),
            (var("a"), iri(DEF + "memberOf"), var("o")),
            (var("o"), iri(DEF + "locatedIn"), var("l")),
        ],
    )


def join_cycle_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed triangles ?a knows ?b knows ?c knows ?a; each rotation is a row.

    Planned as a degree-ordered triangle search (see ``operators.triangles``)
    rather than two chained joins, so a person known by a large share of the
    graph does not make every pair of neighbours meet on one task."""
    knows = pt.bind_pattern(_q(spark, data_dir), var("a"), iri(DEF + "knows"), var("b"))
    nodes = knows.where(F.col("b.kind").isin("iri", "blank"))
    return directed_triangles(nodes).select("a", "b", "c")


def values_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifiers whose scheme is one of an inline table of allowed values."""
    q = _q(spark, data_dir)
    bgp = pt.join_patterns(
        q, [(var("w"), iri(DEF + "identifier"), var("id")), (var("id"), iri(DEF + "scheme"), var("scheme"))]
    )
    allowed = pt.values(spark, [{"scheme": literal("doi")}, {"scheme": literal("isbn")}], ["scheme"])
    return pt.join_bindings(bgp, allowed).select("w", "id", "scheme")


def optional_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every work, with its score where one exists (OPTIONAL)."""
    q = _q(spark, data_dir)
    works = pt.bind_pattern(q, *WORKS)
    scores = pt.bind_pattern(q, var("w"), iri(DEF + "score"), var("score"))
    return pt.optional(works, scores)


def without_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Works with no abstract in any graph."""
    q = _q(spark, data_dir)
    works = pt.bind_pattern(q, *WORKS)
    abstracts = pt.bind_pattern(q, var("w"), iri(DEF + "abstract"), var("abstract")).select("w")
    return pt.without(works, abstracts)


def filter_by_value(spark: SparkSession, data_dir: str, threshold: float = 400) -> DataFrame:
    """?w def:pages ?n FILTER(?n > threshold) by numeric value; ill-typed values fail."""
    b = pt.bind_pattern(_q(spark, data_dir), var("w"), iri(DEF + "pages"), var("n"))
    return pt.filter_bindings(b, vf.numeric_compare(F.col("n"), ">", threshold))


def project_bind(spark: SparkSession, data_dir: str) -> DataFrame:
    """SELECT ?w (STRLEN(?t) AS ?len) over ?w def:title ?t; len is an xsd:integer term."""
    b = pt.bind_pattern(_q(spark, data_dir), var("w"), iri(DEF + "title"), var("t"))
    n = sf.strlen(F.col("t"))
    length = term_struct(F.when(n.isNotNull(), F.lit("literal")), n.cast("string"), F.lit(None), F.lit(XSD_INTEGER))
    return pt.project(b, "w", len=length)


def construct_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """CONSTRUCT { ?a def:wrote ?w } WHERE { ?w def:authoredBy ?a }, distinct, default graph."""
    b = pt.bind_pattern(_q(spark, data_dir), var("w"), iri(DEF + "authoredBy"), var("a"))
    return pt.construct(b, [(var("a"), iri(DEF + "wrote"), var("w"))])


def distinct_bindings(spark: SparkSession, data_dir: str) -> DataFrame:
    """SELECT DISTINCT ?a ?o WHERE { ?a def:memberOf ?o }."""
    b = pt.bind_pattern(_q(spark, data_dir), var("a"), iri(DEF + "memberOf"), var("o"))
    return pt.distinct_bindings(b)


def ask_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """ASK { ?w def:cites ?w }."""
    b = pt.bind_pattern(_q(spark, data_dir), var("w"), iri(DEF + "cites"), var("w"))
    return pt.ask(b)


def union_bindings(spark: SparkSession, data_dir: str) -> DataFrame:
    """{ ?x def:name ?label } UNION { ?x rdfs:label ?label } UNION { ?x def:title ?title }."""
    q = _q(spark, data_dir)
    names = pt.bind_pattern(q, var("x"), iri(DEF + "name"), var("label"))
    labels = pt.bind_pattern(q, var("x"), iri(RDFS_LABEL), var("label"))
    titles = pt.bind_pattern(q, var("x"), iri(DEF + "title"), var("title"))
    return pt.union_bindings(pt.union_bindings(names, labels), titles).select("x", "label", "title")


def order_limit_offset(spark: SparkSession, data_dir: str, offset: int = 10, limit: int = 20) -> DataFrame:
    """Works ranked by score value, highest first, ranks offset+1 to offset+limit.

    Spark plans the ORDER BY with a LIMIT as a per-partition top-k merged on
    one task, so only offset+limit rows ever leave a partition; the rank is
    then numbered over those few rows."""
    b = pt.bind_pattern(_q(spark, data_dir), var("w"), iri(DEF + "score"), var("s"))
    keys = [
        vf.numeric_value(F.col("s")).desc_nulls_last(),
        F.col("w.value").asc(),
        F.col("s.value").asc(),
        F.col("s.datatype").asc_nulls_first(),
        F.col("s.lang").asc_nulls_first(),
    ]
    top = b.withColumn("_v", vf.numeric_value(F.col("s"))).orderBy(*keys).limit(offset + limit)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*keys)).cast(T.IntegerType()))
    return ranked.where(F.col("rank") > offset).select("rank", "w", "s")


def count_works_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """?w def:authoredBy ?a GROUP BY ?a, COUNT(DISTINCT ?w)."""
    b = pt.bind_pattern(_q(spark, data_dir), var("w"), iri(DEF + "authoredBy"), var("a"))
    return pt.aggregate(b, ["a"], {"works": F.count_distinct("w").cast("long")})


def prolific_authors_having(spark: SparkSession, data_dir: str, minimum: int = 20) -> DataFrame:
    """Authors with more than ``minimum`` distinct works (HAVING)."""
    b = pt.bind_pattern(_q(spark, data_dir), var("w"), iri(DEF + "authoredBy"), var("a"))
    return pt.aggregate(b, ["a"], {"works": F.count_distinct("w").cast("long")}, having=F.col("works") > minimum)


def author_titles_concat(spark: SparkSession, data_dir: str, separator: str = " ; ") -> DataFrame:
    """GROUP_CONCAT(DISTINCT STR(?t)) of each author's work titles, with their count."""
    q = _q(spark, data_dir)
    b = pt.join_patterns(
        q, [(var("w"), iri(DEF + "authoredBy"), var("a")), (var("w"), iri(DEF + "title"), var("t"))]
    )
    texts = b.select("a", tf.str_(F.col("t")).alias("text")).where(F.col("text").isNotNull())
    return pt.group_concat_distinct(texts, "a", "text", separator).select(
        "a", F.col("text").alias("titles"), F.col("n").alias("n_titles")
    )


def score_stats_per_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum, average, minimum and maximum of work scores per organisation of
    their authors, over distinct (organisation, work, score) solutions."""
    q = _q(spark, data_dir)
    work_org = pt.join_patterns(
        q, [(var("w"), iri(DEF + "authoredBy"), var("a")), (var("a"), iri(DEF + "memberOf"), var("o"))]
    ).select("o", "w").distinct()
    scores = pt.bind_pattern(q, var("w"), iri(DEF + "score"), var("s"))
    sol = pt.join_bindings(work_org, scores).select("o", "w", "s").distinct()
    v = vf.numeric_value(F.col("s"))
    return sol.groupBy("o").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.count(v).cast("long").alias("n_numeric"),
        F.sum(v).alias("sum_score"),
        F.avg(v).alias("avg_score"),
        F.min(v).alias("min_score"),
        F.max(v).alias("max_score"),
    )


def lang_matches_filter(spark: SparkSession, data_dir: str, range_: str = "en") -> DataFrame:
    """Titles whose language tag matches a range (case-insensitive, subtags included)."""
    b = pt.bind_pattern(_q(spark, data_dir), var("w"), iri(DEF + "title"), var("t"))
    return pt.filter_bindings(b, tf.lang_matches(tf.lang(F.col("t")), range_))


def regex_filter(spark: SparkSession, data_dir: str, pattern: str = "^ka", flags: str = "i") -> DataFrame:
    """People whose literal name matches a regular expression."""
    b = pt.bind_pattern(_q(spark, data_dir), var("p"), iri(DEF + "name"), var("n"))
    return pt.filter_bindings(b, sf.regex(F.col("n"), pattern, flags))


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """YEAR and MONTH of valid xsd:date publication dates; NULL for anything else."""
    b = pt.bind_pattern(_q(spark, data_dir), var("w"), iri(DEF + "published"), var("d"))
    d = F.col("d")
    return b.select("w", "d", vf.date_year(d).alias("year"), vf.date_month(d).alias("month"))


def numeric_rounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """ABS, CEIL, FLOOR and ROUND (halves up) of numeric work scores, as terms of the
    score's datatype."""
    b = pt.bind_pattern(_q(spark, data_dir), var("w"), iri(DEF + "score"), var("s"))
    s = F.col("s")
    return b.select("w", "s", vf.sparql_abs(s).alias("abs_v"), vf.sparql_ceil(s).alias("ceil_v"),
                    vf.sparql_floor(s).alias("floor_v"), vf.sparql_round(s).alias("round_v"))


def string_functions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """STRLEN, UCASE, STRSTARTS, SUBSTR and REPLACE on person names, text as stored."""
    b = pt.bind_pattern(_q(spark, data_dir), var("p"), iri(DEF + "name"), var("n"))
    n = F.col("n")
    return b.select(
        "p",
        "n",
        sf.strlen(n).alias("strlen"),
        sf.ucase(n).alias("ucase"),
        sf.strstarts(n, "Ka").alias("starts_ka"),
        sf.substr(n, 1, 3).alias("first3"),
        sf.remove_all(n, " ").alias("no_space"),
    )


# SQL over the store stating what each job above returns. A term is a
# struct of kind, value, lang and datatype, as in the bindings tables.
def _term(kind: str, value: str, lang: str = "NULL", dt: str = "NULL") -> str:
    return f"{{'kind': {kind}, 'value': {value}, 'lang': CAST({lang} AS VARCHAR), 'datatype': CAST({dt} AS VARCHAR)}}"


def _s(t: str = "") -> str:
    return _term(f"{t}s_kind", f"{t}s")


def _o(t: str = "") -> str:
    return _term(f"{t}o_kind", f"{t}o", f"{t}o_lang", f"{t}o_dt")


_NUMERIC_SQL = (
    "(o_kind = 'literal' AND ((o_dt = 'http://www.w3.org/2001/XMLSchema#integer' AND regexp_matches(o, '^[+-]?[0-9]+$'))"
    " OR (o_dt = 'http://www.w3.org/2001/XMLSchema#decimal' AND regexp_matches(o, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$'))"
    " OR (o_dt = 'http://www.w3.org/2001/XMLSchema#double' AND regexp_matches(o,"
    " '^([+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?INF|NaN)$'))))"
)
_VALUE_SQL = "CAST(replace(o, 'INF', 'Infinity') AS DOUBLE)"

BIND_PATTERN_SQL = with_store(f"SELECT {_s()} AS work, {_o()} AS author FROM store WHERE p = '{DEF}authoredBy'")

BIND_PATTERN_REPEATED_VARIABLE_SQL = with_store(
    f"SELECT {_s()} AS x FROM store WHERE p = '{DEF}knows' AND o_kind = s_kind AND o = s"
)

BIND_GRAPH_VARIABLE_SQL = with_store(
    f"SELECT {_term(chr(39) + 'iri' + chr(39), 'g')} AS g, {_s()} AS s FROM store "
    f"WHERE p = '{RDF_TYPE}' AND o_kind = 'iri' AND o = '{DEF}Work' AND g IS NOT NULL"
)

JOIN_STAR_PATTERN_SQL = with_store(f"""
SELECT {_s('a.')} AS w, {_o('b.')} AS title, {_o('c.')} AS date
FROM store a JOIN store b ON b.s_kind = a.s_kind AND b.s = a.s JOIN store c ON c.s_kind = a.s_kind AND c.s = a.s
WHERE a.p = '{RDF_TYPE}' AND a.o_kind = 'iri' AND a.o = '{DEF}Work' AND b.p = '{DEF}title' AND c.p = '{DEF}published'""")

JOIN_CHAIN_PATTERN_SQL = with_store(f"""
SELECT {_s('a.')} AS w, {_o('a.')} AS a, {_o('b.')} AS o, {_o('c.')} AS l
FROM store a JOIN store b ON b.s_kind = a.o_kind AND b.s = a.o JOIN store c ON c.s_kind = b.o_kind AND c.s = b.o
WHERE a.p = '{DEF}authoredBy' AND b.p = '{DEF}memberOf' AND c.p = '{DEF}locatedIn'""")

JOIN_CYCLE_PATTERN_SQL = with_store(f"""
SELECT {_s('x.')} AS a, {_s('y.')} AS b, {_s('z.')} AS c
FROM store x JOIN store y ON y.s_kind = x.o_kind AND y.s = x.o JOIN store z ON z.s_kind = y.o_kind AND z.s = y.o
WHERE x.p = '{DEF}knows' AND y.p = '{DEF}knows' AND z.p = '{DEF}knows' AND z.o_kind = x.s_kind AND z.o = x.s""")

VALUES_JOIN_SQL = with_store(f"""
SELECT {_s('a.')} AS w, {_o('a.')} AS id, {_o('b.')} AS scheme
FROM store a JOIN store b ON b.s_kind = a.o_kind AND b.s = a.o
WHERE a.p = '{DEF}identifier' AND b.p = '{DEF}scheme' AND b.o_kind = 'literal' AND b.o IN ('doi', 'isbn')
  AND b.o_lang IS NULL AND b.o_dt IS NULL""")

OPTIONAL_JOIN_SQL = with_store(f"""
SELECT {_s('a.')} AS w, CASE WHEN b.o_kind IS NOT NULL THEN {_o('b.')} END AS score
FROM store a LEFT JOIN store b ON b.s_kind = a.s_kind AND b.s = a.s AND b.p = '{DEF}score'
WHERE a.p = '{RDF_TYPE}' AND a.o_kind = 'iri' AND a.o = '{DEF}Work'""")

WITHOUT_JOIN_SQL = with_store(f"""
SELECT {_s('a.')} AS w FROM store a
WHERE a.p = '{RDF_TYPE}' AND a.o_kind = 'iri' AND a.o = '{DEF}Work'
  AND NOT EXISTS (SELECT 1 FROM store b WHERE b.s_kind = a.s_kind AND b.s = a.s AND b.p = '{DEF}abstract')""")

FILTER_BY_VALUE_SQL = with_store(
    f"SELECT {_s()} AS w, {_o()} AS n FROM store WHERE p = '{DEF}pages' AND {_NUMERIC_SQL} AND {_VALUE_SQL} > 400"
)

PROJECT_BIND_SQL = with_store(f"""
SELECT {_s()} AS w, CASE WHEN o_kind = 'literal' THEN
  {_term(chr(39) + 'literal' + chr(39), 'CAST(length(o) AS VARCHAR)', 'NULL', chr(39) + XSD_INTEGER + chr(39))} END AS len
FROM store WHERE p = '{DEF}title'""")

CONSTRUCT_TRIPLES_SQL = with_store(f"""
SELECT DISTINCT o_kind AS s_kind, o AS s, '{DEF}wrote' AS p, s_kind AS o_kind, s AS o,
       CAST(NULL AS VARCHAR) AS o_lang, CAST(NULL AS VARCHAR) AS o_dt, CAST(NULL AS VARCHAR) AS g
FROM store WHERE p = '{DEF}authoredBy' AND o_kind IN ('iri', 'blank')""")

DISTINCT_BINDINGS_SQL = with_store(f"SELECT DISTINCT {_s()} AS a, {_o()} AS o FROM store WHERE p = '{DEF}memberOf'")

ASK_PATTERN_SQL = with_store(
    f"SELECT EXISTS (SELECT 1 FROM store WHERE p = '{DEF}cites' AND o_kind = s_kind AND o = s) AS answer"
)

UNION_BINDINGS_SQL = with_store(f"""
SELECT {_s()} AS x, {_o()} AS label, NULL AS title FROM store WHERE p = '{DEF}name'
UNION ALL SELECT {_s()}, {_o()}, NULL FROM store WHERE p = '{RDFS_LABEL}'
UNION ALL SELECT {_s()}, NULL, {_o()} FROM store WHERE p = '{DEF}title'""")

COUNT_WORKS_PER_AUTHOR_SQL = with_store(
    f"SELECT {_o()} AS a, count(DISTINCT (s_kind, s)) AS works FROM store WHERE p = '{DEF}authoredBy' GROUP BY ALL"
)

PROLIFIC_AUTHORS_HAVING_SQL = with_store(
    f"SELECT {_o()} AS a, count(DISTINCT (s_kind, s)) AS works FROM store WHERE p = '{DEF}authoredBy' GROUP BY ALL"
    " HAVING count(DISTINCT (s_kind, s)) > 20"
)

LANG_MATCHES_FILTER_SQL = with_store(
    f"SELECT {_s()} AS w, {_o()} AS t FROM store WHERE p = '{DEF}title' AND o_kind = 'literal'"
    " AND (lower(o_lang) = 'en' OR starts_with(lower(o_lang), 'en-'))"
)

REGEX_FILTER_SQL = with_store(
    f"SELECT {_s()} AS p, {_o()} AS n FROM store WHERE p = '{DEF}name' AND o_kind = 'literal'"
    " AND regexp_matches(o, '^[kK][aA]')"
)

ORDER_LIMIT_OFFSET_SQL = with_store(f"""
SELECT CAST(rank AS INTEGER) AS rank, w, s FROM (
  SELECT row_number() OVER (ORDER BY v DESC NULLS LAST, w_text, s_text, s_dt NULLS FIRST) AS rank, w, s FROM (
    SELECT {_s()} AS w, {_o()} AS s, s AS w_text, o AS s_text, o_dt AS s_dt,
           CASE WHEN {_NUMERIC_SQL} THEN {_VALUE_SQL} END AS v
    FROM store WHERE p = '{DEF}score'))
WHERE rank > 10 AND rank <= 30""")

SCORE_STATS_PER_ORG_SQL = with_store(f"""
, sol AS (
  SELECT DISTINCT m.o_kind AS ok, m.o AS ov, m.o_lang AS ol, m.o_dt AS od, a.s_kind AS wk, a.s AS wv,
         sc.o_kind, sc.o, sc.o_lang, sc.o_dt
  FROM store a JOIN store m ON m.s_kind = a.o_kind AND m.s = a.o
  JOIN store sc ON sc.s_kind = a.s_kind AND sc.s = a.s
  WHERE a.p = '{DEF}authoredBy' AND m.p = '{DEF}memberOf' AND sc.p = '{DEF}score'),
vals AS (SELECT *, CASE WHEN {_NUMERIC_SQL} THEN {_VALUE_SQL} END AS v FROM sol)
SELECT {_term('ok', 'ov', 'ol', 'od')} AS o, count(*) AS n, count(v) AS n_numeric, sum(v) AS sum_score,
       avg(v) AS avg_score, min(v) AS min_score, max(v) AS max_score
FROM vals GROUP BY ok, ov, ol, od""")
