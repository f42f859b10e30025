"""Analytics over the catalogue of people, organisations and works.

Each job is a few pattern scans, joins on the shared variables and one
grouped aggregate. Hot authors and organisations are handled by partial
aggregation before the shuffle and by AQE's skew-join splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import values as vf
from ..operators.term_aggregates import sum_terms
from ..terms import IRI, RDF_TYPE
from .inputs import DEF, store, with_store


def _pairs(q: DataFrame, predicate: str, s_name: str, o_name: str, o_iri_only: bool = True) -> DataFrame:
    """Subject and object values of one predicate's IRI statements."""
    cond = (F.col("p") == predicate) & (F.col("s_kind") == IRI)
    if o_iri_only:
        cond = cond & (F.col("o_kind") == IRI)
    return q.where(cond).select(F.col("s").alias(s_name), F.col("o").alias(o_name))


def org_work_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per organisation: distinct names, distinct works of its members, and the
    sum of those works' valid integer page counts (NULL when there are none)."""
    q = store(spark, data_dir)
    orgs = q.where(
        (F.col("p") == RDF_TYPE) & (F.col("s_kind") == IRI) & (F.col("o_kind") == IRI)
        & (F.col("o") == DEF + "Organization")
    ).select(F.col("s").alias("o")).distinct()
    names = q.where((F.col("p") == DEF + "name") & (F.col("s_kind") == IRI)).select(
        F.col("s").alias("o"), F.struct("o_kind", "o", "o_lang", "o_dt").alias("name")
    )
    named = orgs.join(names, "o").groupBy("o").agg(F.count_distinct("name").cast("long").alias("name_count"))
    members = _pairs(q, DEF + "memberOf", "a", "o")
    # A work is an IRI or a blank node, so its kind belongs to its name.
    work = F.struct("s_kind", "s").alias("w")
    authored = q.where((F.col("p") == DEF + "authoredBy") & (F.col("o_kind") == IRI)).select(work, F.col("o").alias("a"))
    org_works = members.join(authored, "a").select("o", "w").distinct()
    page = F.struct(F.lit("literal").alias("kind"), F.col("o").alias("value"), F.col("o_lang").alias("lang"),
                    F.col("o_dt").alias("datatype"))
    pages = (
        q.where((F.col("p") == DEF + "pages") & (F.col("o_kind") == "literal"))
        .select(work, F.col("o"), F.col("o_lang"), F.col("o_dt"))
        .where(vf.valid_integer(page))
        .select("w", page.alias("page"))
        .distinct()
    )
    works = org_works.groupBy("o").agg(F.count(F.lit(1)).cast("long").alias("works"))
    sums = sum_terms(org_works.join(pages, "w"), ["o"], "page")
    return named.join(works, "o", "left").join(sums, "o", "left").select(
        "o", "name_count", F.coalesce(F.col("works"), F.lit(0).cast("long")).alias("works"),
        F.col("total.value").try_cast("decimal(38,0)").alias("pages"),
    )


ORG_WORK_COUNTS_SQL = with_store(f"""
, orgs AS (SELECT DISTINCT s AS o FROM store WHERE p = '{RDF_TYPE}' AND s_kind = 'iri' AND o_kind = 'iri'
           AND o = '{DEF}Organization'),
named AS (SELECT orgs.o, count(DISTINCT (st.o_kind, st.o, st.o_lang, st.o_dt)) AS name_count
          FROM orgs JOIN store st ON st.s = orgs.o AND st.s_kind = 'iri' AND st.p = '{DEF}name' GROUP BY orgs.o),
org_works AS (SELECT DISTINCT m.o AS o, (a.s_kind, a.s) AS w FROM store m JOIN store a ON a.o = m.s
              WHERE m.p = '{DEF}memberOf' AND m.s_kind = 'iri' AND m.o_kind = 'iri'
                AND a.p = '{DEF}authoredBy' AND a.o_kind = 'iri'),
pages AS (SELECT w, sum(TRY_CAST(v AS DECIMAL(38,0))) AS work_pages FROM (
            SELECT DISTINCT (s_kind, s) AS w, o AS v FROM store WHERE p = '{DEF}pages'
              AND o_kind = 'literal' AND o_dt = 'http://www.w3.org/2001/XMLSchema#integer'
              AND regexp_matches(o, '^[+-]?[0-9]+$')) GROUP BY w),
per_org AS (SELECT ow.o, count(*) AS works, sum(work_pages) AS pages FROM org_works ow
            LEFT JOIN pages ON pages.w = ow.w GROUP BY ow.o)
SELECT named.o, named.name_count, coalesce(per_org.works, 0) AS works, CAST(per_org.pages AS DECIMAL(38,0)) AS pages
FROM named LEFT JOIN per_org ON per_org.o = named.o""")


def most_cited_works(spark: SparkSession, data_dir: str, top: int = 25) -> DataFrame:
    """The ``top`` cited IRIs by number of distinct citing subjects, ties by IRI.

    Citations are counted with partial aggregation; the ranking keeps only
    ``top`` rows per partition before the final merge."""
    q = store(spark, data_dir)
    cites = q.where((F.col("p") == DEF + "cites") & (F.col("o_kind") == IRI)).select(
        F.col("o").alias("work"), F.struct("s_kind", "s").alias("citing")
    )
    counted = cites.groupBy("work").agg(F.count_distinct("citing").cast("long").alias("citations"))
    order = [F.col("citations").desc(), F.col("work").asc()]
    best = counted.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast(T.IntegerType()).alias("rank"), "work", "citations"
    )


MOST_CITED_WORKS_SQL = with_store(f"""
SELECT CAST(row_number() OVER (ORDER BY citations DESC, work) AS INTEGER) AS rank, work, citations FROM (
  SELECT o AS work, count(DISTINCT (s_kind, s)) AS citations FROM store
  WHERE p = '{DEF}cites' AND o_kind = 'iri' GROUP BY o)
ORDER BY citations DESC, work LIMIT 25""")


def coauthor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each unordered pair of people, the number of distinct works both wrote.

    Authorship is de-duplicated to (work, person) first, so copies in several
    graphs count once; the self-join on the work emits each pair once per
    shared work, which is what the count needs, and the count is combined
    map-side before the shuffle on the pair."""
    q = store(spark, data_dir)
    authorship = q.where((F.col("p") == DEF + "authoredBy") & (F.col("o_kind") == IRI)).select(
        F.struct("s_kind", "s").alias("w"), F.col("o").alias("person")
    ).distinct()
    left = authorship.select("w", F.col("person").alias("a"))
    right = authorship.select("w", F.col("person").alias("b"))
    pairs = left.join(right, "w").where(F.col("a") < F.col("b"))
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).cast("long").alias("shared"))


COAUTHOR_PAIRS_SQL = with_store(f"""
, authorship AS (SELECT DISTINCT s_kind, s, o AS person FROM store WHERE p = '{DEF}authoredBy' AND o_kind = 'iri')
SELECT x.person AS a, y.person AS b, count(*) AS shared
FROM authorship x JOIN authorship y ON x.s_kind = y.s_kind AND x.s = y.s AND x.person < y.person
GROUP BY x.person, y.person""")
