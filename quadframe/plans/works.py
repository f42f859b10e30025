"""Jobs about the catalogue's works and places: one table row per work, author
careers, and each place's way up the place hierarchy."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import exact
from ..functions import values as vf
from ..operators.lookup import lookup_side
from ..operators.term_aggregates import sum_terms
from ..session import save_as, work_path
from ..terms import LITERAL, RDF_TYPE, object_term
from .inputs import DEF, dump_rows

_WORK = ["work_kind", "work"]


def _facts(q: DataFrame, *predicates: str) -> DataFrame:
    """Distinct objects of the given predicates for each subject, over all graphs."""
    return q.where(F.col("p").isin(*[DEF + p for p in predicates])).select(
        F.col("s_kind").alias("work_kind"), F.col("s").alias("work"), F.regexp_extract("p", "[^#]*$", 0).alias("fact"),
        "o_kind", "o", "o_lang", "o_dt").distinct()


def _day(t: Column) -> Column:
    """The day of a valid xsd:date, without its zone."""
    day = F.regexp_extract(t.getField("value"), r"^-?[0-9]+-[0-9]{2}-[0-9]{2}", 0)
    return F.when(vf.valid_date(t), day.try_cast("date"))


def works_table(spark: SparkSession, data_dir: str, name: str = "works", left_out: str = "works_left_out") -> DataFrame:
    """One row per work with typed columns, saved as view ``name``.

    Arrays hold distinct values in code-point order, the smallest valid value
    stands for a date, page count or score. Values that are not valid are listed
    in view ``left_out`` with their work."""
    q = dump_rows(spark, data_dir)
    works = q.where((F.col("p") == RDF_TYPE) & (F.col("o_kind") == "iri") & (F.col("o") == DEF + "Work")).select(
        F.col("s_kind").alias("work_kind"), F.col("s").alias("work")).distinct()
    facts = _facts(q, "title", "authoredBy", "published", "pages", "score").join(works, _WORK, "left_semi")
    t = object_term()
    typed = facts.withColumns({
        "published": F.when(F.col("fact") == "published", _day(t)),
        "pages": F.when((F.col("fact") == "pages") & vf.valid_integer(t), F.col("o").try_cast("decimal(38,0)")),
        "score": F.when((F.col("fact") == "score") & vf.valid_decimal(t), F.col("o").try_cast("double")),
    })
    save_as(typed.where(F.col("fact").isin("published", "pages", "score") & F.expr("published IS NULL AND pages IS NULL AND score IS NULL"))
            .select(*_WORK, "fact", "o_kind", "o", "o_lang", "o_dt"), left_out)

    is_title = (F.col("fact") == "title") & (F.col("o_kind") == LITERAL)
    is_author = (F.col("fact") == "authoredBy") & (F.col("o_kind") != LITERAL)
    described = typed.groupBy(*_WORK).agg(
        F.array_sort(F.collect_set(F.when(is_title, F.struct(F.col("o").alias("text"), F.col("o_lang").alias("lang"))))).alias("titles"),
        F.array_sort(F.collect_set(F.when(is_author, F.struct(F.col("o_kind").alias("kind"), F.col("o").alias("value"))))).alias("authors"),
        *[F.min(c).alias(c) for c in ("published", "pages", "score")],
    )
    # An identifier node is a DOI if its scheme says so; its value is the text.
    ids = _facts(q, "identifier").where(F.col("o_kind") != LITERAL).select(*_WORK, F.col("o_kind").alias("id_kind"), F.col("o").alias("id"))
    parts = _facts(q, "scheme", "value").where(F.col("o_kind") == LITERAL).withColumnsRenamed({"work_kind": "id_kind", "work": "id"})
    # Only ASCII letters fold, so the Kelvin sign and its like stay apart.
    schemes = parts.where((F.col("fact") == "scheme") & F.col("o").rlike(r"^[Dd][Oo][Ii]\z")).select("id_kind", "id").distinct()
    texts = parts.where(F.col("fact") == "value").join(schemes, ["id_kind", "id"], "left_semi").select("id_kind", "id", F.col("o").alias("doi"))
    dois = ids.join(texts, ["id_kind", "id"]).groupBy(*_WORK).agg(F.array_sort(F.collect_set("doi")).alias("dois"))

    table = works.join(described, _WORK, "left").join(dois, _WORK, "left")
    filled = {c: F.coalesce(c, F.array().cast(kind)) for c, kind in (
        ("titles", "array<struct<text:string,lang:string>>"), ("authors", "array<struct<kind:string,value:string>>"), ("dois", "array<string>"))}
    return save_as(table.withColumns(filled).select(*_WORK, "titles", "authors", "dois", "published", "pages", "score"), name)


def author_career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author's total pages, mean score, first and last publication date, as terms."""
    q = dump_rows(spark, data_dir)
    written = q.where(F.col("p") == DEF + "authoredBy").select(
        F.col("s_kind").alias("work_kind"), F.col("s").alias("work"), object_term().alias("a")).distinct()
    t = object_term()
    facts = _facts(q, "pages", "score", "published").select(*_WORK, "fact", t.alias("t"), vf.valid_integer(t).alias("whole"),
                                                            vf.valid_decimal(t).alias("decimal"), vf.valid_date(t).alias("dated"))
    career = lookup_side(written.join(facts.where("fact = 'pages' AND whole OR fact = 'score' AND decimal OR fact = 'published' AND dated"), _WORK))
    pages = sum_terms(career.where("fact = 'pages'"), ["a"], "t").select("a", F.col("total").alias("total_pages"))
    scores = sum_terms(career.where("fact = 'score'"), ["a"], "t").select("a", F.col("mean").alias("mean_score"))

    text = F.col("t.value")
    part = lambda i: F.regexp_extract(text, vf.DATE_PATTERN, i)

    def day(descending: bool) -> Column:
        return F.struct(exact.sort_key(part(1), descending).alias("year"), *[exact.sort_key(part(i), descending).alias(n) for i, n in ((2, "month"), (3, "day"))],
                        text.alias("text"), F.col("t").alias("term"))

    dates = career.where("fact = 'published'").groupBy("a").agg(
        F.min(day(False)).getField("term").alias("first_date"), F.min(day(True)).getField("term").alias("last_date"))
    return written.select("a").distinct().join(pages, "a", "left").join(scores, "a", "left").join(dates, "a", "left").select(
        "a", "total_pages", "mean_score", "first_date", "last_date")


def shortest_place_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each place, the fewest steps up the place hierarchy to a root.

    The search starts at all roots at once and goes down one level at a time, so
    every place is reached by its shortest way first. Of equally short ways the one
    through the smallest IRIs stays. Places on cycles without a way out have none."""
    q = dump_rows(spark, data_dir).where("s_kind = 'iri' AND o_kind = 'iri'")
    places = q.where((F.col("p") == RDF_TYPE) & (F.col("o") == DEF + "Place")).select(F.col("s").alias("place")).distinct()
    path = work_path(spark, "place-levels")
    open_links = os.path.join(path, "links")
    levels = os.path.join(path, "levels")
    q.where((F.col("p") == DEF + "locatedIn") & (F.col("s") != F.col("o"))).select(
        F.col("s").alias("place"), F.col("o").alias("above")).distinct().write.parquet(f"{open_links}/0")
    links = spark.read.parquet(f"{open_links}/0")
    reached = places.union(links.select("above")).distinct().join(links, "place", "left_anti").select("place", F.array("place").alias("path"))
    depth = 0
    while True:
        reached.write.parquet(f"{levels}/depth={depth}")
        reached = spark.read.parquet(f"{levels}/depth={depth}")
        if reached.isEmpty():
            break
        # Links of places that were reached lead to no shorter way.
        links.join(reached, "place", "left_anti").write.parquet(f"{open_links}/{depth + 1}")
        links = spark.read.parquet(f"{open_links}/{depth + 1}")
        above = reached.select(F.col("place").alias("above"), "path")
        reached = links.join(above, "above").groupBy("place").agg(F.min("path").alias("path")).select(
            "place", F.concat(F.array("place"), "path").alias("path"))
        depth += 1
    ways = spark.read.schema("place string, path array<string>").parquet(levels)
    return places.join(ways.select("place", "path"), "place", "left").select(
        "place", "path", F.element_at("path", -1).alias("root"), (F.size("path") - 1).cast("long").alias("depth")
    ).withColumn("depth", F.when(F.col("path").isNotNull(), F.col("depth")))
