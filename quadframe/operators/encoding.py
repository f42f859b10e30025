"""Dictionary encoding of the store: integer statement rows plus four term
dictionaries (resources, blank nodes, literals, contexts), and decoding back.

Ids are positive, unique within a dictionary and never hashes of the text.
New terms are numbered without a single-task window: they are sorted by a
range-partitioned sort, checkpointed so the order survives task retries,
numbered within each partition, and shifted by the sizes of the partitions
before them (a table with one row per partition) plus the dictionary's
previous maximum. Existing ids never change.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .lookup import lookup_side
from ..terms import QUAD_COLUMNS, null_safe_key

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33



def number_rows(df: DataFrame, order: list[Column | str], start: Column | int = 0, name: str = "id") -> DataFrame:
    """Dense ids ``start + 1 ..`` in ``order``, computed in parallel.

    ``start`` may be a column holding one value (a previous maximum)."""
    checkpoint_dir(df.sparkSession)
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    mid = F.monotonically_increasing_id()
    tagged = ordered.select("*", F.spark_partition_id().alias("_part"), mid.alias("_mid"))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset")
    )
    within = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)
    base = start if isinstance(start, Column) else F.lit(start)
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.select(
        *[c for c in df.columns], (base + F.col("_offset") + within + 1).cast("long").alias(name)
    )


def number_rows_by_group(df: DataFrame, group: str, order: list[Column | str], starts: DataFrame | None = None,
                         name: str = "id") -> DataFrame:
    """Dense ids per group in one pass: ``start + 1 ..`` within each group, in
    ``order``. ``starts`` holds (group, start) for groups that continue an
    existing numbering; other groups start at 1.

    All groups are numbered together, sorted by group first, so each group's
    rows get consecutive global ids; subtracting the group's first global id
    (a table with one row per group) and adding its start gives its own ids."""
    numbered = number_rows(df, [F.col(group).asc()] + list(order), 0, "_global")
    firsts = numbered.groupBy(group).agg(F.min("_global").alias("_first"))
    if starts is not None:
        firsts = firsts.join(starts.select(F.col(group), F.col("start").alias("_start")), group, "left")
    else:
        firsts = firsts.withColumn("_start", F.lit(0).cast("long"))
    out = numbered.join(F.broadcast(firsts), group)
    local = F.col("_global") - F.col("_first") + 1 + F.coalesce(F.col("_start"), F.lit(0).cast("long"))
    return out.select(*df.columns, local.cast("long").alias(name))


@dataclass
class Encoded:
    """An encoded store: ``triples`` (id, s_uri, s_blank, p_uri, o_uri, o_blank,
    o_literal, c_uri) and the dictionaries resources (id, uri), bnodes (id, name),
    literals (id, val, language, datatype as a resource id) and contexts (id, uri)."""

    triples: DataFrame
    resources: DataFrame
    bnodes: DataFrame
    literals: DataFrame
    contexts: DataFrame


def term_sets(q: DataFrame) -> dict[str, DataFrame]:
    """The distinct terms of each dictionary used by a set of quads."""
    iris = (
        q.where(F.col("s_kind") == "iri").select(F.col("s").alias("uri"))
        .unionByName(q.select(F.col("p").alias("uri")))
        .unionByName(q.where(F.col("o_kind") == "iri").select(F.col("o").alias("uri")))
        .unionByName(q.where(F.col("o_dt").isNotNull()).select(F.col("o_dt").alias("uri")))
        .distinct()
    )
    blanks = (
        q.where(F.col("s_kind") == "blank").select(F.col("s").alias("name"))
        .unionByName(q.where(F.col("o_kind") == "blank").select(F.col("o").alias("name")))
        .distinct()
    )
    literals = q.where(F.col("o_kind") == "literal").select(
        F.col("o").alias("val"), F.col("o_lang").alias("language"), F.col("o_dt").alias("datatype_iri")
    ).distinct()
    contexts = q.where(F.col("g").isNotNull()).select(F.col("g").alias("uri")).distinct()
    return {"resources": iris, "bnodes": blanks, "literals": literals, "contexts": contexts}


def literal_table(literals_by_iri: DataFrame, resources: DataFrame) -> DataFrame:
    """Literals with their datatype IRI replaced by the resource id.

    Datatypes in use are few and looked up in a small table, since most literals
    share one or have none."""
    used = literals_by_iri.select("datatype_iri").distinct()
    # Merged loads may hold an IRI twice; its smallest id stands for it.
    r = resources.select(F.col("uri").alias("datatype_iri"), "id").join(used, "datatype_iri", "left_semi")
    r = lookup_side(r.groupBy("datatype_iri").agg(F.min("id").alias("datatype")))
    return literals_by_iri.join(r, "datatype_iri", "left").select("id", "val", "language", "datatype")


def literal_iris(literals: DataFrame, resources: DataFrame) -> DataFrame:
    """Literals with their datatype id replaced by the IRI text."""
    used = literals.select("datatype").distinct()
    r = resources.select(F.col("id").alias("datatype"), F.col("uri").alias("datatype_iri")).join(used, "datatype", "left_semi")
    return literals.join(lookup_side(r), "datatype", "left").select("id", "val", "language", "datatype_iri")


_DICT_KEYS = {"resources": ["uri"], "bnodes": ["name"], "literals": ["val", "language", "datatype_iri"],
              "contexts": ["uri"]}


def _flat(name: str, d: DataFrame, with_id: bool) -> DataFrame:
    """One dictionary's entries as (dict, v, lang, dt[, id])."""
    keys = _DICT_KEYS[name]
    none = F.lit(None).cast("string")
    cols = [F.lit(name).alias("dict"), F.col(keys[0]).alias("v"),
            (F.col(keys[1]) if len(keys) > 1 else none).alias("lang"),
            (F.col(keys[2]) if len(keys) > 2 else none).alias("dt")]
    return d.select(*cols, *([F.col("id")] if with_id else []))


def _unflat(name: str, d: DataFrame) -> DataFrame:
    keys = _DICT_KEYS[name]
    cols = [F.col("id"), F.col("v").alias(keys[0])]
    if len(keys) > 1:
        cols += [F.col("lang").alias(keys[1]), F.col("dt").alias(keys[2])]
    return d.where(F.col("dict") == name).select(*cols)


def extend_dictionaries(q: DataFrame, existing: Encoded | None = None) -> dict[str, DataFrame]:
    """Dictionaries holding every term of ``q``: the existing entries unchanged
    plus one new entry per missing term, numbered after each dictionary's
    existing maximum. All four dictionaries are numbered in one pass."""
    needed_parts = [_flat(n, t, False) for n, t in term_sets(q).items()]
    needed = needed_parts[0]
    for part in needed_parts[1:]:
        needed = needed.unionByName(part)
    old = None
    if existing is not None:
        parts = [
            _flat("resources", existing.resources, True),
            _flat("bnodes", existing.bnodes, True),
            _flat("literals", literal_iris(existing.literals, existing.resources), True),
            _flat("contexts", existing.contexts, True),
        ]
        old = parts[0]
        for part in parts[1:]:
            old = old.unionByName(part)
    key = ["dict", "v", "lang", "dt"]
    if old is not None:
        known = old.select(*key).distinct()
        new = needed.join(known, null_safe_key(needed, known, key), "left_anti").select(*key)
        starts = old.groupBy("dict").agg(F.max("id").alias("start"))
    else:
        new, starts = needed, None
    order = [F.col(c).asc_nulls_first() for c in ("v", "lang", "dt")]
    numbered = number_rows_by_group(new, "dict", order, starts)
    merged = numbered if old is None else old.select(*key, "id").unionByName(numbered)
    return {name: _unflat(name, merged) for name in _DICT_KEYS}


def encode_quads(q: DataFrame, dictionaries: dict[str, DataFrame]) -> DataFrame:
    """Each quad with s_id, p_id, o_id and g_id (NULL in the default graph).

    Predicates and graphs are few: the resource dictionary is cut down to the
    predicates in use by a semi-join, and that table and the graph dictionary
    are broadcast when a size check allows, so a hot predicate or graph never
    becomes one shuffle key. Subjects and objects are shuffled joins on the
    term (AQE splits a hot subject)."""
    res, bn, lit, ctx = (dictionaries[k] for k in ("resources", "bnodes", "literals", "contexts"))
    subj = res.select(F.lit("iri").alias("s_kind"), F.col("uri").alias("s"), F.col("id").alias("s_id")).unionByName(
        bn.select(F.lit("blank").alias("s_kind"), F.col("name").alias("s"), F.col("id").alias("s_id"))
    )
    preds = lookup_side(res.join(q.select(F.col("p").alias("uri")).distinct(), "uri", "left_semi").select(
        F.col("uri").alias("p"), F.col("id").alias("p_id")
    ))
    obj = (
        res.select(F.lit("iri").alias("o_kind"), F.col("uri").alias("o"), F.lit(None).cast("string").alias("o_lang"),
                   F.lit(None).cast("string").alias("o_dt"), F.col("id").alias("o_id"))
        .unionByName(bn.select(F.lit("blank").alias("o_kind"), F.col("name").alias("o"),
                               F.lit(None).cast("string").alias("o_lang"), F.lit(None).cast("string").alias("o_dt"),
                               F.col("id").alias("o_id")))
        .unionByName(lit.select(F.lit("literal").alias("o_kind"), F.col("val").alias("o"),
                                F.col("language").alias("o_lang"), F.col("datatype_iri").alias("o_dt"),
                                F.col("id").alias("o_id")))
    )
    graphs = lookup_side(ctx.select(F.col("uri").alias("g"), F.col("id").alias("g_id")))
    base = q.select(*QUAD_COLUMNS)
    j = base.join(subj, ["s_kind", "s"], "left").join(preds, "p", "left")
    ok = ["o_kind", "o", "o_lang", "o_dt"]
    j = j.join(obj, null_safe_key(j, obj, ok), "left").select(*[j[c] for c in j.columns], obj["o_id"])
    j = j.join(graphs, "g", "left")
    return j.select(*QUAD_COLUMNS, "s_id", "p_id", "o_id", "g_id")


def encoded_tables(encoded_quads: DataFrame, dictionaries: dict[str, DataFrame]) -> Encoded:
    """The five tables of the encoded layout; statement ids follow (p_id, s_id, o_id, g_id)."""
    t = encoded_quads.select(
        F.when(F.col("s_kind") == "iri", F.col("s_id")).alias("s_uri"),
        F.when(F.col("s_kind") == "blank", F.col("s_id")).alias("s_blank"),
        F.col("p_id").alias("p_uri"),
        F.when(F.col("o_kind") == "iri", F.col("o_id")).alias("o_uri"),
        F.when(F.col("o_kind") == "blank", F.col("o_id")).alias("o_blank"),
        F.when(F.col("o_kind") == "literal", F.col("o_id")).alias("o_literal"),
        F.col("g_id").alias("c_uri"),
    )
    order = [F.col(c).asc_nulls_first() for c in ["p_uri", "s_uri", "s_blank", "o_uri", "o_blank", "o_literal", "c_uri"]]
    triples = number_rows(t, order).select("id", "s_uri", "s_blank", "p_uri", "o_uri", "o_blank", "o_literal", "c_uri")
    res = dictionaries["resources"]
    return Encoded(
        triples=triples,
        resources=res.select("id", "uri"),
        bnodes=dictionaries["bnodes"].select("id", "name"),
        literals=literal_table(dictionaries["literals"], res),
        contexts=dictionaries["contexts"].select("id", "uri"),
    )


def term_dictionary(encoded: Encoded) -> DataFrame:
    """All terms in one table: ``kind`` and ``id``, and ``term`` with text, language and datatype id."""
    def entries(kind: str, d: DataFrame, text: str, lang: str = "NULL", datatype: str = "NULL") -> DataFrame:
        return d.selectExpr(f"'{kind}' AS kind", "id", f"struct({text} AS text, CAST({lang} AS string) AS lang, CAST({datatype} AS long) AS datatype) AS term")

    return (
        entries("iri", encoded.resources, "uri")
        .unionByName(entries("blank", encoded.bnodes, "name"))
        .unionByName(entries("literal", encoded.literals, "val", "language", "datatype"))
    )


def with_terms(encoded: Encoded) -> DataFrame:
    """The statement rows with ``s_kind``, ``o_kind`` and the terms ``s_term``, ``p_term`` and ``o_term``.

    Every statement has one subject and one object, so their (kind, id) is never
    NULL and spreads over the tasks. The few predicates in use are looked up in a
    small table."""
    terms = term_dictionary(encoded)
    t = encoded.triples
    kind = {"s": F.when(t.s_uri.isNotNull(), "iri").otherwise("blank"),
            "o": F.when(t.o_uri.isNotNull(), "iri").when(t.o_blank.isNotNull(), "blank").otherwise("literal")}
    t = t.withColumns({"s_kind": kind["s"], "s_id": F.coalesce("s_uri", "s_blank"),
                       "o_kind": kind["o"], "o_id": F.coalesce("o_uri", "o_blank", "o_literal")})
    for side in "so":
        t = t.join(terms.select(F.col("kind").alias(f"{side}_kind"), F.col("id").alias(f"{side}_id"), F.col("term").alias(f"{side}_term")),
                   [f"{side}_kind", f"{side}_id"], "left")
    used = encoded.triples.select(F.col("p_uri").alias("id")).distinct()
    predicates = terms.where("kind = 'iri'").join(used, "id", "left_semi").select(F.col("id").alias("p_uri"), F.col("term").alias("p_term"))
    return t.join(lookup_side(predicates), "p_uri", "left")


def decode(encoded: Encoded) -> DataFrame:
    """Integer statement rows back to quads, with ``statement_id``.

    Datatypes and graphs in use are few and looked up in small tables."""
    used = encoded.literals.select(F.col("datatype").alias("id")).where("id IS NOT NULL").distinct()
    datatypes = encoded.resources.join(used, "id", "left_semi").select(F.col("id").alias("dt_id"), F.col("uri").alias("o_dt"))
    graphs = encoded.contexts.select(F.col("id").alias("c_uri"), F.col("uri").alias("g"))
    return (
        with_terms(encoded).withColumn("dt_id", F.col("o_term.datatype"))
        .join(lookup_side(datatypes), "dt_id", "left")
        .join(lookup_side(graphs), "c_uri", "left")
        .select(F.col("id").alias("statement_id"), "s_kind", F.col("s_term.text").alias("s"), F.col("p_term.text").alias("p"),
                "o_kind", F.col("o_term.text").alias("o"), F.col("o_term.lang").alias("o_lang"), "o_dt", "g")
    )


def encode_terms(q: DataFrame, existing: Encoded | None = None) -> tuple[DataFrame, Encoded]:
    """Encode quads in one call: extend (or build) the dictionaries, look up every
    quad's ids, and lay out the five encoded tables.

    Returns the quads with s_id, p_id, o_id and g_id, and the encoded tables.
    Existing ids never change; new terms are numbered after each dictionary's
    maximum. The dictionaries are checkpointed, since every position's lookup
    reads them again."""
    checkpoint_dir(q.sparkSession)
    dictionaries = {k: v.checkpoint() for k, v in extend_dictionaries(q, existing).items()}
    if existing is None:
        encoded_quads = encode_quads(q, dictionaries)
    else:
        # Merged loads may hold a term twice; its smallest id stands for it.
        single = {k: d.groupBy(*[c for c in d.columns if c != "id"]).agg(F.min("id").alias("id")) for k, d in dictionaries.items()}
        encoded_quads = encode_quads(q, single)
    # The layout below reads these ids too, so the joins run once.
    encoded_quads = encoded_quads.checkpoint()
    return encoded_quads, encoded_tables(encoded_quads, dictionaries)


def _merged(entries: DataFrame, key: list[str]) -> DataFrame:
    """Entries with ``keep``, the smallest id of those with the same ``key``."""
    same = entries.groupBy(*[F.col(c).alias(f"{c}_") for c in key]).agg(F.min("id").alias("keep"))
    equal = [F.col(c).eqNullSafe(F.col(f"{c}_")) for c in key]
    # Read several times, so it is written once.
    return lookup_side(entries.join(same, equal).select(*entries.columns, "keep"))


def repair(encoded: Encoded) -> tuple[DataFrame, Encoded]:
    """The broken statements with their ``reasons``, and the repaired tables.

    A statement is broken without exactly one subject and one object, if an id it
    refers to has no entry, or if its literal has a language and a datatype or a
    datatype without entry. Entries with equal text merge into the one with the
    smallest id, and so do statements that are then equal."""
    res = _merged(encoded.resources.select("id", "uri").distinct(), ["uri"])
    bn = _merged(encoded.bnodes.select("id", "name").distinct(), ["name"])
    ctx = _merged(encoded.contexts.select("id", "uri").distinct(), ["uri"])
    kept = lambda d, name: d.groupBy(F.col("id").alias(name)).agg(F.min("keep").alias(f"{name}_keep"))
    lit = encoded.literals.distinct().join(kept(res, "datatype"), "datatype", "left").select(
        "id", "val", "language", F.col("datatype_keep").alias("datatype"),
        F.when(F.col("language").isNotNull() & F.col("datatype").isNotNull(), "lang_and_datatype")
        .when(F.col("datatype").isNotNull() & F.col("datatype_keep").isNull(), "datatype_missing").alias("fault"))
    lit = _merged(lit, ["val", "language", "datatype", "fault"])

    none = F.lit(None).cast("string")
    entries = (
        res.select(F.lit("uri").alias("kind"), "id", "keep", none.alias("fault"))
        .unionByName(bn.select(F.lit("blank").alias("kind"), "id", "keep", none.alias("fault")))
        .unionByName(lit.select(F.lit("literal").alias("kind"), "id", "keep", "fault"))
        .groupBy("kind", "id").agg(F.min("keep").alias("keep"), F.min("fault").alias("fault"))
    )
    columns = {"s": ["s_uri", "s_blank"], "o": ["o_uri", "o_blank", "o_literal"]}
    t = encoded.triples
    for side, names in columns.items():
        kind = F.coalesce(*[F.when(F.col(c).isNotNull(), F.lit(c[2:])) for c in names])
        t = t.withColumns({f"{side}_kind": kind, f"{side}_id": F.coalesce(*names),
                           f"{side}_set": sum(F.col(c).isNotNull().cast("int") for c in names)})
        found = entries.select(F.col("kind").alias(f"{side}_kind"), F.col("id").alias(f"{side}_id"),
                               F.col("keep").alias(f"{side}_keep"), F.col("fault").alias(f"{side}_fault"))
        t = t.join(found, [f"{side}_kind", f"{side}_id"], "left")
    # The predicates and graphs in use are few, so their entries are small tables.
    used = encoded.triples.select("p_uri").distinct()
    t = t.join(lookup_side(kept(res, "p_uri").join(used, "p_uri", "left_semi")), "p_uri", "left")
    t = t.join(lookup_side(kept(ctx, "c_uri")), "c_uri", "left")
    missing = (
        (F.col("s_id").isNotNull() & F.col("s_keep").isNull()) | (F.col("o_id").isNotNull() & F.col("o_keep").isNull())
        | F.col("p_uri_keep").isNull() | (F.col("c_uri").isNotNull() & F.col("c_uri_keep").isNull()))
    reasons = F.array_compact(F.array(
        F.when(F.col("s_set") != 1, "subject_count"), F.when(F.col("o_set") != 1, "object_count"),
        F.when(missing, "entry_missing"), F.col("o_fault")))
    checked = lookup_side(t.withColumn("reasons", reasons))
    broken = checked.where(F.size("reasons") > 0).select(*encoded.triples.columns, "reasons")

    moved = [F.when(F.col(f"{side}_kind") == c[2:], F.col(f"{side}_keep")).alias(c) for side, names in columns.items() for c in names]
    moved[2:2] = [F.col("p_uri_keep").alias("p_uri")]
    rows = checked.where(F.size("reasons") == 0).select("id", *moved, F.col("c_uri_keep").alias("c_uri"))
    triples = lookup_side(rows.groupBy(*rows.columns[1:]).agg(F.min("id").alias("id")).select(*rows.columns))

    def in_use(d: DataFrame, *used_by: DataFrame) -> DataFrame:
        ids = used_by[0]
        for more in used_by[1:]:
            ids = ids.union(more)
        return d.where("id = keep").join(ids.toDF("id").distinct(), "id", "left_semi")

    literals = in_use(lit, triples.select("o_literal")).select("id", "val", "language", "datatype")
    return broken, Encoded(
        triples=triples,
        resources=in_use(res, *[triples.select(c) for c in ("s_uri", "p_uri", "o_uri")], literals.select("datatype")).select("id", "uri"),
        bnodes=in_use(bn, triples.select("s_blank"), triples.select("o_blank")).select("id", "name"),
        literals=literals,
        contexts=in_use(ctx, triples.select("c_uri")).select("id", "uri"),
    )
