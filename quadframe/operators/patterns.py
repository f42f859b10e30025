"""Graph patterns as DataFrames of bindings.

A bindings table has one term-struct column per variable; a NULL struct is an
unbound variable, and duplicate rows are kept (bag semantics). Each triple
pattern is a filtered scan of the store; a basic graph pattern is a chain of
equi-joins on shared variables, which Catalyst plans as hash or broadcast
joins (AQE picks broadcast only after measuring the side at run time).

Variables that may be unbound (after ``optional``, ``union_bindings`` or a
computed ``project``) carry column metadata, so joins equi-join only on the
variables that are always bound and treat the others as compatible with
anything, without falling back to a nested-loop join.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..terms import (
    ANY,
    BLANK,
    IRI,
    QUAD_COLUMNS,
    Term,
    Var,
    graph_term,
    object_term,
    predicate_term,
    subject_term,
    term_struct,
)
from .lookup import lookup_side
from .match import graph_condition, term_condition

MAYBE_UNBOUND = "quadframe.maybe_unbound"


def maybe_unbound(b: DataFrame) -> set[str]:
    return {f.name for f in b.schema.fields if f.metadata.get(MAYBE_UNBOUND)}


def _mark(c: Column, name: str, unbound: bool) -> Column:
    return c.alias(name, metadata={MAYBE_UNBOUND: True} if unbound else {})


def variables(b: DataFrame) -> list[str]:
    return list(b.columns)


def bind_pattern(
    q: DataFrame,
    s: Term | Var | None = None,
    p: Term | Var | None = None,
    o: Term | Var | None = None,
    graph: str | Var | None = ANY,
) -> DataFrame:
    """One triple pattern to bindings: a row per matching quad.

    Constants filter; variables become term columns. A variable used twice
    forces the positions to the same term. A graph variable ranges over named
    graphs only, so the default graph never binds it.
    """
    cond = F.lit(True)
    cols: dict[str, Column] = {}
    positions = {"s": subject_term(), "p": predicate_term(), "o": object_term()}
    for pos, t in (("s", s), ("p", p), ("o", o)):
        if isinstance(t, Term):
            cond = cond & term_condition(pos, t)
        elif isinstance(t, Var):
            c = positions[pos]
            if t.name in cols:
                cond = cond & (cols[t.name] == c)
            else:
                cols[t.name] = c
    if isinstance(graph, Var):
        cond = cond & F.col("g").isNotNull()
        gc = graph_term()
        if graph.name in cols:
            cond = cond & (cols[graph.name] == gc)
        else:
            cols[graph.name] = gc
    else:
        cond = cond & graph_condition(graph)
    if not cols:
        # A pattern without variables: one empty solution per matching quad.
        return q.where(cond).select(F.lit(True).alias("_matched")).drop("_matched")
    # Predicates on the raw columns go to the scan; repeated-variable tests
    # become a struct comparison after it.
    return q.where(cond).select(*[c.alias(n) for n, c in cols.items()])


def _keys(a: DataFrame, b: DataFrame) -> tuple[list[str], list[str]]:
    shared = [c for c in a.columns if c in b.columns]
    loose = maybe_unbound(a) | maybe_unbound(b)
    return [c for c in shared if c not in loose], [c for c in shared if c in loose]


def _join(a: DataFrame, b: DataFrame, how: str, condition: Column | None = None) -> DataFrame:
    certain, loose = _keys(a, b)
    if loose and not certain:
        return _split_join(a, b, loose[0], how, condition)
    la, lb = a.alias("_l"), b.alias("_r")
    cond = None
    for c in certain:
        e = F.col(f"_l.`{c}`") == F.col(f"_r.`{c}`")
        cond = e if cond is None else cond & e
    for c in loose:
        e = (
            F.col(f"_l.`{c}`").isNull()
            | F.col(f"_r.`{c}`").isNull()
            | (F.col(f"_l.`{c}`") == F.col(f"_r.`{c}`"))
        )
        cond = e if cond is None else cond & e
    if condition is not None:
        cond = condition if cond is None else cond & condition
    if how == "left_anti":
        joined = la.join(lb, cond, how) if cond is not None else la.join(lb, F.lit(True), how)
        return joined.select(*[F.col(f"_l.`{c}`").alias(c) for c in a.columns])
    joined = la.join(lb, cond, how) if cond is not None else la.crossJoin(lb)
    left_loose = maybe_unbound(a)
    right_loose = maybe_unbound(b) | (set(b.columns) - set(a.columns) if how == "left" else set())
    out = []
    for c in a.columns:
        if c in loose:
            out.append(_mark(F.coalesce(F.col(f"_l.`{c}`"), F.col(f"_r.`{c}`")), c, True))
        else:
            out.append(_mark(F.col(f"_l.`{c}`"), c, c in left_loose))
    for c in b.columns:
        if c not in a.columns:
            out.append(_mark(F.col(f"_r.`{c}`"), c, c in right_loose))
    return joined.select(*out)


def _split_join(a: DataFrame, b: DataFrame, v: str, how: str, condition: Column | None) -> DataFrame:
    """Join on a variable that may be unbound on either side, without a nested loop:
    rows where it is bound equi-join on it, the rest join on the other variables."""
    a1, a0 = a.where(F.col(v).isNotNull()), a.where(F.col(v).isNull())
    b1, b0 = b.where(F.col(v).isNotNull()), b.where(F.col(v).isNull())

    def firm(df: DataFrame) -> DataFrame:
        return df.select(*[_mark(F.col(f"`{c}`"), c, c in maybe_unbound(df) and c != v) for c in df.columns])

    def drop_v(df: DataFrame) -> DataFrame:
        return df.drop(v)

    parts = []
    if how == "left_anti":
        # A left row survives when it meets no compatible right row.
        s11 = _join(firm(a1), firm(b1), "left_anti", condition)
        # An unbound right row without other variables is compatible with every left row.
        s1 = _join(s11, drop_v(b0 if condition is not None or b0.columns != [v] else b0.limit(1)), "left_anti", condition)
        s0 = _join(a0, drop_v(b), "left_anti", condition)
        return s1.unionByName(s0.select(*a.columns))
    inner = "inner"
    parts.append(_join(firm(a1), firm(b1), inner, condition))
    parts.append(_join(firm(a1), drop_v(b0), inner, condition))
    parts.append(_join(drop_v(a0), firm(b1), inner, condition))
    parts.append(_join(drop_v(a0), drop_v(b0), inner, condition).withColumn(v, F.lit(None).cast(a.schema[v].dataType)))
    out = parts[0]
    for p_ in parts[1:]:
        out = out.unionByName(p_, allowMissingColumns=True)
    cols = list(dict.fromkeys(a.columns + b.columns))
    result = out.select(*[_mark(F.col(f"`{c}`"), c, True) for c in cols])
    if how == "left":
        matched_keys = result
        missing = _join(a, b, "left_anti", condition)
        result = matched_keys.unionByName(missing, allowMissingColumns=True)
        result = result.select(*[_mark(F.col(f"`{c}`"), c, True) for c in cols])
    return result


def join_bindings(a: DataFrame, b: DataFrame) -> DataFrame:
    """Natural join on shared variables (bag semantics); a cross product when none is shared."""
    return _join(a, b, "inner")


def join_patterns(q: DataFrame, patterns: Sequence[tuple]) -> DataFrame:
    """A basic graph pattern: each tuple is ``(s, p, o)`` or ``(s, p, o, graph)``.

    Patterns are joined in the caller's order, except that a pattern sharing
    no variable with what is joined so far is put off until it does, so the
    plan never holds an avoidable cross product.
    """
    pending = [bind_pattern(q, *pat) for pat in patterns]
    result = pending.pop(0)
    while pending:
        idx = next((i for i, b in enumerate(pending) if set(b.columns) & set(result.columns)), 0)
        result = join_bindings(result, pending.pop(idx))
    return result


def values(spark, rows: Iterable[dict], variables_: Sequence[str]) -> DataFrame:
    """An inline table of terms (VALUES); ``None`` leaves a variable unbound."""
    from ..terms import TERM_TYPE
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField(v, TERM_TYPE, True) for v in variables_])
    data = []
    for r in rows:
        data.append(
            tuple(
                None if r.get(v) is None else (r[v].kind, r[v].value, r[v].lang, r[v].datatype) for v in variables_
            )
        )
    df = spark.createDataFrame(data, schema)
    loose = {v for v in variables_ if any(r.get(v) is None for r in rows)}
    return df.select(*[_mark(F.col(v), v, v in loose) for v in variables_])


def optional(a: DataFrame, b: DataFrame, condition: Column | None = None) -> DataFrame:
    """Every left row, extended by each compatible right row where one exists (OPTIONAL).

    ``condition`` is part of the join, so it may refer to both sides through
    ``F.col("_l.var")`` and ``F.col("_r.var")``.
    """
    return _join(a, b, "left", condition)


def without(a: DataFrame, b: DataFrame) -> DataFrame:
    """Left rows with no compatible right row."""
    return _join(a, b, "left_anti")


def union_bindings(a: DataFrame, b: DataFrame) -> DataFrame:
    """Bag union; a variable missing on one side is unbound there."""
    out = a.unionByName(b, allowMissingColumns=True)
    loose = (set(a.columns) ^ set(b.columns)) | maybe_unbound(a) | maybe_unbound(b)
    return out.select(*[_mark(F.col(f"`{c}`"), c, c in loose) for c in out.columns])


def project(b: DataFrame, *vars_: str, **exprs: Column) -> DataFrame:
    """Keep the named variables (SELECT) and compute new ones (BIND). Computed
    variables may be unbound, since an expression error leaves them NULL."""
    loose = maybe_unbound(b)
    cols = [_mark(F.col(f"`{v}`"), v, v in loose) for v in (vars_ or [c for c in b.columns])]
    cols += [_mark(e, n, True) for n, e in exprs.items()]
    return b.select(*cols)


def filter_bindings(b: DataFrame, condition: Column) -> DataFrame:
    """Keep rows whose condition is true; NULL (an evaluation error) counts as false."""
    return b.where(F.coalesce(condition, F.lit(False)))


def distinct_bindings(b: DataFrame) -> DataFrame:
    return b.distinct()


def ask(b: DataFrame) -> DataFrame:
    """One row, ``answer``: whether there is any solution. Stops after the first row."""
    return b.limit(1).agg((F.count(F.lit(1)) > 0).alias("answer"))


def describe(q: DataFrame, nodes: DataFrame) -> DataFrame:
    """Statements with one of the given nodes (columns ``s_kind``, ``s``) as subject.
    The node list is broadcast when a size check allows, so a node that is the
    subject of a large share of the store is not one shuffle key."""
    n = lookup_side(nodes.select("s_kind", "s").distinct())
    return q.join(n, ["s_kind", "s"], "left_semi").select(*QUAD_COLUMNS)


def _template_term(t: Term | Var, row_id: Column) -> Column:
    if isinstance(t, Var):
        return F.col(f"`{t.name}`")
    if t.kind == BLANK:
        # Template blank nodes are fresh for each solution.
        return term_struct(F.lit(BLANK), F.concat(F.lit(t.value + "_"), row_id.cast("string")), F.lit(None), F.lit(None))
    return t.column()


def construct(b: DataFrame, templates: Sequence[tuple]) -> DataFrame:
    """Quads built from each solution by triple templates ``(s, p, o)`` or
    ``(s, p, o, graph_iri)``; templates with an unbound or ill-placed term are
    dropped, and each distinct quad is returned once."""
    needs_id = any(isinstance(x, Term) and x.kind == BLANK for t in templates for x in t[:3])
    src = b.withColumn("_sid", F.monotonically_increasing_id()) if needs_id else b.withColumn("_sid", F.lit(0))
    rid = F.col("_sid")
    structs = []
    for t in templates:
        s, p, o = (_template_term(x, rid) for x in t[:3])
        g = F.lit(t[3]) if len(t) > 3 and t[3] is not None else F.lit(None).cast("string")
        structs.append(F.struct(s.alias("s"), p.alias("p"), o.alias("o"), g.alias("g")))
    exploded = src.select(F.inline(F.array(*structs)))
    ok = (
        F.col("s").isNotNull()
        & F.col("p").isNotNull()
        & F.col("o").isNotNull()
        & F.col("s.kind").isin(IRI, BLANK)
        & (F.col("p.kind") == IRI)
    )
    return (
        exploded.where(ok)
        .select(
            F.col("s.kind").alias("s_kind"),
            F.col("s.value").alias("s"),
            F.col("p.value").alias("p"),
            F.col("o.kind").alias("o_kind"),
            F.col("o.value").alias("o"),
            F.col("o.lang").alias("o_lang"),
            F.col("o.datatype").alias("o_dt"),
            F.col("g"),
        )
        .distinct()
    )


def kind_rank(t: Column) -> Column:
    """SPARQL ordering of kinds: unbound, blank, IRI, literal."""
    k = t.getField("kind")
    return F.when(t.isNull(), 0).when(k == BLANK, 1).when(k == IRI, 2).otherwise(3)


def order_keys(t: Column, ascending: bool = True) -> list[Column]:
    """Sort keys for one term: kind (unbound, blank, IRI, literal), then among
    literals numbers by value, then date-times by instant, then the rest by
    lexical form, language and datatype. Descending is the exact reverse."""
    from ..functions.values import number_order, time_value

    valued = [number_order(t), time_value(t)]
    lexical = [t.getField("value"), t.getField("lang"), t.getField("datatype")]
    if ascending:
        return ([kind_rank(t).asc()] + [k.asc_nulls_last() for k in valued]
                + [k.asc_nulls_first() for k in lexical])
    return ([kind_rank(t).desc()] + [k.desc_nulls_first() for k in valued]
            + [k.desc_nulls_last() for k in lexical])


def order_bindings(b: DataFrame, keys: Sequence[tuple[str, bool]], limit: int | None = None, offset: int = 0) -> DataFrame:
    """ORDER BY the given ``(variable, ascending)`` keys, then OFFSET and LIMIT.
    With a limit Spark plans a top-k per partition instead of a full sort."""
    cols = list(itertools.chain.from_iterable(order_keys(F.col(f"`{v}`"), asc) for v, asc in keys))
    out = b.orderBy(*cols)
    if offset:
        out = out.offset(offset)
    if limit is not None:
        out = out.limit(limit)
    return out


def aggregate(b: DataFrame, by: Sequence[str], aggs: dict[str, Column], having: Column | None = None) -> DataFrame:
    """GROUP BY ``by`` with named aggregate columns, then an optional HAVING filter."""
    out = b.groupBy(*[F.col(f"`{v}`") for v in by]).agg(*[e.alias(n) for n, e in aggs.items()])
    if having is not None:
        out = out.where(F.coalesce(having, F.lit(False)))
    return out


def group_concat(expr: Column, separator: str = " ", distinct: bool = False) -> Column:
    """GROUP_CONCAT of string values. The group's parts are combined map-side first."""
    parts = F.collect_set(expr) if distinct else F.collect_list(expr)
    return F.array_join(parts, separator)


def group_concat_distinct(b: DataFrame, key: str, value: str, separator: str = " ", spread: int = 64) -> DataFrame:
    """GROUP_CONCAT(DISTINCT value) per key, with the number of distinct values as ``n``.

    The (key, value) pairs are de-duplicated first, then concatenated in two
    levels: per key and one of ``spread`` buckets of the value, then per key.
    A key holding a large share of all rows is thereby built by many tasks,
    and the last step only joins ``spread`` partial strings."""
    pairs = b.select(key, value).distinct()
    bucket = F.pmod(F.xxhash64(F.col(value)), F.lit(spread)).alias("_bucket")
    partial = pairs.groupBy(F.col(key), bucket).agg(
        F.array_join(F.collect_list(value), separator).alias(value), F.count(F.lit(1)).alias("n")
    )
    return partial.groupBy(key).agg(
        F.array_join(F.collect_list(value), separator).alias(value), F.sum("n").cast("long").alias("n")
    )


def sample(expr: Column) -> Column:
    return F.any_value(expr)

