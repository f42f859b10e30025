"""Directed 3-cycles (?a -> ?b -> ?c -> ?a) with bag semantics, without the
quadratic blow-up of joining two hops through a hot vertex.

Plain two-hop joins build every (in-neighbour, out-neighbour) pair of each
middle vertex, which for a vertex linked to a third of the graph is most of
the work. Here edges are first collapsed to distinct pairs with a copy count
(their multiplicity), and cycles through three distinct vertices are found
on the undirected skeleton oriented from lower to higher rank, rank being
(degree, term). Every vertex then has at most about sqrt(2 * edges)
higher-ranked neighbours, which bounds the wedges each vertex emits.
Each undirected triangle is checked in both directions against the
directed edges, and every closed cycle yields its three rotations.

Cycles through fewer than three distinct vertices (self-links, two-cycles
closed by a self-link) come from the self-link set and the two-cycles.
Each result row is repeated as many times as the product of its three
edges' copy counts, which is what the natural join of the three patterns
gives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _repeat(df: DataFrame, count: str) -> DataFrame:
    """Each row ``count`` times."""
    return df.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col(count).cast("int")))).drop(
        "_copy", count
    )


def directed_triangles(edges: DataFrame, src: str = "a", dst: str = "b") -> DataFrame:
    """All bindings (a, b, c) with edges a->b, b->c and c->a, as a bag.

    ``edges`` holds one row per edge occurrence (duplicates are copies); the
    two columns must be comparable (for example term structs)."""
    e = edges.select(F.col(src).alias("x"), F.col(dst).alias("y")).groupBy("x", "y").agg(
        F.count(F.lit(1)).alias("m")
    ).checkpoint()

    loops = e.where(F.col("x") == F.col("y")).select(F.col("x").alias("v"), F.col("m").alias("mv"))
    links = e.where(F.col("x") != F.col("y"))

    # a = b = c: one self-link used three times.
    same = _repeat(
        loops.select(F.col("v").alias("a"), F.col("v").alias("b"), F.col("v").alias("c"),
                     (F.col("mv") * F.col("mv") * F.col("mv")).alias("n")),
        "n",
    )

    # Two distinct vertices v (with a self-link) and w, with v->w and w->v.
    fwd = links.select(F.col("x").alias("v"), F.col("y").alias("w"), F.col("m").alias("m_vw"))
    back = links.select(F.col("y").alias("v"), F.col("x").alias("w"), F.col("m").alias("m_wv"))
    pairs = loops.join(fwd, "v").join(back, ["v", "w"]).select(
        "v", "w", (F.col("mv") * F.col("m_vw") * F.col("m_wv")).alias("n")
    )
    two = _repeat(
        pairs.select(F.inline(F.array(
            F.struct(F.col("v").alias("a"), F.col("v").alias("b"), F.col("w").alias("c")),
            F.struct(F.col("v").alias("a"), F.col("w").alias("b"), F.col("v").alias("c")),
            F.struct(F.col("w").alias("a"), F.col("v").alias("b"), F.col("v").alias("c")),
        )), "n"),
        "n",
    )

    # Three distinct vertices: rank by (degree, term) on the undirected skeleton.
    und = links.select(F.least("x", "y").alias("u"), F.greatest("x", "y").alias("w")).distinct()
    degree = und.select(F.col("u").alias("v")).unionByName(und.select(F.col("w").alias("v"))).groupBy("v").agg(
        F.count(F.lit(1)).alias("d")
    )
    rank_u = degree.select(F.col("v").alias("u"), F.struct(F.col("d"), F.col("v")).alias("ru"))
    rank_w = degree.select(F.col("v").alias("w"), F.struct(F.col("d"), F.col("v")).alias("rw"))
    ranked = und.join(rank_u, "u").join(rank_w, "w")
    oriented = ranked.select(
        F.when(F.col("ru") < F.col("rw"), F.col("u")).otherwise(F.col("w")).alias("lo"),
        F.when(F.col("ru") < F.col("rw"), F.col("w")).otherwise(F.col("u")).alias("hi"),
        F.when(F.col("ru") < F.col("rw"), F.col("rw")).otherwise(F.col("ru")).alias("rank_hi"),
    ).checkpoint()
    left = oriented.select(F.col("lo").alias("p"), F.col("hi").alias("q"), F.col("rank_hi").alias("rq"))
    right = oriented.select(F.col("lo").alias("p"), F.col("hi").alias("r"), F.col("rank_hi").alias("rr"))
    wedges = left.join(right, "p").where(F.col("rq") < F.col("rr")).select("p", "q", "r")
    closing = oriented.select(F.col("lo").alias("q"), F.col("hi").alias("r"))
    tri = wedges.join(closing, ["q", "r"])

    def weight(a: str, b: str, name: str) -> DataFrame:
        return e.select(F.col("x").alias(a), F.col("y").alias(b), F.col("m").alias(name))

    # Direction p->q->r->p and direction p->r->q->p.
    cw = tri.join(weight("p", "q", "m1"), ["p", "q"]).join(weight("q", "r", "m2"), ["q", "r"]).join(
        weight("r", "p", "m3"), ["r", "p"]
    ).select("p", "q", "r", (F.col("m1") * F.col("m2") * F.col("m3")).alias("n"))
    ccw = tri.join(weight("p", "r", "m1"), ["p", "r"]).join(weight("r", "q", "m2"), ["r", "q"]).join(
        weight("q", "p", "m3"), ["q", "p"]
    ).select(F.col("p"), F.col("r").alias("q"), F.col("q").alias("r"), (F.col("m1") * F.col("m2") * F.col("m3")).alias("n"))
    cycles = cw.unionByName(ccw)
    rotations = cycles.select(F.inline(F.array(
        F.struct(F.col("p").alias("a"), F.col("q").alias("b"), F.col("r").alias("c"), F.col("n")),
        F.struct(F.col("q").alias("a"), F.col("r").alias("b"), F.col("p").alias("c"), F.col("n")),
        F.struct(F.col("r").alias("a"), F.col("p").alias("b"), F.col("q").alias("c"), F.col("n")),
    )))
    three = _repeat(rotations, "n")
    return same.unionByName(two).unionByName(three)
