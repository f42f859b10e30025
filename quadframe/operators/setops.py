"""Set semantics on the store: add, remove, drop a graph, test membership.

All comparisons are exact over the eight quad columns with NULL equal to NULL
(``eqNullSafe``), which Spark plans as an ordinary hash-partitioned equi-join.
A statement without a graph addresses the default graph only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..terms import QUAD_COLUMNS, TRIPLE_COLUMNS, null_safe_key
from .lookup import lookup_side
from .validate import is_valid, one_each, violations_column


class InvalidStatements(ValueError):
    """Raised when a bulk add holds a statement that breaks a rule; nothing is written."""

    def __init__(self, examples: list):
        self.examples = examples
        super().__init__(f"invalid statements in input, nothing added; first: {examples[:3]}")


def require_valid(new: DataFrame, limits: bool = False) -> None:
    """Fail when any row breaks a rule. Reads at most a few rows of the bad ones."""
    bad = new.select(*QUAD_COLUMNS, violations_column(limits=limits).alias("violations")).where(
        F.size("violations") > 0
    )
    examples = bad.limit(3).collect()
    if examples:
        raise InvalidStatements([r.asDict() for r in examples])


def add_quads(q: DataFrame, new: DataFrame, validate: bool = True) -> DataFrame:
    """The store with ``new`` added: each distinct quad once, the default graph for
    rows without a graph. The whole call fails on any invalid row."""
    new = new.select(*QUAD_COLUMNS)
    if validate:
        require_valid(new)
    return one_each(q.select(*QUAD_COLUMNS).unionByName(new))


def present_in_store(store: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows of ``batch`` that ``store`` already holds.

    A small batch whose size Spark knows is broadcast and the store streamed
    past it, so the store is not shuffled."""
    store = store.select(*QUAD_COLUMNS)
    return store.join(batch, null_safe_key(store, batch, QUAD_COLUMNS), "left_semi")


def add_to_graph(q: DataFrame, new: DataFrame, graph: str, validate: bool = True) -> DataFrame:
    """Add the triples of ``new`` into one named graph, whatever graph they name."""
    placed = new.select(*TRIPLE_COLUMNS, F.lit(graph).alias("g"))
    return add_quads(q, placed, validate)


def new_quads(q: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct rows of ``new`` not yet in ``q`` (exact, NULL-safe)."""
    return lacking(q, lookup_side(new.select(*QUAD_COLUMNS).distinct()))


def lacking(q: DataFrame, batch: DataFrame) -> DataFrame:
    """``new_quads`` for a batch of quads that is already written."""
    return batch.subtract(present_in_store(q, batch))


def remove_quads(q: DataFrame, gone: DataFrame, marked: bool = False) -> DataFrame:
    """Set difference on exact statements; no wildcards.

    With ``marked``, all distinct quads of ``q`` are returned, and column ``removed``
    says which of them are in ``gone``. Both are then grouped together, so ``q`` is
    shuffled once, repeats included, however large ``gone`` is."""
    if marked:
        held = q.select(*QUAD_COLUMNS, F.lit(True).alias("held"), F.lit(False).alias("removed"))
        asked = gone.select(*QUAD_COLUMNS, F.lit(False).alias("held"), F.lit(True).alias("removed"))
        return held.unionByName(asked).repartition(*QUAD_COLUMNS).groupBy(*QUAD_COLUMNS).agg(
            F.max("held").alias("held"), F.max("removed").alias("removed")).where("held").drop("held")
    gone = lookup_side(gone.select(*QUAD_COLUMNS).distinct())
    return q.join(gone, null_safe_key(q, gone, QUAD_COLUMNS), "left_anti").select(*QUAD_COLUMNS)


def absent_statements(q: DataFrame, probes: DataFrame) -> DataFrame:
    """Rows of ``probes`` that the store does not hold."""
    asked = lookup_side(probes)
    found = present_in_store(q, asked).distinct()
    return asked.join(found, null_safe_key(asked, found, QUAD_COLUMNS), "left_anti")


def remove_from_graph(q: DataFrame, gone: DataFrame, graph: str) -> DataFrame:
    """Remove the triples of ``gone`` from one named graph; copies elsewhere stay."""
    placed = gone.select(*TRIPLE_COLUMNS, F.lit(graph).alias("g"))
    return remove_quads(q, placed)


def drop_graph(q: DataFrame, graph: str) -> DataFrame:
    """Remove a whole named graph."""
    return q.where(~F.col("g").eqNullSafe(F.lit(graph))).select(*QUAD_COLUMNS)


def contains(q: DataFrame, probes: DataFrame, id_col: str = "probe_id") -> DataFrame:
    """For each probe row, whether the store holds exactly that quad.

    The store is joined with the probes, which Spark broadcasts when they are
    small, and the matching probe ids are then attached back to the probe table."""
    p = lookup_side(probes.select(id_col, *QUAD_COLUMNS))
    store = q.select(*QUAD_COLUMNS)
    hits = store.join(p, null_safe_key(store, p, QUAD_COLUMNS), "inner").select(p[id_col]).distinct()
    flagged = hits.withColumn("_present", F.lit(True))
    return p.select(id_col).join(flagged, id_col, "left").select(
        id_col, F.coalesce(F.col("_present"), F.lit(False)).alias("present")
    )


def only_valid(q: DataFrame) -> DataFrame:
    return q.where(is_valid())
