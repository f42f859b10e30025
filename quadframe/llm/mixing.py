"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the expected number of copies in the mix. Among
all rates that give each source its target number of words, entropy balancing
takes those closest to one copy each (smallest relative entropy), with no rate
above ``MOST_COPIES``. They have the form ``min(MOST_COPIES, exp(tilt * size))``
with one tilt per source, the solution of a convex dual problem. Newton steps
over the table of sizes find the tilts. The rates are then rounded into copies.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadframe.llm.common import n_words, stored

MOST_COPIES = 2
#: Words of the whole mix per word of input.
MIX_SIZE = 1.5
WEIGHTS = (3, 1, 2)
#: Rates are whole multiples of this, so that sums do not depend on their order.
RATE_STEP = 1e-9
NEWTON_STEPS = 40
#: Relative error at which a source's tilt is final.
TOLERANCE = 1e-7
#: Documents rounded together, on average.
ROUNDED_TOGETHER = 4096


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, mix_size: float = MIX_SIZE) -> DataFrame:
    """``sources`` (``source``, ``source_size``) with the ``target`` words of each.

    Sources in code-point order, NULL last, take the weights in turn. A target
    stops at ``MOST_COPIES`` times its source's size and the other sources
    share the excess by weight, until none exceeds that limit. Sorting the
    sources by limit per weight gives the level at which sharing ends: a
    source reaches its limit exactly if its limit per weight lies below it.
    Only this table, a row per source, is ranked as a whole.
    """
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sources.withColumn(
        "weight",
        F.get(cycle, ((F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)).cast("int")),
    ).withColumn("most", F.col("source_size") * float(MOST_COPIES))
    by_level = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    below = by_level.rowsBetween(Window.unboundedPreceding, -1)
    above = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.lit(float(total * mix_size)) - F.coalesce(F.sum("most").over(below), F.lit(0.0))
    share = left * F.col("weight") / F.sum("weight").over(above)
    stepped = ranked.withColumn("share", share).withColumn("full", F.col("share") >= F.col("most"))
    # Past the first source that stays below its limit, all do, at the same level.
    level = F.min(F.when(~F.col("full"), F.struct(F.col("most") / F.col("weight"), F.col("share") / F.col("weight"))))
    everything = Window.partitionBy(F.lit(0))
    return stepped.withColumn("level", level.over(everything)["col2"]).select(
        *sources.columns,
        F.when(F.col("level").isNull(), F.col("most"))
        .otherwise(F.least(F.col("most"), F.col("level") * F.col("weight"))).alias("target"),
    )


def _rate(tilt: Column, scaled_size: Column) -> Column:
    """The rate in whole steps of RATE_STEP."""
    capped = F.least(tilt * scaled_size, F.lit(math.log(MOST_COPIES)))
    return F.round(F.exp(capped) / RATE_STEP).cast("long")


def _solve(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """The tilt of each source from its table of sizes.

    A Newton step that leaves the interval known to hold the solution is
    replaced by the interval's middle, so every source converges.
    """
    tilts = stored(
        targets.where((F.col("target") > 0) & (F.col("target") < MOST_COPIES * F.col("source_size")))
        .select("source_key", "target", F.lit(0.0).alias("tilt"),
                F.lit(None).cast("double").alias("low"), F.lit(None).cast("double").alias("high"),
                F.lit(False).alias("done")),
        "tilts",
    )
    for _ in range(NEWTON_STEPS):
        if tilts.where(~F.col("done")).isEmpty():
            break
        rate = _rate(F.col("tilt"), F.col("scaled"))
        words = (F.col("size") * F.col("n_docs")).cast("decimal(20,0)")
        moving = F.col("tilt") * F.col("scaled") < math.log(MOST_COPIES)
        sums = (
            sizes.join(tilts.select("source_key", "tilt"), "source_key")
            .groupBy("source_key")
            .agg(
                (F.sum(words * rate.cast("decimal(12,0)")).cast("double") * RATE_STEP).alias("reached"),
                (F.sum(F.when(moving, words * F.round(rate * F.col("scaled")).cast("decimal(18,0)")))
                 .cast("double") * RATE_STEP).alias("slope"),
            )
        )
        error = F.col("reached") - F.col("target")
        low = F.when(error < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(error > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - F.try_divide(error, "slope")
        inside = (F.coalesce(newton > F.col("low"), newton.isNotNull())
                  & F.coalesce(newton < F.col("high"), newton.isNotNull()))
        middle = F.coalesce(
            (F.col("low") + F.col("high")) / 2,
            F.when(F.col("high").isNull(), F.greatest(F.col("low") * 2, F.lit(1.0))),
            F.least(F.col("high") * 2, F.lit(-1.0)),
        )
        tilts = stored(
            tilts.join(sums, "source_key")
            .withColumns({"low": low, "high": high})
            .select("source_key", "target",
                    F.when(F.col("done") | (F.abs(error) <= TOLERANCE * F.col("target")), F.col("tilt"))
                    .when(inside, newton).otherwise(middle).alias("tilt"),
                    "low", "high",
                    (F.col("done") | (F.abs(error) <= TOLERANCE * F.col("target"))).alias("done")),
            "tilts",
        )
    return tilts.select("source_key", "tilt")


def mix_to_weights(docs: DataFrame, weights: Sequence[float] = WEIGHTS, mix_size: float = MIX_SIZE) -> DataFrame:
    """How many copies of each document (``doc_id``, ``text``, ``source``) a mix takes.

    Returns one row per input row: ``doc_id``; ``size``, its words;
    ``source_size``; ``target``, the words wanted from its source; ``taken``,
    the words the mix takes from this document, repeats counted; and
    ``copies`` (0 to ``MOST_COPIES``). A source's taken words differ from its
    target by little more than rounding single documents costs.

    NULL is a source of its own. A document without words is taken once and
    adds nothing; a source without words has target 0. Repeated rows are
    separate documents. Reruns give the same mix. An empty table gives an
    empty result; other columns are ignored.
    """
    # A NULL source is keyed apart from every string, so that joins stay equalities.
    key = F.when(F.col("source").isNull(), F.lit("-")).otherwise(F.concat(F.lit("+"), "source"))
    rows = stored(docs.select("doc_id", "source", key.alias("source_key"), n_words(F.col("text")).alias("size")), "sizes")
    sizes = stored(rows.groupBy("source_key", "source", "size").agg(F.count("*").alias("n_docs")), "size-table")
    sources = sizes.groupBy("source_key", "source").agg(
        F.sum(F.col("size") * F.col("n_docs")).alias("source_size"), F.sum("n_docs").alias("source_docs"))
    targets = stored(source_targets(sources, weights, mix_size).drop("source"), "targets")

    mean = F.greatest(F.col("source_size") / F.col("source_docs"), F.lit(1.0))
    scaled = sizes.join(targets, "source_key").select("source_key", "size", "n_docs", (F.col("size") / mean).alias("scaled"))
    tilts = _solve(stored(scaled, "scaled-sizes"), targets)

    full = F.col("target") >= MOST_COPIES * F.col("source_size")
    whole = round(1 / RATE_STEP)
    rate = (
        F.when(F.col("size") == 0, F.lit(whole))
        .when(full, F.lit(MOST_COPIES * whole))
        .when(F.col("target") <= 0, F.lit(0))
        .otherwise(_rate(F.col("tilt"), F.col("size") / mean))
    )
    parts = F.ceil(F.col("source_docs") / ROUNDED_TOGETHER)
    rated = (
        rows.drop("source").join(targets.join(tilts, "source_key", "left"), "source_key")
        .withColumns({"rate": rate.cast("long"), "part": F.pmod(F.xxhash64("doc_id", "size"), parts)})
        # Dealt by part as well, or a large source would be rounded by one task.
        .repartition("source_key", "part")
    )
    # Rounding the running sum of rates, longest documents first, keeps the
    # error of a part below the length of its longest document.
    together = Window.partitionBy("source_key", "part").orderBy(F.desc("size"), F.xxhash64("doc_id"), "doc_id")
    running = F.sum("rate").over(together.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rounded = lambda total: F.floor((total + whole // 2) / whole)
    return (
        rated.withColumn("running", running)
        .withColumn("copies", (rounded(F.col("running")) - rounded(F.col("running") - F.col("rate"))).cast("long"))
        .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
    )
