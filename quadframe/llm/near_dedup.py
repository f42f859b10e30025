"""Near-duplicate texts by MinHash bands, odd sketches and full comparison.

A text is the set of its word shingles. Texts whose MinHash samples agree in
one band share a bucket. An odd sketch folds more such samples into a short
bitmap of parities; the bits in which two sketches differ estimate the
similarity, most precisely when it is high. Pairs whose sketches rule a link
out are dropped, and the full sets decide about the others.

Buckets never list all their pairs. Each member is first compared with the
bucket's leader, the one that meets most others in its buckets: the text that
the others were copied from, if it is there. Only members left outside the largest cluster of their bucket
are then compared with the other clusters there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadframe.llm.common import blocks, encoded, stored
from quadframe.llm.components import connected_components
from quadframe.llm.fingerprints import FACTOR, Fingerprints, mix

SHINGLE_WORDS = 5
#: Least similarity of a link, in percent of the union.
LEAST_PERCENT = 80
#: A pair at 80% shares no band with probability 0.59 ** 20 = 0.00003.
BANDS, BAND_ROWS = 20, 4
SAMPLES = BANDS * BAND_ROWS
#: Samples of the sketch: the smallest fingerprint in each of so many ranges.
SKETCH_RANGES = 1024
SKETCH_WORDS = 16
SKETCH_BITS = 64 * SKETCH_WORDS
#: Sum of two sets' shingles from which every range of the sketch is filled.
LARGE = 8 * SKETCH_RANGES
#: Sum of two sets' shingles below which the sketch's bits are too few to be spread normally.
SMALL = SKETCH_RANGES // 2
BLOCK_BYTES = 1 << 18

_SAMPLERS = np.random.default_rng(2).integers(0, 1 << 63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, *range(9, 14)]] = True


def shingles(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Owner (place in ``texts``) and fingerprint of each distinct shingle,
    by owner. A text of fewer words is one shingle, one without words none."""
    data = _LOWER[np.frombuffer(b" ".join([*texts, b""]), dtype=np.uint8)]
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    space = np.ones(len(data) + 2, dtype=bool)
    space[1:-1] = _IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1])
    start, end = edges[::2], edges[1::2]
    owner = np.searchsorted(text_ends, start, side="right")
    word = Fingerprints(data).of(start, end)

    counts = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(counts) - counts
    lengths = np.minimum(counts, words)
    n = np.where(counts > 0, counts - lengths + 1, 0)
    of = np.repeat(np.arange(len(texts)), n)
    at = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n) + first[of]
    print_ = lengths[of].astype(np.uint64)
    for i in range(words):
        more = i < lengths[of]
        print_ = np.where(more, print_ * np.uint64(FACTOR) + word[np.minimum(at + i, max(len(word) - 1, 0))], print_) if len(word) else print_
    print_ = mix(print_)

    order = np.lexsort((print_, of))
    of, print_ = of[order], print_[order]
    new = np.ones(len(of), dtype=bool)
    new[1:] = (of[1:] != of[:-1]) | (print_[1:] != print_[:-1])
    return of[new], print_[new]


def signatures(texts: list[bytes], words: int) -> dict[str, list]:
    """Per text: ``n_shingles``; ``set_key``, equal for equal sets; ``sketch``,
    the bitmap; ``bands``, a bucket for each
    band. The last three are None without words."""
    owner, prints = shingles(texts, words)
    n = np.bincount(owner, minlength=len(texts))
    filled = np.flatnonzero(n)
    out: dict[str, list] = {"n_shingles": n.tolist(), **{c: [None] * len(texts) for c in ("set_key", "sketch", "bands")}}
    if not len(filled):
        return out
    at = (np.cumsum(n) - n)[filled]
    samples = np.stack([np.minimum.reduceat(prints * s, at) for s in _SAMPLERS], axis=1)
    keys = np.stack([np.add.reduceat(prints, at), np.add.reduceat(mix(prints + np.uint64(1)), at)], axis=1)

    # Shingles are sorted, so each range's smallest comes first.
    range_ = owner * SKETCH_RANGES + (prints >> np.uint64(64 - SKETCH_RANGES.bit_length() + 1)).astype(np.int64)
    lowest = np.ones(len(range_), dtype=bool)
    lowest[1:] = range_[1:] != range_[:-1]
    bit = owner[lowest] * SKETCH_BITS + (mix(prints[lowest]) % np.uint64(SKETCH_BITS)).astype(np.int64)
    parity = np.bincount(bit, minlength=len(texts) * SKETCH_BITS).reshape(len(texts), SKETCH_BITS)[filled] & 1
    sketch = np.packbits(parity.astype(np.uint8), axis=1).view(np.int64)

    rows = samples.reshape(len(filled), BANDS, BAND_ROWS)
    bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(filled), 1))
    for i in range(BAND_ROWS):
        bands = mix(bands * np.uint64(FACTOR) + rows[:, :, i])
    bands = bands.view(np.int64)
    for i, doc in enumerate(filled):
        out["set_key"][doc], out["sketch"][doc], out["bands"][doc] = keys[i].tobytes(), sketch[i], bands[i]
    return out


def _most_toggled(least_percent: int) -> np.ndarray:
    """Bits in which the sketches of two linked texts differ at most, by the sum
    of their shingles, up to the sum from which it hardly changes.

    ``filled`` ranges hold shingles of either set. At the least similarity, a
    share ``apart`` of them has different samples, which toggle two bits, or one
    where a set has no shingle; some toggles cancel out. Samples that cover most
    of a small set vary less. The bound lies five standard deviations above the
    mean, so that one link in three million that just qualifies is dropped. Small
    sets have longer tails and may differ in two more bits."""
    apart = 1 - least_percent / 100
    union = np.maximum(np.arange(LARGE), 1) / (2 - apart)
    load = union / SKETCH_RANGES
    some = 1 - np.exp(-load)
    filled = SKETCH_RANGES * some
    one_sided = (np.exp(load * (apart / 2 - 1)) - np.exp(-load)) / (apart / 2 * some)
    toggles = apart * filled * (2 - np.minimum(one_sided, 1))
    stay = np.exp(-2 * toggles / SKETCH_BITS)
    sampling = toggles**2 * (1 - apart) / (apart * filled) * np.maximum(1 - filled / union, 0)
    folding = SKETCH_BITS / 4 * (1 - stay**2) - toggles * stay**2
    spread = np.sqrt(stay**2 * sampling + np.maximum(folding, 0))
    return SKETCH_BITS / 2 * (1 - stay) + 5 * spread + np.where(np.arange(LARGE) < SMALL, 3, 1)


def _sketch_columns(prefix: str) -> list[Column]:
    return [F.col("n_shingles").alias(f"{prefix}size"), *[F.col("sketch")[i].alias(f"{prefix}{i}") for i in range(SKETCH_WORDS)]]


def _may_link(least_percent: int) -> Column:
    """Whether the sketches in columns ``a...`` and ``b...`` allow the similarity."""
    bounds = ",".join(str(int(x)) for x in _most_toggled(least_percent))
    table = F.split(F.lit(bounds), ",").cast("array<int>")
    a, b = F.col("asize"), F.col("bsize")
    toggled = sum(F.bit_count(F.col(f"a{i}").bitwiseXOR(F.col(f"b{i}"))) for i in range(SKETCH_WORDS))
    return (100 * F.least(a, b) >= least_percent * F.greatest(a, b)) & (
        toggled <= F.get(table, F.least(a + b, F.lit(LARGE - 1)).cast("int")))


def _confirmed(pairs: DataFrame, sets: DataFrame, least_percent: int) -> DataFrame:
    """The pairs (``node``, ``other``) whose full sets are similar enough."""
    other = sets.select(F.col("node").alias("other"), F.col("prints").alias("other_prints"))
    shared = F.size(F.array_intersect("prints", "other_prints"))
    union = F.size("prints") + F.size("other_prints") - shared
    return pairs.join(sets, "node").join(other, "other").where(100 * shared >= least_percent * union).select("node", "other")


def link_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Groups of near copies among ``docs`` (``doc_id``, ``text``).

    Letters A-Z count as lower case; words are what white space separates. Two
    texts are linked if the shingles they share are at least ``least_percent``
    of those either has. Returns one row per row: ``doc_id``; ``n_shingles``;
    ``component_id``, the smallest id that links reach; and ``kept``, whether
    that is the row's own id.

    A text shorter than a shingle is one shingle; one without words, or NULL,
    is linked with nothing. A NULL id never stands for a group that has
    another id. Rows that repeat an id are all kept or all dropped. An empty
    table gives an empty result; other columns are ignored.
    """

    def sign(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            texts = encoded(part["text"])
            for block in blocks([len(t) for t in texts], BLOCK_BYTES):
                rows = part.iloc[block]
                yield pd.DataFrame({"doc_id": rows["doc_id"], "text_key": rows["text_key"],
                                    **{k: pd.Series(v, index=rows.index, dtype="object" if k != "n_shingles" else None)
                                       for k, v in signatures(texts[block], words).items()}})

    def whole_sets(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            texts = encoded(part["text"])
            for block in blocks([len(t) for t in texts], BLOCK_BYTES):
                owner, prints = shingles(texts[block], words)
                ends = np.cumsum(np.bincount(owner, minlength=len(texts[block])))[:-1]
                yield pd.DataFrame({"node": part["node"].iloc[block].to_numpy(), "prints": np.split(prints.view(np.int64), ends)})

    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    signed = stored(
        keyed.mapInPandas(sign, f"doc_id {id_type}, text_key long, n_shingles long, set_key binary, sketch array<long>, bands array<long>"),
        "signatures",
    )
    # One node for each distinct set; copies of it join the node's component.
    nodes = stored(
        signed.where("n_shingles > 0").groupBy(F.col("set_key").alias("node"))
        .agg(F.min("text_key").alias("text_key"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"), F.first("bands").alias("bands")),
        "distinct-sets",
    )
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(sizes, "bucket"), "bucket-members")
    met = members.groupBy("node").agg(F.sum("n").alias("met"))
    leaders = members.join(met, "node").groupBy("bucket").agg(F.min(F.struct(-F.col("met"), F.col("node")))["node"].alias("leader"))
    members = stored(members.join(leaders, "bucket").drop("n"), "led-members")

    sketches = nodes.select("node", *_sketch_columns("a"))
    others = nodes.select(F.col("node").alias("other"), *_sketch_columns("b"))
    may_link = _may_link(least_percent)
    first = stored(
        members.where("node != leader").select("node", F.col("leader").alias("other")).distinct()
        .join(sketches, "node").join(others, "other").where(may_link)
        .select("node", "other"),
        "candidates",
    )
    shared = members.select("node").distinct().join(nodes.select("node", "text_key"), "node")
    sets = stored(
        keyed.select("text_key", "text").join(shared, "text_key").dropDuplicates(["node"])
        .select("node", "text").mapInPandas(whole_sets, "node binary, prints array<long>"),
        "whole-sets",
    )
    links = stored(_confirmed(first, sets, least_percent), "near-links")
    clusters = connected_components(links)

    placed = stored(
        members.select("bucket", "node").join(clusters, "node", "left")
        .select("bucket", "node", F.coalesce("component", "node").alias("cluster")),
        "clustered-members",
    )
    mixed = (
        placed.groupBy("bucket", "cluster").count().groupBy("bucket")
        .agg(F.max_by("cluster", "count").alias("largest"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    placed = placed.join(mixed, "bucket")
    outside = (
        placed.where("cluster != largest")
        .select("bucket", F.col("node").alias("other"), F.col("cluster").alias("other_cluster"))
        .join(nodes.select(F.col("node").alias("other"), F.col("bands").alias("other_bands"), *_sketch_columns("b")), "other")
    )
    second = (
        placed.join(nodes.select("node", "bands", *_sketch_columns("a")), "node").join(outside, "bucket")
        .where((F.col("cluster") != F.col("other_cluster"))
               & ((F.col("cluster") == F.col("largest")) | (F.col("node") < F.col("other"))) & may_link
               # Of the buckets that both are in, the first one reports the pair.
               & (F.array_intersect("bands", "other_bands")[0] == F.col("bucket")))
        .select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
        .distinct()
        .join(first, ["node", "other"], "left_anti")
    )
    more = stored(_confirmed(stored(second, "candidates"), sets, least_percent), "near-links")
    groups = connected_components(clusters.select("node", F.col("component").alias("other")).unionByName(more))

    grouped = signed.select("doc_id", "n_shingles", F.col("set_key").alias("node")).join(groups, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "node").alias("component"))
    smallest = grouped.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("smallest"), F.count("*").alias("n"))
    return grouped.join(smallest.where("n > 1"), "component", "left").select(
        "doc_id", "n_shingles",
        F.coalesce("smallest", "doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.coalesce("smallest", "doc_id")).alias("kept"),
    )
