"""Removing passages that occur more than once, with a family of suffix arrays.

A passage of ``PASSAGE`` bytes that starts at two places of the corpus is a
repeat. A full suffix array has an entry for every byte. Here only chosen
suffixes are kept: in every window of ``PASSAGE`` bytes, the one whose first
``HEAD`` bytes have the smallest fingerprint. Equal windows choose the same
suffix at the same offset, so comparing chosen suffixes loses no repeat, and
there is about one per 185 bytes.

An entry holds the fingerprint of its suffix's head and that of its context:
all windows that chose it. Batches are sorted into arrays of their own, and
arrays of equal size are merged, so that the family stays logarithmic in the
number of batches. Where two entries share head and context, all their windows
are repeats. Where only the head is shared, the texts of the contexts decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadframe.llm.common import blocks, encoded, stored
from quadframe.llm.fingerprints import FACTOR, Fingerprints, mix

PASSAGE = 400
HEAD = 32
#: Bytes of text that a task fingerprints at once; longer texts go alone.
BLOCK_BYTES = 1 << 18
#: Contexts compared in one step of a task, on average.
COMPARED_TOGETHER = 1024

_PLACE_BITS = np.uint64(24)


def _sliding_min(a: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    n = len(a) - width + 1
    padded = np.full(-(-len(a) // width) * width, np.iinfo(a.dtype).max, dtype=a.dtype)
    padded[: len(a)] = a
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def chosen_suffixes(texts: list[bytes], passage: int = PASSAGE) -> pd.DataFrame:
    """The suffixes that the windows of ``texts`` choose: ``doc`` (the text's
    place), ``start`` (of its first window), ``n_windows``, ``head``, ``context``."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    head = min(HEAD, passage)
    none = pd.DataFrame({c: np.empty(0, dtype=np.int64) for c in ("doc", "start", "n_windows", "head", "context")})
    if len(data) < passage:
        return none
    prints = Fingerprints(data)
    heads = prints.windows(head)
    if len(data) >> int(_PLACE_BITS):
        order = np.unique(heads >> _PLACE_BITS, return_inverse=True)[1].astype(np.uint64) << np.uint64(32)
        place_bits = np.uint64(32)
    else:
        place_bits = _PLACE_BITS
        order = heads >> place_bits << place_bits
    order |= np.arange(len(heads), dtype=np.uint64)
    chosen = (_sliding_min(order, passage - head + 1) & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)

    ends = np.cumsum(sizes)
    doc = np.repeat(np.arange(len(texts)), np.maximum(sizes - passage + 1, 0))
    first = ends - sizes
    counts = np.maximum(sizes - passage + 1, 0)
    window = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts) + first[doc]
    if not len(window):
        return none
    chosen = chosen[window]
    new = np.ones(len(window), dtype=bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (doc[1:] != doc[:-1])
    at = np.flatnonzero(new)
    n = np.diff(np.append(at, len(window)))
    start, suffix = window[at], chosen[at]
    context = mix(prints.of(start, start + n + passage - 1) + (suffix - start).astype(np.uint64) * np.uint64(FACTOR))
    return pd.DataFrame({
        "doc": doc[at], "start": start - first[doc[at]], "n_windows": n,
        "head": heads[suffix].astype(np.int64), "context": context.astype(np.int64),
    })


def suffix_entries(docs: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """The entries of ``docs`` (``doc_key``, ``text_key``, ``text``)."""

    def entries(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            texts = encoded(part["text"])
            for block in blocks([len(t) for t in texts], BLOCK_BYTES):
                found = chosen_suffixes(texts[block], passage)
                keys = part.iloc[block]
                yield pd.DataFrame({
                    "doc_key": keys["doc_key"].to_numpy()[found["doc"]],
                    "text_key": keys["text_key"].to_numpy()[found["doc"]],
                    **{c: found[c] for c in ("start", "n_windows", "head", "context")},
                })

    return docs.mapInPandas(entries, "doc_key long, text_key long, start int, n_windows int, head long, context long")


@dataclass
class SuffixFamily:
    """Sorted arrays of ``head``, ``context`` and ``n``, the entries that share both.

    Each level holds the number of batches merged into it, and its array."""

    levels: list[tuple[int, DataFrame]] = field(default_factory=list)

    def add(self, entries: DataFrame) -> None:
        """Sort a batch's entries into an array and merge arrays of equal size."""
        size, array = 1, entries.groupBy("head", "context").agg(F.count("*").alias("n"))
        while self.levels and self.levels[-1][0] == size:
            older = self.levels.pop()[1]
            array = older.unionByName(array).groupBy("head", "context").agg(F.sum("n").alias("n"))
            size *= 2
        self.levels.append((size, stored(array.sortWithinPartitions("head", "context"), "suffix-array")))

    def repeated(self) -> DataFrame:
        """Entries of all levels whose head occurs more than once.

        ``n`` counts the places of an entry. ``n_contexts`` is that of its
        head, or NULL if all contexts of the head are settled."""
        array = self.levels[0][1]
        for _, other in self.levels[1:]:
            array = array.unionByName(other)
        if len(self.levels) > 1:
            array = array.groupBy("head", "context").agg(F.sum("n").alias("n"))
        heads = (
            array.groupBy("head")
            .agg(F.sum("n").alias("places"), F.count("*").alias("n_contexts"), F.min("n").alias("least"))
            .where("places > 1")
            .select("head", F.when((F.col("n_contexts") > 1) & (F.col("least") == 1), F.col("n_contexts")).alias("n_contexts"))
        )
        return array.join(heads, "head")


def _window_prints(texts: list[bytes], passage: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint, text and start of each window of each text."""
    prints, owner, start = [], [], []
    for i, t in enumerate(texts):
        w = Fingerprints(np.frombuffer(t, dtype=np.uint8)).windows(passage)
        prints.append(w)
        owner.append(np.full(len(w), i))
        start.append(np.arange(len(w)))
    return np.concatenate(prints), np.concatenate(owner), np.concatenate(start)


SPANS = "doc_key long, text_key long, starts array<int>, ends array<int>"


def _repeats(rows: pd.DataFrame, prints: np.ndarray, owner: np.ndarray, start: np.ndarray, passage: int) -> pd.DataFrame:
    """Spans of the windows whose fingerprints occur twice, a row per context.

    ``owner`` is a window's place in ``rows`` and ``start`` its place in the text."""
    _, kind, n = np.unique(prints, return_inverse=True, return_counts=True)
    twice = n[kind] > 1
    owner, start = owner[twice], start[twice]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(owner))[: len(first)] - 1
    found, at = np.unique(owner[first], return_index=True)
    keys = rows.iloc[found]

    def split(places: np.ndarray) -> pd.Series:
        return pd.Series(np.split(places.astype(np.int32), at[1:]) if len(at) else [], dtype="object")

    return pd.DataFrame({"doc_key": keys["doc_key"].to_numpy(), "text_key": keys["text_key"].to_numpy(),
                         "starts": split(start[first]), "ends": split(start[last] + passage)})


def _open_spans(docs: DataFrame, open_entries: DataFrame, passage: int) -> DataFrame:
    """Spans of repeated windows in contexts that share only their heads.

    Contexts of one head are compared in one task. If a head has very many,
    their windows are dealt out by fingerprint, so that each share stays small."""
    shares = F.ceil(F.col("n_contexts") / COMPARED_TOGETHER).cast("int")
    wanted = open_entries.groupBy("doc_key", "text_key").agg(
        F.collect_list(F.struct("head", "start", "n_windows", shares.alias("shares"))).alias("wanted"))
    columns = ["doc_key", "text_key", "start", "head", "shares", "context"]

    def contexts(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for text, doc_key, text_key, entries in zip(encoded(part["text"]), part["doc_key"], part["text_key"], part["wanted"]):
                for e in entries:
                    rows.append((doc_key, text_key, e["start"], e["head"], e["shares"],
                                 text[e["start"] : e["start"] + e["n_windows"] + passage - 1]))
                if len(rows) >= COMPARED_TOGETHER:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
            yield pd.DataFrame(rows, columns=columns)

    # Repeated rows have the same keys; one of them speaks for all.
    texts = stored(
        docs.join(wanted, ["doc_key", "text_key"])
        .mapInPandas(contexts, "doc_key long, text_key long, start int, head long, shares int, context binary")
        .dropDuplicates(["doc_key", "text_key", "start"]),
        "contexts",
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        prints, owner, start = _window_prints(list(group["context"]), passage)
        return _repeats(group, prints, owner, group["start"].to_numpy()[owner] + start, passage)

    together = max(1, open_entries.count() // COMPARED_TOGETHER)
    near = texts.where("shares = 1").groupBy(F.pmod("head", F.lit(together)).alias("group")).applyInPandas(compare, SPANS)

    def deal(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for r in part.itertuples(index=False):
                prints, _, start = _window_prints([r.context], passage)
                share = prints % np.uint64(r.shares)
                for i in np.unique(share):
                    rows.append((r.doc_key, r.text_key, r.head, int(i), prints[share == i].tobytes(), (start[share == i] + r.start).tobytes()))
            yield pd.DataFrame(rows, columns=["doc_key", "text_key", "head", "share", "prints", "places"])

    def compare_dealt(group: pd.DataFrame) -> pd.DataFrame:
        owner = np.repeat(np.arange(len(group)), [len(p) // 8 for p in group["prints"]])
        return _repeats(group, np.frombuffer(b"".join(group["prints"]), dtype=np.uint64), owner,
                        np.frombuffer(b"".join(group["places"]), dtype=np.int64), passage)

    far = (
        texts.where("shares > 1")
        .mapInPandas(deal, "doc_key long, text_key long, head long, share int, prints binary, places binary")
        .groupBy("head", "share").applyInPandas(compare_dealt, SPANS)
    )
    return near.unionByName(far)


def remove_repeats(docs: DataFrame, passage: int = PASSAGE, batches: int = 2) -> DataFrame:
    """Each text of ``docs`` (``doc_id``, ``text``) without its repeated passages.

    Texts are UTF-8 bytes. A byte goes if a string of ``passage`` bytes that
    covers it also starts at another place, in the same text or another. All
    places of a repeat go, the first included. Matches never cross texts.

    Returns one row per row: ``doc_id``, ``n_bytes``, ``spans`` (the longest
    removed runs, ``start`` and exclusive ``end``, in order) and ``kept`` (the
    other bytes). A NULL text counts as empty. Rows that repeat another row
    repeat its text, so long ones lose all of it. An empty table gives an
    empty result; other columns are ignored.

    ``batches`` is the number of sorted arrays that the entries first form.
    """
    keyed = docs.select(
        "doc_id", "text", F.coalesce("doc_id", F.lit(0)).cast("long").alias("doc_key"), F.xxhash64("text").alias("text_key"))
    entries = stored(
        suffix_entries(keyed.select("doc_key", "text_key", "text"), passage)
        .withColumn("batch", F.pmod("text_key", F.lit(batches))),
        "suffix-entries",
    )
    family = SuffixFamily()
    for batch in range(batches):
        family.add(entries.where(F.col("batch") == batch))

    repeated = stored(entries.drop("batch").join(family.repeated(), ["head", "context"]), "repeated-entries")
    settled = repeated.where("n > 1").select(
        "doc_key", "text_key", F.array("start").alias("starts"),
        F.array(F.col("start") + F.col("n_windows") + passage - 1).alias("ends"))
    one_each = (
        repeated.where("n_contexts IS NOT NULL")
        .groupBy("head", "context")
        .agg(F.min(F.struct("doc_key", "text_key", "start", "n_windows")).alias("e"), F.first("n_contexts").alias("n_contexts"))
        .select("head", "e.*", "n_contexts")
    )
    text_rows = keyed.select("doc_key", "text_key", "text")
    spans = settled.unionByName(_open_spans(text_rows, stored(one_each, "open-entries"), passage))
    per_text = spans.groupBy("doc_key", "text_key").agg(F.flatten(F.collect_set(F.arrays_zip("starts", "ends"))).alias("found"))

    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            texts, merged, kept = encoded(part["text"]), [], []
            for text, found in zip(texts, part["found"]):
                runs: list[list[int]] = []
                for s, e in sorted((f["starts"], f["ends"]) for f in (found if found is not None else ())):
                    if runs and s <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], e)
                    else:
                        runs.append([s, e])
                edges = [0, *(x for run in runs for x in run), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                merged.append([{"start": s, "end": e} for s, e in runs])
            yield pd.DataFrame({"doc_id": part["doc_id"], "n_bytes": [len(t) for t in texts], "spans": merged, "kept": kept})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return keyed.join(per_text, ["doc_key", "text_key"], "left").select("doc_id", "text", "found").mapInPandas(
        cut, f"doc_id {id_type}, n_bytes long, spans array<struct<start:int,end:int>>, kept binary")
