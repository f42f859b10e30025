"""Finding secrets in texts: fixed patterns, and tokens that look random.

The patterns catch assignments, access keys and hexadecimal keys. Beyond them,
two character Markov models judge every long token: one learned from labelled
random strings, one from labelled ordinary identifiers. A token whose
log-likelihood ratio favours the random model strongly enough is a secret too.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadframe.llm.common import WORD

ASSIGN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
#: Tokens that the Markov models judge.
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
SHORTEST_VALUE = 8
KINDS = ("assign", "access", "hex", "random")

#: Characters that the models know, from '+' to 'z'.
FIRST_CHAR, N_CHARS = ord("+"), ord("z") - ord("+") + 1
#: Pairs' worth of weight that the second character's own frequency has.
LEANING = 10
#: A token counts as random if the ratio of likelihoods exceeds this.
LEAST_ODDS = 1e8
#: A place after the end of every text.
NOWHERE = 2**31 - 1
#: Documents whose words serve as samples of ordinary identifiers.
ORDINARY_DOCS = 2000


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it occurs."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _before_each(values: Column, join: Callable[[Column, Column], Column], start: int) -> Column:
    """For each of ``values``, an array of ints, all those before it joined.

    ``join`` is associative, such as a sum. Appending to an array copies it, so
    short runs are joined first and then continued one by one."""
    start = F.lit(start)
    steps = lambda items, first: F.aggregate(
        items, F.struct(first.alias("last"), F.array().cast("array<int>").alias("all")),
        lambda acc, v: F.struct(join(acc["last"], v).alias("last"), F.array_append(acc["all"], acc["last"]).alias("all")),
        lambda acc: acc["all"],
    )

    def in_runs(v: Column) -> Column:
        width = F.ceil(F.cbrt(F.size(v) + 1)).cast("int")
        runs = F.transform(F.sequence(F.lit(0), F.floor(F.size(v) / width).cast("int")), lambda i: F.slice(v, i * width + 1, width))
        return _named(runs, lambda r: F.flatten(F.zip_with(r, steps(F.transform(r, lambda x: F.aggregate(x, start, lambda a, b: join(a, b))), start), steps)))

    return _named(values, in_runs)


def _matches(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches from left to right as an array of (start, end, value).

    The pieces between the matches give their places, in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(
        F.split(text, pattern, -1),
        F.arrays_zip(found.alias("all"), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value")),
        lambda gap, hit: F.struct(F.length(gap).alias("gap"), F.length(hit["all"]).alias("width"), hit["value"].alias("value")),
    )
    spans = _named(F.filter(steps, lambda s: s["width"].isNotNull()), lambda hits: F.zip_with(
        hits,
        _before_each(F.transform(hits, lambda s: s["gap"] + s["width"]), lambda a, b: a + b, 0),
        lambda s, at: F.struct(
            (at + s["gap"]).alias("start"), (at + s["gap"] + s["width"]).alias("end"), s["value"].alias("value")),
    ))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast("array<struct<start:int,end:int,value:string>>"))


def _pattern_spans(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.alias("text")).select(
        "doc_id", "text",
        F.filter(_matches(F.col("text"), ASSIGN, 1), lambda s: F.length(s["value"]) >= SHORTEST_VALUE).alias("assign"),
        _matches(F.col("text"), ACCESS).alias("access"),
        _matches(F.col("text"), HEX).alias("hex"),
    )


def labelled_tokens(docs: DataFrame, ordinary_docs: int = ORDINARY_DOCS) -> DataFrame:
    """Samples (``token``, ``is_random``) from ``docs``: values that the patterns
    find in any document are random strings, the words of about
    ``ordinary_docs`` documents, picked by a hash, ordinary identifiers."""
    values = _pattern_spans(docs).select(F.inline(F.concat("assign", "access", "hex"))).select(F.col("value").alias("token"))
    every = max(1, docs.count() // ordinary_docs)
    words = (
        docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)
        .select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("token"))
        .where(~F.col("token").rlike(r"[0-9+/=]"))
    )
    return values.withColumn("is_random", F.lit(True)).unionByName(words.withColumn("is_random", F.lit(False)))


def _place(char: Column) -> Column:
    return F.ascii(char) - FIRST_CHAR


def _pairs(token: Column) -> Column:
    """Places of a token's neighbouring characters in the table of ratios."""
    chars = F.split(token, "")
    n = F.size(chars) - 1
    return F.zip_with(F.slice(chars, 1, n), F.slice(chars, 2, n), lambda a, b: _place(a) * N_CHARS + _place(b))


def likelihood_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random against ordinary, of each pair of characters.

    ``samples`` has ``token`` and ``is_random``. Spark counts the pairs; what
    comes back has at most ``N_CHARS`` squared rows. Rare pairs lean on how often
    their second character occurs at all, and each character counts once more
    than seen, so a kind without samples gives an even distribution."""
    clean = samples.where(F.col("token").rlike(r"^[A-Za-z0-9+/_=.-]{2,}$"))
    counts = {True: [0] * N_CHARS**2, False: [0] * N_CHARS**2}
    for r in clean.select("is_random", F.explode(_pairs(F.col("token"))).alias("pair")).groupBy("is_random", "pair").count().collect():
        counts[r["is_random"]][r["pair"]] = r["count"]
    logs = {}
    for kind, cells in counts.items():
        after = [sum(cells[b::N_CHARS]) + 1 for b in range(N_CHARS)]
        before = [sum(cells[a * N_CHARS : (a + 1) * N_CHARS]) for a in range(N_CHARS)]
        total = sum(after)
        logs[kind] = [
            math.log((n + LEANING * after[i % N_CHARS] / total) / (before[i // N_CHARS] + LEANING)) for i, n in enumerate(cells)]
    return [r - o for r, o in zip(logs[True], logs[False])]


def _labelled(kind: str) -> Column:
    return F.transform(kind, lambda s: F.struct(
        s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind_no"), s["end"].alias("end"), F.lit(kind).alias("kind")))


def _without_overlaps(spans: Column) -> Column:
    """Sorted spans without the random tokens that overlap a pattern's span."""
    is_random = lambda s: s["kind_no"] == KINDS.index("random")
    reached = _before_each(F.transform(spans, lambda s: F.when(is_random(s), 0).otherwise(s["end"])), F.greatest, 0)
    starts = F.transform(spans, lambda s: F.when(is_random(s), NOWHERE).otherwise(s["start"]))
    following = F.reverse(_before_each(F.reverse(starts), F.least, NOWHERE))
    free = F.zip_with(spans, F.arrays_zip(reached.alias("reached"), following.alias("following")), lambda s, near: F.when(
        ~is_random(s) | ((near["reached"] <= s["start"]) & (near["following"] >= s["end"])), s))
    return F.array_compact(free)


def find_secrets(docs: DataFrame, ratios: list[float], least_odds: float = LEAST_ODDS) -> DataFrame:
    """Secrets in each text of ``docs`` (``doc_id``, ``text``).

    Returns one row per row: ``doc_id``; ``n_assign``, ``n_access``, ``n_hex``
    and ``n_random``; ``base_spans`` with the patterns' spans and ``spans``
    with all, each an array of (start, kind_no, end, kind) in text order,
    places in code points, ends exclusive. Random tokens that overlap a
    pattern's span are left to the pattern. A NULL text counts as empty, and
    other columns are ignored.
    """
    table = F.split(F.lit(",".join(f"{r:.6f}" for r in ratios)), ",").cast("array<double>")
    score = lambda token: F.aggregate(_pairs(token), F.lit(0.0), lambda total, pair: total + F.get(table, pair))
    found = _pattern_spans(docs).withColumn(
        "random", F.filter(_matches(F.col("text"), TOKEN), lambda s: score(s["value"]) > math.log(least_odds))
    )
    labelled = {kind: _labelled(kind) for kind in KINDS}
    base = F.array_sort(F.concat(*[labelled[k] for k in KINDS[:3]]))
    spans = F.when(F.size("random") == 0, F.col("base_spans")).otherwise(
        _named(F.array_sort(F.concat("base_spans", labelled["random"])), _without_overlaps))
    return (
        found.withColumn("base_spans", base)
        .withColumn("spans", spans)
        .select(
            "doc_id",
            *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS[:3]],
            (F.size("spans") - F.size("base_spans")).cast("long").alias("n_random"),
            "base_spans",
            "spans",
        )
    )


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
