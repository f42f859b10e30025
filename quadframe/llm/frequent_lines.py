"""Removal of lines that many documents share, such as menus and licence notes.

Every text is split into lines. The lines' keys are hashed, and one count per
hash tells how many documents hold it. Only hashes and line numbers travel; the
texts meet the numbers of their frequent lines once, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadframe.llm.common import stored

WHITE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_hashes(text: Column) -> Column:
    """A 128-bit hash of each line's key: the line without white space at its ends,
    A-Z in lower case. Blank lines have no key and give NULL."""
    def hashed(line: Column) -> Column:
        key = F.btrim(line, F.lit(WHITE))
        return F.when(key != "", F.md5(key))

    return F.transform(F.split(F.translate(text, UPPER, LOWER), "\n", -1), hashed)


def drop_frequent_lines(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """Each row of ``docs`` (``doc_id``, ``text``) without the lines whose key
    ``min_docs`` documents or more hold.

    Returns ``doc_id``; ``n_lines`` before; ``n_dropped``; and ``kept``, the other
    lines joined by newlines, which is empty if none is left.

    A NULL or empty text is one blank line, and blank lines always stay. A line
    repeated in one document counts once there. Each row counts as a document,
    also if its id is NULL or repeated. An empty table gives an empty result;
    other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    # Rows that agree in id and text also agree in what they lose.
    row = F.struct("doc_id", F.xxhash64(text).alias("first"), F.xxhash64(F.lit(1), text).alias("second"))
    hashes = docs.select(row.alias("row"), line_hashes(text).alias("hashes"))
    frequent = stored(
        hashes.select(F.explode(F.array_distinct("hashes")).alias("hash")).where("hash IS NOT NULL")
        .groupBy(F.unhex("hash").alias("hash")).count().where(F.col("count") >= min_docs).select("hash"),
        "frequent-lines",
    )
    lines = hashes.select("row", F.posexplode("hashes").alias("line", "hash")).where("hash IS NOT NULL")
    dropped = (
        lines.withColumn("hash", F.unhex("hash")).join(frequent, "hash")
        .groupBy("row").agg(F.array_sort(F.collect_set("line")).alias("dropped"))
    )
    cut = docs.select("doc_id", row.alias("row"), text.alias("text")).join(dropped, "row", "left").select(
        "doc_id", F.split("text", "\n", -1).alias("lines"), F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"))

    def stretch(i: Column) -> Column:
        """The lines between two dropped ones."""
        before = F.coalesce(F.get("dropped", i - 1), F.lit(-1))
        return F.slice("lines", before + 2, F.coalesce(F.get("dropped", i), F.size("lines")) - before - 1)

    kept = F.flatten(F.transform(F.sequence(F.lit(0), F.size("dropped")), stretch))
    return cut.select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
        F.array_join(kept, "\n").alias("kept"),
    )
