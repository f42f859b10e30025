"""Exact de-duplication by sorting whole texts.

Texts are compared without their white space. Spark samples splitters, deals
the texts out by range and sorts each range on disk, so equal texts become
neighbours and whole strings decide equality, never a digest.

A text repeated so often that its copies would fill a range of their own is
spread over several ranges first. Each of those yields one summary row, and
the summaries of a text are merged by comparing the texts once more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadframe.llm.common import WHITE_SPACE, stored

#: A text is spread once its copies exceed this fraction of all rows, so at
#: most as many texts as its inverse are.
SPREAD_ABOVE = 1 / 256


def mark_exact_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``), copies included.

    Returns ``doc_id``; ``keep_id``, the copy that stays: the one with the most
    characters, then the smallest id; ``group_size``; ``kept``; and
    ``text_sha256`` of the text without white space.

    A NULL text counts as empty, and empty texts are copies of each other. A
    NULL id comes after all others. When rows repeat an id as well as a text,
    exactly one of them is kept. An empty table gives an empty result; other
    columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        F.length(text).cast("long").alias("n_chars"),
        F.regexp_replace(text, WHITE_SPACE, "").alias("body"),
    ).withColumn("digest", F.xxhash64("body"))

    spread_above = max(1, int(docs.count() * SPREAD_ABOVE))
    frequent = stored(
        rows.groupBy("digest").count().where(F.col("count") > spread_above)
        .select("digest", F.ceil(F.col("count") / spread_above).alias("shares")),
        "frequent-texts",
    )
    dealt = (
        rows.join(F.broadcast(frequent), "digest", "left")
        .withColumn("share", F.coalesce(F.pmod(F.xxhash64("doc_id", "n_chars"), "shares"), F.lit(0)))
        # Spark sends samples of the range keys to the driver, so these are short;
        # the window below compares the whole texts.
        .withColumn("head", F.substring("body", 1, 64))
        .repartitionByRange("head", "digest", "share")
    )

    order = [F.desc("n_chars"), F.asc_nulls_last("doc_id")]
    neighbours = Window.partitionBy("head", "digest", "share", "body").orderBy(*order)
    whole = neighbours.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sorted_rows = dealt.select(
        "doc_id",
        F.row_number().over(neighbours).alias("place"),
        F.first("doc_id").over(whole).alias("keep_id"),
        F.first("n_chars").over(whole).alias("keep_chars"),
        F.count(F.lit(1)).over(whole).alias("group_size"),
        "share", "shares", "body",
    )
    marked = stored(
        sorted_rows.select(
            "doc_id", "place", "keep_id", "keep_chars", "group_size", "share",
            F.sha2(F.encode("body", "UTF-8"), 256).alias("text_sha256"),
            F.when(F.col("shares").isNotNull() & (F.col("place") == 1), F.col("body")).alias("spread_body"),
        ),
        "sorted-texts",
    )

    # At most 1 / SPREAD_ABOVE texts, each with one summary per share.
    first = F.min(F.struct(-F.col("keep_chars"), F.col("keep_id").isNull(), F.col("keep_id"), F.col("share")))
    merged = (
        marked.where(F.col("spread_body").isNotNull())
        .groupBy("spread_body")
        .agg(first.alias("best"), F.sum("group_size").alias("all_size"), F.first("text_sha256").alias("text_sha256"))
        .select("text_sha256", "all_size", F.col("best.keep_id").alias("all_keep"), F.col("best.share").alias("all_share"))
    )
    spread = F.col("all_size").isNotNull()
    return marked.join(F.broadcast(merged), "text_sha256", "left").select(
        "doc_id",
        F.when(spread, F.col("all_keep")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("all_size", "group_size").alias("group_size"),
        ((F.col("place") == 1) & (~spread | (F.col("share") == F.col("all_share")))).alias("kept"),
        "text_sha256",
    )
