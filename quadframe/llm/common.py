"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadframe.session import work_path

#: A word: a run of anything but space and the controls 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the session's shared work folder and read back.

    Later steps then start from files that outlive any executor, and a result
    used twice is computed once."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def n_words(text: Column) -> Column:
    """Number of words in a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def blocks(sizes: Sequence[int], most: int) -> Iterator[slice]:
    """Slices of consecutive items whose sizes add up to about ``most`` at most.

    An item larger than that forms a slice of its own."""
    start, total = 0, 0
    for i, n in enumerate(sizes):
        if i > start and total + n > most:
            yield slice(start, i)
            start, total = i, 0
        total += n
    if start < len(sizes):
        yield slice(start, len(sizes))


def encoded(texts: pd.Series) -> list[bytes]:
    """Texts as UTF-8; NULL is empty."""
    return [t.encode() if isinstance(t, str) else b"" for t in texts]


def placed(df: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """``df`` with the ``place`` of each row in its group, from 0, and the group's
    ``size``. ``group`` holds no NULL.

    Rows are sorted by range and counted run by run, so a group of any size is
    numbered by many tasks. Rows that agree in ``group`` and ``order`` must agree
    in all columns for the numbers to be the same after a repeated task."""
    keys = [F.col(group), *(F.col(c).asc_nulls_first() for c in order)]
    rows = stored(df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("spot", F.monotonically_increasing_id()), "places")
    rows = rows.withColumn("run", F.shiftright("spot", 33))  # the task that sorted the row
    runs = rows.groupBy(group, "run").agg(F.min("spot").alias("first"), F.count(F.lit(1)).alias("n"))
    within = Window.partitionBy(group)
    before = F.coalesce(F.sum("n").over(within.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = stored(runs.select(group, "run", (before - F.col("first")).alias("shift"), F.sum("n").over(within).alias("size")), "places")
    return rows.join(starts, [group, "run"]).select(*df.columns, (F.col("spot") + F.col("shift")).alias("place"), "size")
