"""Small tables that the store is joined with.

Spark broadcasts a side of a join whose size it knows to be below
``spark.sql.autoBroadcastJoinThreshold``. The size of a filtered or grouped
table is only guessed, so the small side is written first: its files tell the
size. A larger side is shuffled, and AQE splits its hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import work_path

ROW_GROUP_BYTES = 32 << 20


def lookup_side(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet and read back, so that its size is known.

    Row groups are small, since a task reads whole ones."""
    path = work_path(df.sparkSession, "lookup")
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
