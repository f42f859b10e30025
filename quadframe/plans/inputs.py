"""Reading the input tables of a data folder.

Every job of ``quadframe.plans`` takes a Spark session and a folder holding
one Parquet dataset per table (``quads.parquet``, ``quad_batches.parquet``,
and so on) and returns a DataFrame. ``store`` is the store held by the quad
dump: its distinct valid rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..operators.validate import is_valid, store_of
from ..terms import QUAD_COLUMNS

DEF = "http://data.example.net/def#"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def store(spark: SparkSession, data_dir: str, whole: bool = False) -> DataFrame:
    """The distinct valid quads of the dump. Filters placed on top reach the scan.
    ``whole`` is for jobs that write nearly all of them."""
    return store_of(read_table(spark, data_dir, "quads"), whole)


def dump_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid rows of the dump, repeats included: enough to look statements up
    in or to add others to, without a shuffle of its own."""
    return read_table(spark, data_dir, "quads").select(*QUAD_COLUMNS).where(is_valid())


# The store in SQL, for cross-checking jobs with another engine over the same
# tables: the distinct rows of ``quads`` that break no well-formedness rule.
STORE_SQL = """
store AS (
  SELECT DISTINCT s_kind, s, p, o_kind, o, o_lang, o_dt, g FROM quads
  WHERE s_kind IN ('iri', 'blank') AND s IS NOT NULL AND s <> ''
    AND p IS NOT NULL AND p <> ''
    AND o_kind IN ('iri', 'blank', 'literal') AND o IS NOT NULL
    AND NOT (o_lang IS NOT NULL AND o_dt IS NOT NULL)
    AND (o_kind = 'literal' OR (o_lang IS NULL AND o_dt IS NULL))
    AND (g IS NULL OR g <> '')
)"""


def with_store(sql: str) -> str:
    """Prefix a query over ``store`` with the store's definition."""
    return "WITH " + STORE_SQL.strip() + "\n" + sql.strip()
