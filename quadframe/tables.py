"""Saved quad tables: create once, append validated batches, take statements out,
clear or drop.

A store is a Parquet table of the eight quad columns, split into buckets by a hash
of subject and object. A given quad can only be in one bucket, so a batch that is
added or taken out reads, and a removal rewrites, only the buckets of its own quads,
and even a subject or object with a large share of all rows spreads over them.

Within a bucket, files are sorted by predicate, subject and object, so a pattern on a
bound predicate reads few row groups. Bloom filters on subject and object let lookups
by those skip most row groups too.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators.lookup import lookup_side
from .operators.setops import lacking, remove_quads, require_valid
from .operators.validate import is_valid, one_each, violations_column
from .session import checkpoint_dir, folders_in, path_exists, write_marker
from .terms import QUAD_COLUMNS, QUAD_SCHEMA, SORT_KEY

BUCKET = "bucket"
#: Bytes of the dump that a bucket is made for, and the most buckets.
BUCKET_BYTES, MOST_BUCKETS = 1 << 30, 10_000
#: Filters on subject and object, as large as the values need.
BLOOM_OPTIONS = {"parquet.bloom.filter.enabled#s": "true", "parquet.bloom.filter.enabled#o": "true",
                 "parquet.bloom.filter.adaptive.enabled": "true"}
#: Marks the folder of a store that was dropped.
DROPPED = "_DROPPED"


def table_location(spark: SparkSession, name: str) -> str:
    """Default folder for a saved table: under the session's shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "quadframe-tables", name)


def save_quads(q: DataFrame, path: str, mode: str = "errorifexists", sort: bool = True, by: tuple[str, ...] = ()) -> None:
    """Write quads as Parquet, sorted by (p, s, o), in a folder for each value of the
    columns ``by``. Rows that are dealt out in this order are not shuffled again."""
    out = q.select(*QUAD_COLUMNS, *by)
    if sort:
        out = out.orderBy(*by, *SORT_KEY)
    out.write.mode(mode).options(**BLOOM_OPTIONS).partitionBy(*by).parquet(path)


def bucket_of(buckets: int) -> Column:
    """The bucket of a quad."""
    return F.pmod(F.xxhash64("s", "o"), F.lit(buckets)).cast("int")


def _buckets_for(dump: DataFrame) -> int:
    """Buckets for a dump, by the size that the optimizer knows of its files."""
    size = int(dump._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return min(MOST_BUCKETS, size // BUCKET_BYTES + 1)


def _location(spark: SparkSession, name: str) -> str:
    return spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]


def _buckets(spark: SparkSession, name: str) -> int:
    """The number of buckets, which is part of the folder's name."""
    return int(re.search(r"/buckets-([0-9]+)-[0-9a-f]+/?$", _location(spark, name))[1])


def _ddl_columns() -> str:
    return ", ".join(f"{c} STRING" for c in QUAD_COLUMNS)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def register_table(spark: SparkSession, name: str, location: str) -> None:
    """Register a store's folder as a table; existing files are kept as its rows."""
    options = ", ".join(f"'{k}' = '{v}'" for k, v in BLOOM_OPTIONS.items())
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl_columns()}, {BUCKET} INT) USING parquet OPTIONS ({options}) "
              f"PARTITIONED BY ({BUCKET}) LOCATION '{location}'")
    spark.sql(f"MSCK REPAIR TABLE {name}")


def analyze(spark: SparkSession, name: str) -> None:
    """Refresh the optimizer's table and column statistics."""
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS")


def create_store_table(spark: SparkSession, name: str, dump: DataFrame, location: str | None = None,
                       refresh_statistics: bool = True, buckets: int | None = None) -> DataFrame:
    """Open the store ``name``, creating it from a quad dump only when it is missing.

    When created, it holds the distinct valid rows of the dump, in a new folder
    under ``location``. An existing table (in the catalog, or a finished folder
    there) is never written or removed; what a failed write or a dropped table
    left behind does not count. Statistics are refreshed either way unless
    ``refresh_statistics`` is off (for callers that only append). Without ``buckets``,
    a new store has one for each GB of the dump."""
    location = location or table_location(spark, name)
    if not table_exists(spark, name):
        folder = _current_folder(spark, location)
        if folder is None:
            n = buckets or _buckets_for(dump)
            folder = os.path.join(location, f"buckets-{n}-{uuid.uuid4().hex[:12]}")
            _store_rows(dump, n).write.options(**BLOOM_OPTIONS).partitionBy(BUCKET).parquet(folder)
        register_table(spark, name, folder)
    if refresh_statistics:
        analyze(spark, name)
    return spark.table(name).select(*QUAD_COLUMNS)


def _store_rows(dump: DataFrame, buckets: int) -> DataFrame:
    """The distinct valid rows of a dump with their buckets, in the order of the store's files."""
    valid = dump.select(*QUAD_COLUMNS, bucket_of(buckets).alias(BUCKET)).where(is_valid())
    return one_each(valid, BUCKET).orderBy(BUCKET, *SORT_KEY)


def _current_folder(spark: SparkSession, location: str) -> str | None:
    """The folder of a finished store that was not dropped."""
    for folder in folders_in(spark, location):
        if os.path.basename(folder).startswith("buckets-") and path_exists(spark, os.path.join(folder, "_SUCCESS")) and not path_exists(spark, os.path.join(folder, DROPPED)):
            return folder
    return None


def load_quads(spark: SparkSession, name: str, create_from: DataFrame | None = None) -> DataFrame:
    """Read a saved store, seeing rows appended by other sessions or streams.
    With ``create_from``, a missing table is first created from that dump."""
    if create_from is not None and not table_exists(spark, name):
        return create_store_table(spark, name, create_from)
    spark.catalog.refreshTable(name)
    return spark.table(name).select(*QUAD_COLUMNS)


def buckets_with(spark: SparkSession, name: str, quads: DataFrame) -> DataFrame:
    """The rows of the store in the buckets that ``quads`` belong to: a scan of these
    buckets alone, which holds every one of the quads that is stored."""
    spark.catalog.refreshTable(name)
    found = quads.select(bucket_of(_buckets(spark, name)).alias(BUCKET)).distinct().collect()
    return spark.table(name).where(F.col(BUCKET).isin([r[0] for r in found]))


def missing_quads(spark: SparkSession, name: str, quads: DataFrame) -> DataFrame:
    """The distinct ``quads`` that the store lacks, written once."""
    asked = lookup_side(quads.select(*QUAD_COLUMNS).distinct())
    return lookup_side(lacking(buckets_with(spark, name, asked), asked))


def insert_quads(spark: SparkSession, name: str, quads: DataFrame) -> None:
    """Write quads that the store lacks. A bucket's rows are shared out by their order,
    so many of them are many files, and a few are one."""
    rows = quads.select(*QUAD_COLUMNS, bucket_of(_buckets(spark, name)).alias(BUCKET))
    key = [BUCKET, *SORT_KEY]
    rows.repartitionByRange(*key).sortWithinPartitions(*key).write.insertInto(name)
    spark.catalog.refreshTable(name)


def take_out(spark: SparkSession, name: str, gone: DataFrame) -> None:
    """Take exact quads out of the store, by writing their buckets anew."""
    gone = lookup_side(gone.select(*QUAD_COLUMNS).distinct())
    old = buckets_with(spark, name, gone)
    left = lookup_side(remove_quads(old, gone).withColumn(BUCKET, bucket_of(_buckets(spark, name))))
    for (bucket,) in gone.select(bucket_of(_buckets(spark, name))).distinct().collect():
        # One bucket at a time: an overwrite of several would skip those left empty.
        left.where(F.col(BUCKET) == bucket).select(*QUAD_COLUMNS).sort(*SORT_KEY).createOrReplaceTempView("quads_left")
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({BUCKET} = {bucket}) SELECT * FROM quads_left")
    spark.catalog.dropTempView("quads_left")
    spark.catalog.refreshTable(name)


def append_new(spark: SparkSession, name: str, new: DataFrame, validate: bool = True) -> DataFrame:
    """Append to table ``name`` the distinct rows of ``new`` it does not hold yet.

    Any invalid row fails the call before anything is written. Replaying the
    same input writes nothing, since its rows are then all present. Returns
    the rows that were appended, from a copy written before the table grows."""
    new = new.select(*QUAD_COLUMNS)
    if validate:
        require_valid(new)
    added = missing_quads(spark, name, new)
    insert_quads(spark, name, added)
    return added


def clear_store(spark: SparkSession, name: str, drop: bool = False, views: tuple[str, ...] = ()) -> None:
    """Empty the table keeping its name and schema, or drop it and the given views."""
    if drop:
        for v in views:
            spark.catalog.dropTempView(v)
            spark.sql(f"DROP VIEW IF EXISTS {v}")
        if table_exists(spark, name):
            # Dropping an external table keeps its files, so they are emptied and marked first.
            folder = _location(spark, name)
            clear_store(spark, name)
            write_marker(spark, os.path.join(folder, DROPPED))
            spark.sql(f"DROP TABLE IF EXISTS {name}")
        return
    empty = spark.createDataFrame([], QUAD_SCHEMA).withColumn(BUCKET, F.lit(0))
    empty.write.insertInto(name, overwrite=True)
    spark.catalog.refreshTable(name)


def quarantine_split(dump: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The clean store (distinct valid rows) and the invalid rows with their rule names."""
    checked = dump.select(*QUAD_COLUMNS, violations_column().alias("violations"))
    bad = checked.where(F.size("violations") > 0)
    good = checked.where(F.size("violations") == 0).select(*QUAD_COLUMNS)
    return one_each(good), bad
