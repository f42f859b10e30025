"""Jobs on the integer-encoded layout: encode the store, extend saved
dictionaries, encode a feed batch by batch, decode, and the details view."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import encoding as enc
from ..operators import views
from ..operators.lookup import lookup_side
from ..session import checkpoint_dir, folders_in, path_exists, save_as
from ..terms import QUAD_COLUMNS, null_safe_key
from .inputs import read_table, store
from .store_updates import rejected_batches

DICTIONARIES = ["resources", "bnodes", "literals", "contexts"]


def read_encoded(spark: SparkSession, data_dir: str) -> enc.Encoded:
    t = {n: read_table(spark, data_dir, f"enc_{n}") for n in ["triples"] + DICTIONARIES}
    return enc.Encoded(t["triples"], t["resources"], t["bnodes"], t["literals"], t["contexts"])


def save_encoded(e: enc.Encoded, prefix: str) -> None:
    """Save the five tables as views ``prefix`` + '_triples', '_resources' and so on."""
    for name in ["triples"] + DICTIONARIES:
        save_as(getattr(e, name), f"{prefix}_{name}")


def read_encoded_folder(spark: SparkSession, path: str, with_triples: bool = True) -> enc.Encoded:
    names = (["triples"] if with_triples else []) + DICTIONARIES
    t = {n: spark.read.parquet(os.path.join(path, n)) for n in names}
    return enc.Encoded(t.get("triples"), t["resources"], t["bnodes"], t["literals"], t["contexts"])


def encode_terms(spark: SparkSession, data_dir: str, prefix: str = "encoded") -> DataFrame:
    """Encode the store: save the five encoded tables, return each quad with its ids."""
    q = store(spark, data_dir).checkpoint()
    encoded_quads, tables_ = enc.encode_terms(q)
    save_encoded(tables_, prefix)
    return encoded_quads


def _flat_dictionary(e: enc.Encoded) -> DataFrame:
    """All dictionary entries as (dict, id, value, language, datatype IRI)."""
    lits = enc.literal_iris(e.literals, e.resources)
    none = F.lit(None).cast("string")
    return (
        e.resources.select(F.lit("resource").alias("dict"), "id", F.col("uri").alias("value"),
                           none.alias("language"), none.alias("datatype"))
        .unionByName(e.bnodes.select(F.lit("bnode").alias("dict"), "id", F.col("name").alias("value"),
                                     none.alias("language"), none.alias("datatype")))
        .unionByName(lits.select(F.lit("literal").alias("dict"), "id", F.col("val").alias("value"), "language",
                                 F.col("datatype_iri").alias("datatype")))
        .unionByName(e.contexts.select(F.lit("context").alias("dict"), "id", F.col("uri").alias("value"),
                                       none.alias("language"), none.alias("datatype")))
    )


def open_saved_dictionaries(spark: SparkSession, data_dir: str, path: str | None = None) -> str:
    """The folder of saved dictionaries for a data folder, created from its
    encoded tables only when missing (existing folders are never rewritten)."""
    from .store_updates import default_store_name

    path = path or os.path.join(checkpoint_dir(spark), "quadframe-dictionaries", default_store_name(spark, data_dir))
    if not path_exists(spark, os.path.join(path, "_created")):
        existing = read_encoded(spark, data_dir)
        for name in DICTIONARIES:
            getattr(existing, name).write.mode("overwrite").parquet(os.path.join(path, name))
        spark.createDataFrame([(1,)], "created int").write.mode("overwrite").parquet(os.path.join(path, "_created"))
    return path


def encode_terms_incremental(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Extend the saved dictionaries with every store term they lack (ids above
    each dictionary's maximum, existing ids unchanged) and return the merged
    dictionaries. Running it again appends nothing."""
    path = open_saved_dictionaries(spark, data_dir, path)
    saved = read_encoded_folder(spark, path, with_triples=False)
    merged = enc.extend_dictionaries(store(spark, data_dir), saved)
    resources = merged["resources"].checkpoint()
    additions = {}
    for name in DICTIONARIES:
        new = (resources if name == "resources" else merged[name]).join(
            getattr(saved, name).select("id"), "id", "left_anti"
        )
        if name == "literals":
            new = enc.literal_table(new, resources)
        # Taken before any append, so later reads of the folder cannot change it.
        additions[name] = new.select(*getattr(saved, name).columns).checkpoint()
    for name, new in additions.items():
        new.write.mode("append").parquet(os.path.join(path, name))
    return _flat_dictionary(read_encoded_folder(spark, path, with_triples=False))


def encode_terms_over_batches(spark: SparkSession, data_dir: str, state_path: str | None = None) -> DataFrame:
    """Encode the terms of the accepted feed batches in the order they arrived.

    Each call is one round: it takes all batches that are there, and appends the
    terms that no earlier round has, numbered after each dictionary's maximum by
    their first arrival (ties by batch id). A batch that arrives later, or a late
    part of one, is encoded by the next call. A round counts once its folder is
    complete, so a call that was stopped is simply repeated. Rounds are kept in
    one folder per data folder unless ``state_path`` names another."""
    if state_path is None:
        from .store_updates import default_store_name

        state_path = os.path.join(checkpoint_dir(spark), "quadframe-batch-dictionaries", default_store_name(spark, data_dir))
    batches = read_table(spark, data_dir, "quad_batches")
    rejected = lookup_side(rejected_batches(batches).select("batch_id"))
    good = batches.join(rejected, "batch_id", "left_anti")
    order = lookup_side(good.groupBy("batch_id").agg(F.min("arrived_at").alias("first_arrival")))
    # A term's first batch is the earliest (arrival, batch id) among the batches holding it.
    rows = good.select("batch_id", *QUAD_COLUMNS).join(order, "batch_id")
    key = ["dict", "value", "language", "datatype"]
    terms = _batch_terms(rows, F.struct("first_arrival", "batch_id")).groupBy(*key).agg(F.min("arrival").alias("arrival"))

    starts = None
    finished = [f for f in folders_in(spark, state_path) if path_exists(spark, os.path.join(f, "_SUCCESS"))]
    if finished:
        known = spark.read.parquet(*finished)
        terms = terms.join(known, null_safe_key(terms, known, key), "left_anti")
        starts = known.groupBy("dict").agg(F.max("id").alias("start"))
    numbered = enc.number_rows_by_group(
        terms, "dict",
        [F.col("arrival").asc(), "value", F.col("language").asc_nulls_first(), F.col("datatype").asc_nulls_first()],
        starts,
    )
    folder = os.path.join(state_path, f"round-{len(finished)}-{uuid.uuid4().hex[:12]}")
    numbered.select(*key, "id", F.col("arrival.batch_id").alias("first_batch_id")).write.parquet(folder)
    return spark.read.parquet(*finished, folder)


def _batch_terms(rows: DataFrame, arrival) -> DataFrame:
    none = F.lit(None).cast("string")
    parts = [
        rows.where(F.col("s_kind") == "iri").select(F.lit("resource").alias("dict"), F.col("s").alias("value"),
                                                    none.alias("language"), none.alias("datatype"), arrival.alias("arrival")),
        rows.select(F.lit("resource").alias("dict"), F.col("p").alias("value"), none.alias("language"),
                    none.alias("datatype"), arrival.alias("arrival")),
        rows.where(F.col("o_kind") == "iri").select(F.lit("resource").alias("dict"), F.col("o").alias("value"),
                                                    none.alias("language"), none.alias("datatype"), arrival.alias("arrival")),
        rows.where(F.col("o_dt").isNotNull()).select(F.lit("resource").alias("dict"), F.col("o_dt").alias("value"),
                                                     none.alias("language"), none.alias("datatype"),
                                                     arrival.alias("arrival")),
        rows.where(F.col("s_kind") == "blank").select(F.lit("bnode").alias("dict"), F.col("s").alias("value"),
                                                      none.alias("language"), none.alias("datatype"), arrival.alias("arrival")),
        rows.where(F.col("o_kind") == "blank").select(F.lit("bnode").alias("dict"), F.col("o").alias("value"),
                                                      none.alias("language"), none.alias("datatype"), arrival.alias("arrival")),
        rows.where(F.col("o_kind") == "literal").select(F.lit("literal").alias("dict"), F.col("o").alias("value"),
                                                        F.col("o_lang").alias("language"),
                                                        F.col("o_dt").alias("datatype"), arrival.alias("arrival")),
        rows.where(F.col("g").isNotNull()).select(F.lit("context").alias("dict"), F.col("g").alias("value"),
                                                  none.alias("language"), none.alias("datatype"), arrival.alias("arrival")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def decode_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoded store back to quads with full term text, one row per statement row."""
    return enc.decode(read_encoded(spark, data_dir))


def details_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statement-details layout of the encoded store, registered as view ``statement_details``."""
    e = read_encoded(spark, data_dir)
    return views.details_view(e)


def repair_encoded_store(spark: SparkSession, data_dir: str, prefix: str = "repaired") -> DataFrame:
    """Clean the encoded store after merged loads: one entry per term (the smallest
    id), one row per statement, broken statements set aside. No id is renumbered.

    The repaired tables are saved as views ``prefix`` + '_triples', '_resources'
    and so on, broken statements with their reasons as ``prefix`` + '_quarantine'."""
    broken, tables_ = enc.repair(read_encoded(spark, data_dir))
    save_as(broken, f"{prefix}_quarantine")
    save_encoded(tables_, prefix)
    return spark.table(f"{prefix}_triples")
