"""From raw documents to training tokens, stage by stage.

Every stage takes the documents that the one before it left and returns what
stays. Stages are written as Parquet in between, so a lost executor costs no
more than a part of one stage."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadframe.llm import exact_dedup, language, mixing, near_dedup, pieces
from quadframe.llm.common import stored, table
from quadframe.llm.queries import PIECE_MODEL
from quadframe.session import configure

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _row_key() -> Column:
    """Tells rows apart that share an id but not a text; sorts by id."""
    return F.concat_ws("-", F.lpad(F.coalesce(F.col("doc_id").cast("string"), F.lit("~")), 20, "0"), F.hex(F.xxhash64("text")))


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without words in any language; label those without a label."""
    configure(spark)
    tagger = language.learn_tagger(docs)
    tagged = language.predict_languages(docs, tagger, carried=["lang", "source", "n_chars", "text"])
    known = F.col("lang_pred") != language.UNKNOWN if tagger else F.col("text").rlike(r"\p{L}")
    guess = F.when(F.col("lang_pred") != language.UNKNOWN, F.col("lang_pred"))
    return tagged.where(known).withColumn("lang", F.coalesce("lang", guess)).select(*COLUMNS)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    keyed = docs.select(*COLUMNS, _row_key().alias("row_key"))
    marked = exact_dedup.mark_exact_copies(keyed.select(F.col("row_key").alias("doc_id"), "text"))
    kept = marked.where("kept").select(F.col("doc_id").alias("row_key"))
    return keyed.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    keyed = docs.select(*COLUMNS, _row_key().alias("row_key"))
    linked = near_dedup.link_near_copies(keyed.select(F.col("row_key").alias("doc_id"), "text"))
    kept = linked.where("kept").select(F.col("doc_id").alias("row_key"))
    return keyed.join(kept, "row_key", "left_semi").select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources wants it."""
    keyed = docs.select(*COLUMNS, _row_key().alias("row_key"))
    mix = mixing.mix_to_weights(keyed.select(F.col("row_key").alias("doc_id"), "text", "source"))
    copies = mix.groupBy(F.col("doc_id").alias("row_key")).agg(F.max("copies").alias("copies")).where("copies > 0")
    return keyed.join(copies, "row_key").select(*COLUMNS, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).select(*COLUMNS)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of each document that is left."""
    return pieces.encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


STAGES = [
    ("identify languages", identify_languages),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix_sources),
    ("encode documents", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a data folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
