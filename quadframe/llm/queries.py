"""Jobs that apply the training-data operators to the tables of a data folder.

Each takes the session and a folder with one Parquet dataset per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadframe.llm import exact_dedup, frequent_lines, html_text, language, mixing, near_dedup, passages, pieces, secrets, vectors
from quadframe.llm.common import table

PIECE_MODEL = "piece_bpe_32k.model"


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes or more that
    occur elsewhere: bytes removed, runs removed and a digest of the rest."""
    cut = passages.remove_repeats(table(spark, folder, "documents"))
    return cut.select(
        "doc_id", "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece tokens of each document. ``tokenizer_dir`` defaults to the
    environment's TOKENIZER_DIR."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    return pieces.encode_pieces(table(spark, folder, "documents"), model)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from the labels of four documents
    in five; the fifth is held out to measure accuracy."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    docs = docs.select("doc_id", "text", "lang", held_out.alias("held_out"))
    tagger = language.learn_tagger(docs.where(~F.col("held_out")))
    return language.predict_languages(docs, tagger, carried=["held_out"]).select("doc_id", "held_out", "lang_pred", "score", "lang_words")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their four-word shingles."""
    return near_dedup.link_near_copies(table(spark, folder, "documents"), words=4)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix with weighted sources takes each document."""
    return mixing.mix_to_weights(table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts by kind and all places."""
    docs = table(spark, folder, "documents")
    found = secrets.find_secrets(docs, secrets.likelihood_ratios(secrets.labelled_tokens(docs)))
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex",
        F.sha2(F.encode(secrets.spans_text("base_spans"), "UTF-8"), 256).alias("base_sha256"),
        secrets.spans_text("spans").alias("spans"),
        "n_random",
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the copy of its text that stays."""
    return exact_dedup.mark_exact_copies(table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return html_text.extract_main_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embedding vectors that nearly coincide."""
    return vectors.link_near_vectors(table(spark, folder, "embeddings"))


def texts_without_frequent_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the lines that ten documents or more share."""
    cut = frequent_lines.drop_frequent_lines(table(spark, folder, "documents"), min_docs=10)
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))
