"""The corpus pipeline on small made-up documents."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from quadframe.llm.common import stored
from quadframe.session import work_path

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")


def test_stages_drop_what_they_should(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(1, text, "en", "a", 1), (2, text + " ", "en", "a", 1), (3, text + " more", None, "a", 1), (4, "12 34", "en", "a", 1),
            (5, None, "en", "b", None), (6, "ein anderer Text", "de", None, 1), (6, "noch ein Text", "de", None, 1), (None, "last one", "en", "b", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    left = []
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, ""), "stage")
        left.append({(r["doc_id"]) for r in docs.collect()})
        if name != "encode documents":
            assert docs.columns == list(corpus_pipeline.COLUMNS)
        if name == "drop near copies":
            assert docs.count() == 4 and docs.where("lang IS NULL").count() == 0
    assert left[0] == {1, 2, 3, 6, None} and left[1] == {2, 3, 6, None}
    assert len(left[2] & {2, 3}) == 1 and {6, None} <= left[2]
    assert docs.where("NOT round_trip").count() == 0


def test_no_documents(spark):
    folder = work_path(spark, "empty")
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
