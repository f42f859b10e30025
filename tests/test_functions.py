"""Term, value and date functions on small made-up terms."""

from __future__ import annotations

from pyspark.sql import functions as F

from quadframe.functions import terms as tf
from quadframe.operators.validate import validate_quads
from quadframe.terms import QUAD_SCHEMA, TERM_TYPE

T = TERM_TYPE.simpleString()


def _terms(spark, rows):
    return spark.createDataFrame([(r,) for r in rows], f"t {T}")


def test_lang_matches_and_same_term(spark):
    rows = [("literal", "x", "en-GB", None), ("literal", "x", "EN", None), ("literal", "x", None, None),
            ("literal", "x", "de", None)]
    out = _terms(spark, rows).select(
        tf.lang_matches(tf.lang(F.col("t")), "en").alias("en"),
        tf.lang_matches(tf.lang(F.col("t")), "*").alias("any"),
        tf.same_term(F.col("t"), F.struct(F.lit("literal"), F.lit("x"), F.lit("EN"), F.lit(None).cast("string"))).alias("same"),
    ).collect()
    assert [r.en for r in out] == [True, True, False, False]
    assert [r.any for r in out] == [True, True, False, True]
    assert [r.same for r in out] == [False, True, False, False]


def test_length_caps_on_every_position(spark):
    long_iri = "http://x/" + "i" * 1100
    rows = [
        ("blank", "b" * 65, "http://x/p", "iri", "http://x/o", None, None, long_iri),
        ("iri", "http://x/s", "http://x/p", "literal", "v", None, long_iri, None),
        ("iri", "http://x/s", "http://x/p", "blank", "c" * 65, None, None, None),
    ]
    got = [r.violations for r in validate_quads(spark.createDataFrame(rows, QUAD_SCHEMA), limits=True).collect()]
    assert got == [["iri_too_long", "blank_too_long"], ["iri_too_long"], ["blank_too_long"]]
