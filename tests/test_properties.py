"""Property checks against brute-force Python versions on generated text."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagflow.functions import java_trim, parse_double, parse_int
from tagflow.operators.sampling import split_side

ALPHABET = st.sampled_from(list("0123456789+-. \t\r") + ["a", "\x00", "　", "e"])
TEXTS = st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=8)), min_size=1, max_size=40)


def py_trim(s):
    if s is None:
        return None
    return re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", s)


def py_int(s):
    t = py_trim(s)
    if t is None or not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


def py_double(s):
    t = py_trim(s)
    if t is None or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return None
    return float(t)


@settings(max_examples=25, deadline=None)
@given(TEXTS)
def test_parsers_match_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
    rows = df.orderBy("i").select(java_trim(F.col("v")), parse_int(F.col("v")), parse_double(F.col("v"))).collect()
    assert [r[0] for r in rows] == [py_trim(t) for t in texts]
    assert [r[1] for r in rows] == [py_int(t) for t in texts]
    assert [r[2] for r in rows] == [py_double(t) for t in texts]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(min_size=0, max_size=6), min_size=1, max_size=60), st.integers(min_value=1, max_value=9))
def test_split_survives_repartitioning(spark, keys, parts):
    df = spark.createDataFrame([(k, str(i % 3)) for i, k in enumerate(keys)], "a string, b string")
    one = sorted(tuple(r) for r in df.select("a", "b", split_side(["a", "b"], 0.2)).collect())
    many = sorted(tuple(r) for r in df.repartition(parts).select("a", "b", split_side(["a", "b"], 0.2)).collect())
    assert one == many


def test_codes_and_tags_survive_repartitioning(spark, sf001):
    from tagflow.operators.dictionary import assign_tag_codes
    from tagflow.operators.tagging import tag_records
    from tagflow.plans import inputs

    rows = inputs.attempt_rows(spark, sf001)
    spec, dictionary = inputs.spec(spark, sf001), inputs.dictionary(spark, sf001)
    codes = sorted(tuple(r) for r in assign_tag_codes(rows, spec).collect())
    again = sorted(tuple(r) for r in assign_tag_codes(rows.repartition(7), spec).collect())
    assert codes == again
    tagged = tag_records(rows, dictionary, spec, keep=["mios_trans_code"])
    shuffled = tag_records(rows.repartition(5), dictionary, spec, keep=["mios_trans_code"])
    assert tagged.count() == rows.count()
    assert sorted(map(tuple, tagged.collect())) == sorted(map(tuple, shuffled.collect()))
