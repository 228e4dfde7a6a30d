import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tagflow.functions.numbers import parse_double
from tagflow.operators.selection import attach_predictions, select_columns, table_from_rows
from tagflow.sources.lines import read_delimited, read_named


def test_selectors(spark):
    df = table_from_rows(spark, [("1", "2", "3", "4")], ["a_x", "b", "c_x", "d"])
    assert select_columns(df, slice(1, -1)).columns == ["b", "c_x"]
    assert select_columns(df, [3, "a_x"]).columns == ["d", "a_x"]
    assert select_columns(df, "_x").columns == ["a_x", "c_x"]


def test_attach_predictions_keeps_and_multiplies(spark):
    rows = table_from_rows(spark, [("k1", "b", "x"), ("k2", "b", "y")], ["trans_code", "trans_bat_no", "v"])
    preds = spark.createDataFrame([("k1", "b", 1.0), ("k1", "b", 0.0)], "trans_code string, trans_bat_no string, prediction double")
    out = sorted(tuple(r) for r in attach_predictions(rows, preds, ["trans_code", "trans_bat_no"]).collect())
    assert out == [("k1", "b", "x", 0.0), ("k1", "b", "x", 1.0), ("k2", "b", "y", None)]


def test_read_delimited_and_named(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="text-test-"), "f.txt")
    # A made-up delivery file: header, short line, a line holding the marker mid-text, blank, long line.
    with open(path, "w", newline="") as f:
        f.write("A\tB\tC\r\n1\t\t\r\nMID A B\r\n\r\n1\t2\t3\t4\r\n")
    d = read_delimited(spark, path).collect()
    assert d[1].fields == ["1", "", ""]
    named = read_named(spark, path, ["a", "b", "c"], marker="A\tB").collect()
    assert [(r.field_count, r.a, r.b, r.c) for r in named] == [(3, "1", "", ""), (1, "MID A B", None, None), (4, "1", "2", "3")]


def test_strict_parse_fails_on_junk(spark):
    good = spark.createDataFrame([("1",), ("",), (None,)], "v string")
    assert sorted(r[0] for r in good.select(parse_double(F.col("v"), strict=True)).collect() if r[0] is not None) == [1.0]
    df = spark.createDataFrame([("1",), ("n/a",)], "v string")
    with pytest.raises(Exception):
        df.select(parse_double(F.col("v"), strict=True)).collect()
