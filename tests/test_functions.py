from pyspark.sql import functions as F

from tagflow.functions import (
    age_group,
    binary_label,
    clamp_negative,
    flag_equals,
    impute_sentinel,
    int_flag,
    java_trim,
    map_category,
    multiclass_label,
    parse_double,
    parse_int,
    parse_range_bounds,
    replace_missing_token,
    tag_codes_vector,
)
from tagflow.functions.categories import CITY_CODES
from tagflow.functions.vectors import expand_tag_slots
from tagflow.sources.lines import split_fields


def one_col(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_java_trim_keeps_unicode_space(spark):
    got = one_col(spark, ["  a b\t\r", "\x00x\x1f", "　a　", None, ""], java_trim)
    assert got == ["a b", "x", "　a　", None, ""]


def test_java_trim_idempotent(spark):
    vals = [" \t a \r", "b", "　 c"]
    once = one_col(spark, vals, java_trim)
    twice = one_col(spark, once, java_trim)
    assert once == twice


def test_parse_numbers(spark):
    assert one_col(spark, ["1200", "1200.5", "-12.50", "", "n/a", "NaN", "1d", " 7 \r", "1e3"], parse_double) == [
        1200.0, 1200.5, -12.5, None, None, None, None, 7.0, None
    ]
    assert one_col(spark, [" 34", "034", "-1", "", "?", "34.0", "99999999999"], parse_int) == [34, 34, -1, None, None, None, None]


def test_labels(spark):
    vals = ["1", " 1", "01", "1.0", "2", None, "", "x", " 2"]
    assert one_col(spark, vals, binary_label) == [1.0, 1.0, 1.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0]
    assert one_col(spark, vals, multiclass_label) == [1.0, 1.0, 1.0, 1.0, 2.0, 0.0, 0.0, 0.0, 2.0]


def test_flags(spark):
    assert one_col(spark, ["F", "C", "", None, "f"], lambda c: flag_equals(c, "F", 0, 1)) == [0, 1, 1, 1, 1]
    assert one_col(spark, ["1", "01", "0", "", None], lambda c: int_flag(c, 1)) == [1, 1, 0, 0, 0]


def test_clamp_and_sentinel(spark):
    assert one_col(spark, ["-3", "", None, "n/a", "2.5", "1\r"], clamp_negative) == [0.0, 0.0, 0.0, None, 2.5, 1.0]
    assert one_col(spark, ["", "-1", "0", "2", None, "?"], lambda c: impute_sentinel(c, 3)) == [3.0, 3.0, 0.0, 2.0, 3.0, None]


def test_missing_token(spark):
    assert one_col(spark, ["?", "-1", "0.5", "x"], replace_missing_token) == [0.0, -1.0, 0.5, None]


def test_age_group_right_closed(spark):
    assert one_col(spark, ["0", "20", "21", "30", "40", "41", "-1", "", "abc"], age_group) == [0, 1, 2, 2, 3, 4, 0, 0, 0]


def test_map_category(spark):
    assert one_col(spark, ["Alder Bay", " Copperfield\t", "COPPERFIELD", None], lambda c: map_category(c, CITY_CODES)) == [1, 3, 0, 0]


def test_parse_range(spark):
    df = spark.createDataFrame([("20-40",), ("60-",), ("-5-10",), ("",), (" 1 - 2 ",)], "v string")
    lo, hi = parse_range_bounds(F.col("v"))
    assert [tuple(r) for r in df.select(lo, hi).collect()] == [(20, 40), (None, None), (None, None), (None, None), (1, 2)]


def test_split_fields_keeps_empties_and_one_cr(spark):
    got = one_col(spark, ["a\tb\t\t\r", "", "x\r\r"], split_fields)
    assert got == [["a", "b", "", ""], [""], ["x\r"]]


def test_tag_vectors(spark):
    assert one_col(spark, ["1_2_3", "", None], tag_codes_vector) == [[1.0, 2.0, 3.0], [], []]
    df = spark.createDataFrame([("1_2",)], "v string")
    assert list(df.select(*expand_tag_slots(F.col("v"), 3)).first()) == ["1", "2", None]
