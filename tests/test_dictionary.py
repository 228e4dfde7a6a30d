import pytest

from tagflow.operators import dictionary as dic
from tagflow.sources.config import SpecLine, parse_feature_spec, parse_fixed_tags, parse_tag_dictionary

SPEC = [
    SpecLine(1, 0, "USER_AGE", 111000, "age"),
    SpecLine(2, 1, "CITY", 113000, "home city"),
]


def rows(spark):
    # Small made-up attempt rows with padded, cased, blank and null values.
    return spark.createDataFrame(
        [("30", "b"), ("31", " b\t"), ("30", "a"), ("", "B"), (None, None), ("7", "　a")],
        "user_age string, city string",
    )


def fixed(spark):
    lines = spark.createDataFrame([(2, "111802,20-40,20 to 39,111800,age band,x"), (1, "111801,0-20,under 20,111800,age band, y")], "line_no int, line string")
    return parse_fixed_tags(lines)


def test_assign_codes_in_value_order(spark):
    codes = {(r.parent_tag_code, r.tag_value): r.tag_code for r in dic.assign_tag_codes(rows(spark), SPEC).collect()}
    assert codes == {
        (111000, "30"): 111001,
        (111000, "31"): 111002,
        (111000, "7"): 111003,
        (113000, "B"): 113001,
        (113000, "a"): 113002,
        (113000, "b"): 113003,
        (113000, "　a"): 113004,
    }


def test_build_ids_follow_spec_then_fixed(spark):
    d = dic.build_tag_dictionary(rows(spark), SPEC, fixed(spark)).orderBy("id").collect()
    assert [r.id for r in d] == list(range(1, 10))
    assert [r.tag_code for r in d] == [111001, 111002, 111003, 113001, 113002, 113003, 113004, 111801, 111802]
    assert d[-2].tag_desc == " y"  # fixed fields are kept as written


def test_capacity_check_fails_build(spark):
    many = spark.createDataFrame([(str(i), "x") for i in range(12)], "user_age string, city string")
    check = dic.dictionary_capacity_check(many, SPEC, {111000: 10})
    assert {r.parent_tag_code: r.fits for r in check.collect()} == {111000: False, 113000: True}
    with pytest.raises(ValueError):
        dic.build_tag_dictionary(many, SPEC, fixed(spark), {111000: 10})


def test_update_keeps_existing_and_continues(spark):
    existing = parse_tag_dictionary(
        spark.createDataFrame(
            [(1, "ID,TAG_CODE,TAG_VALUE"), (2, "[1,113005,b,b,113000,home city,b]"), (3, "[2,113002,gone,gone,113000,home city,gone]")],
            "line_no int, line string",
        )
    )
    out = {(r.parent_tag_code, r.tag_value): (r.id, r.tag_code) for r in dic.update_tag_dictionary(existing, rows(spark), SPEC).collect()}
    assert out[(113000, "b")] == (1, 113005)
    assert out[(113000, "gone")] == (2, 113002)
    new = {k: v for k, v in out.items() if v[0] > 2}
    assert sorted(v[0] for v in new.values()) == list(range(3, 3 + len(new)))
    assert sorted(v[1] for k, v in new.items() if k[0] == 113000) == [113006, 113007, 113008]
    assert sorted(v[1] for k, v in new.items() if k[0] == 111000) == [111001, 111002, 111003]


def test_append_fixed_after_derived(spark):
    codes = dic.assign_tag_codes(rows(spark), SPEC)
    out = dic.append_fixed_tags(codes, fixed(spark)).orderBy("seq").collect()
    assert [r.source for r in out] == ["derived"] * 7 + ["fixed"] * 2
    assert [r.tag_code for r in out][-2:] == [111801, 111802]


def test_fixed_tags_can_follow_one_spec_line(spark):
    codes = dic.assign_tag_codes(rows(spark), SPEC)
    ages = codes.filter("parent_tag_code = 111000")
    out = dic.append_fixed_tags(codes, fixed(spark), after=ages.first().seq).orderBy("seq").collect()
    assert [r.seq for r in out] == list(range(1, 10))
    n = ages.count()
    assert [r.tag_code for r in out][n - 1 : n + 3] == [111000 + n, 111801, 111802, 113001]


def test_parse_feature_spec_rejects_bad_line(spark):
    lines = spark.createDataFrame([(1, "feature_col_index:a:b:c"), (2, "41:user_age:111000:age"), (3, "oops")], "line_no int, line string")
    with pytest.raises(Exception):
        parse_feature_spec(lines).collect()


def test_distinct_values_exact(spark):
    got = {(r.column_name, r.value): r.rows for r in dic.distinct_values(rows(spark), ["city"]).collect()}
    assert got[("city", "b")] == 1 and got[("city", " b\t")] == 1 and got[("city", None)] == 1


def test_update_fails_past_block(spark):
    existing = parse_tag_dictionary(spark.createDataFrame([(1, "[1,113998,z,z,113000,home city,z]")], "line_no int, line string"))
    many = spark.createDataFrame([("1", "a"), ("1", "b")], "user_age string, city string")
    with pytest.raises(ValueError):
        dic.update_tag_dictionary(existing, many, SPEC).collect()
