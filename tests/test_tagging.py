from pyspark.sql import functions as F

from tagflow.operators import tagging
from tagflow.sources.config import SpecLine, parse_fixed_tags, parse_tag_dictionary

SPEC = [
    SpecLine(1, 0, "USER_AGE", 111000, "age"),
    SpecLine(2, 1, "USER_SEX", 112000, "sex"),
    SpecLine(3, 2, "CITY", 113000, "home city"),
]

DICTIONARY_LINES = [
    "ID,TAG_CODE,TAG_VALUE,TAG_NAME,PARENT_TAG_CODE,PARENT_TAG_NAME,TAG_DESC",
    "[1,113001,Alder Bay,Alder Bay,113000,home city,Alder Bay]",
    "[2,112001,1,1,112000,sex,1]",
    "[3,112002,0,0,112000,sex,0]",
    "[4,111801,0-25,under 25,111800,age band,u]",
    "[5,111802,25-35,25 to 34,111800,age band,m]",
    "[6,111803,20-30,overlap,111800,age band,o]",
    "[7,111804,60-,open,111800,age band,bad]",
]


def dictionary(spark, lines=DICTIONARY_LINES):
    return parse_tag_dictionary(spark.createDataFrame(list(enumerate(lines, 1)), "line_no int, line string"))


def attempts(spark):
    # Made-up attempt rows: padded cells, '01' against '1', overlapping and missing bands.
    return spark.createDataFrame(
        [
            ("r1", "24", "1", "Alder Bay "),
            ("r2", "25", "01", "alder bay"),
            ("r3", "120", "0", None),
            ("r4", "?", None, "\tAlder Bay"),
            ("r4", "?", None, "\tAlder Bay"),
        ],
        "id string, user_age string, user_sex string, city string",
    )


def test_tag_string_in_id_order(spark):
    out = tagging.tag_records(attempts(spark), dictionary(spark), SPEC, keep=["id"]).collect()
    assert sorted((r.id, r.tags) for r in out) == [
        ("r1", "113001_112001_111801_111803"),
        ("r2", "111802_111803"),
        ("r3", "112002"),
        ("r4", "113001"),
        ("r4", "113001"),
    ]


def test_slots_take_lowest_id(spark):
    out = {r.id: r for r in tagging.tag_records(attempts(spark), dictionary(spark), SPEC, keep=["id"], with_slots=True).collect()}
    assert out["r1"]["slot_111800"] == "111801"
    assert out["r2"]["slot_112000"] is None
    assert tagging.slot_columns(SPEC) == ["slot_112000", "slot_113000", "slot_111800"]


def test_integer_rule_matches_zero_prefixed(spark):
    rules = [tagging.TagRule(112000, "user_sex", "integer")]
    out = tagging.tag_by_number(attempts(spark), dictionary(spark), rules, keep=["id"]).collect()
    got = sorted((r.id, r.tag_code) for r in out)
    assert ("r2", 112001) in got and ("r4", None) in got


def test_range_bands_from_fixed_tags(spark):
    lines = spark.createDataFrame([(1, "111801,0-25,a,111800,b,c"), (2, "111802,25-35,a,111800,b,c")], "line_no int, line string")
    bands = parse_fixed_tags(lines).withColumn("id", F.col("seq").cast("bigint"))
    df = spark.createDataFrame([("a", "24"), ("b", "25"), ("c", "120")], "id string, user_age string")
    got = sorted((r.id, r.tag_code) for r in tagging.tag_by_range(df, bands, "user_age", keep=["id"]).collect())
    assert got == [("a", 111801), ("b", 111802), ("c", None)]


def test_tagging_keeps_row_count_and_adds_no_shuffle(spark):
    df = attempts(spark).repartition(3)
    out = tagging.tag_records(df, dictionary(spark), SPEC, keep=["id"])
    assert out.count() == 5
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_lookup_strategies_agree(spark, monkeypatch):
    def tags():
        return sorted(tuple(r) for r in tagging.tag_records(attempts(spark), dictionary(spark), SPEC, keep=["id"]).collect())

    inline = tags()
    monkeypatch.setattr(tagging, "MAX_INLINE_KEYS", 0)
    monkeypatch.setattr(tagging, "MAX_UNROLLED_BANDS", 0)
    broadcast = tags()
    plan = tagging.tag_records(attempts(spark), dictionary(spark), SPEC, keep=["id"])._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    monkeypatch.setattr(tagging, "MAX_BROADCAST_TAGS", 1)
    distributed = tags()
    assert inline == broadcast == distributed


def test_profile_rules(spark):
    lines = [
        "ID,TAG_CODE",
        "[1,100101001,10-30,a,100101,age range,a]",
        "[2,100102002,1,1,100102,sex,1]",
        "[3,100103001,Alder Bay,Alder Bay,100103,home city,Alder Bay]",
        "[4,100105001,master,master,100105,education,master]",
    ]
    profiles = spark.createDataFrame(
        [(1, "n", "c", "12", "01", "Alder Bay ", "2", " master\t", None, None), (2, "m", "d", "x", None, "Alder Bay", None, "Master", None, None)],
        "id bigint, name string, card_no string, user_age string, user_sex string, user_address string, marital string, education string, profession string, vocation string",
    )
    out = {r.id: r.tags for r in tagging.tag_profiles(profiles, dictionary(spark, lines)).collect()}
    assert out == {1: "100101001_100102002_100105001", 2: "100103001"}
