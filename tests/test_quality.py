"""Quality jobs, file round trips and skew-safe numbering on small built rows."""

import tempfile

import pytest
from pyspark.sql import functions as F

from tagflow.operators import profiles, quality
from tagflow.sources.sinks import read_table, write_parquet, write_table


def test_csv_round_trip_keeps_every_value(spark):
    # Made-up values: edge spaces, CR, full-width space, non-Latin text, quotes, commas, empty and null.
    rows = [("1", "  lead", "trail  ", "a\rb", "全角　空格", ""), ("2", None, '"quoted", comma', "x\r", "", None)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string")
    path = tempfile.mkdtemp(prefix="csv-test-")
    write_table(df, path, "csv")
    back = read_table(spark, path, df.schema)
    assert sorted(back.collect(), key=lambda r: r.a) == sorted(df.collect(), key=lambda r: r.a)
    header = spark.read.text(path).first().value
    assert header.replace('"', "") == "a,b,c,d,e,f"


def test_parquet_refuses_overlap(spark):
    df = spark.range(1)
    base = tempfile.mkdtemp(prefix="pq-test-")
    with pytest.raises(ValueError):
        write_parquet(df, base + "/src/out", source_paths=[base + "/src"])


def attempts(spark):
    cols = ["mios_trans_code", "trans_code", "trans_bat_no", "trans_stat", "trans_amnt", "plnmio_date", "user_age", "bank_trans_stat"]
    # Made-up attempt rows, one per broken rule plus good rows and copies.
    rows = [
        ("MIOS_TRANS_CODE", "TRANS_CODE", "TRANS_BAT_NO", "TRANS_STAT", "TRANS_AMNT", "PLNMIO_DATE", "USER_AGE", "BANK_TRANS_STAT"),
        ("1", "k1", "b", "7", "1.00", "2021-01-10", "30", "0000"),
        ("2", "k2", "b", "1", "-1", "2021-01-10", "30", "0000"),
        ("3", "k3", "b", "1", "1.234", "2021-01-10", "30", "0000"),
        ("4", "k4", "b", "1", "10", "2021-02-30", "30", "0000"),
        ("5", "k5", "b", "1", "10", "2021-02-03", "121", "0000"),
        ("6", "k6", "b", "2", "10", "2021-02-03", " 40", None),
        ("7", "k7", "b", "5", "10.5", "2021-02-03", "040", None),
        ("8", "k7", "b", " 2", "10.5", "2021-02-03", "040", "3008"),
        ("8", "k7", "b", " 2", "10.5", "2021-02-03", "040", "3008"),
        ("x9", "k7", "b", "1", "10.5", "2021-02-03", "040", "3008"),
    ]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))


def test_validate_first_broken_rule(spark):
    passed, bad = quality.validate_attempts(attempts(spark))
    got = {r.mios_trans_code: r.reason for r in bad.collect()}
    assert got == {"MIOS_TRANS_CODE": "header", "1": "status", "2": "amount", "3": "amount", "4": "date", "5": "age", "6": "reply"}
    assert sorted(r.mios_trans_code for r in passed.collect()) == ["7", "8", "8", "x9"]


def test_dedupe_keeps_latest_counter(spark):
    out = {(r.trans_code, r.trans_bat_no): r.mios_trans_code for r in quality.dedupe_attempts(attempts(spark)).collect()}
    assert out[("k7", "b")] == "8"
    assert len(out) == 7


def test_dedupe_deals_rows_before_it_sorts_them(spark):
    plan = quality.dedupe_attempts(attempts(spark))._jdf.queryExecution().executedPlan().toString()
    steps = [line for line in plan.splitlines() if "Sort [" in line or "Exchange" in line]
    assert any("Sort [" in step for step in steps)
    assert "Exchange" in steps[-1]


def test_dedupe_combines_many_corrections_of_one_key(spark):
    # Made-up attempts: one key has 3,000 corrections, each delivered twice.
    rows = spark.range(6000).selectExpr("cast(id % 3000 as string) as mios_trans_code", "'k' as trans_code", "'b' as trans_bat_no", "cast(id % 3000 as string) as trans_stat")
    assert [tuple(r) for r in quality.dedupe_attempts(rows).collect()] == [("k", "b", "2999", "2999")]


def test_dedupe_shuffles_whole_rows_once(spark, sf001):
    from tagflow.sources.tables import load_table

    plan = quality.dedupe_attempts(load_table(spark, sf001, "debit_attempts"))._jdf.queryExecution().executedPlan()
    shuffles, steps = [], [plan.executedPlan()]
    while steps:
        step = steps.pop()
        children = [step.children().apply(i) for i in range(step.children().size())]
        if step.nodeName() == "Exchange":
            shuffles.append(step.output().size())
        assert "Broadcast" not in step.nodeName()
        steps += children
    # Key and counter alone, then with the rest of the row.
    assert sorted(shuffles) == [2, 3]


def test_dedupe_treats_null_keys_as_equal(spark):
    # Made-up attempts without parts of their key, some delivered twice.
    rows = [("1", None, "b", "x"), ("2", None, "b", None), ("2", None, "b", None), ("3", "k", None, "y"), (" 04", None, None, "z"), ("3", None, None, "w"), (None, "k", "b", "v"), ("5", "", "b", "u")]
    df = spark.createDataFrame(rows, "mios_trans_code string, trans_code string, trans_bat_no string, trans_stat string")
    got = {tuple(r) for r in quality.dedupe_attempts(df).collect()}
    assert got == {(None, "b", "2", None), ("k", None, "3", "y"), (None, None, " 04", "z"), ("", "b", "5", "u")}
    assert quality.dedupe_attempts(df).count() == 4
    assert quality.dedupe_attempts(df.limit(0)).count() == 0


def test_batch_audit(spark):
    lines = spark.createDataFrame(
        [
            (1, "f1", 1, "MIOS_TRANS_CODE\tX\r"),
            (2, "f1", 2, "a\tb\r"),
            (3, "f1", 3, "a\tb\r"),
            (4, "f1", 4, "\r"),
            (5, "f2", 1, "\t".join(["v"] * 53) + "\r"),
        ],
        "line_id long, file_name string, line_no int, line string",
    ).withColumn("received_at", F.lit("2022-01-01 00:00:00").cast("timestamp_ntz"))
    got = {r.file_name: tuple(r)[2:] for r in quality.batch_file_audit(lines).collect()}
    assert got == {"f1": (4, 1, 1, 2, 2, 1), "f2": (1, 0, 0, 1, 0, 0)}


def test_group_numbering_splits_hot_groups(spark):
    # Made-up identity numbers: one suffix holds most rows, ids repeat.
    rows = [(i, f"9000{i:04d}77") for i in range(500)] + [(i, f"9000{i:04d}12") for i in range(20)] + [(7, "x77"), (None, None)]
    df = spark.createDataFrame(rows, "id bigint, card_no string")
    out = profiles.group_by_suffix(df, ranges=5).collect()
    by = {}
    for r in out:
        by.setdefault(r.suffix, []).append(r)
    assert sorted(r.member_no for r in by["77"]) == list(range(1, 502))
    assert {r.group_size for r in by["77"]} == {501}
    ordered = sorted(by["77"], key=lambda r: r.member_no)
    assert [r.id for r in ordered] == sorted(r.id for r in ordered)


def test_upsert_prefers_incoming_and_is_deterministic(spark):
    cur = spark.createDataFrame([(1, "30", "1"), (2, "40", "2")], "id bigint, user_age string, marital string")
    new = spark.createDataFrame([(1, "31", "1"), (1, "32", "2"), (1, "32", "2"), (3, "50", "3")], cur.schema)
    out = {r.id: (r.user_age, r.marital, r.versions) for r in profiles.upsert_profiles(cur, new).collect()}
    assert out == {1: ("32", "2", 3), 2: ("40", "2", 1), 3: ("50", "3", 1)}


def test_spread_leaves_split_inputs_alone(spark):
    from tagflow.sources.tables import spread

    many = spark.range(0, 1000, numPartitions=spark.sparkContext.defaultParallelism)
    assert spread(many) is many
    one = spark.range(0, 1000, numPartitions=1)
    spread_one = spread(one)
    assert spread_one.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert sorted(r.id for r in spread_one.collect()) == list(range(1000))


def test_number_within_groups_matches_a_window(spark):
    from pyspark.sql import Window

    rows = spark.createDataFrame([(g, i) for g in ("hot", "a", "b") for i in range(300 if g == "hot" else 7)], "g string, o bigint")
    out = profiles.number_within_groups(rows, "g", "o", ranges=5)
    want = rows.select("g", "o", F.row_number().over(Window.partitionBy("g").orderBy("o")).alias("n"))
    assert sorted(tuple(r) for r in out.select("g", "o", "member_no").collect()) == sorted(tuple(r) for r in want.collect())


def test_enrichment_deals_a_hot_customer_over_tasks(spark):
    """Made-up attempts: one customer holds two thirds, others one each, some have no identity number."""
    rows = [(str(i), "t", "hot" if i < 2000 else None if i < 2100 else f"c{i}") for i in range(3000)]
    attempts = spark.createDataFrame(rows, "mios_trans_code string, trans_code string, bankacc_id_no string")
    people = [(1, "HOT", "1"), (2, "hot ", "2"), (3, None, "3")] + [(i, f"C{i}", "1") for i in range(2100, 2500)]
    profiles_table = spark.createDataFrame(people, "id bigint, card_no string, marital string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        got = profiles.enrich_attempts_with_profiles(attempts, profiles_table).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    expected = {str(i): (2, "2") if i < 2000 else (i, "1") if 2100 <= i < 2500 else (None, None) for i in range(3000)}
    assert len(got) == 3000
    assert {r.mios_trans_code: (r.profile_id, r.profile_marital) for r in got} == expected
    assert len({r.task for r in got if r.profile_id == 2}) > 4
