"""Profile versions, tag changes, risks and forecasts; all rows are made up for the tests unless they come from the tables."""

import pytest
from pyspark.sql import functions as F

from tagflow.operators import collection
from tagflow.operators.profile_history import PROFILE_FIELDS, merge_profile_history, profile_history, profile_tag_changes
from tagflow.operators.tagging import tag_profiles
from tagflow.plans import collection_jobs, inputs
from tagflow.plans.cli import main
from tagflow.sources.tables import load_table


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_history_grows_run_by_run(spark, data_root, tmp_path, folder_name):
    exports = load_table(spark, f"{data_root}/{folder_name}", "profile_exports")
    whole = rows_of(profile_history(exports))
    runs = [r[0] for r in exports.select("exported_at").distinct().orderBy("exported_at").collect()]
    history = profile_history(exports.filter(F.col("exported_at") <= runs[4]))
    for k, (first, last) in enumerate([(5, 8), (5, 8), (9, len(runs) - 1)]):
        run = exports.filter(F.col("exported_at").between(runs[first], runs[last]))
        before = rows_of(history) if k == 1 else None
        merge_profile_history(history, run).write.parquet(f"{tmp_path}/{k}")
        history = spark.read.parquet(f"{tmp_path}/{k}")
        # The second merge of the same runs changes nothing.
        assert before is None or rows_of(history) == before
    assert rows_of(history) == whole


def test_tag_changes_lead_to_the_current_tags(spark, sf01):
    exports, dictionary = load_table(spark, sf01, "profile_exports"), inputs.profile_dictionary(spark, sf01)
    history = profile_history(exports)
    tags = {}
    for r in profile_tag_changes(history, dictionary).orderBy("id", "version", "change").collect():
        held = tags.setdefault(r["id"], set())
        assert (r["tag_code"] in held) == (r["change"] == "removed")
        (held.add if r["change"] == "added" else held.remove)(r["tag_code"])
    current = {r["id"]: {int(t) for t in r["tags"].split("_") if t} for r in tag_profiles(history.filter("is_current"), dictionary).collect()}
    assert {i: t for i, t in tags.items() if t} == {i: t for i, t in current.items() if t}


def scored(spark):
    def line(customer, month, amount, predicted):
        fields = [""] * 53
        fields[collection.TRANS_CODE], fields[collection.AMOUNT], fields[collection.CUSTOMER] = month + "01", amount, customer
        return "\t".join(fields), fields, predicted

    rows = [line("a", "202112", " 10.5", 0.0), line("a", "202112", " 10.5", 0.0), line("a", "202111", "-3", 0.0), line("a", "202112", "7", 1.0), line("b", "202112", "9", 1.0), line("c", "202110", "x", 0.0)]
    return spark.createDataFrame(rows, "line string, fields array<string>, predict_label double")


def test_risks_and_drift(spark):
    columns = "mios_trans_code string, trans_code string, trans_stat string, cust_no string"
    attempts = spark.createDataFrame([("1", "20211201", "1", "a"), ("2", "20211202", "3", "a"), ("2", "20211202", "3", "a"), ("3", "20211101", "2", "b")], columns)
    assert rows_of(collection.customers_at_risk(scored(spark), attempts)) == [("a", 3, 2, 10.5, 2, 1, 3), ("c", 1, 1, 0.0, 0, 0, None)]
    assert rows_of(collection.score_drift_by_month(scored(spark), attempts)) == [
        ("202110", 1, 1, 1.0, 0, 0, None, None),
        ("202111", 1, 1, 1.0, 1, 1, 1.0, 0.0),
        ("202112", 4, 2, 0.5, 3, 2, pytest.approx(2 / 3), pytest.approx(0.5 - 2 / 3)),
    ]


def test_arrears_begin_after_the_last_paid_month(spark):
    columns = "mios_trans_code string, trans_code string, trans_bat_no string, trans_bat_seq string, cntr_no string, trans_stat string, trans_amnt string"
    rows = [
        ("1", "20210101", "b", "41", "x", "2", "5"), ("2", "20210201", "b", "41", "x", "1", "5"), ("3", "20210301", "b", "41", "x", "2", "6"),
        ("5", "20210302", "b", "41", "x", "3", "7"), ("6", "20210501", "b", "41", "x", "4", "bad"), ("7", "20210601", "b", " 42", "x", "1", "9"),
        ("8", "20210101", "c", "41", "y", "2", "5"), ("9", "20210101", "c", "41", "y", "1", "5"), ("10", "20210101", "d", "41", None, "2", "5"),
    ]
    assert rows_of(collection.contracts_in_arrears(spark.createDataFrame(rows, columns))) == [("x", "202103", 2, 3, 7.0, 4)]


def test_arrears_read_only_the_columns_they_need(spark, sf001):
    plan = collection_jobs.contracts_in_arrears(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "trans_amnt" in plan and "acc_cust_name" not in plan


def test_arrears_of_odd_rows(spark):
    columns = "mios_trans_code string, trans_code string, trans_bat_no string, trans_bat_seq string, cntr_no string, trans_stat string, trans_amnt string"
    rows = [
        ("1", None, "b", "41", "x", "2", "5"), ("2", None, "b", None, "x", None, None), ("2", None, "b", None, "x", None, None), ("3", "20210101", None, "41", "y", "1", "5"),
        ("4", "20210201", None, "41", "y", "2", "-1"), ("4", "20210201", None, "41", "y", "2", "-1"), ("z", "20210301", "b", "41", "z", "2", "5"), ("5", "20210301", "b", "41", "", "3", "1"),
    ]
    frame = spark.createDataFrame(rows, columns)
    assert rows_of(collection.contracts_in_arrears(frame)) == [("", "202103", 1, 1, 1.0, 3), ("x", None, 1, 1, 0.0, None), ("y", "202102", 1, 1, 0.0, 2)]
    assert rows_of(collection.contracts_in_arrears(frame.limit(0))) == []


def test_forecast_stays_within_the_amount_due(spark, sf001):
    rows = collection_jobs.forecast_collections(spark, sf001).collect()
    assert rows and all(0 <= r["expected_amount"] <= r["amount_due"] for r in rows)


def test_repaired_lines_can_be_scored(spark, sf001, tmp_path):
    source = f"{sf001}/debit_batch_lines.parquet"
    assert main(["repair-lines", "--lines", source, "--out", f"{tmp_path}/out", "--rejects", f"{tmp_path}/rejects"]) == 0
    good = spark.read.parquet(f"{tmp_path}/out")
    assert good.columns == spark.read.parquet(source).columns and good.filter("size(split(line, '\t', -1)) <> 53").count() == 0
    assert spark.read.parquet(f"{tmp_path}/rejects").columns == ["line_id", "file_name", "field_count", "line"]


def test_history_command(spark, sf001, tmp_path):
    exports = f"{sf001}/profile_exports.parquet"
    args = ["--dictionary", f"{sf001}/profile_tag_dictionary.parquet", "--changes"]
    assert main(["profile-history", "--data", exports, "--out", f"{tmp_path}/h1", *args, f"{tmp_path}/c1"]) == 0
    assert main(["profile-history", "--data", exports, "--history", f"{tmp_path}/h1", "--out", f"{tmp_path}/h2", *args, f"{tmp_path}/c2"]) == 0
    for name in ("h", "c"):
        assert rows_of(spark.read.parquet(f"{tmp_path}/{name}1")) == rows_of(spark.read.parquet(f"{tmp_path}/{name}2"))
    assert set(PROFILE_FIELDS) < set(spark.read.parquet(f"{tmp_path}/h1").columns)
