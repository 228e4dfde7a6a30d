"""The command-line jobs run end to end through files."""

import json
import os
import tempfile

from tagflow.plans import cli


def run(capsys, *args):
    assert cli.main(list(args)) == 0
    return json.loads(capsys.readouterr().out.strip().splitlines()[-1])


def test_dictionary_tag_train_score_evaluate(spark, sf001, capsys):
    def t(name):
        return os.path.join(sf001, f"{name}.parquet")

    out = tempfile.mkdtemp(prefix="cli-test-")
    run(capsys, "build-dictionary", "--data", t("debit_attempts"), "--spec", t("feature_spec"), "--fixed", t("fixed_tags"), "--out", f"{out}/dict")
    lines = [r.value for r in spark.read.text(f"{out}/dict").collect()]
    assert lines and all(x.startswith("[") and x.endswith("]") for x in lines)
    run(capsys, "tag", "--data", t("debit_attempts"), "--spec", t("feature_spec"), "--dictionary", f"{out}/dict", "--out", f"{out}/tagged")
    tagged = spark.read.option("lineSep", "\n").text(f"{out}/tagged").collect()
    data_rows = spark.read.parquet(t("debit_attempts")).filter("mios_trans_code <> 'MIOS_TRANS_CODE'").count()
    assert len(tagged) == data_rows
    # Cells may hold tabs themselves (dirty education values), so lines have at least 54 fields.
    assert all(len(r.value.split("\t")) >= 54 for r in tagged)
    rep = run(
        capsys, "train", "--data", t("debit_attempts"), "--spec", t("feature_spec"), "--dictionary", t("tag_dictionary_prev"),
        "--model", f"{out}/model", "--result", f"{out}/result",
    )
    assert rep["test_rows"] > 0 and 0.0 <= rep["accuracy"] <= 1.0
    run(capsys, "score", "--lines", t("debit_batch_lines"), "--spec", t("feature_spec"), "--dictionary", t("tag_dictionary_prev"), "--model", f"{out}/model", "--result", f"{out}/scored")
    ev = run(capsys, "evaluate", "--data", t("debit_attempts"), "--spec", t("feature_spec"), "--dictionary", t("tag_dictionary_prev"), "--model", f"{out}/model")
    assert ev["rows"] > 0


def test_convert_refuses_overlap(spark, sf001, capsys):
    src = os.path.join(sf001, "debit_batch_lines.parquet")
    try:
        cli.main(["convert", "--lines", src, "--schema", os.path.join(sf001, "attempt_schema.parquet"), "--out", src + "/x", "--rejects", "/tmp/unused-rejects"])
        raised = False
    except ValueError:
        raised = True
    assert raised


def test_recipe_segment_and_click_clusters(spark, sf001, capsys):
    def t(name):
        return os.path.join(sf001, f"{name}.parquet")

    out = tempfile.mkdtemp(prefix="cli-test-")
    rep = run(capsys, "recipe", "--name", "raw_tags_nb", "--data", t("debit_attempts"), "--spec", t("feature_spec"),
              "--dictionary", t("tag_dictionary_prev"), "--model", f"{out}/m", "--result", f"{out}/r")
    assert rep["test_rows"] > 0
    seg = run(capsys, "segment", "--data", t("debit_attempts"), "--out", f"{out}/seg")
    assert len(seg["centres"]) <= 3 and seg["cost"] <= seg["single_cluster_cost"] + 1e-9
    clk = run(capsys, "cluster-clicks", "--lines", t("web_click_lines"), "--out", f"{out}/clk")
    assert 1 <= len(clk["centres"]) <= 10


def test_convert_delimited_text(spark, capsys):
    base = tempfile.mkdtemp(prefix="cli-text-")
    src = os.path.join(base, "in.txt")
    schema = os.path.join(base, "schema.txt")
    # A made-up three-column delivery file: header, one good line, one short line.
    with open(src, "w", newline="") as f:
        f.write("MIOS_TRANS_CODE\tB\tC\r\n1\tx\t\r\n2\ty\r\n")
    with open(schema, "w") as f:
        f.write("MIOS_TRANS_CODE,B\n,C\n")
    run(capsys, "convert", "--lines", src, "--schema", schema, "--out", f"{base}/out", "--rejects", f"{base}/rej")
    assert [tuple(r) for r in spark.read.parquet(f"{base}/out").collect()] == [("1", "x", "")]
    assert [r.field_count for r in spark.read.parquet(f"{base}/rej").collect()] == [2]


def test_quality_and_line_commands(spark, sf001, capsys):
    def t(name):
        return os.path.join(sf001, f"{name}.parquet")

    out = tempfile.mkdtemp(prefix="cli-test-")
    run(capsys, "update-dictionary", "--data", t("debit_attempts"), "--spec", t("feature_spec"), "--dictionary", t("tag_dictionary_prev"), "--out", f"{out}/dict2")
    assert spark.read.text(f"{out}/dict2").count() >= 28
    run(capsys, "tag-lines", "--lines", t("debit_batch_lines"), "--spec", t("feature_spec"), "--dictionary", t("tag_dictionary_prev"), "--out", f"{out}/lines", "--rejects", f"{out}/rej")
    assert spark.read.parquet(f"{out}/rej").filter("field_count = 53").count() == 0
    run(capsys, "validate", "--data", t("debit_attempts"), "--out", f"{out}/ok", "--quarantine", f"{out}/bad")
    total = spark.read.parquet(t("debit_attempts")).count()
    assert spark.read.parquet(f"{out}/ok").count() + spark.read.parquet(f"{out}/bad").count() == total
    run(capsys, "dedupe", "--data", t("debit_attempts"), "--out", f"{out}/dedup")
    d = spark.read.parquet(f"{out}/dedup")
    assert d.count() == d.select("trans_code", "trans_bat_no").distinct().count()
    run(capsys, "audit", "--lines", t("debit_batch_lines"), "--out", f"{out}/audit", "--quarantine", f"{out}/q")
    assert spark.read.parquet(f"{out}/audit").count() >= 1
    inbox = f"{out}/inbox"
    spark.read.parquet(t("debit_batch_lines")).write.parquet(inbox)
    run(capsys, "stream-tags", "--inbox", inbox, "--spec", t("feature_spec"), "--dictionary", t("tag_dictionary_prev"), "--out", f"{out}/st", "--checkpoint", f"{out}/ck")
    assert spark.read.parquet(f"{out}/st").count() > 0


def test_retrain_profile_and_click_commands(spark, sf001, capsys):
    def t(name):
        return os.path.join(sf001, f"{name}.parquet")

    out = tempfile.mkdtemp(prefix="cli-test-")
    # Raw delivery text, as files arrive.
    lines = spark.read.parquet(t("debit_batch_lines")).select("line")
    lines.coalesce(1).write.text(f"{out}/inbox")
    rep = run(capsys, "retrain", "--data", t("debit_attempts"), "--lines", f"{out}/inbox", "--spec", t("feature_spec"), "--fixed", t("fixed_tags"), "--schema", t("attempt_schema"), "--out", f"{out}/cycle")
    assert rep["test_rows"] > 0
    header = spark.read.text(f"{out}/cycle/scored").first().value.replace('"', "").split(",")
    assert header[:2] == ["line_id", "mios_trans_code"] and header[-2:] == ["tags", "predict_label"]
    data = lines.filter("line not like '%MIOS_TRANS_CODE%' and trim(BOTH '\r' FROM line) <> ''").count()
    assert spark.read.text(f"{out}/cycle/scored").filter("value not like '%mios_trans_code%'").count() + spark.read.parquet(f"{out}/cycle/rejects").count() == data
    run(capsys, "score", "--lines", f"{out}/inbox", "--spec", t("feature_spec"), "--dictionary", f"{out}/cycle/dictionary", "--model", f"{out}/cycle/model", "--schema", t("attempt_schema"), "--result", f"{out}/again")
    assert spark.read.text(f"{out}/again").filter("value not like '%mios_trans_code%'").count() == data
    run(capsys, "tag-profiles", "--data", t("customer_profiles"), "--dictionary", t("profile_tag_dictionary"), "--out", f"{out}/profiles")
    assert spark.read.parquet(f"{out}/profiles").count() == spark.read.parquet(t("customer_profiles")).count()
    assert run(capsys, "click-model", "--lines", t("web_click_lines"), "--model", f"{out}/clicks", "--result", f"{out}/predicted")["accuracy"] > 0
    seg = run(capsys, "segment", "--by", "profile", "--data", t("debit_attempts"), "--out", f"{out}/seg")
    assert 2 <= len(seg["centres"]) <= 10 and seg["cost"] <= seg["single_cluster_cost"]
