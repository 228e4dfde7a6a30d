"""Tables of several storage formats under a given schema; all values are made up for the tests."""

import json

import pytest

from tagflow.plans.cli import main
from tagflow.plans.file_jobs import convert_source
from tagflow.sources.config import load_column_names
from tagflow.sources.formats import read_source, schema_of
from tagflow.sources.sinks import read_table, write_table

VALUES = [
    "", None, " a ", "x\ty", 'q"u"o', '"', "\\", "\\N", "\\n", "\\\\n", "a\nb", "a\r\nb\r", "\r", "\n", "é漢字", "\\\\", "\\\n", "NULL", ",", "'", "　", 'a,b\t"c"\n\\', "#c", '\\"',
]


@pytest.fixture(scope="module")
def table(spark):
    rows = [(i, v, VALUES[-1 - i]) for i, v in enumerate(VALUES)] + [(None, None, None)]
    return spark.createDataFrame(rows, "id bigint, a string, b string")


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet", "orc"])
def test_every_value_survives_conversion(spark, table, tmp_path, fmt):
    write_table(table, f"{tmp_path}/source", fmt, sep="\t")
    convert_source(spark, f"{tmp_path}/source", fmt, table.schema, f"{tmp_path}/out", f"{tmp_path}/rejects")
    assert rows_of(spark.read.parquet(f"{tmp_path}/out")) == rows_of(table)
    assert spark.read.parquet(f"{tmp_path}/rejects").count() == 0
    with pytest.raises(ValueError):
        convert_source(spark, f"{tmp_path}/source", fmt, table.schema, f"{tmp_path}/source/out")


def test_one_text_file_is_read_by_many_tasks(spark, tmp_path):
    many = spark.range(3000).selectExpr("id", "concat('line ', id, '\n', repeat('x', 50)) AS text").coalesce(1)
    write_table(many, str(tmp_path))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        back = read_table(spark, str(tmp_path), many.schema)
        assert back.rdd.getNumPartitions() > 5 and rows_of(back) == rows_of(many)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_misfits_can_be_repaired_from_the_rejects(spark, tmp_path):
    (tmp_path / "in.csv").write_text('id|a|b\n1|x|"y|z"\r\n2|x\n3|x|y|z\nq|x|y\n\n4||\\N\n')
    good, bad = read_source(spark, f"{tmp_path}/in.csv", "csv", schema_of("id bigint, a string, b string"), sep="|")
    assert rows_of(good) == [(1, "x", "y|z"), (4, None, None)]
    assert [(r.file_name, r.field_count, r.record) for r in bad.orderBy("record_id").collect()] == [
        ("in.csv", 2, "2|x"), ("in.csv", 4, "3|x|y|z"), ("in.csv", 3, "q|x|y"),
    ]
    (tmp_path / "in.json").write_text('{"id":1,"a":"x"}\n{"id":"q"}\n{bad\n')
    good, bad = read_source(spark, f"{tmp_path}/in.json", "json", schema_of("id bigint, a string"))
    assert rows_of(good) == [(1, "x")]
    assert [r.record for r in bad.orderBy("record_id").collect()] == ['{"id":"q"}', "{bad"]


def test_stored_tables_are_matched_by_name_and_checked(spark, table, tmp_path):
    spark.createDataFrame([("1", "x"), ("q", "y"), (None, "z")], "ID string, other string").write.parquet(f"{tmp_path}/t")
    good, bad = read_source(spark, f"{tmp_path}/t", "parquet", schema_of("id bigint, missing string"))
    assert rows_of(good) == [(1, None), (None, None)]
    assert [json.loads(r.record) for r in bad.collect()] == [{"ID": "q", "other": "y"}]


def test_a_field_without_a_name_keeps_its_place(spark, tmp_path, capsys):
    (tmp_path / "schema").write_text("A,,\nC,\n")
    (tmp_path / "lines").write_text("1\tx\t2\t\r\n3\tshort\r\n")
    names = load_column_names(spark.createDataFrame([(1, "A,,"), (2, "C,")], "line_no int, line string"))
    assert names == ["a", "_c1", "c", "_c3"]
    assert main(["convert", "--lines", f"{tmp_path}/lines", "--schema", f"{tmp_path}/schema", "--out", f"{tmp_path}/out", "--rejects", f"{tmp_path}/rejects"]) == 0
    assert rows_of(spark.read.parquet(f"{tmp_path}/out")) == [("1", "x", "2", "")]
    assert [(r.field_count, r.line) for r in spark.read.parquet(f"{tmp_path}/rejects").collect()] == [(2, "3\tshort\r")]


def test_convert_command_takes_a_format(spark, table, tmp_path):
    write_table(table, f"{tmp_path}/orc", "orc")
    (tmp_path / "schema").write_text("id bigint,\nb string\n")
    assert main(["convert", "--format", "orc", "--lines", f"{tmp_path}/orc", "--schema", f"{tmp_path}/schema", "--out", f"{tmp_path}/out", "--rejects", f"{tmp_path}/rejects"]) == 0
    assert rows_of(spark.read.parquet(f"{tmp_path}/out")) == rows_of(table.select("id", "b"))
