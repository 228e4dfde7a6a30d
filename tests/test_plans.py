"""Plan checks: tagging and scoring stay in generated code and never shuffle the rows."""

from pyspark.ml import PipelineModel

from tagflow.operators.tagging import tag_records
from tagflow.plans import inputs, tag_model
from tagflow.sources.tables import drop_header_rows, load_table


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def no_row_shuffle(plan):
    return "hashpartitioning" not in plan and "RoundRobinPartitioning" not in plan and "rangepartitioning" not in plan


def test_tagging_plan(spark, sf01):
    rows = drop_header_rows(load_table(spark, sf01, "debit_attempts")).repartition(spark.sparkContext.defaultParallelism)
    tagged = tag_records(rows.cache(), inputs.dictionary(spark, sf01), inputs.spec(spark, sf01), keep=["mios_trans_code"])
    plan = plan_of(tagged)
    after_input = plan.split("InMemoryTableScan")[0]
    assert no_row_shuffle(after_input)
    assert "PythonEval" not in plan and "PythonUDF" not in plan


def test_scoring_plan(spark, sf01):
    prepared = tag_model.prepare_attempts(inputs.attempts(spark, sf01), inputs.dictionary(spark, sf01), inputs.spec(spark, sf01))
    model = PipelineModel(tag_model.fit_slot_encoder(prepared, inputs.spec(spark, sf01)))
    lines = load_table(spark, sf01, "debit_batch_lines").repartition(spark.sparkContext.defaultParallelism).cache()
    tagged = tag_model.batch_line_slots(lines, inputs.dictionary(spark, sf01), inputs.spec(spark, sf01))
    plan = plan_of(model.transform(tagged))
    assert no_row_shuffle(plan.split("InMemoryTableScan")[0])
    assert "PythonEval" not in plan and "PythonUDF" not in plan
