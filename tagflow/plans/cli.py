"""Command-line jobs.

Each subcommand reads its inputs from paths, runs one job on Spark and
writes its outputs, replacing earlier ones::

    python -m tagflow.plans.cli build-dictionary --data A --spec S --fixed F --out D
    python -m tagflow.plans.cli update-dictionary --data A --spec S --dictionary D --out D2
    python -m tagflow.plans.cli tag --data A --spec S --dictionary D --out T
    python -m tagflow.plans.cli tag-lines --lines L --spec S --dictionary D --out T --rejects R
    python -m tagflow.plans.cli train --data A --spec S --dictionary D --model M --result R [--algorithm logistic]
    python -m tagflow.plans.cli score --lines L --spec S --dictionary D --model M --result R [--schema C]
    python -m tagflow.plans.cli retrain --data A --lines L --spec S --fixed F --schema C --out O
    python -m tagflow.plans.cli evaluate --data A --spec S --dictionary D --model M
    python -m tagflow.plans.cli convert --lines L --schema C --out P --rejects R [--format csv|json|orc|...]
    python -m tagflow.plans.cli tag-profiles --data P --dictionary D --out T
    python -m tagflow.plans.cli click-model --lines C --model M --result R
    python -m tagflow.plans.cli repair-lines --lines L --out P --rejects R
    python -m tagflow.plans.cli profile-history --data E --out H2 [--history H] [--dictionary D --changes G]
    python -m tagflow.plans.cli validate --data A --out P --quarantine Q
    python -m tagflow.plans.cli dedupe --data A --out P
    python -m tagflow.plans.cli audit --lines L --out P --quarantine Q
    python -m tagflow.plans.cli stream-tags --inbox I --spec S --dictionary D --out O --checkpoint K
    python -m tagflow.plans.cli stream-scores --inbox I --spec S --dictionary D --model M --out O --checkpoint K
    python -m tagflow.plans.cli recipe --name profile_nb --data A --model M --result R [--spec S --dictionary D]
    python -m tagflow.plans.cli segment --data A --out P [--by sex|profile] [--k 3]
    python -m tagflow.plans.cli cluster-clicks --lines C --out P [--k 10]

Attempt data (``--data``) is a Parquet table of named columns, or
tab-separated delivery text, named with ``--schema`` (column names,
comma-separated, possibly cut across lines).  Configuration files
(``--spec``, ``--fixed``, ``--dictionary``, ``--schema``) are text files or
Parquet tables of ``(line_no, line)``.  Delivery lines (``--lines``) are a Parquet table of lines
or the delivered text files themselves.  Reports are printed as one JSON line.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.functions.text import remove_final_cr
from tagflow.operators import dictionary as dic
from tagflow.operators import cluster, quality
from tagflow.operators.collection import repair_lines
from tagflow.operators.profile_history import merge_profile_history, profile_history, profile_tag_changes
from tagflow.operators.tagging import tag_profiles, tag_records
from tagflow.plans import model_jobs, recipes, tag_model
from tagflow.plans.file_jobs import convert_source
from tagflow.plans.logistic import SOLVERS
from tagflow.plans.retrain import retrain
from tagflow.session import get_session
from tagflow.sources.clicks import click_examples
from tagflow.sources.config import load_column_names, load_feature_spec, parse_fixed_tags, parse_tag_dictionary
from tagflow.sources.formats import schema_of
from tagflow.sources.lines import delivery_lines, read_named, read_text_lines
from tagflow.sources.sinks import stored, tagged_lines, write_parquet, write_table, write_tag_dictionary
from tagflow.sources.tables import drop_header_rows, is_parquet, spread
from tagflow.streaming.delivery import run_until_caught_up, start_score_stream, start_tag_stream


def config_lines(spark: SparkSession, path: str) -> DataFrame:
    """A configuration file as ``(line_no, line)`` (text file or Parquet table)."""
    if is_parquet(spark, path):
        return spark.read.parquet(path)
    return read_text_lines(spark, path)


def attempt_table(spark: SparkSession, path: str, schema: str | None) -> DataFrame:
    """Attempts as named string columns, from Parquet or delimited text.

    Text lines of another width than the schema are no attempts.  Their number is reported on
    standard error; the ``convert`` command lists them.
    """
    if is_parquet(spark, path):
        return spread(spark.read.parquet(path))
    if not schema:
        raise SystemExit("--schema is required for delimited attempt data")
    names = load_column_names(config_lines(spark, schema))
    table = read_named(spark, path, names)
    left_out = table.filter(F.col("field_count") != len(names)).count()
    if left_out:
        print(json.dumps({"data": path, "lines_of_wrong_width": left_out}), file=sys.stderr)
    return spread(table.filter(F.col("field_count") == len(names)).drop("field_count"))


def report(**values) -> None:
    print(json.dumps(values, default=str))


def cmd_build_dictionary(spark, a):
    data = attempt_table(spark, a.data, a.schema)
    spec = load_feature_spec(config_lines(spark, a.spec))
    built = dic.build_tag_dictionary(data, spec, parse_fixed_tags(config_lines(spark, a.fixed)))
    write_tag_dictionary(built, a.out)
    report(job="build-dictionary", output=a.out)


def cmd_update_dictionary(spark, a):
    data = attempt_table(spark, a.data, a.schema)
    spec = load_feature_spec(config_lines(spark, a.spec))
    merged = dic.update_tag_dictionary(parse_tag_dictionary(config_lines(spark, a.dictionary)), data, spec)
    write_tag_dictionary(merged, a.out)
    report(job="update-dictionary", output=a.out)


def cmd_tag(spark, a):
    data = attempt_table(spark, a.data, a.schema)
    spec = load_feature_spec(config_lines(spark, a.spec))
    tagged = tag_records(drop_header_rows(data), parse_tag_dictionary(config_lines(spark, a.dictionary)), spec)
    tagged_lines(tagged, list(data.columns)).write.mode("overwrite").text(a.out)
    report(job="tag", output=a.out)


def cmd_tag_lines(spark, a):
    lines = delivery_lines(spark, a.lines)
    spec = load_feature_spec(config_lines(spark, a.spec))
    tagged = tag_model.batch_line_slots(lines, parse_tag_dictionary(config_lines(spark, a.dictionary)), spec)
    good = tagged.filter(F.col("tags").isNotNull())
    good.select(F.concat_ws("\t", remove_final_cr("line"), "tags").alias("value")).write.mode("overwrite").text(a.out)
    write_parquet(quality.wrong_width_lines(lines), a.rejects)
    report(job="tag-lines", output=a.out, rejects=a.rejects)


def cmd_train(spark, a):
    data = attempt_table(spark, a.data, a.schema)
    spec = load_feature_spec(config_lines(spark, a.spec))
    dictionary = parse_tag_dictionary(config_lines(spark, a.dictionary))
    result = tag_model.train_tag_model(data, dictionary, spec, a.algorithm, test_share=a.test_share, solver=a.solver)
    result.model.write().overwrite().save(a.model)
    rows = tag_model.all_rows_with_predictions(data, dictionary, spec, result.model, test_share=a.test_share)
    write_table(rows, a.result, "csv")
    metrics = result.metrics()
    result.release()
    report(job="train", algorithm=a.algorithm, model=a.model, result=a.result, **metrics)


def cmd_score(spark, a):
    lines = delivery_lines(spark, a.lines)
    spec = load_feature_spec(config_lines(spark, a.spec))
    model = PipelineModel.load(a.model)
    dictionary = parse_tag_dictionary(config_lines(spark, a.dictionary))
    if a.schema:
        scored = tag_model.score_named_lines(lines, dictionary, spec, model, load_column_names(config_lines(spark, a.schema)))
    else:
        scored = tag_model.score_all_lines(lines, dictionary, spec, model)
    write_table(scored, a.result, "csv")
    report(job="score", result=a.result)


def cmd_retrain(spark, a):
    names = load_column_names(config_lines(spark, a.schema))
    lines = delivery_lines(spark, a.lines)
    data = attempt_table(spark, a.data, a.schema)
    cycle = retrain(data, lines, load_feature_spec(config_lines(spark, a.spec)), parse_fixed_tags(config_lines(spark, a.fixed)), names)
    write_tag_dictionary(cycle.dictionary, f"{a.out}/dictionary")
    tagged_lines(cycle.tagged, list(data.columns)).write.mode("overwrite").text(f"{a.out}/tagged")
    cycle.training.model.write().overwrite().save(f"{a.out}/model")
    write_table(cycle.scored.filter(F.col("tags").isNotNull()), f"{a.out}/scored", "csv")
    write_parquet(quality.wrong_width_lines(lines, len(names)), f"{a.out}/rejects", source_paths=[a.lines])
    metrics = cycle.training.metrics()
    cycle.training.release()
    report(job="retrain", out=a.out, **metrics)


def cmd_tag_profiles(spark, a):
    tagged = tag_profiles(spread(spark.read.parquet(a.data)), parse_tag_dictionary(config_lines(spark, a.dictionary)))
    write_parquet(tagged, a.out, source_paths=[a.data])
    report(job="tag-profiles", output=a.out)


def cmd_click_model(spark, a):
    result = recipes.run_click_recipe(click_examples(spread(spark.read.parquet(a.lines))))
    result.model.write().overwrite().save(a.model)
    write_table(result.predictions, a.result, "csv")
    report(job="click-model", model=a.model, result=a.result, **result.metrics())


def cmd_evaluate(spark, a):
    data = attempt_table(spark, a.data, a.schema)
    spec = load_feature_spec(config_lines(spark, a.spec))
    model = PipelineModel.load(a.model)
    r = tag_model.evaluate_model(data, parse_tag_dictionary(config_lines(spark, a.dictionary)), spec, model).first()
    report(job="evaluate", rows=r.rows, correct=r.correct, accuracy=r.accuracy)


def cmd_convert(spark, a):
    if a.format:
        schema = schema_of("".join(r.line for r in config_lines(spark, a.schema).orderBy("line_no").collect()))
        convert_source(spark, a.lines, a.format, schema, a.out, a.rejects, a.sep)
    else:
        names = load_column_names(config_lines(spark, a.schema))
        table, rejects = quality.convert_batch_lines(delivery_lines(spark, a.lines), names, a.sep)
        if not is_parquet(spark, a.lines):
            table = table.select(*names)
        write_parquet(table, a.out, source_paths=[a.lines])
        write_parquet(rejects, a.rejects, source_paths=[a.lines])
    report(job="convert", output=a.out, rejects=a.rejects)


def cmd_repair_lines(spark, a):
    repaired = stored(repair_lines(delivery_lines(spark, a.lines)), "repaired")
    usable = repaired.filter("repair <> 'failed'").withColumn("line", F.col("fixed_line")).drop("field_count", "repair", "fixed_line")
    write_parquet(usable, a.out, source_paths=[a.lines])
    failed = repaired.filter("repair = 'failed'").select("line_id", "file_name", "field_count", "line")
    write_parquet(failed, a.rejects, source_paths=[a.lines, a.out])
    report(job="repair-lines", lines={r.repair: r.n for r in repaired.groupBy("repair").agg(F.count("*").alias("n")).collect()})


def cmd_profile_history(spark, a):
    exports = spread(spark.read.parquet(a.data))
    history = merge_profile_history(spark.read.parquet(a.history), exports) if a.history else profile_history(exports)
    write_parquet(history, a.out, source_paths=[p for p in (a.data, a.history) if p])
    if a.dictionary and a.changes:
        changes = profile_tag_changes(spark.read.parquet(a.out), parse_tag_dictionary(config_lines(spark, a.dictionary)))
        write_parquet(changes, a.changes, source_paths=[a.data, a.out])
    report(job="profile-history", output=a.out, changes=a.changes)


def cmd_validate(spark, a):
    data = attempt_table(spark, a.data, a.schema)
    passed, bad = quality.validate_attempts(data)
    write_parquet(passed, a.out, source_paths=[a.data])
    write_parquet(bad, a.quarantine, source_paths=[a.data])
    report(job="validate", output=a.out, quarantine=a.quarantine)


def cmd_dedupe(spark, a):
    write_parquet(quality.dedupe_attempts(attempt_table(spark, a.data, a.schema)), a.out, source_paths=[a.data])
    report(job="dedupe", output=a.out)


def cmd_audit(spark, a):
    lines = delivery_lines(spark, a.lines)
    write_parquet(quality.batch_file_audit(lines), a.out, source_paths=[a.lines])
    write_parquet(quality.wrong_width_lines(lines), a.quarantine, source_paths=[a.lines])
    report(job="audit", output=a.out, quarantine=a.quarantine)


def cmd_stream_tags(spark, a):
    spec = load_feature_spec(config_lines(spark, a.spec))
    query = start_tag_stream(
        spark, a.inbox, parse_tag_dictionary(config_lines(spark, a.dictionary)), spec, a.out, a.checkpoint, available_now=not a.continuous
    )
    run_until_caught_up(query)
    report(job="stream-tags", output=a.out)


def cmd_recipe(spark, a):
    data = attempt_table(spark, a.data, a.schema)
    needs_tags = a.name in recipes.TAG_RECIPES
    spec = load_feature_spec(config_lines(spark, a.spec)) if needs_tags else None
    dictionary = parse_tag_dictionary(config_lines(spark, a.dictionary)) if needs_tags else None
    result = recipes.run_attempt_recipe(a.name, data, dictionary, spec)
    result.model.write().overwrite().save(a.model)
    write_table(result.predictions, a.result, "csv")
    report(job="recipe", name=a.name, model=a.model, result=a.result, **result.metrics())


def cmd_segment(spark, a):
    data = drop_header_rows(attempt_table(spark, a.data, a.schema))
    if a.by == "profile":
        assigned = model_jobs.profile_segments(data, a.k or 10)
    else:
        prepared, stages = model_jobs.segment_features(data)
        encoded = PipelineModel(stages).transform(prepared)
        assigned = cluster.assign_clusters(cluster.fit_bisecting_kmeans(encoded, a.k or 3), encoded)
    summary = cluster.cluster_summary(assigned).orderBy("cluster").collect()
    write_parquet(assigned.select("mios_trans_code", "cluster"), a.out, source_paths=[a.data])
    report(
        job="segment",
        centres={r.cluster: r.centre for r in summary},
        cost=sum(r.cost for r in summary),
        single_cluster_cost=cluster.single_cluster_cost(assigned),
    )


def cmd_cluster_clicks(spark, a):
    examples = click_examples(spread(spark.read.parquet(a.lines)))
    model = cluster.fit_bisecting_kmeans(examples, a.k)
    assigned = cluster.assign_clusters(model, examples)
    summary = cluster.cluster_summary(assigned).orderBy("cluster").collect()
    write_parquet(assigned.select("line_no", "cluster"), a.out, source_paths=[a.lines])
    report(job="cluster-clicks", centres={r.cluster: r.centre for r in summary}, cost=sum(r.cost for r in summary))


def cmd_stream_scores(spark, a):
    spec = load_feature_spec(config_lines(spark, a.spec))
    model = PipelineModel.load(a.model)
    query = start_score_stream(
        spark, a.inbox, parse_tag_dictionary(config_lines(spark, a.dictionary)), spec, model, a.out, a.checkpoint,
        available_now=not a.continuous,
    )
    run_until_caught_up(query)
    report(job="stream-scores", output=a.out)


COMMANDS = {
    "build-dictionary": (cmd_build_dictionary, ["data", "spec", "fixed", "out"]),
    "update-dictionary": (cmd_update_dictionary, ["data", "spec", "dictionary", "out"]),
    "tag": (cmd_tag, ["data", "spec", "dictionary", "out"]),
    "tag-lines": (cmd_tag_lines, ["lines", "spec", "dictionary", "out", "rejects"]),
    "train": (cmd_train, ["data", "spec", "dictionary", "model", "result"]),
    "score": (cmd_score, ["lines", "spec", "dictionary", "model", "result"]),
    "retrain": (cmd_retrain, ["data", "lines", "spec", "fixed", "schema", "out"]),
    "tag-profiles": (cmd_tag_profiles, ["data", "dictionary", "out"]),
    "click-model": (cmd_click_model, ["lines", "model", "result"]),
    "evaluate": (cmd_evaluate, ["data", "spec", "dictionary", "model"]),
    "convert": (cmd_convert, ["lines", "schema", "out", "rejects"]),
    "repair-lines": (cmd_repair_lines, ["lines", "out", "rejects"]),
    "profile-history": (cmd_profile_history, ["data", "out"]),
    "validate": (cmd_validate, ["data", "out", "quarantine"]),
    "dedupe": (cmd_dedupe, ["data", "out"]),
    "audit": (cmd_audit, ["lines", "out", "quarantine"]),
    "stream-tags": (cmd_stream_tags, ["inbox", "spec", "dictionary", "out", "checkpoint"]),
    "stream-scores": (cmd_stream_scores, ["inbox", "spec", "dictionary", "model", "out", "checkpoint"]),
    "recipe": (cmd_recipe, ["name", "data", "model", "result"]),
    "segment": (cmd_segment, ["data", "out"]),
    "cluster-clicks": (cmd_cluster_clicks, ["lines", "out"]),
}


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tagflow", description="Tagging and outcome-model jobs on Spark.")
    p.add_argument("--master", default=None, help="Spark master when not launched by spark-submit")
    sub = p.add_subparsers(dest="command", required=True)
    for name, (_, required) in COMMANDS.items():
        s = sub.add_parser(name)
        for arg in required:
            s.add_argument(f"--{arg}", required=arg != "schema" or name in ("convert", "retrain"))
        if "schema" not in required:
            s.add_argument("--schema", default=None)
        if name == "train":
            s.add_argument("--algorithm", choices=["naive_bayes", "logistic"], default="naive_bayes")
            s.add_argument("--solver", choices=SOLVERS, default="gradient", help="of the logistic regression")
            s.add_argument("--test-share", type=float, default=0.2)
        if name.startswith("stream-"):
            s.add_argument("--continuous", action="store_true")
        if name == "recipe":
            s.add_argument("--spec", default=None)
            s.add_argument("--dictionary", default=None)
        if name == "profile-history":
            s.add_argument("--history", default=None, help="stored history that the exports are merged into")
            s.add_argument("--dictionary", default=None, help="profile tags, for --changes")
            s.add_argument("--changes", default=None, help="where the tags gained and lost go")
        if name == "convert":
            s.add_argument("--sep", default="\t", help="field separator of delimited input")
            s.add_argument("--format", default=None, help="storage format of the input (default: delivery lines); --schema then holds 'name type' pairs")
        if name == "segment":
            s.add_argument("--by", choices=["sex", "profile"], default="sex")
            s.add_argument("--k", type=int, default=None, help="segments (default: 3 by sex, 10 by profile)")
        if name == "cluster-clicks":
            s.add_argument("--k", type=int, default=10)
    return p


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = get_session(args.master)
    COMMANDS[args.command][0](spark, args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
