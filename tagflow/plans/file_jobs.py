"""Jobs that write files and read them back: CSV export, Parquet conversion, streams."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagflow.plans import inputs
from tagflow.plans.model_jobs import saved_tag_model
from tagflow.plans.report_jobs import convert_batch_lines
from tagflow.sources.formats import read_source
from tagflow.sources.sinks import read_table, shared_folder, write_parquet, write_table
from tagflow.streaming.delivery import run_until_caught_up, start_score_stream, start_tag_stream

EXPORT_COLUMNS = ("mios_trans_code", "trans_code", "trans_bat_no", "acc_cust_name", "trans_amnt", "insurance_channel")


def export_results_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write selected attempt columns as delimited text with a header, then read them back."""
    rows = inputs.attempt_rows(spark, folder).select(*EXPORT_COLUMNS)
    path = shared_folder(spark, "export_results_csv")
    write_table(rows, path, "csv")
    return read_table(spark, path, rows.schema)


def convert_batch_to_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery lines converted to a Parquet table of named columns, read back."""
    table = convert_batch_lines(spark, folder)
    path = shared_folder(spark, "convert_batch_to_parquet")
    write_parquet(table, path, source_paths=[os.path.join(folder, "debit_batch_lines.parquet")])
    return spark.read.parquet(path)


def convert_source(spark: SparkSession, source: str, fmt: str, schema: StructType, out: str, rejects: str | None = None, sep: str = "\t") -> None:
    """Convert a source of any format to a Parquet table with the schema's columns, replacing ``out``.

    Records that don't fit go to ``rejects``, if given.  A destination that overlaps the source is refused.
    """
    table, misfits = read_source(spark, source, fmt, schema, sep)
    write_parquet(table, out, source_paths=[source])
    if rejects:
        write_parquet(misfits, rejects, source_paths=[source, out])


def single_file_source(path: str) -> str:
    """A stream source for one Parquet file: a glob matching exactly that file.

    A stream's source must be a folder or a pattern; a folder is returned
    unchanged.
    """
    if os.path.isdir(path):
        return path
    return os.path.join(os.path.dirname(path), "{" + os.path.basename(path) + "}")


def tag_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The delivery lines tagged by a checkpointed stream; returns the appended output."""
    base = shared_folder(spark, "tag_stream")
    source = single_file_source(os.path.join(folder, "debit_batch_lines.parquet"))
    query = start_tag_stream(spark, source, inputs.dictionary(spark, folder), inputs.spec(spark, folder), f"{base}/out", f"{base}/checkpoint")
    run_until_caught_up(query)
    return spark.read.parquet(f"{base}/out").select("line_id", "field_count", "tags")


def score_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The delivery lines scored by a checkpointed stream with the saved tag model."""
    model = saved_tag_model(spark, folder)
    base = shared_folder(spark, "score_stream")
    source = single_file_source(os.path.join(folder, "debit_batch_lines.parquet"))
    query = start_score_stream(
        spark, source, inputs.dictionary(spark, folder), inputs.spec(spark, folder), model, f"{base}/out", f"{base}/checkpoint"
    )
    run_until_caught_up(query)
    return spark.read.parquet(f"{base}/out").select("line_id", F.col("predict_label").cast("double"))
