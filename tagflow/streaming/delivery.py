"""Tag and score delivery lines continuously as files arrive.

Delivery lines land as Parquet files (``line_id, file_name, line_no,
received_at, line``) in an inbox folder or glob.  The stream reads new files
oldest first, applies the same per-line transformations as the batch jobs
(:func:`tagflow.plans.tag_model.tag_batch_lines` and
:func:`tagflow.plans.tag_model.score_lines`) and appends to a Parquet sink.

Exactly-once: the checkpoint records which files each micro-batch read and
the file sink commits each batch's output in its own log, so a job stopped
at any point and restarted from the same checkpoint neither loses nor
repeats a line.  The transformation is stateless (the dictionary lookups are
broadcast joins against static tables), so no state store is involved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from tagflow.plans.tag_model import score_lines, tag_batch_lines
from tagflow.sources.config import SpecLine

BATCH_LINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("received_at", TimestampNTZType()),
        StructField("line", StringType()),
    ]
)


def read_delivery_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of delivery lines from a folder or glob of Parquet files."""
    reader = spark.readStream.schema(BATCH_LINE_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def _start(frame: DataFrame, output: str, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    writer = frame.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(output)


def start_tag_stream(
    spark: SparkSession,
    source: str,
    dictionary: DataFrame,
    spec: Sequence[SpecLine],
    output: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append ``(line_id, field_count, tags)`` for every arriving data line."""
    lines = read_delivery_stream(spark, source, max_files_per_trigger)
    return _start(tag_batch_lines(lines, dictionary, spec), output, checkpoint, available_now, "tag_stream")


def start_score_stream(
    spark: SparkSession,
    source: str,
    dictionary: DataFrame,
    spec: Sequence[SpecLine],
    model: PipelineModel,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append ``(line_id, predict_label)`` for every arriving line of the right width."""
    lines = read_delivery_stream(spark, source, max_files_per_trigger)
    return _start(score_lines(lines, dictionary, spec, model), output, checkpoint, available_now, "score_stream")


def run_until_caught_up(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    if timeout_seconds is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_seconds):
        query.stop()
        raise TimeoutError(f"stream {query.name} did not catch up in {timeout_seconds}s")
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream {query.name} failed: {err}")
