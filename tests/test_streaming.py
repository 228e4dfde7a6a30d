"""A stopped and restarted stream neither loses nor repeats a line."""

import os
import tempfile

from pyspark.sql import functions as F

from tagflow.plans import inputs, tag_model
from tagflow.streaming.delivery import BATCH_LINE_SCHEMA, run_until_caught_up, start_tag_stream


def test_restart_from_checkpoint_is_exactly_once(spark, sf001):
    lines = inputs.batch_lines(spark, sf001).select(*BATCH_LINE_SCHEMA.fieldNames())
    d, spec = inputs.dictionary(spark, sf001), inputs.spec(spark, sf001)
    expected = sorted(tuple(r) for r in tag_model.tag_batch_lines(lines, d, spec).collect())

    base = tempfile.mkdtemp(prefix="stream-test-")
    inbox, out, ckpt = os.path.join(base, "inbox"), os.path.join(base, "out"), os.path.join(base, "ckpt")
    parts = lines.withColumn("part", F.col("line_id") % 4)
    for p in range(4):
        # Files arrive one at a time; the stream is restarted after each arrival.
        parts.filter(F.col("part") == p).drop("part").coalesce(1).write.mode("append").parquet(inbox)
        query = start_tag_stream(spark, inbox, d, spec, out, ckpt, available_now=True, max_files_per_trigger=1)
        run_until_caught_up(query, 300)
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("line_id", "field_count", "tags").collect())
    assert got == expected


def test_streams_equal_their_batch_jobs(spark, sf001):
    from tagflow.plans import file_jobs, model_jobs, tagging_jobs

    streamed = sorted(tuple(r) for r in file_jobs.tag_stream(spark, sf001).collect())
    batch = sorted(tuple(r) for r in tagging_jobs.tag_batch_lines(spark, sf001).collect())
    assert streamed == batch
    scored_stream = sorted(tuple(r) for r in file_jobs.score_stream(spark, sf001).collect())
    scored_batch = sorted(tuple(r) for r in model_jobs.score_batch(spark, sf001).collect())
    assert scored_stream == scored_batch
