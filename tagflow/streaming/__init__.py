"""Structured Streaming jobs over arriving delivery files."""

from tagflow.streaming.delivery import (
    BATCH_LINE_SCHEMA,
    read_delivery_stream,
    start_tag_stream,
    start_score_stream,
    run_until_caught_up,
)

__all__ = ["BATCH_LINE_SCHEMA", "read_delivery_stream", "start_tag_stream", "start_score_stream", "run_until_caught_up"]
