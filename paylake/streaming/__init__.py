"""Incremental cleaning of landed extract files with Structured Streaming."""

from paylake.streaming.clean_stream import (
    run_clean_stream, read_stream_cleaned, read_stream_totals, write_new_rows,
)

__all__ = ["run_clean_stream", "read_stream_cleaned", "read_stream_totals", "write_new_rows"]
