"""Streaming de-identification and running counts over releases."""

from masquerade.streaming.release import (
    append_to_parquet,
    log_batch_counts,
    release_stream,
    release_stream_with_quarantine,
    run_to_end,
    stream_paths,
    summed_counts,
)

__all__ = [
    "append_to_parquet",
    "log_batch_counts",
    "release_stream",
    "release_stream_with_quarantine",
    "run_to_end",
    "stream_paths",
    "summed_counts",
]
