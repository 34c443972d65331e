"""Structured Streaming jobs that incrementally update stored tables as input files arrive.

Rows may arrive months late and must still be included, so no stream has a watermark. State is kept per result
key, not per input row, except where needed for deduplication. Each job stores its checkpoint under
its output location, so a rerun with the same location processes only new files.
"""
