"""Structured Streaming jobs that incrementally update persisted results.

Each job exposes ``writer(stream_df)``, which returns a ``DataStreamWriter`` to start with any
trigger, and ``read()``, which returns the current result. A job stores its checkpoint and tables
in one folder and resumes from there with exactly-once semantics.

Late data is always accepted, so there are no watermarks and state never expires. Spark's state
store is therefore used only for tags, which have low cardinality. Per-question and per-term state
is persisted in tables, where each batch reads only its key ranges and writes only its own rows.
"""
