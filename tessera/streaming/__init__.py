"""Structured Streaming jobs that keep results current as rows arrive.

Each job reads a folder of arriving Parquet files as a stream, keeps its running
state (seen ids, per-key aggregates) in the stream's checkpoint, and survives stops
and restarts: progress, state and sink commits are all recorded in the checkpoint.
"""
