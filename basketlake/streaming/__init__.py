"""Resumable incremental ingestion with Structured Streaming.

Every stream reads a landing folder as a file source and runs with the
``availableNow`` trigger: it processes everything that landed since its
last run and stops.  Progress lives in a checkpoint per stream, and output
goes through Spark's file sink, whose commit log makes each landed file
count exactly once across stops and restarts.  No watermark is set: late
files are ingested like any other.
"""
