"""Incremental versions of the jobs on Structured Streaming.

Each job reads files as they land in a folder, keeps its progress and state
in a checkpoint under its output folder, and publishes its result after
every micro-batch.  Stopping and restarting a job continues from the
checkpoint without losing or double counting rows.
"""
