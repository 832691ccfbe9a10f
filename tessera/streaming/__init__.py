"""Incremental jobs on Structured Streaming.

Sources are file streams (a landing folder, or a glob naming table files);
each query runs with a checkpoint folder, so a restart resumes from the last
committed batch.  Results are kept as *batch logs*: every micro-batch writes
its rows once under ``<log>/batch=<id>`` (a replayed batch finds its folder
and writes nothing), and readers merge the logs into the current table.
"""
