"""Whole jobs: each reads the stored tables under a root folder and returns its result.

Every job takes ``(spark, tables_dir)``; jobs that store output also take an
optional ``output`` path and otherwise write under ``spark.checkpoint.dir``.
"""
