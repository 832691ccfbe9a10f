"""Readers and writers: stored tables, raw text files, Avro and Parquet indexes."""
