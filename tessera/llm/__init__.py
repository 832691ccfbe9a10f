"""Corpus preparation for language-model training: filtering, scanning, tokenizing and packing.

Every module holds one operator (DataFrame in, DataFrame out) and the job that
applies it to a stored table.  Column names other than the ones an operator
names are ignored, so inputs may carry extra columns.
"""
