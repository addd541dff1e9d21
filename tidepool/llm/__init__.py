"""Operators for preparing text corpora for language models.

Each module holds one operator over Spark DataFrames.  Text-heavy work runs in
Arrow batches inside tasks, on the raw UTF-8 bytes; everything that relates
rows to each other is a Spark join or aggregation.
"""
