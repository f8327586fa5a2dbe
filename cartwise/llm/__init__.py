"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator; jobs.py holds the entry points of (spark, path) that
apply them to the `documents`, `pages`, `benchmark` and `labels` tables.
"""
