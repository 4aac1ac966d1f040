"""Operators that prepare a text corpus for training a language model.

Nothing else in the library imports this package. ``queries`` applies each operator to a directory of tables, and
``corpus_pipeline.py`` in the repository root chains five of them. See README.md in this directory for usage.

Spark handles partitioning, shuffles and joins. Within each task, NumPy processes blocks of a few megabytes, so task
memory depends on the longest document rather than the corpus size. Operators that add columns overwrite input columns
with the same names and are unaffected by extra columns.
"""
