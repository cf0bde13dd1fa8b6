"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator over DataFrames; ``queries`` applies them to
a folder of tables.  Nothing outside this package imports it.
"""
