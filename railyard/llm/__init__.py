"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator and the report that applies it to the tables
of a dataset folder. Operators take and return DataFrames; the columns they
need are named by arguments or stated in their docstrings.
"""
