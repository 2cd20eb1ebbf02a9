"""Operators that prepare large text corpora for training language models.

Nothing else in the library imports this subpackage. Every operator takes and returns
DataFrames; where numpy does the work, it runs inside Spark tasks on Arrow batches.
"""
