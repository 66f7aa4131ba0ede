"""Operators for preparing language-model training data on Spark.

Each module holds one operator on DataFrames and, at its end, the job that
applies it to a whole table of a folder.
"""
