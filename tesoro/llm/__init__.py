"""Operators for preparing text corpora for language-model training.

Every operator is a function from DataFrames to a DataFrame; the functions
taking ``(spark, data_dir)`` apply one operator to a whole table.
"""
