"""Operators that prepare language-model training data on Spark.

Each module holds one operator with its own interface on DataFrames, and one function of
``(spark, table_folder)`` that applies it to a stored table.
"""
