"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface and a function
``(spark, tables_dir) -> DataFrame`` that applies it to a whole input table.
"""
