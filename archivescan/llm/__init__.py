"""Operators that turn document, page and embedding tables into model training data.

Each module holds one operator with a general interface and one job,
``job(spark, tables_folder) -> DataFrame``, that applies it to a whole table.
"""
