"""Operators that turn raw text collections into training data for language models.

Each module holds one operator with its general interface, plus a job taking
``(spark, data_dir)`` that applies it to a whole table.
"""
