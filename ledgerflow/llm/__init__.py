"""Operators that prepare text, web pages and embeddings for training language models.

Each module holds one operator with a general interface on DataFrames, and a
thin job function taking ``(spark, data_dir)`` that applies it to a whole table.
"""
