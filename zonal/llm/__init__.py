"""Preparation of text and vectors for training language models, as Spark jobs.

Each module holds one operator with an interface of its own and a thin
``(spark, data_dir)`` query that applies it to a whole table.
"""
