"""Preparation of language-model training data: documents, pages, conversations, vectors.

Each module holds one operator (DataFrame in, DataFrame out) and, at its end,
a job ``job(spark, base_dir)`` that applies it to a whole table.
"""
