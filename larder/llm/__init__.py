"""Operators that turn web pages, documents and embeddings into training data for language models.

Nothing else in Larder depends on this package. Spark handles all partitioning and shuffling; each task
processes Arrow batches of a few megabytes with NumPy.
"""
