"""Operators that turn a raw text corpus into training data for language models.

Spark handles partitioning and shuffling. Within a task, NumPy and Arrow process text in batches of a few megabytes.
Nothing else in the library depends on this package.
"""
