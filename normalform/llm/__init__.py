"""Operators that turn raw text into training data for language models.

Each module holds one operator with a general interface over DataFrames, and
the job that applies it to a folder of tables.  ``words`` and ``tokens`` are
the helpers they share: splitting texts into words and encoding them with a
given tokenizer, an Arrow batch at a time.
"""
