"""Operators that prepare text corpora for training language models.

Each module holds one operator as a general function over DataFrames, with
the query that applies it to the stored ``documents`` or ``embeddings`` table.
Nothing else in the library imports this subpackage.
"""
