"""Operators that prepare text and embeddings for training language models.

Nothing else in the library imports this subpackage.
"""
