"""Preparation of text and vector collections for training language models.

Each module holds one operator with its own parameters; ``queries`` applies the
operators to the tables ``documents``, ``labels`` and ``embeddings``.
"""
