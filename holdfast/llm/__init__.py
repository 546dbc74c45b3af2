"""Operators that prepare text, web pages and vectors for language-model training.

Each module holds one operator with its own general interface; ``jobs`` applies
them to the stored tables ``documents``, ``pages``, ``embeddings``,
``benchmark`` and ``labels``.
"""
