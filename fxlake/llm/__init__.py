"""Operators for preparing language-model training data.

Each module holds one operator with a general DataFrame interface;
``fxlake.llm.queries`` applies them to a folder of corpus tables
(``documents``, ``labels``, ``embeddings``).
"""
