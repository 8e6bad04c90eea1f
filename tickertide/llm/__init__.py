"""Operations for preparing large text corpora for language-model training.

Each module holds one operation as a general function over DataFrames, and ``jobs`` applies each to
the ``documents``, ``pages`` and ``embeddings`` tables of a data folder. Nothing outside this
subpackage imports it.
"""
