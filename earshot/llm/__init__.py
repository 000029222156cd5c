"""Operators that turn a web-scale text corpus into training data for language models.

Documents are rows with a bigint ``doc_id`` and a string ``text``. Every operator processes texts
without truncation and treats a null text as empty; other edge cases are covered in its docstring.
Nothing else in the library depends on this package.
"""
