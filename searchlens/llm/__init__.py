"""Operators that turn a raw corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise, null text is treated as
empty, texts are processed in full, other columns are ignored or passed through, and empty input gives empty output.
Nothing else in ``searchlens`` depends on this package.
"""
