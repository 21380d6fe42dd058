"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Null text is treated
as an empty string, and words are delimited by ASCII whitespace. Nothing else in the library
imports this package.
"""
