"""Text corpus preprocessing for language model training.

The operators take *documents*: DataFrames with an integer ``doc_id`` and a string ``text``. Other
columns are ignored, regardless of their names. Documents are identified by the composite key
``(doc_id, text)``, so rows with a null id, or that share an id with a different text, are evaluated
independently. Null text is treated as empty. Nothing else in the library depends on this package.
"""
