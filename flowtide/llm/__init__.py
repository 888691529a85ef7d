"""Text corpus preprocessing for language model training.

Operators take either a DataFrame with an integer ``doc_id`` and a string ``text``, or a single
text column. Extra input columns never affect an operator, regardless of their names. Nothing else
in Flowtide imports this package.
"""
