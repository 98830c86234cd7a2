"""Text corpus preprocessing for language-model training.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless
documented otherwise, null text is treated as empty, text is never truncated, other columns are
ignored regardless of their names, and empty input produces empty output.
"""
