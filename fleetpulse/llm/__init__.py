"""Text corpus preparation for language model training: filtering, deduplication, mixing and tokenization.

Operators take a DataFrame with `doc_id` and `text` columns. Other columns are ignored or passed through, regardless of
their names. Texts are never truncated, and empty input produces empty output. Nothing else in the library depends on
this subpackage.
"""
