"""LLM training data preparation: filtering, deduplication, scrubbing and mixing.

The operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless
documented otherwise, each preserves all input rows and columns and adds result columns, replacing
input columns of the same name. Null text is treated as empty, a null `doc_id` is passed through,
duplicate rows are preserved, and empty input yields an empty result. Texts are never truncated,
so a task needs memory proportional to its longest text.

Nothing else in the library imports this package.
"""
