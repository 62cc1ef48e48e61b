"""Text corpus preprocessing for language model training: extract, filter, deduplicate, score, tokenize and pack.

The operators take and return DataFrames, and ``queries`` applies each one to a directory of tables. Nothing
else in the library depends on this package.
"""
