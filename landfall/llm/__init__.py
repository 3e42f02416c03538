"""Operators that prepare a text corpus for language-model training.

Unless documented otherwise, they take DataFrames with `doc_id` (long) and `text` (string) columns. They never read
or overwrite other columns. Null text is treated as an empty string, and empty input produces empty output.
"""
