"""Operators that turn a text corpus into training data. Nothing else in the library depends on them.

A corpus is a DataFrame with an integer `doc_id` column and a `text` column. All operators treat null
text as empty, decode invalid UTF-8 as U+FFFD, and return an empty result for empty input. Operators
that add columns overwrite columns of the same name and preserve the rest; operators that return
a new table ignore any columns they do not need.
"""
