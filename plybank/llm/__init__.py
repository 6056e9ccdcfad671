"""Operators that turn a corpus of documents into training data for language models.

Each takes a DataFrame with a long `doc_id` and a string `text`, processes every text in full and
returns one row per input row, preserving duplicates and null ids. Other columns are dropped unless
listed in `keep`. An output column replaces a passthrough column of the same name.
"""
