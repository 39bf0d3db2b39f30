"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with the columns `doc_id` and `text`. Other columns may have any
name and type. Columns added by an operator overwrite input columns of the same name.
"""
