"""Prepare a text corpus for language-model training: filter, deduplicate, tokenise and pack.

Operators take a DataFrame of documents with an integer `doc_id` and a string `text`. Both may
contain duplicates or nulls, and each operator documents how it handles them. Other columns are
never read, regardless of name: filters pass them through, and all other operators drop them.
"""
