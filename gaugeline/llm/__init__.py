"""Preparation of text corpora for training language models: filtering, deduplication, tokenising and output.

Operators take a DataFrame with an integer `doc_id` and a `text` column. They read no other columns unless documented,
so extra columns may have any name. Rows that share a `doc_id` are treated as duplicates of the same document.
"""
