"""Prepare text corpora for training language models.

Operators take documents as a DataFrame with an integer `doc_id` column and a `text` column. Unless
documented otherwise they ignore other columns, so those cannot conflict with output column names.
"""
