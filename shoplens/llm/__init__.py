"""Preparing large text corpora for language-model training.

Each module holds one operator on a DataFrame of documents or pages; ``jobs``
applies them to stored tables.
"""
