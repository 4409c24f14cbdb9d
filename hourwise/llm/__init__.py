"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames of documents (``doc_id``, ``text``, ``lang``,
``source``, ``n_chars``) or conversations.  ``hourwise.llm.jobs`` applies them to stored tables.
"""
