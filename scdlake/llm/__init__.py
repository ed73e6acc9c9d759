"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and, where
it uses them, ``lang`` or ``source``) and returns a DataFrame. ``queries`` holds
the jobs that apply the operators to the tables in a folder.
"""
